"""Parse raw JSON, conform it to a declared schema, and report schema violations."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ingestlib.functions import convert
from ingestlib.functions.json_values import (
    Json,
    parse_with_sentinel,
    unwrap_document,
    is_valid_json,
)
from ingestlib.functions.sql import sql_lambda, identifier, let, literal, named_struct

VIOLATIONS = "violations"
JSON_KEY = "json_key"

# The column added by ``parse_json``, and an accessor for the document it holds.
PARSED = "_json"
DOCUMENT = unwrap_document(PARSED)

_NESTED_TYPES = (StructType, ArrayType, MapType)
_VIOLATION_LIST = "array<struct<field_name: string, target_type: string, reason: string, raw_value: string> >"
_NO_VIOLATIONS = f"CAST(array() AS {_VIOLATION_LIST})"


@dataclass(frozen=True)
class RecordSchema:
    """The target schema and conversion rules for a JSON object.

    ``fields``
        A struct type or its DDL string. Extra keys are reported by ``undeclared``, and missing keys
        become NULL. A struct requires a non-empty object; a map accepts any object. Each field is
        read from the key of the same name, unless its metadata sets ``json_key``.
    ``rules``
        Overrides for the lenient default conversions, keyed by dotted field path or by type name
        such as ``"<bigint>"``. Array and map elements share the path of their container.
    ``checked``
        The paths to validate for type mismatches and missing ``NOT NULL`` fields; all by default.
        At other paths a mismatch becomes NULL without a violation.
    ``wraps_lone_values``
        Whether to wrap a non-array value in a single-element array. Applies only to arrays with
        nullable elements.
    """

    fields: StructType | str
    rules: Mapping[str, convert.ConversionRule] = field(default_factory=dict)
    checked: Collection[str] | None = None
    wraps_lone_values: bool = True

    @property
    def struct(self) -> StructType:
        """The fields as a struct type."""
        return (
            StructType.fromDDL(self.fields)
            if isinstance(self.fields, str)
            else self.fields
        )

    def values(self, record: Json) -> dict[str, str]:
        """Return a SQL expression for each typed field of a record."""
        return self._values(record, self.struct, "")

    def violations(self, record: Json) -> str:
        """Return SQL for the array of a record's schema violations."""
        return f"concat({', '.join([_NO_VIOLATIONS, *self._violations(record, self.struct, '')])})"

    def undeclared(self, record: Json) -> str:
        """Return SQL for a map from the path of each undeclared key, at any depth, to its value as text.

        Paths join keys and array indexes with dots, as in ``labels.0.url``. Dots and backslashes inside a
        key are escaped with a backslash to keep paths unique.
        """
        return f"map_from_entries({self._undeclared(record, self.struct, ())})"

    def _undeclared(
        self, value: Json, data_type: DataType, path_parts: tuple[str, ...]
    ) -> str:
        """Return SQL for the undeclared entries of a value whose type contains a struct.

        ``path_parts`` holds a SQL expression for each part of the value's path.
        """

        def undeclared_in_item(item: str, index: str) -> str:
            return self._undeclared(
                Json(item), data_type.elementType, (*path_parts, f"string({index})")
            )

        def undeclared_in_member(member: str) -> str:
            return self._undeclared(
                Json(f"{member}.value"),
                data_type.valueType,
                (*path_parts, f"{member}.key"),
            )

        def to_entry(member: str) -> str:
            return named_struct(
                {
                    "key": _join_path([*path_parts, f"{member}.key"]),
                    "value": Json(f"{member}.value").text,
                }
            )

        members = f"map_entries({value.members})"
        if isinstance(data_type, ArrayType):
            entry_arrays = f"transform({self._items(value, data_type)}, {sql_lambda(undeclared_in_item, 2)})"
        elif isinstance(data_type, MapType):
            entry_arrays = f"transform({members}, {sql_lambda(undeclared_in_member)})"
        else:
            types_by_key = {
                json_key(struct_field): struct_field.dataType
                for struct_field in data_type
            }
            is_undeclared = sql_lambda(
                lambda member: f"{member}.key NOT IN ({', '.join(map(literal, types_by_key))})"
            )
            entry_exprs = [
                f"transform(filter({members}, {is_undeclared}), {sql_lambda(to_entry)})"
            ]
            nested_keys = (
                key for key in types_by_key if _contains_struct(types_by_key[key])
            )
            entry_exprs += [
                self._undeclared(
                    value[key], types_by_key[key], (*path_parts, literal(key))
                )
                for key in nested_keys
            ]
            entry_arrays = f"array({', '.join(entry_exprs)})"
        return f"flatten(array_compact({entry_arrays}))"

    def _values(self, record: Json, struct: StructType, path: str) -> dict[str, str]:
        return {
            f.name: self._value(record[json_key(f)], f.dataType, _child_path(path, f))
            for f in struct
        }

    def _value(self, value: Json, data_type: DataType, path: str) -> str:
        if isinstance(data_type, StructType):
            return f"if({value.is_filled_object}, {named_struct(self._values(value, data_type, path))}, NULL)"
        if isinstance(data_type, ArrayType):
            convert_item = sql_lambda(
                lambda item: self._value(Json(item), data_type.elementType, path)
            )
            return f"transform({self._items(value, data_type)}, {convert_item})"
        if isinstance(data_type, MapType):
            return self._map(value, data_type, path)
        return self._rule(data_type, path)(value)

    def _rule(self, data_type: DataType, path: str) -> convert.ConversionRule | None:
        if isinstance(data_type, _NESTED_TYPES):
            return None
        custom_rule = self.rules.get(path) or self.rules.get(
            f"<{data_type.simpleString()}>"
        )
        return custom_rule or convert.get_default_rule(data_type)

    def _items(self, value: Json, data_type: ArrayType) -> str:
        if self.wraps_lone_values and data_type.containsNull:
            return f"coalesce({value.elements}, if({value.is_present}, array({value.whole}), NULL))"
        return value.elements

    def _map(self, value: Json, data_type: MapType, path: str) -> str:
        if self._is_text_map(data_type, path):
            return value.read_as("map<string, string>")

        def convert_entry(entry: str) -> str:
            item = self._value(Json(f"{entry}.value"), data_type.valueType, path)
            return named_struct({"key": _map_key(entry, data_type), "value": item})

        def deduplicate_keys(pairs: str) -> str:
            return f"filter({pairs}, (_pair, _index) -> array_position({pairs}.key, _pair.key) = _index + 1)"

        entries = (
            f"transform(map_entries({value.members}), {sql_lambda(convert_entry)})"
        )
        if not isinstance(data_type.keyType, StringType):
            # Distinct keys, such as "1" and "01", may convert to the same value or to NULL.
            entries = let(entries, deduplicate_keys)
        return f"map_from_entries({entries})"

    def _is_text_map(self, data_type: MapType, path: str) -> bool:
        return (
            data_type.keyType == StringType()
            and self._rule(data_type.valueType, path) is convert.to_text
        )

    def _violations(self, record: Json, struct: StructType, path: str) -> list[str]:
        checks = []
        for struct_field in struct:
            value = record[json_key(struct_field)]
            field_path = _child_path(path, struct_field)
            accepts_any_value = (
                struct_field.nullable
                and self._rule(struct_field.dataType, field_path) is convert.to_text
            )
            if (
                self.checked is None or field_path in self.checked
            ) and not accepts_any_value:
                checks.append(self._own_violation(value, struct_field, field_path))
            checks += self._nested_violations(value, struct_field.dataType, field_path)
        return checks

    def _own_violation(self, value: Json, struct_field: StructField, path: str) -> str:
        data_type = struct_field.dataType
        is_nested = isinstance(data_type, _NESTED_TYPES)
        violation = {
            "field_name": literal(path),
            "target_type": literal(
                data_type.typeName() if is_nested else data_type.simpleString()
            ),
            "reason": f"CASE WHEN array_size({value.keys}) = 0 THEN 'empty_object' "
            f"WHEN {value.is_present} THEN 'wrong_type' ELSE 'missing' END",
            "raw_value": value.json_text,
        }
        is_invalid = self._misfit(value, data_type, path) + (
            f" AND {value.is_present}" if struct_field.nullable else ""
        )
        return f"if({is_invalid}, array({named_struct(violation)}), {_NO_VIOLATIONS})"

    def _nested_violations(
        self, value: Json, data_type: DataType, path: str
    ) -> list[str]:
        checks = (
            self._violations(value, data_type, path)
            if isinstance(data_type, StructType)
            else []
        )
        return (
            [
                f"if({value.is_filled_object}, concat({', '.join(checks)}), {_NO_VIOLATIONS})"
            ]
            if checks
            else []
        )

    def _misfit(self, value: Json, data_type: DataType, path: str) -> str:
        """Return a SQL predicate that is true if the value is missing or cannot be converted to the type.

        An array or map is invalid if any of its items is invalid.
        """
        if isinstance(data_type, StructType):
            return f"NOT {value.is_filled_object}"
        if isinstance(data_type, ArrayType):
            is_invalid_item = sql_lambda(
                lambda item: self._bad_item(Json(item), data_type.elementType, path)
            )
            return f"coalesce(exists({self._items(value, data_type)}, {is_invalid_item}), true)"
        if isinstance(data_type, MapType) and self._is_text_map(data_type, path):
            return f"NOT {value.is_object}"
        if isinstance(data_type, MapType):
            is_invalid_entry = sql_lambda(
                lambda entry: f"({_map_key(entry, data_type)}) IS NULL "
                f"OR {self._bad_item(Json(f'{entry}.value'), data_type.valueType, path)}"
            )
            return f"coalesce(exists(map_entries({value.members}), {is_invalid_entry}), true)"
        return f"({self._value(value, data_type, path)}) IS NULL"

    def _bad_item(self, item: Json, data_type: DataType, path: str) -> str:
        nested_conditions = (
            f"size({check}) > 0"
            for check in self._nested_violations(item, data_type, path)
        )
        return f"(({' OR '.join([self._misfit(item, data_type, path), *nested_conditions])}) AND {item.is_present})"


def parse_json(df: DataFrame, json_expr: str) -> DataFrame:
    """Parse the JSON text of the SQL expression ``json_expr`` into the ``PARSED`` column.

    The column is NULL for invalid JSON. Use ``DOCUMENT`` to access the parsed value.
    """
    allow_repeated_keys(df.sparkSession)
    parsed_df = evaluate_once(df, "_frame", parse_with_sentinel(json_expr))
    return evaluate_once(
        parsed_df, PARSED, f"if({is_valid_json('_frame')}, _frame, NULL)"
    ).drop("_frame")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys, which JSON permits. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def conform(df: DataFrame, record: Json, schema: RecordSchema) -> DataFrame:
    """Extract the schema's fields from the JSON object ``record`` and add a ``violations`` column.

    ``violations`` lists each invalid field with its target type, the reason ('missing',
    'empty_object' or 'wrong_type') and the raw value; it is omitted if no paths are checked.
    Columns that share a name with a field are replaced. Drops no rows and requires no shuffle.
    """
    new_columns = schema.values(record)
    if schema.checked is None or schema.checked:
        new_columns[VIOLATIONS] = schema.violations(record)
    replaced_names = {name.lower() for name in new_columns}
    passthrough_cols = [
        identifier(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.selectExpr(
        *passthrough_cols,
        *(f"{expr} AS {identifier(name)}" for name, expr in new_columns.items()),
    )


def conform_json(df: DataFrame, json_col: str, schema: RecordSchema) -> DataFrame:
    """Apply ``conform`` to a JSON string column. If the text is not a JSON object, all fields are missing."""
    return conform(parse_json(df, identifier(json_col)), DOCUMENT, schema).drop(PARSED)


def evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive SQL expression as a column that is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter on it, which would parse
    the same JSON repeatedly. Wrapping the expression in a generator prevents this.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {identifier(name)}")


def json_key(struct_field: StructField) -> str:
    """Return the JSON key that a field is read from."""
    return struct_field.metadata.get(JSON_KEY, struct_field.name)


def with_field(
    struct: StructType,
    key: str,
    data_type: DataType,
    reserved_names: Collection[str] = (),
) -> StructType:
    """Return ``struct`` with an additional field for the JSON key ``key``.

    Underscores are appended until the name collides with neither an existing field nor ``reserved_names``.
    The comparison is case-insensitive because Parquet rejects names that differ only in case.
    """
    name = key
    used_names = {
        used_name.lower() for used_name in (*struct.names, *reserved_names, "")
    }
    while name.lower() in used_names:
        name += "_"
    return StructType(
        [
            *struct,
            StructField(
                name, data_type, metadata={} if name == key else {JSON_KEY: key}
            ),
        ]
    )


def _child_path(path: str, struct_field: StructField) -> str:
    return f"{path}.{struct_field.name}" if path else struct_field.name


def _join_path(path_parts: Sequence[str]) -> str:
    escaped = (
        rf"replace(replace({part}, '\\', '\\\\'), '.', '\\.')" for part in path_parts
    )
    return f"concat_ws('.', {', '.join(escaped)})"


def _contains_struct(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_struct(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_struct(data_type.valueType)
    return isinstance(data_type, StructType)


def _map_key(entry: str, data_type: MapType) -> str:
    if isinstance(data_type.keyType, StringType):
        return f"{entry}.key"
    return convert.get_default_rule(data_type.keyType)(
        Json(f"CAST({entry}.key AS variant)")
    )
