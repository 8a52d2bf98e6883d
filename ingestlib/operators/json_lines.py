"""Parse JSON Lines with values read as strings, and report why malformed lines are rejected.

Exports have many small values per line, and extracting each from a ``VARIANT`` is several times
more expensive than a single ``from_json`` pass. Only the few lines that fail this pass are also
parsed as a ``VARIANT``, to determine the reject reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ingestlib.functions.json_values import (
    parse_with_sentinel,
    unwrap_document,
    is_valid_json,
    unescape_surrogate_pairs,
)
from ingestlib.functions.sql import let, literal
from ingestlib.operators.conform import allow_repeated_keys, evaluate_once
from ingestlib.operators.rejects import REJECT_REASON

LINE = "_line"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"

# Numbers that the parser would reformat: exponents, trailing zeros, negative zero, and very large, small or
# high-precision decimals. The pattern runs on every line, so it starts with a rare character for speed.
_LOSSY_NUMBER_PATTERN = r"[.eE-](?=[+-]?\d++\s*+[,\]}])(?:(?<=[eE]|\d{8}\.)|(?<=-)0|(?<=\.)(?:000|\d++(?<=\d0|\d{9})))"
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?+|[eE][+-]?\d++)|-0"
_NEXT_FLOAT_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_FLOAT_PATTERN})-?\d++)*+)({_FLOAT_PATTERN})(?=\s*+[,\]}}])'
_MARKED_NUMBER_PATTERN = r'^\x00([\d.eE+-]++)\z|"\\u0000([\d.eE+-]++)"'


def parse_lines(df: DataFrame, json_expr: str, fields_ddl: str) -> DataFrame:
    """Parse the SQL expression ``json_expr`` into a ``LINE`` struct column with the fields in ``fields_ddl``.

    ``LINE`` is NULL unless the entire text is a single JSON object matching the schema.
    String fields accept any JSON type, as plain text or as compact JSON.
    """
    wrapper_schema = literal(
        f"value array<struct<{fields_ddl} > >, ended boolean, error string"
    )
    parsed = f"""from_json(concat('{{"value":[', {json_expr}, ',null],"ended":true}}'), {wrapper_schema}, {_STRICT_JSON_OPTIONS})"""
    unwrap_template = "if({0}.error IS NULL AND {0}.ended AND size({0}.value) = 2, {0}.value[0], NULL)"
    return evaluate_once(df, LINE, let(parsed, unwrap_template.format))


def parse_and_validate_lines(
    df: DataFrame, json_expr: str, fields_ddl: str
) -> DataFrame:
    """Apply ``parse_lines``, drop blank lines, and flag non-object lines as 'not_json' or 'not_object'."""

    def get_reject_reason(parsed: str) -> str:
        is_object = unwrap_document(parsed).is_object
        return f"CASE WHEN NOT {is_valid_json(parsed)} THEN 'not_json' WHEN NOT {is_object} THEN 'not_object' END"

    allow_repeated_keys(df.sparkSession)
    non_blank_df = parse_lines(df, json_expr, fields_ddl).filter(
        rf"{LINE} IS NOT NULL OR {json_expr} RLIKE r'[^ \t\r\n]'"
    )
    return non_blank_df.withColumn(
        REJECT_REASON,
        expr(
            f"if({LINE} IS NULL, {let(parse_with_sentinel(json_expr), get_reject_reason)}, NULL)"
        ),
    )


def preserve_number_literals(json_expr: str, map_field: str) -> str:
    """Return SQL for the string map ``map_field`` of ``LINE``, preserving the number formatting in ``json_expr``.

    The rare lines with a number like ``1.50`` are reparsed with their floats quoted as marker-prefixed strings.
    """
    marked_json = rf"""regexp_replace({json_expr}, {literal(_NEXT_FLOAT_PATTERN)}, r'$1"\\u0000$2"')"""
    reparsed_map = (
        f"from_json({marked_json}, '{map_field} map<string, string>').{map_field}"
    )
    restored_value = unescape_surrogate_pairs(
        f"regexp_replace(_text, {literal(_MARKED_NUMBER_PATTERN)}, '$1$2')"
    )
    has_escapes = rf"contains(array_join(map_values({LINE}.{map_field}), ''), r'\uD')"
    needs_reparse = f"{LINE} IS NOT NULL AND ({json_expr} RLIKE {literal(_LOSSY_NUMBER_PATTERN)} OR {has_escapes})"
    return f"if({needs_reparse}, transform_values({reparsed_map}, (_, _text) -> {restored_value}), {LINE}.{map_field})"
