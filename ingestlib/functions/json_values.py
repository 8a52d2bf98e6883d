"""Spark SQL expression builders for JSON values in a ``VARIANT`` column.

Sources can send ``7``, ``"7"`` and ``{}`` in the same field, so ingestion must inspect each value's
JSON type before casting it. A ``VARIANT`` supports this and is parsed only once.

JSON serialized from a ``VARIANT`` is canonical: keys are sorted and ``1.50`` becomes ``1.5``.
Use ``operators.json_lines`` when the original representation must be preserved.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from ingestlib.functions.sql import literal

# A zero-cost cast target that distinguishes objects from other values without materializing any fields.
_EMPTY_STRUCT = "struct< >"
_END_SENTINEL = "end of document"


@dataclass(frozen=True)
class Json:
    """Accessor for the value at ``path`` in the ``VARIANT`` expression ``variant``. Properties return SQL.

    Access never raises: missing values, JSON nulls and type mismatches evaluate to NULL.
    """

    variant: str
    path: str = "$"

    def __getitem__(self, key: str) -> Json:
        """Look up an object key. Keys are case-sensitive, and dots are treated literally."""
        for quote in "\"'":
            if quote not in key:
                return Json(self.variant, f"{self.path}[{quote}{key}{quote}]")
        return self.named_by(literal(key))

    def at(self, path: str) -> Json:
        """Look up a nested value by its dot-separated path."""
        return reduce(Json.__getitem__, path.split("."), self)

    def named_by(self, key: str) -> Json:
        """Look up an object key computed by a SQL expression."""
        return Json(f"{self.members}[{key}]")

    def read_as(self, sql_type: str) -> str:
        """Extract the value as ``sql_type`` using Spark's built-in cast."""
        return f"try_variant_get({self.variant}, {literal(self.path)}, {literal(sql_type)})"

    @property
    def whole(self) -> str:
        """The value as a standalone ``VARIANT``."""
        return self.variant if self.path == "$" else self.read_as("variant")

    @property
    def text(self) -> str:
        """The unquoted value for strings, or compact JSON for other types."""
        return self.read_as("string")

    @property
    def json_text(self) -> str:
        """The value as compact JSON, with strings quoted."""
        return f"nullif(to_json({self.whole}), 'null')"

    @property
    def elements(self) -> str:
        """The array's elements as ``VARIANT`` values."""
        return self.read_as("array<variant>")

    @property
    def members(self) -> str:
        """The object as a map of keys to ``VARIANT`` values."""
        return self.read_as("map<string, variant>")

    @property
    def keys(self) -> str:
        """The object's keys, including those with null values."""
        return f"map_keys({self.read_as(f'map<string, {_EMPTY_STRUCT} >')})"

    @property
    def kind(self) -> str:
        """The value's Spark type name, such as 'STRING', 'BIGINT' or 'BOOLEAN'."""
        return f"schema_of_variant({self.whole})"

    @property
    def is_present(self) -> str:
        """Whether the value is neither missing nor JSON null."""
        return f"({self.text} IS NOT NULL)"

    @property
    def is_string(self) -> str:
        """Whether the value is a string."""
        return f"({self.kind} <=> 'STRING')"

    @property
    def is_number(self) -> str:
        """Whether the value is a number."""
        return (
            f"(substring_index({self.kind}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"
        )

    @property
    def is_list(self) -> str:
        """Whether the value is an array."""
        return f"({self.read_as(f'array<{_EMPTY_STRUCT} >')} IS NOT NULL)"

    @property
    def is_object(self) -> str:
        """Whether the value is an object."""
        return f"({self.read_as(_EMPTY_STRUCT)} IS NOT NULL)"

    @property
    def is_filled_object(self) -> str:
        """Whether the value is an object with at least one key."""
        return f"coalesce(array_size({self.keys}) > 0, false)"


def parse_with_sentinel(text: str) -> str:
    """Wrap JSON text in an array with a trailing sentinel and parse it.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second
    element only if there is no trailing content, which ``is_valid_json`` checks.
    """
    return f"""try_parse_json(concat('[', {text}, ',{{"{_END_SENTINEL}":{{}}}}]'))"""


def is_valid_json(wrapped: str) -> str:
    """Check that a ``parse_with_sentinel`` result came from exactly one valid JSON value."""
    return Json(wrapped, "$[1]")[_END_SENTINEL].is_object


def unwrap_document(wrapped: str) -> Json:
    """Extract the JSON document from a ``parse_with_sentinel`` result."""
    return Json(wrapped, "$[0]")


def preserve_number_precision(json_text: str) -> str:
    """Rewrite JSON numbers that Spark would parse as doubles into numeric strings with a decimal point.

    This affects numbers with an exponent or too many digits. Numeric conversion rules treat both forms the same.
    """
    inexact = r"(?=[-\d.]*+[eE]|[-\d.]{39})"
    skipped = rf'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{inexact})[-\d.]++)*+'
    number_pattern = rf"\G({skipped})(-?(?:0|[1-9]\d*+))(?:\.(\d++))?((?:[eE][+-]?\d++)?)(?=\s*+[,\]}}])"
    return f"""regexp_replace({json_text}, {literal(number_pattern)}, '$1"$2.$3$4"')"""


def unescape_surrogate_pairs(json_text: str) -> str:
    """Decode the surrogate pairs (e.g. emoji) that ``from_json`` and ``get_json_object`` escape in JSON output."""
    is_escaped = (
        rf"contains({json_text}, r'\uD') AND left({json_text}, 1) IN ('[', '{{')"
    )
    tokens = rf"regexp_extract_all({json_text}, r'(?s)\\uD[89AB][0-9A-F]{{2}}\\uD[C-F][0-9A-F]{{2}}|\\.?|[^\\]++', 0)"
    decoded = r"if(_piece LIKE r'\\uD%', decode(unhex(replace(_piece, r'\u')), 'UTF-16BE'), _piece)"
    return f"if({is_escaped}, array_join(transform({tokens}, _piece -> {decoded}), ''), {json_text})"
