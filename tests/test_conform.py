"""Test conversion of raw JSON to typed values. The malformed documents are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StructType

from ingestlib import RecordSchema, conform_json
from ingestlib.functions import convert
from ingestlib.operators.conform import with_field
from ingestlib.workspace import create_small_df

CONVERSIONS = {
    "string": {
        '"a"': "a",
        "7": "7",
        "true": "true",
        '{"a": [1, null]}': '{"a":[1,null]}',
        "null": None,
    },
    "bigint": {
        **{
            "42": 42,
            '" 42 "': 42,
            "3.9": 3,
            '"-3.9"': -3,
            '"1.5e3"': 1500,
            "1e5": 100000,
            "true": 1,
            "false": 0,
        },
        **dict.fromkeys(
            ('"9223372036854775807"', '"9223372036854775807.99999999999999999999"'),
            2**63 - 1,
        ),
        **dict.fromkeys(
            (
                '"2.99999999999999999999"',
                "2.99999999999999999999",
                f'"2{"9" * 40}.e-40"',
            ),
            2,
        ),
        **dict.fromkeys(
            (
                '"1.0e-10000"',
                '"0.0e99999999999"',
                '"-0.99999999999999999999999"',
                '"1.e-9999999999"',
            ),
            0,
        ),
        **dict.fromkeys(
            (
                '"1e5"',
                '""',
                '"12d"',
                '"true"',
                "[1]",
                '"9223372036854775808"',
                '"٣"',
                "1e999",
            )
        ),
    },
    "int": {"7": 7, "2147483648": None},
    "double": {
        **{'"1e-3"': 0.001, '".5"': 0.5, "true": 1.0, '"1e-10000"': 0.0},
        **dict.fromkeys(('"NaN"', '"1e999"', '"1d"', '"0x1p3"')),
    },
    "decimal(6,2)": {
        **{
            '"2.675"': Decimal("2.68"),
            "-2.675": Decimal("-2.68"),
            '"1e-400"': Decimal(0),
            '"1e-10000"': Decimal(0),
        },
        **dict.fromkeys(("true", "10000", '"1e999999999"')),
    },
    "boolean": {
        **dict.fromkeys(
            (
                "true",
                '"YES"',
                '" no"',
                '"off"',
                '"0.0"',
                '"[]"',
                "0.5",
                "[0]",
                '{"a": 1}',
            ),
            True,
        ),
        **dict.fromkeys(
            ("false", '"No"', '"F"', '"0"', '""', "0", "-0.0", "0e3", "[]", "{}"), False
        ),
        "null": None,
    },
    "date": {
        **dict.fromkeys(
            ('"2024-1-5"', '"01/05/2024"', '"5-1-2024"', '"2024/01/05"'),
            date(2024, 1, 5),
        ),
        '"2024-01-05T23:30:00-08:00"': date(2024, 1, 5),
        **dict.fromkeys(
            ('"31/12/2020"', '" 2024-01-05"', '"2023-02-29"', '"2024"', "20240105")
        ),
    },
    "binary": {
        **{
            '"aGk="': b"hi",
            '"48656c6c6f"': b"Hello",
            '"hi!"': b"hi!",
            "[104, 105]": b"hi",
            "[]": b"",
            "1234": b"1234",
        },
        **dict.fromkeys(("[256]", "[1.0]", '["1"]', "[null]")),
    },
    "array<bigint>": {
        '["1", null, 2.5]': [1, None, 2],
        '"3"': [3],
        "[]": [],
        "null": None,
    },
    "map<string, boolean>": {
        '{"a": "no", "b": null}': {"a": False, "b": None},
        "{}": {},
        "[]": None,
    },
    "map<bigint, string>": {'{"01": "a", "1": "b", "x": "c"}': {1: "a"}},
    "map<string, array<bigint>>": {'{"a": ["1"], "b": 2}': {"a": [1], "b": [2]}},
    "struct<a: struct<b: bigint>>": {
        '{"a": {"b": "1", "c": 2}}': ((1,),),
        '{"z": 1}': (None,),
        "{}": None,
        "1": None,
    },
}


def collect_conformed(spark, schema: RecordSchema, documents, column: str) -> list:
    json_df = create_small_df(
        spark, [(document,) for document in documents], "text string"
    )
    return [
        row[0]
        for row in conform_json(json_df, "text", schema).selectExpr(column).collect()
    ]


def values(spark, schema: RecordSchema, raw_values, column: str = "v") -> dict:
    return dict(
        zip(
            raw_values,
            collect_conformed(
                spark, schema, [f'{{"v": {raw}}}' for raw in raw_values], column
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("type_name", CONVERSIONS)
def test_lenient_conversions(spark, type_name):
    assert (
        values(spark, RecordSchema(f"v {type_name}"), CONVERSIONS[type_name])
        == CONVERSIONS[type_name]
    )


def test_timestamps_without_time_zone_default_to_utc(spark):
    expected_micros = {
        **dict.fromkeys(
            (
                '"1970-01-02"',
                '"1970/01/02 00:00:00"',
                '"1970-01-02T05:30:00+05:30"',
                "86400",
            ),
            86400 * 10**6,
        ),
        **{'"1970-01-01 00:00:01.25Z"': 1_250_000, "-0.5": -500_000},
        **dict.fromkeys(
            ('"86400"', '"1970-01-01T24:00:00"', '"0000-01-01"', "1e12", "true")
        ),
    }
    assert (
        values(spark, RecordSchema("v timestamp"), expected_micros, "unix_micros(v)")
        == expected_micros
    )


@pytest.mark.parametrize(
    ("type_name", "rule", "expected"),
    [
        ("string", convert.only_string, {'"7"': "7", "7": None, "[]": None}),
        ("string", convert.only_identifier, {'"a"': "a", "7": "7", "true": None}),
        ("bigint", convert.only_integer, {"7": 7, "7.0": None, '"7"': None}),
        ("bigint", convert.exact_integer, {"7": 7, '"7"': 7, "7.5": None}),
        ("bigint", convert.whole_number, {'"1e5"': 100000, "-7.9": -7, "true": None}),
        ("boolean", convert.only_boolean, {"false": False, '"true"': None, "1": None}),
    ],
)
def test_strict_rules(spark, type_name, rule, expected):
    assert (
        values(spark, RecordSchema(f"v {type_name}", {"v": rule}), expected) == expected
    )


def test_violations_report_field_type_reason_and_raw_value(spark):
    schema = RecordSchema(
        "id bigint NOT NULL, user struct<age: bigint>, tags array<struct<id: bigint>>"
    )
    expected = {
        '{"id": "1", "tags": [null]}': [],
        '{"id": null}': [("id", "bigint", "missing", None)],
        '{"id": "x", "user": {}}': [
            ("id", "bigint", "wrong_type", '"x"'),
            ("user", "struct", "empty_object", "{}"),
        ],
        '{"id": 1, "user": "{}"}': [("user", "struct", "wrong_type", '"{}"')],
        '{"id": 1, "user": {"age": []}}': [("user.age", "bigint", "wrong_type", "[]")],
        '{"id": 1, "tags": [{"id": "x"}]}': [
            ("tags", "array", "wrong_type", '[{"id":"x"}]')
        ],
    }
    assert collect_conformed(spark, schema, expected, "violations") == list(
        expected.values()
    )


def test_only_well_formed_json_is_parsed(spark):
    malformed = [
        '{"v": 1',
        '{"v": 1} x',
        '{"v": 1}]',
        '{"v": 1},{"v": 2}',
        "{'v': 1}",
        '{"v": 1, "w": NaN}',
        "",
        None,
    ]
    documents = [' {"v": 1}\n', '{"v": 0, "v": 1}', *malformed]
    assert collect_conformed(spark, RecordSchema("v bigint"), documents, "v") == [
        1,
        1,
        *[None] * len(malformed),
    ]


def test_keys_support_special_characters(spark):
    schema = StructType()
    for key in ("a.b", "$x", "A", "a", "", "q\"'`", "${env}"):
        schema = with_field(schema, key, LongType())
    document = '{"a.b": 1, "$x": 2, "A": 3, "a": 4, "": 5, "q\\"\'`": 6, "${env}": 7}'
    assert collect_conformed(spark, RecordSchema(schema), [document], "struct(*)") == [
        (document, 1, 2, 3, 4, 5, 6, 7, [])
    ]


def test_unsupported_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="interval"):
        collect_conformed(spark, RecordSchema("v interval day"), [], "v")
