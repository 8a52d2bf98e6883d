"""Tests for JSON Lines event parsing: reject reasons and raw value preservation. All events are synthetic."""

from __future__ import annotations

from ingestlib.jobs.analytics.events import event_changes, parse_keyed_lines
from ingestlib.workspace import create_small_df
from tests.compare import rows


def create_lines_df(spark, lines):
    records = [(index, 1, line) for index, line in enumerate(lines)]
    return create_small_df(
        spark, records, "line_id bigint, project_id bigint, line string"
    )


def event(properties: str = "", key: str = '"k"', time: str = "5") -> str:
    return f'{{"event": "e", "properties": {{"$insert_id": {key}, "time": {time}{properties}}}}}'


def test_invalid_lines_have_reject_reasons(spark):
    reason_by_line = {
        **dict.fromkeys(
            (
                event(),
                event(key='"123"'),
                event(key='"1e5"'),
                event(key='"true"'),
                event(time='"5.9"'),
            )
        ),
        **dict.fromkeys(
            (
                event()[:-1],
                event() + "}",
                event() * 2,
                event(', "a": 01.50'),
                "slow down",
            ),
            "not_json",
        ),
        **dict.fromkeys(("null", "7", f"[{event()}]", '"{}"'), "not_object"),
        **dict.fromkeys(
            (event(key="123"), event(key="1.50"), event(key='""'), '{"properties": 1}'),
            "missing_key",
        ),
        event(time='"soon"'): "invalid_sequence",
    }
    lines_df = create_lines_df(spark, [*reason_by_line, None, "", " \t\r\n"])
    assert rows(event_changes(lines_df), "line_id", "reject_reason") == list(
        enumerate(reason_by_line.values())
    )
    assert rows(parse_keyed_lines(lines_df).filter("time = 5"), "line_id") == [
        (index,) for index in range(5)
    ]


def test_custom_properties_preserve_raw_json_values(spark):
    raw_values = """1.50 12.0 1e3 -2.5E-7 -0 0.0001 12345678.5 0.12345678901234567890 123456789012345678901234567890 true
        {"b":1.10,"a":["😀","\\\\uD83D\\\\uDE00"]} ["x:1.50,"] {"b":1,"a":"😀"}""".split()
    lines_df = create_lines_df(
        spark, [event(f', "v" : {value} ') for value in [*raw_values, '"1.50"', "null"]]
    )
    actual = rows(
        event_changes(lines_df), "line_id", "properties.custom_properties['v']"
    )
    assert actual == list(enumerate([*raw_values, "1.50", None]))


def test_property_keys_are_case_sensitive_and_deduplicated(spark):
    lines_df = create_lines_df(
        spark,
        [event(', "$os": 7, "$OS": "a", "a.b": 1, "a.b": 1, "$screen_width": "90.70"')],
    )
    select_exprs = (
        "properties.`$os`",
        "properties.`$screen_width`",
        "sort_array(map_keys(properties.custom_properties))",
    )
    assert rows(event_changes(lines_df), *select_exprs) == [
        ("7", 90, ["$OS", "$insert_id", "a.b"])
    ]
