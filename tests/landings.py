"""Helpers for populating test landing zones. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
import math
import os
import random
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingestlib.sources.schemas import LANDING_SCHEMAS

FETCHED_AT = datetime(2025, 2, 1, tzinfo=timezone.utc)

# These columns are set by the ingestion process itself, so they are never fuzzed.
_METADATA_COLUMNS = set(
    """line_id row_id page_id request_id search_id write_id event_id project_id cohort_id sync_id sync_no page_no
    fetched_at written_at generated_timestamp from_date to_date http_status source_name resource account request_url
    object_type property_name place_id query_id table_name landed_in ingestion_type primary_keys cursor_field""".split()
)
_JSON_COLUMNS = {"line", "body", "properties", "associations"}
_EDGE_CASE_STRINGS = (
    *("", " ", "Äß 😀", "a, b", "{x}", "`a`.$b", "tab\there", 'q"\\', "OK ", "null"),
    *(
        "2025-02-30T00:00:00Z",
        "2025-02-01T24:00:00Z",
        "1969-12-31T23:59:59Z",
        "2025-02-01T00:00:00Z\n",
    ),
)
_EDGE_CASE_INTEGERS = (0, 1, -1, -10, 2**40)
_EDGE_CASE_DOUBLES = (
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    90.0,
    -180.0,
    180.0,
    1e6,
    -1.0,
)
_EDGE_CASE_JSON = (
    *(
        None,
        True,
        False,
        0,
        7,
        -3.9,
        2**70,
        "7",
        " 7 ",
        "-3.9",
        "1e5",
        "1.5e3",
        "12d",
        "NaN",
        "true",
        "{}",
        "[1]",
    ),
    *(
        [],
        [None],
        [1, "a"],
        [{}],
        {},
        {"a": None},
        {"a": [1], "id": "x"},
        *_EDGE_CASE_STRINGS,
    ),
)


class Landing:
    """A landing directory whose files are written with increasing modification times."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self._files = 0

    def add(self, table: str, rows: Iterable[dict[str, Any]] = ()) -> None:
        """Write rows as a single Parquet file; omitted columns other than ``fetched_at`` are NULL."""
        schema = to_arrow_schema(StructType.fromDDL(LANDING_SCHEMAS[table]))
        self._files += 1
        file = Path(self.path, f"{table}.parquet", f"part-{self._files:04d}.parquet")
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(
                [{"fetched_at": FETCHED_AT, **row} for row in rows], schema
            ),
            file,
        )
        os.utime(file, (FETCHED_AT.timestamp() + self._files,) * 2)


def read_landed_rows(folder: str, table: str) -> list[dict[str, Any]]:
    """Read a landing table as a list of dicts."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def page(page_id: int, resource: str, body: Any, **columns: Any) -> dict[str, Any]:
    """Build an ``api_pages`` row, defaulting to a successful first page for a repository."""
    defaults = {
        "source_name": "code",
        "account": "octo/cat",
        "sync_id": 1,
        "page_no": 1,
        "http_status": 200,
    }
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        **defaults,
        "request_url": f"url-{page_id}",
        "page_id": page_id,
        "resource": resource,
        "body": text,
        **columns,
    }


def place(
    number: int, latitude: float, longitude: float, **columns: Any
) -> dict[str, Any]:
    """Build a ``place_snapshots`` row, defaulting to the first snapshot."""
    location = {"latitude": latitude, "longitude": longitude}
    return {
        "row_id": number,
        "sync_no": 1,
        "place_id": f"p{number}",
        "location": location,
        **columns,
    }


def geocode(
    number: int, address: str, latitude: float = 0, longitude: float = 0
) -> dict[str, Any]:
    """Build a ``geocode_responses`` row with a single result matching the requested address."""
    geometry = {"location": {"lat": latitude, "lng": longitude}}
    result = {
        "place_id": f"g{number}",
        "formatted_address": address,
        "geometry": geometry,
    }
    return {
        "request_id": number,
        "address": address,
        "status": "OK",
        "results": [result],
    }


def damaged(
    table: str, rows: Iterable[dict[str, Any]], seed: int, share: float = 0.05
) -> list[dict[str, Any]]:
    """Replace a ``share`` of values, at any depth, with NULLs or edge cases. Duplicate rows remain identical."""
    protected_columns = _METADATA_COLUMNS | (
        {"status"} if table.endswith("_responses") else set()
    )
    result = []
    for row in rows:
        rng = random.Random(f"{seed} {row}")
        fuzzed_row = dict(row)
        for name in (name for name in row if name not in protected_columns):
            fuzzed_row[name] = (
                _fuzz_json_text if name in _JSON_COLUMNS else _fuzz_value
            )(row[name], rng, share)
        result.append(fuzzed_row)
    return result


def _fuzz_value(value: Any, dice: random.Random, share: float) -> Any:
    if dice.random() < share:
        choices = {
            str: _EDGE_CASE_STRINGS,
            int: _EDGE_CASE_INTEGERS,
            float: _EDGE_CASE_DOUBLES,
            list: ([],),
        }.get(type(value), (None,))
        return dice.choice((None, dice.choice(choices)))
    if isinstance(value, dict):
        return {name: _fuzz_value(item, dice, share) for name, item in value.items()}
    return (
        [_fuzz_value(item, dice, share) for item in value]
        if isinstance(value, list)
        else value
    )


def _fuzz_json_text(text: str | None, dice: random.Random, share: float) -> str | None:
    if text and dice.random() < share:
        return dice.choice(
            (
                None,
                "",
                text[:-1],
                f"{text} x",
                f"{text},{text}",
                f"{text}]",
                f"[{text}]",
                f" {text}\n",
            )
        )
    try:
        return json.dumps(
            _fuzz_json(json.loads(text), dice, share), ensure_ascii=dice.random() < 0.5
        )
    except (TypeError, ValueError):
        return text


def _fuzz_json(value: Any, dice: random.Random, share: float) -> Any:
    if dice.random() < share:
        return dice.choice(_EDGE_CASE_JSON)
    if isinstance(value, dict):
        return {
            key: _fuzz_json(item, dice, share)
            for key, item in value.items()
            if dice.random() > share / 3
        }
    return (
        [_fuzz_json(item, dice, share) for item in value]
        if isinstance(value, list)
        else value
    )
