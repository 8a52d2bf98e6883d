"""Test WARC archives by reading them through their index and with a standard Zstandard reader."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from ingestlib.llm import queries
from ingestlib.llm.warc import read_archive, write_archive
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    prose,
    read_sample_rows,
)

PAGES = "page_id bigint, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def parse_warc_records(bundle_path: Path) -> list[dict[bytes, bytes]]:
    data = (
        zstandard.ZstdDecompressor()
        .stream_reader(bundle_path.read_bytes(), read_across_frames=True)
        .read()
    )
    records = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        records.append(dict(re.findall(rb"\r\n([\w-]+): ([^\r]*)", header)))
        length = int(records[-1][b"Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and data[length : length + 4] == b"\r\n\r\n"
        )
        data = data[length + 4 :]
    return records


def test_edge_case_pages_round_trip(spark, tmp_path, separate_partitions):
    pages = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in edge_case_documents()
    ]
    pages += [
        (900, None, "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n"),
        (901, "https://example.org/ä b\r\nX: y", "a"),
    ]
    archive_dir = tmp_path / "archive"
    write_archive(
        create_documents_df(spark, pages, PAGES),
        str(archive_dir),
        frame_bytes=2000,
        bundle_bytes=3000,
    )
    records = read_archive(spark, str(archive_dir)).collect()

    payloads = {row.record_id: row.payload for row in records}
    actual = [
        (
            row.page_id,
            payloads[row.refers_to or row.record_id].decode(),
            row.payload_digest,
        )
        for row in records
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (page_id, html or "", digest(html)) for page_id, _, html in pages
    )
    assert sum(row.record_type == "response" for row in records) == len(
        {html or "" for *_, html in pages}
    )
    urls = {row.page_id: row.url for row in records}
    assert (urls[1], urls[900]) == ("https://example.org/1", None)
    assert urls[901] == "https://example.org/%C3%A4%20b%0D%0AX:%20y"

    bundles = [
        parse_warc_records(bundle_path)
        for bundle_path in (archive_dir / "bundles").iterdir()
    ]
    assert len(bundles) > 2 and all(
        bundle[0][b"WARC-Type"] == b"warcinfo" for bundle in bundles
    )
    assert sorted(
        record[b"WARC-Record-ID"].decode()
        for bundle in bundles
        for record in bundle[1:]
    ) == sorted(payloads)


def test_deduplication_keeps_largest_page_id_as_response(spark, tmp_path):
    pages = [
        (1, "same"),
        (7, "same"),
        (7, "same"),
        (None, "same"),
        (2, None),
        (3, ""),
        (4, "own"),
    ]
    pages_df = create_documents_df(
        spark, [(page_id, "u", html) for page_id, html in pages], PAGES
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(
        queries.archived_pages(spark, str(tmp_path)).drop("payload_digest")
    ) == [
        (None, 4, "revisit", 7),
        (1, 4, "revisit", 7),
        (2, 0, "revisit", 3),
        (3, 0, "response", None),
        (4, 3, "response", None),
        (7, 4, "response", None),
        (7, 4, "revisit", 7),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    small = [(1, "u", "abc"), (1, "u", "abc"), (2, "u", "abc")]
    large = [(3, "u", "abcd"), (4, "u", "abcd")]
    pages_df = create_documents_df(spark, small + large, PAGES)
    write_archive(pages_df, str(tmp_path / "archive"), min_revisit_bytes=4)
    assert rows(
        read_archive(spark, str(tmp_path / "archive")).filter(
            "record_type = 'revisit'"
        ),
        "page_id",
    ) == [(3,)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages_df, str(tmp_path / "archive"))


def test_index_lookup_reads_only_matching_frame(spark, tmp_path):
    pages_df = create_documents_df(
        spark, [(page_id, "u", prose(page_id, 100)) for page_id in range(30)], PAGES
    )
    index_df = write_archive(pages_df, str(tmp_path / "archive"), frame_bytes=3000)
    (bundle_path,) = (tmp_path / "archive" / "bundles").iterdir()
    data = bundle_path.read_bytes()
    num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
    assert (num_frames - 1, descriptor, magic) == (
        *rows(index_df, "max(frame)")[0],
        0,
        0x8F92EAB1,
    ) and 5 < num_frames < 15

    # Simulate corruption in the first frame.
    bundle_path.write_bytes(data[:100] + bytes(20) + data[120:])
    last_page_df = read_archive(
        spark, str(tmp_path / "archive"), index_df.filter("page_id = 29")
    )
    assert rows(last_page_df, "page_id", "string(payload)") == [(29, prose(29, 100))]
    with pytest.raises(PythonException):
        read_archive(spark, str(tmp_path / "archive")).collect()


def test_empty_table(spark, tmp_path):
    assert (
        write_archive(
            create_documents_df(spark, [], PAGES), str(tmp_path / "archive")
        ).collect()
        == []
    )
    assert read_archive(spark, str(tmp_path / "archive")).collect() == []


def test_sample_pages(spark, small_tables):
    pages = read_sample_rows(small_tables, "pages", "page_id", "html")
    actual = rows(
        queries.archived_pages(spark, small_tables),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == sort_nulls_first(
        (page_id, len(html.encode()), digest(html)) for page_id, html in pages
    )
