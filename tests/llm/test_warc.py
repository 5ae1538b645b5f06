"""Tests for WARC reading and writing. All archives are synthetic; some are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime

import duckdb
import pytest

from sensorloom.llm.warc import header_field, read_warc, warc_round_trip, write_warc
from sensorloom.llm.warc_chains import CorruptArchiveError
from sensorloom.sqltext import build_statement
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: str, stated_length: int | None = None) -> str:
    length = len(block.encode()) if stated_length is None else stated_length
    return f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:{length:6}\r\n\r\n{block}\r\n\r\n"


def stored_member(block: bytes) -> bytes:
    """Build a WARC record as an uncompressed gzip member, so its block appears verbatim."""
    record_bytes = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(block),
        block,
    )
    return gzip.compress(record_bytes, compresslevel=0)


def read_payloads(spark, path, **kwargs) -> list[str]:
    rows = read_warc(spark, str(path), **kwargs).orderBy("file", "offset").collect()
    return [row.payload.decode() for row in rows]


@pytest.mark.parametrize("range_bytes", [97, 2**20])
def test_ignores_records_nested_in_payloads(spark, tmp_path, range_bytes):
    nested_archive = record("one") + record(record("two")) + record("three")
    shared_terminator_block = "\r\n\r\n" + record("tail").removesuffix("\r\n\r\n")
    overlapping_record = record("", stated_length=4 + len(record("é")))
    blocks = ["", nested_archive, shared_terminator_block, overlapping_record, "é"]
    blocks.append(record("", stated_length=99_999))
    crawl_dir = tmp_path / "crawl #1 100%"
    crawl_dir.mkdir()
    for name, content in (("a", blocks), ("b", []), ("c", blocks[::-1])):
        (crawl_dir / f"{name}.warc").write_bytes("".join(map(record, content)).encode())
    assert (
        read_payloads(spark, crawl_dir, range_bytes=range_bytes)
        == blocks + blocks[::-1]
    )


def test_corrupt_file_raises_if_strict_else_returns_leading_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes((record("one") + record("two")[:-6]).encode())
    (tmp_path / "wrong.warc").write_bytes(
        (record("1") + record("2", 5) + record("3")).encode()
    )
    with pytest.raises(CorruptArchiveError, match="no whole record"):
        read_payloads(spark, tmp_path)
    assert read_payloads(spark, tmp_path, strict=False) == ["one", "1"]


@pytest.mark.parametrize("range_bytes", [997, 2**20])
def test_ignores_gzip_members_nested_in_payloads(spark, tmp_path, range_bytes):
    nested_archive = stored_member(b"one") * 30 + stored_member(stored_member(b"two"))
    blocks = [
        b"",
        nested_archive,
        b"\x1f\x8b\x08" * 50,
        generate_text(1, 4_000).encode(),
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(stored_member, blocks)))
    (tmp_path / "b.warc").write_bytes(record("plain").encode())
    rows = read_warc(spark, str(tmp_path), range_bytes=range_bytes).collect()
    assert [row.payload for row in sorted(rows)] == [*blocks, b"plain"]


def test_detects_corrupt_and_unsplittable_gzip_files(spark, tmp_path):
    member_one = stored_member(b"one")
    member_two = stored_member(b"two")
    (tmp_path / "cut.warc.gz").write_bytes(member_one + member_two[:-1])
    (tmp_path / "flipped.warc.gz").write_bytes(
        member_two + member_one.replace(b"one", b"eno") + member_two
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(2 * record("three").encode())
    )
    with pytest.raises(CorruptArchiveError, match="no whole record at byte 0"):
        read_payloads(spark, tmp_path / "whole.warc.gz")
    assert read_payloads(spark, tmp_path, strict=False) == ["one", "two"]


def test_gzip_output_decompresses_to_uncompressed_output(spark, tmp_path):
    sizes = [1, 2**24, 5]
    pages_df = spark.createDataFrame(
        enumerate(sizes), "page_id long, size int"
    ).coalesce(1)
    pages_df = pages_df.selectExpr("page_id", "'u' AS url", "repeat('x', size) AS html")
    for name, compress in (("plain", False), ("packed", True)):
        write_warc(
            pages_df,
            str(tmp_path / name),
            captured_at=datetime(2024, 1, 1),
            compress=compress,
        )
    compressed, uncompressed = (
        file.read_bytes() for file in sorted(tmp_path.glob("*/part-*"))
    )
    assert (
        hashlib.sha1(gzip.decompress(compressed)).digest()
        == hashlib.sha1(uncompressed).digest()
    )
    sizes_df = read_warc(spark, str(tmp_path / "packed")).selectExpr(
        "offset", "length(payload)"
    )
    assert [size for _, size in sorted(sizes_df.collect())] == sizes


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        record("inner") * 2,
        "\r\n\r\n",
        generate_text(1, 30_000),
    ]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (None, None, "anonymous"),
        (-1, "a\r\n\r\nWARC/1.1", "b"),
        (-2, "x" * 70_000, "c"),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    write_warc(pages_df, str(tmp_path / "out"), compress=compress)
    records_df = read_warc(spark, str(tmp_path / "out"), range_bytes=30_000)
    page_id = header_field("header", "Page-ID").cast("long")
    rows[-2] = (-1, "a%0D%0A%0D%0AWARC/1.1", "b")
    assert_same_rows(
        to_tuples(records_df.select(page_id, "url", records_df.payload.cast("string"))),
        rows,
    )


def test_small_payloads_skip_deduplication_and_revisits_reference_response(
    spark, tmp_path
):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (4, "u", "large"), (3, "u", "large")]
    write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=5,
    )
    header_names = ("Page-ID", "WARC-Record-ID", "WARC-Refers-To")
    header_cols = (header_field("header", name) for name in header_names)
    actual = sorted(
        to_tuples(
            read_warc(spark, str(tmp_path / "out")).select(*header_cols, "payload")
        )
    )
    expected = [(None, b"tiny"), (None, b"tiny"), (None, b"large"), (actual[2][1], b"")]
    assert [row[2:] for row in actual] == expected


def test_duplicate_payloads_reference_lowest_page_id(spark, tmp_path, either_join):
    def build_row(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, len(html.encode()), digest, record_type, refers_to

    pages = [
        (5, "é"),
        (3, "é"),
        (3, "é"),
        (None, "é"),
        (7, None),
        (8, ""),
        (9, "alone"),
    ]
    rows = [(page_id, "u", html, "not the payload") for page_id, html in pages]
    pages_df = spark.createDataFrame(rows, f"{PAGES_SCHEMA}, payload string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        build_row(5, "é", 3),
        build_row(3, "é"),
        build_row(3, "é"),
        build_row(None, "é", 3),
    ]
    expected += [build_row(7, ""), build_row(8, "", 7), build_row(9, "alone")]
    assert_same_rows(to_tuples(warc_round_trip(spark, str(tmp_path))), expected)


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_payloads(spark, tmp_path / "out") == []


def test_round_trip_matches_reference_sql_on_stored_pages(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus}/pages.parquet'")
        expected = connection.sql(build_statement("warc_round_trip")).to_arrow_table()
    actual = warc_round_trip(spark, corpus).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))
