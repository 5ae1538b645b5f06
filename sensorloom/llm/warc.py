"""Write web pages as WARC 1.1 files, and read plain or gzipped WARC files in parallel."""

from __future__ import annotations

import gzip
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.tables import load, with_lookup
from sensorloom.llm.warc_chains import (
    BLANK_LINE,
    GZIP_START,
    CorruptArchiveError,
    open_file,
    spread,
    find_record_boundaries,
)
from sensorloom.sources.scratch import (
    materialize,
    materialize_steps,
    new_scratch_location,
)

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_GZIP_LEVEL = 6
_BATCH_BYTES = 2**23


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each record's payload size, digest and type."""
    location = new_scratch_location(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), location)

    is_revisit = F.col("record_type") == "revisit"
    declared_size = header_field("http_header", "Content-Length").cast("long")
    declared_digest = F.substring_index(
        header_field("header", "WARC-Payload-Digest"), ":", -1
    )
    digest = F.when(is_revisit, declared_digest).otherwise(base32_sha1(F.col("sha1")))
    records = read_warc(spark, location).withColumn("sha1", F.sha1("payload"))
    return records.select(
        header_field("header", "Page-ID").cast("long").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        header_field("header", "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = False,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` becomes a response record, and the others become revisit records that reference it
    instead of storing the payload. IDs are written to the ``Page-ID`` and ``Refers-To-Page-ID``
    fields. With ``compress``, each record is a separate gzip member, as in a ``.warc.gz`` file.

    A null ``html`` is written as an empty payload, and a null ``url`` or ``page_id`` omits that
    field. Line breaks in URLs are percent-encoded. Rows tied for the lowest ID are all responses;
    a row without an ID is a response only if no duplicate has an ID. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).alias("payload")
    pages = pages.select("page_id", "url", payload).withColumn(
        "content", F.sha2("payload", 256)
    )
    originals = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    pages = with_lookup(
        pages, "original", F.col("content"), materialize(originals.drop("copies"))
    )
    annotated_pages = pages.withColumns(
        {"original": F.nullif("original", "page_id"), "sha1": F.sha1("payload")}
    )
    record = _format_record(captured_at or datetime.now(timezone.utc))
    if compress:
        record = F.arrow_udf(_gzip_members, "binary")(record.cast("binary")).cast(
            "string"
        )
    separator = "\0" if compress else BLANK_LINE.decode()
    annotated_pages.select(record).write.text(
        location, lineSep=separator, compression="none"
    )


def read_warc(
    spark: SparkSession, location: str, *, range_bytes: int = 2**23, strict: bool = True
) -> DataFrame:
    """Read the records of the WARC files at ``location``, using one task per byte range.

    The columns are ``file``, ``offset``, ``record_type``, ``url``, ``header``, ``http_header``
    (null unless the record contains an HTTP message) and the binary ``payload``. Record-like data
    embedded in a payload is never returned as a record. A corrupt or truncated file raises
    ``CorruptArchiveError``; if ``strict`` is false, the records before the corruption are returned.

    Files may be uncompressed or gzipped per record, regardless of extension; ``offset`` is the
    byte position in the stored file. Multiple records gzipped as a single stream are not
    splittable and are treated as corrupt.
    """
    ranges = materialize_steps(
        spark, lambda: find_record_boundaries(spark, location, range_bytes, strict)
    )
    schema = "file string, offset long, header binary, block binary, first_blank int"
    records = spread(ranges).mapInArrow(partial(_read_records, strict), schema)

    is_http = F.lower(header_field("header", "Content-Type")).startswith(
        "application/http"
    )
    body = F.expr(f"substring(block, first_blank + {len(BLANK_LINE)} + 1)")
    return records.withColumn("header", F.col("header").cast("string")).select(
        "file",
        "offset",
        header_field("header", "WARC-Type").alias("record_type"),
        header_field("header", "WARC-Target-URI").alias("url"),
        "header",
        F.when(is_http, F.expr("string(substring(block, 1, first_blank))")).alias(
            "http_header"
        ),
        F.when(is_http, body).otherwise(F.col("block")).alias("payload"),
    )


def header_field(header_col: str, name: str) -> Column:
    """Return the first value of field ``name`` (case-insensitive) in ``header_col``, or null."""
    return F.get(
        F.regexp_extract_all(
            header_col, F.lit(rf"\r\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)")
        ),
        0,
    )


def base32_sha1(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32. Every ten hex digits map to eight characters."""
    groups = (
        F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    letters = string.ascii_uppercase
    return F.translate(digits, (string.digits + letters)[:32], letters + "234567")


def _format_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    blank_line = F.lit(BLANK_LINE.decode())
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    block = F.concat(F.lit(_HTTP_HEADER), F.octet_length("payload"), blank_line, body)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), blank_line, block)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit record can derive the ID of its response record."""
    hex_digest = F.md5(F.concat_ws(":", "content", page_id_col))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record as a gzip member, omitting the trailing zero byte the text writer adds.

    The text writer requires a separator, but commits files safely when tasks are retried. A gzip
    member ends with the most significant byte of its uncompressed size; if that byte is nonzero,
    an empty member is appended.
    """

    def compress_record(record: pa.Scalar) -> bytes:
        member = gzip.compress(record.as_py() + BLANK_LINE, _GZIP_LEVEL, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    return pa.array(map(compress_record, records), pa.binary())


def _read_records(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = ("file", "offset", "header", "block", "first_blank")
    schema = pa.schema(
        zip(names, (pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.int32()))
    )
    records, buffered_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        for offset, record in _iter_file_records(
            row["file"], row["boundaries"], strict
        ):
            header, _, block = record.partition(BLANK_LINE)
            first_blank = block.find(BLANK_LINE) % (len(block) + 1)
            records.append((row["file"], offset, header, block, first_blank))
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*records)), schema)
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema)


def _iter_file_records(
    path: str, boundaries: list[int], strict: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, bytes) for each record between the boundaries, minus its final blank line."""
    base_offset = boundaries[0]
    with open_file(path) as file:
        data = file.read_at(boundaries[-1] - base_offset, base_offset)
    for start, end in pairwise(boundaries):
        raw_bytes = data[start - base_offset : end - base_offset]
        record = (
            gzip.decompress(raw_bytes)
            if raw_bytes.startswith(GZIP_START)
            else raw_bytes
        )
        if record.endswith(BLANK_LINE):
            yield start, record.removesuffix(BLANK_LINE)
        elif record and strict:
            raise CorruptArchiveError(f"{path} has no whole record at byte {start}")
        elif record:
            return
