"""Find record boundaries in WARC files that are read as independent byte ranges.

A reader that starts mid-file cannot distinguish a record from a payload that looks like one, such
as a nested WARC file. However, each record declares its length, which gives the offset of its
successor. The valid records are exactly those reachable through this chain from the start of the
file. In a compressed file each record is a gzip member, and its successor starts where
decompression ends.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.scratch import materialize

BLANK_LINE = b"\r\n\r\n"
GZIP_START = b"\x1f\x8b\x08"

_RECORD_START = re.compile(rb"\r\n\r\n(WARC/1\.[01])(?=\r\n)")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_READ_AHEAD_BYTES = 2**14
_READ_PAST_RANGE_BYTES = 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when the record chain does not span a file from start to end."""


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, given its ``path`` as listed by Spark."""
    filesystem, fs_path = FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(path, safe=":/@"))
    )
    return filesystem.open_input_file(fs_path)


def find_record_boundaries(
    spark: SparkSession, location: str, range_bytes: int, strict: bool
) -> DataFrame:
    """Return record ``boundaries`` for each ``file`` and ``range`` where a valid record starts."""
    files = (
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr("path AS file", "length")
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.where("length > 0").withColumn("range", F.explode(starts))
    scan_udf = F.arrow_udf(
        _scan_ranges, "array<struct<offset: long, successor: long, exit: long>>"
    )
    links = scan_udf("file", "length", "range", F.lit(range_bytes))
    scanned_ranges = materialize(spread(ranges).withColumn("links", links))

    hops = scanned_ranges.select("file", "range", F.inline("links")).drop("successor")
    max_hops = (files.agg(F.max("length")).first()[0] or 0) // range_bytes
    entries = materialize(
        hops.join(_find_range_entry_offsets(hops, max_hops), ["file", "offset"])
    )
    if strict:
        _validate_chains(files, entries)
    boundaries = F.arrow_udf(_trace_record_boundaries, "array<long>")(
        "links.offset", "links.successor", "offset"
    )
    reachable_ranges = scanned_ranges.join(entries, ["file", "range"])
    return reachable_ranges.select("file", "range", boundaries.alias("boundaries"))


def spread(ranges: DataFrame) -> DataFrame:
    """Repartition to one task per range; Spark would otherwise put these small rows in one task."""
    return ranges.repartitionByRange(max(ranges.count(), 1), "file", "range")


def _scan_ranges(
    files: pa.Array, lengths: pa.Array, starts: pa.Array, sizes: pa.Array
) -> pa.Array:
    """List each range's candidate records: offset, successor and where the chain exits the range."""

    def scan_range(path: str, length: int, start: int, size: int) -> list[tuple]:
        with open_file(path) as file:
            is_compressed = file.read(len(GZIP_START)) == GZIP_START
            find_candidates = (
                _compressed_candidates if is_compressed else _plain_candidates
            )
            candidates = [
                link for link in find_candidates(file, start, size) if link[1] <= length
            ]
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        pointers = _successor_indices(offsets, successors)
        for _ in range(len(pointers).bit_length()):
            pointers = pointers[pointers]
        return list(zip(offsets, successors, successors[pointers]))

    link_type = pa.struct(dict.fromkeys(("offset", "successor", "exit"), pa.int64()))
    range_columns = (column.to_pylist() for column in (files, lengths, starts, sizes))
    return pa.array(map(scan_range, *range_columns), pa.list_(link_type))


def _plain_candidates(
    file: pa.NativeFile, start: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, declared end) for headers in the range at file start or after a blank line."""
    base_offset = start - len(BLANK_LINE)
    file.seek(max(base_offset, 0))
    data = BLANK_LINE[: max(-base_offset, 0)] + file.read(size + _READ_AHEAD_BYTES)
    for match in _RECORD_START.finditer(data):
        pos = match.start(1)
        if base_offset + pos >= start + size:
            return
        while data.find(BLANK_LINE, pos) < 0 and (chunk := file.read(len(data))):
            data += chunk
        if end := _declared_record_end(data, pos):
            yield base_offset + pos, base_offset + end


def _declared_record_end(data: bytes, pos: int) -> int:
    """Return the declared end of the record at ``pos``, or 0 if no complete header declares it."""
    header_end = data.find(BLANK_LINE, pos)
    length_match = _CONTENT_LENGTH.search(data, pos, header_end + 2)
    return (
        header_end + int(length_match[1]) + 2 * len(BLANK_LINE) if length_match else 0
    )


def _compressed_candidates(
    file: pa.NativeFile, start: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, end) for each gzip member in the range that is empty or holds one record."""
    data = file.read_at(size + _READ_AHEAD_BYTES, start)

    def iter_chunks(pos: int) -> Iterator[memoryview]:
        buffer = memoryview(data)[pos:]
        while buffer:
            yield from (
                buffer[i : i + _READ_AHEAD_BYTES]
                for i in range(0, len(buffer), _READ_AHEAD_BYTES)
            )
            pos += len(buffer)
            buffer = memoryview(file.read_at(_READ_PAST_RANGE_BYTES, start + pos))

    for match in re.finditer(GZIP_START, data):
        if match.start() < size and (
            member_size := _gzip_member_size(iter_chunks(match.start()))
        ):
            yield start + match.start(), start + match.start() + member_size


def _gzip_member_size(chunks: Iterator[memoryview]) -> int:
    """Return the compressed size of the gzip member at the start of ``chunks``.

    Return 0 if the member is corrupt, or is neither empty nor exactly one record. Only the header
    is retained, so memory use does not depend on the decompressed size.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    header = b""
    declared_size = 0
    bytes_in = 0
    bytes_out = 0
    for chunk in chunks:
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            break
        bytes_in = bytes_in + len(chunk)
        bytes_out = bytes_out + len(decompressed)
        if BLANK_LINE not in header:
            header += decompressed
            declared_size = _declared_record_end(header, 0)
        if not b"WARC/1.".startswith(header[:7]) or (
            BLANK_LINE in header and bytes_out > declared_size
        ):
            break
        if decompressor.eof:
            return (
                bytes_in - len(decompressor.unused_data)
                if bytes_out == declared_size
                else 0
            )
    return 0


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own if the successor isn't in ``offsets``."""
    has_successor = np.isin(successors, offsets)
    return np.where(
        has_successor, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )


def _find_range_entry_offsets(hops: DataFrame, max_hops: int) -> DataFrame:
    """Find the ``offset`` at which the chain from the start of each ``file`` enters each range.

    Uses pointer jumping: each iteration doubles both the known chain length and the jump distance.
    """
    reachable = hops.where("offset = 0").select("file", "offset")
    candidate_entries = (
        hops.selectExpr("file", "exit AS offset").union(reachable).distinct()
    )
    jumps = hops.join(candidate_entries, ["file", "offset"]).drop("range")
    for _ in range(max_hops.bit_length()):
        jumps = materialize(jumps)
        next_offsets = reachable.join(jumps, ["file", "offset"]).select("file", "exit")
        reachable = materialize(reachable.union(next_offsets))
        next_jumps = jumps.selectExpr("file", "offset AS exit", "exit AS beyond")
        jumps = jumps.join(next_jumps, ["file", "exit"]).selectExpr(
            "file", "offset", "beyond AS exit"
        )
    return reachable


def _validate_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("file").agg(F.max("exit").alias("end"))
    corrupt = (
        files.join(chain_ends, "file", "left").fillna(0).where("end != length").first()
    )
    if corrupt:
        raise CorruptArchiveError(
            f"{corrupt.file} has no whole record at byte {corrupt.end}"
        )


def _trace_record_boundaries(
    offsets: pa.Array, successors: pa.Array, entries: pa.Array
) -> pa.Array:
    """Return each range's entry offset and the end offset of every record reachable from it."""

    def trace_range(
        starts: np.ndarray, ends: np.ndarray, entry_offset: int
    ) -> np.ndarray:
        pointers = _successor_indices(starts, ends)
        is_reachable = starts == entry_offset
        for _ in range(len(pointers).bit_length()):
            is_reachable[pointers[is_reachable]] = True
            pointers = pointers[pointers]
        return np.append(entry_offset, ends[is_reachable])

    range_columns = (
        column.to_numpy(zero_copy_only=False)
        for column in (offsets, successors, entries)
    )
    return pa.array(map(trace_range, *range_columns), pa.list_(pa.int64()))
