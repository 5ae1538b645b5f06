"""Exact substring deduplication of a corpus using a suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.arrays import bind_once, merge_spans
from sensorloom.llm.block_sort import pack, unpack
from sensorloom.llm.ragged import (
    CHUNK_BYTES,
    MULTIPLIER,
    Ragged,
    Texts,
    Words,
    sizes_to_bounds,
    sliding_uint64,
    map_texts,
)
from sensorloom.llm.suffix_array import rank_suffixes
from sensorloom.llm.tables import load, text_digest, text_or_empty, with_lookup
from sensorloom.operators.skew import salted_join, skew_join
from sensorloom.sources.scratch import materialize, materialize_steps

# Approximate minimum passages per block. Long passages are split to keep block sizes balanced.
_PASSAGES_PER_BLOCK = 32


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on duplicate 200-byte substrings and a hash of the kept bytes."""
    deduplicated = remove_repeats(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = 2**19,
    substrings_per_shard: int = 2**29,
) -> DataFrame:
    """Add ``removed_spans`` (start, end) and ``kept_bytes``, the ``text`` without those spans.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that
    also occurs at another position in any text, including the same one. All occurrences are
    removed, and span boundaries may split a multi-byte character. Spans are maximal, zero-based,
    end-exclusive byte ranges.

    Two lossless optimizations keep the suffix array small. Identical texts are indexed once and
    marked as duplicates, and provably unique substrings are skipped (see
    ``_find_candidate_regions``). Each task sorts about ``block_bytes`` suffixes at a time, using
    roughly 300 bytes of memory per suffix. Each suffix array holds about ``substrings_per_shard``
    suffixes; larger corpora are split into shards that are built in parallel.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are kept in full. Duplicate
    rows count as duplicate texts. Only the ``text`` column is used.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    texts = docs.select("text").where(F.octet_length("text") >= min_bytes)

    def find_candidates() -> DataFrame:
        return _find_candidate_regions(texts, min_bytes, substrings_per_shard)

    def find_spans() -> DataFrame:
        spans = _duplicate_text_spans(texts)
        regions = materialize_steps(spark, find_candidates)
        if not regions.isEmpty():
            stride = max(block_bytes // _PASSAGES_PER_BLOCK, min_bytes)
            passages = _extract_passages(texts, regions, min_bytes, stride)
            blocks = materialize_steps(
                spark, lambda: _pack_blocks(passages, min_bytes, block_bytes)
            )
            ranks = rank_suffixes(blocks.drop("origins"), min_bytes)
            spans = spans.union(
                _spans_from_tied_ranks(
                    ranks, blocks.select("block", "origins"), min_bytes
                )
            )
        merged = merge_spans(F.collect_list(F.struct("start", "end")))
        return spans.groupBy("digest").agg(merged.alias("spans"))

    joined = with_lookup(
        docs, "removed_spans", text_digest(), materialize_steps(spark, find_spans)
    )
    with_spans = joined.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    kept_bytes = bind_once(
        text_or_empty().cast("binary"),
        lambda data: _remove_spans(data, F.col("removed_spans")),
    )
    return with_spans.withColumn("kept_bytes", kept_bytes)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.length(data)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _duplicate_text_spans(texts: DataFrame) -> DataFrame:
    digests = texts.select(
        text_digest().alias("digest"), F.octet_length("text").alias("end")
    )
    duplicates = digests.groupBy("digest", "end").count().where("count > 1")
    return duplicates.selectExpr("digest", "0 AS start", "end")


def _find_candidate_regions(
    texts: DataFrame, min_bytes: int, substrings_per_shard: int
) -> DataFrame:
    """Return the ``regions`` where duplicate substrings may start, per ``text_key`` and ``shard``.

    Each substring has a content-defined anchor (minimizer) of half its length, usually shared with
    adjacent substrings. If an anchor occurs only once, its substrings are unique. Anchor hash
    collisions can only add false positives. The anchor is also the shard key, which guarantees
    that identical substrings are assigned to the same shard.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in _iter_chunks(batches, "text", CHUNK_BYTES):
            anchors, positions = _select_anchors(chunk, min_bytes)
            row_indices = anchors.owners
            offsets = (
                np.array([positions, anchors.starts, anchors.ends])
                - chunk.bounds[row_indices]
            )
            keys = [anchors.values.view(np.int64), batch["text_key"].take(row_indices)]
            names = ["anchor", "text_key", "at", "start", "end"]
            yield pa.record_batch([*keys, *offsets.astype(np.int32)], names)

    schema = "anchor long, text_key long, at int, start int, end int"
    anchors = materialize(_with_text_key(texts).mapInArrow(find_anchors, schema))
    is_shared = F.expr("min(text_key ^ at) != max(text_key ^ at) AS is_shared")
    n_strings = F.expr("sum(end - start) AS n_strings")
    shared_anchors = materialize(
        anchors.groupBy("anchor").agg(is_shared, n_strings).where("is_shared")
    )
    regions = merge_spans(F.collect_set(F.struct("start", "end"))).alias("regions")
    n_shards = (
        shared_anchors.agg(F.sum("n_strings")).first()[0] or 0
    ) // substrings_per_shard + 1
    shard = F.pmod("anchor", F.lit(n_shards)).alias("shard")
    candidates = salted_join(
        anchors.drop("at"), shared_anchors.select("anchor"), ["anchor"]
    )
    return candidates.groupBy("text_key", shard).agg(regions)


def _with_text_key(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_key", F.xxhash64("text"))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for batch in batches:
        offset = 0
        for chunk in Texts.of(batch[column]).chunks(chunk_bytes):
            yield batch.slice(offset, len(chunk)), chunk
            offset += len(chunk)


def _select_anchors(texts: Texts, min_bytes: int) -> tuple[Words, np.ndarray]:
    """Return the anchor hashes with their substring start ranges, and the anchor positions.

    Of the positions in a substring where an anchor fits, the one with the minimum hash of its
    first eight bytes is selected.
    """
    anchor_bytes = min_bytes // 2 + 1
    n_positions = min_bytes - anchor_bytes + 1
    window_size = 1
    min_hashes = sliding_uint64(texts.values) << np.uint64(8 * max(8 - anchor_bytes, 0))
    min_hashes *= MULTIPLIER
    # Keep the hash in the upper 32 bits and store the position in the lower 32 bits.
    min_hashes.view("<u4")[::2] = np.arange(len(min_hashes), dtype=np.uint32)
    while window_size < n_positions:
        step = min(window_size, n_positions - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step

    start_limits = texts.bounds[1:] - min_bytes + 1
    is_boundary = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
    is_boundary[texts.bounds[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[row_indices]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    row_indices = row_indices[in_bounds]

    positions = min_hashes[starts].astype(np.uint32).astype(np.int64)
    hashes = texts.hashes(positions, positions + anchor_bytes)
    return Words(hashes, np.searchsorted(starts, texts.bounds), starts, ends), positions


def _extract_passages(
    texts: DataFrame, regions: DataFrame, min_bytes: int, stride: int
) -> DataFrame:
    """Extract each distinct text's regions as ``data`` passages of up to ``stride`` substrings."""

    def split_region(data: Column, region: Column) -> Column:
        def build_passage(start: Column) -> Column:
            size = F.least(region.end - start, F.lit(stride)) + min_bytes - 1
            return F.struct(
                start.alias("start"), F.substring(data, start + 1, size).alias("data")
            )

        return F.transform(
            F.sequence(region.start, region.end - 1, F.lit(stride)), build_passage
        )

    region_passages = bind_once(
        F.col("text").cast("binary"),
        lambda data: F.transform("regions", lambda region: split_region(data, region)),
    )
    return (
        skew_join(_with_text_key(texts), regions, ["text_key"])
        .select(
            "shard",
            text_digest().alias("digest"),
            F.flatten(region_passages).alias("passages"),
        )
        .select("shard", "digest", F.inline_outer("passages"))
        .distinct()
    )


def _pack_blocks(passages: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    """Concatenate passages into blocks of ``symbols``, with their source locations in ``origins``.

    Each byte is encoded as its value plus one, and a zero sentinel terminates each passage so that
    matches cannot cross passage boundaries. Passages are sorted by minimum anchor hash, which
    co-locates most equal suffixes in one block so they can be combined before each shuffle.
    """

    def compute_min_anchor(chunk: Texts) -> pa.Array:
        anchors, _ = _select_anchors(chunk, min_bytes)
        return pa.array(
            np.minimum.reduceat(anchors.values.view(np.int64), anchors.bounds[:-1])
        )

    def concat_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in _iter_chunks(
            _split_batches_by_shard(batches), "data", block_bytes
        ):
            symbols = pack(np.insert(chunk.values + np.int16(1), chunk.bounds[1:], 0))
            origins = pa.ListArray.from_arrays([0, len(batch)], batch["origin"])
            block = {
                "shard": batch["shard"][:1],
                "symbols": [symbols],
                "origins": origins,
            }
            yield pa.record_batch(block)

    with_anchor = passages.withColumn(
        "anchor", map_texts(F.col("data"), compute_min_anchor, "long")
    )
    origin = F.struct("digest", "start", F.length("data").alias("size")).alias("origin")
    origins_ddl = "origins array<struct<digest: binary, start: int, size: int>>"
    return (
        materialize(with_anchor)
        .orderBy("shard", "anchor", "digest", "start")
        .select("shard", origin, "data")
        .mapInArrow(concat_passages, f"shard long, symbols binary, {origins_ddl}")
        .withColumn("block", F.monotonically_increasing_id())
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )


def _spans_from_tied_ranks(
    ranks: DataFrame, origins: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the byte spans covered by prefixes shared between adjacent suffix array entries."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_ranks, block_origins in zip(batch["ranks"], batch["origins"]):
                digests, starts, sizes = block_origins.values.flatten()
                starts = starts.to_numpy()
                sizes = sizes.to_numpy() + 1
                suffixes = Ragged(
                    unpack(block_ranks.as_py())[0], sizes_to_bounds(sizes)
                )
                run_starts, run_ends = suffixes.runs(suffixes.values & 1 == 1)
                passage_indices = (
                    np.searchsorted(suffixes.bounds, run_starts, "right") - 1
                )
                offsets = starts[passage_indices] - suffixes.bounds[passage_indices]
                spans = np.array(
                    [run_starts + offsets, run_ends + offsets + min_bytes - 1], np.int32
                )
                yield pa.record_batch(
                    [digests.take(passage_indices), *spans], ["digest", "start", "end"]
                )

    return ranks.join(origins, "block").mapInArrow(
        extract_spans, "digest binary, start int, end int"
    )
