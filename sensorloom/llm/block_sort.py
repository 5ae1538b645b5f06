"""Distributed ranking of records that are too small and numerous to shuffle as individual rows.

Each row stores a block of records as a compressed integer matrix. Blocks are sorted locally and
range-partitioned on sampled splitters. Spark shuffles the slices by range to rank them, then
shuffles the ranks back to their blocks. Records are deduplicated within each block before the
shuffle, so frequent values do not cause skew. Shards are ranked independently, in the same jobs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from sensorloom.operators.groups import downcast_large_types
from sensorloom.operators.skew import lookup_join

# Extracts the records from a block row, as one array per field.
RecordExtractor = Callable[[dict], list[np.ndarray]]
# Returns the number of smaller records for each record (a column of the matrix).
RankFunction = Callable[[np.ndarray], np.ndarray]

_SAMPLES_PER_BLOCK = 32
# Ranking targets data with repeated records, so only a fraction of each block is shuffled.
_BLOCKS_PER_RANGE = 3
_SLICE_SCHEMA = "shard long, block long, range long, is_recipe boolean, data binary"


def pack(numbers: np.ndarray) -> bytes:
    """Compress a matrix or vector of non-negative integers, grouping bytes by significance."""
    matrix = np.ascontiguousarray(np.atleast_2d(numbers), "<i8")
    n_rows = len(matrix)
    width = max(1, (int(matrix.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, 8)[:, :, :width].transpose(0, 2, 1)
    )
    return bytes([n_rows, width]) + zstandard.compress(
        np.ascontiguousarray(planes).ravel(), 1
    )


def unpack(data: bytes) -> np.ndarray:
    """Decompress the output of ``pack``. A vector is returned as a single-row matrix."""
    n_rows, width = data[:2]
    planes = np.frombuffer(zstandard.decompress(data[2:]), np.uint8).reshape(
        n_rows, width, -1
    )
    matrix = np.zeros((n_rows, planes.shape[2], 8), np.uint8)
    for byte in range(width):
        matrix[:, :, byte] = planes[:, byte]
    return matrix.view("<i8")[:, :, 0]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, since each holds an entire block."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def lexicographic(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Rank records by the first field, then the second, and so on. Implements ``RankFunction``.

    As many leading fields as fit are packed into one integer sort key. Each remaining field sorts
    only the groups of ties that it breaks.
    """
    fields = deque(map(_compact_ranks, fields))
    key = 0
    n_keys = 1
    while fields and n_keys * (n_values := int(fields[0].max(initial=0)) + 1) < 2**63:
        key *= n_values
        key += fields.popleft()
        n_keys *= n_values
    ranks = _min_ranks(key)
    for field in fields:
        group_value = np.empty_like(field)
        needs_tiebreak = np.zeros(len(field), bool)
        group_value[ranks] = field
        needs_tiebreak[ranks[group_value[ranks] != field]] = True
        tied = np.flatnonzero(needs_tiebreak[ranks])
        tied_ranks = ranks[tied]
        field_ranks = _min_ranks(field[tied])
        ranks[tied] += _min_ranks(tied_ranks * len(tied) + field_ranks) - _min_ranks(
            tied_ranks
        )
    return ranks


def rank_records(
    blocks: DataFrame, extract_records: RecordExtractor, rank_fn: RankFunction
) -> DataFrame:
    """Return the packed ``ranks`` of the records in each ``block``, ranked within their ``shard``.

    Ranks preserve order and equality but are not consecutive. A rank is odd if its record has a
    duplicate. A record with a zero in any field is invalid and gets rank 0.
    A task holds no more than about three blocks' worth of records at a time.
    """

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield _range_partition_block(row, extract_records(row), rank_fn)

    def rank_range(slices: pa.Table) -> pa.Table:
        index_rows, record_rows = _split_indices_and_records(slices)
        if not len(record_rows):
            return index_rows
        matrices = list(map(unpack, record_rows["data"].to_pylist()))
        ends = np.cumsum([matrix.shape[1] for matrix in matrices])
        local_ranks = rank_fn(np.hstack(matrices))
        ranks = (
            record_rows["range"][0].as_py() << 32
            | (local_ranks + 1) << 1
            | _is_tied(local_ranks)
        )
        return pa.concat_tables(
            [index_rows, _with_packed_data(record_rows, np.split(ranks, ends[:-1]))]
        )

    def assemble_block_ranks(slices: pa.Table) -> pa.Table:
        index_rows, rank_rows = _split_indices_and_records(slices)
        inverse_indices = unpack(index_rows["data"][0].as_py())[0]
        range_ranks = map(unpack, rank_rows.sort_by("range")["data"].to_pylist())
        distinct_ranks = np.hstack([[[0]], *range_ranks])[0]
        distinct_ranks[1:] |= np.bincount(inverse_indices)[1:] > 1
        return _with_packed_data(index_rows, [distinct_ranks[inverse_indices]])

    with_splitters = lookup_join(
        blocks, _compute_range_bounds(blocks, extract_records, rank_fn), ["shard"]
    )
    by_range = with_splitters.mapInArrow(partition_blocks, _SLICE_SCHEMA).groupBy(
        "shard", "range"
    )
    by_block = by_range.applyInArrow(rank_range, _SLICE_SCHEMA).groupBy("block")
    return by_block.applyInArrow(assemble_block_ranks, _SLICE_SCHEMA).selectExpr(
        "shard", "block", "data AS ranks"
    )


def _compute_range_bounds(
    blocks: DataFrame, extract_records: RecordExtractor, rank_fn: RankFunction
) -> DataFrame:
    """Sample each ``shard`` and return its splitters: the packed records where its ranges begin."""

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            fields, rng = extract_records(row), np.random.default_rng(row["block"])
            valid_indices = _valid_record_indices(fields)
            sampled = (
                rng.choice(valid_indices, _SAMPLES_PER_BLOCK)
                if len(valid_indices)
                else valid_indices
            )
            data = pack(np.array([field[sampled] for field in fields]))
            yield pa.record_batch({"shard": [row["shard"]], "data": [data]})

    def select_splitters(rows: pa.Table) -> pa.Table:
        samples = np.hstack(list(map(unpack, rows["data"].to_pylist())))
        step = _SAMPLES_PER_BLOCK * _BLOCKS_PER_RANGE
        return _with_packed_data(
            rows[:1], [samples[:, np.argsort(rank_fn(samples))[step::step]]]
        )

    schema = "shard long, data binary"
    splitters = (
        blocks.mapInArrow(sample_records, schema)
        .groupBy("shard")
        .applyInArrow(select_splitters, schema)
    )
    return splitters.withColumnRenamed("data", "splitters")


def _valid_record_indices(fields: list[np.ndarray]) -> np.ndarray:
    return np.flatnonzero(reduce(np.logical_and, (field != 0 for field in fields)))


def _range_partition_block(
    row: dict, fields: list[np.ndarray], rank_fn: RankFunction
) -> pa.RecordBatch:
    """Deduplicate a block's records and partition them by range.

    An extra row, flagged ``is_recipe``, holds the one-based inverse indices that map each original
    record to its distinct record.
    """
    valid_indices = _valid_record_indices(fields)
    splitters = unpack(row["splitters"])
    records = np.pad(splitters, ((0, 0), (len(valid_indices), 0)), "empty")
    for field, dest in zip(fields, records):
        field.take(valid_indices, out=dest[: len(valid_indices)], mode="clip")
    ranks, splitter_ranks = np.split(rank_fn(records), [len(valid_indices)])
    index_by_rank = np.full(records.shape[1], -1)
    index_by_rank[ranks] = np.arange(len(ranks))
    has_record = index_by_rank >= 0
    dense_ranks = np.cumsum(has_record) - has_record
    inverse_indices = np.zeros_like(fields[0])
    inverse_indices[valid_indices] = dense_ranks[ranks] + 1
    partitions = np.split(
        records.take(index_by_rank[has_record], axis=1),
        dense_ranks[splitter_ranks],
        axis=1,
    )

    slices = [
        (range_id, False, part) for range_id, part in enumerate(partitions) if part.size
    ]
    range_ids, is_index_row, matrices = zip(
        *slices, (row["block"], True, inverse_indices)
    )
    block_keys = {name: [row[name]] * len(range_ids) for name in ("shard", "block")}
    data = list(map(pack, matrices))
    return pa.record_batch(
        {**block_keys, "range": range_ids, "is_recipe": is_index_row, "data": data}
    )


def _with_packed_data(rows: pa.Table, matrices: Iterable[np.ndarray]) -> pa.Table:
    return rows.drop_columns("data").append_column("data", [list(map(pack, matrices))])


def _split_indices_and_records(slices: pa.Table) -> tuple[pa.Table, pa.Table]:
    slices = downcast_large_types(slices)
    return slices.filter(slices["is_recipe"]), slices.filter(
        pc.invert(slices["is_recipe"])
    )


def _is_tied(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks)[ranks] > 1


def _min_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each key, giving tied keys their minimum rank."""
    ranks = np.zeros(len(keys), np.int64)
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) < 2 ** (63 - index_bits):
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        packed_keys = np.sort(keys << index_bits | np.arange(len(keys)))
        sort_indices = packed_keys & (2**index_bits - 1)
        sorted_keys = packed_keys >> index_bits
    else:
        sort_indices = np.argsort(keys)
        sorted_keys = keys.take(sort_indices)
    run_starts = np.arange(1, len(keys)) * (sorted_keys[1:] != sorted_keys[:-1])
    ranks[sort_indices[1:]] = np.maximum.accumulate(run_starts)
    return ranks


def _compact_ranks(field: np.ndarray) -> np.ndarray:
    """Map ranks to smaller integers in the same order, as most of their low 32 bits are unused."""
    if field.max(initial=0) < 2**32:
        return field
    compacted = field >> 32
    low_bits = field.astype(np.uint32)
    compacted -= compacted.min()
    compacted *= int(low_bits.max()) + 1
    compacted += low_bits
    return compacted
