"""Distributed suffix array construction using DC3, the difference cover {1, 2} modulo 3.

Implements the algorithm of Kärkkäinen, Sanders and Burkhardt ("Linear work suffix array
construction", 2006), with every sort distributed. Suffixes are ordered by their first ``depth``
symbols only. Each recursion level divides the depth by three, so the number of levels is
independent of the data. Suffixes tie if and only if their first ``depth`` symbols are equal.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from sensorloom.llm.block_sort import lexicographic, rank_records, unpack
from sensorloom.sources.scratch import materialize, materialize_steps

# Sort prefixes directly up to this depth, where they are no larger than the merge step's records.
_DIRECT_DEPTH = 7


def rank_suffixes(blocks: DataFrame, depth: int) -> DataFrame:
    """Compute each shard's inverse suffix array from materialized (shard, block, symbols) rows.

    Returns the packed ``ranks`` of all suffixes in each ``block``, ranked within their shard. A
    rank is odd if the suffix shares its first ``depth`` symbols with an adjacent suffix array
    entry. Symbol 0 terminates a string, and suffixes shorter than ``depth`` get rank 0.
    """
    if depth <= _DIRECT_DEPTH:
        return rank_records(blocks, partial(_prefix_records, depth), lexicographic)

    def rank_sample() -> DataFrame:
        triple_ranks = rank_records(
            blocks, partial(_sampled_triples, depth), lexicographic
        )
        reduced = materialize(triple_ranks.withColumnRenamed("ranks", "symbols"))
        sample_ranks = materialize(
            rank_suffixes(reduced, _recursive_prefix_length(depth))
        )
        return blocks.join(sample_ranks.drop("shard"), "block")

    with_sample_ranks = materialize_steps(blocks.sparkSession, rank_sample)
    return rank_records(
        with_sample_ranks, partial(_suffix_records, depth), _merge_suffix_ranks
    )


def _recursive_prefix_length(depth: int) -> int:
    """Return how many triples fit in ``depth``, reserving two symbols to reach a sampled suffix."""
    return (depth - 2) // 3


def _pad_symbols(row: dict, depth: int) -> tuple[np.ndarray, int]:
    symbols = unpack(row["symbols"])[0]
    return np.pad(symbols, (0, depth + 5)), len(symbols)


def _prefix_records(depth: int, row: dict) -> list[np.ndarray]:
    symbols, length = _pad_symbols(row, depth)
    return [symbols[offset : offset + length] for offset in range(depth)]


def _sampled_triples(depth: int, row: dict) -> list[np.ndarray]:
    """Return the triples at positions 1, 4, 7, ... followed by those at 2, 5, 8, ...

    Both halves extend into the padding so that each ends with a rank 0 sentinel.
    """
    symbols, length = _pad_symbols(row, depth)
    strided = [symbols[start : start + length + 1 : 3] for start in range(1, 5)]
    return [np.concatenate(strided[offset : offset + 2]) for offset in range(3)]


def _suffix_records(depth: int, row: dict) -> list[np.ndarray]:
    """Build the records needed to compare any two suffixes.

    Each record holds the suffix's residue (1 to 3), its first two symbols, the ranks of the next
    sampled suffixes at 1 and 2 modulo 3, and the trailing symbols of its prefix, which those
    ranks may not cover.
    """
    symbols, length = _pad_symbols(row, depth)
    mod1_ranks, mod2_ranks = (
        np.repeat(half, 3) for half in np.split(unpack(row["ranks"])[0], 2)
    )
    offsets = (0, 1, *range(3 * _recursive_prefix_length(depth), depth))
    first, second, *trailing = (symbols[offset : offset + length] for offset in offsets)
    residues = np.tile([3, 1, 2], length // 3 + 1)[:length]
    return [
        residues,
        first,
        second,
        mod1_ranks[1 : length + 1],
        mod2_ranks[:length],
        *trailing,
    ]


def _merge_suffix_ranks(records: np.ndarray) -> np.ndarray:
    """Return the number of lexicographically smaller suffixes for each suffix.

    For any two distinct residues, a shift of at most two maps one to 1 and the other to 2 modulo 3,
    where the sample ranks determine the order. Merging each pair of residue classes this way
    counts all smaller suffixes.
    """
    residues, heads, mod1_ranks, mod2_ranks, tails = (
        records[0],
        records[1:3],
        *records[3:5],
        records[5:],
    )
    residue_classes = [np.flatnonzero(residues == residue) for residue in (3, 1, 2)]
    n_smaller = np.zeros(len(residues), np.int64)
    for shift in range(3):
        left = residue_classes[1 - shift]
        right = residue_classes[2 - shift]
        indices, ranks = np.concatenate([left, right]), np.concatenate(
            [mod1_ranks[left], mod2_ranks[right]]
        )
        leading, trailing = (
            part.take(indices, axis=1) for part in (heads[:shift], tails[shift:])
        )
        left_ranks, right_ranks = np.split(
            lexicographic([*leading, ranks, *trailing]), [len(left)]
        )
        n_left_smaller = np.cumsum(np.bincount(left_ranks + 1, minlength=len(indices)))
        n_smaller[left] += left_ranks
        n_smaller[right] += n_left_smaller[right_ranks]
    return n_smaller
