"""Ragged NumPy arrays of bytes, characters, words and n-grams for Arrow text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process texts in chunks of roughly this size to keep temporary arrays small.
CHUNK_BYTES = 2**18

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers along the last axis, returning one hash per row."""
    position_salts = mix64(np.arange(1, matrix.shape[-1] + 1))
    return mix64(matrix + position_salts).sum(axis=-1, dtype=np.uint64)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``np.arange(size)`` for each size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Ragged:
    """Ragged array with one row per text. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def where(self, mask: np.ndarray) -> Ragged:
        return Ragged(self.values[mask], sizes_to_bounds(self.count(mask)))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each row's maximal runs where ``mask`` is true."""
        padded = np.concatenate([[False], mask, [False]])
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary & padded[1:]), np.flatnonzero(
            is_boundary & padded[:-1]
        )

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of hashes repeated within a row: all occurrences, and all but one."""
        keys = self.values + np.repeat(mix64(np.arange(len(self))), self.sizes)
        order = np.argsort(keys)
        match_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        is_duplicate = np.zeros(len(keys), bool)
        is_duplicate[order[match_indices + 1]] = True
        is_repeated = is_duplicate.copy()
        is_repeated[order[match_indices]] = True
        return is_repeated, is_duplicate

    def ngrams(self, n: int) -> Ragged:
        """Return a 64-bit hash of every n-gram within each row."""
        n_values, sizes = len(self.values), self.sizes
        padded = np.concatenate([self.values, np.zeros(n, np.uint64)])
        hashes = np.full(n_values, n, np.uint64)
        is_complete = np.ones(n_values, bool)
        for offset in range(n):
            hashes *= MULTIPLIER
            hashes += padded[offset : offset + n_values]
        for offset in range(1, n):
            is_complete[self.bounds[1:][sizes >= offset] - offset] = False
        return Ragged(
            mix64(hashes[is_complete]), sizes_to_bounds(np.maximum(sizes - n + 1, 0))
        )


class Texts(Ragged):
    """A batch of texts stored as a ragged array of UTF-8 bytes."""

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
        """Yield chunks of roughly ``chunk_bytes`` bytes without splitting any text."""
        starts = np.unique(self.bounds[:-1] // chunk_bytes, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(self)]):
            bounds = self.bounds[start : end + 1]
            yield Texts(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.values >= ord("A")) & (self.values <= ord("Z"))
        return Texts(
            self.values + is_upper * np.uint8(ord("a") - ord("A")), self.bounds
        )

    def begins_character(self) -> np.ndarray:
        return self.values & 0xC0 != 0x80

    def characters(self) -> Ragged:
        """Decode the texts into Unicode code points. The bytes must be valid UTF-8."""
        code_points = np.frombuffer(
            self.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return Ragged(
            code_points,
            sizes_to_bounds(self.sizes - self.count(~self.begins_character())),
        )

    def not_blank(self) -> np.ndarray:
        """Return a mask of bytes that are not ASCII whitespace (space, or 0x09 through 0x0D)."""
        return (self.values != 0x20) & ((self.values < 0x09) | (self.values > 0x0D))

    def words(self, mask: np.ndarray) -> Words:
        """Tokenize the texts into runs of bytes where ``mask`` is true."""
        starts, ends = self.runs(mask)
        return Words(
            self.hashes(starts, ends),
            np.searchsorted(starts, self.bounds),
            starts,
            ends,
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
        sizes = ends - starts
        n_blocks = (sizes + 7) >> 3
        block_bounds = sizes_to_bounds(n_blocks)
        block_indices = ragged_arange(n_blocks)
        blocks = sliding_uint64(self.values)[
            np.repeat(starts, n_blocks) + 8 * block_indices
        ]
        blocks[block_bounds[1:] - 1] <<= (8 * (-sizes & 7)).astype(np.uint64)
        mixed = mix64(blocks + block_indices.astype(np.uint64) * MULTIPLIER)
        return mix64(
            np.add.reduceat(mixed, block_bounds[:-1]) + sizes.astype(np.uint64)
        )


@dataclass(frozen=True)
class Words(Ragged):
    """64-bit word hashes, with each word's start and end offsets in the batch's byte buffer."""

    starts: np.ndarray
    ends: np.ndarray


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_texts(
    texts: Column, func: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each chunk of an Arrow batch. It must return one value per text."""

    def map_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in Texts.of(batch).chunks()])

    return F.arrow_udf(map_chunks, return_type)(texts)
