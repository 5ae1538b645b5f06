"""Word shingling, one-permutation MinHash with LSH banding, and exact Jaccard comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.llm.ragged import (
    Ragged,
    Texts,
    sizes_to_bounds,
    hash_rows,
    map_texts,
    mix64,
    struct_array,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** band_rows) ** n_bands``. With the defaults, this is 2e-6 at 0.75 and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_rows: int = 5

    def is_similar(self, n_common: Column, n_left: Column, n_right: Column) -> Column:
        return 100 * n_common >= self.min_percent * (n_left + n_right - n_common)

    def signature(self, text: Column) -> Column:
        """Return the shingle set's ``size`` and hashed ``bands``. An empty set has no bands."""

        def compute_signatures(texts: Texts) -> pa.Array:
            sets = self._sets(texts)
            signatures = densified_signatures(sets, self.n_bands * self.band_rows)
            bands = hash_rows(signatures.reshape(-1, self.n_bands, self.band_rows))
            bands += mix64(np.arange(self.n_bands))
            bands_per_text = Ragged(
                bands.ravel(), sizes_to_bounds((sets.sizes > 0) * self.n_bands)
            )
            return struct_array(size=sets.sizes, bands=_to_list_array(bands_per_text))

        return map_texts(text, compute_signatures, "size long, bands array<long>")

    def shingle_set(self, text: Column) -> Column:
        return map_texts(
            text, lambda texts: _to_list_array(self._sets(texts)), "array<long>"
        )

    def union_size(self, left: Column, right: Column) -> Column:
        """Count the distinct shingles across two texts, which must contain at least one word."""

        def iter_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
            for shingles in map(self._shingles, Texts.of(texts).chunks()):
                yield from map(shingles.row, range(len(shingles)))

        def compute_union_sizes(
            left_texts: pa.Array, right_texts: pa.Array
        ) -> pa.Array:
            unions = map(
                np.concatenate,
                zip(iter_shingles(left_texts), iter_shingles(right_texts)),
            )
            return pa.array(
                [1 + np.count_nonzero(np.diff(np.sort(hashes))) for hashes in unions]
            )

        return F.arrow_udf(compute_union_sizes, "long")(left, right)

    def _shingles(self, texts: Texts) -> Ragged:
        """Hash each text's shingles, padding short non-blank texts to exactly one shingle."""
        words = texts.lowered().words(texts.not_blank())
        pad_sizes = np.maximum(self.shingle_words - words.sizes, 0) * (words.sizes > 0)
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
        return Ragged(padded, sizes_to_bounds(words.sizes + pad_sizes)).ngrams(
            self.shingle_words
        )

    def _sets(self, texts: Texts) -> Ragged:
        shingles = self._shingles(texts)
        return shingles.where(~shingles.repeats()[1])


def densified_signatures(sets: Ragged, n_bins: int) -> np.ndarray:
    """Return one row of ``n_bins`` MinHash values for each non-empty set of hashes.

    A single hash determines both an element's bin and its rank within that bin. Each empty bin
    probes other bins and copies the value of the first non-empty one. The probe sequence is random
    per bin but identical across sets (Shrivastava, "Optimal densification", 2017).
    """
    minima = np.full(len(sets) * n_bins, _EMPTY_BIN)
    np.minimum.at(
        minima, sets.owners * n_bins + _bin_indices(sets.values, n_bins), sets.values
    )
    minima = minima.reshape(-1, n_bins)[sets.sizes > 0].ravel()

    dense = minima.copy()
    empty_indices = np.flatnonzero(minima == _EMPTY_BIN)
    for attempt in count(1):
        if not len(empty_indices):
            return dense.reshape(-1, n_bins)
        bins = np.arange(n_bins)
        offsets = _bin_indices(mix64(bins + attempt * n_bins), n_bins) - bins
        dense[empty_indices] = probed = minima[
            empty_indices + offsets[empty_indices % n_bins]
        ]
        empty_indices = empty_indices[probed == _EMPTY_BIN]


def _bin_indices(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) * n_bins >> 32


def _to_list_array(hashes: Ragged) -> pa.Array:
    return pa.ListArray.from_arrays(
        hashes.bounds.astype(np.int32), hashes.values.view(np.int64)
    )
