"""License detection in documents using MinHash LSH over overlapping windows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.license_templates import TEMPLATES
from sensorloom.llm.ragged import Ragged, Texts, Words, hash_rows, map_texts, mix64
from sensorloom.llm.tables import load

SHINGLE_WORDS = 3
BAND_ROWS = 2

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_FILTER_SLOTS = 2**18
_HASH_BATCH_SIZE = 2**20
_MATCH_TYPE = pa.struct(
    {"license": pa.string(), "containment": pa.float64(), "at": pa.int64()}
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with containment scores and byte offsets."""
    return find_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.col("licenses.license").alias("licenses"),
        F.col("licenses.containment").alias("containments"),
        F.col("licenses.at").alias("offsets"),
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add ``licenses``: (license, containment, at) for the matching ``templates`` (license, text).

    Words are case-insensitive runs of ASCII letters and digits. A template matches if one window of
    the text contains at least ``min_containment`` of its three-word shingles. Windows are at least
    twice as long as the template and overlap by half, so every copy lies within one. The number of
    LSH bands keeps the false negative rate within ``miss_probability``. A match is dropped if it is
    partial and mostly overlaps a better match, or if it is only a prefix of a longer one. Each
    license is listed once, sorted by name, with its best containment and that match's byte offset
    ``at``. Ties are broken by the longer template, then the earlier offset.

    Null or empty text has no licenses. Rows are processed independently, so there is no shuffle.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    by_stride = defaultdict(list)
    for name, template_text in templates:
        shingles = (
            _tokenize(Texts.of(pa.array([template_text]))).ngrams(SHINGLE_WORDS).values
        )
        if not len(shingles):
            raise ValueError(
                f"a template of {name} has fewer than {SHINGLE_WORDS} words"
            )
        by_stride[2 ** len(shingles).bit_length()].append(
            _Template(name, np.unique(shingles))
        )
    indexes = [
        _LshIndex(*group, min_containment, miss_probability)
        for group in by_stride.items()
    ]

    def match_licenses(texts: Texts) -> pa.Array:
        words = _tokenize(texts)
        shingles = words.ngrams(SHINGLE_WORDS)
        matches_by_text = [[] for _ in range(len(texts))]
        for index in indexes:
            for text_id, word_offset, template, shared in index.search(shingles):
                byte_offset = (
                    words.starts[words.bounds[text_id] + word_offset]
                    - texts.bounds[text_id]
                )
                matches_by_text[text_id].append(_Match(template, shared, byte_offset))
        return pa.array(map(_best_matches, matches_by_text), pa.list_(_MATCH_TYPE))

    result_type = "array<struct<license: string, containment: double, at: long>>"
    return docs.withColumn(
        "licenses", map_texts(F.col("text"), match_licenses, result_type)
    )


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the band count that caps misses at ``miss_probability`` for this Jaccard similarity."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


def _tokenize(texts: Texts) -> Words:
    return texts.lowered().words(_IS_ALPHANUMERIC.take(texts.values))


@dataclass(frozen=True, eq=False)
class _Template:
    license: str
    shingles: np.ndarray


@dataclass(frozen=True, eq=False)
class _Match:
    template: _Template
    shared: frozenset[int]
    at: int

    @property
    def containment(self) -> float:
        return len(self.shared) / len(self.template.shingles)


class _LshIndex:
    """MinHash LSH index of the templates that fit in one ``stride``, which is half a window."""

    def __init__(
        self,
        stride: int,
        templates: list[_Template],
        containment: float,
        miss_probability: float,
    ):
        self._stride = stride
        self._containment = containment
        min_shingles = min(len(template.shingles) for template in templates)
        self._least_shared = math.floor(containment * min_shingles) or 1
        min_similarity = self._least_shared / (
            2 * stride + min_shingles - self._least_shared
        )
        n_hashes = BAND_ROWS * required_band_count(min_similarity, miss_probability)
        self._permutations = mix64(np.arange(1, n_hashes + 1)) | np.uint64(1)

        self._may_be_known = np.zeros(_FILTER_SLOTS, bool)
        self._by_band = defaultdict(list)
        for template in templates:
            self._may_be_known[template.shingles % _FILTER_SLOTS] = True
            for band in self._bands(template.shingles[None])[0].tolist():
                self._by_band[band].append(template)

    def search(
        self, shingles: Ragged
    ) -> Iterator[tuple[int, int, _Template, frozenset[int]]]:
        """Yield (text index, word offset, template, shared shingles) for each verified match."""
        text_ids, starts = self._windows(shingles)
        batch_size = (
            _HASH_BATCH_SIZE // (2 * self._stride * len(self._permutations)) + 1
        )
        for i in range(0, len(text_ids), batch_size):
            batch_text_ids = text_ids[i : i + batch_size]
            offsets = starts[i : i + batch_size]
            positions = (shingles.bounds[batch_text_ids] + offsets)[
                :, None
            ] + np.arange(2 * self._stride)
            windows = shingles.values[
                np.minimum(positions, shingles.bounds[batch_text_ids + 1, None] - 1)
            ]
            for text_id, start, window, bands in zip(
                batch_text_ids, offsets, windows, self._bands(windows)
            ):
                for template in self._retrieve(bands):
                    is_shared = np.isin(window, template.shingles)
                    shared = frozenset(window[is_shared].tolist())
                    if len(shared) / len(template.shingles) >= self._containment:
                        yield text_id, start + is_shared.argmax(), template, shared

    def _windows(self, shingles: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and start, pruning those with too few template shingles."""
        slots = shingles.values.view(np.int64) & (_FILTER_SLOTS - 1)
        hits = np.flatnonzero(self._may_be_known.take(slots))
        text_ids = np.searchsorted(shingles.bounds, hits, "right") - 1
        current_starts = hits - (hits - shingles.bounds[text_ids]) % self._stride
        previous_starts = (current_starts - self._stride)[
            current_starts > shingles.bounds[text_ids]
        ]
        starts, n_hits = np.unique(
            np.concatenate([current_starts, previous_starts]), return_counts=True
        )
        starts = starts[n_hits >= self._least_shared]
        text_ids = np.searchsorted(shingles.bounds, starts, "right") - 1
        return text_ids, starts - shingles.bounds[text_ids]

    def _bands(self, windows: np.ndarray) -> np.ndarray:
        signatures = (windows[:, :, None] * self._permutations).min(axis=1)
        return hash_rows(signatures.reshape(len(windows), -1, BAND_ROWS))

    def _retrieve(self, bands: np.ndarray) -> set[_Template]:
        matching_bands = self._by_band.keys() & bands.tolist()
        return {template for band in matching_bands for template in self._by_band[band]}


def _best_matches(matches: list[_Match]) -> list[tuple[str, float, int]]:
    """Return the best match for each license, excluding matches subsumed by a better one."""

    def sort_key(match: _Match) -> tuple:
        return -match.containment, -len(match.shared), match.at, match.template.license

    def subsumes(better: _Match, match: _Match) -> bool:
        if match.containment == 1:
            return (
                match.shared < better.shared
                and match.at in offsets_by_template[better.template]
            )
        return 2 * len(match.shared & better.shared) >= len(match.shared)

    best, offsets_by_template = {}, defaultdict(set)
    for match in sorted(matches, key=sort_key):
        offsets_by_template[match.template].add(match.at)
        if not any(subsumes(better, match) for better in best.values()):
            best.setdefault(match.template.license, match)
    return [(name, best[name].containment, best[name].at) for name in sorted(best)]
