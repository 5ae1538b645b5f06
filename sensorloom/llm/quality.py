"""Score document quality using heuristic rules and a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.logistic import fit_elastic_net, platt_scaling, sigmoid
from sensorloom.llm.ragged import (
    Ragged,
    Texts,
    Words,
    sizes_to_bounds,
    map_texts,
    struct_array,
)
from sensorloom.llm.tables import load, text_or_empty, with_struct_fields

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
N_FEATURES = 2**16
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)
_SYMBOLS = b"#*$%&|<>"
# L1 fraction of the penalty. L1 prevents overfitting to individual examples via rare n-grams.
_L1_RATIO = 0.3
_CALIBRATION_DIVISOR = 4


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text statistics, quality probability and filter flags for each document."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, load(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "quality_probability"
    )


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5

    def break_rules(self, n_words: Column, n_repeat_words: Column) -> Column:
        is_repetitive = 100 * n_repeat_words > self.max_repeated_percent * n_words
        return (n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityModel:
    """Linear model mapping relative frequencies of hashed n-grams to log-odds of high quality."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, texts: Texts, words: Ragged) -> np.ndarray:
        logits = np.full(len(texts), self.intercept)
        for features in _iter_ngram_features(texts, words):
            nonempty = features.sizes > 0
            sums = np.add.reduceat(
                self.weights.take(features.values), features.bounds[:-1][nonempty]
            )
            logits[nonempty] += sums / features.sizes[nonempty]
        return logits


_NEUTRAL_MODEL = QualityModel(np.zeros(N_FEATURES), 0.0)


def score_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add statistics computed over the full ``text``, ``quality_probability`` and filter flags.

    Words are split on ASCII whitespace. ``word_chars`` counts the code points in words,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words in repeated trigrams. Lines and trigrams are
    compared by 64-bit hash. ``base_failed`` flags texts that are too short or too repetitive, and
    ``kept`` flags the remaining texts whose probability meets the threshold.

    Null or empty texts have all-zero statistics and fail the filter. Rows are scored
    independently, without a shuffle.
    """

    def score_texts(texts: Texts) -> pa.Array:
        words = texts.words(texts.not_blank())
        probability = sigmoid(model.log_odds(texts, words))
        return struct_array(
            **_compute_statistics(texts, words), quality_probability=probability
        )

    scores = map_texts(
        _valid_text(), score_texts, f"{_STATISTICS_TYPE}, quality_probability double"
    )
    meets_threshold = F.col("quality_probability") >= thresholds.min_probability
    fails_rules = thresholds.break_rules(F.col("n_words"), F.col("n_repeat_words"))
    return (
        with_struct_fields(docs, scores, *STATISTICS, "quality_probability")
        .withColumn("base_failed", fails_rules)
        .withColumn("kept", ~F.col("base_failed") & meets_threshold)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6_000,
    regularization: float = 0.1,
    thresholds: Thresholds = Thresholds(),
) -> QualityModel:
    """Fit and calibrate a logistic regression on ``labels`` (doc_id, quality 0 or 1).

    Up to ``max_rows`` labelled documents are sampled by a hash of their ID, and the model is fitted
    in a single task. Documents that fail the heuristic rules are excluded, since they are rejected
    regardless of the model's score. A quarter of the texts are held out for Platt scaling.

    Null labels and IDs with conflicting labels are ignored. If either class has no training
    examples, the model predicts 0.5 for every text.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            model = _fit(
                pa.Table.from_batches(all_batches).sort_by("doc_id"), regularization
            )
            yield pa.record_batch(
                {"weights": [model.weights], "intercept": [model.intercept]}
            )

    vector = map_texts(
        F.col("text"), _sparse_vectors, "features array<int>, shares array<float>"
    )
    examples = _select_training_examples(docs, labels, max_rows, thresholds)
    sample = (
        with_struct_fields(examples, vector, "features", "shares")
        .drop("text")
        .repartition(1)
    )
    fitted = sample.mapInArrow(
        fit_partition, "weights array<double>, intercept double"
    ).first()
    return (
        QualityModel(np.array(fitted.weights), fitted.intercept)
        if fitted
        else _NEUTRAL_MODEL
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _compute_statistics(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    lines = texts.words(texts.values != ord("\n"))
    has_word = np.less(*np.searchsorted(words.starts, [lines.starts, lines.ends]))
    _, is_duplicate_line = lines.repeats()

    trigrams = words.ngrams(3)
    repeated = np.flatnonzero(trigrams.repeats()[0])
    repeat_starts = (
        repeated + (words.bounds - trigrams.bounds)[trigrams.owners[repeated]]
    )
    in_repeated_trigram = np.zeros(len(words.values), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True

    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    return {
        "n_words": words.sizes,
        "word_chars": texts.sizes
        - texts.count(~(texts.not_blank() & texts.begins_character())),
        "n_symbols": texts.count(is_symbol.take(texts.values)),
        "n_dup_lines": lines.count(is_duplicate_line & has_word),
        "n_repeat_words": words.count(in_repeated_trigram),
    }


def _iter_ngram_features(texts: Texts, words: Ragged) -> Iterator[Ragged]:
    """Yield the hashed feature index of every n-gram, one array per n-gram type and length."""
    for tokens, lengths in (
        (words, WORD_NGRAMS),
        (texts.characters(), CHARACTER_NGRAMS),
    ):
        for ngrams in map(tokens.ngrams, lengths):
            yield Ragged(ngrams.values.view(np.int64) & (N_FEATURES - 1), ngrams.bounds)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, thresholds: Thresholds
) -> DataFrame:
    sampled_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where("label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label").agg(
        F.max(_valid_text()).alias("text")
    )

    def compute_chunk_stats(chunk: Texts) -> pa.Array:
        return struct_array(
            **_compute_statistics(chunk, chunk.words(chunk.not_blank()))
        )

    stats = map_texts(F.col("text"), compute_chunk_stats, _STATISTICS_TYPE)
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_DIVISOR)) == 0
    filtered = deduplicated.where(
        ~thresholds.break_rules(stats.n_words, stats.n_repeat_words)
    )
    return filtered.select("doc_id", "text", "label", is_held_out.alias("held_out"))


def _sparse_vectors(texts: Texts) -> pa.Array:
    """Return a sparse vector of relative feature frequencies for each text."""
    feature_groups = list(_iter_ngram_features(texts, texts.words(texts.not_blank())))
    keys = np.concatenate(
        [group.owners * N_FEATURES + group.values for group in feature_groups]
    )
    freqs = np.concatenate([1 / group.sizes[group.owners] for group in feature_groups])
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    bounds = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1) * N_FEATURES
    ).astype(np.int32)
    return struct_array(
        features=pa.ListArray.from_arrays(
            bounds, (unique_keys % N_FEATURES).astype(np.int32)
        ),
        shares=pa.ListArray.from_arrays(
            bounds, np.bincount(inverse, freqs).astype(np.float32)
        ),
    )


def _fit(examples: pa.Table, regularization: float) -> QualityModel:
    def get_split(held_out: bool) -> tuple[Ragged, np.ndarray, np.ndarray]:
        rows = examples.filter(examples["held_out"].to_numpy() == held_out)
        features, freqs = (
            rows[name].combine_chunks() for name in ("features", "shares")
        )
        indices = Ragged(
            features.flatten().to_numpy(), sizes_to_bounds(features.value_lengths())
        )
        return indices, freqs.flatten().to_numpy(), rows["label"].to_numpy() == 1

    features, freqs, labels = get_split(held_out=False)
    if len(np.unique(labels)) < 2:
        return _NEUTRAL_MODEL
    penalties = _L1_RATIO * regularization, (1 - _L1_RATIO) * regularization
    weights, intercept = fit_elastic_net(
        features, freqs, labels, N_FEATURES, *penalties
    )

    features, freqs, labels = get_split(held_out=True)
    scores = np.bincount(
        features.owners, freqs * weights[features.values], len(features)
    )
    has_both_classes = len(np.unique(labels)) == 2
    slope, offset = (
        platt_scaling(scores, labels) if has_both_classes else (1.0, intercept)
    )
    return QualityModel(slope * weights, offset)
