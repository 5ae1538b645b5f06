from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorloom.llm.logistic import platt_scaling
from sensorloom.llm.quality import (
    N_FEATURES,
    STATISTICS,
    QualityModel,
    document_quality,
    score_quality,
    train_quality_model,
)
from sensorloom.llm.tables import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
    read_texts,
)

ACCEPT_ALL_MODEL = QualityModel(np.zeros(N_FEATURES), 5.0)


def statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "a ",
        "b ",
        "\n",
        "\n",
        " ",
        "\r",
        "#",
        "é|",
        "\x00",
        " ",
        "longer_than_8 ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(2_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x" * 600_000,
        f"{generate_text(1, 60_000)}\n" * 2,
    ]
    scored_df = score_quality(documents(spark, texts), ACCEPT_ALL_MODEL)
    assert collect_by_doc_id(scored_df, *STATISTICS) == list(map(statistics, texts))


def test_heuristic_rules_override_model(spark):
    repeated_text = f"{generate_text(1, 25)} {generate_text(1, 25)}"
    texts = [
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_text} {generate_text(3, 49)}",
        f"{repeated_text} {generate_text(3, 50)}",
        None,
    ]
    docs = documents(spark, texts)
    assert collect_by_doc_id(score_quality(docs, ACCEPT_ALL_MODEL), "kept") == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert not any(
        collect_by_doc_id(
            score_quality(docs, QualityModel(ACCEPT_ALL_MODEL.weights, -0.1)), "kept"
        )
    )


def test_holdout_predictions_are_accurate_and_calibrated(spark, corpus):
    docs = load(spark, corpus, "documents")
    labels_df = load(spark, corpus, "labels")
    is_holdout = F.pmod(F.hash("text"), F.lit(3)) == 0
    model = train_quality_model(docs.where(~is_holdout), labels_df)
    scored_df = score_quality(docs.where(is_holdout), model).where("NOT base_failed")
    rows = scored_df.join(labels_df, "doc_id").collect()
    assert {row.quality for row in rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.99
    assert (
        np.mean([(row.quality_probability - row.quality) ** 2 for row in rows]) < 0.01
    )


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(5)
    scores = rng.normal(0, 4, 50_000)
    is_positive = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 0.5 * scores))
    assert platt_scaling(scores, is_positive) == pytest.approx((0.5, -1), abs=0.05)


def test_falls_back_to_heuristic_rules_when_labels_are_unusable(spark):
    docs = documents(spark, [generate_text(seed, 80) for seed in range(4)])
    label_rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 0), (99, 0)]
    model = train_quality_model(
        docs, spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    assert (
        collect_by_doc_id(score_quality(docs, model), "quality_probability", "kept")
        == [(0.5, True)] * 4
    )


def test_stored_corpus_report_matches_python_reference(spark, corpus):
    expected = [
        (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for counts in map(statistics, read_texts(corpus))
    ]
    assert (
        collect_by_doc_id(document_quality(spark, corpus), *STATISTICS, "base_failed")
        == expected
    )
