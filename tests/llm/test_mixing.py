from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorloom.llm.mixing import mix_sources, mixed_documents, poisson_quantile


def lopsided(spark):
    """Create a skewed corpus of 90% web documents. Each book has twice the bytes of other documents."""
    source_expr = "CASE WHEN id % 20 = 0 THEN 'books' WHEN id % 20 != 1 THEN 'web' END"
    text_expr = "repeat('x', IF(id % 20 = 0, 20, 10))"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )


def test_poisson_quantiles_match_exact_cdf(spark):
    def compute_quantile(probability: float, mean: float) -> int:
        cdf, k = 0.0, -1
        while cdf <= probability:
            k += 1
            cdf += (
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
            )
        return k

    cases = [
        (p, m)
        for p in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for m in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    cases_df = spark.createDataFrame(cases, "p double, m double")
    actual = cases_df.select(poisson_quantile(F.col("p"), F.col("m"))).collect()
    assert [row[0] for row in actual] == [compute_quantile(*case) for case in cases]


def test_bytes_per_source_match_target_weights(spark, either_join):
    mixed_df = mix_sources(lopsided(spark), {"web": 2, "books": 5, None: 3}, epochs=2)
    bytes_by_source = dict(
        mixed_df.groupBy("source").agg(F.sum(F.length("text"))).collect()
    )
    assert bytes_by_source == pytest.approx(
        {"web": 84_000, "books": 210_000, None: 126_000}, rel=0.04
    )


def test_copy_counts_are_poisson_distributed(spark):
    docs = lopsided(spark).withColumn("source", F.lit("web"))
    mixed_df = mix_sources(docs, epochs=1.5)
    copies_per_doc = mixed_df.groupBy("doc_id").agg(F.collect_list("copy_no")).collect()
    assert all(
        sorted(copy_numbers) == list(range(len(copy_numbers)))
        for _, copy_numbers in copies_per_doc
    )
    histogram = Counter(len(copy_numbers) for _, copy_numbers in copies_per_doc)
    for k in (1, 2, 3, 4):
        expected = 20_000 * math.exp(-1.5) * 1.5**k / math.factorial(k)
        assert histogram[k] == pytest.approx(expected, abs=4 * math.sqrt(expected))


def test_order_is_shuffled_and_depends_only_on_seed(spark):
    def collect_mixed_ids(docs, seed):
        return [row.doc_id for row in mix_sources(docs, seed=seed).collect()]

    ids = collect_mixed_ids(lopsided(spark), 1)
    assert (
        ids
        == collect_mixed_ids(lopsided(spark).repartition(5), 1)
        != collect_mixed_ids(lopsided(spark), 2)
    )
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) == pytest.approx(
        0.5, abs=0.02
    )
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 12


def test_excludes_sources_without_weight_or_bytes(spark):
    rows = [(None, "ab", "kept")] * 2 + [
        (1, None, "kept"),
        (2, "ab", "other"),
        (3, "", "hollow"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed_rows = mix_sources(docs, {"kept": 1, "hollow": 1}, epochs=20).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(copy_counts) == {None, 1} and copy_counts[None] % 2 == 0
    assert {(row.target_weight, row.repetition_rate) for row in mixed_rows} == {
        (1.0, 30.0)
    }
    assert mix_sources(docs, {}).count() == 0


@pytest.mark.parametrize(
    "settings", [{"weights": {"web": -1}}, {"epochs": 0}, {"temperature": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        mix_sources(lopsided(spark), **settings)


def test_mixing_stored_corpus_roughly_preserves_row_count(spark, corpus):
    assert mixed_documents(spark, corpus).count() == pytest.approx(1000, rel=0.15)
