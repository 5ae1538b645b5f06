"""Contract tests: all operators preserve unrelated columns and handle edge-case or empty input."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorloom.llm.decontamination import find_leaks
from sensorloom.llm.licenses import find_licenses
from sensorloom.llm.mixing import mix_sources
from sensorloom.llm.near_duplicates import group_near_duplicates
from sensorloom.llm.quality import N_FEATURES, QualityModel, score_quality
from sensorloom.llm.repeats import remove_repeats
from sensorloom.llm.secrets import find_secrets
from sensorloom.llm.tokens import count_tokens, load_verified_vocabulary
from sensorloom.llm.url_filters import filter_urls
from sensorloom.operators.skew import BROADCAST_THRESHOLD_KEY
from tests.llm.corpora import generate_text

# Intermediate column names used by the operators, which could collide with input columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "value",
    "_key",
    "_salt",
    "size",
    "digest",
    "words",
    "at",
    "a.b",
)


def counted(docs):
    return count_tokens(
        docs,
        load_verified_vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"),
    )


def mixed_once_each(docs):
    return mix_sources(docs, epochs=60).where("copy_no = 0")


def filtered(docs):
    rules_df = docs.selectExpr(
        "url AS pattern", "'block' AS action", "fetched_at AS effective_at"
    )
    return filter_urls(docs, rules_df)


# Operators keyed by the name of one of their output columns.
OPERATORS = {
    "removed_spans": lambda docs: remove_repeats(docs, 8),
    "secrets": find_secrets,
    "n_words": lambda docs: score_quality(
        docs, QualityModel(np.zeros(N_FEATURES), 0.0)
    ),
    "n_tokens": counted,
    "component_id": group_near_duplicates,
    "licenses": find_licenses,
    "shuffle_key": mixed_once_each,
    "leaks": lambda docs: find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")),
    "rule": filtered,
}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, generate_text(1, 12), "a", "http://a.example", 5)] * 2
    rows += [(1, "other", None, None, 5), (None, generate_text(1, 12), None, "", None)]
    rows += [(2, None, "a", "", 5)]
    return (
        spark.createDataFrame(
            rows, "doc_id long, text string, source string, url string, t long"
        )
        .withColumn("text", F.expr("IF(text = 'other', string(X'6FFF80'), text)"))
        .withColumns(
            {"fetched_at": F.timestamp_seconds("t"), "tags": F.expr("map('k', t)")}
        )
        .withColumns({name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES})
        .checkpoint()
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_all_rows_and_unrelated_columns(odd, set_option, result):
    set_option(BROADCAST_THRESHOLD_KEY, "-1")
    output_df = OPERATORS[result](odd.withColumn(result, F.lit("stale")))
    assert (
        output_df.columns.count(result) == 1
        and dict(output_df.dtypes)[result] != "string"
    )
    actual_df = output_df.select(
        F.to_json(F.struct(*(f"`{name}`" for name in odd.columns))), result
    )
    expected_df = odd.select(F.to_json(F.struct("*")))
    assert sorted(row[0] for row in actual_df.collect()) == sorted(
        row[0] for row in expected_df.collect()
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_produces_empty_output(odd, result):
    output_df = OPERATORS[result](odd.where("doc_id < 0"))
    assert result in output_df.columns and output_df.collect() == []
