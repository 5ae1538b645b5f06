from __future__ import annotations

from functools import partial

import pytest

import corpus_pipeline
from sensorloom.sources.scratch import materialize
from tests.llm.corpora import generate_text

COLUMNS = (
    "doc_id long, text string, source string, n_chars long, kept string, leaks string"
)


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(
        documents: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
    ) -> str:
        for name, rows, schema in (
            ("documents", documents, COLUMNS),
            ("labels", labels, "doc_id long, quality int"),
            ("benchmark", benchmark_items, "item_id long, text string"),
        ):
            spark.createDataFrame(rows, schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write


def generate_low_quality_text(seed: int) -> str:
    return generate_text(seed, 90).replace(" ", "### ")


def test_each_stage_affects_only_targeted_documents(spark, write_tables):
    texts = {
        n: generate_low_quality_text(n) if n < 40 else generate_text(n, 90)
        for n in range(120)
    }
    texts |= {
        200: None,
        201: "",
        202: "far too short",
        203: generate_low_quality_text(203),
        204: generate_text(204, 40_000),
    }
    texts |= {300: texts[50], 301: texts[51] + " more"}
    texts |= {400: f"{generate_text(400, 70)} {generate_text(-1, 20).upper()}."}
    # This is a dummy password used only for testing.
    texts |= {
        500: f"{generate_text(500, 70)} password=hunter22",
        None: generate_text(600, 70),
    }
    rows = [
        (n, text, n and f"s{n % 2}" or None, -1, "mine", "mine")
        for n, text in texts.items()
    ]
    labels = [(n, int(n >= 40)) for n in range(120)]
    data_dir = write_tables(
        [*rows, rows[60]], labels, [(1, generate_text(-1, 20)), (2, None)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = [*texts, 60]
    dropped_ids_per_stage = (
        [*range(40), 200, 201, 202, 203],
        [300, 301, 60],
        [400],
        [],
    )
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_per_stage):
        output_df = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert output_df.dtypes == docs.dtypes
        assert sorted(str(row.doc_id) for row in output_df.collect()) == sorted(
            map(str, expected_ids)
        )
        docs = output_df

    redacted_text = f"{generate_text(500, 70)} [REDACTED]"
    changed_rows = set(map(tuple, docs.collect())) - set(rows)
    assert changed_rows == {
        (500, redacted_text, "s0", len(redacted_text), "mine", "mine")
    }
    mixed_rows = (
        corpus_pipeline.mix_to_weights(spark, docs, data_dir)
        .select(docs.columns)
        .collect()
    )
    assert mixed_rows and set(mixed_rows) <= set(docs.collect())


def test_failed_run_resumes_after_last_completed_stage(
    spark, write_tables, monkeypatch
):
    def run_with_filters(*conditions: str) -> list[int]:
        stages = [
            (f"stage_{n}", partial(filter_docs, condition))
            for n, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        *_, last_stage_path = corpus_pipeline.write_stages(
            spark, input_dir, f"{input_dir}/out"
        ).values()
        return sorted(
            row.doc_id for row in spark.read.parquet(last_stage_path).collect()
        )

    def filter_docs(condition, session, docs, data_dir):
        return docs.where(condition)

    input_dir = write_tables([(n, "text", "s", 4, "", "") for n in range(6)], [], [])
    error_expr = "raise_error('stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters("doc_id > 0", error_expr, "doc_id < 5")
    assert run_with_filters(error_expr, "doc_id != 2", "doc_id < 5") == [1, 3, 4]
    assert run_with_filters(error_expr, error_expr, error_expr) == [1, 3, 4]


def test_empty_input_produces_empty_output(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [], [])).collect() == []
