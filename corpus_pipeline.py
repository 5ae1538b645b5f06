"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the input
tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.decontamination import find_leaks
from sensorloom.llm.mixing import mix_sources
from sensorloom.llm.near_duplicates import drop_near_duplicates
from sensorloom.llm.quality import score_quality, train_quality_model
from sensorloom.llm.secrets import find_secrets, redact_secrets
from sensorloom.llm.tables import load
from sensorloom.session import build_session
from sensorloom.sources import folders
from sensorloom.sources.scratch import materialize_steps, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents rejected by the rules or a classifier trained on ``labels``."""
    model = train_quality_model(docs, load(spark, sf_dir, "labels"))
    return score_quality(_wrap_document(docs), model).where("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ``doc_id`` per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    checked = find_leaks(_wrap_document(docs), load(spark, sf_dir, "benchmark"))
    return checked.where(F.size("leaks") == 0).select("document.*")


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the affected documents. No rows are dropped."""
    scanned = redact_secrets(find_secrets(_wrap_document(docs)))
    redacted = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.length("text"))
        redacted = redacted.withField("n_chars", F.coalesce(length, "document.n_chars"))
    return scanned.select(redacted.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, with intermediate Parquet in the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, mix_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    # Reading files back would lose the shuffled order, so writing the mix is left to the caller.
    return mix_stage(spark, docs, sf_dir)


def write_stages(spark: SparkSession, data_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result under ``output`` and return the paths by stage name.

    An interrupted run resumes after its last completed stage, so different inputs require a
    different ``output``. Each stage attempt writes to its own directory; nothing is overwritten.
    Read the mix's files in filename order to preserve the shuffled order.
    """
    docs = load(spark, data_dir, "documents")
    locations = {}
    is_resuming = True
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        attempts = folders.list_glob_matches(spark, stage_dir, "attempt=*")
        last = max(
            (int(attempt.partition("=")[2]) for (attempt,) in attempts), default=0
        )
        is_resuming = is_resuming and folders.exists(
            spark, f"{stage_dir}/attempt={last}/_SUCCESS"
        )
        locations[name] = f"{stage_dir}/attempt={last if is_resuming else last + 1}"
        if not is_resuming:
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(locations[name])
        docs = spark.read.parquet(locations[name])
    return locations


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled training mix."
    )
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages, to resume from"
    )
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    for name, location in write_stages(spark, options.data_dir, options.output).items():
        print(f"{name}: {spark.read.parquet(location).count()} rows in {location}")


def _wrap_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so operator output cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
