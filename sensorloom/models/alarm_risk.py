"""Predict which sensors will raise an alarm the next day, to support preventive maintenance."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import utc_day
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.models.evaluation import (
    holdout_start,
    latest_run_path,
    next_run_path,
    report_metrics,
)
from sensorloom.operators.readings import history_of
from sensorloom.schemas import ARCHIVE, DATE, DOUBLE, META, STRING, TableSpec
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.scratch import materialize, new_scratch_location
from sensorloom.sources.tables import KeyedTable, open_table

FEATURES = ["alarm_log_odds", "alarmed_last_time", "share_before_maintenance"]

ALARM_RISKS = TableSpec(
    "alarm_risks",
    {"serial_number": STRING, "day": DATE, "risk": DOUBLE},
    key=("serial_number", "day"),
    by_day="day",
)


def label_sensor_days(history: DataFrame) -> DataFrame:
    """Label each sensor-day that has finite values: 1 if any of them is an alarm, otherwise 0."""
    sensor_days = history.where(is_finite()).groupBy(
        "serial_number", utc_day("ts").alias("day")
    )
    return sensor_days.agg(F.bool_or(is_alarm()).cast("double").alias("label"))


def build_risk_features(sensor_days: DataFrame, meta: DataFrame) -> DataFrame:
    """Build point-in-time features for each sensor-day from data available before that day.

    The features are the sensor's historical alarm log-odds, whether it alarmed on its previous
    reporting day, and the fraction of its history that predates completed maintenance.
    """
    sensor_window = Window.partitionBy("serial_number").orderBy("day")
    prior_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    n_days = F.count("*").over(prior_window)
    n_alarm_days = F.zeroifnull(F.sum("label").over(prior_window))
    maintenance_day = F.col("maintained")
    pre_maintenance_share = F.count_if(F.col("day") < maintenance_day).over(
        prior_window
    ) / (n_days + 1)
    features = (
        F.log((n_alarm_days + 0.5) / (n_days - n_alarm_days + 1.5)),
        F.lag("label", 1, 0.0).over(sensor_window),
        F.when(maintenance_day <= F.col("day"), pre_maintenance_share).otherwise(0.0),
    )
    maintenance_dates = meta.select(
        "serial_number", utc_day("main_date").alias("maintained")
    )
    return sensor_days.join(maintenance_dates, "serial_number", "left").select(
        *sensor_days.columns,
        *(feature.alias(name) for name, feature in zip(FEATURES, features)),
    )


def score_day(
    model: PipelineModel, history: DataFrame, meta: DataFrame, day: Column
) -> DataFrame:
    """Predict the alarm risk on ``day`` for every sensor with earlier readings."""
    past_days = label_sensor_days(history).where(F.col("day") < day)
    scoring_rows = past_days.select("serial_number", day.alias("day")).distinct()
    features = build_risk_features(
        past_days.unionByName(scoring_rows, allowMissingColumns=True), meta
    )
    return _with_risk(model, features.where(F.col("day") == day)).select(
        "serial_number", "risk"
    )


def train_alarm_risk(
    spark: SparkSession, archive: str, registry: str, output: str
) -> DataFrame:
    """Train on all days before the archive's last day, and evaluate on that holdout day.

    The logistic regression model and its metrics are saved in a new run under ``output``. If there
    is no training data, no model is fitted and every risk defaults to 0.5.
    """
    archive_df = read_parquet(spark, archive, ARCHIVE)
    meta = open_table(spark, registry, META)
    features = materialize(
        build_risk_features(
            label_sensor_days(history_of(archive_df)), meta.read_checked()
        )
    )
    holdout_day = utc_day(holdout_start(archive_df))
    train_df = features.where(F.col("day") < holdout_day)
    holdout_df = features.where(F.col("day") == holdout_day)

    run_path = next_run_path(spark, output)
    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate is None:
        predictions = holdout_df.withColumn("risk", F.lit(0.5))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        classifier = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4)
        model = Pipeline(stages=[assembler, classifier]).fit(train_df)
        model.save(f"{run_path}/model")
        predictions = _with_risk(model, holdout_df)

    predictions = predictions.withColumn("base_rate", F.lit(base_rate).cast("double"))
    report_metrics(
        predictions,
        run_path,
        sensors=F.count("*"),
        risk_mean_squared_error=F.expr("avg(pow(risk - label, 2))"),
        base_rate_mean_squared_error=F.expr("avg(pow(base_rate - label, 2))"),
    )
    return predictions.selectExpr(
        "serial_number", "label = 1 AS alarmed", "base_rate", "risk"
    )


def score_alarm_risk(
    spark: SparkSession, archive: str, registry: str, models: str, day: str, output: str
) -> DataFrame:
    """Upsert each sensor's risk on ``day`` (e.g. 2025-01-31) using the latest run in ``models``."""
    model = PipelineModel.load(f"{latest_run_path(spark, models)}/model")
    history = history_of(read_parquet(spark, archive, ARCHIVE))
    meta = open_table(spark, registry, META).read_checked()
    scoring_day = F.to_date(F.lit(day))
    risk_table = KeyedTable(spark, output, ALARM_RISKS)
    risk_table.upsert(
        score_day(model, history, meta, scoring_day).withColumn("day", scoring_day)
    )
    return risk_table.read().where(F.col("day") == scoring_day)


def alarm_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's predicted alarm probability and actual outcome for the last day."""
    input_paths = (get_dataset_path(data_dir, spec) for spec in (ARCHIVE, META))
    return train_alarm_risk(
        spark, *input_paths, new_scratch_location(spark, "alarm_risk")
    )


def _with_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn(
        "risk", vector_to_array(F.col("probability"))[1]
    )
