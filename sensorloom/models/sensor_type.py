"""Predict sensor types from readings, to impute missing registry labels and audit existing ones."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.measures import finite_or_null, is_alarm, is_finite
from sensorloom.functions.text import normalize_label
from sensorloom.models.evaluation import next_run_path, report_metrics
from sensorloom.operators.readings import history_of
from sensorloom.schemas import ARCHIVE, META
from sensorloom.session import run_concurrently
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.scratch import materialize, new_scratch_location
from sensorloom.sources.tables import open_table

FEATURES = ["value_level", "value_spread", "depth_level", "depth_spread", "correlation"]


def build_type_features(history: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute each sensor's mean, stddev and correlation of value and depth, excluding alarms.

    Features are on a log-like (asinh) scale, so one outlier cannot distort a type's distribution.
    """
    is_valid_depth = ~is_alarm() & is_finite("depth")
    value = F.when(~is_alarm(), F.col("value"))
    depth = F.when(is_valid_depth, F.col("depth"))
    stddev_product = F.stddev(value) * F.stddev(depth)
    statistics = (
        F.avg(value),
        F.stddev(value),
        F.avg(depth),
        F.stddev(depth),
        F.try_divide(F.covar_samp(value, depth), stddev_product),
    )
    return (
        history.where(is_finite())
        .groupBy("serial_number")
        .agg(
            F.count("*").alias("readings"),
            *(
                F.asinh(statistic).alias(name)
                for name, statistic in zip(FEATURES, statistics)
            ),
        )
        .where(F.col("readings") >= min_readings)
        .withColumns({name: F.zeroifnull(finite_or_null(name)) for name in FEATURES})
    )


def fit_classifier(sensors: DataFrame) -> PipelineModel | None:
    """Fit Gaussian naive Bayes on sensors with a ``recorded_type``; return None if there are none."""
    train_df = sensors.where(F.isnotnull("recorded_type"))
    indexer = StringIndexer(inputCol="recorded_type", outputCol="label").fit(train_df)
    if not indexer.labels:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    classifier = NaiveBayes(modelType="gaussian").fit(
        assembler.transform(indexer.transform(train_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return PipelineModel([assembler, classifier, label_decoder])


def predict_out_of_fold(sensors: DataFrame, n_folds: int = 3) -> DataFrame:
    """Add ``predicted_type`` for each sensor, using a model trained only on the other folds."""
    serial_number = F.col("serial_number")
    min_serial, max_serial = (
        sensors.where(F.isnotnull("recorded_type"))
        .agg(F.min(serial_number), F.max(serial_number))
        .first()
    )
    # Pin two labelled sensors to different folds, so no training split is empty even on tiny data.
    hash_bucket = F.pmod(F.hash(serial_number), F.lit(n_folds))
    fold = (
        F.when(serial_number == min_serial, 0)
        .when(serial_number == max_serial, 1)
        .otherwise(hash_bucket)
    )
    fit_tasks = (
        partial(fit_classifier, sensors.where(fold != fold_id))
        for fold_id in range(n_folds)
    )
    fold_predictions = []
    for fold_id, model in enumerate(run_concurrently(sensors.sparkSession, fit_tasks)):
        holdout_df = sensors.where(fold == fold_id)
        if model is None:
            fold_predictions.append(
                holdout_df.withColumn("predicted_type", F.lit(None).cast("string"))
            )
        else:
            fold_predictions.append(
                model.transform(holdout_df).select(*sensors.columns, "predicted_type")
            )
    return reduce(DataFrame.unionByName, fold_predictions)


def classify_sensors(
    spark: SparkSession, archive: str, registry: str, output: str
) -> DataFrame:
    """Return out-of-fold type predictions for all sensors, and save the cross-validated accuracy.

    A ``PipelineModel`` trained on all labels is saved as ``model`` in a new run under ``output``.
    It classifies new sensors given the output of ``build_type_features``.
    """
    meta = open_table(spark, registry, META).read_checked()
    labels = meta.select(
        "serial_number", normalize_label("sensor_type").alias("recorded_type")
    )
    features = build_type_features(history_of(read_parquet(spark, archive, ARCHIVE)))
    sensors = materialize(features.join(labels, "serial_number", "left"))
    run_path = next_run_path(spark, output)
    if model := fit_classifier(sensors):
        model.save(f"{run_path}/model")
    predictions = predict_out_of_fold(sensors).drop(*FEATURES)
    report_metrics(
        predictions,
        run_path,
        labelled_sensors=F.count("recorded_type"),
        held_out_accuracy=F.expr("avg(int(predicted_type = recorded_type))"),
    )
    return predictions


def sensor_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's recorded type and the type predicted from its readings."""
    input_paths = (get_dataset_path(data_dir, spec) for spec in (ARCHIVE, META))
    return classify_sensors(
        spark, *input_paths, new_scratch_location(spark, "sensor_type")
    )
