"""Streaming anomaly scoring with an incrementally trained, fleet-wide model.

The model estimates a level, daily seasonality and spread for the fleet, each sensor type and each
sensor. A sensor uses its type, or else the fleet, as a prior that its own data gradually outweighs.
Older days decay exponentially with no cutoff. The model is refitted for each arrival day on earlier
days only, so no reading is scored by a model that was trained on it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import utc_day
from sensorloom.functions.measures import is_finite, is_normal
from sensorloom.functions.text import normalize_label
from sensorloom.models.daily_cycle import (
    SUMS,
    predict,
    solve_coefficients,
    weighted_sum_aggregates,
    with_regression_terms,
)
from sensorloom.operators.frames import valid_readings
from sensorloom.operators.readings import is_valid
from sensorloom.operators.skew import skew_join
from sensorloom.schemas import (
    ARCHIVE,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    META,
    STRING,
    TIMESTAMP,
    TableSpec,
)
from sensorloom.sources import folders
from sensorloom.sources.batches import BATCH, BatchFolder
from sensorloom.sources.datasets import get_dataset_path, read_parquet, stream_frames
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import KeyedTable, open_table
from sensorloom.streaming.app import StreamApp

TRAINING_STATS = TableSpec(
    "anomaly_lessons",
    {
        "serial_number": STRING,
        "day": DATE,
        "is_anomaly": BOOLEAN,
        **dict.fromkeys(SUMS, DOUBLE),
    },
)

# Cumulative, decayed training statistics as of a given day, with one row per sensor.
DECAYED_STATS = replace(TRAINING_STATS, name="anomaly_memory", key=("serial_number",))

MODEL = TableSpec(
    "anomaly_model",
    {
        "serial_number": STRING,
        "level": DOUBLE,
        "sine": DOUBLE,
        "cosine": DOUBLE,
        "spread": DOUBLE,
    },
    key=("serial_number",),
)

SCORES = TableSpec(
    "anomaly_scores",
    {
        "seq": LONG,
        "serial_number": STRING,
        "ts": TIMESTAMP,
        "value": DOUBLE,
        "expected": DOUBLE,
        "spread": DOUBLE,
        "score": DOUBLE,
        "is_anomaly": BOOLEAN,
    },
)

_HALF_LIFE_DAYS = 2
# Weight of the sensor-type prior, as an equivalent number of readings.
_TYPE_WEIGHT = 1.0
_MIN_SPREAD = 1e-3
# Sentinel key for the fleet-wide model; never a valid serial number.
_FLEET_KEY = ""


def merge_stats_with_decay(stats: DataFrame) -> DataFrame:
    """Aggregate training statistics to one row per sensor, decayed to the input's latest day.

    Anomalies are excluded unless they make up most of a sensor's readings that day, so the model
    ignores spikes but adapts to a sustained level shift.
    """
    daily = materialize(
        stats.groupBy("serial_number", "day", "is_anomaly").agg(
            *weighted_sum_aggregates()
        )
    )
    latest_day = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    day_window = Window.partitionBy("serial_number").orderBy("day").rangeBetween(0, 0)
    is_included = ~F.col("is_anomaly") | (2 * F.col("w") > F.sum("w").over(day_window))
    decay = F.when(
        is_included, F.pow(0.5, F.datediff(latest_day, "day") / _HALF_LIFE_DAYS)
    )
    return (
        daily.withColumn("fading", decay)
        .groupBy("serial_number")
        .agg(
            latest_day.alias("day"),
            F.lit(False).alias("is_anomaly"),
            *weighted_sum_aggregates("fading"),
        )
        .where("w > 0")
    )


def fit_model(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """Fit coefficients for the fleet and for every sensor in the registry or in ``stats``."""
    fleet_prior = stats.agg(
        *(F.expr(f"sum({name}) / sum(w) AS {name}") for name in SUMS)
    ).first()
    types = meta.select("serial_number", normalize_label("sensor_type").alias("kind"))
    sensor_stats = materialize(
        stats.join(types, "serial_number", "full").fillna({"kind": "unknown"})
    )
    type_priors = (F.expr(f"sum({name}) / sum(w) AS typical_{name}") for name in SUMS)
    fleet_placeholder = stats.sparkSession.range(1).select(
        F.lit(_FLEET_KEY).alias("serial_number")
    )
    with_priors = skew_join(
        sensor_stats, sensor_stats.groupBy("kind").agg(*type_priors), ["kind"]
    )
    sensors = with_priors.unionByName(fleet_placeholder, allowMissingColumns=True)

    def add_prior(name: str) -> Column:
        prior = F.coalesce(f"typical_{name}", F.lit(fleet_prior[name]))
        return (F.zeroifnull(name) + _TYPE_WEIGHT * prior).alias(name)

    return solve_coefficients(
        sensors.select("serial_number", *map(add_prior, SUMS)).where("w > 0")
    )


def score(readings: DataFrame, model: DataFrame, max_score: float) -> DataFrame:
    """Add each reading's standardized residual as ``score``, along with an ``is_anomaly`` flag.

    Both are null only while there is no training data for any sensor.
    """
    fleet = (
        model.where(F.col("serial_number") == _FLEET_KEY)
        .select(*MODEL.attributes)
        .first()
    )
    joined = skew_join(readings, model, MODEL.key, "left")
    fallback = {
        name: F.coalesce(name, F.lit(fleet and fleet[name]))
        for name in MODEL.attributes
    }
    return (
        joined.withColumns(fallback)
        .withColumn("expected", predict("ts"))
        .withColumn(
            "score", F.expr(f"(value - expected) / greatest(spread, {_MIN_SPREAD})")
        )
        .withColumn("is_anomaly", F.abs("score") > max_score)
    )


def score_adaptively(
    app: StreamApp,
    frames: DataFrame,
    archive: str,
    registry: str,
    max_score: float = 5.0,
) -> BatchFolder:
    """Append a score for every finite reading, seeding the model with the archive's normal values.

    Each batch only looks up its day's model and appends training statistics for later models.
    """
    spark = app.spark
    stats_dir = app.location(TRAINING_STATS.name)
    scores = BatchFolder(spark, app.location(SCORES.name))
    archived = read_parquet(spark, archive, ARCHIVE).where(is_valid() & is_normal())
    seed_readings = _select_with_arrival_day(archived).withColumn(
        "is_anomaly", F.lit(False)
    )
    BatchFolder(spark, f"{stats_dir}/archive").add(
        _compute_training_stats(seed_readings), tag="once"
    )

    def open_snapshot(spec: TableSpec, day: date | str) -> KeyedTable:
        return KeyedTable(spark, app.location(f"{spec.name}/{day}"), spec)

    def load_stats_before(day: date) -> DataFrame:
        """Load the latest decayed snapshot before ``day`` and the statistics added in between."""
        snapshots = reversed(folders.children(spark, app.location(DECAYED_STATS.name)))
        usable = (
            name
            for name in snapshots
            if name < str(day) and open_snapshot(DECAYED_STATS, name).is_written()
        )
        since = next(usable, str(date.min))
        day_dirs = [
            name
            for name in folders.children(spark, stats_dir)
            if since <= name < str(day)
        ]
        stores = (
            BatchFolder(spark, f"{stats_dir}/{name}") for name in ("archive", *day_dirs)
        )
        stored = reduce(
            DataFrame.union, (store.read(TRAINING_STATS.columns) for store in stores)
        )
        new_stats = stored.where(f"day >= '{since}' AND day < '{day}'").drop(BATCH)
        return new_stats.unionByName(open_snapshot(DECAYED_STATS, since).read())

    def get_or_fit_model(day: date) -> DataFrame:
        decayed_stats = open_snapshot(DECAYED_STATS, day)
        model = open_snapshot(MODEL, day)
        if not model.is_written():
            decayed_stats.replace(merge_stats_with_decay(load_stats_before(day)))
            meta = open_table(spark, registry, META).read_checked()
            model.replace(fit_model(decayed_stats.read(), meta))
        return model.read()

    def process_batch(batch: DataFrame, tag: str) -> None:
        for day in batch.agg(F.sort_array(F.collect_set("day"))).first()[0]:
            scored = score(
                batch.where(F.col("day") == day), get_or_fit_model(day), max_score
            )
            scores.add(scored.select(*SCORES.columns), f"{tag}-{day}")
            BatchFolder(spark, f"{stats_dir}/{day}").add(
                _compute_training_stats(scored), tag
            )

    readings = _select_with_arrival_day(valid_readings(frames).where(is_finite()))
    app.for_each_batch(SCORES.name, readings, process_batch)
    return scores


def _compute_training_stats(scored: DataFrame) -> DataFrame:
    terms = with_regression_terms(scored.fillna({"is_anomaly": False}))
    return terms.groupBy("serial_number", "day", "is_anomaly").agg(
        *weighted_sum_aggregates()
    )


def _select_with_arrival_day(readings: DataFrame) -> DataFrame:
    day = utc_day("written_at").alias("day")
    return readings.select("seq", "serial_number", "ts", "value", day)


def stream_adaptive_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed readings with the adaptive model's prediction, score and anomaly flag."""
    input_paths = (get_dataset_path(data_dir, spec) for spec in (ARCHIVE, META))
    with StreamApp.temporary(spark) as app:
        scores = score_adaptively(app, stream_frames(spark, data_dir), *input_paths)
    return scores.read(SCORES.columns).drop(BATCH)
