"""Skew handling for joins and aggregations, so that a hot key does not overload a single task."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.sources.scratch import materialize

# Maximum rows of one group that a task may hold in memory (tens of megabytes).
GROUP_ROW_LIMIT = 1_000_000

# Number of rows a task can sort or group without spilling.
TASK_ROWS = 500_000

# Session config key and default for the maximum uncompressed size of a broadcast table, in bytes.
BROADCAST_THRESHOLD_KEY = "spark.sensorloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_HOT_KEY_SAMPLE_FRACTION = 0.05
_KEY_BUCKETS = 2**14

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, row_count: int) -> int:
    """Return a task count that uses all cores and averages at most ``TASK_ROWS`` rows per task."""
    return max(
        math.ceil(row_count / TASK_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def fits_in_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated in-memory size is within the broadcast threshold.

    The size on disk is not used because it can be far smaller.
    """
    variable_width_cols = (
        name
        for name, dtype in table.dtypes
        if dtype.endswith(("string", "binary", ">"))
    )
    concatenated = F.concat_ws(
        "", *(F.col(name).cast("string") for name in variable_width_cols)
    )
    size_bytes = table.agg(
        F.sum(F.octet_length(concatenated) + 8 * (len(table.columns) + 2))
    ).first()[0]
    return (size_bytes or 0) <= int(
        table.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def skew_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with a stored table that has few rows per join key.

    The table is broadcast if it is small, and otherwise the hot keys are salted. ``how`` is
    ``inner`` or ``left``.
    """
    if fits_in_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salted hot keys, skipping the broadcast check of ``skew_join``.

    Use this when the table grows with ``df``. Each hot key is spread across tasks in proportion to
    its row count, and its matching table rows are replicated for every salt value.
    """
    df, table = (side.withColumn("_key", F.xxhash64(*keys)) for side in (df, table))
    hot_keys = F.broadcast(_find_hot_keys(df))
    num_salts = F.coalesce("_ways", F.lit(1))
    # The salt must be deterministic across task retries. That rules out random numbers and doubles,
    # whose low-order bits depend on summation order. Including the partition ID spreads even exact
    # duplicates. Maps and variants are not hashable.
    salt_cols = (
        name for name, dtype in df.dtypes if not re.search("double|map<|variant", dtype)
    )
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *salt_cols), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = df.join(hot_keys, "_key", "left").withColumn("_salt", row_salt)
    replicated = table.join(hot_keys, "_key", "left").withColumn("_salt", all_salts)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_key", "_ways", "_salt")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup`` and join it to ``df`` with ``skew_join``."""
    return skew_join(df, materialize(lookup), keys, how)


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys that have more than ``limit`` rows, or ``None`` if there are none."""
    oversized = df.groupBy(*keys).count().where(F.col("count") > limit).select(*keys)
    return None if oversized.isEmpty() else materialize(oversized)


def split_by_groups(df: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(unmatched, matched)`` rows by whether their key is in ``groups``."""
    flagged = skew_join(
        df, groups.withColumn("_inside", F.lit(True)), groups.columns, "left"
    )
    unmatched = flagged.where("_inside IS NULL")
    matched = flagged.where("_inside")
    return unmatched.select(df.columns), matched.select(df.columns)


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Transform,
    transform_large: Transform,
    limit: int,
) -> DataFrame:
    """Apply ``transform_large`` to groups over ``limit`` rows and ``transform_small`` to the rest.

    Both must compute the same result. ``transform_small`` may hold a whole group in memory and so
    needs one pass; ``transform_large`` distributes each group across the cluster and may need
    many. Keys must be non-null.
    """
    df = materialize(df)
    oversized = find_oversized_groups(df, keys, limit)
    if oversized is None:
        return transform_small(df)
    small_groups, large_groups = split_by_groups(df, oversized)
    return transform_small(small_groups).unionByName(transform_large(large_groups))


def apply_with_bounded_partitions(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size and apply ``transform``.

    The transform's grouping columns must include ``keys``. The input is counted first, so it
    should be cheap to read. Keys that hash to a bucket of more than ``limit`` rows skip the
    repartition and rely on the transform's own shuffles to combine and distribute them.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    is_oversized = F.col("count") > limit
    row_count, oversized_buckets = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .agg(
            F.zeroifnull(F.sum("count")),
            F.collect_list(F.when(is_oversized, F.col("bucket"))),
        )
        .first()
    )
    num_partitions = estimate_task_count(df, row_count)
    if not oversized_buckets:
        return transform(df.repartition(num_partitions, *keys))
    non_skewed = df.where(~bucket.isin(oversized_buckets)).repartition(
        num_partitions, *keys
    )
    return transform(non_skewed).unionByName(
        transform(df.where(bucket.isin(oversized_buckets)))
    )


def _find_hot_keys(df: DataFrame) -> DataFrame:
    """Return each ``_key`` with more rows than an average partition, and its salt count ``_ways``.

    There are always fewer hot keys than shuffle partitions, regardless of data size. They only
    affect load balancing, so detecting them from a sample is sufficient.
    """
    # PySpark ignores the seed keyword argument unless fraction is also passed by keyword.
    key_counts = (
        df.select("_key")
        .sample(fraction=_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(row_fraction * get_shuffle_partitions(df)).cast("int")
    return materialize(
        key_counts.select("_key", num_salts.alias("_ways")).where("_ways > 1")
    )
