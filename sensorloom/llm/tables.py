"""Helpers for loading corpus tables and adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.skew import skew_join


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return the text's SHA-256 truncated to 128 bits.

    Used as a join key because IDs may be null or duplicated.
    """
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given fields of ``struct_col`` as columns, evaluating the struct only once."""
    temp_name = field_names[0]
    return df.withColumn(temp_name, struct_col).withColumns(
        {n: F.col(temp_name)[n] for n in field_names}
    )


def with_lookup(
    df: DataFrame, output_col: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join the materialized (key, value) ``lookup_df``, adding its value as ``output_col``.

    Unmatched rows get null. If the lookup table's measured size is small enough, ``df`` is not
    shuffled; otherwise hot keys are salted.
    """
    keyed = df.drop(output_col).select(
        F.struct("*").alias("row"), join_key.alias("key")
    )
    joined = skew_join(keyed, lookup_df.toDF("key", "value"), ["key"], "left")
    return joined.select("row.*", F.col("value").alias(output_col))
