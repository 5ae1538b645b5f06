"""Operators on keyed rows: top-N, last-write-wins deduplication, and diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tombstone column that marks the keys to delete in a changeset.
DELETED = "deleted"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit before the shuffle, so hot keys cause no skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def keep_latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the whole row (nulls included) with the highest ``order_by``."""
    return top_n_per_key(
        df, keys, [F.expr(expr).desc() for expr in order_by], 1, "_rank"
    ).drop("_rank")


def split_by_key_bitmap(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    words_per_bucket: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``other_df`` and possible matches.

    Rows are checked against a broadcast bitmap of key hashes, so ``df`` is not shuffled. The bitmap
    has at most ``words_per_bucket`` 64-bit words per ``bucket``, a number derived from the key.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = bucket.cast("long") * words_per_bucket + F.pmod(
        F.shiftright(key_hash, 6), F.lit(words_per_bucket)
    )
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_idx == F.col("_word"), "left")
    is_absent = F.zeroifnull("_bits").bitwiseAND(bitmask) == 0
    unmatched = joined.where(is_absent)
    candidates = joined.where(~is_absent)
    return unmatched.select(df.columns), candidates.select(df.columns)


def diff_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key on which the two sides differ. Null equals null and NaN equals NaN.

    ``action`` is ``insert``, ``update`` or ``delete``. The structs ``fresh`` and ``stored`` hold
    the non-key columns of ``source`` and ``target``, and are null where that side lacks the key.
    """
    attributes = F.struct(*(name for name in target.columns if name not in keys))
    joined = source.select(*keys, attributes.alias("fresh")).join(
        target.select(*keys, attributes.alias("stored")), list(keys), "full"
    )
    action = F.when(F.isnull("stored"), "insert").when(F.isnull("fresh"), "delete")
    changed = joined.where(~F.equal_null("fresh", "stored"))
    return changed.withColumn("action", action.otherwise("update"))


def diff_to_upserts(diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``diff_by_key`` output to upserts and tombstones that sync the target to the source."""
    return diff.select(*keys, "fresh.*", F.isnull("fresh").alias(DELETED))
