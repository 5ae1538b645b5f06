"""Mix document sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.arrays import index_range, bind_once
from sensorloom.llm.tables import load, text_or_empty, with_struct_fields, with_lookup
from sensorloom.sources.scratch import materialize


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized training mix that upsamples small sources."""
    return mix_sources(load(spark, data_dir, "documents"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    epochs: float = 1.0,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` gets its target share of text bytes.

    ``weights`` need not sum to one, and unlisted sources are excluded. If omitted, each source is
    weighted by its byte count raised to ``1 / temperature``. The expected output size is
    ``epochs`` times the input size. Each document's copy count is Poisson distributed with its
    source's ``repetition_rate`` as the mean, and rows are sorted by ``shuffle_key``. Both random
    draws depend only on ``seed``, ``doc_id`` and ``text``, so they are deterministic across reruns
    and task retries.

    Adds ``target_weight``, ``repetition_rate``, ``copy_no`` (zero-based) and ``shuffle_key``. A
    null ``source`` or ``doc_id`` is treated as a regular value. Null text counts as zero bytes,
    and sources with zero bytes are dropped. Duplicate rows each get the same number of copies.
    """
    if epochs <= 0 or temperature <= 0:
        raise ValueError("epochs and temperature must be positive")
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")

    sampling_rates = _compute_sampling_rates(docs, weights, epochs, temperature)
    joined = with_lookup(docs, "target_weight", F.struct("source"), sampling_rates)
    with_rates = with_struct_fields(
        joined, F.col("target_weight"), "target_weight", "repetition_rate"
    )
    seeded = with_rates.withColumn(
        "shuffle_key", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    uniform = F.shiftrightunsigned("shuffle_key", 11) / 2.0**53
    n_copies = poisson_quantile(uniform, F.col("repetition_rate"))
    return (
        seeded.withColumn(
            "copy_no",
            F.explode(bind_once(n_copies, lambda n: index_range(F.lit(0), n))),
        )
        .withColumn("shuffle_key", F.xxhash64("shuffle_key", "copy_no"))
        .orderBy("shuffle_key")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space because the first ones underflow for a mean above 745. The
    truncated tail probability is smaller than the spacing between doubles just below one.
    """

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc.total + F.exp(acc.log_term)
        return F.struct(
            (acc.log_term + F.log(mean / (k + 1))).alias("log_term"),
            cdf.alias("total"),
            F.when(cdf <= probability, k + 1).otherwise(acc.quantile).alias("quantile"),
        )

    counts = F.sequence(F.lit(0), F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int"))
    initial = F.struct(
        (-mean).alias("log_term"), F.lit(0.0).alias("total"), F.lit(0).alias("quantile")
    )
    return F.aggregate(counts, initial, add_term, lambda acc: acc.quantile)


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    epochs: float,
    temperature: float,
) -> DataFrame:
    """Return each source's weight and rate, keyed by a struct to make the lookup null-safe."""
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty())).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    sources = materialize(sizes.where("size > 0").withColumn("weight", weight))
    target_weight = F.try_divide("weight", sources.agg(F.sum("weight")).scalar())
    rate = target_weight * epochs * sources.agg(F.sum("size")).scalar() / F.col("size")
    plan = F.struct(target_weight.alias("target_weight"), rate.alias("repetition_rate"))
    return materialize(
        sources.select(F.struct("source").alias("key"), plan.alias("plan"))
    )


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named)).cast("array<string>"),
        F.lit(list(named.values())).cast("array<double>"),
    )
    source_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )
