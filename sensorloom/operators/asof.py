"""As-of join of events to the version of their key that was valid at event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import MINUTE, floor_div
from sensorloom.operators.ordered import SeriesSpec, with_running_aggregates
from sensorloom.operators.skew import (
    lookup_join,
    find_oversized_groups,
    skew_join,
    split_by_groups,
)
from sensorloom.sources.scratch import materialize

_MIN_TIMESTAMP = -(2**62)


def since() -> Column:
    """Return ``valid_from`` in epoch microseconds, treating null as having no lower bound."""
    return F.coalesce(F.unix_micros("valid_from"), F.lit(_MIN_TIMESTAMP))


def as_of_join(
    events: DataFrame, versions: DataFrame, join_key: str, few: int = 64
) -> DataFrame:
    """Left-join each event with the latest version whose ``valid_from`` is not after its ``ts``.

    ``versions`` must be unique per key and ``valid_from``. For keys with at most ``few`` versions,
    each event is compared with every version, which avoids sorting the events. That would be
    quadratic for hot keys, so their events and versions are merged in time order instead.
    """
    versions = materialize(versions.withColumn("_since", since()))
    inputs = (events.withColumn("_at", F.unix_micros("ts")), versions)
    hot_keys = find_oversized_groups(versions, [join_key], few)
    if hot_keys is None:
        return _as_of_by_array_lookup(*inputs, join_key)
    regular_inputs, hot_inputs = zip(*(split_by_groups(df, hot_keys) for df in inputs))
    return _as_of_by_array_lookup(*regular_inputs, join_key).unionByName(
        _as_of_by_merge(*hot_inputs, join_key)
    )


def _as_of_by_array_lookup(
    events: DataFrame, versions: DataFrame, join_key: str
) -> DataFrame:
    version = F.struct("_since", *versions.drop(join_key, "_since").columns)
    versions_desc = F.sort_array(F.collect_list(version), asc=False).alias("_versions")
    effective_version = F.expr(
        "get(filter(_versions, version -> version._since <= _at), 0)"
    )
    joined = lookup_join(
        events, versions.groupBy(join_key).agg(versions_desc), [join_key], "left"
    )
    return joined.select("*", F.inline(F.array(effective_version))).drop(
        "_versions", "_at", "_since"
    )


def _as_of_by_merge(events: DataFrame, versions: DataFrame, join_key: str) -> DataFrame:
    events = materialize(events)
    changes = versions.selectExpr(join_key, "_since AS _at", "_since AS change")
    timeline = (
        events.select(join_key, "_at")
        .unionByName(changes, allowMissingColumns=True)
        .groupBy(join_key, "_at")
        .agg(F.max("change").alias("change"))
        .withColumn("minute", floor_div(F.col("_at"), MINUTE))
    )
    series = SeriesSpec((join_key,), "_at", "minute")
    forward_filled = with_running_aggregates(
        timeline, series, before={"earlier_change": (F.max, "change")}
    )
    version_lookup = forward_filled.selectExpr(
        join_key, "_at", "coalesce(change, earlier_change) AS _since"
    )
    versioned_events = lookup_join(events, version_lookup, [join_key, "_at"], "left")
    return skew_join(versioned_events, versions, [join_key, "_since"], "left").drop(
        "_at", "_since"
    )
