"""Point-in-time filtering of URL captures using the block and allow lists active at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.arrays import index_range, bind_once
from sensorloom.llm.tables import with_lookup
from sensorloom.operators.skew import lookup_join, skew_join
from sensorloom.sources.scratch import materialize, materialize_steps

# In ascending priority, to break ties between entries with the same pattern and effective second.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # optional scheme and user info
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*"  # host (group 1) and optional port
    r"([^?#]*)"  # path (group 2)
)
_SECONDS_PER_DAY = 86_400
_MIN_EPOCH_SECONDS = -(2**62)


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``rule`` to ``captures`` (url, fetched_at).

    See ``validity_intervals`` for the format of ``entries``. A pattern matches its host and all
    subdomains, and its path and all subpaths, comparing whole segments. Scheme, user info, port,
    query and host case are ignored. Among the patterns active at ``fetched_at``, the longest host
    takes precedence, then the longest path. If none matches, or the URL, host or fetch time is
    missing, ``rule`` is null and ``blocked`` is false. Duplicate captures get the same result.

    The as-of join uses two lookups: one for the day the pattern last changed, then one for that
    day's intervals. This avoids join fan-out between frequently updated patterns and hot hosts.
    """

    def resolve_rules() -> DataFrame:
        daily_intervals = materialize(_intervals_by_day(entries))
        change_days = daily_intervals.groupBy("pattern").agg(
            F.collect_list("since").alias("calendar")
        )
        fetches = (
            captures.select("url", _epoch_seconds("fetched_at").alias("at"))
            .dropna()
            .distinct()
        )
        candidates = fetches.withColumn(
            "pattern", F.explode(_candidate_patterns(F.col("url"), daily_intervals))
        )
        with_change_day = lookup_join(candidates, change_days, ["pattern"]).selectExpr(
            "url",
            "at",
            "pattern",
            "array_max(filter(calendar, since -> since <= at)) AS since",
        )
        active_intervals = F.expr(
            "filter(intervals, each -> each.start <= at AND at < each.end)"
        )
        matched = skew_join(
            materialize(with_change_day), daily_intervals, ["pattern", "since"]
        )
        host_length = F.length(F.substring_index("pattern", "/", 1))
        ranked_rule = F.struct(
            host_length, F.length("pattern"), _rule_struct().alias("rule")
        )
        return (
            matched.select("url", "at", "pattern", F.inline(active_intervals))
            .groupBy(F.struct("url", "at").alias("fetch"))
            .agg(F.max(ranked_rule)["rule"].alias("rule"))
        )

    join_key = F.struct(
        F.col("url").alias("url"), _epoch_seconds("fetched_at").alias("at")
    )
    with_rule = with_lookup(
        captures,
        "rule",
        join_key,
        materialize_steps(captures.sparkSession, resolve_rules),
    )
    return with_rule.withColumn("blocked", F.col("rule.action").eqNullSafe("block"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert (pattern, action, effective_at) to (pattern, action, valid_from, valid_to).

    A pattern is a host with an optional path. A ``block`` or ``allow`` entry is valid from its
    effective second (inclusive) until the pattern's next entry (exclusive); ``remove`` only closes
    the previous interval. Null bounds are open-ended. Ties are resolved in the order block, allow,
    remove. Entries with no host or an unknown action are ignored, and duplicates are dropped.
    """
    intervals = _intervals_by_day(entries).select("pattern", F.inline("intervals"))
    return intervals.select(_rule_struct().alias("rule")).select("rule.*")


def _epoch_seconds(column: str) -> Column:
    return F.unix_seconds(F.col(column).cast("timestamp"))


def _rule_struct() -> Column:
    def bound_to_timestamp(column: str) -> Column:
        return F.when(F.abs(column) < -_MIN_EPOCH_SECONDS, F.timestamp_seconds(column))

    bounds = (
        bound_to_timestamp("start").alias("valid_from"),
        bound_to_timestamp("end").alias("valid_to"),
    )
    return F.struct("pattern", "action", *bounds)


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.trim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(url: Column, patterns: DataFrame) -> Column:
    """Combine each host suffix with each path prefix, up to the maximum depths in ``patterns``."""
    depths = (
        F.max(F.size(split_fn(F.col("pattern"))))
        for split_fn in (_host_labels, _path_segments)
    )
    max_labels, max_segments = (
        F.lit(depth or 0) for depth in patterns.agg(*depths).first()
    )

    def build_candidates(labels: Column, segments: Column) -> Column:
        def expand_path_prefixes(n_labels: Column) -> Column:
            host = F.slice(labels, -n_labels, n_labels)
            lengths = F.sequence(F.lit(0), F.least(F.size(segments), max_segments))
            return F.transform(
                lengths, lambda n: _build_pattern(host, F.slice(segments, 1, n))
            )

        lengths = index_range(F.lit(1), F.least(F.size(labels), max_labels) + 1)
        return F.flatten(F.transform(lengths, expand_path_prefixes))

    return bind_once(
        _host_labels(url),
        lambda host: bind_once(
            _path_segments(url), lambda path: build_candidates(host, path)
        ),
    )


def _intervals_by_day(entries: DataFrame) -> DataFrame:
    """Group validity ``intervals`` by ``pattern`` and start day.

    Returns one row per pattern and day with entries, where ``since`` is the epoch second of the
    day's first entry. This limits each row to at most one interval per second of the day.
    """
    raw_pattern = F.col("pattern")
    start = F.coalesce(_epoch_seconds("effective_at"), F.lit(_MIN_EPOCH_SECONDS))
    pattern = _build_pattern(_host_labels(raw_pattern), _path_segments(raw_pattern))
    priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    changes = (
        entries.where(
            F.col("action").isin(*ACTIONS) & (F.size(_host_labels(raw_pattern)) > 0)
        )
        .groupBy(pattern.alias("pattern"), start.alias("start"))
        .agg(F.max_by("action", priority).alias("action"))
    )
    daily_changes = changes.groupBy(
        "pattern", F.floor(F.col("start") / _SECONDS_PER_DAY)
    ).agg(
        F.min("start").alias("since"),
        F.sort_array(F.collect_list(F.struct("start", "action"))).alias("changes"),
    )
    next_start = F.lead("since", default=-_MIN_EPOCH_SECONDS).over(
        Window.partitionBy("pattern").orderBy("since")
    )

    def close_interval(change: Column, i: Column) -> Column:
        return change.withField(
            "end", F.coalesce(F.get("changes", i + 1).start, "until")
        )

    intervals = F.filter(
        F.transform("changes", close_interval),
        lambda interval: interval.action != "remove",
    )
    return daily_changes.withColumn("until", next_start).select(
        "pattern", "since", intervals.alias("intervals")
    )
