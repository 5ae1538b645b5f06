"""Tests for URL filtering. All block and allow lists in this file are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sensorloom.llm.url_filters import ACTIONS, filter_urls, validity_intervals
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import collect_by_doc_id


def make_entries_df(spark, rows):
    entries_df = spark.createDataFrame(
        rows, "pattern string, action string, second long"
    )
    return entries_df.withColumn("effective_at", F.timestamp_seconds("second"))


def verdicts(spark, captures, entries) -> list[tuple]:
    rows = [(doc_id, *capture) for doc_id, capture in enumerate(captures)]
    raw_df = spark.createDataFrame(rows, "doc_id long, url string, at long")
    captures_df = raw_df.withColumn("fetched_at", F.timestamp_seconds("at"))
    return collect_by_doc_id(
        filter_urls(captures_df, make_entries_df(spark, entries)),
        "blocked",
        "rule.pattern",
    )


def test_builds_validity_intervals_from_entries(spark):
    rows = [("A.example.", "block", None), ("a.example", "remove", 10)]
    rows += [("a.example", "block", 10**6), ("c.example", "remove", 1)]
    rows += [("b.example/x/", action, 5) for action in ("allow", "allow", "remove")]
    rows += [(None, "block", 1), ("", "block", 1), ("c.example", None, 1)]
    intervals_df = validity_intervals(make_entries_df(spark, rows))
    actual_df = intervals_df.select(
        "pattern", "action", *map(F.unix_seconds, ("valid_from", "valid_to"))
    )
    expected = [("a.example", "block", None, 10), ("a.example", "block", 10**6, None)]
    assert_same_rows(
        to_tuples(actual_df), [*expected, ("b.example/x", "allow", 5, None)]
    )


def test_returns_expected_verdicts_for_known_cases(spark):
    entries = [("bad.example", "block", 100), ("bad.example", "remove", 200)]
    entries += [("bad.example/ok", "allow", 150), ("www.bad.example", "block", 170)]
    entries += [("[::1]", "block", None)]
    unmatched = (False, None)
    blocked = (True, "bad.example")
    cases = {
        ("http://bad.example", 99): unmatched,
        ("http://bad.example", 100): blocked,
        ("http://bad.example", 200): unmatched,
        ("HTTPS://me:pw@A.BAD.example.:8080/x?y#z", 199): blocked,
        ("http://notbad.example/bad.example?u=a@bad.example", 150): unmatched,
        ("http://bad.example/ok/page", 149): blocked,
        ("http://bad.example/ok/page", 150): (False, "bad.example/ok"),
        ("http://bad.example/okay", 150): blocked,
        ("http://www.bad.example/ok", 170): (True, "www.bad.example"),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 150): blocked,
        ("http://[::1]:80/", -5): (True, "[::1]"),
        ("http://bad.example", None): unmatched,
        (None, 150): unmatched,
        ("", 150): unmatched,
    }
    assert verdicts(spark, [*cases, *cases], entries) == [*cases.values()] * 2


def test_verdicts_match_point_in_time_reference(spark, either_join):
    rng = random.Random(1)
    patterns_by_specificity = [
        "a.b.example/x",
        "a.b.example",
        "b.example/x/y",
        "b.example",
        "example",
    ]

    def generate_timestamp() -> int:
        return rng.randrange(-40, 40) * 21_600

    def reference_verdict(url: str, fetched_at: int) -> tuple:
        host, _, path = url.partition("/")
        for pattern in patterns_by_specificity:
            domain, _, prefix = pattern.partition("/")
            history = [
                (t, ACTIONS.index(a))
                for p, a, t in entries
                if p == pattern and t <= fetched_at
            ]
            action = ACTIONS[max(history)[1]] if history else "remove"
            if host.endswith(domain) and path.startswith(prefix) and action != "remove":
                return action == "block", pattern
        return False, None

    entries = [
        (p, rng.choice(ACTIONS), generate_timestamp())
        for p in patterns_by_specificity * 30
    ]
    hosts = ("a.b.example", "b.example", "c.example", "c.test")
    paths = ("", "/x", "/x/y", "/z")
    captures = [
        (rng.choice(hosts) + rng.choice(paths), generate_timestamp())
        for _ in range(1_500)
    ]
    assert verdicts(spark, captures, entries) == [
        reference_verdict(*capture) for capture in captures
    ]


def test_empty_filter_list_blocks_nothing(spark):
    assert verdicts(spark, [("http://a.example", 1)], []) == [(False, None)]
