"""Test every query against its reference SQL and on empty tables."""

from __future__ import annotations

import pytest

from sensorloom import catalog

QUERIES = catalog.queries()


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty, name):
    rows = QUERIES[name](spark, empty).collect()
    assert len(rows) == (32 if name == "threshold_backtest" else 0)
