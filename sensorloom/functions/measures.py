"""Predicates that classify measurements as finite, normal or alarms."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ALARM_THRESHOLD = 101.0


def is_alarm(col_name: str = "value", threshold: float = ALARM_THRESHOLD) -> Column:
    """Check whether the value exceeds the threshold. NaN exceeds every number; null yields null."""
    return F.col(col_name) > threshold


def is_finite(col_name: str = "value") -> Column:
    """Check whether the value is neither NaN nor infinite; null yields null."""
    return F.abs(col_name) < math.inf


def is_normal(col_name: str = "value") -> Column:
    """Check whether the value is finite and does not exceed the alarm threshold."""
    return is_finite(col_name) & ~is_alarm(col_name)


def finite_or_null(col_name: str = "value") -> Column:
    """Replace non-finite values with null so aggregations ignore them."""
    return F.when(is_finite(col_name), F.col(col_name))
