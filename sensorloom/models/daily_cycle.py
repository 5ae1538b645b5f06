"""Harmonic regression: an intercept plus a daily sinusoid, fitted by weighted least squares.

The sufficient statistics are ten weighted sums. They are additive across rows, days and sensors,
so fitting takes a single aggregation at any data size and supports incremental streaming updates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import DAY

# Each sum is named after its factors: weight w, sine term s, cosine term c and value y.
SUMS = ("w", "ws", "wc", "wy", "wss", "wsc", "wcc", "wsy", "wcy", "wyy")

# L2 penalty that regularizes the sinusoid when a sensor reports at too few times of day to fit it.
_RIDGE = 0.1


def _phase(ts_col: str) -> Column:
    return F.unix_micros(ts_col) % DAY * (math.tau / DAY)


def with_regression_terms(
    df: DataFrame, ts_col: str = "ts", value_col: str = "value"
) -> DataFrame:
    """Add columns with each row's contribution to the ``SUMS``, using a weight of 1."""
    factors = {
        "w": F.lit(1.0),
        "s": F.sin(_phase(ts_col)),
        "c": F.cos(_phase(ts_col)),
        "y": F.col(value_col),
    }
    products = (f"{' * '.join(name)} AS {name}" for name in SUMS)
    return df.withColumns(factors).selectExpr(*df.columns, *products)


def weighted_sum_aggregates(weight_expr: str = "1") -> list[Column]:
    """Return aggregate expressions for the ``SUMS``, weighting each row by ``weight_expr``."""
    return [F.expr(f"sum({name} * {weight_expr}) AS {name}") for name in SUMS]


def solve_coefficients(sums: DataFrame) -> DataFrame:
    """Replace the ``SUMS`` with ``level``, ``sine``, ``cosine`` and ``spread`` (residual stddev)."""
    centred_sums = sums.selectExpr(
        "*",
        f"wss - ws * ws / w + {_RIDGE} AS ss",
        f"wcc - wc * wc / w + {_RIDGE} AS cc",
        "wsc - ws * wc / w AS sc",
        "wsy - ws * wy / w AS sy",
        "wcy - wc * wy / w AS cy",
        "wyy - wy * wy / w AS yy",
    )
    coefficients = centred_sums.selectExpr(
        "*",
        "(sy * cc - cy * sc) / (ss * cc - sc * sc) AS sine",
        "(cy * ss - sy * sc) / (ss * cc - sc * sc) AS cosine",
    )
    return coefficients.selectExpr(
        *(name for name in sums.columns if name not in SUMS),
        "(wy - sine * ws - cosine * wc) / w AS level",
        "sine",
        "cosine",
        "sqrt(greatest(yy - sine * sy - cosine * cy, 0) / w) AS spread",
    )


def predict(ts_col: str) -> Column:
    """Predict the value at ``ts_col`` from the fitted coefficient columns."""
    return (
        F.col("level")
        + F.col("sine") * F.sin(_phase(ts_col))
        + F.col("cosine") * F.cos(_phase(ts_col))
    )
