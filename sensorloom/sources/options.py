"""Pass-through connector options from location URIs and the Spark config."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def split_options(location: str) -> tuple[str, dict[str, str]]:
    """Split a location into its base URI and percent-decoded ``?name=value&name=value`` options."""
    base_uri, _, query = location.partition("?")
    pairs = (pair.partition("=") for pair in query.split("&") if pair)
    return base_uri, {unquote(name): unquote(value) for name, _, value in pairs}


def session_options(spark: SparkSession, connector: str) -> dict[str, str]:
    """Return the ``spark.sensorloom.<connector>.<option>`` settings. Prefer these for passwords."""
    prefix = f"spark.sensorloom.{connector}."
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }
