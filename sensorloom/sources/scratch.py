"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    root = _get_scratch_root(spark)
    if (app_id, root) not in _application_folders:
        _application_folders[app_id, root] = TemporaryFolder(spark, root, "sensorloom")
    return _application_folders[app_id, root]


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application ends."""
    temp_dir = _scope_folder.get() or _get_application_folder(spark)
    return f"{temp_dir.location}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not accumulate it."""
    temp_dir = TemporaryFolder(spark, _get_application_folder(spark).location, "scope")
    token = _scope_folder.set(temp_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and lets downstream joins pick a strategy from the actual data size.
    """
    return _stored(df, new_scratch_location(df.sparkSession, "step"))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate tables and shuffle files.

    Spark would otherwise keep the shuffle files of every step until garbage collection runs.
    """
    location = new_scratch_location(spark, "steps")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with scratch_scope(spark):
            return _stored(build_df(), location)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def _stored(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
