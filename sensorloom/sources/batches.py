"""An append-only Parquet directory with atomic batch writes.

Each write goes to a new numbered subdirectory and is committed only once Spark writes its
``_SUCCESS`` marker. Readers never see failed writes, and existing data is never overwritten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sensorloom.schemas import STRING, struct_of
from sensorloom.sources import folders

# Partition column identifying a row's batch. Its values sort from oldest to newest.
BATCH = "batch"

# Batch kinds, in the order they are applied when they share a batch number.
CHANGE = "change"
SNAPSHOT = "snapshot"
COMPACTED = "tidied"

_SUCCESS_MARKER = "_SUCCESS"


class Batch(NamedTuple):
    number: int
    kind: str
    tag: str

    @classmethod
    def of(cls, dir_name: str) -> Batch:
        number, kind, tag = dir_name.removeprefix(f"{BATCH}=").split("-", 2)
        return cls(int(number), kind, tag)

    @property
    def folder(self) -> str:
        return f"{BATCH}={self.number:010d}-{self.kind}-{self.tag}"


class BatchFolder:
    """Reads and writes the batches at one location. Concurrent writers are not supported."""

    _written_in_this_run: set[str] = set()

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, batch: Batch, partition: str = "") -> str:
        return f"{self.location}/{batch.folder}/{partition}".rstrip("/")

    def attempts(self) -> list[Batch]:
        """List all batches, including uncommitted ones, newest first."""
        names = reversed(folders.children(self.spark, self.location))
        return [Batch.of(name) for name in names if name.startswith(f"{BATCH}=")]

    def finished(self) -> dict[Batch, list[str]]:
        """Map each committed batch to its partition directory names, newest batch first."""
        entries = defaultdict(set)
        for dir_name, name in folders.list_glob_matches(
            self.spark, self.location, "*", f"{{{_SUCCESS_MARKER},*=*}}"
        ):
            if dir_name.startswith(f"{BATCH}="):
                entries[Batch.of(dir_name)].add(name)
        committed = sorted(
            (batch for batch in entries if _SUCCESS_MARKER in entries[batch]),
            reverse=True,
        )
        return {
            batch: sorted(entries[batch] - {_SUCCESS_MARKER}) for batch in committed
        }

    def has(self, tag: str) -> bool:
        """Return whether a batch with this tag is committed. Used to detect micro-batch replays."""
        tagged = (batch for batch in self.attempts() if batch.tag == tag)
        return any(
            folders.exists(self.spark, self.path(batch, _SUCCESS_MARKER))
            for batch in tagged
        )

    def holds_other_data(self) -> bool:
        """Return whether the location is a file or a non-empty directory with no batches."""
        names = folders.children(self.spark, self.location)
        return bool(names) and not any(name.startswith(f"{BATCH}=") for name in names)

    def require_writable(self) -> None:
        if self.holds_other_data():
            raise ValueError(f"{self.location} holds other data and can only be read.")

    def add(
        self,
        df: DataFrame,
        tag: str | None = None,
        kind: str = CHANGE,
        number: int | None = None,
        partition_by: str | None = None,
    ) -> Batch | None:
        """Write and return a new batch, or return ``None`` if ``tag`` is already committed."""
        self.require_writable()
        if tag is not None and self.has(tag):
            return None
        attempts = self.attempts()
        if number is None:
            number = attempts[0].number + 1 if attempts else 0
        # Untagged batches with the same number and kind get an incrementing tag to stay unique.
        existing_tags = [
            int(batch.tag) for batch in attempts if batch[:2] == (number, kind)
        ]
        batch = Batch(number, kind, tag or f"{max(existing_tags, default=-1) + 1:06d}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.path(batch), partitionBy=partition_by)
        self._written_in_this_run.add(self.path(batch))
        return batch

    def read(
        self, columns: dict[str, DataType], paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read ``paths`` (default: all committed batches), including the ``batch`` column."""
        columns = {**columns, BATCH: STRING}
        paths = list(map(self.path, self.finished()) if paths is None else paths)
        if not paths:
            null_columns = (
                F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(struct_of(columns))
        return reader.load(paths, format="parquet", basePath=self.location).selectExpr(
            *columns
        )

    def remove_if_own(self, batch: Batch, partition: str = "") -> bool:
        """Delete a batch or one of its partitions, but only if the current process wrote it."""
        if self.path(batch) not in self._written_in_this_run:
            return False
        folders.remove(self.spark, self.path(batch, partition))
        self._written_in_this_run.discard(self.path(batch, partition))
        return True
