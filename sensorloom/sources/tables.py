"""Tables that support upserts by primary key."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import DAY, period_index, shifted
from sensorloom.operators.keyed import (
    DELETED,
    diff_to_upserts,
    diff_by_key,
    keep_latest,
    split_by_key_bitmap,
)
from sensorloom.schemas import (
    BOOLEAN,
    DATE,
    INT,
    STRING,
    TIMESTAMP,
    SchemaMismatchError,
    TableSpec,
)
from sensorloom.sources import folders
from sensorloom.sources.batches import (
    BATCH,
    CHANGE,
    SNAPSHOT,
    COMPACTED,
    Batch,
    BatchFolder,
)
from sensorloom.sources.cassandra import CassandraTable
from sensorloom.sources.scratch import new_scratch_location

# Partition column for day-partitioned tables, in days since the Unix epoch.
STORED_DAY = "stored_day"

# Maximum size, in 64-bit words, of the changed-key bitmap that a read broadcasts.
_BITMAP_WORDS = 2**19

# Active batches for each day partition, newest first. Unpartitioned tables use the single key None.
_BatchesByDay = dict[int | None, list[Batch]]


class KeyedTable:
    """A merge-on-read table stored as a Parquet snapshot plus subsequent change batches.

    An upsert writes only the incoming rows, regardless of table size; reads merge the changes with
    a regular join. Tables that grow over time are partitioned by day, and are read and compacted
    per partition. A location containing plain Parquet files is read-only.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._batches = BatchFolder(spark, location)
        self._declaration = f"{location}/_table.json"

    @classmethod
    def temporary(
        cls, spark: SparkSession, spec: TableSpec, rows: DataFrame | None = None
    ) -> KeyedTable:
        """Create a temporary table in scratch storage, optionally initialized with ``rows``."""
        table = cls(spark, new_scratch_location(spark, spec.name), spec)
        if rows is not None:
            table.replace(rows)
        return table

    def create(self) -> None:
        """Write the table metadata (schema, key and partitioning), or validate it if it exists.

        Every write calls this first, so no job can rewrite a table with the wrong key.
        """
        self._batches.require_writable()
        spec = self.spec
        metadata = json.dumps(
            {
                "schema": spec.schema.simpleString(),
                "key": spec.key,
                "by_day": spec.by_day,
            }
        )
        if not folders.exists(self.spark, self._declaration):
            folders.write_text_atomically(self.spark, self._declaration, metadata)
        elif (
            stored_metadata := folders.read_text(self.spark, self._declaration)
        ) != metadata:
            raise SchemaMismatchError(
                f"{self.location} holds {stored_metadata}, not {self.spec.name}"
            )

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._batches.finished())

    def has(self, tag: str) -> bool:
        """Return whether an upsert with this tag has been committed."""
        return self._batches.has(tag)

    def days_of(self, rows: DataFrame) -> set[int]:
        """Return the day partitions that ``rows`` map to."""
        return set(rows.agg(F.collect_set(self._day())).first()[0])

    def read(
        self, days: Container[int] | None = None, now: Column | None = None
    ) -> DataFrame:
        """Return the current row for each key. A table that was never written is empty.

        If ``days`` is given, all other partitions are pruned. If ``now`` is given, rows that have
        expired by then are filtered out, even if they have not been physically deleted.
        """
        if self._batches.holds_other_data():
            rows = self.spark.read.schema(self.spec.schema).parquet(self.location)
        else:
            rows = self._resolve(self._parts(days))
        return rows.where(self._is_alive(now))

    def read_checked(self, now: Column | None = None) -> DataFrame:
        """Like ``read``, but first validate that the table exists and matches its spec."""
        if self._batches.holds_other_data():
            self.spec.check(self.spark.read.parquet(self.location).schema)
        elif folders.exists(self.spark, self._declaration):
            stored_metadata = json.loads(
                folders.read_text(self.spark, self._declaration)
            )
            self.spec.check(self.spec.schema.fromDDL(stored_metadata["schema"]))
            if stored_metadata.get("by_day") != self.spec.by_day:
                raise SchemaMismatchError(
                    f"{self.location} is not laid out like {self.spec.name}"
                )
        else:
            raise FileNotFoundError(f"No table {self.spec.name} at {self.location}")
        return self.read(now=now)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Atomically insert or replace whole rows.

        Rows whose optional ``deleted`` column is true are tombstones that delete their key. Keys
        must be unique unless the spec sets ``precedence``. The write is skipped if ``tag`` is
        already committed.
        """
        precedence = self.spec.precedence
        self._write(
            keep_latest(rows, self.spec.key, precedence) if precedence else rows,
            tag=tag,
        )
        active_batches = {
            batch for batches in self._parts().values() for batch in batches
        }
        if (
            sum(batch.kind == CHANGE for batch in active_batches)
            > self.spec.compact_after
        ):
            # Files superseded by this compaction are kept until the next one, for in-flight reads.
            self.clean_up()
            self.compact()

    def revise(
        self, existing_df: DataFrame, new_df: DataFrame, tag: str | None = None
    ) -> None:
        """Replace the ``existing_df`` subset of the table with ``new_df``, writing only the diff."""
        self.upsert(
            diff_to_upserts(
                diff_by_key(new_df, existing_df, self.spec.key), self.spec.key
            ),
            tag,
        )

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which must have unique keys."""
        self._write(rows, kind=SNAPSHOT)

    def compact(self, keep: Column | None = None) -> None:
        """Rewrite the partitions with pending changes or rows that fail the ``keep`` predicate."""
        partitions = self._parts()
        days = {day for day, batches in partitions.items() if batches[0].kind == CHANGE}
        self._rewrite(partitions, days | self._days_without(partitions, keep), keep)

    def expire(self, now: Column) -> None:
        """Rewrite only the partitions with rows that are superseded or expired as of ``now``."""
        partitions = self._parts()
        is_unexpired = self._is_alive(now)
        _, candidates_df = self._split(_filter_multi_batch_days(partitions))
        key_counts_df = candidates_df.groupBy(
            *{*self.spec.key, self.spec.by_day} - {None}
        ).count()
        days = (
            self.days_of(key_counts_df.where("count > 1"))
            if self.spec.by_day
            else set(partitions)
        )
        self._rewrite(
            partitions,
            days | self._days_without(partitions, is_unexpired),
            is_unexpired,
        )

    def superseded(self) -> list[str]:
        """Return the paths of directories that are no longer read."""
        return [self._batches.path(*entry) for entry in self._superseded()]

    def clean_up(self) -> list[str]:
        """Delete the superseded directories written by this process, and return the remaining ones.

        Directories from earlier runs are left for a retention policy to delete.
        """
        remaining = [
            entry
            for entry in self._superseded()
            if not self._batches.remove_if_own(*entry)
        ]
        return [self._batches.path(*entry) for entry in remaining]

    def _superseded(self) -> list[tuple[Batch, str]]:
        """Return obsolete ``(batch, partition)`` pairs, where ``""`` denotes the whole batch.

        The latest change batch keeps its commit marker so a restarted stream can find it by tag.
        """
        finished = self._batches.finished()
        partitions = self._parts(finished=finished).items()
        in_use = {
            (batch, _partition_dir(day))
            for day, batches in partitions
            for batch in batches
        }
        latest_change = [batch for batch in finished if batch.kind == CHANGE][:1]
        retained = {
            *(batch for batch, _ in in_use),
            *latest_change,
            *self._base(finished),
        }
        # Uncommitted snapshots may be in progress; uncommitted changes before the last commit failed.
        changes = (batch for batch in self._batches.attempts() if batch.kind == CHANGE)
        older_changes = {
            batch for batch in changes if finished and batch < max(finished)
        }
        stale_batches = {
            (batch, "") for batch in older_changes.union(finished) - retained
        }
        stale_partitions = {
            (batch, day) for batch in retained for day in finished[batch]
        } - in_use
        return sorted(stale_batches | stale_partitions)

    @staticmethod
    def _base(finished: dict[Batch, list[str]]) -> list[Batch]:
        """Return the latest snapshot, if any. It supersedes all earlier batches, even if empty."""
        return [batch for batch in finished if batch.kind == SNAPSHOT][:1]

    def _parts(
        self,
        days: Container[int] | None = None,
        finished: dict[Batch, list[str]] | None = None,
    ) -> _BatchesByDay:
        partitions = defaultdict(list)
        for batch, partition_dirs in (finished or self._batches.finished()).items():
            batch_days = [int(name.partition("=")[2]) for name in partition_dirs]
            for day in batch_days if self.spec.by_day else [None]:
                has_base = day in partitions and partitions[day][-1].kind != CHANGE
                if not has_base and (days is None or day in days):
                    partitions[day].append(batch)
            if batch.kind == SNAPSHOT:
                break
        return dict(partitions)

    def _stored(self, partitions: _BatchesByDay) -> DataFrame:
        paths = [
            self._batches.path(b, _partition_dir(day))
            for day in partitions
            for b in partitions[day]
        ]
        return self._batches.read({**self.spec.columns, DELETED: BOOLEAN}, paths)

    def _layers(self, partitions: _BatchesByDay) -> tuple[DataFrame, DataFrame]:
        """Return the base rows (each partition's oldest batch) and the subsequent changes."""
        base_df = self._stored(
            {day: batches[-1:] for day, batches in partitions.items()}
        )
        return base_df, self._stored(
            {day: batches[:-1] for day, batches in partitions.items()}
        )

    def _split(self, partitions: _BatchesByDay) -> tuple[DataFrame, DataFrame]:
        """Return unchanged rows and merge candidates (changes plus the rows they may replace)."""
        base_df, changes_df = self._layers(partitions)
        day = self._day() if self.spec.by_day else F.lit(0)
        words_per_day = max(_BITMAP_WORDS // max(len(partitions), 1), 1)
        unchanged_df, candidates_df = split_by_key_bitmap(
            base_df, changes_df, self.spec.key, day, words_per_day
        )
        return unchanged_df, changes_df.unionByName(candidates_df)

    def _apply_changes(self, partitions: _BatchesByDay) -> DataFrame:
        key_columns = list(self.spec.key)
        if self.spec.precedence:
            unchanged_df, candidates_df = self._split(partitions)
            return unchanged_df.unionByName(
                keep_latest(candidates_df, key_columns, self.spec.precedence, BATCH)
            )
        base_df, changes_df = self._layers(partitions)
        unchanged_df = base_df.join(
            changes_df.select(key_columns), key_columns, "left_anti"
        )
        if any(batches[2:] for batches in partitions.values()):
            changes_df = keep_latest(changes_df, key_columns, BATCH)
        return unchanged_df.unionByName(changes_df)

    def _resolve(self, partitions: _BatchesByDay) -> DataFrame:
        to_merge = _filter_multi_batch_days(partitions)
        rows = self._stored(
            {day: partitions[day] for day in partitions if day not in to_merge}
        )
        if to_merge:
            rows = rows.unionByName(self._apply_changes(to_merge))
        return rows.where(~F.col(DELETED).eqNullSafe(True)).selectExpr(
            *self.spec.columns
        )

    def _days_without(
        self, partitions: _BatchesByDay, keep: Column | None
    ) -> set[int | None]:
        """Return the days containing a stored row that fails the ``keep`` predicate."""
        if keep is None:
            return set()
        return (
            self.days_of(self._stored(partitions).where(~keep))
            if self.spec.by_day
            else set(partitions)
        )

    def _rewrite(
        self, partitions: _BatchesByDay, days: set[int | None], keep: Column | None
    ) -> None:
        """Compact ``days``, reusing the latest batch number so concurrent upserts still apply."""
        if not days:
            return
        selected = {day: partitions[day] for day in days}
        rows = self._resolve(selected).where(F.lit(True) if keep is None else keep)
        if self.spec.newest_first and any(batches[1:] for batches in selected.values()):
            # Give each file its own time range, so scanning one time bucket opens few files.
            rows = rows.repartitionByRange(
                *dict.fromkeys(self.spec.newest_first + self.spec.key)
            )
        batch_number = max(batches[0].number for batches in partitions.values())
        if not self.spec.by_day:
            self._write(rows, kind=SNAPSHOT, number=batch_number)
            return
        # Add one tombstone per day so that empty partitions still get a directory.
        tombstones_df = self.spark.range(1).select(
            F.explode(F.lit(sorted(days))).alias(STORED_DAY), F.lit(True).alias(DELETED)
        )
        compacted_df = rows.withColumn(STORED_DAY, self._day()).unionByName(
            tombstones_df, True
        )
        self._write(compacted_df, kind=COMPACTED, number=batch_number)

    def _write(self, rows: DataFrame, **batch_options) -> None:
        self.spec.check(rows.schema)
        self.create()
        sort_order = [F.desc(name) for name in self.spec.newest_first]
        if self.spec.by_day:
            sort_order, batch_options["partition_by"] = [
                STORED_DAY,
                *sort_order,
            ], STORED_DAY
            rows = (
                rows
                if STORED_DAY in rows.columns
                else rows.withColumn(STORED_DAY, self._day())
            )
        output_df = rows.selectExpr(
            *self.spec.columns, *({DELETED, STORED_DAY} & set(rows.columns))
        )
        self._batches.add(
            output_df.sortWithinPartitions(sort_order) if sort_order else output_df,
            **batch_options,
        )

    def _day(self) -> Column:
        """Derive the partition day: timestamps use their UTC day, strings their date prefix or 0."""
        column = self.spec.by_day
        builders_by_type = {
            TIMESTAMP: lambda: period_index(column, DAY).cast("int"),
            DATE: lambda: F.unix_date(column),
            STRING: lambda: F.expr(
                f"unix_date(try_cast(concat_ws('-', left({column}, 4), substr({column}, 5, 2),"
                f" substr({column}, 7, 2)) AS date))"
            ),
            INT: lambda: F.col(column),
        }
        return F.coalesce(builders_by_type[self.spec.columns[column]](), F.lit(0))

    def _is_alive(self, now: Column | None) -> Column:
        if now is None or self.spec.lifetime is None:
            return F.lit(True)
        return F.col("written_at") > shifted(now, -self.spec.lifetime)


def _filter_multi_batch_days(partitions: _BatchesByDay) -> _BatchesByDay:
    """Return the day partitions that have more than one batch."""
    return {day: batches for day, batches in partitions.items() if batches[1:]}


def _partition_dir(day: int | None) -> str:
    return "" if day is None else f"{STORED_DAY}={day}"


def open_table(
    spark: SparkSession, location: str, spec: TableSpec
) -> KeyedTable | CassandraTable:
    """Open the table at ``cassandra://keyspace/table`` or at a Parquet location."""
    table_class = (
        CassandraTable if location.startswith(CassandraTable.SCHEME) else KeyedTable
    )
    return table_class(spark, location, spec)


def get_table_location(base_location: str, spec: TableSpec) -> str:
    """Return the table's location in a directory or ``cassandra://keyspace``, keeping any options."""
    base_uri, separator, query = base_location.partition("?")
    return f"{base_uri}/{spec.name}{separator}{query}"
