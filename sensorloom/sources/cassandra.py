"""Keyed tables backed by Apache Cassandra, using the Spark Cassandra Connector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from sensorloom.operators.keyed import keep_latest
from sensorloom.schemas import TableSpec
from sensorloom.sources.options import session_options, split_options


class CassandraTable:
    """An existing table at ``cassandra://keyspace/table``, where every write is an upsert.

    The connector must be on the classpath. Pass its options as a query string in the location, or
    set them as ``spark.sensorloom.cassandra.<option>``. Cassandra is last-write-wins, so the spec's
    ``precedence`` applies only to rows within a single write.
    """

    SCHEME = "cassandra://"
    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        base_uri, uri_options = split_options(location)
        keyspace, table = base_uri.removeprefix(self.SCHEME).split("/")
        table_options = {"keyspace": keyspace, "table": table}
        self._options = {
            **session_options(spark, "cassandra"),
            **uri_options,
            **table_options,
        }

    def create(self) -> None:
        """Verify that the table exists. A Cassandra administrator must create it beforehand."""
        self.read()

    def read(self) -> DataFrame:
        """Read the declared columns present in the table; ``seq`` and ``written_at`` are optional."""
        df = self.spark.read.format(self.FORMAT).options(**self._options).load()
        return df.select([name for name in self.spec.columns if name in df.columns])

    def read_checked(self, now: Column | None = None) -> DataFrame:
        """Read the table and validate its schema. Cassandra enforces TTLs, so ``now`` is unused."""
        df = self.read()
        self.spec.check(df.schema)
        return df

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert ``rows``. The write is idempotent, so ``tag`` is unused."""
        if self.spec.precedence:
            rows = keep_latest(rows, self.spec.key, self.spec.precedence)
        self._writer(rows).mode("append").save()

    def replace(self, rows: DataFrame) -> None:
        self._writer(rows).option("confirm.truncate", "true").mode("overwrite").save()

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.select(self.read().columns)
            .write.format(self.FORMAT)
            .options(**self._options)
        )
