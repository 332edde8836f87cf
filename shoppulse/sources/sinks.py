"""Sinks for keyed changelogs and served tables, and the sources that read them back.

Streaming jobs hand each micro-batch to a sink together with its batch id. File
sinks write a batch to its own ``batch_id=<n>`` folder in overwrite mode, so a
batch replayed after a failure replaces its earlier attempt instead of adding to
it: the output is exactly-once together with the query checkpoint.

Jobs take anything that has the methods of ``Changelog`` or ``ServedTable``:

* ``FileChangelog``: append-only (key, value, msg_offset) records, the file form of
  a compacted Kafka topic; ``KafkaChangelog`` sends the same records to Kafka.
* ``FileServingTable``: a keyed table kept by upserts and deletes; reads return the
  latest row per key (merge on read). ``JdbcServingTable`` does the same in a
  relational database with one MERGE per batch.

``BatchMarks`` says up to which micro-batch all outputs of a job are written, so that
readers of several file tables can see them as they stood at the same moment. Both file
forms can be compacted into a new location (``compact_to``), after which
reads touch only the live keys.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse import schemas
from shoppulse.sources.tables import path_exists

_CHANGELOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("msg_offset", T.LongType()),
    ]
)


# Folder id of a compacted base; micro-batch ids start at 0, so it never collides.
COMPACTED_BASE = -1


def batch_path(root: str, batch_id: int) -> str:
    """The folder that a micro-batch writes, and a replay of it replaces."""
    return posixpath.join(root.rstrip("/"), f"batch_id={int(batch_id)}")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The files at path; no rows if nothing was written there yet. Other errors are raised."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


class Changelog(Protocol):
    """Where a job writes the (key, value) records of a keyed changelog."""

    def write(self, records: DataFrame, batch_id: int) -> None: ...


class ServedTable(Protocol):
    """Where a job keeps a keyed table; ``changes`` also have ``deleted`` and ``msg_offset``."""

    def create_if_missing(self) -> None: ...

    def upsert(self, changes: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class BatchMarks:
    """Marks each micro-batch whose outputs are all written."""

    path: str

    def mark(self, spark: SparkSession, batch_id: int) -> None:
        spark.range(1).write.mode("overwrite").parquet(batch_path(self.path, batch_id))

    def last(self, spark: SparkSession) -> int:
        """The last marked batch; -1 if there is none."""
        if not path_exists(spark, self.path):
            return COMPACTED_BASE
        marks = spark.read.schema("id bigint, batch_id bigint").parquet(self.path)
        return marks.agg(F.max("batch_id")).first()[0]


@dataclass(frozen=True)
class FileChangelog:
    """A keyed changelog stored as Parquet files, one folder per micro-batch.

    The batch id is the record offset: records of a later batch supersede earlier
    ones for the same key, and a key appears at most once per batch.
    """

    name: str
    path: str

    def write(self, records: DataFrame, batch_id: int) -> None:
        """Write (key, value) records of one micro-batch; a replay overwrites the same batch."""
        out = records.select("key", "value", F.lit(int(batch_id)).cast("long").alias("msg_offset"))
        out.write.mode("overwrite").parquet(batch_path(self.path, batch_id))

    def compact_to(self, spark: SparkSession, path: str) -> FileChangelog:
        """Write the last record of every live key, with its offset, as a new changelog at path.

        Like a compacted topic: deleted keys and superseded records are left behind.
        Later batches go to the returned changelog with their own batch ids, which are
        higher than any offset kept here. Nothing is removed here.
        """
        raw = _read_or_empty(spark, self.path, _CHANGELOG_FILE_SCHEMA)
        last = raw.groupBy("key").agg(F.max_by(F.struct("value", "msg_offset"), "msg_offset").alias("last"))
        live = last.where(F.col("last.value").isNotNull()).select(
            "key", F.col("last.value").alias("value"), F.col("last.msg_offset").alias("msg_offset")
        )
        live.write.mode("overwrite").parquet(batch_path(path, COMPACTED_BASE))
        return FileChangelog(self.name, path)

    def records(self, spark: SparkSession) -> DataFrame:
        """All records, named like a changelog topic dump (topic, msg_partition, msg_offset, key, value, msg_ts)."""
        raw = _read_or_empty(spark, self.path, _CHANGELOG_FILE_SCHEMA)
        return raw.select(
            F.lit(self.name).alias("topic"),
            F.lit(0).alias("msg_partition"),
            "msg_offset",
            "key",
            "value",
            F.lit(None).cast("timestamp").alias("msg_ts"),
        )


@dataclass(frozen=True)
class KafkaChangelog:
    """A keyed changelog as a Kafka topic; needs the Kafka connector."""

    name: str
    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def write(self, records: DataFrame, batch_id: int) -> None:
        writer = records.select("key", "value").write.format("kafka").options(**self.options)
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).option("topic", self.name).save()


@dataclass(frozen=True)
class FileServingTable:
    """A keyed table served from Parquet files, kept by upserts and deletes.

    ``upsert`` takes rows of the key and value columns plus ``deleted`` and
    ``msg_offset`` (the position of the change in its changelog); reads keep the
    change with the highest offset per key and drop deleted keys. Rejected input
    goes to a hidden ``_rejected`` folder beside the data.
    """

    path: str
    keys: tuple[str, ...]
    schema: T.StructType

    @property
    def _stored_schema(self) -> T.StructType:
        return T.StructType(
            [*self.schema.fields, T.StructField("deleted", T.BooleanType()), T.StructField("msg_offset", T.LongType())]
        )

    def create_if_missing(self) -> None:
        """Nothing to do: the first micro-batch makes the folder."""

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self._stored_schema.fields]
        changes.select(*cols).write.mode("overwrite").parquet(batch_path(self.path, batch_id))

    def reject(self, rejected: DataFrame, batch_id: int) -> None:
        rejected.write.mode("overwrite").parquet(batch_path(posixpath.join(self.path, "_rejected"), batch_id))

    def rejected(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, posixpath.join(self.path, "_rejected"), schemas.CHANGELOG_RECORDS)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.path, T.StructType([*self._stored_schema.fields, T.StructField("batch_id", T.LongType())]))

    def changes(self, spark: SparkSession) -> int:
        """How many changes are stored, which is at least the number of live rows."""
        return self._stored(spark).count()

    def _latest(self, spark: SparkSession, upto: int | None = None, partitions: tuple[int | str, ...] = ()) -> DataFrame:
        stored = self._stored(spark)
        if upto is not None:
            stored = stored.where(F.col("batch_id") <= upto)
        if partitions:
            stored = stored.repartition(*partitions)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        last = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct("deleted", "msg_offset", *values), F.struct("msg_offset", "deleted")).alias("last")
        )
        return last.select(*self.keys, *[F.col(f"last.{c}").alias(c) for c in ("deleted", "msg_offset", *values)])

    def read(self, spark: SparkSession, upto: int | None = None, partitions: tuple[int | str, ...] = ()) -> DataFrame:
        """The live rows, or those after the micro-batch ``upto``.

        ``partitions``, a number and some of the keys, says how the rows are dealt to tasks.
        """
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        return self._latest(spark, upto, partitions).where(~F.col("deleted")).select(*self.keys, *values)

    def compact_to(self, spark: SparkSession, path: str) -> FileServingTable:
        """Write the last change of each key, with its offset, as the first batch of a new table at path.

        Reads of the new table touch one row per key instead of every change ever written;
        later upserts go to the returned table. Deletes are kept, so that an old copy of a
        record does not bring its key back. Nothing is removed here.
        """
        last = self._latest(spark)
        compacted = FileServingTable(path, self.keys, self.schema)
        last.select(*[f.name for f in self._stored_schema.fields]).write.mode("overwrite").parquet(
            batch_path(path, COMPACTED_BASE)
        )
        return compacted


@dataclass(frozen=True)
class JdbcServingTable:
    """A keyed table in a relational database, kept by one MERGE per micro-batch.

    Each batch is staged with Spark's JDBC writer and merged by key into ``<table>_rows``. A
    change applies only if its ``msg_offset`` is higher than the key's last one; a deleted key
    stays there as a row marked ``deleted``, so an old copy of a record changes nothing. The
    served name is a view of the live rows, so ``select *`` shows no deleted key. Rejected
    records are appended to ``<table>_rejected``. ``execute`` runs one SQL statement on the
    database (Spark has no public call for that); credentials travel in ``properties``. Needs
    the database's JDBC driver on the classpath and a database with MERGE, such as PostgreSQL.
    """

    url: str
    table: str
    keys: tuple[str, ...]
    schema: T.StructType
    execute: Callable[[str], None]
    properties: dict | None = None

    _SQL_TYPES = {"string": "VARCHAR(4000)", "bigint": "BIGINT", "double": "DOUBLE PRECISION"}

    def create_if_missing(self) -> None:
        cols = ", ".join(f'"{f.name}" {self._SQL_TYPES[f.dataType.simpleString()]}' for f in self.schema.fields)
        keys = ", ".join(f'"{k}"' for k in self.keys)
        cols += ', "deleted" BOOLEAN, "msg_offset" BIGINT'
        self.execute(f'CREATE TABLE IF NOT EXISTS "{self.table}_rows" ({cols}, PRIMARY KEY ({keys}))')
        served = ", ".join(f'"{name}"' for name in self.schema.names)
        self.execute(f'CREATE OR REPLACE VIEW "{self.table}" AS SELECT {served} FROM "{self.table}_rows" WHERE NOT "deleted"')

    def merge_sql(self, staging: str) -> str:
        on = " AND ".join(f't."{k}" = s."{k}"' for k in self.keys)
        names = [*self.schema.names, "deleted", "msg_offset"]
        sets = ", ".join(f'"{n}" = s."{n}"' for n in names if n not in self.keys)
        cols = ", ".join(f'"{n}"' for n in names)
        vals = ", ".join(f's."{n}"' for n in names)
        return (
            f'MERGE INTO "{self.table}_rows" t USING "{staging}" s ON {on} '
            f'WHEN MATCHED AND s."msg_offset" > t."msg_offset" THEN UPDATE SET {sets} '
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        staging = f"{self.table}_staging"
        cols = [*self.schema.names, "deleted", "msg_offset"]
        changes.select(*cols).write.jdbc(self.url, staging, mode="overwrite", properties=self.properties or {})
        self.execute(self.merge_sql(staging))

    def reject(self, rejected: DataFrame, batch_id: int) -> None:
        rejected.write.jdbc(self.url, f"{self.table}_rejected", mode="append", properties=self.properties or {})

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, f'"{self.table}"', properties=self.properties or {})
