"""Reading the shop's stored tables, as batch DataFrames or as append-only streams.

A table is ``<folder>/<name>.parquet``: a single Parquet file or a folder of them.
Schemas are declared, never inferred, and only the columns a query uses are read
(Parquet column pruning and filter pushdown happen in the scan).
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoppulse import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "web_clicks": schemas.CLICKS,
    "web_orders": schemas.ORDERS,
    "web_payments": schemas.PAYMENTS,
    "topic_messages": schemas.TOPIC_RECORDS,
    "changelog_records": schemas.CHANGELOG_RECORDS,
    "metric_samples": schemas.METRIC_SAMPLES,
    "otlp_points": schemas.OTLP_POINTS,
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a stored table, with its declared schema where one is declared."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


# Stored clicks take some ten bytes each, so Spark's usual 128 MB hold more than ten million.
SORTED_SCAN_BYTES = 16 * 1024 * 1024


@contextmanager
def in_small_scans(spark: SparkSession) -> Iterator[None]:
    """Let tasks read at most 16 MB of a table, for jobs run inside that sort what they read.

    Row groups are never split. The session's own setting is restored at the end.
    """
    name = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(SORTED_SCAN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An append-only stream over a stored table, read in file order from the start.

    A table stored as one file is streamed from its folder with a file-name filter;
    a table stored as a folder is streamed as the folder, picking up new files.
    """
    schema = schema or TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Stored size of a table in bytes (0 when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0
