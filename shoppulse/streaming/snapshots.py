"""The five served tables as they stood at every UTC midnight.

A snapshot counts the records that were appended to their topics before its midnight; the times
of the events themselves play no part. The job has two steps:

* ``start_day_totals`` streams what the ingest job has stored. Each micro-batch writes what its
  records add to the sums of every user and channel, by the first midnight after them. There is
  no state to restore: a replayed micro-batch replaces its own folder.
* ``publish_snapshots`` adds these up and stores the snapshots that new records have changed.
  In daily use that is the coming midnight's. Records that come after a midnight although they
  were appended before it change that snapshot, too.

Marks tell which micro-batches and publications are complete, so readers never see only some
tables of a snapshot, or tables that count different records.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse import schemas
from shoppulse.functions.columns import MICROS_PER_DAY
from shoppulse.sources.sinks import BatchMarks, batch_path
from shoppulse.streaming.ingest import STORED, TYPED
from shoppulse.streaming.runner import start_foreach_batch
from shoppulse.streaming.shop_job import changelog_rows, event_rows, in_one_table, sum_up

# ``midnight`` is a number of days since 1970. Rows of kind ``record`` have no sums: they
# tell that there were records, even if none of them was well-formed.
DAY_TOTALS = "midnight bigint, kind string, key string, c bigint, n bigint, k bigint, m bigint, s double"
RECORD = "record"
SUMS = ("c", "n", "k", "m", "s")
SNAPSHOTS = (
    "midnight bigint, served_table string, key string, clicks bigint, orders bigint, total_orders bigint, "
    "total_amount double, avg_order double, conversion_rate double"
)


def _totals(root: str) -> tuple[str, BatchMarks]:
    return posixpath.join(root, "day_totals"), BatchMarks(posixpath.join(root, "counted"))


def _snapshots(root: str) -> tuple[str, BatchMarks]:
    return posixpath.join(root, "snapshots"), BatchMarks(posixpath.join(root, "published"))


def start_day_totals(spark: SparkSession, ingested: str, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the sums that each day's records add, from an ingest job's output, to a folder under root."""
    stored = spark.readStream.schema(STORED).parquet(ingested).where(F.col("msg_ts").isNotNull())
    stored = stored.withColumn("midnight", F.floor(F.unix_micros("msg_ts") / MICROS_PER_DAY) + 1)
    typed = [stored.where((F.col("topic") == t) & (F.col("status") == TYPED)).select("midnight", f"row_{t}.*") for t in schemas.EVENT_TOPICS]
    seen = stored.select("midnight", F.lit(RECORD).alias("kind"))
    events = event_rows(*typed, by=["midnight"]).unionByName(seen, allowMissingColumns=True)
    path, counted = _totals(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sum_up(batch, by=["midnight"]).write.mode("overwrite").parquet(batch_path(path, batch_id))
        counted.mark(batch.sparkSession, batch_id)

    return start_foreach_batch(events, handle, posixpath.join(root, "checkpoint"), "append", trigger)


def publish_snapshots(spark: SparkSession, root: str) -> None:
    """Store every snapshot that the micro-batches since the last publication have changed.

    Days without records repeat the state before them. If this fails midway, readers keep
    the earlier snapshots, and the next call does the work again.
    """
    (totals_path, counted), (path, published) = _totals(root), _snapshots(root)
    upto, since = counted.last(spark), published.last(spark)
    if upto == since:
        return
    parts = spark.read.schema(f"{DAY_TOTALS}, batch_id bigint").parquet(totals_path).where(F.col("batch_id") <= upto)
    new = F.when(F.col("batch_id") > since, F.col("midnight"))
    first, last = parts.agg(F.min(new), F.max("midnight")).first()
    if first is None:
        return
    so_far = Window.partitionBy("kind", "key").orderBy("midnight")
    days = parts.where(F.col("kind") != RECORD).groupBy("midnight", "kind", "key").agg(*(F.sum(c).alias(c) for c in SUMS))
    until = F.coalesce(F.lead("midnight").over(so_far) - 1, F.lit(last)).alias("until")
    running = days.select("midnight", until, "kind", "key", *(F.sum(c).over(so_far).alias(c) for c in SUMS)).where(F.col("until") >= first)
    # All five tables are read from these sums, which are stored once per change and not per midnight.
    sums_path = batch_path(posixpath.join(root, "running_totals"), upto)
    running.write.mode("overwrite").parquet(sums_path)
    sums = spark.read.schema(f"{DAY_TOTALS}, until bigint").parquet(sums_path)
    tables = changelog_rows(sums, by=["midnight", "until"])
    rows = in_one_table({name: tables[name] for name in schemas.SERVED_CHANGELOGS}, by=["midnight", "until"])
    midnights = F.explode(F.sequence(F.greatest("midnight", F.lit(first)), "until")).alias("midnight")
    rows.select(midnights, *rows.columns[2:]).write.mode("overwrite").parquet(batch_path(path, upto))
    published.mark(spark, upto)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All published snapshots: snapshot_at, served_table, key and the columns of the served tables."""
    path, published = _snapshots(root)
    last = published.last(spark)
    if last < 0:
        stored = spark.createDataFrame([], f"{SNAPSHOTS}, batch_id bigint")
    else:
        stored = spark.read.schema(f"{SNAPSHOTS}, batch_id bigint").parquet(path).where(F.col("batch_id") <= last)
    newest = stored.groupBy("midnight").agg(F.max("batch_id").alias("batch_id"))
    at = F.timestamp_seconds(F.col("midnight") * 86400).alias("snapshot_at")
    return stored.join(newest, ["midnight", "batch_id"]).select(at, *stored.columns[1:-1])
