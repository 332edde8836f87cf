"""Starting the running totals anew from saved state, so that their state partitions can change.

Spark fixes the number of state partitions when a query first starts. To change it, the saved
sums are read with Spark's state source and stored as rows. A new query with a checkpoint of its
own takes them as its first input, beside the events stored since. It reads no earlier event.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sources.sinks import batch_path
from shoppulse.sources.tables import path_exists

# The sums per key as the state source gives them, by position, named as in ``shop_job.event_rows``.
SUMS = "struct<c: bigint, n: bigint, k: bigint, m: bigint, amount: double>"
CARRIED = "kind string, key string, c bigint, n bigint, k bigint, m bigint, amount double"


class Start(NamedTuple):
    """Where a totals query starts: its checkpoint, the number of its first micro-batch, the
    time of the newest file it need not read, and the folder of carried sums."""

    checkpoint: str
    first_batch: int = 0
    newest_micros: int | None = None
    carried: str | None = None

    def carried_sums(self, spark: SparkSession) -> DataFrame | None:
        return spark.readStream.schema(CARRIED).parquet(self.carried) if self.carried else None


def last_start(spark: SparkSession, root: str) -> Start:
    """The start of the totals query under root after the last handover, if there was any."""
    handovers, checkpoint = posixpath.join(root, "handovers"), posixpath.join(root, "checkpoint", "kpis")
    if not path_exists(spark, handovers):
        return Start(checkpoint)
    last = spark.read.schema("newest_micros bigint, batch_id bigint").parquet(handovers).orderBy(F.desc("batch_id")).first()
    return Start(f"{checkpoint}-{last['batch_id']}", last["batch_id"], last["newest_micros"], batch_path(posixpath.join(root, "carried"), last["batch_id"]))


def hand_over(spark: SparkSession, root: str, events: str, next_batch: int) -> None:
    """Store the sums of the totals query under root for a new query, which starts with micro-batch ``next_batch``.

    The query has stopped after reading all files under ``events``, and nothing writes there now.
    The handover counts once its last file is written; before, the old query can go on.
    """
    state = spark.read.format("statestore").load(last_start(spark, root).checkpoint)
    sums = state.select("key.kind", "key.key", F.col("value").cast(SUMS).alias("sums")).select("kind", "key", "sums.*")
    sums.write.mode("overwrite").parquet(batch_path(posixpath.join(root, "carried"), next_batch))
    newest = spark.read.parquet(events).agg(F.max(F.unix_micros("_metadata.file_modification_time")).alias("newest_micros"))
    newest.write.mode("overwrite").parquet(batch_path(posixpath.join(root, "handovers"), next_batch))
