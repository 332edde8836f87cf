"""Shopping sessions kept current from the click and order streams.

The stream keeps one row of state per user and half hour, and per user and order time. Each
micro-batch upserts the rows it changed; sessions are put together from them when they are
read. A late click therefore extends or joins sessions as if it had come in time, and a
replayed micro-batch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.running import tasks_for
from shoppulse.operators.sessions import VISIT_KEYS, sessions, visits
from shoppulse.sources.sinks import FileServingTable
from shoppulse.streaming.runner import start_foreach_batch

VISITS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("half_hour", T.TimestampType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField(
            "entry",
            T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("unknown", T.BooleanType()), T.StructField("referrer", T.StringType())]),
        ),
        T.StructField("last", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("basket", T.BooleanType()),
    ]
)


def visits_table(path: str) -> FileServingTable:
    return FileServingTable(path, VISIT_KEYS, VISITS)


def start_sessions(
    clicks: DataFrame, orders: DataFrame, table: FileServingTable, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep ``table`` (see ``visits_table``) current; ``read_sessions`` gives the sessions."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("deleted", F.lit(False)).withColumn("msg_offset", F.lit(int(batch_id)).cast("long")), batch_id)

    return start_foreach_batch(visits(clicks, orders), handle, checkpoint, "update", trigger, state_partitions=state_partitions)


def read_sessions(spark: SparkSession, table: FileServingTable) -> DataFrame:
    """The sessions of all clicks and orders consumed so far."""
    tasks = tasks_for(table.changes(spark))
    return sessions(table.read(spark, partitions=(tasks, "username", "half_hour")), tasks)
