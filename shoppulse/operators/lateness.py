"""Events that arrive behind the watermark of their topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.running import greatest, in_stretches, tasks_for, with_running

PARTITION = ("topic", "msg_partition")
ARRIVAL = ("msg_ts", "msg_offset")


def late_events(events: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """(topic, msg_partition, msg_offset, ts, watermark) of every event whose ts is not after its watermark.

    An event's watermark is the greatest ts that arrived before it in its topic partition,
    less ``delay``; the first event has none. Arrival is told by ``msg_ts``, then
    ``msg_offset``, not by when a stream happened to read the record. Events without a ts are
    left out. ``events`` holds each record once.
    """
    tasks = tasks_for(events.count())
    timed = in_stretches(events.where(F.col("ts").isNotNull()), PARTITION, ARRIVAL, tasks)
    watermark = F.col("newest") - F.expr(f"INTERVAL {delay}")
    known = with_running(timed, PARTITION, ARRIVAL, tasks, newest=greatest(F.col("ts"))).withColumn("watermark", watermark)
    return known.where(F.col("ts") <= F.col("watermark")).select(*PARTITION, "msg_offset", "ts", "watermark")
