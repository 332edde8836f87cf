"""Starting and finishing streaming queries.

Every job takes a checkpoint location and a trigger. ``{"availableNow": True}``
replays everything available and stops (backfill); ``{"processingTime": "1
minute"}`` keeps the job current. Restarting with the same checkpoint resumes
where the last committed micro-batch ended.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.util import inheritable_thread_target

from shoppulse.sources.tables import path_exists

BACKFILL = {"availableNow": True}


def _start(writer: DataStreamWriter, stream: DataFrame, state_partitions: int | None) -> StreamingQuery:
    """Start a query; with state_partitions, a new query sizes its state stores to it.

    Spark takes the partition count of a stateful query from the session when the
    query first starts and keeps it in the checkpoint, so the setting only matters for
    a new checkpoint and is restored in the session right after the start.
    """
    if not state_partitions:
        return writer.start()
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def start_foreach_batch(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run handle_batch(batch_df, batch_id) on each micro-batch of stream."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or BACKFILL))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, stream, state_partitions)


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or BACKFILL))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, stream, state_partitions)


def finish(*queries: StreamingQuery) -> None:
    """Wait for backfill queries to stop; a failed query raises its error."""
    for q in queries:
        q.awaitTermination()


def await_output(spark: SparkSession, query: StreamingQuery, path: str, poll_seconds: float = 0.2) -> None:
    """Wait until a file-sink query has set up its output folder, while new input keeps arriving.

    From then on, a stream over the folder reads exactly what the query commits. Raises
    if the query stops before.
    """
    while not path_exists(spark, posixpath.join(path, "_spark_metadata")):
        if not query.isActive:
            raise query.exception() or RuntimeError(f"the query writing {path} stopped before its first output")
        time.sleep(poll_seconds)


def rows_dropped_late(query: StreamingQuery) -> int:
    """Rows that a query's watermark has dropped, over the progress reports Spark still holds."""
    return sum(o["numRowsDroppedByWatermark"] for p in query.recentProgress for o in p["stateOperators"])


def with_late_event_allowance(events: DataFrame, delay: str = "5 seconds", ts: str = "ts") -> DataFrame:
    """Declare how far event time may run behind on a click or order stream.

    The KPI jobs group by user or channel, never by event time, so the watermark
    only bounds state of event-time operators added downstream: late rows are still
    counted by every KPI.
    """
    return events.withWatermark(ts, delay)


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch that feeds several outputs, so its plan (state updates
    included) runs once rather than once per output."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()


def run_concurrently(writes: list[Callable[[], None]], max_workers: int = 8) -> None:
    """Run independent Spark writes of one micro-batch as concurrent jobs; re-raise the first failure.

    The outputs of a batch do not depend on each other, so their jobs can share the
    cluster instead of queueing. A failure fails the batch, which is then replayed
    and rewrites every output.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        # The threads take over the stream's job group, so that stopping the query stops the writes.
        inherit = inheritable_thread_target(SparkSession.active())
        for future in [pool.submit(inherit(w)) for w in writes]:
            future.result()


# End of a bounded input: an event time far beyond any real one.
END_OF_INPUT = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


def with_control(stream: DataFrame, control_path: str, schema: T.StructType) -> DataFrame:
    """The stream plus a control stream from control_path, which the job itself writes.

    A watermarked job over a bounded input closes its last event-time groups only
    when the watermark moves past them; ``close_input`` writes one marker row with a
    far-future event time and no other values into the control stream to do that.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], schema).write.mode("append").parquet(control_path)
    return stream.unionByName(spark.readStream.schema(schema).parquet(control_path))


def close_input(spark: SparkSession, control_path: str, schema: T.StructType, event_time: str) -> None:
    """Declare a bounded input complete: the next run closes every open event-time group."""
    row = {f.name: None for f in schema.fields}
    row[event_time] = END_OF_INPUT
    spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema).write.mode("append").parquet(control_path)
