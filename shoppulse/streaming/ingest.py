"""Streaming ingest of the event topics into typed tables, malformed records set aside.

One query reads the raw records of the event topics from the earliest offset,
decodes each record once with its own topic's declared schema, drops redelivered
copies, and appends the result to a Parquet folder with Spark's exactly-once file
sink, partitioned by ``topic`` and ``status``: ``typed`` rows (in a ``row_<topic>``
struct) and ``quarantined`` raw records. Restarting with the same checkpoint resumes
without losing or repeating records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse import schemas
from shoppulse.operators.lateness import late_events
from shoppulse.sources.topics import decode_event_records, distinct_records
from shoppulse.streaming.runner import start_file_sink

TYPED, QUARANTINED = "typed", "quarantined"

# Stored layout: one struct per event topic, the raw text of malformed records, and
# the two partition columns.
STORED = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        *[T.StructField(f"row_{t}", schemas.EVENT_SCHEMAS[t]) for t in schemas.EVENT_TOPICS],
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def decoded_for_storage(
    records: DataFrame, topics: Sequence[str] = schemas.EVENT_TOPICS, redelivered: bool = False
) -> DataFrame:
    """Decoded event records in the stored layout; raw text kept only for malformed ones.

    Set ``redelivered`` for sources that can hold copies of a record, such as a topic dump:
    each record id then counts once, however far apart its copies are (see
    ``distinct_records``). A checkpointed query never gets a Kafka offset twice, so a Kafka
    source needs no such state.
    """
    own = records.where(F.col("topic").isin(*topics))
    decoded = decode_event_records(distinct_records(own) if redelivered else own, topics)
    return decoded.select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        *[
            (F.col(f"row_{t}") if t in topics else F.lit(None).cast(schemas.EVENT_SCHEMAS[t])).alias(f"row_{t}")
            for t in schemas.EVENT_TOPICS
        ],
        F.when(~F.col("well_formed"), F.col("value")).alias("value"),
        "topic",
        F.when(F.col("well_formed"), F.lit(TYPED)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )


def start_ingest(
    records: DataFrame,
    path: str,
    checkpoint: str,
    topics: Sequence[str] = schemas.EVENT_TOPICS,
    trigger: dict | None = None,
    redelivered: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Decode the given event topics from a record stream into path (partitioned by topic and status)."""
    out = decoded_for_storage(records, topics, redelivered)
    return start_file_sink(
        out, path, checkpoint, partition_by=("topic", "status"), trigger=trigger, state_partitions=state_partitions
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def _typed(stored: DataFrame, topic: str) -> DataFrame:
    return stored.where((F.col("topic") == topic) & (F.col("status") == TYPED))


def read_typed(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Typed rows an ingest job has committed: (msg_partition, msg_offset, <schema fields>)."""
    return _typed(_stored(spark, path), topic).select("msg_partition", "msg_offset", f"row_{topic}.*")


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Malformed records an ingest job has set aside: (topic, msg_partition, msg_offset, value)."""
    stored = _stored(spark, path)
    return stored.where(F.col("status") == QUARANTINED).select("topic", "msg_partition", "msg_offset", "value")


def read_late_events(spark: SparkSession, path: str, delay: str = "5 seconds") -> DataFrame:
    """Clicks and orders that came behind the watermark of their topic partition (see ``late_events``).

    They are typed rows like any others, so every metric over the ingested tables counts them.
    """
    times = F.coalesce(*(F.col(f"row_{t}.ts") for t in schemas.WATERMARKED_TOPICS))
    typed = _stored(spark, path).where(F.col("topic").isin(*schemas.WATERMARKED_TOPICS) & (F.col("status") == TYPED))
    return late_events(typed.select("topic", "msg_partition", "msg_offset", "msg_ts", times.alias("ts")), delay)


def stream_typed_topics(spark: SparkSession, path: str, topics: Sequence[str], after_micros: int | None = None) -> dict[str, DataFrame]:
    """Typed rows of several topics from one stream over an ingest job's output.

    The topics share a single file-stream source, so each new file is listed and
    read once per micro-batch however many topics a downstream job uses. With
    ``after_micros``, files written up to that time are listed but not read.
    """
    stored = spark.readStream.schema(STORED).parquet(path)
    if after_micros is not None:
        stored = stored.where(F.col("_metadata.file_modification_time") > F.timestamp_micros(F.lit(after_micros)))
    return {t: _typed(stored, t).select(f"row_{t}.*") for t in topics}
