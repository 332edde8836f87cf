"""Decoding quarantined event records again under a corrected schema.

The job streams what the ingest job has quarantined and writes it anew, in the same layout:
recovered records as typed rows, the others as quarantined ones. The typed events are then
those of both outputs, and what is still quarantined is in the second one. Its checkpoint
remembers which records were decoded again, so none is moved twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse import schemas
from shoppulse.functions.json_codec import decode_json_records_by_kind, parse_event_time
from shoppulse.streaming.ingest import QUARANTINED, STORED, TYPED, read_typed
from shoppulse.streaming.runner import start_file_sink

# A number field whose value is a string that holds a JSON number and nothing else.
QUOTED_NUMBER = r'"(order_id|items|amount)"(\s*:\s*)"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"'


def _with_text_times(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType() if f.dataType == T.TimestampType() else f.dataType) for f in schema.fields])


def decode_again(quarantined: DataFrame) -> DataFrame:
    """Quarantined records in the stored layout of ``streaming.ingest``, typed where they are well-formed now.

    Two corrections apply. Numbers may be quoted, if the field accepts what the quotes hold.
    The time of a click or order may be any string; one that is no event time becomes NULL.
    """
    unquoted = F.regexp_replace("value", QUOTED_NUMBER, '"$1"$2$3').alias("corrected")
    records = quarantined.select("topic", "msg_partition", "msg_offset", "msg_ts", "value", unquoted)
    texts = {topic: _with_text_times(schemas.EVENT_SCHEMAS[topic]) for topic in schemas.EVENT_TOPICS}
    decoded = decode_json_records_by_kind(records, texts, F.col("topic"), "corrected")

    def row(topic: str):
        found = F.col(f"row_{topic}")
        fields = [
            (parse_event_time(found[f.name]) if f.dataType == T.TimestampType() else found[f.name]).alias(f.name)
            for f in schemas.EVENT_SCHEMAS[topic].fields
        ]
        return F.when(found.isNotNull(), F.struct(*fields)).alias(f"row_{topic}")

    return decoded.select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        *map(row, schemas.EVENT_TOPICS),
        F.when(~F.col("well_formed"), F.col("value")).alias("value"),
        "topic",
        F.when(F.col("well_formed"), TYPED).otherwise(QUARANTINED).alias("status"),
    )


def start_recovery(spark: SparkSession, ingested: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode what an ingest job has quarantined under ``ingested`` again, into ``path``."""
    stored = spark.readStream.schema(STORED).parquet(ingested)
    again = decode_again(stored.where(F.col("status") == QUARANTINED))
    return start_file_sink(again, path, checkpoint, partition_by=("topic", "status"), trigger=trigger)


def read_all_typed(spark: SparkSession, ingested: str, path: str, topic: str) -> DataFrame:
    """Typed rows of a topic, recovered ones included."""
    return read_typed(spark, ingested, topic).unionByName(read_typed(spark, path, topic))


def read_recovery(spark: SparkSession, path: str) -> DataFrame:
    """One row per record that was decoded again: its position, whether it is ``recovered``, and its fields if so."""
    stored = spark.read.schema(STORED).parquet(path)
    rows = {topic: F.col(f"row_{topic}") for topic in schemas.EVENT_TOPICS}

    def field(name: str):
        return F.coalesce(*(rows[topic][name] for topic in schemas.EVENT_TOPICS if name in schemas.EVENT_SCHEMAS[topic].names)).alias(name)

    times = F.coalesce(*(rows[topic]["ts"] for topic in schemas.WATERMARKED_TOPICS))
    return stored.select(
        "topic",
        "msg_partition",
        "msg_offset",
        (F.col("status") == TYPED).alias("recovered"),
        field("username"),
        times.alias("ts"),
        rows[schemas.PAYMENT_TOPIC]["ts"].alias("payment_ts"),
        *map(field, ("page", "referrer", "session_id", "order_id", "items", "amount")),
    )
