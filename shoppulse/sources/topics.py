"""Event topics: raw records in, typed click/order/payment rows and quarantined records out.

A topic record has (topic, msg_partition, msg_offset, msg_key, value, msg_ts),
the columns of a topic dump table and, renamed, of Spark's Kafka source. A record
is identified by (topic, msg_partition, msg_offset); a redelivered copy is the
same record and is decoded once.

Decoding applies the declared schema with no inference (see
``shoppulse.functions.json_codec``). A record that fails it is not dropped: it is
set aside, with its position and raw text, in a quarantine table.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.json_codec import decode_json_records, decode_json_records_by_kind, encode_json_object
from shoppulse.sources.tables import path_exists

RECORD_ID = ("topic", "msg_partition", "msg_offset")


def kafka_topic_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """A stream of raw records from Kafka topics, named like a topic dump table.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id (topic, msg_partition, msg_offset).

    On a batch table this is an aggregation whose partial step drops copies before the
    shuffle. On a stream, the ids seen so far are kept as state, without a time limit: no
    record is late, in whatever order records arrive. State grows by two small entries per
    record, so it belongs in RocksDB. Copies are first dropped within each input task's
    share, so that a record copied many times does not reach one task in all its copies.
    """
    if not records.isStreaming:
        return records.dropDuplicates(list(RECORD_ID))
    shared = records.withColumn("input_share", F.spark_partition_id())
    return shared.dropDuplicates([*RECORD_ID, "input_share"]).drop("input_share").dropDuplicates(list(RECORD_ID))


def decode_topic(records: DataFrame, topic: str) -> DataFrame:
    """Every record of one event topic with its typed row and a well-formed flag.

    Returns (topic, msg_partition, msg_offset, msg_ts, value, well_formed, <schema
    fields>). Decoding is a per-record map, so it runs in the scan stage, before any
    de-duplication shuffle; copies of a record decode identically.
    """
    ts = F.col("msg_ts") if "msg_ts" in records.columns else F.lit(None).cast("timestamp").alias("msg_ts")
    own = records.where(F.col("topic") == topic).select("topic", "msg_partition", "msg_offset", ts, "value")
    return decode_json_records(own, schemas.EVENT_SCHEMAS[topic])


def decode_event_records(records: DataFrame, topics: Sequence[str] = schemas.EVENT_TOPICS) -> DataFrame:
    """Every record of the event topics, each decoded once with its own topic's schema.

    Returns (topic, msg_partition, msg_offset, msg_ts, value, well_formed) and one
    struct column ``row_<topic>`` per event topic, set for that topic's well-formed
    records. One pass serves all topics, so the records are read once. Only the fields that
    the given topics declare are checked.
    """
    ts = F.col("msg_ts") if "msg_ts" in records.columns else F.lit(None).cast("timestamp").alias("msg_ts")
    own = records.where(F.col("topic").isin(*topics)).select("topic", "msg_partition", "msg_offset", ts, "value")
    return decode_json_records_by_kind(own, {t: schemas.EVENT_SCHEMAS[t] for t in topics}, F.col("topic"))


def typed_rows(decoded: DataFrame, topic: str) -> DataFrame:
    """Well-formed rows: (msg_partition, msg_offset, <schema fields>)."""
    fields = [f.name for f in schemas.EVENT_SCHEMAS[topic].fields]
    return decoded.where(F.col("well_formed")).select("msg_partition", "msg_offset", *fields)


def malformed(decoded: DataFrame) -> DataFrame:
    """Malformed records: (topic, msg_partition, msg_offset, value) with value as stored."""
    return decoded.where(~F.col("well_formed")).select("topic", "msg_partition", "msg_offset", "value")


def ingest_topic(records: DataFrame, topic: str) -> DataFrame:
    """Typed rows of one event topic from raw records, one row per record."""
    return typed_rows(distinct_records(decode_topic(records, topic)), topic)


def quarantine(records: DataFrame, topics: Sequence[str] = schemas.EVENT_TOPICS) -> DataFrame:
    """Every malformed record of the event topics, once each."""
    return malformed(decode_event_records(records, topics)).dropDuplicates(list(RECORD_ID))


def encode_events(df: DataFrame, topic: str) -> DataFrame:
    """(topic, value): one unkeyed JSON record per row, every column included, NULL as null.

    Event times are written as UTC 'yyyy-MM-dd HH:mm:ss.SSS'; payment times stay text.
    """
    cols = [f.name for f in schemas.EVENT_SCHEMAS[topic].fields]
    return df.select(F.lit(topic).alias("topic"), encode_json_object(cols).alias("value"))


def export_events(clicks: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """(topic, value) event records of all three event types; repeated rows stay repeated."""
    return (
        encode_events(clicks, schemas.CLICK_TOPIC)
        .unionByName(encode_events(orders, schemas.ORDER_TOPIC))
        .unionByName(encode_events(payments, schemas.PAYMENT_TOPIC))
    )


def write_event_records(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (topic, value) records as UTF-8 JSON lines, one folder per topic.

    Spark sorts what a task writes to several folders, whole records included. Each event topic
    is therefore written by itself, which needs no sort; of the output of ``export_events``,
    that reads each table once. Records of other topics come first, as they are fewest.
    """
    if mode == "ignore" and path_exists(records.sparkSession, path):
        return
    known = F.coalesce(F.col("topic").isin(*schemas.EVENT_TOPICS), F.lit(False))
    records.where(~known).write.mode(mode).partitionBy("topic").text(path)
    for topic in schemas.EVENT_TOPICS:
        records.where(F.col("topic") == topic).select("value").write.mode("append").text(posixpath.join(path, f"topic={topic}"))


def read_event_records(spark: SparkSession, path: str) -> DataFrame:
    """(topic, value) records written by write_event_records."""
    return spark.read.schema("value string, topic string").text(path).select("topic", "value")


def write_event_records_to_kafka(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Send (topic, value) records to Kafka unkeyed; needs the Spark Kafka connector."""
    writer = records.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
