"""Streaming jobs over keyed changelogs: publishing to served tables and joining changelogs.

Changelog records arrive as a stream of (topic, msg_partition, msg_offset, key,
value, msg_ts). Both jobs keep, per key, the record with the highest offset, so a
redelivered copy (same offset, same value) changes nothing and needs no separate
de-duplication step or state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse import schemas
from shoppulse.operators import changelogs
from shoppulse.operators.histories import join_history
from shoppulse.sources.sinks import FileServingTable, JdbcServingTable
from shoppulse.streaming.kpi_jobs import ChangelogWriter, start_changelog_job
from shoppulse.streaming.runner import computed_once, start_file_sink, start_foreach_batch

# The conversion changelogs and the two changelogs that each is joined from.
CONVERSION_JOINS = {
    "retail_conversion_rate": ("clicks_per_user", "orders_per_user", "username", "left"),
    "conversion_by_referrer": ("clicks_per_referrer", "orders_per_referrer", "referrer", "inner"),
}


def start_publish(
    records: DataFrame,
    topic: str,
    table: FileServingTable | JdbcServingTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a served table equal to a keyed changelog by upserting and deleting by key.

    Per micro-batch: records with a NULL key are rejected and reported; the rest are
    reduced to the last record per key, which becomes an upsert or, for a NULL value,
    a delete. Replaying a batch rewrites the same changes, so it changes nothing.
    """
    table.create_if_missing()
    own = records.where(F.col("topic") == topic)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as records_once:
            table.reject(changelogs.rejected_records(records_once, topic), batch_id)
            table.upsert(changelogs.serving_changes(records_once, topic), batch_id)

    return start_foreach_batch(own, handle, checkpoint, "append", trigger)


def start_changelog_join(
    records: DataFrame,
    left_topic: str,
    right_topic: str,
    key_name: str,
    how: str,
    left_field: str,
    right_field: str,
    write: ChangelogWriter,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Join two keyed changelogs' current states into a third changelog, deletes included.

    State is one row per key holding each side's last record, so an update on
    either side revises the joined row, and a key that loses a required side is
    deleted downstream rather than left stale.
    """
    own = records.where(F.col("topic").isin(left_topic, right_topic))
    joined = changelogs.join_changelogs(own, left_topic, right_topic, key_name, how, left_field, right_field)
    out = joined.withColumnRenamed("deleted", "_deleted")
    return start_changelog_job(out, [key_name], write, checkpoint, trigger, state_partitions)


def start_user_conversion_from_changelogs(
    records: DataFrame, write: ChangelogWriter, checkpoint: str, **job
) -> StreamingQuery:
    """retail_conversion_rate from clicks_per_user left-joined with orders_per_user."""
    return start_changelog_join(
        records, "clicks_per_user", "orders_per_user", "username", "left", "clicks", "orders", write, checkpoint, **job
    )


def start_referrer_conversion_from_changelogs(
    records: DataFrame, write: ChangelogWriter, checkpoint: str, **job
) -> StreamingQuery:
    """conversion_by_referrer from clicks_per_referrer inner-joined with orders_per_referrer."""
    return start_changelog_join(
        records, "clicks_per_referrer", "orders_per_referrer", "referrer", "inner", "clicks", "orders", write, checkpoint, **job
    )


def start_conversion_records(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the records of the four changelogs behind the conversion joins to a table, each exactly once."""
    topics = [topic for left, right, *_ in CONVERSION_JOINS.values() for topic in (left, right)]
    own = records.where(F.col("topic").isin(*topics)).select(*schemas.CHANGELOG_RECORDS.names)
    return start_file_sink(own, path, checkpoint, partition_by=("topic",), trigger=trigger)


def read_conversion_history(spark: SparkSession, path: str) -> DataFrame:
    """Every upsert and delete of both conversion joins over the records appended so far.

    (target, key, change_no, op, clicks, orders, conversion_rate), by the records' own times and
    offsets: what a stream read first, or in which batch, makes no difference.
    """
    records = spark.read.schema(schemas.CHANGELOG_RECORDS).parquet(path)
    parts = [
        join_history(records, left, right, key, how, "clicks", "orders").select(F.lit(target).alias("target"), "*")
        for target, (left, right, key, how) in CONVERSION_JOINS.items()
    ]
    return parts[0].unionByName(parts[1])
