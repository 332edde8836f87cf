"""Keyed changelogs: encoding, compaction to current state, and joins of current states.

A changelog record is (key, value, offset): key and value are JSON objects, the
value repeats the key columns, and a NULL value deletes the key. The current
state of a key is the value of its record with the highest offset.

Compaction is one aggregation with ``max_by`` over the offset, so a key holding a
large share of the records is reduced map-side before the shuffle. ``max_by``
skips rows whose ordering is NULL, which lets one aggregation keep the latest
record of each side of a join apart (the ordering is NULL for the other side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse import schemas
from shoppulse.functions.columns import ratio
from shoppulse.functions.json_codec import decode_changelog_value, encode_json_object


def encode_changelog(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """(key, value) records of an updating table: JSON key of the key columns, JSON value of all columns.

    Rows with a ``_deleted`` column set to true become deletes (NULL value).
    """
    cols = list(columns or [c for c in df.columns if c != "_deleted"])
    value = encode_json_object(cols)
    if "_deleted" in df.columns:
        value = F.when(~F.coalesce(F.col("_deleted"), F.lit(False)), value)
    return df.select(encode_json_object(list(keys)).alias("key"), value.alias("value"))


def current_state(records: DataFrame, partition_by: Sequence[str] = ("topic",)) -> DataFrame:
    """Compact (…, key, value, msg_offset) records to the live value per key, keys compared as text.

    Copies of a record share its offset and value. Keys whose last record is a
    delete are absent. Returns (*partition_by, key, value).
    """
    latest = records.groupBy(*partition_by, "key").agg(
        F.max_by(F.struct("value"), "msg_offset").alias("last")
    )
    return latest.where(F.col("last.value").isNotNull()).select(*partition_by, "key", F.col("last.value").alias("value"))


def key_field(key_json: Column, name: str) -> Column:
    """The named string field of a JSON key object (NULL when absent or JSON null)."""
    return F.from_json(key_json, T.StructType([T.StructField(name, T.StringType())]))[name]


def keyed_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of one changelog topic with the key column decoded from the JSON key.

    Returns (<key column>, value, msg_offset, msg_partition, key).
    """
    (key_name,), _ = schemas.CHANGELOGS[topic]
    return records.where(F.col("topic") == topic).select(
        key_field(F.col("key"), key_name).alias(key_name), "value", "msg_offset", "msg_partition", "key"
    )


def latest_by_key(keyed: DataFrame, key_name: str) -> DataFrame:
    """(key column, value, msg_offset, deleted): the last record per decoded key, deletes included."""
    last = keyed.groupBy(key_name).agg(F.max_by(F.struct("value", "msg_offset"), "msg_offset").alias("last"))
    return last.select(
        key_name,
        F.col("last.value").alias("value"),
        F.col("last.msg_offset").alias("msg_offset"),
        F.col("last.value").isNull().alias("deleted"),
    )


def decode_state(latest: DataFrame, topic: str) -> DataFrame:
    """Live rows of a changelog as typed columns: the key from the record key, values from the value."""
    (key_name,), value_schema = schemas.CHANGELOGS[topic]
    fields = [f.name for f in value_schema.fields if f.name != key_name]
    row = decode_changelog_value(F.col("value"), value_schema)
    return latest.where(~F.col("deleted")).select(key_name, *[row[f].alias(f) for f in fields])


def changelog_table(records: DataFrame, topic: str) -> DataFrame:
    """The table a keyed changelog describes, records with a NULL key left out."""
    (key_name,), _ = schemas.CHANGELOGS[topic]
    keyed = keyed_records(records, topic).where(F.col(key_name).isNotNull())
    return decode_state(latest_by_key(keyed, key_name), topic)


def rejected_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of a keyed changelog whose key column decodes to NULL: they cannot be applied."""
    (key_name,), _ = schemas.CHANGELOGS[topic]
    return keyed_records(records, topic).where(F.col(key_name).isNull()).select(
        F.lit(topic).alias("topic"), "msg_partition", "msg_offset", "key", "value"
    )


def _side_struct(topic: str) -> Column:
    return F.max_by(F.struct("value"), F.when(F.col("topic") == topic, F.col("msg_offset")))


def join_changelogs(
    records: DataFrame,
    left_topic: str,
    right_topic: str,
    key_name: str,
    how: str,
    left_field: str,
    right_field: str,
) -> DataFrame:
    """Join the current states of two keyed changelogs, revised as either side changes.

    One aggregation per key keeps each side's last record apart. Returns (key,
    left_field, right_field, conversion_rate, deleted): ``deleted`` marks keys whose
    joined row no longer exists (the left side, or for an inner join either side,
    is missing or deleted), so a downstream changelog can remove them.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    both = records.where(F.col("topic").isin(left_topic, right_topic)).select(
        key_field(F.col("key"), key_name).alias(key_name), "topic", "value", "msg_offset"
    )
    sides = both.where(F.col(key_name).isNotNull()).groupBy(key_name).agg(
        _side_struct(left_topic).alias("l"), _side_struct(right_topic).alias("r")
    )
    _, left_schema = schemas.CHANGELOGS[left_topic]
    _, right_schema = schemas.CHANGELOGS[right_topic]
    lv = F.col("l.value")
    rv = F.col("r.value")
    left_val = decode_changelog_value(lv, left_schema)[left_field]
    right_val = decode_changelog_value(rv, right_schema)[right_field]
    present = lv.isNotNull() if how == "left" else lv.isNotNull() & rv.isNotNull()
    return sides.select(
        key_name,
        left_val.alias(left_field),
        right_val.alias(right_field),
        ratio(right_val, left_val).alias("conversion_rate"),
        (~F.coalesce(present, F.lit(False))).alias("deleted"),
    )


def user_conversion_from_changelogs(records: DataFrame) -> DataFrame:
    """Left join of the current clicks_per_user and orders_per_user states: live rows only."""
    joined = join_changelogs(records, "clicks_per_user", "orders_per_user", "username", "left", "clicks", "orders")
    return joined.where(~F.col("deleted")).drop("deleted")


def referrer_conversion_from_changelogs(records: DataFrame) -> DataFrame:
    """Inner join of the current clicks_per_referrer and orders_per_referrer states: live rows only."""
    joined = join_changelogs(records, "clicks_per_referrer", "orders_per_referrer", "referrer", "inner", "clicks", "orders")
    return joined.where(~F.col("deleted")).drop("deleted")


def serving_changes(records: DataFrame, topic: str) -> DataFrame:
    """Changes to apply to the served copy of a keyed changelog.

    One row per decoded, non-null key: its last record's value columns, ``deleted``
    for a NULL value, and that record's ``msg_offset``. Records with a NULL key are
    left out (see ``rejected_records``).
    """
    (key_name,), value_schema = schemas.CHANGELOGS[topic]
    keyed = keyed_records(records, topic).where(F.col(key_name).isNotNull())
    latest = latest_by_key(keyed, key_name)
    row = decode_changelog_value(F.col("value"), value_schema)
    fields = [f.name for f in value_schema.fields if f.name != key_name]
    return latest.select(key_name, *[row[f].alias(f) for f in fields], "deleted", "msg_offset")


def changelog_rows(records: DataFrame, topic: str, value_schema: T.StructType | None = None) -> DataFrame:
    """Live rows of a changelog written by a job, keys compared as stored text.

    Unlike a served table, a key whose column is NULL (such as the NULL referrer
    group) is an ordinary key here. Columns come from the value.
    """
    if value_schema is None:
        _, value_schema = schemas.CHANGELOGS[topic]
    live = current_state(records.where(F.col("topic") == topic))
    row = decode_changelog_value(F.col("value"), value_schema)
    return live.select(*[row[f.name].alias(f.name) for f in value_schema.fields])
