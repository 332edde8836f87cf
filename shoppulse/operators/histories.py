"""Every change that the join of two keyed changelogs goes through, not only its final state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.columns import ratio
from shoppulse.functions.json_codec import decode_changelog_value
from shoppulse.operators.changelogs import key_field
from shoppulse.operators.running import greatest, in_stretches, latest, tasks_for, total, with_running
from shoppulse.sources.topics import distinct_records

APPLIED = ("time", "side", "msg_offset")


def join_history(
    records: DataFrame, left_topic: str, right_topic: str, key_name: str, how: str, left_field: str, right_field: str
) -> DataFrame:
    """(key, change_no, op, left_field, right_field, conversion_rate): one row per change of a key's joined row.

    Records apply one at a time: by the greatest ``msg_ts`` that their topic and key had up to
    their offset, the left topic first, then by offset. The joined row is that of
    ``changelogs.join_changelogs`` over the records applied so far. A record that makes it
    appear or change gives an ``upsert`` with the new values, one that makes it vanish a
    ``delete`` with NULLs, any other none. Copies of a record apply once; records with a NULL
    key are left out. A key with many records is replayed in stretches by several tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    side = F.when(F.col("topic") == left_topic, 0).otherwise(1)

    def field(topic: str, name: str) -> Column:
        return decode_changelog_value(F.col("value"), schemas.CHANGELOGS[topic][1])[name]

    own = distinct_records(records.where(F.col("topic").isin(left_topic, right_topic))).select(
        key_field(F.col("key"), key_name).alias("key"),
        side.alias("side"),
        "msg_offset",
        "msg_ts",
        F.struct(
            F.col("value").isNotNull().alias("live"),
            F.when(side == 0, field(left_topic, left_field)).otherwise(field(right_topic, right_field)).alias("value"),
        ).alias("record"),
    )
    by_offset = ("key", "side"), ("msg_offset",)
    tasks = tasks_for(records.count())
    timed = with_running(in_stretches(own.where(F.col("key").isNotNull()), *by_offset, tasks), *by_offset, tasks, newest=greatest(F.col("msg_ts")))
    timed = timed.withColumn("time", F.greatest("newest", "msg_ts")).drop("newest", "stretch")

    applied = in_stretches(timed, ("key",), APPLIED, tasks)
    sides = {name: latest(F.when(F.col("side") == number, F.col("record")), APPLIED) for number, name in enumerate(("left", "right"))}
    states = with_running(applied, ("key",), APPLIED, tasks, **sides)

    def joined(left: Column, right: Column) -> Column:
        """The joined row, NULL where there is none."""
        present = left["live"] if how == "left" else left["live"] & right["live"]
        values = [left["value"].alias(left_field), right["value"].alias(right_field)]
        return F.when(present, F.struct(*values, ratio(right["value"], left["value"]).alias("conversion_rate")))

    before = joined(F.col("left"), F.col("right"))
    after = joined(
        F.when(F.col("side") == 0, F.col("record")).otherwise(F.col("left")), F.when(F.col("side") == 1, F.col("record")).otherwise(F.col("right"))
    )
    changes = states.select("key", *APPLIED, "stretch", before.alias("before"), after.alias("after")).where(~F.col("before").eqNullSafe(F.col("after")))
    numbered = with_running(changes, ("key",), APPLIED, earlier=total(F.lit(1)))
    op = F.when(F.col("after").isNull(), "delete").otherwise("upsert")
    values = [F.col(f"after.{name}").alias(name) for name in (left_field, right_field, "conversion_rate")]
    return numbered.select("key", (F.col("earlier") + 1).cast("long").alias("change_no"), op.alias("op"), *values)
