"""Broker metric rollups: snapshots of gauge series and the recording rules over them.

Samples are long rows (metric, kafka_cluster_id, kafka_broker_id, topic,
partition, ts, value). A series is the metric plus its four labels, NULL equal to
NULL. The metrics are gauges, so before any sum each series is reduced to its
latest sample at each evaluation tick (the snapshot); summing raw samples would
count a series once per scrape.

The snapshot assigns every sample to the ticks whose look-back range holds it
(five ticks for a 5-minute look-back and 1-minute step) and keeps the latest
sample per tick and series. A row of that aggregation holds as many ticks as a
look-back has, one after the other, so a sample goes into two rows at most and the
labels of a series are shuffled once for all of them. The partial, map-side step
collapses a series' neighbouring samples before the shuffle, so a series with a
very large share of the samples is no hot spot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.columns import MICROS_PER_MINUTE
from shoppulse.schemas import SERIES_LABELS

METADATA_TOPIC = "__cluster_metadata"

CLUSTER, BROKER, TOPIC, PARTITION = "kafka_cluster_id", "kafka_broker_id", "topic", "partition"


def metric_snapshot(
    samples: DataFrame, step_minutes: int = 1, lookback_minutes: int = 5, labels: Sequence[str] = SERIES_LABELS, largest_of_equal: bool = False
) -> DataFrame:
    """Latest value of every series at each whole-UTC-minute tick, looking back a fixed range.

    A sample at ts belongs to tick t when t - lookback < ts <= t, so a sample exactly
    on a tick counts for that tick and the following ones inside the range. Copies of
    a sample are the same sample; NaN is an ordinary value. If a series can have different
    values at one time, ``largest_of_equal`` takes the largest (NaN above all numbers).
    Returns (eval_ts, metric, the labels, value); by default the labels are
    kafka_cluster_id, kafka_broker_id, topic and partition.
    """
    step = step_minutes * MICROS_PER_MINUTE
    lookback = lookback_minutes * MICROS_PER_MINUTE
    if lookback % step:
        raise ValueError("lookback must be a whole number of steps")
    timed = samples.where(F.col("ts").isNotNull()).withColumn("first_tick", _next_multiple(F.unix_micros(F.col("ts")), step))
    first, last = F.col("first_tick"), F.col("first_tick") + (lookback - step)
    ranges = F.array_distinct(F.array(first - F.pmod(first, F.lit(lookback)), last - F.pmod(last, F.lit(lookback))))
    assigned = timed.select("metric", *labels, "ts", "value", "first_tick", F.explode(ranges).alias("tick_us"))
    values = []
    for i, offset in enumerate(range(0, lookback, step)):
        counts = (F.col("tick_us") + offset).between(first, last)
        if largest_of_equal:
            latest = F.max(F.when(counts, F.struct("ts", "value")))["value"]
        else:
            latest = F.max_by("value", F.when(counts, F.col("ts")))
        values += [latest.alias(f"value_{i}"), F.bool_or(counts).alias(f"present_{i}")]
    series = ["metric", *labels]
    # Comparing structs makes Spark sort by these keys. Rows of one series then lie together and compress well.
    keys = [*series, "tick_us"] if largest_of_equal else ["tick_us", *series]
    return _one_row_per_tick(assigned.groupBy(*keys).agg(*values), series, range(0, lookback, step))


def _one_row_per_tick(rows: DataFrame, keys: Sequence[str], offsets: Sequence[int]) -> DataFrame:
    """(eval_ts, keys, value) from rows with a ``value_<i>`` for each i-th offset from ``tick_us``, where ``present_<i>``."""
    entries = [
        F.struct(F.timestamp_micros(F.col("tick_us") + offset).alias("eval_ts"), F.col(f"value_{i}").alias("value"), F.col(f"present_{i}").alias("present"))
        for i, offset in enumerate(offsets)
    ]
    return rows.select(*keys, F.inline(F.array(*entries))).where("present").select("eval_ts", *keys, "value")


def _next_multiple(us: Column, step: int) -> Column:
    rem = F.pmod(us, F.lit(step))
    return us - rem + F.when(rem > 0, F.lit(step)).otherwise(F.lit(0))


@dataclass(frozen=True)
class RecordingRule:
    """One recorded series: an aggregation of one metric's snapshot by some labels.

    op is "sum" (sum of values), "count_positive" (number of series above 0) or
    "max_then_sum" (largest value per partition across brokers, then summed).
    """

    record: str
    metric: str
    by: tuple[str, ...]
    op: str = "sum"
    exclude_metadata_topic: bool = False


# The fifteen broker recording rules, evaluated every minute: record name, metric
# (without its shared prefix), grouping labels, aggregation, and whether the
# metadata topic is left out.
BROKER_RULES: tuple[RecordingRule, ...] = (
    RecordingRule("log_size_by_broker", "log_size", (CLUSTER, BROKER), exclude_metadata_topic=True),
    RecordingRule("log_size_by_topic", "log_size", (CLUSTER, TOPIC), exclude_metadata_topic=True),
    RecordingRule("under_min_isr_by_broker", "partition_under_min_isr", (CLUSTER, BROKER)),
    RecordingRule("tier_size_by_broker", "log_tier_size", (CLUSTER, BROKER), exclude_metadata_topic=True),
    RecordingRule("replicas_by_topic", "partition_replicas_count", (CLUSTER, TOPIC)),
    RecordingRule("in_sync_replicas_by_topic", "partition_in_sync_replicas_count", (CLUSTER, TOPIC)),
    RecordingRule("fetch_rate_by_topic", "broker_topic_total_fetch_requests_rate_1_min", (CLUSTER, TOPIC)),
    RecordingRule("fetch_rate_by_broker", "broker_topic_total_fetch_requests_rate_1_min", (CLUSTER, BROKER)),
    RecordingRule("under_replicated_by_broker", "partition_under_replicated", (CLUSTER, BROKER)),
    RecordingRule("observer_replicas_by_topic", "partition_observer_replicas_count", (CLUSTER, TOPIC)),
    RecordingRule("under_replicated_by_topic", "partition_under_replicated", (CLUSTER, TOPIC)),
    RecordingRule("tier_size_by_cluster", "log_tier_size", (CLUSTER,), op="max_then_sum"),
    RecordingRule("partition_count_by_topic", "partition_replicas_count", (CLUSTER, TOPIC), op="count_positive"),
    RecordingRule("caught_up_replicas_by_topic", "partition_caught_up_replicas_count", (CLUSTER, TOPIC)),
    RecordingRule("tier_size_by_topic", "log_tier_size", (CLUSTER, TOPIC), op="max_then_sum"),
)

RULES_BY_NAME = {r.record: r for r in BROKER_RULES}

OUTPUT_LABELS = (CLUSTER, BROKER, TOPIC)


def _label(rule: RecordingRule, name: str) -> Column:
    return (F.col(name) if name in rule.by else F.lit(None).cast("string")).alias(name)


def _rule_entry(rule: RecordingRule) -> Column:
    """The (record, labels, value) entry a snapshot row contributes to a direct rule, or NULL."""
    keep = F.col("metric") == rule.metric
    if rule.exclude_metadata_topic:
        keep = keep & ~F.col(TOPIC).eqNullSafe(F.lit(METADATA_TOPIC))
    value = F.col("value")
    if rule.op == "count_positive":
        # NaN compares above every number in Spark, so it is excluded explicitly.
        keep = keep & (value > 0) & ~F.isnan(value)
        value = F.lit(1.0)
    return F.when(
        keep,
        F.struct(F.lit(rule.record).alias("record"), *[_label(rule, n) for n in OUTPUT_LABELS], value.alias("value")),
    )


def recording_rules(snapshot: DataFrame, rules: Sequence[RecordingRule] = BROKER_RULES) -> DataFrame:
    """Evaluate rules over a snapshot; returns (record, eval_ts, kafka_cluster_id, kafka_broker_id, topic, value).

    Labels a rule does not group by are NULL; a NULL grouped label is its own group.
    Direct rules become entries of one exploded array, so all of them share a single
    final aggregation. Max-then-sum rules first take, once per metric, the largest
    value per (eval_ts, cluster, topic, partition) across brokers. Both branches pick
    their rows by exploding (never by filtering the snapshot), so the snapshot below
    them stays one identical plan and Spark computes and shuffles it once.
    """
    direct = [r for r in rules if r.op in ("sum", "count_positive")]
    tiered = [r for r in rules if r.op == "max_then_sum"]
    parts: list[DataFrame] = []
    if direct:
        entries = F.filter(F.array(*[_rule_entry(r) for r in direct]), lambda e: e.isNotNull())
        parts.append(
            snapshot.select("eval_ts", F.explode(entries).alias("e")).select(
                "e.record", "eval_ts", *[f"e.{n}" for n in OUTPUT_LABELS], "e.value"
            )
        )
    for metric in sorted({r.metric for r in tiered}):
        same = [r for r in tiered if r.metric == metric]
        mine = F.when(F.col("metric") == metric, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
        per_partition = (
            snapshot.select("eval_ts", CLUSTER, TOPIC, PARTITION, "value", F.explode(mine).alias("_mine"))
            .groupBy("eval_ts", CLUSTER, TOPIC, PARTITION)
            .agg(F.max("value").alias("value"))
        )
        entries = F.array(
            *[F.struct(F.lit(r.record).alias("record"), *[_label(r, n) for n in OUTPUT_LABELS]) for r in same]
        )
        parts.append(
            per_partition.select("eval_ts", "value", F.explode(entries).alias("e")).select(
                "e.record", "eval_ts", *[f"e.{n}" for n in OUTPUT_LABELS], "value"
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # A row sums up five minutes side by side, as a series mostly has values at neighbouring ticks.
    us, minutes = F.unix_micros("eval_ts"), range(5)
    minute = F.floor(F.pmod(us, F.lit(len(minutes) * MICROS_PER_MINUTE)) / MICROS_PER_MINUTE)
    placed = rows.withColumn("minute", minute).withColumn("tick_us", us - F.col("minute") * MICROS_PER_MINUTE)
    sums = [F.sum(F.when(F.col("minute") == i, F.col("value"))).alias(f"value_{i}") for i in minutes]
    present = [F.bool_or(F.col("minute") == i).alias(f"present_{i}") for i in minutes]
    summed = placed.groupBy("record", "tick_us", *OUTPUT_LABELS).agg(*sums, *present)
    recorded = _one_row_per_tick(summed, ["record", *OUTPUT_LABELS], [i * MICROS_PER_MINUTE for i in minutes])
    return recorded.select("record", "eval_ts", *OUTPUT_LABELS, "value")


def rule_metrics(rules: Sequence[RecordingRule]) -> list[str]:
    return sorted({r.metric for r in rules})


def rule_series(samples: DataFrame, record: str) -> DataFrame:
    """One recording rule over raw samples: (eval_ts, grouped labels..., value)."""
    rule = RULES_BY_NAME[record]
    snapshot = metric_snapshot(samples.where(F.col("metric") == rule.metric))
    out = recording_rules(snapshot, [rule])
    return out.select("eval_ts", *[n for n in OUTPUT_LABELS if n in rule.by], "value")


def broker_recording_rules(samples: DataFrame, rules: Sequence[RecordingRule] = BROKER_RULES) -> DataFrame:
    """All broker rules over raw samples as one long table tagged by record.

    Only the rules' metrics are read, and the snapshot is computed once for all rules.
    """
    snapshot = metric_snapshot(samples.where(F.col("metric").isin(*rule_metrics(rules))))
    return recording_rules(snapshot, rules)


# Resource attributes promoted to labels; dots in names become underscores.
PROMOTED_ATTRIBUTES = ("host.hostname", "java.version", "kafka.broker.id", "kafka.cluster.id", "kafka.version", "type")


def attribute_value(keys: Column, values: Column, name: str) -> Column:
    """Value of the last occurrence of name in a key array, positionally in a value array.

    NULL when the name is absent or its value is the empty string.
    """
    pos_from_end = F.array_position(F.reverse(keys), F.lit(name))
    value = F.when(pos_from_end > 0, F.try_element_at(values, (F.size(keys) - pos_from_end + 1).cast("int")))
    return F.nullif(value, F.lit(""))


def promote_attributes(
    points: DataFrame,
    names: Sequence[str] = PROMOTED_ATTRIBUTES,
    keys_col: str = "attr_keys",
    values_col: str = "attr_values",
) -> DataFrame:
    """Turn named resource attributes into label columns; other attributes are dropped."""
    keep = [c for c in points.columns if c not in (keys_col, values_col)]
    promoted = [attribute_value(F.col(keys_col), F.col(values_col), n).alias(n.replace(".", "_")) for n in names]
    return points.select(*keep, *promoted)


def rules_over_points(points: DataFrame, rules: Sequence[RecordingRule] = BROKER_RULES) -> DataFrame:
    """All broker rules over raw metric points, whose labels are still resource attributes."""
    labelled = promote_attributes(points.where(F.col("metric").isin(*rule_metrics(rules))))
    labels = [c for c in labelled.columns if c not in ("metric", "ts", "value")]
    return recording_rules(metric_snapshot(labelled, labels=labels, largest_of_equal=True), rules)


# Metrics above zero while a partition lacks replicas.
REPLICATION_TROUBLE = ("partition_under_replicated", "partition_under_min_isr")


def replication_incidents(samples: DataFrame) -> DataFrame:
    """Unbroken spells of whole minutes in which any broker reports a partition in trouble.

    Returns (metric, kafka_cluster_id, topic, partition, started_at, ended_at, minutes,
    brokers), brokers being the number of known brokers that reported it. A minute without
    trouble or without a value ends a spell. Ticks minus their rank are constant in a spell.
    """
    series = ("metric", CLUSTER, TOPIC, PARTITION)
    snapshot = metric_snapshot(samples.where(F.col("metric").isin(*REPLICATION_TROUBLE)))
    trouble = snapshot.where((F.col("value") > 0) & ~F.isnan("value"))
    minute = (F.unix_micros("eval_ts") / MICROS_PER_MINUTE).cast("long")
    rank = F.dense_rank().over(Window.partitionBy(*series).orderBy("eval_ts"))
    return (
        trouble.withColumn("minute", minute)
        .withColumn("spell", F.col("minute") - rank)
        .groupBy(*series, "spell")
        .agg(
            F.min("eval_ts").alias("started_at"),
            F.max("eval_ts").alias("ended_at"),
            (F.max("minute") - F.min("minute") + 1).alias("minutes"),
            F.count_distinct(BROKER).alias("brokers"),
        )
        .drop("spell")
    )
