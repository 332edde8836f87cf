"""Batch broker-metric jobs over a folder of stored tables, with reference SQL.

The reference SQL (DuckDB dialect, views named after the tables) restates each
rule on its own: a five-tick expansion and ``arg_max`` for the snapshot, then a
plain GROUP BY per rule.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import metrics as m
from shoppulse.session import new_work_dir
from shoppulse.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def metric_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every series at each whole UTC minute, looking back five minutes."""
    return m.metric_snapshot(_samples(spark, folder))


METRIC_SNAPSHOT_SQL = """
WITH s AS (
  SELECT metric, kafka_cluster_id, kafka_broker_id, topic, "partition", timezone('UTC', ts) AS ts, value
  FROM metric_samples),
t AS (
  SELECT s.*, date_trunc('minute', ts)
              + CASE WHEN date_trunc('minute', ts) = ts THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END
              + to_minutes(CAST(r.i AS INTEGER)) AS tick
  FROM s CROSS JOIN range(5) AS r(i))
SELECT timezone('UTC', tick) AS eval_ts, metric, kafka_cluster_id, kafka_broker_id, topic, "partition",
       arg_max(value, ts) AS value
FROM t GROUP BY tick, metric, kafka_cluster_id, kafka_broker_id, topic, "partition"
"""


def _rule_sql(rule: m.RecordingRule, snapshot: str = METRIC_SNAPSHOT_SQL) -> str:
    labels = [n for n in m.OUTPUT_LABELS if n in rule.by]
    keys = ", ".join(["eval_ts", *labels])
    where = f"metric = '{rule.metric}'"
    if rule.exclude_metadata_topic:
        where += f" AND topic IS DISTINCT FROM '{m.METADATA_TOPIC}'"
    if rule.op == "sum":
        body = f"SELECT {keys}, sum(value) AS value FROM snap WHERE {where} GROUP BY {keys}"
    elif rule.op == "count_positive":
        body = (
            f"SELECT {keys}, CAST(count(*) AS DOUBLE) AS value FROM snap "
            f"WHERE {where} AND value > 0 AND NOT isnan(value) GROUP BY {keys}"
        )
    else:
        body = (
            f"SELECT {keys}, sum(value) AS value FROM ("
            f"SELECT eval_ts, kafka_cluster_id, topic, \"partition\", max(value) AS value FROM snap "
            f"WHERE {where} GROUP BY eval_ts, kafka_cluster_id, topic, \"partition\") GROUP BY {keys}"
        )
    return f"WITH snap AS ({snapshot}) {body}"


def _rule_job(record: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return m.rule_series(_samples(spark, folder), record)

    job.__name__ = record
    job.__doc__ = f"Recording rule {record} at every whole UTC minute over the metric snapshot."
    return job


log_size_by_broker = _rule_job("log_size_by_broker")
log_size_by_topic = _rule_job("log_size_by_topic")
under_min_isr_by_broker = _rule_job("under_min_isr_by_broker")
tier_size_by_broker = _rule_job("tier_size_by_broker")
replicas_by_topic = _rule_job("replicas_by_topic")
in_sync_replicas_by_topic = _rule_job("in_sync_replicas_by_topic")
fetch_rate_by_topic = _rule_job("fetch_rate_by_topic")
fetch_rate_by_broker = _rule_job("fetch_rate_by_broker")
under_replicated_by_broker = _rule_job("under_replicated_by_broker")
observer_replicas_by_topic = _rule_job("observer_replicas_by_topic")
under_replicated_by_topic = _rule_job("under_replicated_by_topic")
tier_size_by_cluster = _rule_job("tier_size_by_cluster")
partition_count_by_topic = _rule_job("partition_count_by_topic")
caught_up_replicas_by_topic = _rule_job("caught_up_replicas_by_topic")
tier_size_by_topic = _rule_job("tier_size_by_topic")

LOG_SIZE_BY_BROKER_SQL = _rule_sql(m.RULES_BY_NAME["log_size_by_broker"])
LOG_SIZE_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["log_size_by_topic"])
UNDER_MIN_ISR_BY_BROKER_SQL = _rule_sql(m.RULES_BY_NAME["under_min_isr_by_broker"])
TIER_SIZE_BY_BROKER_SQL = _rule_sql(m.RULES_BY_NAME["tier_size_by_broker"])
REPLICAS_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["replicas_by_topic"])
IN_SYNC_REPLICAS_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["in_sync_replicas_by_topic"])
FETCH_RATE_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["fetch_rate_by_topic"])
FETCH_RATE_BY_BROKER_SQL = _rule_sql(m.RULES_BY_NAME["fetch_rate_by_broker"])
UNDER_REPLICATED_BY_BROKER_SQL = _rule_sql(m.RULES_BY_NAME["under_replicated_by_broker"])
OBSERVER_REPLICAS_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["observer_replicas_by_topic"])
UNDER_REPLICATED_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["under_replicated_by_topic"])
TIER_SIZE_BY_CLUSTER_SQL = _rule_sql(m.RULES_BY_NAME["tier_size_by_cluster"])
PARTITION_COUNT_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["partition_count_by_topic"])
CAUGHT_UP_REPLICAS_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["caught_up_replicas_by_topic"])
TIER_SIZE_BY_TOPIC_SQL = _rule_sql(m.RULES_BY_NAME["tier_size_by_topic"])


def broker_metric_recording_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen broker recording rules, every minute, as one long table tagged by record."""
    return m.broker_recording_rules(_samples(spark, folder))


def _long_rule_sql(rule: m.RecordingRule, snapshot: str = METRIC_SNAPSHOT_SQL) -> str:
    cols = ", ".join(n if n in rule.by else f"CAST(NULL AS VARCHAR) AS {n}" for n in m.OUTPUT_LABELS)
    return f"SELECT '{rule.record}' AS record, eval_ts, {cols}, value FROM ({_rule_sql(rule, snapshot)})"


BROKER_METRIC_RECORDING_RULES_SQL = "\nUNION ALL\n".join(_long_rule_sql(r) for r in m.BROKER_RULES)


def promote_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Six resource attributes of raw metric points as label columns."""
    return m.promote_attributes(read_table(spark, folder, "otlp_points"))


def _attr_sql(name: str) -> str:
    pos = f"list_position(list_reverse(attr_keys), '{name}')"
    return (
        f"nullif(CASE WHEN {pos} > 0 THEN attr_values[len(attr_keys) - {pos} + 1] END, '') "
        f"AS {name.replace('.', '_')}"
    )


PROMOTE_ATTRIBUTES_SQL = (
    "SELECT metric, ts, value, topic, \"partition\", "
    + ", ".join(_attr_sql(n) for n in m.PROMOTED_ATTRIBUTES)
    + " FROM otlp_points"
)


def broker_monitoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """The broker rules from raw metric points, stored as samples named by their record, then read back."""
    recorded = m.rules_over_points(read_table(spark, folder, "otlp_points"))
    path = posixpath.join(new_work_dir(spark, "broker-monitoring"), "recorded_samples")
    recorded.select(F.col("record").alias("metric"), F.col("eval_ts").alias("ts"), *m.OUTPUT_LABELS, "value").write.parquet(path)
    return spark.read.parquet(path).select(F.col("metric").alias("record"), F.col("ts").alias("eval_ts"), *m.OUTPUT_LABELS, "value")


_POINT_LABELS = ", ".join(["metric", "topic", '"partition"', *(n.replace(".", "_") for n in m.PROMOTED_ATTRIBUTES)])
_POINT_SNAPSHOT_SQL = f"""
WITH s AS (
  SELECT {_POINT_LABELS}, timezone('UTC', ts) AS ts, max(value) AS value
  FROM ({PROMOTE_ATTRIBUTES_SQL}) GROUP BY ALL),
t AS (
  SELECT s.*, date_trunc('minute', ts + INTERVAL 59999999 MICROSECOND) + to_minutes(CAST(r.i AS INTEGER)) AS tick
  FROM s CROSS JOIN range(5) AS r(i))
SELECT timezone('UTC', tick) AS eval_ts, {_POINT_LABELS}, arg_max(value, ts) AS value
FROM t GROUP BY tick, {_POINT_LABELS}
"""
BROKER_MONITORING_JOB_SQL = "\nUNION ALL\n".join(_long_rule_sql(r, _POINT_SNAPSHOT_SQL) for r in m.BROKER_RULES)


def replication_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell in which a topic partition lacked replicas, with its length and brokers."""
    return m.replication_incidents(_samples(spark, folder))


REPLICATION_INCIDENTS_SQL = f"""
WITH snap AS ({METRIC_SNAPSHOT_SQL}),
bad AS (
  SELECT *, CAST(epoch(eval_ts) / 60 AS BIGINT) AS minute FROM snap
  WHERE metric IN ('partition_under_replicated', 'partition_under_min_isr') AND value > 0 AND NOT isnan(value)),
ticks AS (SELECT DISTINCT metric, kafka_cluster_id, topic, "partition", minute FROM bad),
starts AS (
  SELECT *, minute - 1 IS DISTINCT FROM lag(minute) OVER (PARTITION BY metric, kafka_cluster_id, topic, "partition" ORDER BY minute) AS fresh
  FROM ticks),
spells AS (
  SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY metric, kafka_cluster_id, topic, "partition" ORDER BY minute) AS spell
  FROM starts)
SELECT b.metric, b.kafka_cluster_id, b.topic, b."partition", min(eval_ts) AS started_at, max(eval_ts) AS ended_at,
       count(DISTINCT b.minute) AS minutes, count(DISTINCT kafka_broker_id) AS brokers
FROM bad b JOIN spells s ON b.metric = s.metric AND b.minute = s.minute AND b.topic IS NOT DISTINCT FROM s.topic
  AND b.kafka_cluster_id IS NOT DISTINCT FROM s.kafka_cluster_id AND b."partition" IS NOT DISTINCT FROM s."partition"
GROUP BY b.metric, b.kafka_cluster_id, b.topic, b."partition", s.spell
"""
