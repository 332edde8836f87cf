"""Broker metric snapshots and recording rules: edge cases and reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators import metrics as m
from shoppulse.plans import metrics as pm
from tests.oracle import assert_matches_sql


def _t(h, mi, s=0):
    return dt.datetime(2026, 2, 1, h, mi, s, tzinfo=dt.timezone.utc)


def _samples(spark, rows):
    return spark.createDataFrame(rows, schemas.METRIC_SAMPLES)


def test_sample_on_a_tick_counts_for_five_ticks(spark):
    s = _samples(spark, [("log_size", "c", "1", "t", "0", _t(1, 0), 7.0)])
    ticks = sorted(r.eval_ts for r in m.metric_snapshot(s).collect())
    assert [t.minute for t in ticks] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("step,lookback,largest", [(1, 5, True), (1, 5, False), (2, 6, True), (3, 3, False)])
def test_snapshot_against_a_plain_search(spark, step, lookback, largest):
    # Made-up samples around midnight of 1970-01-01, some of them on a tick, copied, or without a value.
    rng = random.Random(step)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    seconds = [rng.choice([rng.randrange(-1800, 1800), 60 * rng.randrange(-30, 30)]) for _ in range(60)]
    value = {(s, t): rng.choice([None, float("nan"), rng.random()]) for s in seconds for t in ("t", None)}
    rows = [("m", None, "1", rng.choice(["t", None]), "0", s) for s in seconds * 2]
    samples = [(*r[:5], epoch + dt.timedelta(seconds=r[5]), value[r[5], r[3]]) for r in rows]
    if largest:
        samples += [(*r[:6], -1.0) for r in samples]
    samples.append(("m", None, "1", "t", "0", None, 1.0))
    want = {}
    for minute in range(-60, 60, step):
        tick = epoch + dt.timedelta(minutes=minute)
        for topic in ("t", None):
            held = [(r[5], r[6] is not None, str(r[6]) == "nan", r[6]) for r in samples if r[3] == topic and r[5] and tick - dt.timedelta(minutes=lookback) < r[5] <= tick]
            if held:
                want[tick, topic] = str(max(held, key=lambda h: (*h[:3], 0.0 if h[2] else h[3] or 0.0))[3])
    got = m.metric_snapshot(_samples(spark, samples), step, lookback, largest_of_equal=largest).select((F.unix_seconds("eval_ts") / 60).cast("int"), "topic", "value").collect()
    assert len(got) == len(want)
    assert {(epoch + dt.timedelta(minutes=r[0]), r[1]): str(r[2]) for r in got} == want


@pytest.mark.parametrize("largest", [True, False])
def test_snapshot_shuffles_a_sample_at_most_twice(spark, largest):
    def shuffled(plan) -> int:
        written = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        return (written.get().value() if written.isDefined() else 0) + sum(shuffled(children.apply(i)) for i in range(children.size()))

    samples = _samples(spark, [("log_size", "c", "1", "t", "0", _t(hour, 7), 1.0) for hour in range(20)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        snapshot = m.metric_snapshot(samples, largest_of_equal=largest)
        assert len(snapshot.collect()) == 100
        assert shuffled(snapshot._jdf.queryExecution().executedPlan()) == 40
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_rules_keep_every_tick_and_groups_without_a_value(spark):
    ticks = [_t(0, 59), _t(1, 0), _t(1, 4), _t(1, 5), _t(1, 5, 30)]
    rows = [(tick, "log_size", "c", None, "t", "0", value) for tick in ticks for value in (None, float(tick.minute), 1.0)]
    rows.append((_t(1, 1), "log_size", None, None, "t", "0", None))
    snapshot = spark.createDataFrame(rows, "eval_ts timestamp, metric string, kafka_cluster_id string, kafka_broker_id string, topic string, partition string, value double")
    got = m.recording_rules(snapshot, [m.RULES_BY_NAME["log_size_by_broker"]]).select(F.unix_seconds("eval_ts"), "kafka_cluster_id", "value").collect()
    assert len(got) == 6
    assert {tuple(r) for r in got} == {(int(tick.timestamp()), "c", tick.minute + 1.0) for tick in ticks} | {(int(_t(1, 1).timestamp()), None, None)}


def test_latest_sample_wins_and_copies_count_once(spark):
    s = _samples(
        spark,
        [
            ("log_size", "c", "1", "t", "0", _t(1, 0, 10), 1.0),
            ("log_size", "c", "1", "t", "0", _t(1, 0, 50), 2.0),
            ("log_size", "c", "1", "t", "0", _t(1, 0, 50), 2.0),  # copy
            ("log_size", "c", "1", None, "0", _t(1, 0, 50), 5.0),  # other series (NULL topic)
        ],
    )
    got = {(r.eval_ts.minute, r.topic): r.value for r in m.metric_snapshot(s).collect()}
    assert got[(1, "t")] == 2.0 and got[(1, None)] == 5.0
    assert len(got) == 10


def test_metadata_topic_and_replica_maximum(spark):
    s = _samples(
        spark,
        [
            ("log_tier_size", "c", "1", "t", "0", _t(1, 0), 100.0),
            ("log_tier_size", "c", "2", "t", "0", _t(1, 0), 90.0),
            ("log_tier_size", "c", "1", "__cluster_metadata", "0", _t(1, 0), 3.0),
        ],
    )
    snap = m.metric_snapshot(s).where("eval_ts = timestamp'2026-02-01 01:00:00'")
    by_broker = {r.kafka_broker_id: r.value for r in m.recording_rules(snap, [m.RULES_BY_NAME["tier_size_by_broker"]]).collect()}
    assert by_broker == {"1": 100.0, "2": 90.0}
    by_cluster = [r.value for r in m.recording_rules(snap, [m.RULES_BY_NAME["tier_size_by_cluster"]]).collect()]
    assert by_cluster == [103.0]


def test_partition_count_uses_the_latest_value_and_skips_nan(spark):
    s = _samples(
        spark,
        [
            ("partition_replicas_count", "c", "1", "t", "0", _t(1, 0, 10), 3.0),
            ("partition_replicas_count", "c", "1", "t", "0", _t(1, 0, 40), 0.0),
            ("partition_replicas_count", "c", "1", "t", "1", _t(1, 0, 40), float("nan")),
            ("partition_replicas_count", "c", "2", "t", "1", _t(1, 0, 40), 2.0),
        ],
    )
    snap = m.metric_snapshot(s).where("eval_ts = timestamp'2026-02-01 01:01:00'")
    got = [tuple(r) for r in m.recording_rules(snap, [m.RULES_BY_NAME["partition_count_by_topic"]]).collect()]
    assert [(g[0], g[-1]) for g in got] == [("partition_count_by_topic", 1.0)]
    sums = m.recording_rules(snap, [m.RULES_BY_NAME["replicas_by_topic"]]).collect()
    assert math.isnan(sums[0].value)


def test_promote_attributes_last_occurrence_and_empty(spark):
    pts = spark.createDataFrame(
        [
            ("m", _t(1, 0), 1.0, "t", "0", ["kafka.broker.id", "type", "kafka.broker.id", "x"], ["1", "", "2", "y"]),
            ("m", _t(1, 0), 1.0, "t", "0", [], []),
        ],
        "metric string, ts timestamp, value double, topic string, partition string, attr_keys array<string>, attr_values array<string>",
    )
    got = [r.asDict() for r in m.promote_attributes(pts).collect()]
    assert got[0]["kafka_broker_id"] == "2" and got[0]["type"] is None and got[0]["host_hostname"] is None
    assert "x" not in got[0] and got[1]["kafka_broker_id"] is None


RULE_NAMES = ["metric_snapshot", *[r.record for r in m.BROKER_RULES], "broker_metric_recording_rules", "promote_attributes", "broker_monitoring_job", "replication_incidents"]


@pytest.mark.parametrize("name", RULE_NAMES)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(getattr(pm, name)(spark, folder), folder, getattr(pm, f"{name.upper()}_SQL"))
