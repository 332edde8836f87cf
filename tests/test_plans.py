"""Plan shape: no Python in any batch job, pruned scans, one shuffle per KPI."""

from __future__ import annotations

import inspect
import re

import pytest

from shoppulse.plans import metrics as pm
from shoppulse.plans import purchases, shop, topics

BATCH_JOBS = [
    (mod, name)
    for mod in (shop, pm, topics, purchases)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters) == ["spark", "folder"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", BATCH_JOBS, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, small_tables, mod, name):
    plan = _plan(getattr(mod, name)(spark, small_tables))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize(
    "name,exchanges,columns",
    [
        ("conversion_by_user", 1, {"username"}),
        ("avg_order_value", 1, {"username", "order_id", "amount"}),
        ("user_kpi_summary", 1, {"username", "order_id", "amount"}),
        ("conversion_by_referrer", 1, {"referrer"}),
        ("orders_with_avg_value", 1, {"username", "order_id", "amount"}),
    ],
)
def test_kpis_shuffle_once_and_read_only_needed_columns(spark, small_tables, name, exchanges, columns):
    df = getattr(shop, name)(spark, small_tables)
    plan = _plan(df)
    assert plan.count("Exchange") == exchanges
    assert "Join" not in plan
    read = set()
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))):
        read |= {f.split(":")[0] for f in schema.split(",")}
    assert read == columns


@pytest.mark.parametrize("name", ["daily_shop_totals", "hourly_conversion_by_referrer_batch"])
def test_time_buckets_are_utc_in_any_session_zone(spark, small_tables, name):
    from tests.oracle import assert_matches_sql

    sql = shop.DAILY_SHOP_TOTALS_SQL if name == "daily_shop_totals" else shop.HOURLY_CONVERSION_BY_REFERRER_SQL
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = getattr(shop, name)(spark, small_tables)
        if "hour" in df.columns:
            df = df.selectExpr("unix_micros(hour) AS hour_us", "referrer", "clicks", "orders", "conversion_rate")
            sql = f"SELECT epoch_us(hour) AS hour_us, referrer, clicks, orders, conversion_rate FROM ({sql})"
        assert_matches_sql(df, small_tables, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_metric_ticks_are_utc_minutes_in_any_session_zone(spark, small_tables):
    from tests.oracle import assert_matches_sql

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        df = pm.metric_snapshot(spark, small_tables).selectExpr("unix_micros(eval_ts) AS t", "metric", "kafka_cluster_id", "kafka_broker_id", "topic", "`partition`", "value")
        sql = f'SELECT epoch_us(eval_ts) AS t, metric, kafka_cluster_id, kafka_broker_id, topic, "partition", value FROM ({pm.METRIC_SNAPSHOT_SQL})'
        assert_matches_sql(df, small_tables, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name", ["conversion_by_user", "user_kpi_summary", "clicks_by_referrer"])
def test_hot_keys_are_reduced_before_the_shuffle(spark, small_tables, name):
    plan = _plan(getattr(shop, name)(spark, small_tables))
    before_exchange = plan[plan.index("Exchange"):]
    assert re.search(r"HashAggregate\(keys=\[[^\]]*\], functions=\[partial_", before_exchange)


def test_broker_rules_read_the_samples_once(spark, small_tables):
    df = pm.broker_metric_recording_rules(spark, small_tables)
    df.collect()
    plan = _plan(df)
    final = plan[plan.index("== Final Plan =="):plan.index("== Initial Plan ==")]
    assert final.count("FileScan") == 1
    snapshot_shuffles = re.findall(r"(?<!Reused)Exchange hashpartitioning\(tick_us", final)
    assert len(snapshot_shuffles) == 1


def test_command_line_runner(spark, small_tables, scratch):
    from shoppulse.__main__ import jobs, main

    registry = jobs()
    assert {"conversion_by_user", "broker_metric_recording_rules", "shop_kpi_streaming_job"} <= set(registry)
    out = f"{scratch}/out"
    assert main(["run", "clicks_by_referrer", small_tables, out]) == 0
    assert spark.read.parquet(out).count() == shop.clicks_by_referrer(spark, small_tables).count()


def test_replay_state_partitions_follow_input_size(spark, small_tables):
    from shoppulse.plans import streams

    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = streams._state_partitions(spark, small_tables, ["web_clicks"])
    assert small == min(cap, spark.sparkContext.defaultParallelism)
    assert streams._state_partitions(spark, small_tables, ["no_such_table"]) >= 1
