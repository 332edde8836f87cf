"""Purchases: reconciliation, attribution, cohorts and the checkout funnel against reference SQL and small cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import funnel, purchases, running
from shoppulse.operators.funnel import checkout_funnel
from shoppulse.plans import purchases as plans
from shoppulse.sources.tables import read_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["purchase_reconciliation_job", "channel_attribution_job", "customer_cohorts_job", "checkout_funnel_job"])
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(getattr(plans, name)(spark, folder), folder, getattr(plans, f"{name.upper()}_SQL"))


def test_payment_times(spark):
    # Made-up times, the later ones malformed.
    good = ["2026-02-01 10:00:00", "2026-02-01T10:00:00Z", "2026-02-01 10:00:00.5", "2026-02-01T10:00:00.123Z"]
    bad = ["2026-02-30 10:00:00", "2026-02-01 10:00", "2026-02-01 10:00:00ZZ", "2026-02-01 10:00:00.1234", "2026-02-01 10:00:00\n", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "ts string").select(F.unix_seconds(purchases.payment_time("ts"))).collect()
    at = int(dt.datetime(2026, 2, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    assert [r[0] for r in rows] == [at] * len(good) + [None] * len(bad)


def test_touches_of_earlier_days_and_equal_times(spark):
    clicks = spark.sql(
        """select * from values
        ('u', timestamp'2026-02-01 10:00:00Z', 'b'), ('u', timestamp'2026-02-01 10:00:00Z', 'a'),
        ('u', timestamp'2026-02-03 09:00:00.9Z', 'c'), ('u', timestamp'2026-02-03 09:00:00.9Z', 'd'),
        ('u', timestamp'2026-02-05 09:00:00Z', 'e'), (null, timestamp'2026-02-01 10:00:00Z', 'f') as t(username, ts, referrer)"""
    )
    payments = spark.createDataFrame(
        [("u", "2026-02-03 09:00:00", 1.0), ("u", "2026-02-04 00:00:00", 2.0), ("u", "2026-01-01 00:00:00", 4.0), (None, "2026-02-04 00:00:00", 8.0), ("u", None, None)],
        "username string, ts string, amount double",
    )
    got = {tuple(r) for r in purchases.attribute_revenue(clicks, payments).collect()}
    assert got == {("a", 2, 3.0, 0, None), ("c", 0, None, 2, 3.0), (None, 3, 12.0, 3, 12.0)}


def test_touches_within_the_hour_and_before(spark):
    clicks = spark.sql(
        """select * from values
        ('u', timestamp'2026-02-01 10:10:00Z', 'a'), ('u', timestamp'2026-02-01 10:30:00Z', 'b'), ('u', timestamp'2026-02-01 10:30:00Z', 'c'),
        ('u', timestamp'2026-02-01 10:50:00Z', 'a'), ('u', timestamp'2026-02-01 10:59:59.999999Z', 'd'), ('u', timestamp'2026-02-01 12:30:00Z', 'e'),
        ('v', timestamp'2026-02-01 10:30:00Z', 'e'), ('v', cast(null as timestamp), 'f'), ('', timestamp'2026-02-01 10:00:00Z', '') as t(username, ts, referrer)"""
    )
    payments = [
        ("u", "2026-02-01 10:09:59", 1.0), ("u", "2026-02-01 10:20:00", 2.0), ("u", "2026-02-01 10:30:00", 4.0), ("u", "2026-02-01 10:30:00", 4.0),
        ("u", "2026-02-01 10:55:00", None), ("u", "2026-02-01 10:59:59", 8.0), ("u", "2026-02-01 11:00:00", 16.0), ("u", "2026-02-01 12:00:00", 32.0),
        ("v", "2026-02-01 10:00:00", 64.0), ("v", "soon", 128.0), (None, "soon", 256.0), (None, "2026-02-01 10:40:00", None), ("", "2026-02-01 10:00:00", None),
    ]
    paid = spark.createDataFrame(payments, "username string, ts string, amount double").repartition(3)
    got = {tuple(r) for r in purchases.attribute_revenue(clicks, paid).collect()}
    assert got == {
        ("a", 7, 66.0, 2, 2.0), ("b", 0, None, 2, 8.0), ("d", 0, None, 3, 56.0), ("", 1, None, 1, None), (None, 5, 449.0, 5, 449.0)
    }


def test_attribution_without_clicks_or_payments(spark, small_tables):
    clicks, payments = (read_table(spark, small_tables, name) for name in ("web_clicks", "web_payments"))
    assert purchases.attribute_revenue(clicks, payments.limit(0)).count() == 0
    only = purchases.attribute_revenue(clicks.limit(0), payments).collect()
    assert [(r.referrer, r.first_payments, r.last_payments) for r in only] == [(None, payments.count(), payments.count())]


def test_attribution_reads_each_table_once_and_shuffles_events_once(spark, small_tables):
    plan = plans.channel_attribution_job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    # Events by user and hour, then a user's hours, then the channels.
    assert len(re.findall(r"Exchange (\w+)", plan)) == 3 and "Join" not in plan


def test_cohorts_of_returning_customers(spark):
    # Made-up events around a week's end: 2026-02-08 is a Sunday.
    orders = spark.sql(
        """select * from values
        ('u', timestamp'2026-02-08 23:59:59Z'), ('u', timestamp'2026-02-09 00:00:00Z'), ('u', timestamp'2026-02-09 00:00:00Z'),
        ('v', timestamp'2026-02-02 00:00:00Z'), (null, timestamp'2026-02-02 00:00:00Z'), ('w', cast(null as timestamp)) as t(username, ts)"""
    )
    payments = spark.createDataFrame(
        [("v", "2026-02-20 10:00:00", 5.0), ("v", "2026-01-20 10:00:00", 9.0), ("u", "2026-02-09 10:00:00", None), ("w", "2026-02-09 10:00:00", 7.0), ("u", "soon", 3.0)],
        "username string, ts string, amount double",
    )
    week = dt.date(2026, 2, 2)
    got = {tuple(r) for r in purchases.customer_cohorts(orders, payments).collect()}
    assert got == {(week, 0, 2, 2, 2, None), (week, 1, 2, 1, 2, None), (week, 2, 2, 0, 0, 5.0)}


def test_journeys_end_with_orders(spark):
    # Made-up journeys, minute by minute. Page order decides which stages a journey reaches.
    clicks = [
        ("a", 0, "home", "x"), ("a", 0, "product", "b"), ("a", 0, "product", None), ("a", 1, "cart", "x"), ("a", 2, "checkout", "x"),  # ordered at 2
        ("a", 3, "cart", None), ("a", 4, "product", "x"), ("a", 5, "checkout", "x"),  # no cart after the product page
        ("c", 0, "product", "b"), ("c", 1, "checkout", "b"), ("c", 2, "cart", "b"), ("c", 9, "checkout", "b"),  # ordered at 3, before the checkout
        ("d", 0, "product", "b"), ("d", 0, "cart", "b"), ("d", 0, "checkout", "b"),
        (None, 0, "product", "b"), ("e", None, "product", "b"),
    ]
    orders = [("a", 2), ("a", 2), ("c", 3), ("c", 4), ("f", 1), (None, 0), ("d", None)]
    at = F.timestamp_seconds(F.col("minute") * 60).alias("ts")
    clicks = spark.createDataFrame(clicks * 2, "username string, minute int, page string, referrer string").select("username", at, "page", "referrer")
    orders = spark.createDataFrame(orders, "username string, minute int").select("username", at)
    got = {tuple(r) for r in checkout_funnel(clicks, orders).collect()}
    assert got == {("b", 4, 3, 3, 2, 1, 2), (None, 1, 1, 0, 0, 0, 0)}


def test_funnel_sorts_parts_of_bounded_size(spark, small_tables, monkeypatch):
    cuts = []

    def cut(*args):
        cuts.append(running.in_stretches(*args))
        return cuts[-1]

    monkeypatch.setattr(running, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(funnel, "in_stretches", cut)
    got = checkout_funnel(*(read_table(spark, small_tables, name) for name in ("web_clicks", "web_orders")))
    assert max(r["count"] for r in cuts[0].groupBy("stretch").count().collect()) < 1000
    assert_matches_sql(got, small_tables, plans.CHECKOUT_FUNNEL_JOB_SQL)
