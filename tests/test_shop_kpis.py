"""Shop KPIs: a hand-built golden dataset with NULLs and repeats, and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from shoppulse import schemas
from shoppulse.operators import kpis, reports, summaries
from shoppulse.plans import shop
from tests.oracle import assert_matches_sql


def _ts(hour: int, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, 1, 1, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def golden(spark):
    clicks = spark.createDataFrame(
        [
            ("u1", _ts(1), "home", "google", "s1"),
            ("u1", _ts(1), "home", "google", "s1"),  # exact repeat
            ("u2", _ts(1), "cart", "facebook", "s2"),  # never orders
            ("u1", _ts(2), "home", "direct", "s3"),
            (None, _ts(2), "home", "google", "s4"),  # anonymous: channel only
            ("u3", _ts(3), "home", "newsletter", "s5"),
            ("u1", _ts(3, 2023), "home", "direct", "s6"),  # a year late
        ],
        schemas.CLICKS,
    )
    orders = spark.createDataFrame(
        [
            ("u1", _ts(2), 1001, 1, "google"),
            ("u3", _ts(2), 1002, 1, "newsletter"),
            ("u3", _ts(2), None, 1, "newsletter"),
            ("u1", _ts(3), 1001, 2, "direct"),  # repeated id
            ("u4", _ts(3), None, 1, "direct"),  # no clicks, zero divisor
            (None, _ts(3), 1003, 1, "google"),
            ("u5", _ts(3), 1004, 1, "google"),
        ],
        schemas.ORDERS,
    )
    payments = spark.createDataFrame(
        [
            ("u1", "2024-01-01 01:00:00.000", 10.0),
            ("u1", "2024-01-01 02:00:00.000", 30.0),
            ("u3", "2024-01-01 02:00:00.000", 20.0),
            ("u1", "2024-01-01 03:00:00.000", 50.0),
            ("u4", "2024-01-01 03:00:00.000", 8.0),
            (None, "2024-01-01 03:00:00.000", 99.0),
            ("u6", "2024-01-01 03:00:00.000", 5.0),
        ],
        schemas.PAYMENTS,
    )
    return clicks, orders, payments


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_single_input_aggregates(golden):
    clicks, orders, payments = golden
    assert rows(kpis.order_count_by_user(orders)) == [("u1", 2), ("u3", 1), ("u4", 0), ("u5", 1)]
    assert rows(kpis.revenue_by_user(payments)) == [("u1", 90.0), ("u3", 20.0), ("u4", 8.0), ("u6", 5.0)]
    assert rows(kpis.clicks_by_user(clicks)) == [("u1", 4), ("u2", 1), ("u3", 1)]
    assert rows(kpis.orders_by_user(orders)) == [("u1", 2), ("u3", 2), ("u4", 1), ("u5", 1)]
    assert rows(kpis.clicks_by_referrer(clicks)) == [("direct", 2), ("facebook", 1), ("google", 3), ("newsletter", 1)]
    assert rows(kpis.orders_by_referrer(orders)) == [("direct", 2), ("google", 3), ("newsletter", 2)]


def test_joins(golden):
    clicks, orders, payments = golden
    assert rows(kpis.conversion_by_user(clicks, orders)) == [
        ("u1", 4, 2, 0.5),
        ("u2", 1, None, None),
        ("u3", 1, 2, 2.0),
    ]
    assert rows(kpis.conversion_by_referrer(clicks, orders)) == [
        ("direct", 2, 2, 1.0),
        ("google", 3, 3, 1.0),
        ("newsletter", 1, 2, 2.0),
    ]
    assert rows(kpis.avg_order_value(orders, payments)) == [("u1", 30.0), ("u3", 40.0), ("u4", None)]
    assert rows(kpis.orders_with_avg_value(orders, payments)) == [("u1", 2, 30.0), ("u3", 1, 40.0), ("u4", 0, None)]


def test_reports_are_ordered(golden):
    clicks, orders, payments = golden
    r1 = reports.report_channel_conversion(kpis.conversion_by_referrer(clicks, orders))
    assert [tuple(r) for r in r1.collect()] == [("newsletter", 2.0), ("direct", 1.0), ("google", 1.0)]
    r2 = reports.report_user_conversion(kpis.conversion_by_user(clicks, orders))
    assert [tuple(r) for r in r2.collect()] == [("u3", 2.0), ("u1", 0.5), ("u2", None)]
    r3 = reports.report_orders_and_avg(kpis.orders_with_avg_value(orders, payments))
    assert [tuple(r) for r in r3.collect()] == [("u1", 2, 30.0), ("u3", 1, 40.0), ("u4", 0, None)]
    r4 = reports.report_revenue(kpis.revenue_by_user(payments))
    assert [tuple(r) for r in r4.collect()] == [("u1", 90.0), ("u3", 20.0), ("u4", 8.0), ("u6", 5.0)]


def test_summaries(golden):
    clicks, orders, payments = golden
    got = {r.username: tuple(r)[1:] for r in summaries.user_kpi_summary(clicks, orders, payments).collect()}
    assert got["u1"] == (4, 2, 2, 90.0, 0.5, 30.0)
    assert got["u2"] == (1, 0, 0, None, None, None)
    assert got["u4"] == (0, 1, 0, 8.0, None, None)
    assert got["u6"] == (0, 0, 0, 5.0, None, None)
    assert set(got) == {"u1", "u2", "u3", "u4", "u5", "u6"}
    ch = {r.referrer: tuple(r)[1:] for r in summaries.channel_kpi_summary(clicks, orders).collect()}
    assert ch["google"] == (3, 3, 1, 1.0)
    assert ch["facebook"] == (1, 0, 1, 0.0)
    daily = {r.day: tuple(r)[1:] for r in summaries.daily_shop_totals(clicks, orders).collect()}
    assert daily[dt.date(2024, 1, 1)] == (6, 7, 5, 3)
    assert daily[dt.date(2023, 1, 1)] == (1, 0, 0, 1)


def test_avg_order_value_avoids_the_pair_join(golden):
    clicks, orders, payments = golden
    plan = kpis.avg_order_value(orders, payments)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


SQL_CASES = [
    ("order_count_by_user", False),
    ("revenue_by_user", False),
    ("clicks_by_user", False),
    ("orders_by_user", False),
    ("clicks_by_referrer", False),
    ("orders_by_referrer", False),
    ("conversion_by_user", False),
    ("conversion_by_referrer", False),
    ("avg_order_value", False),
    ("orders_with_avg_value", False),
    ("report_channel_conversion", True),
    ("report_user_conversion", True),
    ("report_orders_and_avg", True),
    ("report_revenue", True),
    ("user_kpi_summary", False),
    ("channel_kpi_summary", False),
    ("daily_shop_totals", False),
]


@pytest.mark.parametrize("name,ordered", SQL_CASES)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_matches_reference_sql(spark, request, tables, name, ordered):
    folder = request.getfixturevalue(tables)
    df = getattr(shop, name)(spark, folder)
    assert_matches_sql(df, folder, getattr(shop, f"{name.upper()}_SQL"), ordered=ordered)


def test_hourly_batch_matches_reference_sql(spark, small_tables):
    df = shop.hourly_conversion_by_referrer_batch(spark, small_tables)
    assert_matches_sql(df, small_tables, shop.HOURLY_CONVERSION_BY_REFERRER_SQL)


def test_report_from_served_tables(spark, golden):
    clicks, orders, payments = golden
    joined = reports.orders_with_avg_from_tables(kpis.order_count_by_user(orders), kpis.avg_order_value(orders, payments))
    assert rows(joined) == rows(kpis.orders_with_avg_value(orders, payments))
