"""Combined per-user, per-channel and per-period shop summaries.

Each summary is one aggregation over a tagged union of its inputs, so all of its
columns come from a single shuffle. Distinct user counts use Spark's exact
two-phase distinct aggregation, which spreads a hot channel or day over many
tasks before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.columns import ratio, utc_day, utc_hour
from shoppulse.operators.kpis import avg_order_value_expr, known_users


def _one() -> Column:
    return F.lit(1)


def _zero() -> Column:
    return F.lit(0)


def user_kpi_summary(clicks: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per known user found in any input.

    Columns: clicks, orders (order rows), total_orders (non-null order ids),
    total_amount (NULL without amounts), conversion_rate (NULL when clicks or orders
    is 0) and avg_order (as avg_order_value, NULL unless the user has order and
    payment rows, a non-null order id and some amount).
    """
    none = F.lit(None).cast("double")
    c = known_users(clicks).select("username", _one().alias("c"), _zero().alias("n"), _zero().alias("k"), _zero().alias("m"), none.alias("amount"))
    o = known_users(orders).select(
        "username", _zero().alias("c"), _one().alias("n"), F.col("order_id").isNotNull().cast("int").alias("k"), _zero().alias("m"), none.alias("amount")
    )
    p = known_users(payments).select("username", _zero().alias("c"), _zero().alias("n"), _zero().alias("k"), _one().alias("m"), F.col("amount"))
    st = (
        c.unionByName(o)
        .unionByName(p)
        .groupBy("username")
        .agg(F.sum("c").alias("c"), F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum("m").alias("m"), F.sum("amount").alias("s"))
    )
    clicks_, orders_ = F.col("c"), F.col("n")
    both = (clicks_ > 0) & (orders_ > 0)
    return st.select(
        "username",
        clicks_.alias("clicks"),
        orders_.alias("orders"),
        F.col("k").alias("total_orders"),
        F.col("s").alias("total_amount"),
        F.when(both, ratio(orders_, clicks_)).alias("conversion_rate"),
        F.when((orders_ > 0) & (F.col("m") > 0), avg_order_value_expr(orders_, F.col("k"), F.col("m"), F.col("s"))).alias("avg_order"),
    )


def channel_kpi_summary(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per referrer on any click or order, NULL referrer included.

    Columns: clicks, orders, click_users (distinct non-null usernames among the
    channel's clicks) and conversion_rate (NULL when the channel has no clicks).
    """
    c = clicks.select("referrer", _one().alias("c"), _zero().alias("o"), F.col("username").alias("click_user"))
    o = orders.select("referrer", _zero().alias("c"), _one().alias("o"), F.lit(None).cast("string").alias("click_user"))
    st = (
        c.unionByName(o)
        .groupBy("referrer")
        .agg(F.sum("c").alias("clicks"), F.sum("o").alias("orders"), F.count_distinct("click_user").alias("click_users"))
    )
    return st.select("referrer", "clicks", "orders", "click_users", ratio("orders", "clicks").alias("conversion_rate"))


def daily_shop_totals(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per UTC event day with clicks, order rows, order ids and distinct clicking users.

    Rows without an event time are left out.
    """
    c = clicks.where(F.col("ts").isNotNull()).select(
        utc_day("ts").alias("day"), _one().alias("c"), _zero().alias("n"), _zero().alias("k"), F.col("username").alias("click_user")
    )
    o = orders.where(F.col("ts").isNotNull()).select(
        utc_day("ts").alias("day"),
        _zero().alias("c"),
        _one().alias("n"),
        F.col("order_id").isNotNull().cast("int").alias("k"),
        F.lit(None).cast("string").alias("click_user"),
    )
    return (
        c.unionByName(o)
        .groupBy("day")
        .agg(
            F.sum("c").alias("clicks"),
            F.sum("n").alias("orders"),
            F.sum("k").alias("total_orders"),
            F.count_distinct("click_user").alias("click_users"),
        )
    )


def hourly_conversion_by_referrer(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """(hour, referrer, clicks, orders, conversion_rate) per UTC event hour and channel.

    Works on batch tables and on streams in update mode: a late row updates the hour
    of its own event time, however late it arrives (no watermark, no expiry). Rows
    without an event time are left out; a NULL referrer is its own channel.
    """
    c = clicks.where(F.col("ts").isNotNull()).select(utc_hour("ts").alias("hour"), "referrer", _one().alias("c"), _zero().alias("o"))
    o = orders.where(F.col("ts").isNotNull()).select(utc_hour("ts").alias("hour"), "referrer", _zero().alias("c"), _one().alias("o"))
    st = c.unionByName(o).groupBy("hour", "referrer").agg(F.sum("c").alias("clicks"), F.sum("o").alias("orders"))
    return st.select("hour", "referrer", "clicks", "orders", ratio("orders", "clicks").alias("conversion_rate"))
