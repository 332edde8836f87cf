"""Purchases pieced together from separate events: orders with their payments, payments with their channels.

Payments carry neither an order id nor a channel. A purchase is therefore known by its user
and the whole UTC second, which its order and its payment share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.columns import MICROS_PER_HOUR, floor_micros, utc_day
from shoppulse.functions.json_codec import parse_event_time

MICROS_PER_SECOND = 1_000_000


def payment_time(text: Column | str) -> Column:
    """Time of a payment from its UTC text, with a space or 'T' before the hours and an optional final 'Z'.

    Text of any other form, or that names no real time, gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return parse_event_time(F.regexp_replace(text, "^(.{10})[ T](.*?)Z?$", "$1 $2"))


def _second(ts: Column | str) -> Column:
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_SECOND))


def purchase_events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every different order and payment once, tagged by ``kind``, with the second it was made at.

    ``purchased_at`` is NULL where the time is missing or unreadable. The text of a
    payment's time is kept in ``payment_ts``.
    """
    ordered = orders.distinct().select(F.lit("order").alias("kind"), _second("ts").alias("purchased_at"), "username", "order_id", "items", "referrer")
    paid = payments.distinct().select(
        F.lit("payment").alias("kind"), _second(payment_time("ts")).alias("purchased_at"), "username", "amount", F.col("ts").alias("payment_ts")
    )
    return ordered.unionByName(paid, allowMissingColumns=True)


def _matchable() -> Column:
    return F.col("username").isNotNull() & F.col("purchased_at").isNotNull()


def unmatchable_events(events: DataFrame) -> DataFrame:
    """Events without a user or a readable time, which no purchase can be matched by."""
    return events.where(~_matchable())


def reconcile_purchases(events: DataFrame) -> DataFrame:
    """Orders and payments of each user and second, and whether they match.

    Returns (username, purchased_at, orders, payments, amount, status), where status is
    'unpaid', 'no_order', 'matched' (as many payments as orders) or 'uneven'.
    """
    counted = (
        events.where(_matchable())
        .groupBy("username", "purchased_at")
        .agg(F.count_if(F.col("kind") == "order").alias("orders"), F.count_if(F.col("kind") == "payment").alias("payments"), F.sum("amount").alias("amount"))
    )
    status = (
        F.when(F.col("payments") == 0, "unpaid")
        .when(F.col("orders") == 0, "no_order")
        .when(F.col("orders") == F.col("payments"), "matched")
        .otherwise("uneven")
    )
    return counted.withColumn("status", status)


def attribute_revenue(clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and revenue of each channel, by the first and by the last channel that brought the user.

    Touches are a user's clicks with a referrer, up to the second of the payment. Of touches
    at the same time, the smallest referrer counts. Payments without a touch are credited to
    the NULL referrer, so both counts add up to all payments.

    The latest touch is first looked for within the hour of the payment. Each user's hours are
    then summed up, payments by the channel found, and get what earlier hours lack from one
    row or a few per hour. So not even the busiest user's history has to pass through one task.
    """
    touches = clicks.where("username is not null and ts is not null and referrer is not null").select(
        "username", F.unix_micros("ts").alias("at"), "referrer", F.lit(None).cast("double").alias("amount")
    )
    end_of_second = floor_micros(payment_time("ts"), MICROS_PER_SECOND) + MICROS_PER_SECOND - 1
    paid = payments.select("username", end_of_second.alias("at"), F.lit(None).cast("string").alias("referrer"), "amount")
    at, is_payment = F.col("at"), F.col("referrer").isNull()
    events = touches.unionByName(paid).select(
        # Payments at an unknown time have no touches. They stay apart by input task, as there can be many of one user.
        F.when(at.isNotNull(), F.col("username")).alias("username"),
        F.coalesce(at - F.pmod(at, F.lit(MICROS_PER_HOUR)), F.spark_partition_id()).alias("hour"),
        "at",
        "referrer",
        "amount",
    )
    # Of touches at the same time, the smallest referrer comes last, and payments after all of them.
    in_hour = Window.partitionBy("username", "hour").orderBy("at", F.desc_nulls_last("referrer"))
    latest = F.last("referrer", True).over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = (
        events.withColumn("latest", F.when(is_payment, latest))
        .groupBy("username", "hour", "latest")
        .agg(
            F.min(F.when(~is_payment, F.struct(at, "referrer")))["referrer"].alias("first"),
            F.min(F.when(~is_payment, F.struct(-at, "referrer")))["referrer"].alias("last"),
            F.count_if(is_payment).alias("paid"),
            F.sum("amount").alias("amount"),
        )
    )
    by_hour = Window.partitionBy("username").orderBy("hour")
    before = by_hour.rangeBetween(Window.unboundedPreceding, -1)
    until_now = by_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Payments with a touch in their own hour come after the first touch of that hour.
    first = F.when(F.col("latest").isNull(), F.first("first", True).over(before)).otherwise(F.first("first", True).over(until_now))
    credited = hours.select(first.alias("first"), F.coalesce("latest", F.last("last", True).over(before)).alias("last"), "paid", "amount").where("paid > 0")
    nothing, no_amount = F.lit(0).cast("long"), F.lit(None).cast("double")
    names = ("referrer", "first_payments", "first_amount", "last_payments", "last_amount")
    by_first = F.struct(*(c.alias(n) for c, n in zip((F.col("first"), F.col("paid"), F.col("amount"), nothing, no_amount), names)))
    by_last = F.struct(*(c.alias(n) for c, n in zip((F.col("last"), nothing, no_amount, F.col("paid"), F.col("amount")), names)))
    credits = credited.select(F.inline(F.array(by_first, by_last)))
    return credits.groupBy("referrer").agg(*(F.sum(n).alias(n) for n in names[1:]))


def customer_cohorts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What customers order and pay in the weeks after their first order, by the week of that order.

    Returns (cohort_week, weeks_after, cohort_users, customers, orders, amount), with a row for
    each week in which anyone of the cohort orders or pays. Weeks start on Monday, UTC. Rows
    without a username or a readable time are left out, and so are payments from before a
    user's first week. Events are first summed up by user and week, of which no user has many.
    """
    ordered = orders.select("username", F.col("ts").alias("at"), F.lit(1).alias("ordered"), F.lit(None).cast("double").alias("amount"))
    paid = payments.select("username", payment_time("ts").alias("at"), F.lit(0).alias("ordered"), "amount")
    known = ordered.unionByName(paid).where(F.col("username").isNotNull() & F.col("at").isNotNull())
    monday = F.date_sub(utc_day("at"), F.weekday(utc_day("at"))).alias("week")
    weeks = known.groupBy("username", monday).agg(F.sum("ordered").alias("orders"), F.sum("amount").alias("amount"))
    first = F.min(F.when(F.col("orders") > 0, F.col("week"))).over(Window.partitionBy("username"))
    since = weeks.withColumn("cohort_week", first).where(F.col("week") >= F.col("cohort_week"))
    after = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    found = since.groupBy("cohort_week", after).agg(
        F.count_if(F.col("orders") > 0).alias("customers"), F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    )
    # Everyone in a cohort orders in its first week.
    users = F.max(F.when(F.col("weeks_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return found.select("cohort_week", "weeks_after", users.alias("cohort_users"), "customers", "orders", "amount")
