"""Removing users from stored shop events, and what that leaves of the channel totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.columns import ratio
from shoppulse.operators.changelogs import keyed_records, latest_by_key

ACCOUNTS = "clicks_per_user"


def removed_users(records: DataFrame) -> DataFrame:
    """(username) of every user whose last record in the clicks_per_user changelog is a delete."""
    known = keyed_records(records, ACCOUNTS).where(F.col("username").isNotNull())
    return latest_by_key(known, "username").where("deleted").select("username")


def with_erased(events: DataFrame, removed: DataFrame) -> DataFrame:
    """``events`` plus ``erased``, true for rows of a removed user. Rows without a username stay."""
    marks = removed.select("username", F.lit(True).alias("erased"))
    return events.join(marks, "username", "left").select(*(events[c] for c in events.columns), F.coalesce("erased", F.lit(False)).alias("erased"))


def channel_totals_after_removal(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """(referrer, clicks, orders, erased_clicks, erased_orders) of every channel, from rows of ``with_erased``.

    The NULL channel is a group of its own. Rows that stay and rows that go add up to all rows.
    """
    kinds = {"clicks": clicks, "orders": orders}
    both = [df.select("referrer", "erased", F.lit(kind).alias("kind")) for kind, df in kinds.items()]
    counts = [
        F.count_if((F.col("kind") == kind) & (F.col("erased") == erased)).alias(f"erased_{kind}" if erased else kind) for erased in (False, True) for kind in kinds
    ]
    return both[0].unionByName(both[1]).groupBy("referrer").agg(*counts)


def conversion_after_removal(totals: DataFrame) -> DataFrame:
    """Clicks, orders and conversion rate of the channels that have both left, with the numbers erased."""
    left = totals.where(F.col("referrer").isNotNull() & (F.col("clicks") > 0) & (F.col("orders") > 0))
    return left.select("referrer", "clicks", "orders", ratio("orders", "clicks").alias("conversion_rate"), "erased_clicks", "erased_orders")
