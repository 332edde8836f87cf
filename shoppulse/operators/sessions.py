"""Shopping sessions: runs of a user's clicks with less than half an hour between neighbours.

Clicks of one user in the same half hour of the clock always belong together, so they are
first summed up as one visit. Summing up does not depend on arrival, and a user has at most
48 visits a day, however many clicks. Sessions are runs of visits in neighbouring half hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.columns import MICROS_PER_MINUTE, floor_micros

GAP_MICROS = 30 * MICROS_PER_MINUTE
BASKET_PAGES = ("cart", "checkout")
# A visit has no order_ts; the orders of one user and time have nothing else.
VISIT_KEYS = ("username", "half_hour", "order_ts")


def visits(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Clicks per user and half hour, and orders per user and time, as one updating aggregation.

    Rows without a username or ts are left out. Works on stored tables and on streams; both
    kinds of rows are reduced before the shuffle.
    """
    none = F.lit(None)
    half_hour = F.timestamp_micros(floor_micros("ts", GAP_MICROS)).alias("half_hour")
    seen = clicks.select(
        "username", half_hour, none.cast("timestamp").alias("order_ts"), "ts", "referrer", F.coalesce(F.col("page").isin(*BASKET_PAGES), F.lit(False)).alias("basket")
    )
    bought = orders.select(
        "username", half_hour, F.col("ts").alias("order_ts"), "ts", none.cast("string").alias("referrer"), F.lit(False).alias("basket")
    )
    # Of several clicks at the first time, the smallest referrer counts, and any before none.
    entry = F.min(F.struct("ts", F.col("referrer").isNull().alias("unknown"), "referrer"))
    both = seen.unionByName(bought).where(F.col("username").isNotNull() & F.col("ts").isNotNull())
    return both.groupBy(*VISIT_KEYS).agg(entry.alias("entry"), F.max("ts").alias("last"), F.count("*").alias("events"), F.max("basket").alias("basket"))


def sessions(visited: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sessions from the rows of ``visits``: username, session_start, session_end, clicks, entry_referrer, orders, abandoned.

    Orders are first counted per half hour, before, during and after its visit. A session has
    clicks in each of its half hours, so it holds all of these orders but those before its
    first and after its last click. ``tasks`` is the number of parts that users are dealt to.
    """
    visit = F.col("order_ts").isNull()
    same = Window.partitionBy("username", "half_hour")
    beside = visited.withColumns({"first_click": F.min(F.when(visit, F.col("entry.ts"))).over(same), "last_click": F.max(F.when(visit, F.col("last"))).over(same)})

    def orders(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("events"))), F.lit(0))

    halves = beside.where(F.col("first_click").isNotNull()).groupBy("username", "half_hour").agg(
        F.min(F.when(visit, F.col("entry"))).alias("entry"),
        F.max("last_click").alias("last"),
        F.sum(F.when(visit, F.col("events"))).alias("clicks"),
        F.max(F.when(visit, F.col("basket"))).alias("basket"),
        orders(F.col("order_ts") < F.col("first_click")).alias("before"),
        orders(F.col("order_ts").between(F.col("first_click"), F.col("last_click"))).alias("during"),
        orders(F.col("order_ts") > F.col("last_click")).alias("after"),
    )
    if tasks:
        halves = halves.repartition(tasks, "username")
    of_user = Window.partitionBy("username").orderBy("half_hour")
    start, end = F.unix_micros("entry.ts"), F.unix_micros("last")
    runs = halves.withColumns(
        {
            "opens": F.coalesce(start - F.lag(end).over(of_user) >= GAP_MICROS, F.lit(True)),
            "closes": F.coalesce(F.lead(start).over(of_user) - end >= GAP_MICROS, F.lit(True)),
        }
    ).withColumn("number", F.sum(F.col("opens").cast("int")).over(of_user))
    inside = F.col("during") + F.when(F.col("opens"), 0).otherwise(F.col("before")) + F.when(F.col("closes"), 0).otherwise(F.col("after"))
    found = runs.groupBy("username", "number").agg(
        F.min("entry").alias("entry"), F.max("last").alias("end"), F.sum("clicks").alias("clicks"), F.max("basket").alias("basket"), F.sum(inside).alias("orders")
    )
    return found.select(
        "username",
        F.col("entry.ts").alias("session_start"),
        F.col("end").alias("session_end"),
        "clicks",
        F.col("entry.referrer").alias("entry_referrer"),
        "orders",
        (F.col("basket") & (F.col("orders") == 0)).alias("abandoned"),
    )
