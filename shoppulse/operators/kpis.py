"""Shop KPIs per user and per marketing channel.

Every operator is a plain DataFrame -> DataFrame function over click, order and
payment rows. The same function serves a batch table and a streaming DataFrame
(in ``update`` output mode), because each is one hash aggregation with no event
time in its keys: late rows are always counted and state never expires.

Two-input KPIs (conversion, average order value) are written as a tagged
``unionByName`` followed by a single aggregation instead of aggregate-then-join.
That costs one shuffle instead of two plus a join, and it is the only form
Structured Streaming accepts for joins of two updating aggregates. Hot keys (one
user or channel holding a large share of rows) are absorbed by the partial,
map-side aggregation that precedes the shuffle.

Usernames and referrers are compared exactly: case, white space and invisible
characters distinguish keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.columns import ratio


def _one() -> Column:
    return F.lit(1)


def _zero() -> Column:
    return F.lit(0)


def _no_amount() -> Column:
    return F.lit(None).cast("double")


def known_users(df: DataFrame) -> DataFrame:
    """Rows that carry a username."""
    return df.where(F.col("username").isNotNull())


def order_count_by_user(orders: DataFrame) -> DataFrame:
    """(username, total_orders): non-null order ids per known user, repeats counted; may be 0."""
    return known_users(orders).groupBy("username").agg(F.count("order_id").alias("total_orders"))


def revenue_by_user(payments: DataFrame) -> DataFrame:
    """(username, total_amount): sum of non-null amounts per known user; NULL if all are NULL."""
    return known_users(payments).groupBy("username").agg(F.sum("amount").alias("total_amount"))


def clicks_by_user(clicks: DataFrame) -> DataFrame:
    """(username, clicks): click rows per known user."""
    return known_users(clicks).groupBy("username").agg(F.count(F.lit(1)).alias("clicks"))


def orders_by_user(orders: DataFrame) -> DataFrame:
    """(username, orders): order rows per known user, whatever their order id."""
    return known_users(orders).groupBy("username").agg(F.count(F.lit(1)).alias("orders"))


def clicks_by_referrer(clicks: DataFrame) -> DataFrame:
    """(referrer, clicks): all clicks per channel; anonymous clicks count, NULL is a group."""
    return clicks.groupBy("referrer").agg(F.count(F.lit(1)).alias("clicks"))


def orders_by_referrer(orders: DataFrame) -> DataFrame:
    """(referrer, orders): all order rows per the order's own channel; NULL is a group."""
    return orders.groupBy("referrer").agg(F.count(F.lit(1)).alias("orders"))


def _tagged(df: DataFrame, key: str, **flags: Column) -> DataFrame:
    return df.select(F.col(key), *[c.alias(n) for n, c in flags.items()])


def click_order_counts(clicks: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    """(key, clicks, orders): click rows and order rows per key value, NULL key kept.

    Both counts come from one aggregation over the tagged union of the two inputs.
    A key present on one side only has 0 on the other.
    """
    both = _tagged(clicks, key, c=_one(), o=_zero()).unionByName(_tagged(orders, key, c=_zero(), o=_one()))
    return both.groupBy(key).agg(F.sum("c").alias("clicks"), F.sum("o").alias("orders"))


def conversion_by_user(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """(username, clicks, orders, conversion_rate) for every known user with a click.

    A left join of clicks per user with order rows per user: orders and the rate are
    NULL, not 0, for users who never ordered. The rate is unrounded and may exceed 1.
    """
    counts = click_order_counts(known_users(clicks), known_users(orders), "username")
    orders_or_null = F.nullif(F.col("orders"), F.lit(0))
    return counts.where(F.col("clicks") > 0).select(
        "username",
        "clicks",
        orders_or_null.alias("orders"),
        ratio(orders_or_null, F.col("clicks")).alias("conversion_rate"),
    )


def conversion_by_referrer(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """(referrer, clicks, orders, conversion_rate) for channels present on both sides.

    An inner join of clicks and order rows per non-null referrer.
    """
    has_ref = F.col("referrer").isNotNull()
    counts = click_order_counts(clicks.where(has_ref), orders.where(has_ref), "referrer")
    return counts.where((F.col("clicks") > 0) & (F.col("orders") > 0)).select(
        "referrer", "clicks", "orders", ratio("orders", "clicks").alias("conversion_rate")
    )


def order_payment_stats(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per known user: n order rows, k non-null order ids, m payment rows, S amount sum.

    These four numbers determine the order-payment join on username without
    materialising its n*m pairs (eager aggregation before the join).
    """
    o = _tagged(known_users(orders), "username", n=_one(), k=F.col("order_id").isNotNull().cast("int"), m=_zero(), amount=_no_amount())
    p = _tagged(known_users(payments), "username", n=_zero(), k=_zero(), m=_one(), amount=F.col("amount"))
    return (
        o.unionByName(p)
        .groupBy("username")
        .agg(
            F.sum("n").alias("n"),
            F.sum("k").alias("k"),
            F.sum("m").alias("m"),
            F.sum("amount").alias("s"),
        )
    )


def avg_order_value_expr(n: Column, k: Column, m: Column, s: Column) -> Column:
    """Sum of amount over count of order ids across all n*m order-payment pairs.

    Each payment pairs with n orders and each order id with m payments, so the
    ratio is n*S / (k*m); NULL when k = 0 or every amount is NULL. The product
    k*m is formed in double: for a very active user it can exceed 64-bit integers.
    """
    return F.try_divide(n * s, k.cast("double") * m.cast("double"))


def avg_order_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """(username, avg_order) for users with at least one order row and one payment row."""
    st = order_payment_stats(orders, payments)
    return st.where((F.col("n") > 0) & (F.col("m") > 0)).select(
        "username", avg_order_value_expr(F.col("n"), F.col("k"), F.col("m"), F.col("s")).alias("avg_order")
    )


def orders_with_avg_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """(username, total_orders, avg_order): order-id count beside the average order value.

    The inner join of order_count_by_user with avg_order_value, from one aggregation.
    """
    st = order_payment_stats(orders, payments)
    return st.where((F.col("n") > 0) & (F.col("m") > 0)).select(
        "username",
        F.col("k").alias("total_orders"),
        avg_order_value_expr(F.col("n"), F.col("k"), F.col("m"), F.col("s")).alias("avg_order"),
    )
