"""Where shoppers are lost between product page, cart, checkout and order.

A user's orders cut their clicks into journeys. A click at the time of an order still belongs
to the journey that this order ends; clicks after the last order form a journey without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.running import greatest, in_stretches, tasks_for, with_running


def checkout_funnel(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Journeys by the channel that started them, and how many reach each stage.

    Returns (entry_referrer, journeys, product, cart, checkout, completed, ordered). A cart
    counts from the first product page on, a checkout from the first such cart on. Completed
    journeys have a checkout and end in an order. The channel is that of the earliest click; of
    several at that time, the smallest. Rows without a username or ts are left out, and
    repeated rows change nothing.

    Clicks and orders are reduced to one row per user and time. ``back`` counts these times
    backwards, so that the running maximum over earlier rows finds the next order and the
    next checkout, and no user's history has to pass through one task.
    """
    back = F.col("back")
    time = (-F.unix_micros("ts")).alias("back")
    pages = ("product", "cart", "checkout")
    seen = [F.coalesce(F.col("page") == page, F.lit(False)).alias(page) for page in pages]
    both = clicks.select("username", time, "referrer", F.lit(True).alias("clicked"), F.lit(False).alias("ordered"), *seen).unionByName(
        orders.select("username", time, F.lit(None).cast("string").alias("referrer"), F.lit(False).alias("clicked"), F.lit(True).alias("ordered"), *[F.lit(False).alias(page) for page in pages])
    )

    def combine(cut: DataFrame) -> DataFrame:
        # Repeated rows go first, by hashing, so that only different ones are sorted.
        flags = [F.bool_or(flag).alias(flag) for flag in ("clicked", "ordered", *pages)]
        return cut.distinct().groupBy("username", "back", "stretch").agg(F.min("referrer").alias("referrer"), *flags)

    known = both.where(F.col("username").isNotNull() & back.isNotNull())
    tasks = tasks_for(clicks.count() + orders.count())
    moments = in_stretches(known, ["username"], ["back"], tasks, combine)
    order, checkout = F.when(F.col("ordered"), back), F.when(F.col("checkout"), back)
    ahead = with_running(moments, ["username"], ["back"], tasks, next_order=greatest(order), next_checkout=greatest(checkout))
    clicked = ahead.where("clicked").withColumns({"end": F.greatest(order, "next_order"), "next_checkout": F.greatest(checkout, "next_checkout")})
    leads_on = F.col("cart") & F.col("next_checkout").isNotNull() & (F.col("end").isNull() | (F.col("next_checkout") >= F.col("end")))
    journeys = clicked.groupBy("username", "end").agg(
        F.max_by("referrer", "back").alias("entry_referrer"),
        F.max(F.when(F.col("product"), back)).alias("first_product"),
        F.min(F.when(F.col("cart"), back)).alias("last_cart"),
        F.min(F.when(leads_on, back)).alias("last_cart_before_checkout"),
    )
    carted = F.col("last_cart") <= F.col("first_product")
    # Some cart lies between a product page and a checkout exactly if a checkout follows the first such cart.
    checked_out = F.col("last_cart_before_checkout") <= F.col("first_product")
    return journeys.groupBy("entry_referrer").agg(
        F.count("*").alias("journeys"),
        F.count("first_product").alias("product"),
        F.count_if(carted).alias("cart"),
        F.count_if(checked_out).alias("checkout"),
        F.count_if(checked_out & F.col("end").isNotNull()).alias("completed"),
        F.count("end").alias("ordered"),
    )
