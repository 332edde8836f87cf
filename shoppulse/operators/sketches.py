"""Approximate shop statistics with stated error bounds.

All three are single aggregations whose partial states merge across tasks
(HyperLogLog++ registers, quantile summaries, per-user counts), so a hot
channel or user is reduced map-side and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.kpis import known_users

# Relative standard deviation of the distinct-user sketch: estimates stay well
# inside 5% of the exact count (five standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_referrer(clicks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(referrer, distinct_users): estimated distinct known users per channel, NULL channel included."""
    return clicks.groupBy("referrer").agg(
        F.approx_count_distinct("username", rsd).cast("double").alias("distinct_users")
    )


def approx_payment_amount_quantiles(payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(n_amounts, p50, p90, p99): exact count of non-null amounts and approximate quantiles.

    Each quantile is an amount present in the data whose rank is within
    n_amounts / accuracy of the exact rank.
    """
    amounts = payments.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.agg(F.count("amount").alias("n_amounts"), q.alias("q")).select(
        "n_amounts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_users(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """(username, clicks): known users with at least `share` of all known-user clicks.

    Counts are exact: per-user counts are one partial aggregation, and the total is
    a scalar subquery over the same counts, so no row is collected and no group is
    gathered in one task. Exact counts satisfy any approximation bound.
    """
    counts = known_users(clicks).groupBy("username").agg(F.count(F.lit(1)).alias("clicks"))
    total = counts.agg(F.sum("clicks")).scalar()
    return counts.where(F.col("clicks") >= F.lit(share) * total).select(
        "username", F.col("clicks").cast("double").alias("clicks")
    )
