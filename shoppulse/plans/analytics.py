"""Approximate statistics and behaviour models over the stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import models, sketches
from shoppulse.sources.tables import read_table


def approx_distinct_users_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known users clicking through each channel, within a few percent."""
    return sketches.approx_distinct_users_by_referrer(read_table(spark, folder, "web_clicks"))


def approx_payment_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile payment amount, with the exact count of amounts."""
    return sketches.approx_payment_amount_quantiles(read_table(spark, folder, "web_payments"))


def approx_heavy_hitter_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users responsible for at least one percent of known-user clicks."""
    return sketches.heavy_hitter_users(read_table(spark, folder, "web_clicks"))


def user_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour segments of known users by k-means over clicks, orders and revenue."""
    return models.user_segments(
        read_table(spark, folder, "web_clicks"), read_table(spark, folder, "web_orders"), read_table(spark, folder, "web_payments")
    )


def conversion_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each clicking user's modelled chance of ordering, from clicks by channel and page."""
    return models.conversion_propensity(read_table(spark, folder, "web_clicks"), read_table(spark, folder, "web_orders"))
