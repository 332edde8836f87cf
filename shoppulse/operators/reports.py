"""Dashboard reports: sorted projections of the KPI tables.

Reports have no limit and no time filter. Ties break on the key in binary string
order and NULL rates sort last, so the row order is fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The named columns only, in the given order."""
    return df.select(*names)


def report_channel_conversion(conversion_by_referrer: DataFrame) -> DataFrame:
    """(referrer, conversion_rate), highest rate first."""
    return keep_fields(conversion_by_referrer, ["referrer", "conversion_rate"]).orderBy(
        F.desc_nulls_last("conversion_rate"), F.asc("referrer")
    )


def report_user_conversion(conversion_by_user: DataFrame) -> DataFrame:
    """(username, conversion_rate), highest rate first, users without orders last."""
    return keep_fields(conversion_by_user, ["username", "conversion_rate"]).orderBy(
        F.desc_nulls_last("conversion_rate"), F.asc("username")
    )


def report_orders_and_avg(orders_with_avg_value: DataFrame) -> DataFrame:
    """(username, total_orders, avg_order), most orders first."""
    return keep_fields(orders_with_avg_value, ["username", "total_orders", "avg_order"]).orderBy(
        F.desc_nulls_last("total_orders"), F.asc("username")
    )


def report_revenue(revenue_by_user: DataFrame) -> DataFrame:
    """(username, total_amount), highest revenue first."""
    return keep_fields(revenue_by_user, ["username", "total_amount"]).orderBy(
        F.desc_nulls_last("total_amount"), F.asc("username")
    )


def orders_with_avg_from_tables(order_counts: DataFrame, avg_values: DataFrame) -> DataFrame:
    """(username, total_orders, avg_order): served order counts joined with served averages.

    The dashboard's own join of two per-user tables (inner, on username). Both
    inputs have one row per user, so the join is a plain equi-join with no fan-out.
    """
    return order_counts.select("username", "total_orders").join(
        avg_values.select("username", "avg_order"), "username", "inner"
    )
