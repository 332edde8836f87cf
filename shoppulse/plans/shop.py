"""Batch shop jobs over a folder of stored tables: KPIs, summaries and reports.

Each job takes (spark, tables_folder) and returns a DataFrame; nothing is
collected. Beside each job is reference SQL (DuckDB dialect, over views named
after the tables) that states the same result independently; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import kpis, reports, summaries
from shoppulse.sources.tables import read_table


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_clicks")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_orders")


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_payments")


def order_count_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null order ids per known user over all order history."""
    return kpis.order_count_by_user(_orders(spark, folder))


ORDER_COUNT_BY_USER_SQL = """
SELECT username, count(order_id) AS total_orders
FROM web_orders WHERE username IS NOT NULL GROUP BY username
"""


def revenue_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of payment amounts per known user over all payment history."""
    return kpis.revenue_by_user(_payments(spark, folder))


REVENUE_BY_USER_SQL = """
SELECT username, sum(amount) AS total_amount
FROM web_payments WHERE username IS NOT NULL GROUP BY username
"""


def clicks_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows per known user."""
    return kpis.clicks_by_user(_clicks(spark, folder))


CLICKS_BY_USER_SQL = """
SELECT username, count(*) AS clicks
FROM web_clicks WHERE username IS NOT NULL GROUP BY username
"""


def orders_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per known user, whatever their order id."""
    return kpis.orders_by_user(_orders(spark, folder))


ORDERS_BY_USER_SQL = """
SELECT username, count(*) AS orders
FROM web_orders WHERE username IS NOT NULL GROUP BY username
"""


def clicks_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per channel, anonymous clicks included, NULL referrer as its own group."""
    return kpis.clicks_by_referrer(_clicks(spark, folder))


CLICKS_BY_REFERRER_SQL = """
SELECT referrer, count(*) AS clicks FROM web_clicks GROUP BY referrer
"""


def orders_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per the order's own channel, NULL referrer as its own group."""
    return kpis.orders_by_referrer(_orders(spark, folder))


ORDERS_BY_REFERRER_SQL = """
SELECT referrer, count(*) AS orders FROM web_orders GROUP BY referrer
"""


def conversion_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, order rows and orders per click for every clicking user."""
    return kpis.conversion_by_user(_clicks(spark, folder), _orders(spark, folder))


CONVERSION_BY_USER_SQL = """
WITH c AS (SELECT username, count(*) AS clicks FROM web_clicks WHERE username IS NOT NULL GROUP BY username),
     o AS (SELECT username, count(*) AS orders FROM web_orders WHERE username IS NOT NULL GROUP BY username)
SELECT c.username, c.clicks, o.orders, CAST(o.orders AS DOUBLE) / CAST(c.clicks AS DOUBLE) AS conversion_rate
FROM c LEFT JOIN o ON c.username = o.username
"""


def conversion_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and orders per click for channels found on both clicks and orders."""
    return kpis.conversion_by_referrer(_clicks(spark, folder), _orders(spark, folder))


CONVERSION_BY_REFERRER_SQL = """
WITH c AS (SELECT referrer, count(*) AS clicks FROM web_clicks GROUP BY referrer),
     o AS (SELECT referrer, count(*) AS orders FROM web_orders GROUP BY referrer)
SELECT c.referrer, c.clicks, o.orders, CAST(o.orders AS DOUBLE) / CAST(c.clicks AS DOUBLE) AS conversion_rate
FROM c JOIN o ON c.referrer = o.referrer
"""


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value per user over every order-payment pairing on username."""
    return kpis.avg_order_value(_orders(spark, folder), _payments(spark, folder))


# The literal many-to-many join, so that it checks the closed form independently.
AVG_ORDER_VALUE_SQL = """
SELECT o.username,
       sum(p.amount) / CASE WHEN count(o.order_id) = 0 THEN NULL ELSE CAST(count(o.order_id) AS DOUBLE) END AS avg_order
FROM web_orders o JOIN web_payments p ON o.username = p.username
GROUP BY o.username
"""


def orders_with_avg_value(spark: SparkSession, folder: str) -> DataFrame:
    """Order-id count beside the average order value, per user with orders and payments."""
    return kpis.orders_with_avg_value(_orders(spark, folder), _payments(spark, folder))


ORDERS_WITH_AVG_VALUE_SQL = f"""
WITH a1 AS ({ORDER_COUNT_BY_USER_SQL}), j3 AS ({AVG_ORDER_VALUE_SQL})
SELECT a1.username, a1.total_orders, j3.avg_order FROM a1 JOIN j3 ON a1.username = j3.username
"""


def report_channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Channels by conversion rate, highest first."""
    return reports.report_channel_conversion(conversion_by_referrer(spark, folder))


REPORT_CHANNEL_CONVERSION_SQL = f"""
SELECT referrer, conversion_rate FROM ({CONVERSION_BY_REFERRER_SQL})
ORDER BY conversion_rate DESC NULLS LAST, referrer
"""


def report_user_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Clicking users by conversion rate, highest first, users without orders last."""
    return reports.report_user_conversion(conversion_by_user(spark, folder))


REPORT_USER_CONVERSION_SQL = f"""
SELECT username, conversion_rate FROM ({CONVERSION_BY_USER_SQL})
ORDER BY conversion_rate DESC NULLS LAST, username
"""


def report_orders_and_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Order-id count and average order value per user, most orders first."""
    return reports.report_orders_and_avg(orders_with_avg_value(spark, folder))


REPORT_ORDERS_AND_AVG_SQL = f"""
SELECT * FROM ({ORDERS_WITH_AVG_VALUE_SQL}) ORDER BY total_orders DESC, username
"""


def report_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per known user, highest first."""
    return reports.report_revenue(revenue_by_user(spark, folder))


REPORT_REVENUE_SQL = f"""
SELECT * FROM ({REVENUE_BY_USER_SQL}) ORDER BY total_amount DESC NULLS LAST, username
"""


def user_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known user with every per-user KPI side by side."""
    return summaries.user_kpi_summary(_clicks(spark, folder), _orders(spark, folder), _payments(spark, folder))


USER_KPI_SUMMARY_SQL = """
WITH users AS (
  SELECT username FROM web_clicks WHERE username IS NOT NULL
  UNION SELECT username FROM web_orders WHERE username IS NOT NULL
  UNION SELECT username FROM web_payments WHERE username IS NOT NULL),
c AS (SELECT username, count(*) AS clicks FROM web_clicks GROUP BY username),
o AS (SELECT username, count(*) AS n, count(order_id) AS k FROM web_orders GROUP BY username),
p AS (SELECT username, count(*) AS m, sum(amount) AS s FROM web_payments GROUP BY username)
SELECT u.username,
       coalesce(c.clicks, 0) AS clicks,
       coalesce(o.n, 0) AS orders,
       coalesce(o.k, 0) AS total_orders,
       p.s AS total_amount,
       CASE WHEN coalesce(c.clicks, 0) > 0 AND coalesce(o.n, 0) > 0
            THEN CAST(o.n AS DOUBLE) / CAST(c.clicks AS DOUBLE) END AS conversion_rate,
       CASE WHEN o.n > 0 AND p.m > 0 AND o.k > 0 THEN (o.n * p.s) / CAST(o.k * p.m AS DOUBLE) END AS avg_order
FROM users u LEFT JOIN c USING (username) LEFT JOIN o USING (username) LEFT JOIN p USING (username)
"""


def channel_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per channel with clicks, orders, distinct clicking users and conversion rate."""
    return summaries.channel_kpi_summary(_clicks(spark, folder), _orders(spark, folder))


CHANNEL_KPI_SUMMARY_SQL = """
WITH c AS (SELECT referrer, count(*) AS clicks, count(DISTINCT username) AS click_users
           FROM web_clicks GROUP BY referrer),
     o AS (SELECT referrer, count(*) AS orders FROM web_orders GROUP BY referrer)
SELECT coalesce(c.referrer, o.referrer) AS referrer,
       coalesce(c.clicks, 0) AS clicks, coalesce(o.orders, 0) AS orders,
       coalesce(c.click_users, 0) AS click_users,
       CASE WHEN coalesce(c.clicks, 0) > 0 THEN CAST(coalesce(o.orders, 0) AS DOUBLE) / CAST(c.clicks AS DOUBLE) END
         AS conversion_rate
FROM c FULL OUTER JOIN o ON c.referrer IS NOT DISTINCT FROM o.referrer
"""


def daily_shop_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day: clicks, order rows, order ids and distinct clicking users."""
    return summaries.daily_shop_totals(_clicks(spark, folder), _orders(spark, folder))


DAILY_SHOP_TOTALS_SQL = """
WITH c AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS clicks, count(DISTINCT username) AS click_users
           FROM web_clicks WHERE ts IS NOT NULL GROUP BY 1),
     o AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS orders, count(order_id) AS total_orders
           FROM web_orders WHERE ts IS NOT NULL GROUP BY 1)
SELECT coalesce(c.day, o.day) AS day, coalesce(c.clicks, 0) AS clicks, coalesce(o.orders, 0) AS orders,
       coalesce(o.total_orders, 0) AS total_orders, coalesce(c.click_users, 0) AS click_users
FROM c FULL OUTER JOIN o ON c.day = o.day
"""


def hourly_conversion_by_referrer_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and conversion rate per UTC event hour and channel, over stored tables."""
    return summaries.hourly_conversion_by_referrer(_clicks(spark, folder), _orders(spark, folder))


HOURLY_CONVERSION_BY_REFERRER_SQL = """
WITH c AS (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, referrer, count(*) AS clicks
           FROM web_clicks WHERE ts IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, referrer, count(*) AS orders
           FROM web_orders WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT timezone('UTC', coalesce(c.hour, o.hour)) AS hour, coalesce(c.referrer, o.referrer) AS referrer,
       coalesce(c.clicks, 0) AS clicks, coalesce(o.orders, 0) AS orders,
       CASE WHEN coalesce(c.clicks, 0) > 0 THEN CAST(coalesce(o.orders, 0) AS DOUBLE) / CAST(c.clicks AS DOUBLE) END
         AS conversion_rate
FROM c FULL OUTER JOIN o ON c.hour = o.hour AND c.referrer IS NOT DISTINCT FROM o.referrer
"""
