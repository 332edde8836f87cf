"""Batch jobs that follow shoppers to their orders and payments, with reference SQL (DuckDB dialect)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import purchases
from shoppulse.operators.funnel import checkout_funnel
from shoppulse.session import new_work_dir
from shoppulse.sources.tables import in_small_scans, read_table


def purchase_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders matched with payments by user and second. Events that lack either are written to their own table."""
    events = purchases.purchase_events(read_table(spark, folder, "web_orders"), read_table(spark, folder, "web_payments"))
    path = posixpath.join(new_work_dir(spark, "purchases"), "unmatchable_events")
    purchases.unmatchable_events(events).write.parquet(path)
    return purchases.reconcile_purchases(events)


_PAID_AT = r"""CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,3})?Z?')
  THEN try_cast(replace(ts[:19], 'T', ' ') AS TIMESTAMP) END"""

PURCHASE_RECONCILIATION_JOB_SQL = f"""
WITH events AS (
  SELECT username, date_trunc('second', timezone('UTC', ts)) AS made_at, 1 AS o, 0 AS p, NULL AS amount
  FROM (SELECT DISTINCT * FROM web_orders)
  UNION ALL
  SELECT username, {_PAID_AT}, 0, 1, amount FROM (SELECT DISTINCT * FROM web_payments)),
counted AS (
  SELECT username, made_at, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(p) AS BIGINT) AS payments, sum(amount) AS amount
  FROM events WHERE username IS NOT NULL AND made_at IS NOT NULL GROUP BY username, made_at)
SELECT username, timezone('UTC', made_at) AS purchased_at, orders, payments, amount,
       CASE WHEN payments = 0 THEN 'unpaid' WHEN orders = 0 THEN 'no_order'
            WHEN orders = payments THEN 'matched' ELSE 'uneven' END AS status
FROM counted
"""


def channel_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """All revenue credited to the first and to the last channel that brought each paying user."""
    return purchases.attribute_revenue(read_table(spark, folder, "web_clicks"), read_table(spark, folder, "web_payments"))


CHANNEL_ATTRIBUTION_JOB_SQL = f"""
WITH paid AS (SELECT row_number() OVER () AS id, username, amount, {_PAID_AT} AS at FROM web_payments),
touches AS (
  SELECT username, epoch_us(ts) AS us, date_trunc('second', timezone('UTC', ts)) AS at, referrer
  FROM web_clicks WHERE ts IS NOT NULL AND referrer IS NOT NULL),
credited AS (
  SELECT id, any_value(amount) AS amount,
         min({{'us': us, 'referrer': t.referrer}}).referrer AS first, min({{'us': -us, 'referrer': t.referrer}}).referrer AS last
  FROM paid LEFT JOIN touches t ON t.username = paid.username AND t.at <= paid.at GROUP BY id),
sides AS (
  SELECT first AS referrer, 1 AS f, amount AS fa, 0 AS l, NULL AS la FROM credited
  UNION ALL SELECT last, 0, NULL, 1, amount FROM credited)
SELECT referrer, CAST(sum(f) AS BIGINT) AS first_payments, sum(fa) AS first_amount,
       CAST(sum(l) AS BIGINT) AS last_payments, sum(la) AS last_amount
FROM sides GROUP BY referrer
"""


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back in the weeks after their first order, and what they order and pay."""
    return purchases.customer_cohorts(read_table(spark, folder, "web_orders"), read_table(spark, folder, "web_payments"))


CUSTOMER_COHORTS_JOB_SQL = f"""
WITH e AS (
  SELECT username, date_trunc('week', timezone('UTC', ts)) AS week, 1 AS o, NULL AS amount FROM web_orders
  UNION ALL SELECT username, date_trunc('week', {_PAID_AT}), 0, amount FROM web_payments),
k AS (SELECT * FROM e WHERE username IS NOT NULL AND week IS NOT NULL),
f AS (SELECT username, min(week) AS cohort_week FROM k WHERE o = 1 GROUP BY username),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week)
SELECT CAST(cohort_week AS DATE) AS cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_after, any_value(cohort_users) AS cohort_users,
       count(DISTINCT username) FILTER (o = 1) AS customers, CAST(sum(o) AS BIGINT) AS orders, sum(amount) AS amount
FROM k JOIN f USING (username) JOIN n USING (cohort_week) WHERE week >= cohort_week GROUP BY cohort_week, week
"""


def checkout_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where shoppers are lost between product page, cart, checkout and order, by the channel that started their journey."""
    with in_small_scans(spark):  # the funnel reads its tables before it returns
        return checkout_funnel(read_table(spark, folder, "web_clicks"), read_table(spark, folder, "web_orders"))


CHECKOUT_FUNNEL_JOB_SQL = """
WITH o AS (SELECT DISTINCT username, ts AS ended_at FROM web_orders WHERE username IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT c.username, c.ts, c.page, c.referrer, coalesce(o.ended_at, TIMESTAMPTZ '9999-01-01 00:00:00Z') AS journey
  FROM web_clicks c ASOF LEFT JOIN o ON c.username = o.username AND c.ts <= o.ended_at
  WHERE c.username IS NOT NULL AND c.ts IS NOT NULL),
p AS (SELECT *, min(ts) OVER j AS entered_at, min(ts) FILTER (page = 'product') OVER j AS product_at FROM c WINDOW j AS (PARTITION BY username, journey)),
k AS (SELECT *, min(ts) FILTER (page = 'cart' AND ts >= product_at) OVER (PARTITION BY username, journey) AS cart_at FROM p),
j AS (
  SELECT min(referrer) FILTER (ts = entered_at) AS entry_referrer, any_value(product_at) AS product_at, any_value(cart_at) AS cart_at,
         coalesce(bool_or(page = 'checkout' AND ts >= cart_at), false) AS checkout, journey < TIMESTAMPTZ '9999-01-01 00:00:00Z' AS ordered
  FROM k GROUP BY username, journey)
SELECT entry_referrer, count(*) AS journeys, count(product_at) AS product, count(cart_at) AS cart, count(*) FILTER (checkout) AS checkout,
       count(*) FILTER (checkout AND ordered) AS completed, count(*) FILTER (ordered) AS ordered
FROM j GROUP BY entry_referrer
"""
