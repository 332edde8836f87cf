"""Removing deleted users from everything the shop has stored, with reference SQL (DuckDB dialect)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators import removal
from shoppulse.operators.changelogs import encode_changelog
from shoppulse.session import new_work_dir
from shoppulse.sources.sinks import FileChangelog
from shoppulse.sources.tables import read_table


def remove_users(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the shop's events without deleted users and the changelog records that correct its totals.

    ``out`` gets ``web_clicks.parquet``, ``web_orders.parquet`` and ``web_payments.parquet``, and
    under ``changelogs/`` deletes of the removed users for each changelog kept per user, and for
    each one kept per channel its new totals, or a delete where nothing is left. The stored
    tables are not changed. Returns clicks, orders and conversion per channel.
    """
    removed = removal.removed_users(read_table(spark, folder, "changelog_records")).checkpoint()
    events = {name: removal.with_erased(read_table(spark, folder, name), removed) for name in ("web_clicks", "web_orders", "web_payments")}
    for name, rows in events.items():
        rows.where(~F.col("erased")).drop("erased").write.parquet(posixpath.join(out, f"{name}.parquet"))
    totals = removal.channel_totals_after_removal(events["web_clicks"], events["web_orders"]).checkpoint()
    clicks, orders = F.col("clicks"), F.col("orders")
    left = {"clicks_per_referrer": clicks > 0, "orders_per_referrer": orders > 0, "conversion_by_referrer": (clicks > 0) & (orders > 0)}
    rated = totals.withColumn("conversion_rate", F.try_divide(orders.cast("double"), clicks.cast("double")))
    for name, (keys, schema) in schemas.CHANGELOGS.items():
        if keys == ("username",):
            changes = removed.withColumn("_deleted", F.lit(True))
        else:
            own = rated if name != "conversion_by_referrer" else rated.where(F.col("referrer").isNotNull())
            changes = own.select(*schema.names, (~left[name]).alias("_deleted"))
        FileChangelog(name, posixpath.join(out, "changelogs", name)).write(encode_changelog(changes, keys), 0)
    return removal.conversion_after_removal(totals)


def user_removal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Channel totals after removing all deleted users from the stored events."""
    return remove_users(spark, folder, new_work_dir(spark, "user_removal"))


USER_REMOVAL_JOB_SQL = """
WITH last AS (
  SELECT json_extract_string(key, '$.username') AS username, arg_max(value IS NULL, msg_offset) AS gone
  FROM changelog_records WHERE topic = 'clicks_per_user' GROUP BY 1),
removed AS (SELECT username FROM last WHERE gone AND username IS NOT NULL),
c AS (SELECT referrer, coalesce(username IN (SELECT username FROM removed), false) AS erased FROM web_clicks),
o AS (SELECT referrer, coalesce(username IN (SELECT username FROM removed), false) AS erased FROM web_orders),
ct AS (SELECT referrer, count(*) FILTER (NOT erased) AS clicks, count(*) FILTER (erased) AS erased_clicks FROM c GROUP BY referrer),
ot AS (SELECT referrer, count(*) FILTER (NOT erased) AS orders, count(*) FILTER (erased) AS erased_orders FROM o GROUP BY referrer)
SELECT referrer, clicks, orders, CAST(orders AS DOUBLE) / clicks AS conversion_rate, erased_clicks, erased_orders
FROM ct JOIN ot USING (referrer) WHERE clicks > 0 AND orders > 0
"""
