"""Streaming KPI jobs: running totals and conversion kept current as keyed changelogs.

Each job is a batch operator from ``shoppulse.operators`` applied to a stream in
``update`` mode: after each micro-batch, the changed keys' new totals are encoded
as (key, value) changelog records and handed to a sink. Event time is not a
grouping key and no watermark is set, so late rows always count and state (one
row per key, in the state store) never expires. The output does not depend on how
the input is split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators import kpis
from shoppulse.operators.changelogs import encode_changelog
from shoppulse.operators.summaries import hourly_conversion_by_referrer
from shoppulse.streaming.runner import start_foreach_batch

ChangelogWriter = Callable[[DataFrame, int], None]


def start_changelog_job(
    updating: DataFrame,
    keys: Sequence[str],
    write: ChangelogWriter,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write each micro-batch of an updating aggregate as changelog records keyed by keys.

    The ``start_*`` jobs below pass ``trigger`` and ``state_partitions`` through here.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(encode_changelog(batch, keys), batch_id)

    return start_foreach_batch(updating, handle, checkpoint, "update", trigger, state_partitions=state_partitions)


def start_order_count_by_user(orders: DataFrame, write: ChangelogWriter, checkpoint: str, **job) -> StreamingQuery:
    """retail_agg_orders_per_user: non-null order ids per known user."""
    return start_changelog_job(kpis.order_count_by_user(orders), ["username"], write, checkpoint, **job)


def start_revenue_by_user(payments: DataFrame, write: ChangelogWriter, checkpoint: str, **job) -> StreamingQuery:
    """retail_sales_revenue: sum of amounts per known user."""
    return start_changelog_job(kpis.revenue_by_user(payments), ["username"], write, checkpoint, **job)


def start_clicks_by_user(clicks: DataFrame, write: ChangelogWriter, checkpoint: str, **job) -> StreamingQuery:
    """clicks_per_user: click rows per known user."""
    return start_changelog_job(kpis.clicks_by_user(clicks), ["username"], write, checkpoint, **job)


def start_orders_by_user(orders: DataFrame, write: ChangelogWriter, checkpoint: str, **job) -> StreamingQuery:
    """orders_per_user: order rows per known user."""
    return start_changelog_job(kpis.orders_by_user(orders), ["username"], write, checkpoint, **job)


def start_clicks_by_referrer(clicks: DataFrame, write: ChangelogWriter, checkpoint: str, **job) -> StreamingQuery:
    """clicks_per_referrer: all clicks per channel, NULL referrer included."""
    return start_changelog_job(kpis.clicks_by_referrer(clicks), ["referrer"], write, checkpoint, **job)


def start_orders_by_referrer(orders: DataFrame, write: ChangelogWriter, checkpoint: str, **job) -> StreamingQuery:
    """orders_per_referrer: all order rows per the order's channel, NULL referrer included."""
    return start_changelog_job(kpis.orders_by_referrer(orders), ["referrer"], write, checkpoint, **job)


def start_conversion_by_user(
    clicks: DataFrame, orders: DataFrame, write: ChangelogWriter, checkpoint: str, **job
) -> StreamingQuery:
    """retail_conversion_rate: one aggregation over the union of both streams.

    A user's first order replaces the row with NULL orders; which stream delivers
    first makes no difference to the state after both are consumed.
    """
    return start_changelog_job(kpis.conversion_by_user(clicks, orders), ["username"], write, checkpoint, **job)


def start_conversion_by_referrer(
    clicks: DataFrame, orders: DataFrame, write: ChangelogWriter, checkpoint: str, **job
) -> StreamingQuery:
    """conversion_by_referrer: channels with both clicks and orders."""
    return start_changelog_job(kpis.conversion_by_referrer(clicks, orders), ["referrer"], write, checkpoint, **job)


def start_avg_order_value(
    orders: DataFrame, payments: DataFrame, write: ChangelogWriter, checkpoint: str, **job
) -> StreamingQuery:
    """retail_avg_order_value: the unbounded order-payment join, held as four running sums per user."""
    return start_changelog_job(kpis.avg_order_value(orders, payments), ["username"], write, checkpoint, **job)


def start_hourly_conversion(
    clicks: DataFrame, orders: DataFrame, write: ChangelogWriter, checkpoint: str, **job
) -> StreamingQuery:
    """Clicks, orders and conversion per UTC event hour and channel; late rows update their hour."""
    return start_changelog_job(
        hourly_conversion_by_referrer(clicks, orders), ["hour", "referrer"], write, checkpoint, **job
    )
