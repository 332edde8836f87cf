"""The whole shop job: raw event topics in, nine keyed changelogs and five served tables out.

Stage 1 (``shoppulse.streaming.ingest``) decodes the three topics into typed
tables, setting malformed records aside. Stage 2 streams the typed tables into
one stateful aggregation that keeps every KPI current:

* every click and order contributes a row to its user's group and a row to its
  channel's group (kind ``user`` or ``referrer``), a payment to its user's group
  only, with flags for clicks, order rows, order ids and payments, and the amount;
* one ``groupBy(kind, key)`` in update mode holds five running sums per key;
* after each micro-batch, the changed keys' sums are turned into the nine
  changelogs and the five served tables, which are filters and projections of
  those sums.

One aggregation replaces nine separate streaming aggregations and three stream
joins: events are shuffled once, state is one row per user and per channel, and
all outputs of a micro-batch describe the same moment.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse import schemas
from shoppulse.functions.columns import ratio
from shoppulse.operators.changelogs import encode_changelog
from shoppulse.operators.kpis import avg_order_value_expr
from shoppulse.sources.sinks import BatchMarks, Changelog, FileChangelog, FileServingTable, ServedTable
from shoppulse.streaming import ingest
from shoppulse.streaming.handover import hand_over, last_start
from shoppulse.streaming.runner import (
    BACKFILL,
    await_output,
    computed_once,
    run_concurrently,
    start_foreach_batch,
    with_late_event_allowance,
)

USER, REFERRER = "user", "referrer"


def event_rows(clicks: DataFrame, orders: DataFrame, payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What each event adds to the sums of its user and its channel; columns ``by`` are kept."""

    def rows(df: DataFrame, c: int, n: int, k: Column, m: int, amount: Column, with_referrer: bool) -> DataFrame:
        flags = [F.lit(c).alias("c"), F.lit(n).alias("n"), k.alias("k"), F.lit(m).alias("m"), amount.alias("amount")]
        groups = [F.struct(F.lit(USER).alias("kind"), F.col("username").alias("key"))]
        if with_referrer:
            groups.append(F.struct(F.lit(REFERRER).alias("kind"), F.col("referrer").alias("key")))
        return df.select(*by, F.explode(F.array(*groups)).alias("g"), *flags).select(*by, "g.kind", "g.key", "c", "n", "k", "m", "amount")

    none = F.lit(None).cast("double")
    zero = F.lit(0)
    return (
        rows(clicks, 1, 0, zero, 0, none, True)
        .unionByName(rows(orders, 0, 1, F.col("order_id").isNotNull().cast("int"), 0, none, True))
        .unionByName(rows(payments, 0, 0, zero, 1, F.col("amount"), False))
        .where((F.col("kind") == REFERRER) | F.col("key").isNotNull())
    )


def sum_up(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(kind, key, c, n, k, m, s): clicks, order rows, order ids, payments and amount sum per user and per channel."""
    sums = [F.sum(c).alias(c) for c in ("c", "n", "k", "m")]
    return events.groupBy(*by, "kind", "key").agg(*sums, F.sum("amount").alias("s"))


def shop_totals(clicks: DataFrame, orders: DataFrame, payments: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """The sums of all events (see ``sum_up``), with those carried over from earlier ones."""
    events = event_rows(clicks, orders, payments)
    return sum_up(events.unionByName(carried) if carried is not None else events)


def changelog_rows(totals: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The nine changelog tables as projections of the totals (full or changed keys); columns ``by`` are kept."""
    c, n, k, m, s = (F.col(x) for x in ("c", "n", "k", "m", "s"))
    user = totals.where(F.col("kind") == USER).withColumnRenamed("key", "username")
    ref = totals.where(F.col("kind") == REFERRER).withColumnRenamed("key", "referrer")
    orders_or_null = F.nullif(n, F.lit(0))
    return {
        "retail_agg_orders_per_user": user.where(n > 0).select(*by, "username", k.alias("total_orders")),
        "retail_sales_revenue": user.where(m > 0).select(*by, "username", s.alias("total_amount")),
        "clicks_per_user": user.where(c > 0).select(*by, "username", c.alias("clicks")),
        "orders_per_user": user.where(n > 0).select(*by, "username", n.alias("orders")),
        "retail_conversion_rate": user.where(c > 0).select(
            *by, "username", c.alias("clicks"), orders_or_null.alias("orders"), ratio(orders_or_null, c).alias("conversion_rate")
        ),
        "retail_avg_order_value": user.where((n > 0) & (m > 0)).select(
            *by, "username", avg_order_value_expr(n, k, m, s).alias("avg_order")
        ),
        "clicks_per_referrer": ref.where(c > 0).select(*by, "referrer", c.alias("clicks")),
        "orders_per_referrer": ref.where(n > 0).select(*by, "referrer", n.alias("orders")),
        "conversion_by_referrer": ref.where((c > 0) & (n > 0) & F.col("referrer").isNotNull()).select(
            *by, "referrer", c.alias("clicks"), n.alias("orders"), ratio(n, c).alias("conversion_rate")
        ),
    }


def start_shop_kpis(
    clicks: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    changelogs: Mapping[str, Changelog],
    served: Mapping[str, ServedTable],
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    marks: BatchMarks | None = None,
    carried: DataFrame | None = None,
    first_batch: int = 0,
) -> StreamingQuery:
    """Keep the nine changelogs and the five served tables current from three typed event streams.

    Outputs are named as in ``schemas.CHANGELOGS``; those left out are not written. Served
    tables are created before the first batch. ``marks`` gets a mark once all outputs of a
    batch are written. A query that goes on from ``carried`` sums numbers its micro-batches
    from ``first_batch`` on, so that they follow those of the query before it.
    """
    for table in served.values():
        table.create_if_missing()

    def handle(batch: DataFrame, number: int) -> None:
        batch_id = first_batch + number
        with computed_once(batch) as totals:
            writes = []
            for name, rows in changelog_rows(totals).items():
                keys, _ = schemas.CHANGELOGS[name]
                if name in changelogs:
                    writes.append(partial(changelogs[name].write, encode_changelog(rows, keys), batch_id))
                if name in served:
                    changes = rows.select(
                        "*", F.lit(False).alias("deleted"), F.lit(int(batch_id)).cast("long").alias("msg_offset")
                    )
                    writes.append(partial(served[name].upsert, changes, batch_id))
            run_concurrently(writes)
            if marks:
                marks.mark(batch.sparkSession, batch_id)

    return start_foreach_batch(
        shop_totals(clicks, orders, payments, carried), handle, checkpoint, "update", trigger, state_partitions=state_partitions
    )


def outputs_under(root: str) -> tuple[dict[str, FileChangelog], dict[str, FileServingTable]]:
    """The nine file changelogs and five file served tables of a shop job rooted at root."""
    logs = {n: FileChangelog(n, posixpath.join(root, "changelogs", n)) for n in schemas.CHANGELOGS}
    served = {}
    for n in schemas.SERVED_CHANGELOGS:
        keys, schema = schemas.CHANGELOGS[n]
        served[n] = FileServingTable(posixpath.join(root, "served", n), keys, schema)
    return logs, served


def marks_under(root: str) -> BatchMarks:
    """The marks of finished micro-batches of a shop job rooted at root."""
    return BatchMarks(posixpath.join(root, "finished"))


def served_at_last_mark(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five file served tables of a shop job, all as they stood after the same micro-batch."""
    last = marks_under(root).last(spark)
    return {name: table.read(spark, last) for name, table in outputs_under(root)[1].items()}


def served_long_table(served: Mapping[str, FileServingTable], spark: SparkSession) -> DataFrame:
    """The served tables in one long table (see ``in_one_table``)."""
    return in_one_table({name: table.read(spark) for name, table in served.items()})


def in_one_table(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Served tables below each other: (served_table, key, clicks, orders, total_orders,
    total_amount, avg_order, conversion_rate), after the columns ``by``; columns a table lacks are NULL."""
    types = {"clicks": "bigint", "orders": "bigint", "total_orders": "bigint", "total_amount": "double", "avg_order": "double", "conversion_rate": "double"}
    parts = []
    for name, df in tables.items():
        (key,) = schemas.CHANGELOGS[name][0]
        values = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()]
        parts.append(df.select(*by, F.lit(name).alias("served_table"), F.col(key).alias("key"), *values))
    return reduce(DataFrame.unionByName, parts)


def start_shop_pipeline(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    trigger: dict | None = None,
    redelivered: bool = False,
    state_partitions: int | None = None,
    changelogs: Mapping[str, Changelog] | None = None,
    served: Mapping[str, ServedTable] | None = None,
) -> list[StreamingQuery]:
    """Start the whole shop job over a raw record stream: one ingest query and the KPI query.

    ``decoded`` under root holds typed and quarantined records of the three topics, and
    ``checkpoint/`` the checkpoints. ``changelogs`` and ``served`` say where the nine changelogs
    and the five served tables go, such as to Kafka topics and database tables; by default
    they are files under root, in ``changelogs/<name>`` and ``served/<name>``. With the default available-now trigger both queries replay what is
    available, one after the other, and stop; with a processing-time trigger they keep
    running side by side and stay current. Set ``redelivered`` if the records can hold
    copies (see ``ingest.decoded_for_storage``).
    """
    decoded = posixpath.join(root, "decoded")
    first = ingest.start_ingest(
        records,
        decoded,
        posixpath.join(root, "checkpoint", "ingest"),
        trigger=trigger,
        redelivered=redelivered,
        state_partitions=state_partitions,
    )
    if (trigger or BACKFILL).get("availableNow"):
        first.awaitTermination()
    await_output(spark, first, decoded)
    return [first, _start_kpis(spark, root, trigger, state_partitions, changelogs, served)]


def _start_kpis(
    spark: SparkSession,
    root: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    changelogs: Mapping[str, Changelog] | None = None,
    served: Mapping[str, ServedTable] | None = None,
) -> StreamingQuery:
    files = outputs_under(root)
    start = last_start(spark, root)
    typed = ingest.stream_typed_topics(spark, posixpath.join(root, "decoded"), schemas.EVENT_TOPICS, start.newest_micros)
    for topic in (schemas.CLICK_TOPIC, schemas.ORDER_TOPIC):
        typed[topic] = with_late_event_allowance(typed[topic])
    return start_shop_kpis(
        *[typed[t] for t in schemas.EVENT_TOPICS],
        files[0] if changelogs is None else changelogs,
        files[1] if served is None else served,
        start.checkpoint,
        trigger,
        state_partitions,
        marks_under(root),
        start.carried_sums(spark),
        start.first_batch,
    )


def release_state_partitions(
    spark: SparkSession,
    root: str,
    changelogs: Mapping[str, Changelog] | None = None,
    served: Mapping[str, ServedTable] | None = None,
) -> None:
    """Let the next start of the shop job under root choose its ``state_partitions`` anew.

    Stop both queries of the job first, and pass the outputs that it writes to. Events stored
    but not yet counted are counted here. The next start takes up the saved sums (see
    ``shoppulse.streaming.handover``) and reads only later events; its first micro-batch
    writes every key once more, with its latest values.
    """
    _start_kpis(spark, root, BACKFILL, None, changelogs, served).awaitTermination()
    hand_over(spark, root, posixpath.join(root, "decoded"), marks_under(root).last(spark) + 1)
