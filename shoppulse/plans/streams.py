"""Streaming jobs run over stored tables from the start until everything is consumed.

Each job streams the stored table(s) as append-only sources, runs the streaming
job into fresh outputs under the session's checkpoint folder
(``spark.checkpoint.dir``) with an available-now trigger, and returns the final
state it produced: the current rows of its changelog or served table. Run the
``start_*`` functions of ``shoppulse.streaming`` directly to keep a job running.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoppulse import schemas
from shoppulse.operators.changelogs import changelog_rows
from shoppulse.plans import shop, topics
from shoppulse.session import new_work_dir
from shoppulse.sources.sinks import FileChangelog, FileServingTable
from shoppulse.sources.tables import in_small_scans, stream_table, table_bytes
from shoppulse.streaming import changelog_jobs, ingest, kpi_jobs, metric_rollup, recovery, session_job, shop_job, snapshots
from shoppulse.streaming.runner import finish, rows_dropped_late

# A replay of history proceeds in micro-batches of at most this many files, so that
# a large table is consumed in steady steps rather than one giant first batch.
REPLAY_FILES_PER_BATCH = 1000


# A new replay sizes its state stores to its input: one state partition per this many
# input bytes, but at least one per core and at most the session's shuffle partitions.
INPUT_BYTES_PER_STATE_PARTITION = 64 * 1024 * 1024
# Visits are nearly as many as clicks, while other jobs keep a row per user or channel.
INPUT_BYTES_PER_VISIT_PARTITION = 8 * 1024 * 1024


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_table(spark, folder, name, max_files_per_trigger=REPLAY_FILES_PER_BATCH)


def _state_partitions(spark: SparkSession, folder: str, tables: list[str], bytes_each: int = INPUT_BYTES_PER_STATE_PARTITION) -> int:
    total = sum(table_bytes(spark, folder, t) for t in tables)
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_size = -(-total // bytes_each)
    return max(1, min(cap, max(spark.sparkContext.defaultParallelism, by_size)))


class _Run:
    def __init__(self, spark: SparkSession, job: str):
        self.root = new_work_dir(spark, job)

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)


def _changelog_job(spark: SparkSession, folder: str, job: str, changelog: str, start, inputs, value_schema=None):
    run = _Run(spark, job)
    log = FileChangelog(changelog, run.path("changelog", changelog))
    streams = [_stream(spark, folder, t) for t in inputs]
    parts = _state_partitions(spark, folder, inputs)
    finish(start(*streams, log.write, run.path("checkpoint"), state_partitions=parts))
    return changelog_rows(log.records(spark), changelog, value_schema)


def user_order_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null order ids per known user, kept current from the order stream."""
    return _changelog_job(
        spark, folder, "user_order_count_job", "retail_agg_orders_per_user", kpi_jobs.start_order_count_by_user, ["web_orders"]
    )


def user_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of payment amounts per known user, kept current from the payment stream."""
    return _changelog_job(
        spark, folder, "user_revenue_job", "retail_sales_revenue", kpi_jobs.start_revenue_by_user, ["web_payments"]
    )


def user_click_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows per known user, kept current from the click stream."""
    return _changelog_job(spark, folder, "user_click_count_job", "clicks_per_user", kpi_jobs.start_clicks_by_user, ["web_clicks"])


def user_order_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per known user, kept current from the order stream."""
    return _changelog_job(spark, folder, "user_order_rows_job", "orders_per_user", kpi_jobs.start_orders_by_user, ["web_orders"])


def referrer_click_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per channel, anonymous clicks and the NULL channel included, kept current."""
    return _changelog_job(
        spark, folder, "referrer_click_count_job", "clicks_per_referrer", kpi_jobs.start_clicks_by_referrer, ["web_clicks"]
    )


def referrer_order_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per the order's own channel, NULL channel included, kept current."""
    return _changelog_job(
        spark, folder, "referrer_order_count_job", "orders_per_referrer", kpi_jobs.start_orders_by_referrer, ["web_orders"]
    )


def user_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and conversion per clicking user, kept current from two streams."""
    return _changelog_job(
        spark, folder, "user_conversion_job", "retail_conversion_rate", kpi_jobs.start_conversion_by_user, ["web_clicks", "web_orders"]
    )


def referrer_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and conversion per channel with both, kept current from two streams."""
    return _changelog_job(
        spark,
        folder,
        "referrer_conversion_job",
        "conversion_by_referrer",
        kpi_jobs.start_conversion_by_referrer,
        ["web_clicks", "web_orders"],
    )


def user_avg_order_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value per user over the unbounded order-payment join, kept current."""
    return _changelog_job(
        spark,
        folder,
        "user_avg_order_value_job",
        "retail_avg_order_value",
        kpi_jobs.start_avg_order_value,
        ["web_orders", "web_payments"],
    )


def hourly_conversion_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and conversion per UTC event hour and channel; late rows update their hour."""
    return _changelog_job(
        spark,
        folder,
        "hourly_conversion_by_referrer",
        "hourly_conversion_by_referrer",
        kpi_jobs.start_hourly_conversion,
        ["web_clicks", "web_orders"],
        schemas.HOURLY_CONVERSION,
    )


def _ingest(spark: SparkSession, folder: str, job: str, topics) -> str:
    run = _Run(spark, job)
    out = run.path("decoded")
    records = _stream(spark, folder, "topic_messages")
    parts = _state_partitions(spark, folder, ["topic_messages"])
    finish(
        ingest.start_ingest(records, out, run.path("checkpoint"), topics=topics, redelivered=True, state_partitions=parts)
    )
    return out


def ingest_click_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click rows decoded from the raw click topic, malformed records set aside."""
    out = _ingest(spark, folder, "ingest_click_topic", [schemas.CLICK_TOPIC])
    return ingest.read_typed(spark, out, schemas.CLICK_TOPIC)


def ingest_order_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows decoded from the raw order topic, malformed records set aside."""
    out = _ingest(spark, folder, "ingest_order_topic", [schemas.ORDER_TOPIC])
    return ingest.read_typed(spark, out, schemas.ORDER_TOPIC)


def ingest_payment_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment rows decoded from the raw payment topic, ts kept as text."""
    out = _ingest(spark, folder, "ingest_payment_topic", [schemas.PAYMENT_TOPIC])
    return ingest.read_typed(spark, out, schemas.PAYMENT_TOPIC)


def _publish(spark: SparkSession, folder: str, changelog: str, job: str) -> DataFrame:
    run = _Run(spark, job)
    keys, schema = schemas.CHANGELOGS[changelog]
    table = FileServingTable(run.path("served", changelog), keys, schema)
    records = _stream(spark, folder, "changelog_records")
    finish(changelog_jobs.start_publish(records, changelog, table, run.path("checkpoint")))
    return table.read(spark)


def publish_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Served per-user order counts, kept equal to their changelog."""
    return _publish(spark, folder, "retail_agg_orders_per_user", "publish_order_count")


def publish_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Served per-user revenue, kept equal to its changelog."""
    return _publish(spark, folder, "retail_sales_revenue", "publish_revenue")


def publish_user_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Served per-user conversion, kept equal to its changelog."""
    return _publish(spark, folder, "retail_conversion_rate", "publish_user_conversion")


def publish_avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Served per-user average order value, kept equal to its changelog."""
    return _publish(spark, folder, "retail_avg_order_value", "publish_avg_order_value")


def publish_referrer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Served per-channel conversion, kept equal to its changelog."""
    return _publish(spark, folder, "conversion_by_referrer", "publish_referrer_conversion")


def _join(spark: SparkSession, folder: str, job: str, out_changelog: str, start) -> DataFrame:
    run = _Run(spark, job)
    log = FileChangelog(out_changelog, run.path("changelog", out_changelog))
    records = _stream(spark, folder, "changelog_records")
    parts = _state_partitions(spark, folder, ["changelog_records"])
    finish(start(records, log.write, run.path("checkpoint"), state_partitions=parts))
    return changelog_rows(log.records(spark), out_changelog)


def user_conversion_from_changelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user conversion from the current clicks_per_user and orders_per_user changelogs (left join)."""
    return _join(
        spark,
        folder,
        "user_conversion_from_changelogs",
        "retail_conversion_rate",
        changelog_jobs.start_user_conversion_from_changelogs,
    )


def referrer_conversion_from_changelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Per-channel conversion from the current clicks_per_referrer and orders_per_referrer changelogs (inner join)."""
    return _join(
        spark,
        folder,
        "referrer_conversion_from_changelogs",
        "conversion_by_referrer",
        changelog_jobs.start_referrer_conversion_from_changelogs,
    )


def shop_kpi_streaming_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole shop job: decode three topics, keep nine changelogs, publish five served tables."""
    run = _Run(spark, "shop_kpi_streaming_job")
    parts = _state_partitions(spark, folder, ["topic_messages"])
    records = _stream(spark, folder, "topic_messages")
    finish(*shop_job.start_shop_pipeline(spark, records, run.root, state_partitions=parts, redelivered=True))
    _, served = shop_job.outputs_under(run.root)
    return shop_job.served_long_table(served, spark)


# Reference SQL for the whole shop job: the three decoded topics stand in for the
# event tables, and the five served tables are stacked into one long table.
def _served_sql() -> str:
    def part(name: str, key: str, sql: str, **cols: str) -> str:
        names = ["clicks", "orders", "total_orders", "total_amount", "avg_order", "conversion_rate"]
        types = {"clicks": "BIGINT", "orders": "BIGINT", "total_orders": "BIGINT"}
        sel = ", ".join(f"CAST({cols.get(n, 'NULL')} AS {types.get(n, 'DOUBLE')}) AS {n}" for n in names)
        return f"SELECT '{name}' AS served_table, {key} AS key, {sel} FROM ({sql})"

    body = " UNION ALL ".join(
        [
            part("retail_agg_orders_per_user", "username", shop.ORDER_COUNT_BY_USER_SQL, total_orders="total_orders"),
            part("retail_sales_revenue", "username", shop.REVENUE_BY_USER_SQL, total_amount="total_amount"),
            part(
                "retail_conversion_rate",
                "username",
                shop.CONVERSION_BY_USER_SQL,
                clicks="clicks",
                orders="orders",
                conversion_rate="conversion_rate",
            ),
            part("retail_avg_order_value", "username", shop.AVG_ORDER_VALUE_SQL, avg_order="avg_order"),
            part(
                "conversion_by_referrer",
                "referrer",
                shop.CONVERSION_BY_REFERRER_SQL,
                clicks="clicks",
                orders="orders",
                conversion_rate="conversion_rate",
            ),
        ]
    )
    return (
        f"WITH web_clicks AS ({topics.INGEST_CLICK_TOPIC_SQL}), web_orders AS ({topics.INGEST_ORDER_TOPIC_SQL}), "
        f"web_payments AS ({topics.INGEST_PAYMENT_TOPIC_SQL}) {body}"
    )


SHOP_KPI_STREAMING_JOB_SQL = _served_sql()


def stream_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen broker rules computed as a stream, each tick emitted once when it closes.

    Samples are expected in about the order of arrival; those that come later than the
    allowance are left out, and their number is logged.
    """
    run = _Run(spark, "stream_metric_rollup")
    control, out, ckpt = run.path("control"), run.path("recorded"), run.path("checkpoint")
    parts = _state_partitions(spark, folder, ["metric_samples"])
    samples = _stream(spark, folder, "metric_samples")
    query = metric_rollup.start_metric_rollup(spark, samples, control, out, ckpt, state_partitions=parts)
    finish(query)
    if late := rows_dropped_late(query):
        logging.getLogger(__name__).warning("%d metric samples came too late for their tick and were left out", late)
    metric_rollup.close_input(spark, control)
    finish(metric_rollup.start_metric_rollup(spark, _stream(spark, folder, "metric_samples"), control, out, ckpt))
    return metric_rollup.read_rollup(spark, out)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records of the three event topics, as the ingest job sets them aside."""
    out = _ingest(spark, folder, "quarantine_bad_messages", schemas.EVENT_TOPICS)
    return ingest.read_quarantined(spark, out)


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and orders that arrived five seconds or more behind the newest event of their topic partition.

    The ingest job stores them with all other events, so the metrics count them.
    """
    return ingest.read_late_events(spark, _ingest(spark, folder, "stream_late_events", schemas.WATERMARKED_TOPICS))


def stream_conversion_changelog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every upsert and delete of the two conversion joins, as stored in a history table."""
    run = _Run(spark, "stream_conversion_changelog_history")
    records, history = run.path("records"), run.path("history")
    finish(changelog_jobs.start_conversion_records(_stream(spark, folder, "changelog_records"), records, run.path("checkpoint")))
    changelog_jobs.read_conversion_history(spark, records).write.parquet(history)
    return spark.read.parquet(history)


def shop_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shopping sessions with entry channel, orders and abandoned carts, kept current from clicks and orders."""
    run = _Run(spark, "shop_sessions_job")
    tables = ["web_clicks", "web_orders"]
    visits = session_job.visits_table(run.path("visits"))
    parts = _state_partitions(spark, folder, tables, INPUT_BYTES_PER_VISIT_PARTITION)
    with in_small_scans(spark):
        finish(session_job.start_sessions(*(_stream(spark, folder, t) for t in tables), visits, run.path("checkpoint"), state_partitions=parts))
    return session_job.read_sessions(spark, visits)


def quarantine_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed event records decoded again: numbers may be quoted, and an unreadable time becomes NULL."""
    ingested = _ingest(spark, folder, "quarantine_recovery_job", schemas.EVENT_TOPICS)
    run = _Run(spark, "quarantine_recovery")
    finish(recovery.start_recovery(spark, ingested, run.path("decoded"), run.path("checkpoint")))
    return recovery.read_recovery(spark, run.path("decoded"))


def daily_kpi_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five served tables as they stood at every midnight, from one common cut of the event topics."""
    ingested = _ingest(spark, folder, "daily_kpi_snapshots_job", schemas.EVENT_TOPICS)
    run = _Run(spark, "daily_kpi_snapshots")
    finish(snapshots.start_day_totals(spark, ingested, run.root))
    snapshots.publish_snapshots(spark, run.root)
    return snapshots.read_snapshots(spark, run.root)


STREAM_LATE_EVENTS_SQL = f"""
WITH e AS (
  SELECT '{schemas.CLICK_TOPIC}' AS topic, msg_partition, msg_offset, ts FROM ({topics.INGEST_CLICK_TOPIC_SQL})
  UNION ALL SELECT '{schemas.ORDER_TOPIC}', msg_partition, msg_offset, ts FROM ({topics.INGEST_ORDER_TOPIC_SQL})),
a AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts FROM topic_messages),
w AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_ts, msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM e JOIN a USING (topic, msg_partition, msg_offset) WHERE ts IS NOT NULL)
SELECT topic, msg_partition, msg_offset, ts, watermark FROM w WHERE ts <= watermark
"""


def _history_sql(target: str) -> str:
    left, right, key, how = changelog_jobs.CONVERSION_JOINS[target]
    live = "clicks_live" if how == "left" else "clicks_live AND orders_live"
    return f"""
SELECT '{target}' AS target, key, row_number() OVER (PARTITION BY key ORDER BY n) AS change_no,
       CASE WHEN live THEN 'upsert' ELSE 'delete' END AS op, clicks, orders, conversion_rate
FROM (
  SELECT *, lag(state) OVER (PARTITION BY key ORDER BY n) AS before FROM (
    SELECT key, n, live, CASE WHEN live THEN c END AS clicks, CASE WHEN live THEN o END AS orders,
           CASE WHEN live THEN CAST(o AS DOUBLE) / nullif(c, 0) END AS conversion_rate,
           CASE WHEN live THEN concat_ws('/', coalesce(CAST(c AS VARCHAR), '-'), coalesce(CAST(o AS VARCHAR), '-')) ELSE 'none' END AS state
    FROM (
      SELECT key, n, coalesce({live}, false) AS live, CAST(json_extract(clicks_value, '$.clicks') AS BIGINT) AS c,
             CAST(json_extract(orders_value, '$.orders') AS BIGINT) AS o
      FROM (
        SELECT key, n, last_value(CASE WHEN side = 0 THEN coalesce(value, 'null') END IGNORE NULLS) OVER w AS clicks_value,
               last_value(CASE WHEN side = 1 THEN coalesce(value, 'null') END IGNORE NULLS) OVER w AS orders_value,
               clicks_value <> 'null' AS clicks_live, orders_value <> 'null' AS orders_live
        FROM (
          SELECT *, row_number() OVER (PARTITION BY key ORDER BY time, side, msg_offset) AS n FROM (
            SELECT json_extract_string(key, '$.{key}') AS key, CAST(topic = '{right}' AS INTEGER) AS side, msg_offset, value,
                   max(msg_ts) OVER (PARTITION BY topic, json_extract_string(key, '$.{key}') ORDER BY msg_offset) AS time
            FROM (SELECT DISTINCT * FROM changelog_records WHERE topic IN ('{left}', '{right}')))
          WHERE key IS NOT NULL)
        WINDOW w AS (PARTITION BY key ORDER BY n)))))
WHERE state <> coalesce(before, 'none')
"""


STREAM_CONVERSION_CHANGELOG_HISTORY_SQL = " UNION ALL ".join(f"({_history_sql(target)})" for target in changelog_jobs.CONVERSION_JOINS)

SHOP_SESSIONS_JOB_SQL = """
WITH c AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY username ORDER BY ts) AS pause FROM web_clicks WHERE username IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 30 MINUTE) OVER (PARTITION BY username ORDER BY ts) AS number FROM c),
s AS (
  SELECT username, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks,
         min(referrer) FILTER (ts = first_ts) AS entry_referrer, coalesce(bool_or(page IN ('cart', 'checkout')), false) AS basket
  FROM (SELECT *, min(ts) OVER (PARTITION BY username, number) AS first_ts FROM n) GROUP BY username, number),
o AS (
  SELECT s.username, s.session_start, count(*) AS orders FROM s JOIN web_orders w ON w.username = s.username AND w.ts BETWEEN s.session_start AND s.session_end
  GROUP BY s.username, s.session_start)
SELECT username, session_start, session_end, clicks, entry_referrer, coalesce(orders, 0) AS orders, basket AND orders IS NULL AS abandoned
FROM s LEFT JOIN o USING (username, session_start)
"""

DAILY_KPI_SNAPSHOTS_JOB_SQL = f"""
WITH r AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts FROM topic_messages),
d AS (
  SELECT timezone('UTC', unnest(generate_series(date_trunc('day', timezone('UTC', min(msg_ts))) + INTERVAL 1 DAY,
    date_trunc('day', timezone('UTC', max(msg_ts))) + INTERVAL 1 DAY, INTERVAL 1 DAY))) AS snapshot_at FROM r),
e AS (
  SELECT '{schemas.CLICK_TOPIC}' AS topic, msg_partition, msg_offset, username, referrer, NULL AS order_id, NULL AS amount FROM ({topics.INGEST_CLICK_TOPIC_SQL})
  UNION ALL SELECT '{schemas.ORDER_TOPIC}', msg_partition, msg_offset, username, referrer, order_id, NULL FROM ({topics.INGEST_ORDER_TOPIC_SQL})
  UNION ALL SELECT '{schemas.PAYMENT_TOPIC}', msg_partition, msg_offset, username, NULL, NULL, amount FROM ({topics.INGEST_PAYMENT_TOPIC_SQL})),
s AS (SELECT snapshot_at, e.* FROM e JOIN r USING (topic, msg_partition, msg_offset) JOIN d ON r.msg_ts < snapshot_at),
u AS (
  SELECT snapshot_at, username AS key, count(*) FILTER (topic = '{schemas.CLICK_TOPIC}') AS c, count(*) FILTER (topic = '{schemas.ORDER_TOPIC}') AS n,
         count(order_id) AS k, count(*) FILTER (topic = '{schemas.PAYMENT_TOPIC}') AS m, sum(amount) AS s
  FROM s WHERE username IS NOT NULL GROUP BY snapshot_at, username),
f AS (
  SELECT snapshot_at, referrer AS key, count(*) FILTER (topic = '{schemas.CLICK_TOPIC}') AS c, count(*) FILTER (topic = '{schemas.ORDER_TOPIC}') AS n
  FROM s WHERE referrer IS NOT NULL GROUP BY snapshot_at, referrer)
SELECT snapshot_at, 'retail_agg_orders_per_user' AS served_table, key, NULL AS clicks, NULL AS orders, k AS total_orders, NULL AS total_amount,
       NULL AS avg_order, NULL AS conversion_rate FROM u WHERE n > 0
UNION ALL SELECT snapshot_at, 'retail_sales_revenue', key, NULL, NULL, NULL, s, NULL, NULL FROM u WHERE m > 0
UNION ALL SELECT snapshot_at, 'retail_conversion_rate', key, c, nullif(n, 0), NULL, NULL, NULL, CAST(nullif(n, 0) AS DOUBLE) / c FROM u WHERE c > 0
UNION ALL SELECT snapshot_at, 'retail_avg_order_value', key, NULL, NULL, NULL, NULL, n * s / nullif(CAST(k AS DOUBLE) * m, 0), NULL FROM u WHERE n > 0 AND m > 0
UNION ALL SELECT snapshot_at, 'conversion_by_referrer', key, c, n, NULL, NULL, NULL, CAST(n AS DOUBLE) / c FROM f WHERE c > 0 AND n > 0
"""
