"""Batch jobs over raw topic and changelog records, with reference SQL.

These are the batch forms: they read the whole stored record table at once. The
streaming jobs in ``shoppulse.streaming`` produce the same tables incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse import schemas
from shoppulse.operators import changelogs, reports
from shoppulse.session import new_work_dir
from shoppulse.sources import topics
from shoppulse.sources.sinks import FileServingTable
from shoppulse.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def _changelog_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "changelog_records")


def decoded_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click rows decoded from the raw click topic."""
    return topics.ingest_topic(_records(spark, folder), schemas.CLICK_TOPIC)


def decoded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows decoded from the raw order topic."""
    return topics.ingest_topic(_records(spark, folder), schemas.ORDER_TOPIC)


def decoded_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment rows decoded from the raw payment topic."""
    return topics.ingest_topic(_records(spark, folder), schemas.PAYMENT_TOPIC)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed record of the three event topics, once each, as stored."""
    return topics.quarantine(_records(spark, folder))


def export_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Click, order and payment rows encoded as unkeyed JSON event records, one folder per topic.

    The records are written under the session's checkpoint folder as UTF-8 JSON lines
    (``topic=<name>/``) and the written records are returned as (topic, value).
    """
    records = topics.export_events(
        read_table(spark, folder, "web_clicks"),
        read_table(spark, folder, "web_orders"),
        read_table(spark, folder, "web_payments"),
    )
    out = new_work_dir(spark, "export_events_json")
    topics.write_event_records(records, out)
    return topics.read_event_records(spark, out)


def changelog_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current value per changelog topic and key: the last record wins and NULL deletes."""
    return changelogs.current_state(_changelog_records(spark, folder))


def served_table(topic: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return changelogs.changelog_table(_changelog_records(spark, folder), topic)

    job.__name__ = f"served_{topic}"
    job.__doc__ = f"The table the {topic} changelog describes, as its served copy must hold it."
    return job


def user_conversion_from_changelogs_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Left join of the current clicks_per_user and orders_per_user changelog states."""
    return changelogs.user_conversion_from_changelogs(_changelog_records(spark, folder))


def referrer_conversion_from_changelogs_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of the current clicks_per_referrer and orders_per_referrer changelog states."""
    return changelogs.referrer_conversion_from_changelogs(_changelog_records(spark, folder))


# Reference SQL. Kind checks use DuckDB's json_type; a JSON integer is UBIGINT or
# BIGINT there, and strict event times are matched by pattern before the cast.
_TS_OK = (
    "(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL' OR "
    "(json_type(j, '$.{f}') = 'VARCHAR' AND regexp_full_match(j->>'$.{f}', "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,3}})?') "
    "AND try_cast(j->>'$.{f}' AS TIMESTAMP) IS NOT NULL))"
)
_STR_OK = "(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') IN ('NULL', 'VARCHAR'))"
_INT_OK = (
    "(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL' OR "
    "(json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT') AND try_cast(j->>'$.{f}' AS {t}) IS NOT NULL))"
)
_NUM_OK = "(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))"

_FIELD_CHECKS = {
    schemas.CLICK_TOPIC: [
        _STR_OK.format(f="username"),
        _TS_OK.format(f="ts"),
        _STR_OK.format(f="page"),
        _STR_OK.format(f="referrer"),
        _STR_OK.format(f="session_id"),
    ],
    schemas.ORDER_TOPIC: [
        _STR_OK.format(f="username"),
        _TS_OK.format(f="ts"),
        _INT_OK.format(f="order_id", t="BIGINT"),
        _INT_OK.format(f="items", t="INTEGER"),
        _STR_OK.format(f="referrer"),
    ],
    schemas.PAYMENT_TOPIC: [_STR_OK.format(f="username"), _STR_OK.format(f="ts"), _NUM_OK.format(f="amount")],
}

_FIELD_VALUES = {
    schemas.CLICK_TOPIC: (
        "j->>'$.username' AS username, timezone('UTC', CAST(j->>'$.ts' AS TIMESTAMP)) AS ts, "
        "j->>'$.page' AS page, j->>'$.referrer' AS referrer, j->>'$.session_id' AS session_id"
    ),
    schemas.ORDER_TOPIC: (
        "j->>'$.username' AS username, timezone('UTC', CAST(j->>'$.ts' AS TIMESTAMP)) AS ts, "
        "CAST(j->>'$.order_id' AS BIGINT) AS order_id, CAST(j->>'$.items' AS INTEGER) AS items, "
        "j->>'$.referrer' AS referrer"
    ),
    schemas.PAYMENT_TOPIC: "j->>'$.username' AS username, j->>'$.ts' AS ts, CAST(j->>'$.amount' AS DOUBLE) AS amount",
}


def _decoded_sql(topic: str) -> str:
    checks = " AND ".join(_FIELD_CHECKS[topic])
    return f"""
WITH r AS (SELECT DISTINCT topic, msg_partition, msg_offset, value FROM topic_messages WHERE topic = '{topic}'),
p AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM r),
d AS (SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT' AND {checks}, false) AS ok FROM p)
"""


def _ingest_sql(topic: str) -> str:
    return _decoded_sql(topic) + f"SELECT msg_partition, msg_offset, {_FIELD_VALUES[topic]} FROM d WHERE ok"


INGEST_CLICK_TOPIC_SQL = _ingest_sql(schemas.CLICK_TOPIC)
INGEST_ORDER_TOPIC_SQL = _ingest_sql(schemas.ORDER_TOPIC)
INGEST_PAYMENT_TOPIC_SQL = _ingest_sql(schemas.PAYMENT_TOPIC)

QUARANTINE_BAD_MESSAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_decoded_sql(t)} SELECT topic, msg_partition, msg_offset, value FROM d WHERE NOT ok)"
    for t in schemas.EVENT_TOPICS
)

# Fields of quarantined records under the corrected schema: what a number field takes in quotes, by pattern.
_QUOTED = {"order_id": ("-?(0|[1-9][0-9]*)", "BIGINT"), "items": ("-?(0|[1-9][0-9]*)", "INTEGER"), "amount": ("-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?", "DOUBLE")}


def _recovery_sql(topic: str) -> str:
    fields = {f.name: f.dataType.simpleString() for f in schemas.EVENT_SCHEMAS[topic].fields}
    checks = []
    for check, name in zip(_FIELD_CHECKS[topic], fields):
        if name in _QUOTED:
            pattern, kind = _QUOTED[name]
            text = f"j->>'$.{name}'"
            check = f"({check} OR (json_type(j, '$.{name}') = 'VARCHAR' AND regexp_full_match({text}, '{pattern}') AND try_cast({text} AS {kind}) IS NOT NULL))"
        elif name == "ts":
            check = _STR_OK.format(f="ts")
        checks.append(check)

    def value(name: str, kind: str, source: str | None = None) -> str:
        return f"CASE WHEN ok THEN try_cast(j->>'$.{source or name}' AS {kind}) END AS {name}" if (source or name) in fields else f"CAST(NULL AS {kind}) AS {name}"

    time = f"CASE WHEN ok AND {_TS_OK.format(f='ts')} THEN timezone('UTC', try_cast(j->>'$.ts' AS TIMESTAMP)) END AS ts"
    return f"""
SELECT topic, msg_partition, msg_offset, ok AS recovered, {value('username', 'VARCHAR')},
       {time if fields['ts'] == 'timestamp' else 'CAST(NULL AS TIMESTAMPTZ) AS ts'},
       {value('payment_ts', 'VARCHAR', 'ts') if fields['ts'] == 'string' else 'CAST(NULL AS VARCHAR) AS payment_ts'},
       {value('page', 'VARCHAR')}, {value('referrer', 'VARCHAR')}, {value('session_id', 'VARCHAR')},
       {value('order_id', 'BIGINT')}, {value('items', 'INTEGER')}, {value('amount', 'DOUBLE')}
FROM (
  SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT' AND {" AND ".join(checks)}, false) AS ok
  FROM (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM ({QUARANTINE_BAD_MESSAGES_SQL}) WHERE topic = '{topic}'))
"""


QUARANTINE_RECOVERY_JOB_SQL = " UNION ALL ".join(f"({_recovery_sql(topic)})" for topic in schemas.EVENT_TOPICS)

CHANGELOG_CURRENT_STATE_SQL = """
SELECT topic, key, value FROM (
  SELECT topic, key, value, row_number() OVER (PARTITION BY topic, key ORDER BY msg_offset DESC) AS rn
  FROM changelog_records)
WHERE rn = 1 AND value IS NOT NULL
"""


def _latest_sql(topic: str, key_name: str) -> str:
    return f"""
SELECT * FROM (
  SELECT json_extract_string(key, '$.{key_name}') AS {key_name}, value,
         row_number() OVER (PARTITION BY json_extract_string(key, '$.{key_name}') ORDER BY msg_offset DESC) AS rn
  FROM changelog_records WHERE topic = '{topic}' AND json_extract_string(key, '$.{key_name}') IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


_SQL_TYPES = {"bigint": "BIGINT", "double": "DOUBLE"}


def _served_sql(topic: str) -> str:
    (key_name,), value_schema = schemas.CHANGELOGS[topic]
    fields = [
        f"CAST(json_extract(value, '$.{f.name}') AS {_SQL_TYPES[f.dataType.simpleString()]}) AS {f.name}"
        for f in value_schema.fields
        if f.name != key_name
    ]
    return f"SELECT {key_name}, {', '.join(fields)} FROM ({_latest_sql(topic, key_name)})"


PUBLISH_ORDER_COUNT_SQL = _served_sql("retail_agg_orders_per_user")
PUBLISH_REVENUE_SQL = _served_sql("retail_sales_revenue")
PUBLISH_USER_CONVERSION_SQL = _served_sql("retail_conversion_rate")
PUBLISH_AVG_ORDER_VALUE_SQL = _served_sql("retail_avg_order_value")
PUBLISH_REFERRER_CONVERSION_SQL = _served_sql("conversion_by_referrer")


def _join_sql(left: str, right: str, key_name: str, how: str) -> str:
    join = "LEFT JOIN" if how == "left" else "JOIN"
    return f"""
WITH l AS (SELECT {key_name}, CAST(json_extract(value, '$.clicks') AS BIGINT) AS clicks FROM ({_latest_sql(left, key_name)})),
     r AS (SELECT {key_name}, CAST(json_extract(value, '$.orders') AS BIGINT) AS orders FROM ({_latest_sql(right, key_name)}))
SELECT l.{key_name}, l.clicks, r.orders,
       CAST(r.orders AS DOUBLE) / CAST(nullif(l.clicks, 0) AS DOUBLE) AS conversion_rate
FROM l {join} r ON l.{key_name} = r.{key_name}
"""


USER_CONVERSION_FROM_CHANGELOGS_SQL = _join_sql("clicks_per_user", "orders_per_user", "username", "left")
REFERRER_CONVERSION_FROM_CHANGELOGS_SQL = _join_sql("clicks_per_referrer", "orders_per_referrer", "referrer", "inner")


# Dashboard reports read from the served tables, as the dashboards do: the changelog is
# published to its table first, and the orders report joins two of these.
def published_table(spark: SparkSession, folder: str, topic: str) -> FileServingTable:
    """Publish a stored changelog to a served table of its own."""
    keys, schema = schemas.CHANGELOGS[topic]
    table = FileServingTable(new_work_dir(spark, f"served_{topic}"), keys, schema)
    table.upsert(changelogs.serving_changes(_changelog_records(spark, folder), topic), 0)
    return table


def served_report_channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Channels by served conversion rate, highest first."""
    return reports.report_channel_conversion(published_table(spark, folder, "conversion_by_referrer").read(spark))


def served_report_user_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Users by served conversion rate, highest first, users without orders last."""
    return reports.report_user_conversion(published_table(spark, folder, "retail_conversion_rate").read(spark))


def served_report_orders_and_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Served order counts joined with served average order values, most orders first."""
    joined = reports.orders_with_avg_from_tables(
        published_table(spark, folder, "retail_agg_orders_per_user").read(spark), published_table(spark, folder, "retail_avg_order_value").read(spark)
    )
    return reports.report_orders_and_avg(joined)


def served_report_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Served revenue per user, highest first."""
    return reports.report_revenue(published_table(spark, folder, "retail_sales_revenue").read(spark))


SERVED_REPORT_CHANNEL_CONVERSION_SQL = f"""
SELECT referrer, conversion_rate FROM ({PUBLISH_REFERRER_CONVERSION_SQL})
ORDER BY conversion_rate DESC NULLS LAST, referrer
"""
SERVED_REPORT_USER_CONVERSION_SQL = f"""
SELECT username, conversion_rate FROM ({PUBLISH_USER_CONVERSION_SQL})
ORDER BY conversion_rate DESC NULLS LAST, username
"""
SERVED_REPORT_ORDERS_AND_AVG_SQL = f"""
SELECT a.username, a.total_orders, v.avg_order
FROM ({PUBLISH_ORDER_COUNT_SQL}) a JOIN ({PUBLISH_AVG_ORDER_VALUE_SQL}) v ON a.username = v.username
ORDER BY a.total_orders DESC NULLS LAST, a.username
"""
SERVED_REPORT_REVENUE_SQL = f"""
SELECT username, total_amount FROM ({PUBLISH_REVENUE_SQL})
ORDER BY total_amount DESC NULLS LAST, username
"""
