"""Declared schemas of the shop's event streams, keyed changelogs and broker metrics.

Schemas are applied on read and never inferred. Every column is nullable: the
event producers give no guarantees, and the operators treat NULLs explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event topics as they appear on the wire (one JSON object per record).
CLICK_TOPIC = "retail_clicks"
ORDER_TOPIC = "retail_orders"
PAYMENT_TOPIC = "retail_payments"
EVENT_TOPICS = (CLICK_TOPIC, ORDER_TOPIC, PAYMENT_TOPIC)
# Topics whose events carry a time of their own as a timestamp.
WATERMARKED_TOPICS = (CLICK_TOPIC, ORDER_TOPIC)

CLICKS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("session_id", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("items", T.IntegerType()),
        T.StructField("referrer", T.StringType()),
    ]
)

# Payments keep their time as text and carry no order id.
PAYMENTS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

EVENT_SCHEMAS = {CLICK_TOPIC: CLICKS, ORDER_TOPIC: ORDERS, PAYMENT_TOPIC: PAYMENTS}

# Raw records of a message topic, named as in a topic dump or the Kafka source.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

CHANGELOG_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

# Keyed changelogs: name -> (key columns, value schema). The value repeats the key.
CHANGELOGS: dict[str, tuple[tuple[str, ...], T.StructType]] = {
    "retail_agg_orders_per_user": (("username",), _fields(("username", _S), ("total_orders", _L))),
    "retail_sales_revenue": (("username",), _fields(("username", _S), ("total_amount", _D))),
    "clicks_per_user": (("username",), _fields(("username", _S), ("clicks", _L))),
    "orders_per_user": (("username",), _fields(("username", _S), ("orders", _L))),
    "retail_conversion_rate": (
        ("username",),
        _fields(("username", _S), ("clicks", _L), ("orders", _L), ("conversion_rate", _D)),
    ),
    "retail_avg_order_value": (("username",), _fields(("username", _S), ("avg_order", _D))),
    "clicks_per_referrer": (("referrer",), _fields(("referrer", _S), ("clicks", _L))),
    "orders_per_referrer": (("referrer",), _fields(("referrer", _S), ("orders", _L))),
    "conversion_by_referrer": (
        ("referrer",),
        _fields(("referrer", _S), ("clicks", _L), ("orders", _L), ("conversion_rate", _D)),
    ),
}

# Per UTC event hour and channel: a changelog keyed by (hour, referrer).
HOURLY_CONVERSION = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("conversion_rate", T.DoubleType()),
    ]
)

# The five changelogs that are also served from a database table.
SERVED_CHANGELOGS = (
    "retail_agg_orders_per_user",
    "retail_sales_revenue",
    "retail_conversion_rate",
    "retail_avg_order_value",
    "conversion_by_referrer",
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("kafka_cluster_id", T.StringType()),
        T.StructField("kafka_broker_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Labels that, with the metric name, identify one time series.
SERIES_LABELS = ("kafka_cluster_id", "kafka_broker_id", "topic", "partition")

# Raw metric points with resource attributes as parallel name and value arrays.
OTLP_POINTS = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("attr_keys", T.ArrayType(T.StringType())),
        T.StructField("attr_values", T.ArrayType(T.StringType())),
    ]
)
