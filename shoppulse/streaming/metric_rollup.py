"""Streaming broker-metric rollup: the fifteen recording rules, each tick emitted once, final.

Samples are watermarked by their scrape time with a 10-minute allowance for
out-of-order arrival. The snapshot is a sliding event-time window aggregation in
``append`` mode: a window of 5 minutes every minute, shifted by one microsecond so
that it holds (tick - 5 min, tick], keeps each series' latest sample. A window is
emitted once the watermark passes its end, and all series of a tick leave state
in the same micro-batch, so the rules are computed per micro-batch over complete
ticks and appended to the output exactly once (a replayed batch overwrites itself).

A bounded replay ends with ``close_input``: an end-of-input marker far in the
future moves the watermark past every open tick, like the final watermark of a
bounded source. The marker has no metric and contributes to no rule.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse import schemas
from shoppulse.operators.metrics import BROKER_RULES, recording_rules
from shoppulse.schemas import SERIES_LABELS
from shoppulse.sources.tables import path_exists
from shoppulse.streaming.runner import close_input as close_control
from shoppulse.streaming.runner import computed_once, start_foreach_batch, with_control

OUT_OF_ORDER_ALLOWANCE = "10 minutes"

RECORDED_SERIES = T.StructType(
    [T.StructField("record", T.StringType()), T.StructField("eval_ts", T.TimestampType())]
    + [T.StructField(n, T.StringType()) for n in ("kafka_cluster_id", "kafka_broker_id", "topic")]
    + [T.StructField("value", T.DoubleType())]
)


def streaming_snapshot(samples: DataFrame, allowance: str = OUT_OF_ORDER_ALLOWANCE) -> DataFrame:
    """Latest sample per series per whole-minute tick over (tick - 5 min, tick], as a windowed stream."""
    w = F.window("ts", "5 minutes", "1 minute", "1 microsecond")
    latest = (
        samples.where(F.col("ts").isNotNull())
        .withWatermark("ts", allowance)
        .groupBy(w.alias("w"), "metric", *SERIES_LABELS)
        .agg(F.max_by("value", "ts").alias("value"))
    )
    eval_ts = F.timestamp_micros(F.unix_micros(F.col("w.end")) - F.lit(1))
    return latest.select(eval_ts.alias("eval_ts"), "metric", *SERIES_LABELS, "value")


def start_metric_rollup(
    spark: SparkSession,
    samples: DataFrame,
    control_path: str,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    allowance: str = OUT_OF_ORDER_ALLOWANCE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Roll up a sample stream into recorded series at output_path (one folder per micro-batch)."""
    snapshot = streaming_snapshot(with_control(samples, control_path, schemas.METRIC_SAMPLES), allowance)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch.where(F.col("metric").isNotNull())) as snapshot_rows:
            rules = recording_rules(snapshot_rows, BROKER_RULES)
            rules.write.mode("overwrite").parquet(posixpath.join(output_path, f"batch_id={int(batch_id)}"))

    return start_foreach_batch(snapshot, handle, checkpoint, "append", trigger, state_partitions=state_partitions)


def close_input(spark: SparkSession, control_path: str) -> None:
    """Declare a bounded input complete: the next run closes and emits every open tick."""
    close_control(spark, control_path, schemas.METRIC_SAMPLES, "ts")


def read_rollup(spark: SparkSession, output_path: str) -> DataFrame:
    """All recorded series emitted so far: (record, eval_ts, kafka_cluster_id, kafka_broker_id, topic, value)."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], RECORDED_SERIES)
    return spark.read.schema(RECORDED_SERIES).parquet(output_path).select(*RECORDED_SERIES.fieldNames())
