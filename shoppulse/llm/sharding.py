"""Shuffling a corpus into shards in two passes, for training jobs that read shards in order.

The first pass scatters the rows uniformly over buckets that fit in memory, by a seeded
hash of each row's place in the input. The second shuffles each bucket (Spark's ``shuffle``
is a Fisher-Yates shuffle) and lays the buckets end to end. Shards are equal cuts of that
order, so their row counts differ by one at most and each bucket is written to one or two.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket is shuffled in one task's memory.
BUCKET_BYTES = 16 << 20
# Each bucket is a partition, of which Spark can schedule so many. Beyond 1.6 TB, buckets grow instead:
# at 100 TB they have 1 GB, and a task needs about four times that in memory.
MOST_BUCKETS = 100_000


def row_bytes(text: str = "text") -> Column:
    """Size of a row for sharding: the UTF-8 bytes of its text (null: none) and 16 for the rest."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 16


def shuffled_shards(docs: DataFrame, n_shards: int, seed: int = 0, size: Column | None = None, bucket_bytes: int = BUCKET_BYTES, most_buckets: int = MOST_BUCKETS) -> DataFrame:
    """All rows of ``docs`` with their columns, plus ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    ``docs`` must be a stored or checkpointed table: rows are dealt by their place in it, so
    copies and null keys spread like any other rows. The same files, read with the same split
    settings, give the same result. With fewer rows than shards, the last shards are empty; an
    empty table gives no rows. Input columns named shard or slot are replaced.
    """
    size = row_bytes() if size is None else size
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    n_buckets = min(max(1, math.ceil(total / bucket_bytes)), most_buckets)
    place = F.monotonically_increasing_id()
    dealt = docs.select(F.struct(place.alias("place"), F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row")).alias("record"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(n_buckets)).cast("int")

    counts = docs.select(place.alias("place")).groupBy(bucket.alias("bucket")).agg(F.count("*").alias("expected"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", "expected", F.coalesce(F.sum("expected").over(before), F.lit(0)).alias("offset"))

    shuffled = (
        dealt.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "record.place"), F.lit(n_buckets)).cast("int"))
        # One partition a bucket: the seed of a shuffle also depends on the partition.
        .repartitionById(n_buckets, F.col("bucket"))
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list("record")).alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
        .join(F.broadcast(offsets), "bucket")  # 16 bytes a bucket
    )
    whole = F.when(F.size("records") == F.col("expected"), F.col("records")).otherwise(
        F.raise_error(F.lit("rows changed place between two reads; shard a stored or checkpointed table"))
    )
    placed = shuffled.select("offset", F.posexplode(whole).alias("position", "record")).withColumn("at", F.col("offset") + F.col("position"))
    shard = F.expr(f"cast((at * {n_shards}) div {max(rows, 1)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {rows} + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("shard", shard).select("record.row.*", "shard", (F.col("at") - first).alias("slot"))


def write_shards(shards: DataFrame, path: str) -> None:
    """Write one folder a shard. Its rows are in the order of ``slot`` within each file."""
    ordered = shards.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
