"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a seeded random order, again and again if its target
is larger than the source. A document finishes at the source's running total of words
divided by the source's target. Taken in the order of finish times, sources stay in
proportion to their targets all along; the mix ends where the total budget is used up.

A running total over a source that holds most of the corpus is never computed in one task:
the random order is cut into buckets of even size, and bucket totals give each its start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 7
# Documents of a source whose running total is computed in one piece.
BUCKET_ROWS = 1_000
# Sources have a row of some 50 bytes each; up to this many are broadcast.
BROADCAST_SOURCES = 100_000
# Sums that one look for the end of the budget brings to the driver.
STEPS = 1_000


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space (null: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, budget: float = 1.0) -> DataFrame:
    """Adds ``target``, the words each source should give, and ``number`` to a table of (source, source_size).

    Sources, ordered by code point with null last, get the weights in turn. They share
    ``budget`` times all words by weight; no target exceeds ``max_repeats`` times its
    source, and what is above goes to the others by weight. The table has a row per source
    and is ordered in one task.
    """
    all_rows = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    table = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    # A level of words per unit of weight fills the sources; those with the lowest cap per weight fill up first.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    full_before = F.coalesce(F.sum("cap").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = (F.sum("source_size").over(all_rows) * budget - full_before) / open_weight
    table = table.withColumn("level", F.when(level <= F.col("cap") / F.col("weight"), level))
    table = table.withColumn("level", F.max("level").over(all_rows))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return table.withColumn("target", target).withColumn("number", turn).drop("weight", "cap", "level")


def document_place(seed: int = SEED) -> Column:
    """A document's place in the seeded random order of its source, from its doc_id and text."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


@dataclass
class Schedule:
    """Targets and starting totals of every source, and the finish time at which the mix ends."""

    sources: DataFrame
    starts: DataFrame
    end: float
    max_repeats: int

    def finish_times(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with source, size and place) plus source_size, target and ``finishes``, a time for each repeat in the mix."""
        times = _finish_times(rows, self.sources, self.starts, self.max_repeats)
        return times.withColumn("finishes", F.filter("finishes", lambda t: t < self.end))


def _in_buckets(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds the source's figures and the bucket that holds a row's place in the random order."""
    share = F.col("place") / float(1 << 64) + 0.5
    bucket = F.least(F.floor(share * F.col("buckets")), F.col("buckets") - 1)
    return rows.join(sources, rows["source"].eqNullSafe(sources["name"])).withColumn("bucket", bucket)


def _finish_times(rows: DataFrame, sources: DataFrame, starts: DataFrame, max_repeats: int) -> DataFrame:
    running = Window.partitionBy("number", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = _in_buckets(rows, sources).join(starts, ["number", "bucket"]).withColumn("total", F.col("start") + F.sum("size").over(running))
    repeats = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: (F.col("total") + i * F.col("source_size")) / F.col("target")
    )
    made = F.when((F.col("size") > 0) & (F.col("target") > 0), repeats).otherwise(F.array().cast("array<double>"))
    return placed.select(*rows.columns, "source_size", "target", made.alias("finishes"))


def mix_schedule(
    rows: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    budget: float = 1.0,
    bucket_rows: int = BUCKET_ROWS,
) -> Schedule:
    """Plan a mix of ``rows``: a checkpointed table of source, size (words) and place (see ``document_place``)."""
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(per_source, weights, max_repeats, budget)
    named = targets.select(
        F.col("source").alias("name"),
        "number",
        "source_size",
        "target",
        F.ceil(F.col("documents") / bucket_rows).alias("buckets"),
    ).checkpoint()
    n_sources, words = named.agg(F.count("*"), F.sum("source_size")).first()
    sources = F.broadcast(named) if n_sources <= BROADCAST_SOURCES else named

    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = _in_buckets(rows, sources).groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    starts = totals.select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")).checkpoint()

    queued = _finish_times(rows, sources, starts, max_repeats).select("size", F.explode("finishes").alias("time")).checkpoint()
    return Schedule(sources, starts, _end_of_budget(queued, budget * (words or 0)), max_repeats)


def _end_of_budget(queued: DataFrame, budget: float) -> float:
    """The first finish time that no longer fits in the budget, when all are taken in order.

    A histogram of at most ``STEPS`` sums shows in which stretch of time the budget ends;
    the next one divides that stretch, until it holds a single time.
    """
    low, high = queued.agg(F.min("time"), F.max("time")).first()
    used = 0.0
    while low is not None and low < high:
        step = F.least(F.floor((F.col("time") - low) / (high - low) * STEPS), F.lit(STEPS - 1))
        sums = (
            queued.where(F.col("time").between(low, high))
            .groupBy(step.alias("step"))
            .agg(F.sum("size").alias("words"), F.min("time").alias("low"), F.max("time").alias("high"))
            .orderBy("step")
            .collect()
        )
        for row in sums:
            if used + row["words"] > budget:
                low, high = row["low"], row["high"]
                break
            used += row["words"]
        else:
            return float("inf")
    return float("inf") if low is None else low


def measure(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, source, size and place of every document, checkpointed: all that planning a mix needs."""
    checkpoint_root(docs.sparkSession)
    return docs.select("doc_id", "source", word_count().alias("size"), document_place(seed).alias("place")).checkpoint()


def mix_amounts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, budget: float = 1.0, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and ``taken``, the words the mix takes from it.

    Sizes are words. A null source is a source of its own. Documents without words (null or
    blank texts) give nothing. Repeated rows each count. Columns other than doc_id, source
    and text are ignored. An empty table gives an empty result.
    """
    measured = measure(docs)
    plan = mix_schedule(measured, weights, max_repeats, budget, bucket_rows)
    taken = F.col("size") * F.size("finishes")
    return plan.finish_times(measured).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, budget: float = 1.0) -> DataFrame:
    """The mixed corpus: documents with all their columns, as often as the mix takes them, and their ``position`` in it.

    Sorted by position, sources stay in proportion to their targets from start to end; stored
    files need not keep rows in order. An input column named position is replaced. Sources,
    null and blank texts and repeated rows count as in ``mix_amounts``; what it takes nothing
    of is left out. An empty table gives an empty result.
    """
    plan = mix_schedule(measure(docs), weights, max_repeats, budget)
    columns = [docs[f"`{c}`"] for c in docs.columns if c.lower() != "position"]
    whole = docs.select(
        F.struct(*columns).alias("doc"), "source", word_count().alias("size"), document_place().alias("place")
    )
    queued = plan.finish_times(whole).select("doc", "place", F.explode("finishes").alias("time"))
    return queued.orderBy("time", "place").select("doc.*", F.col("time").alias("position"))
