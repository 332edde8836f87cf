"""The prefix trie of all conversations: which openings they share, and what encoding each once would save.

A conversation is a sequence of turns below a root that all share. The trie is built by
halving depths, over and over: a band of depths is cut in the middle, its upper half is a
trie, and below each of that trie's paths hangs a trie of the lower half. Turns at the same
height of any band are handled together, so the work takes as many steps as the longest
conversation has binary digits, and no conversation or node has to fit in a task:

* every cut prefix gets a name, made of its turns; a turn's name joins those of the cuts above it;
* nodes are the different names, with the conversations that pass through them;
* totals are grafted upwards: those of the tries in a lower half are added to all nodes above
  them in the upper half, from bands of two depths to the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import checkpoint_root

# Conversation ids are joined to texts in ranges of this many binary digits.
ID_RANGE_BITS = 13


class Trie(NamedTuple):
    """``nodes`` (one row per different prefix) and ``ends`` (the node at which each conversation ends)."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, *keep: Column) -> DataFrame:
    """conv_id, ``place`` (from 0) and the columns ``keep`` of every turn, by turn with null first.

    Equal turns come by role, then text; a null role or text is empty. Turns without a
    conv_id belong to no conversation and are left out. All turns are put in order across
    tasks, so a conversation may be of any length.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.monotonically_increasing_id().alias("copy")
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("copy")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ordered.select("conv_id", *keep, F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part")).checkpoint()
    # A conversation may start in one part and go on in the next ones.
    runs = placed.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("turns"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("conv_id", "part", (F.coalesce(F.sum("turns").over(before), F.lit(0)) - F.col("first")).alias("start"))
    place = (F.col("row") + F.col("start")).alias("place")
    return placed.join(starts, ["conv_id", "part"]).select("conv_id", place, *(c for c in placed.columns if c not in ("conv_id", "row", "part")))


def _named_paths(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, int]:
    """conv_id, depth, node, parent and n_chars for every prefix of every conversation, and the binary digits of a depth.

    A turn has two 64-bit hashes of its role, text and depth. A prefix is named after those
    of its turns, put together by exclusive or, so the names of cuts can be joined in any order.
    """
    texts = [F.xxhash64(F.lit(seed), "role", "text").alias(f"hash{seed}") for seed in (1, 2)]
    numbered = number_turns(turns, *texts, F.length("text").cast("long").alias("n_chars"))
    depth = F.col("place") + 1
    own = numbered.select("conv_id", depth.alias("depth"), *(F.xxhash64(f"hash{seed}", depth).alias(f"own{seed}") for seed in (1, 2)), "n_chars")
    roots = conversations.where("conv_id is not null").select("conv_id").union(numbered.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    rows = own.unionByName(roots.select("conv_id", *(zero.alias(c) for c in ("depth", "own1", "own2", "n_chars")))).checkpoint()
    levels = int(rows.agg(F.max("depth")).first()[0] or 0).bit_length()

    def halves(lower: int) -> Column:
        """The levels at which a depth lies in the lower (1) or upper (0) half of its band."""
        return F.explode(F.expr(f"filter(sequence(0, {max(levels, 1) - 1}), level -> shiftright(depth, level) & 1 = {lower})"))

    band = F.expr("shiftright(depth, level + 1)").alias("band")
    cuts = rows.withColumn("level", halves(0)).groupBy("conv_id", "level", band).agg(F.bit_xor("own1").alias("above1"), F.bit_xor("own2").alias("above2"))
    above = rows.select("conv_id", "depth", halves(1).alias("level")).withColumn("band", band).join(cuts, ["conv_id", "level", "band"])
    parts = above.select("conv_id", "depth", zero.alias("own1"), zero.alias("own2"), zero.alias("n_chars"), "above1", "above2")
    whole = rows.select("*", zero.alias("above1"), zero.alias("above2")).unionByName(parts).groupBy("conv_id", "depth")
    summed = whole.agg(*(F.bit_xor(c).alias(c) for c in ("own1", "own2", "above1", "above2")), F.max("n_chars").alias("n_chars"))

    def name(*halves: Column) -> Column:
        return F.concat_ws("-", *(F.hex(half) for half in halves))

    node = name(*(F.col(f"own{i}").bitwiseXOR(F.col(f"above{i}")) for i in (1, 2)))
    parent = F.when(F.col("depth") > 0, name(F.col("above1"), F.col("above2")))
    return summed.select("conv_id", "depth", node.alias("node"), parent.alias("parent"), "n_chars").checkpoint(), levels


def _grafted(own: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Each node's n_leaves and saved_tokens (columns of ``own``) with those of all nodes below it.

    Before step k, totals cover bands of 2**k depths. The first depth of each lower half then
    has the totals of all tries that hang there; one of the conversations through it leads to
    the nodes above, in the upper half.
    """
    totals = own
    for level in range(levels):
        roots = totals.where(f"depth % {2 << level} = {1 << level}")
        above = paths.select("conv_id", F.expr(f"shiftright(depth, {level})").alias("half"), F.col("node").alias("upper"), F.col("depth").alias("upper_depth"))
        grafts = roots.withColumn("half", F.expr(f"shiftright(depth, {level}) - 1")).join(above, ["conv_id", "half"])
        sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
        grafts = grafts.groupBy(F.col("upper").alias("node"), F.col("upper_depth").alias("depth")).agg(F.lit(None).cast("long").alias("conv_id"), *sums)
        totals = totals.unionByName(grafts).groupBy("node", "depth").agg(F.max("conv_id").alias("conv_id"), *sums).checkpoint()
    return totals.select("node", "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), as ``number_turns`` orders them.

    ``conversations`` (conv_id) names those that may have no turns. Nodes have: ``node`` (a name),
    ``depth``, ``conv_id`` (the smallest conversation through it), ``parent`` and
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and of the whole subtree
    ``n_leaves`` and ``saved_tokens``: the characters of each node's last text, once for every
    conversation through it but the first. Repeated turns count as turns. Other columns are
    ignored. Without conversations there are no nodes.
    """
    checkpoint_root(turns.sparkSession)
    ids = turns.select("conv_id") if conversations is None else conversations
    paths, levels = _named_paths(turns, ids)
    nodes = paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars")
    ).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()
    own = nodes.select(
        "node", "depth", "conv_id", F.expr("bigint(n_children = 0)").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens")
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_chars").join(_grafted(own, paths, levels), "node").join(parents, "parent", "left")
    return Trie(found, paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node: in order, as decimal numbers joined by commas.

    Ids are joined in ranges first, so a node at which most conversations end is a short
    stream of texts to the task that hashes it.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    ranges = ends.groupBy("node", F.expr(f"shiftright(conv_id, {ID_RANGE_BITS})").alias("range")).agg(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == name:
                    digest.update(b"," + text.encode())
                else:
                    done += [(name, digest.hexdigest())] if digest else []
                    name, digest = node, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], names=["node", "digest"])

    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(run, "node string, digest string")
