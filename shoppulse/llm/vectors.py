"""Near-duplicate embeddings: links between vectors of a label with a high cosine.

Each label's vectors are spread over shards that fit in memory, and each shard gets a
navigable small-world graph. Every vector queries its own shard and half of the others, so
each pair of shards meets once. What the searches find is verified in double precision.
Links stay in the task that finds them: it passes on a count and one component link for
each vector, however many vectors are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.llm.components import connected_components, local_stars
from shoppulse.llm.smallworld import LINKS, Graph, all_within
from shoppulse.session import checkpoint_root

MIN_COSINE = 0.98
# Share of the pairs in an audit that a search must find; below it, beams are widened.
MIN_RECALL = 0.99
# Components of the vectors in a shard: 64 MB in single precision. A task holds two shards and their graph.
SHARD_COMPONENTS = 1 << 24
# Pairs verified at once.
BLOCK = 1 << 17


def _matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps very large and very small vectors in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graph(shard: pa.Table) -> pa.Table:
    """The shard's rows with their links, level by level, and the vector that searches start from."""
    graph = Graph.build(_unit(_matrix(shard["embedding"], np.float64)).astype(np.float32))
    links = pa.array(list(np.hstack(graph.levels)), pa.list_(pa.int32()))
    place = pa.array(np.arange(len(shard)), pa.int32())
    entry = pa.array(np.arange(len(shard)) == graph.entry)
    return shard.append_column("links", links).append_column("place", place).append_column("entry", entry)


def _search_shard(min_cosine: float, min_recall: float):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Links between two shards, or within one: (node, root, links) for every vector that has any."""
        if not len(queries) or not len(shard):
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "root", "links")})
        shard = shard.sort_by("place")
        exact = _unit(_matrix(shard["embedding"], np.float64)), _unit(_matrix(queries["embedding"], np.float64))
        levels = np.hsplit(links := _matrix(shard["links"], np.int32), links.shape[1] // LINKS)
        graph = Graph(exact[0].astype(np.float32), levels)
        graph.entry = int(np.flatnonzero(shard["entry"].to_numpy())[0])
        # The search works in single precision; what may be near enough is verified in double.
        query, found = all_within(graph, exact[1].astype(np.float32), min_cosine - 1e-5, min_recall)
        a, b = queries["node"].to_numpy()[query], shard["node"].to_numpy()[found]
        near = np.concatenate(
            [np.einsum("kd,kd->k", exact[1][query[i : i + BLOCK]], exact[0][found[i : i + BLOCK]]) for i in range(0, len(query), BLOCK)] or [np.empty(0)]
        )
        linked = (near >= min_cosine) & (a != b)
        a, b = a[linked], b[linked]
        copies = dict(zip(queries["node"].to_pylist(), queries["copies"].to_pylist())) | dict(zip(shard["node"].to_pylist(), shard["copies"].to_pylist()))
        if queries["shard"][0] == shard["shard"][0]:  # found from either side, or both
            a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        nodes, root = local_stars(a, b)
        weight = np.array([copies[x] for x in nodes.tolist()], np.int64)
        left, right = np.searchsorted(nodes, a), np.searchsorted(nodes, b)
        total = np.bincount(left, weight[right], len(nodes)) + np.bincount(right, weight[left], len(nodes))
        return pa.table({"node": nodes, "root": root, "links": total.astype(np.int64)})

    return search


def vector_components(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, min_recall: float = MIN_RECALL, shard_components: int = SHARD_COMPONENTS
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows of the same label with a cosine of at least
    ``min_cosine``, ``component_id`` is the smallest vec_id that can be reached over such
    links, and ``kept`` marks the rows that have it. Vectors that are null, empty or zero,
    have a null, infinite or NaN component, or no label are linked with nothing, and so are
    vectors of different lengths. Equal rows are links of each other. A null vec_id is never
    the smallest. Other columns are ignored; an empty table gives an empty result.

    With n shards in a label, each vector is shuffled about n times: at 64 components, 40
    times for a label of 10 million.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Equal vectors are one node, however many rows have them.
    nodes = (
        rows.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select("*", F.monotonically_increasing_id().alias("node"), F.size("embedding").alias("length"))
        .checkpoint()
    )
    sizes = nodes.groupBy("label", "length").agg(F.ceil(F.count("*") * F.col("length") / shard_components).cast("int").alias("shards"))
    dealt = nodes.join(sizes, ["label", "length"]).select(
        "label", "length", "shards", F.pmod(F.xxhash64("node"), "shards").cast("int").alias("shard"), "node", "copies", "embedding"
    )
    key = ["label", "length", "shard"]
    schema = T.StructType(dealt.schema.fields + T.StructType.fromDDL("links array<int>, place int, entry boolean").fields)
    graphs = dealt.groupBy(*key).applyInArrow(_build_graph, schema).checkpoint()

    # With n shards, shard i queries i, i+1, ... i+n/2 (modulo n); of two opposite ones, only the first queries.
    steps = F.sequence(F.lit(0), F.expr("shards div 2"))
    steps = F.filter(steps, lambda k: (k * 2 < F.col("shards")) | (F.col("shard") < k) | (k == 0))
    queries = graphs.drop("links", "place", "entry").withColumn("step", F.explode(steps))
    queries = queries.withColumn("target", F.pmod(F.col("shard") + F.col("step"), "shards").cast("int"))
    targets = graphs.withColumn("step", F.explode(F.sequence(F.lit(0), F.expr("shards div 2")))).withColumn("target", F.col("shard"))
    pair = ["label", "length", "target", "step"]
    found = (
        queries.groupBy(*pair)
        .cogroup(targets.groupBy(*pair))
        .applyInArrow(_search_shard(min_cosine, min_recall), "node long, root long, links long")
        .checkpoint()
    )
    roots = connected_components(found.where("node <> root").select("node", "root"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = joined.join(smallest, "root").select(
        "label", "embedding", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    component = F.when(usable, F.col("component_id")).otherwise(F.col("vec_id"))
    return (
        rows.join(classes, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
