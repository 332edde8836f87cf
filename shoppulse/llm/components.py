"""Connected components of a link table, inside one batch and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import checkpoint_root


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components of the links ``a[i]``–``b[i]``: every node with the smallest node of its component.

    Used in a task to replace the links of a batch by at most one per node.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while (label[left] != label[right]).any():
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label != label[label]).any():
            label = label[label]
    return nodes, nodes[label]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (two long columns): root is its component's smallest node.

    Alternates two steps until nothing changes. First each node hands its larger
    neighbours to its smallest one, then each node joins its smaller neighbours to the
    smallest of them. Every step is an aggregate with map-side combine and a join on the
    node, in which adaptive execution can split the rows of a much-linked node. The links
    of each round are checkpointed, so a lost executor does not repeat earlier rounds.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = _canonical(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))).checkpoint()
    state = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        low = low.select("node", F.least("node", "low").alias("low"))
        handed = both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        handed = _canonical(handed)
        least = handed.groupBy("node").agg(F.min("root").alias("low"))
        joined = handed.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = _canonical(joined.unionByName(least.select("node", F.col("low").alias("root")))).checkpoint()
        before, state = state, _digest(links)
        if state == before:
            roots = links.select(F.col("root").alias("node"), "root").distinct()
            return links.unionByName(roots)


def _canonical(links: DataFrame) -> DataFrame:
    return links.where("node > root").distinct()


def _digest(links: DataFrame) -> tuple:
    """A fingerprint of the set of links: two scalars, whatever the size."""
    value = F.xxhash64("node", "root")
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"), F.sum(F.shiftright(value, 20))).first())
