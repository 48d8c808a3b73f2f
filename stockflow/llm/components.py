"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import cut_lineage

PORTION = 1_000_000  # links that a task ties together at once


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a``-``b`` that are not the smallest of their component, and that smallest one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    low = np.arange(len(nodes))
    while (low[left] != low[right]).any():
        least = np.minimum(low[left], low[right])
        np.minimum.at(low, np.maximum(low[left], low[right]), least)
        while (low[low] != low).any():
            low = low[low]
    tied = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[tied], nodes[low[tied]]


def _tied_in_tasks(edges: DataFrame) -> DataFrame:
    """Fewer links with the same components: each task ties its nodes to the smallest they reach."""
    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            found = smallest_reachable(*(np.concatenate([np.array(x.column(i)) for x in held]) for i in (0, 1)))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["node", "low"])

        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + len(batch)
            if size >= PORTION:
                yield result()
                held, size = [], 0
        if size:
            yield result()

    return edges.mapInArrow(tie, "node BIGINT, low BIGINT")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, its smallest reachable node, for every linked node.

    Node numbers are 64-bit integers.  Links are first dealt by node and each
    task ties together what its own connect, so few are left of a large group.  Then two steps alternate until nothing changes: each
    node's larger neighbours are tied to its smallest one, then its smaller
    neighbours are.  No step gathers a node's neighbours, so a node with very
    many links is no burden; rounds grow with the logarithm of a component's
    longest path.  Nodes without a link to another node are not returned.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = cut_lineage(_tied_in_tasks(edges.distinct().repartition("node")))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("m").alias("low"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(least, "node").where("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        edges = cut_lineage(small.unionByName(least.select("node", F.col("m").alias("low"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before:
            return edges.select("node", F.col("low").alias("root"))
        before = now
