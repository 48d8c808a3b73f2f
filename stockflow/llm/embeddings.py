"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, where a cosine of 0.95 is a distance of 0.32.
A hash projects a vector on a random direction and notes which interval of
fixed width it falls in; near vectors mostly fall in the same one.  Several such
numbers make the bucket of one table, and several tables make it likely that a
near pair meets.  Pairs that share a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.words import mix
from stockflow.session import cut_lineage

WIDTH = 1.2         # of an interval, for vectors of length 1
RECALL = 0.97       # chance that a pair at the very threshold meets
CROWD = 64          # unrelated vectors in a bucket, about
GROUP = 1024        # vectors of a bucket compared in one go with as many others


def _same_interval(distance: float) -> float:
    """Chance that two vectors at this distance fall in one interval of a random projection."""
    x = WIDTH / distance
    return math.erf(x / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def table_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Number of tables and of projections in each, for so many vectors."""
    near, far = _same_interval(math.sqrt(max(2 - 2 * cosine, 1e-6))), _same_interval(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(vectors / CROWD, 1)) / -math.log(far)))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - near ** projections)), projections


def _stacked(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of unit length, in double precision."""
    flat = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _hashed(nodes: DataFrame, tables: int, projections: int) -> DataFrame:
    """Add ``keys``: the bucket of each vector in every table."""
    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = {}
        for batch in batches:
            sizes = np.asarray(batch["embedding"].value_lengths())
            keys = np.zeros((len(batch), tables), np.uint64)
            for size in np.unique(sizes).tolist():
                if size not in plans:
                    random = np.random.default_rng([size, tables, projections])
                    plans[size] = random.standard_normal((size, tables * projections)), random.uniform(0, WIDTH, tables * projections)
                directions, shifts = plans[size]
                rows = np.flatnonzero(sizes == size)
                for part in np.array_split(rows, len(rows) // 2048 + 1):
                    cells = np.floor((_stacked(batch["embedding"].take(pa.array(part))) @ directions + shifts) / WIDTH)
                    cells = cells.astype(np.int64).view(np.uint64).reshape(len(part), tables, projections)
                    key = np.full((len(part), tables), size, np.uint64) + np.arange(tables, dtype=np.uint64) * np.uint64(1 << 32)
                    for i in range(projections):
                        key = mix(key + cells[:, :, i])
                    keys[part] = key
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))],
                                             names=[*batch.schema.names, "keys"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return nodes.mapInArrow(bucket, fields + ", keys ARRAY<BIGINT>")


def _compared(placed: DataFrame, cosine: float) -> DataFrame:
    """Compare the rows of each ``place``, by which they are sorted.

    Returns per vector ``links`` (copies linked to it that no other place
    counts) and ``other``, the first vector of its connected part here.  A
    pair that meets in several tables counts in the first one.
    """
    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        if len(rows) < 2:
            return None
        rows = rows.combine_chunks()
        nodes, copies, table, part = (np.array(rows[c]) for c in ("node", "copies", "at", "own"))
        vectors = _stacked(rows["embedding"].combine_chunks() if rows["embedding"].num_chunks != 1 else rows["embedding"].chunk(0))
        keys = np.asarray(rows["keys"].chunk(0).flatten()).reshape(len(rows), -1)
        inner = np.array(rows["inner"])
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        counted = linked & ((part[:, None] != part[None, :]) | inner[:, None])
        for earlier in range(int(table[0])):
            counted &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
        head, waiting = np.arange(len(rows)), np.ones(len(rows), bool)
        for first in range(len(rows)):
            reached = [first] if waiting[first] else []
            waiting[first] = False
            while reached:
                found = np.flatnonzero(linked[reached.pop()] & waiting)
                waiting[found], head[found] = False, first
                reached += found.tolist()
        some = np.flatnonzero(linked.any(axis=1))
        return nodes[some], (counted @ copies.astype(np.float64))[some].astype(np.int64), nodes[head[some]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[i] for f in found]) if found else [], pa.int64()) for i in range(3)],
                names=["node", "links", "other"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            place, found = np.array(batch["place"]), []
            cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if held and a < b and held[0]["place"][0].as_py() != place[a]:
                    found.append(compare(pa.Table.from_batches(held)))
                    held = []
                held += [batch.slice(a, b - a)] if a < b else []
            yield result([f for f in found if f])
        if held and (last := compare(pa.Table.from_batches(held))):
            yield result([last])

    return placed.mapInArrow(run, "node BIGINT, links BIGINT, other BIGINT")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Per row ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose cosine is at least ``cosine``,
    ``component_id`` is the smallest id reachable by such links, and ``kept``
    marks the row that bears it.  Every reported link is exact; a pair right at
    the threshold is found with a chance of ``RECALL``, a closer one more surely.

    A vector that is null, empty or zero, or has a null or non-finite number,
    links with nothing; so do vectors of different lengths.  Equal vectors
    are compared once and counted as often as they occur.  A null id never
    names a group that has another id.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).alias("embedding"))
    good = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.withColumn("node", F.when(good, F.xxhash64("embedding")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    nodes = cut_lineage(nodes)
    tables, projections = table_plan(nodes.count(), cosine)
    nodes = cut_lineage(_hashed(nodes, tables, projections))
    crowds = nodes.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select("key", F.ceil(F.col("n") / GROUP).cast("int").alias("parts"))
    met = nodes.select("*", F.posexplode("keys").alias("at", "key")).join(crowds, "key") \
        .withColumn("own", F.pmod("node", "parts").cast("int"))
    # Each part of a crowded bucket meets each other part; its own pairs count beside the next part only.
    spread = met.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 2, F.lit(0)))).alias("i")) \
        .withColumn("mate", F.col("i") + (F.col("i") >= F.col("own")).cast("int"))
    placed = spread.select(
        F.xxhash64("key", F.least("own", "mate"), F.greatest("own", "mate")).alias("place"), "node", "copies", "at", "own",
        ((F.col("parts") == 1) | (F.col("mate") == (F.col("own") + 1) % F.col("parts"))).alias("inner"), "embedding", "keys")
    found = cut_lineage(_compared(placed.repartition("place").sortWithinPartitions("place"), cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "node", "other")
    grouped = rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left") \
        .join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = grouped.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("head"))
    component = F.coalesce("head", "vec_id")
    return grouped.join(heads, "root", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
