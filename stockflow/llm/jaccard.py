"""Documents whose sets of word shingles overlap almost wholly.

Two sets whose Jaccard similarity is at least t differ in at most
``d = (a + b) (1 - t) / (1 + t)`` shingles.  Each set is drawn as a parity
sketch: a shingle flips one bit, so a shingle held by both sets of a pair
leaves no trace in the difference of their sketches, and at most d bits differ.
The sketch is cut into more than d blocks; by the pigeonhole principle some
blocks are equal.  Documents that share an equal block are brought together and
their sets compared exactly.  No similar pair can be missed.

Below ``SKETCHED`` percent so many shingles may differ that a block holds only about three,
which a passage that many documents quote soon fills by chance.  There the rarest shingles
of each set take the place of the blocks: two similar sets share one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.words import mix, runs_of, slices, text_bytes, word_hashes, word_spans
from stockflow.session import cut_lineage

BAND_GROWTH = 1.25     # largest by smallest set size of a band
BLOCK_BITS = 1 << 32   # so many that two shingles hardly ever share one
GROUP_SHINGLES = 400_000  # shingles of the documents compared in one go, about
GROUP_DOCS = 1000
UNPACKED = 100         # texts that are unpacked at once
SKETCHED = 90          # least percentage of similarity at which sketches tell sets apart


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle, an empty one none."""
    data, bounds = text_bytes(texts)
    begin, end, counts = word_spans(data, bounds)
    hashes = word_hashes(data, begin, end, lower=True)
    runs = runs_of(hashes, words)
    out, at = [], 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(runs[at:at + n - words + 1]))
        else:
            out.append(runs_of(hashes[at:at + n], n) ^ np.uint64(n) if n else np.zeros(0, np.uint64))
        at += n
    return out


def band_edges(upto: int) -> list[int]:
    """Smallest set size of each band, past ``upto``."""
    edges = [1]
    while edges[-1] <= upto:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return [*edges, int(edges[-1] * BAND_GROWTH) + 1]


def sketch_keys(shingles: np.ndarray, percent: int, edges: list[int]) -> np.ndarray:
    """Numbers of the sketch's blocks; two similar sets have at least one in common.

    A set is sketched for its own size band and for the band above if a
    similar set may lie there.  Of the blocks that must agree, ``spare`` are
    more than needed, so each set leaves out its emptiest blocks, which
    unrelated sets share by chance.  Equal blocks are equally full, so both
    sets of a pair leave out the same ones first and one equal block remains.
    """
    n, out = len(shingles), []
    first = int(np.searchsorted(edges, n, side="right")) - 1
    last = int(np.searchsorted(edges, n * 100 // percent, side="right")) - 1
    for band in range(first, last + 1):
        differ = 2 * (edges[band + 1] - 1) * (100 - percent) // (100 + percent)
        if not differ:
            continue  # only equal sets are similar at this size
        spare = 2 + (differ + 1) // 4
        blocks = differ + 1 + spare
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        bit = block * np.uint64(BLOCK_BITS) + shingles % np.uint64(BLOCK_BITS)
        block = block.astype(np.int64)
        parity = np.zeros(blocks, np.uint64)
        # The exclusive or of the flipped bits' numbers stands for the block's bits.
        np.bitwise_xor.at(parity, block, mix(bit + np.uint64(band << 56)))
        full = np.bincount(block, minlength=blocks)
        kept = np.argsort(full, kind="stable")[spare:]
        out.append(mix(parity[kept] + kept.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _set_number(shingles: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = np.array([np.sum(mix(shingles)) + np.uint64(len(shingles))], np.uint64)
    return int(mix(total).view(np.int64)[0]) or 1


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size and number of each row's set: ``doc_id``, ``text_hash``, ``n_shingles``, ``node``."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                part = batch.slice(a, b - a)
                sets = shingle_sets(part.column(2), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_number(s) for s in sets], pa.int64())], names=["doc_id", "text_hash", "n_shingles", "node"])

    return docs.mapInArrow(number, "doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, node BIGINT")


def _sketch_blocks(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row of (``key``, ``node``) for each block of each sketch; a task writes equal sets once."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, seen = band_edges(1000), set()
        for batch in batches:
            for a, b in slices(batch.column(2)):
                sets = {_set_number(s): s for s in shingle_sets(batch.column(2).slice(a, b - a), words) if len(s)}
                new = {n: s for n, s in sets.items() if n not in seen}
                seen.update(new)
                most = max(map(len, new.values()), default=0) * 100 // percent + 1
                if most >= edges[-2]:
                    edges = band_edges(most)
                keys = [sketch_keys(s, percent, edges).view(np.int64) for s in new.values()]
                nodes = np.repeat(np.fromiter(new, np.int64, len(new)), [len(k) for k in keys]) if keys else []
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys) if keys else [], pa.int64()), pa.array(nodes, pa.int64())],
                                                 names=["key", "node"])

    return docs.mapInArrow(sketch, "key BIGINT, node BIGINT")


def sampled_shingles(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """The shingles by which a set is looked up, and how many of them a similar set holds at least.

    A similar set lacks at most (100 - ``percent``) % of the shingles.  So of any
    larger sample, which is drawn by the shingles' own numbers, it holds some.  A set of which
    the sample happens to be too small is looked up by all its shingles too, under other numbers,
    to find similar sets with the same bad luck.
    """
    lacking = len(shingles) * (100 - percent) // 100
    sample = shingles[shingles % np.uint64(100) < np.uint64(2 * (100 - percent))]
    if len(sample) > lacking:
        return [(sample, len(sample) - lacking)]
    return [(sample, 1), (mix(shingles), len(shingles) - lacking)]


def _shingle_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``key``, ``node`` and ``least`` for the sampled shingles of each set; a task writes equal sets once."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for a, b in slices(batch.column(2)):
                sets = {_set_number(s): s for s in shingle_sets(batch.column(2).slice(a, b - a), words) if len(s)}
                new = [(n, *part) for n, s in sets.items() if n not in seen for part in sampled_shingles(s, percent)]
                seen.update(sets)
                if new:
                    nodes, keys, least = zip(*new)
                    sizes = [len(k) for k in keys]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), sizes)),
                         pa.array(np.repeat(np.array(least, np.int64), sizes))], names=["key", "node", "least"])

    return docs.mapInArrow(spread, "key BIGINT, node BIGINT, least BIGINT")


def _rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rarest sampled shingles of each set (``key``, ``node``); two similar sets have at least one in common.

    Only shingles that another set holds too matter, and a set with fewer than ``least`` of
    them is similar to none.  In an order that is the same for all sets, at least ``least`` - 1 shingles
    follow the first common one, in either set of a pair, so the last ones need not be looked up.
    """
    same, own = Window.partitionBy("key"), Window.partitionBy("node", "least")
    shared = _shingle_rows(docs, words, percent).select(
        "*", F.count(F.lit(1)).over(same).alias("times"), F.min("node").over(same).alias("low"),
        F.max("node").over(same).alias("high")).where("low < high").select("key", "node", "least", "times").distinct()
    return shared.withColumn("place", F.row_number().over(own.orderBy("times", "key"))) \
        .withColumn("shared", F.count(F.lit(1)).over(own)).where("place <= shared - least + 1").select("key", "node")


def _compare(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets, as a forest: one less than the sets of each component."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.full(len(times), -1)
    shared = np.flatnonzero(times > 1)
    column[shared] = np.arange(len(shared))
    number = column[number]
    rows, number = rows[number >= 0], number[number >= 0]
    order = np.argsort(number, kind="stable")
    rows, number = rows[order], number[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(shared), 1024):
        a, b = np.searchsorted(number, (start, start + 1024))
        held = np.zeros((len(sets), min(1024, len(shared) - start)), np.float32)
        held[rows[a:b], number[a:b] - start] = 1
        common += held @ held.T
    linked = np.empty(common.shape, bool)
    for a in range(0, len(sets), 128):  # a few rows at a time, as these numbers take 8 bytes each
        part = common[a:a + 128].astype(np.float64)
        linked[a:a + 128] = 100 * part >= percent * (sizes[a:a + 128, None] + sizes[None, :] - part)
    waiting, out = np.ones(len(sets), bool), []
    while waiting.any():
        reached = [int(np.argmax(waiting))]
        waiting[reached[0]] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & waiting)
            waiting[found] = False
            out += [(at, int(x)) for x in found]
            reached += found.tolist()
    return out


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed texts, as a text may be sent to several tasks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = pa.array([press((t or "").encode()) for t in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["doc_id", "text_hash", "packed"])

    return docs.mapInArrow(pack, "doc_id BIGINT, text_hash BIGINT, packed BINARY")


def _verified(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between rows of ``(place, node, packed)`` that share a place, which are sorted by it."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(place: dict[int, np.ndarray]) -> list[tuple[int, int]]:
            nodes = list(place)
            return [(nodes[a], nodes[b]) for a, b in _compare(list(place.values()), percent)] if len(nodes) > 1 else []

        now, held, unpack = None, {}, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for start in range(0, len(batch), UNPACKED):
                part = batch.slice(start, UNPACKED)
                texts = pa.array([unpack(t).decode() for t in part.column(2).to_pylist()], pa.large_string())
                for place, node, shingles in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), shingle_sets(texts, words)):
                    if place != now:
                        found += links(held)
                        now, held = place, {}
                    held[node] = shingles
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
        found = links(held)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return members.mapInArrow(verify, "a BIGINT, b BIGINT")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents joined by Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, its own included) and ``first`` (true for
    one row of each group) for every row.  Words are lower-cased in A-Z.  A
    text of fewer than ``words`` words is one shingle; null, empty and blank
    texts have none, link with nothing and are all ``first``.  Rows that
    repeat an id and its text are one document; a null id never names a group
    that has another id.

    Equal sets are folded into one node first, so a large group of copies
    costs one comparison.  Documents that share a block of their sketches, or a rare shingle, form
    a family; its members of similar size are compared with each other in parts of
    bounded size, each part with each other part in a task of its own.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         F.col(text).alias("text"))
    rows = cut_lineage(_with_sets(source, words))
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("d")).select("node", "d.*")
    # Each set is tied to the smallest one that has the same key, which is often the same for many keys.
    same_key = Window.partitionBy("key").orderBy("node")
    keys = _sketch_blocks(source, words, percent) if percent >= SKETCHED else _rare_shingles(source, words, percent)
    near = keys.withColumn("low", F.first("node").over(same_key)) \
        .where("low < node").select("low", "node")
    families = connected_components(near, "low", "node")
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    members = cut_lineage(families.join(nodes, "node"))
    # Within a family, sets are compared with those of their size band and the next ones that similar sets may lie in.
    def band(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) / math.log(BAND_GROWTH)).cast("int")

    largest = F.floor(F.col("n_shingles") * 100 / percent)
    members = members.withColumn("band", F.explode(F.sequence(band(F.col("n_shingles")), band(largest))))
    parts = members.groupBy("root", "band").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES), F.ceil(F.count(F.lit(1)) / GROUP_DOCS)).cast("int").alias("parts"),
        F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # A band of one part is compared within it; of more, each part meets each other part.
    placed = members.join(parts, ["root", "band"]).withColumn("own", own).select(
        "doc_id", "text_hash", "node", F.explode(F.transform(
            F.sequence(F.lit(0), F.greatest(F.col("parts") - 2, F.lit(0))),
            lambda i: F.xxhash64("root", "band", F.least("own", i + (i >= F.col("own")).cast("int")),
                                 F.greatest("own", i + (i >= F.col("own")).cast("int"))))).alias("place"))
    texts = _packed(source)
    placed = placed.join(texts.hint("merge"), [placed.doc_id.eqNullSafe(texts.doc_id), placed.text_hash == texts.text_hash])
    links = _verified(placed.select("place", "node", "packed").repartition("place").sortWithinPartitions("place"),
                      words, percent)
    roots = connected_components(links, "a", "b")
    grouped = rows.join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    heads = grouped.where("n_shingles > 0").groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("head"))
    return grouped.join(heads, "root", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.coalesce("head.doc_id", "doc_id").alias("component_id"),
        F.when(F.col("root").isNull(), True).otherwise(
            F.col("head.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("head.text_hash") == F.col("text_hash"))).alias("first"))


def keep_first(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group that ``similar_groups`` finds, the one with the smallest id.

    Documents without words stay; of rows that repeat an id and its text one
    stays.
    """
    names = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    key, body = inner.columns[names.index(doc_id)], inner.columns[names.index(text)]
    groups = cut_lineage(similar_groups(inner, words, percent, key, body).select("doc_id", "text_hash", "first"))
    rows = inner.withColumn("text_hash", F.xxhash64(body)).withColumn("doc_id", F.col(key).cast("bigint"))

    def same(other: DataFrame) -> Column:
        return (rows["text_hash"] == other["text_hash"]) & rows["doc_id"].eqNullSafe(other["doc_id"])

    repeated = groups.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"), F.bool_or("first").alias("first")).where("n > 1")
    gone = groups.where(~F.col("first")).select("doc_id", "text_hash")
    if repeated.isEmpty():
        kept = rows.join(gone, same(gone), "left_anti")
    else:  # the few repeated rows are put in order apart from the others
        gone, once = gone.unionByName(repeated.select("doc_id", "text_hash")), repeated.where("first")
        kept = rows.join(gone, same(gone), "left_anti").unionByName(
            rows.join(once, same(once), "left_semi").dropDuplicates(["doc_id", "text_hash"]))
    return kept.select(*inner.columns).toDF(*names)
