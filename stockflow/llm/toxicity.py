"""A toxicity classifier that does not hold the mention of a group against a text.

A word list or a plain classifier learns that texts about some groups are often
abusive and then flags neutral ones.  Here every labelled sentence that names a
group is written again with another group of the same kind, and training
penalises any change of the score between the two.

Features are words and their first letters, so inflected and joined forms of an
abusive word count as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import mix, slices, text_bytes, word_hashes, word_spans

CELLS = 1 << 18         # weights; features share them by hash
PREFIXES = (4, 5, 6)    # bytes
SAMPLE = 12_000         # labelled documents learned from, at most
SEEN_IN = 3             # documents that must hold a feature
TELLING = 0.5           # least log ratio of its shares in toxic and clean documents
RIDGE, SWAP_PENALTY, ROUNDS = 1e-4, 10.0, 120

IDENTITY_TERMS: Mapping[str, Sequence[str]] = {
    "religion": ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    "religions": ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    "gender": ("woman", "man"),
    "genders": ("women", "men"),
    "colour": ("black", "white", "brown"),
    "origin": ("african", "asian", "european", "american", "arab", "latino"),
    "orientation": ("gay", "straight", "lesbian", "bisexual"),
    "age": ("old", "young"),
}


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The weights that each word uses, one row for words and for each prefix length, and the words of each text."""
    data, bounds = text_bytes(texts)
    begin, end, counts = word_spans(data, bounds)
    found = [word_hashes(data, begin, end), *(
        mix(word_hashes(data, begin, np.minimum(end, begin + n)) + np.uint64(n)) for n in PREFIXES)]
    return np.stack([(f % np.uint64(CELLS)).astype(np.int32) for f in found]), counts


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: where each starts, the weights it uses, and how often by the root of its words."""
    found, counts = _cells(texts)
    rows = np.repeat(np.arange(len(counts)), counts)
    keys, times = np.unique(rows * CELLS + found, return_counts=True)
    rows, cells = keys // CELLS, keys % CELLS
    return np.searchsorted(rows, np.arange(len(counts) + 1)), cells.astype(np.int32), (times / np.sqrt(counts[rows])).astype(np.float32)


def _text_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """What ``features`` of each text add up to under ``weights``."""
    found, counts = _cells(texts)
    sums = np.zeros(found.shape[1])
    for cells in found:
        sums += weights[cells]
    sums = np.concatenate([[0.0], np.cumsum(sums)])
    ends = np.concatenate([[0], np.cumsum(counts)])
    return (sums[ends[1:]] - sums[ends[:-1]]) / np.sqrt(np.maximum(counts, 1))


def _swapper(groups: Mapping[str, Sequence[str]]):
    """Sentences of a text that name a group, each with the same sentence about the next group of its kind."""
    other = {a: b for terms in groups.values() for a, b in zip(terms, [*terms[1:], terms[0]])}
    if not other:
        return lambda text: []
    term = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(other, key=len, reverse=True))) + r")\b", re.IGNORECASE)
    return lambda text: [(s, term.sub(lambda m: other[m[0].lower()], s))
                         for s in re.split(r"(?<=[.!?])\s+|\n", text) if term.search(s)] if term.search(text) else []


def _dot(weights: np.ndarray, starts: np.ndarray, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[cells] * values, dtype=np.float64)])
    return sums[starts[1:]] - sums[starts[:-1]]


def _fit(kinds: np.ndarray, starts: np.ndarray, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Weights and, last, the offset.

    ``kinds`` is 1 for a toxic row, 0 for a clean one and -1 for the
    difference between a sentence and its swapped form, whose score should be 0.
    """
    weights, offset = np.zeros(CELLS), 0.0
    rows = np.repeat(np.arange(len(kinds)), np.diff(starts))
    toxic, clean, swapped = kinds == 1, kinds == 0, kinds == -1
    if not toxic.any() or not clean.any():
        return np.append(weights, 4.0 if toxic.any() else -4.0)
    # A feature counts by how much more often one kind of document holds it.
    held = [np.bincount(cells[kind[rows]], minlength=CELLS) + 1 for kind in (toxic, clean)]
    telling = np.abs(np.log(held[0] / (toxic.sum() + 2)) - np.log(held[1] / (clean.sum() + 2)))
    used = (np.bincount(cells, minlength=CELLS) >= SEEN_IN) & (telling >= TELLING)
    kept = used[cells] | ((kinds[rows] < 0) & (telling[cells] >= TELLING))
    rows, cells, values = rows[kept], cells[kept], (values * telling[cells])[kept]
    starts = np.searchsorted(rows, np.arange(len(kinds) + 1))
    share = np.where(toxic, 0.5 / toxic.sum(), np.where(clean, 0.5 / clean.sum(), 0.0))
    speed, size = np.zeros(CELLS + 1), np.zeros(CELLS + 1)
    for step in range(1, ROUNDS + 1):
        scores = _dot(weights, starts, cells, values)
        wrong = (1 / (1 + np.exp(-np.clip(scores + offset, -30, 30))) - toxic) * share
        pull = wrong + np.where(swapped, SWAP_PENALTY * scores / max(swapped.sum(), 1), 0.0)
        slope = np.append(np.bincount(cells, values * pull[rows], minlength=CELLS) + RIDGE * weights / 10, wrong.sum())
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope * slope
        move = 0.3 * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6)
        weights -= move[:-1]
        offset -= move[-1]
    return np.append(weights * telling, offset)


def fit_toxicity(labelled: DataFrame, groups: Mapping[str, Sequence[str]] = IDENTITY_TERMS) -> np.ndarray:
    """Learn from rows of (``text``, ``toxic``), of which there should be at most ``SAMPLE``."""
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swap = _swapper(groups)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                part = batch.slice(a, b - a)
                starts, cells, values = features(part.column(0))
                out = [(k, cells[i:j], values[i:j]) for k, i, j in zip(part.column(1).to_pylist(), starts[:-1], starts[1:])]
                pairs = [p for text in part.column(0).to_pylist() for p in swap(text or "")]
                if pairs:
                    s, c, v = features(pa.array([x for pair in pairs for x in pair]))
                    out += [(-1, c[s[i]:s[i + 2]], np.concatenate([v[s[i]:s[i + 1]], -v[s[i + 1]:s[i + 2]]]))
                            for i in range(0, 2 * len(pairs), 2)]
                ends = np.cumsum([0, *(len(x[1]) for x in out)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in out], pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate([x[1] for x in out])),
                     pa.ListArray.from_arrays(ends, np.concatenate([x[2] for x in out]))], names=["kind", "cells", "values"])

    table = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(
        prepare, "kind INT, cells ARRAY<INT>, values ARRAY<FLOAT>").toArrow().combine_chunks()
    if not len(table):
        return np.append(np.zeros(CELLS), -4.0)
    cells, values = (pa.concat_arrays([c.flatten() for c in table[name].chunks]) for name in ("cells", "values"))
    sizes = np.concatenate([np.diff(c.offsets) for c in table["cells"].chunks])
    return _fit(np.array(table["kind"]), np.concatenate([[0], np.cumsum(sizes)]), np.array(cells), np.array(values))


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``score`` between 0 and 1 of every row's whole text, with the columns named in ``keep``."""
    shared, keep = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32)), list(keep)
    source = docs.select(*keep, docs[text].alias("__text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(len(keep))):
                part = batch.slice(a, b - a)
                sums = _text_scores(shared.value[:-1], part.column(len(keep))) + shared.value[-1]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))],
                                                 names=[*keep, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(score, fields + ", score DOUBLE")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, fixed by their id, that nothing is learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def judge_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   groups: Mapping[str, Sequence[str]] = IDENTITY_TERMS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from score 0.5 on) of every document.

    Learns from up to ``sample`` labelled documents outside the held-out
    fifth, taken in the order of a hash of their ids; null labels are
    ignored and of contradicting ones the toxic counts.  Null and empty texts
    get the score of a text without features.  Without labels of both kinds
    every document gets the same score.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    scored = score_toxicity(docs, fit_toxicity(labelled, groups))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
