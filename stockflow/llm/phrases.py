"""Phrases whose words occur together far more often than apart.

All phrases start at some word, so the words from there on, cut off at the length of the
longest phrase, form a suffix tree that holds every phrase's count.  The tree is too
large for one task, and no task needs the whole of it: first words are put into groups
that fit a memory budget, a beginning that does not fit is split by the word after it,
and each group's part of the tree is built by itself.  Sorted suffixes are the leaves;
a phrase occurs as often as the leaves below it together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.words import mix, slices, text_bytes, word_hashes, word_spans
from stockflow.session import cut_lineage

LONGEST = 3          # words of the longest phrase
BUDGET = 2_000_000   # suffixes whose part of the tree is built at once
_APART = np.zeros(256, bool)
_APART[np.frombuffer(b" \t.,;:!?\n\v\f\r", np.uint8)] = True
_ENDS = _APART.copy()  # no phrase reaches over these
_ENDS[np.frombuffer(b" \t", np.uint8)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
COUNT = "DECIMAL(15, 0)"  # of occurrences; the square of one, times a million, still has fewer than 38 digits


def _hashed(texts: pa.Array, languages: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes, start and end of every word, its row, its number in its language, and whether a phrase can go on after it."""
    data, bounds = text_bytes(texts)
    begin, end, counts = word_spans(data, bounds, _APART)
    row = np.repeat(np.arange(len(counts)), counts)
    language = mix(np.array(languages, np.int64).view(np.uint64))
    number = mix(word_hashes(data, begin, end) ^ language[row])
    ends = np.concatenate([[0], np.cumsum(_ENDS[data])])
    on = np.zeros(len(begin), bool)
    on[:-1] = (row[1:] == row[:-1]) & (ends[begin[1:]] == ends[end[:-1]])
    return data, begin, end, row, number, on


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``number``, ``word`` and count ``n`` of every word of (``lang``, ``key``, ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                data, begin, end, row, number, _ = _hashed(part["text"], part["key"])
                found, first, n = np.unique(number, return_index=True, return_counts=True)
                lowered = _LOWER[data].tobytes()
                words = [lowered[x:y].decode() for x, y in zip(begin[first].tolist(), end[first].tolist())]
                yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(row[first])), pa.array(found.view(np.int64)), pa.array(words, pa.string()), pa.array(n)],
                                                 names=["lang", "number", "word", "n"])

    counted = docs.mapInArrow(count, "lang STRING, number BIGINT, word STRING, n BIGINT")
    return counted.groupBy("number").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def _beginnings(suffixes: np.ndarray, size: int) -> np.ndarray:
    """One number for the first ``size`` words of each suffix; for a single word its own."""
    number = suffixes[:, 0].copy().view(np.uint64)
    for column in suffixes[:, 1:size].T:
        number = mix(number + mix(column.copy().view(np.uint64)))
    return number.view(np.int64)


class Split(NamedTuple):
    """Beginnings that are too frequent for one group, in order, with the first and the number of their groups."""
    beginnings: np.ndarray
    first: np.ndarray
    groups: np.ndarray

    def holds(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each number is among the beginnings, and at which place."""
        if not len(self.beginnings):
            return np.zeros(len(numbers), bool), np.zeros(len(numbers), np.int64)
        at = np.minimum(np.searchsorted(self.beginnings, numbers), len(self.beginnings) - 1)
        return self.beginnings[at] == numbers, at


class Groups(NamedTuple):
    """To which group each suffix belongs.

    First words share slots by their number and neighbouring slots share a group, up to
    the budget.  A beginning above half the budget has groups of its own, chosen by the
    word after it.  All tables together have a few entries for each group.
    """
    of_slot: np.ndarray
    splits: tuple[Split, ...]  # by the number of words, from one on

    def of(self, suffixes: np.ndarray) -> np.ndarray:
        """The group of each suffix, given as a row of word numbers."""
        group = self.of_slot[suffixes[:, 0] % len(self.of_slot)]
        for size, split in enumerate(self.splits, 1):
            own, at = split.holds(_beginnings(suffixes, size))
            at, further = at[own], mix(suffixes[own, size].view(np.uint64))
            group[own] = split.first[at] + (further % split.groups[at].astype(np.uint64)).astype(np.int64)
        return group


def _cut_suffixes(texts: pa.Array, languages: pa.Array, longest: int) -> np.ndarray:
    """The words from each word on, as numbers; 0 where a phrase cannot go on."""
    *_, number, on = _hashed(texts, languages)
    suffixes, reach = np.zeros((len(number), longest), np.int64), np.ones(len(number), bool)
    suffixes[:, 0] = number.view(np.int64)
    for i in range(1, longest):
        reach = reach[:-1] & on[i - 1:-1]
        suffixes[:len(reach), i] = np.where(reach, suffixes[i:, 0], 0)
    return suffixes


def _frequent_beginnings(docs: DataFrame, split: Split, size: int, share: float) -> DataFrame:
    """``number`` and ``n`` of beginnings of ``size`` words whose shorter ones were split.

    Beginnings with less than ``share`` of a slice's words are left out there.
    """
    known = docs.sparkSession.sparkContext.broadcast(split)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                suffixes = _cut_suffixes(part["text"], part["key"], size)
                own = known.value.holds(_beginnings(suffixes, size - 1))[0] & (suffixes[:, size - 1] != 0)
                found, n = np.unique(_beginnings(suffixes[own], size), return_counts=True)
                often = n >= share * len(suffixes)
                yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(n[often])], names=["number", "n"])

    return docs.mapInArrow(count, "number BIGINT, n BIGINT").groupBy("number").agg(F.sum("n").alias("n"))


def plan_groups(docs: DataFrame, words: DataFrame, longest: int, budget: int) -> Groups:
    """Groups of about ``budget`` suffixes, from the counts of words and of frequent longer beginnings."""
    total, most = words.agg(F.sum("n")).first()[0] or 0, budget // 2
    sizes = np.zeros(1 << (8 * total // budget + 1).bit_length(), np.int64)
    slot = F.pmod("number", F.lit(len(sizes))).alias("slot")
    for r in words.where(F.col("n") <= most).groupBy(slot).agg(F.sum("n").alias("n")).collect():
        sizes[r.slot] = r.n
    of_slot, splits, counts = np.cumsum(sizes) // budget, [], words
    after = int(of_slot[-1]) + 1
    for size in range(1, longest):
        # What slices leave out of a beginning adds up to a quarter of the budget at most.
        rows = counts.where(F.col("n") > (most if size == 1 else most // 2)).select("number", "n").orderBy("number").collect()
        groups = np.array([r.n // (most // 2 + 1) + 2 for r in rows], np.int64)
        splits.append(Split(np.array([r.number for r in rows], np.int64), after + np.cumsum(groups) - groups, groups))
        after += int(groups.sum())
        if not rows:
            break
        if size + 1 < longest:
            counts = _frequent_beginnings(docs, splits[-1], size + 1, budget / 4 / total)
    return Groups(of_slot, tuple(splits))


def _leaves(suffixes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes in order, and how often each occurs."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes, n = suffixes[order], n[order]
    new = np.concatenate([[True], (suffixes[1:] != suffixes[:-1]).any(axis=1)]) if len(n) else np.zeros(0, bool)
    return suffixes[new], np.add.reduceat(n, np.flatnonzero(new)) if len(n) else n


def _suffixes(docs: DataFrame, groups, longest: int) -> DataFrame:
    """Rows of many suffixes each: their ``group``, a list of numbers for each of their words (0: none), and their counts."""
    columns = [f"w{i}" for i in range(longest)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                suffixes = _cut_suffixes(part["text"], part["key"], longest)
                suffixes, n = _leaves(suffixes, np.ones(len(suffixes), np.int64))
                group = groups.value.of(suffixes)
                order = np.argsort(group, kind="stable")
                group, suffixes, n = group[order], suffixes[order], n[order]
                starts = np.flatnonzero(np.diff(group, prepend=-1))
                ends = pa.array(np.append(starts, len(group)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[starts]), *(pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(c))) for c in (*suffixes.T, n))],
                    names=["group", *columns, "n"])

    return docs.mapInArrow(cut, "group BIGINT, " + "".join(f"{c} ARRAY<BIGINT>, " for c in columns) + "n ARRAY<BIGINT>")


def _phrase_counts(docs: DataFrame, words: DataFrame, longest: int, times: int, budget: int) -> DataFrame:
    """Word numbers ``w0``, ``w1``, ... (0: none) and count ``n`` of all phrases of 2 to ``longest`` words that occur ``times`` times."""
    groups = plan_groups(docs, words, longest, budget)
    columns, shared = [f"w{i}" for i in range(longest)], docs.sparkSession.sparkContext.broadcast(groups)

    def build(table: pa.Table) -> pa.Table:
        suffixes = np.stack([np.concatenate([np.array(x.flatten()) for x in table[c].chunks]) for c in columns], axis=1)
        suffixes, n = _leaves(suffixes, np.concatenate([np.array(x.flatten()) for x in table["n"].chunks]))
        splits, found = shared.value.splits, []
        for size in range(2, longest + 1):
            inside = suffixes[:, size - 1] != 0
            phrases, own = suffixes[inside], n[inside]
            phrases[:, size:] = 0
            new = np.flatnonzero(np.concatenate([[True], (phrases[1:] != phrases[:-1]).any(axis=1)])) if len(own) else np.zeros(0, np.int64)
            total = np.add.reduceat(own, new) if len(own) else own
            phrases, kept = phrases[new], total >= times
            if size <= len(splits):  # other groups hold the rest of a phrase that was split
                kept |= splits[size - 1].holds(_beginnings(phrases, size))[0]
            found.append(np.column_stack([phrases[kept], total[kept]]))
        found = np.concatenate(found)
        return pa.table({c: np.ascontiguousarray(found[:, i]) for i, c in enumerate([*columns, "n"])})

    parts = _suffixes(docs, shared, longest).groupBy("group").applyInArrow(build, "".join(f"{c} BIGINT, " for c in columns) + "n BIGINT")
    return parts.groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times the share of ``a`` in both parts, rounded down; exact."""
    a, left, right = (x.cast(COUNT) for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("DECIMAL(7, 0)"), left * right)


def collocations(docs: DataFrame, top: int = 2000, longest: int = LONGEST, times: int = 10, covered: int = 50, budget: int = BUDGET,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Texts are lower-cased in A-Z and end a phrase at ``.,;:!?`` and line ends; words
    stand between blanks and tabs.  A phrase of 2 to ``longest`` words that occurs
    ``a`` >= ``times`` times may be cut after any word into parts that occur ``l`` and
    ``r`` times.  The cut with the least ``a * a / (l * r)`` counts (ties: the
    first one), times a million and rounded down as ``score``.  A phrase goes if a longer one holds it and
    occurs at least ``covered`` / 100 times as often.  ``n`` counts the language's words.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.  A null language
    is called ``und``; null texts hold no words; repeated rows count each time.
    """
    language = F.coalesce(F.col(lang), F.lit("und"))
    source = docs.select(language.alias("lang"), F.xxhash64(language).alias("key"), F.col(text).alias("text"))
    words = cut_lineage(_word_counts(source))
    phrases = cut_lineage(_phrase_counts(source, words, longest, times, budget))
    columns = [f"w{i}" for i in range(longest)]
    # Counts of all parts, single words included, by their words.
    single = words.where(F.col("n") >= times).select(F.col("number").alias("w0"), *[F.lit(0).cast("bigint").alias(c) for c in columns[1:]], "n")
    counts = single.unionByName(phrases).select(F.array(*columns).alias("part"), "n")
    rows = phrases.select(F.array(*columns).alias("whole"), F.col("n").alias("a"), F.array_size(F.array_remove(F.array(*columns), 0)).alias("size"))

    def padded(start: Column, size: Column) -> Column:
        return F.concat(F.slice("whole", start, size), F.array_repeat(F.lit(0).cast("bigint"), longest - size))

    cuts = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", padded(F.lit(1), F.col("k"))).withColumn("rest", padded(F.col("k") + 1, F.col("size") - F.col("k")))
    cuts = cuts.join(counts.select(F.col("part").alias("first"), F.col("n").alias("l")), "first") \
        .join(counts.select(F.col("part").alias("rest"), F.col("n").alias("r")), "rest")
    best = cuts.groupBy("whole", "a", "size").agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    # What each phrase holds: all shorter phrases inside it.
    inner = rows.where("size > 2").select(F.col("a").alias("outer"), "whole", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")) \
        .select("outer", "whole", "size", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at")) \
        .select(padded(F.col("at"), F.col("length")).alias("whole"), "outer").groupBy("whole").agg(F.max("outer").alias("outer"))
    kept = best.join(inner, "whole", "left").where(F.coalesce(F.col("outer") * 100 < F.col("a") * covered, F.lit(True)))
    # Numbers become words again, one place after the other.
    spelled = kept.withColumn("phrase", F.lit(""))
    for i, column in enumerate(columns):
        names = words.select(F.col("number").alias(column), F.col("word").alias("next"), F.col("lang").alias(f"lang{i}"))
        spelled = spelled.withColumn(column, F.col("whole")[i]).join(names, column, "inner" if i < 2 else "left") \
            .withColumn("phrase", F.concat_ws(" ", F.nullif("phrase", F.lit("")), "next")).drop(column, "next")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.select(F.col("lang0").alias("lang"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score")) \
        .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
