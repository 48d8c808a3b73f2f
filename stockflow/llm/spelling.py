"""Words that are one letter apart, and the common spelling that each rare one stems from.

Comparing all words with each other is out of the question, so words meet by their
rarest pairs of neighbouring letters.  One changed letter spoils at most one of two pairs
that don't overlap.  Each word therefore picks two such pairs, as rare as possible,
as its pivots, and one of them must stand among the rarest pairs of a word that is one
letter apart, at the same place or moved by one.  One half of the two words must be equal
as well.  Words that meet so are then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# How a word one letter apart may differ in length, and where a pair of letters that both hold then stands.
MOVES = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


def _half(word: str, shorter: Column, left: Column) -> Column:
    """The left or right half of a word, as long as in the shorter of two words."""
    size = F.floor(shorter / 2).cast("int")
    return F.when(left, F.substring(word, F.lit(1), size)).otherwise(F.substring(word, size - shorter, shorter - size))


def text_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters, with A-Z in lower case; null texts hold none."""
    lowered = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``letters`` letters that occur ``times`` times or more."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


def disjoint_pair(size: int, cost: dict[int, int]) -> tuple[int, ...]:
    """The two cheapest places in a word of ``size`` letters whose pairs of letters don't overlap.

    ``best[k][i]`` is the cheapest choice of ``k`` pairs within the first ``i`` letters.
    """
    none = (math.inf, ())
    best = [[(0, ())] * (size + 1), [none] * (size + 1), [none] * (size + 1)]
    for i in range(2, size + 1):
        for k in (1, 2):
            before = best[k - 1][i - 2]
            best[k][i] = min(best[k][i - 1], (before[0] + cost.get(i - 2, math.inf), (*before[1], i - 2)))
    return best[2][size][1]


def _keys(words: DataFrame) -> DataFrame:
    """The rarest pairs of letters of each word (``gram``, ``place``), marked where they are its pivots.

    A word has its three rarest pairs, as two of any three don't overlap, and all
    others that are equal to one of these.  ``last`` is the rank of the most frequent one.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, 2))).alias("gram"))
    # One row for each pair of letters that occurs: at most the square of the alphabet.
    counted = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = words.sparkSession.sparkContext.broadcast({r.gram: (i, r["count"]) for i, r in enumerate(counted)})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = ranks.value
        for batch in batches:
            out = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                found = sorted((*rank[word[i:i + 2]], i) for i in range(len(word) - 1))
                last = found[2][0]
                rarest = {i: count for place, count, i in found if place <= last}
                pivots = disjoint_pair(len(word), rarest)
                out += [(word, n, len(word), word[i:i + 2], i, last, i in pivots) for i in rarest]
            columns = zip(*out) if out else [[]] * 7
            types = (pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["word", "n", "size", "gram", "place", "last", "pivot"])

    return words.select("word", "n").mapInArrow(
        choose, "word STRING, n BIGINT, size INT, gram STRING, place INT, last INT, pivot BOOLEAN")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of words, with their numbers ``n_a`` and ``n_b``, that are one letter apart.

    One letter is added, left out or replaced.  Each pair comes once in each
    order.  ``words`` has each ``word`` once, with at least four letters, and its ``n``.
    """
    # The table of words is small for the work on it, so it is dealt to all cores.
    keys = cut_lineage(_keys(words.repartition(words.sparkSession.sparkContext.defaultParallelism, "word")))
    sides = F.explode(F.array(F.lit(True), F.lit(False))).alias("left")
    # The changed letter is in one half of the words, so the other halves are equal.
    moves = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), F.lit(place).alias("place")) for size, place in MOVES]))
    pivots = keys.where("pivot").select("*", moves.alias("move")).select("*", sides).select(
        F.xxhash64("gram", F.col("place") + F.col("move.place"), F.col("size") + F.col("move.size"), F.col("move.size") > 0, "left",
                   _half("word", F.col("size") + F.least(F.lit(0), F.col("move.size")), F.col("left"))).alias("key"),
        F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"))
    others = keys.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("longer")).select("*", sides).select(
        F.xxhash64("gram", "place", "size", "longer", "left", _half("word", F.col("size") - F.col("longer").cast("int"), F.col("left"))).alias("key"),
        F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"))
    # The word whose rarest pairs end earlier finds the other one.
    met = pivots.join(others, "key").where("last_a <= last_b and a <> b and levenshtein(a, b, 1) = 1")
    pairs = met.select("a", "b", "n_a", "n_b")
    return pairs.unionByName(pairs.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("n_a").alias("n_b"), F.col("n_b").alias("n_a"))) \
        .dropDuplicates(["a", "b"])


def spelling_groups(words: DataFrame, times_more: int = 2) -> DataFrame:
    """The common ``form`` of each word and the ``root`` that its forms lead to.

    ``form`` is the word's most frequent near word (ties: the first in
    code-point order) if it occurs at least ``times_more`` times as often as the word,
    else null; ``form_n`` is how often.  ``root`` follows the forms to the last
    one and is the word itself if it has none.  ``n_near`` counts near words.
    ``words`` has each ``word`` once and its ``n``; an empty table gives none.
    """
    words = cut_lineage(words.select("word", "n"))
    near = near_words(words).groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("most"))
    found = words.join(near, "word", "left").withColumn("common", -F.col("most.less") >= times_more * F.col("n"))
    found = cut_lineage(found.select(
        "word", F.when(F.col("common"), F.col("most.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("common"), -F.col("most.less")).alias("form_n")))
    # Each round doubles the steps that a word has followed; a form is more frequent, so no way leads back.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = cut_lineage(steps.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")))
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return found.join(steps.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
