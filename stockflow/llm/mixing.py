"""A training order that mixes sources by weights which change over time.

Each source has a weight that moves in a straight line from its start to its
end value while training runs from 0 to 1.  The area under that line is the
source's demand for words.  A document is wanted at the time when its source's
demand, summed up from the start, reaches the words that come before the
document; documents sorted by that time follow the weights at every moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.ranking import global_positions
from stockflow.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096  # parts in which the documents of one source are put in order


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_key(source: str) -> Column:
    """The source as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def cyclic_schedule(docs: DataFrame, source: str = "source") -> DataFrame:
    """Mean weights 1, 2, 3, 1, 2, 3, ... for the sources in code point order, null last.

    Every other source fades in from half its mean weight to one and a half
    times it, and the sources between fade out.
    """
    ranked = global_positions(docs.select(F.col(source).alias("source")).distinct(),
                              [F.col("source").asc_nulls_last()], position_col="place")
    mean = ((F.col("place") - 1) % 3 + 1).cast("double")
    rising = F.when(F.col("place") % 2 == 0, 0.5).otherwise(1.5)
    return ranked.select("source", (mean * rising).alias("start_weight"), (mean * (2 - rising)).alias("end_weight"))


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` words to rows of (``source_size``, ``weight``), one per source.

    All words are shared by weight.  No target exceeds ``max_repeats`` times
    its source's size; what lies above is shared again among the others.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level, capped = 0.0, -1
    while True:
        above = F.lit(level) * F.col("weight") > limit
        row = sizes.agg(F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))),
                        F.count_if(above)).first()
        if row[3] == capped or not row[2]:
            break
        level, capped = (float(row[0]) - (row[1] or 0.0)) / row[2], row[3]
    open_target = F.lit(level) * F.col("weight")
    return sizes.withColumn("target", F.when(F.lit(not row[2]), limit).otherwise(F.least(limit, open_target)))


def _words_before(rows: DataFrame, part: Column, order: list[str], name: str) -> DataFrame:
    """Add the words of the same source in earlier rows, by ``part`` and then ``order``.

    ``part`` cuts each source into a bounded number of pieces that are summed
    first, so no source has to be sorted in one task.
    """
    rows = rows.withColumn("part", part)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "part").agg(F.sum("words").alias("sum")) \
        .select("source", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("ahead"))
    return rows.join(sums, ["source", "part"]) \
        .withColumn(name, F.col("ahead") + F.coalesce(F.sum("words").over(within), F.lit(0))).drop("part", "ahead")


ADDED = ("size", "source_size", "target", "positions")


def assign_positions(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3,
                     source: str = "source", text: str = "text", doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """When, between 0 and 1, training should see each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source) and ``positions``, one time for each use: none for a document the
    mix leaves out, up to ``max_repeats``.  Columns of ``docs`` with these
    names are replaced.  ``schedule`` has ``source``, ``start_weight`` and
    ``end_weight``; a source it lacks has weight 0.

    Whole passes over a source use every document.  The last, partial pass
    draws documents by a hash of id and text, so reruns agree, and makes up
    the rest with its smallest documents, so the sum comes close to the target.
    Null and empty texts have size 0; a null source is a source.  Rows that
    repeat an id, source and text are used at the same times.
    """
    schedule = schedule if schedule is not None else cyclic_schedule(docs, source)
    row = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(source), F.col(text))
    counted = cut_lineage(
        docs.select(row.alias("row"), _source_key(source).alias("source"), word_count(F.col(text)).alias("size"))
        .groupBy("row", "source").agg(F.max("size").alias("size"), F.sum("size").alias("words")))
    weights = schedule.select(_source_key("source").alias("source"), "start_weight", "end_weight")
    sizes = counted.groupBy("source").agg(F.sum("words").alias("source_size")).join(weights, "source", "left") \
        .fillna(0.0, ["start_weight", "end_weight"]) \
        .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
    targets = source_targets(cut_lineage(sizes), max_repeats).drop("weight") \
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    placed = _words_before(counted.join(targets, "source"), F.pmod("row", F.lit(BUCKETS)).cast("int"), ["row"], "before")
    # Drawn documents come first, from large to small, then the others, from small to large.
    draw = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20) * F.col("source_size") < F.col("rest")
    digits = F.length(F.bin("size")).cast("int")
    placed = _words_before(placed, F.when(draw, 64 - digits).otherwise(64 + digits) * 64 + F.pmod("row", F.lit(64)).cast("int"),
                           ["row"], "drawn_before")

    a, b = F.col("start_weight"), F.col("end_weight")

    def when_wanted(words: Column) -> Column:
        area = words / F.col("target") * (a + b) / 2
        # The time t at which a t + (b - a) t^2 / 2 reaches the area.
        root = a + F.sqrt(F.greatest(a * a + 2 * (b - a) * area, F.lit(0.0)))
        return F.when(root > 0, F.least(2 * area / root, F.lit(1.0))).otherwise(F.lit(0.0))

    last = F.col("drawn_before") + F.col("words") / 2 < F.col("rest")
    uses = F.filter(F.sequence(F.lit(0), F.lit(max_repeats)), lambda k: (k < F.col("passes")) | ((k == F.col("passes")) & last))
    times = F.transform(uses, lambda k: when_wanted(k * F.col("source_size") + F.col("before") * F.when(
        k < F.col("passes"), F.lit(1.0)).otherwise(F.col("rest") / F.col("source_size"))))
    placed = placed.select(F.col("row").alias("__row"), "size", "source_size", "target", times.alias("positions"))
    return docs.drop(*ADDED).withColumn("__row", row).join(placed, "__row").drop("__row")


def training_order(placed: DataFrame) -> DataFrame:
    """One row per use of a document, sorted by ``position`` over all files."""
    return placed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def mixture_report(placed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document the words that the mix takes from it, by the time of its first use.

    Documents that are left out come last, by id, so the sort can divide them too.
    """
    return placed.select(
        doc_id, "size", "source_size", "target", (F.col("size") * F.size("positions")).cast("bigint").alias("taken"),
        F.array_min("positions").alias("first_position")).orderBy(F.col("first_position").asc_nulls_last(), doc_id)
