"""Judge web addresses by rules, and by their spelling where no rule fits.

Addresses that a rule accepts or rejects teach two character models, one for
each kind.  A model gives the chance of each next character after the one to
``ORDER`` characters before it; a context seen rarely leans on the next shorter
one.  An address is judged by the mean difference of the two models' log
chances per character, against a threshold set on addresses that the models did
not learn from.  The models are a table with a row for each context and next
character, so they grow with what there is to learn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.words import text_bytes
from stockflow.session import cut_lineage

ORDER = 5            # longest context, in bytes
PRIOR = 2.0          # weight of the shorter context, in characters seen
GROUP = 4096         # addresses scored together; each group fetches its part of the models once
HOLD_OUT = 5         # one address in so many sets the threshold
STEPS = 400          # possible thresholds, from -LIMIT to LIMIT
LIMIT = 4.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits; it also fits subdomains and longer paths."""
    fitting = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):  # the last one that fits wins
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the addresses with the ``ORDER`` bytes before it, as one number, and how many each address has.

    Each address stands after ``ORDER`` zero bytes and ends with one.
    """
    data, bounds = text_bytes(urls)
    sizes = np.diff(bounds) + 1
    rows = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(rows)) + ORDER * (rows + 1)
    own = np.zeros(len(rows) + ORDER * len(sizes), np.int64)
    last = np.zeros(len(rows), bool)
    last[np.cumsum(sizes) - 1] = True
    own[at[~last]] = data
    return sum(own[at - i] << (8 * i) for i in range(ORDER + 1)), sizes


def count_grams(addresses: DataFrame) -> DataFrame:
    """How often the addresses (``url``, ``accepted``, ``uses``) hold each ``gram``, by kind.

    Addresses without uses or kind add their grams with a count of 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                grams, sizes = _grams(batch["url"])
                keys, place = np.unique(grams, return_inverse=True)
                kinds = [np.array(batch["accepted"].fill_null(not kind)) == kind for kind in (True, False)]
                sums = [np.bincount(place, np.repeat(np.where(kind, np.array(batch["uses"]), 0), sizes)) for kind in kinds]
                yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, sums)], names=["gram", "good", "bad"])

    return addresses.select("url", "accepted", "uses").mapInArrow(count, "gram BIGINT, good DOUBLE, bad DOUBLE") \
        .groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def gram_scores(counts: DataFrame) -> DataFrame:
    """``gram`` and ``value``: the log chance of its last byte under the accepting model less that under the rejecting one."""
    shorter = None
    for length in range(ORDER + 1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1))
        table = counts if length == ORDER else \
            counts.groupBy(ending.alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        if shorter is None:
            table = table.withColumns({"good_chance": F.lit(1 / 256), "bad_chance": F.lit(1 / 256)})
        else:
            table = table.withColumn("ending", F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1))).join(shorter, "ending")
        context = Window.partitionBy(F.shiftright("gram", 8))  # 256 rows at most
        shorter = table.select(F.col("gram").alias("ending"), *[
            ((F.col(kind) + PRIOR * F.col(f"{kind}_chance")) / (F.sum(kind).over(context) + PRIOR)).alias(f"{kind}_chance")
            for kind in ("good", "bad")])
    return shorter.select(F.col("ending").alias("gram"), (F.log("good_chance") - F.log("bad_chance")).alias("value"))


def score_addresses(addresses: DataFrame, values: DataFrame) -> DataFrame:
    """``url`` and ``score``, the mean value of its grams, for every row of ``addresses``."""
    groups = max(addresses.count() // GROUP, 1)
    grouped = addresses.select("url", F.pmod(F.xxhash64("url"), F.lit(groups)).alias("group"))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array(batch["group"])
            for group in np.unique(groups):
                grams = np.unique(_grams(batch["url"].filter(pa.array(groups == group)))[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), group)), pa.array(grams)], names=["group", "gram"])

    def score(urls: pa.Table, model: pa.Table) -> pa.Table:
        order = np.argsort(np.array(model["gram"]))
        known, value = np.array(model["gram"])[order], np.array(model["value"])[order]
        column = urls["url"].combine_chunks()
        grams, sizes = _grams(column)
        sums = np.add.reduceat(value[np.searchsorted(known, grams)], np.cumsum(sizes) - sizes)
        return pa.table({"url": column, "score": sums / sizes})

    wanted = grouped.repartition("group").sortWithinPartitions("group").mapInArrow(needed, "group BIGINT, gram BIGINT")
    model = wanted.join(values, "gram").select("group", "gram", "value")
    return grouped.groupBy("group").cogroup(model.groupBy("group")).applyInArrow(score, "url STRING, score DOUBLE")


def _threshold(scored: DataFrame) -> float:
    """The score that best tells the accepted rows from the others, each kind counting the same."""
    step = F.greatest(F.least(F.floor((F.col("score") + LIMIT) * (STEPS / (2 * LIMIT))), F.lit(STEPS - 1)), F.lit(0))
    held = np.zeros((2, STEPS))
    for accepted, at, n in scored.groupBy("accepted", step.alias("step")).count().collect():  # 2 * STEPS rows at most
        held[int(accepted), at] = n
    if not held.sum(axis=1).all():
        return 0.0
    shares = held / held.sum(axis=1, keepdims=True)
    # Rejected below the threshold plus accepted from it on, for the lower edge of each step.
    right = np.concatenate([[0], np.cumsum(shares[0])]) + 1 - np.concatenate([[0], np.cumsum(shares[1])])
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(best[len(best) // 2] * (2 * LIMIT / STEPS) - LIMIT)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    ``rules`` pairs a host and start of a path, such as ``net/es/``, with
    ``allow`` or ``block``.  Where none fits, the score decides; with rules
    of one kind only, or no rows to learn from, everything else is allowed
    from score 0 on.  A null, empty or malformed address has empty host and
    path and is scored as an empty text.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule]) if rules else F.create_map().cast("map<string,string>")
    rows = rows.withColumn("by_rule", F.try_element_at(verdicts, F.col("rule"))).withColumn("url", F.concat("host", "path"))
    accepted, held_out = F.col("by_rule") == "allow", F.pmod(F.xxhash64("url"), F.lit(HOLD_OUT)) == 0
    addresses = cut_lineage(rows.groupBy("url").agg(F.first(accepted).alias("accepted"), F.count(F.lit(1)).alias("uses")))
    counts = cut_lineage(count_grams(addresses.withColumn("uses", F.when(held_out, 0).otherwise(F.col("uses")))))
    scores = cut_lineage(score_addresses(addresses, gram_scores(counts)))
    scored = rows.join(scores, "url")
    threshold = _threshold(scored.where(F.col("by_rule").isNotNull() & held_out).withColumn("accepted", accepted))
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")
