"""Bounded-memory summaries: frequent items in one pass over the data.

Each partition keeps a Misra-Gries summary of at most ``k`` counters.  Rows
arrive in Arrow batches; a batch is first summed per item (exact), merged
into the running summary, and whenever more than ``k`` counters remain the
``(k+1)``-th largest count is subtracted from all of them and non-positive
counters are dropped.  Summaries of this kind merge by adding counters
(Agarwal et al., "Mergeable Summaries", 2012), and the estimate of an item
undercounts by at most ``total / (k + 1)``.  The per-partition summaries are
merged by an ordinary grouped sum.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import cut_lineage

SUMMARY_SCHEMA = "item long, estimate double, total double"


def _summarise(k: int, item_col: str, weight_col: str):
    def run(batches):
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            pdf = pdf[pdf[weight_col] > 0]
            if pdf.empty:
                continue
            total += float(pdf[weight_col].sum())
            batch = pdf.groupby(item_col)[weight_col].sum().astype("float64")
            counters = counters.add(batch, fill_value=0.0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"item": counters.index.astype("int64"),
                            "estimate": counters.values.astype("float64"),
                            "total": 0.0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "estimate": [0.0],
                                            "total": [total]})], ignore_index=True) \
            .astype({"item": "Int64"})
    return run


def frequent_items(df: DataFrame, item_col: str, weight_col: str, share: float = 0.01,
                   k: int = 1000) -> DataFrame:
    """Items whose positive weight is at least ``share`` of the total.

    Returns ``(item, estimate)``.  Every item at or above ``share`` is
    reported; an item is reported only if its true weight is at least
    ``share - 1/(k+1)`` of the total; each estimate is within
    ``total/(k+1)`` below the true weight.  The data is read once; only the
    per-partition summaries (at most ``k`` rows each) are kept.
    """
    rows = df.select(F.col(item_col).cast("long").alias(item_col),
                     F.col(weight_col).cast("double").alias(weight_col)) \
        .filter(F.col(item_col).isNotNull())
    summaries = cut_lineage(rows.mapInPandas(_summarise(k, item_col, weight_col),
                                             SUMMARY_SCHEMA))
    total = summaries.agg(F.sum("total")).first()[0] or 0.0
    threshold = (share - 1.0 / (k + 1)) * total
    return summaries.filter(F.col("item").isNotNull()).groupBy("item") \
        .agg(F.sum("estimate").alias("estimate")) \
        .filter((F.col("estimate") >= F.lit(threshold)) & (F.col("estimate") > 0))


def approx_top_selling_items(so_lines: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Items that each account for at least ``share`` of all units ordered."""
    return frequent_items(so_lines.filter(F.col("Quantity") > 0), "StockItemID", "Quantity",
                          share, k).select(F.col("item").alias("StockItemID"),
                                           F.col("estimate").alias("est_units"))
