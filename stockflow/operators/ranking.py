"""Positions and running totals in one global order, without a single task.

A window with no partition key sends every row to one task.  Here the rows
are range-partitioned by the sort (``orderBy``), each partition numbers its
own rows, and a tiny table of per-partition counts and sums (one row per
partition, so its size is bounded by the partition count) supplies the
offsets.  The sorted rows are checkpointed once so both passes see the same
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import cut_lineage


def global_positions(df: DataFrame, order: Sequence[Column], value: str | None = None,
                     position_col: str = "position", running_col: str = "running",
                     total_col: str | None = None,
                     total_sum_col: str | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` and, optionally, a running sum.

    ``order`` must be a total order (end it with a unique key) so positions
    are deterministic.  ``total_col`` receives the number of rows overall
    and ``total_sum_col`` the sum of ``value`` overall.
    """
    order = list(order)
    sorted_rows = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    w_local = Window.partitionBy("_pid").orderBy(*order)
    local = sorted_rows.withColumn("_lpos", F.row_number().over(w_local))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value:
        local = local.withColumn("_lrun", F.sum(value).over(
            w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        aggs.append(F.sum(value).alias("_s"))
    totals = sorted_rows.groupBy("_pid").agg(*aggs)
    # One row per partition: a window without a key is harmless here.
    w_parts = Window.partitionBy(F.lit(0)).orderBy("_pid")
    before = w_parts.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before")] if value else []),
        F.sum("_n").over(w_parts.rowsBetween(Window.unboundedPreceding,
                                             Window.unboundedFollowing)).alias("_n_all"),
        *([F.sum("_s").over(w_parts.rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing)).alias("_s_all")]
          if value else []))
    out = local.join(F.broadcast(offsets), "_pid", "inner") \
        .withColumn(position_col, (F.col("_n_before") + F.col("_lpos")).cast("bigint"))
    if value:
        out = out.withColumn(running_col, F.col("_s_before") + F.col("_lrun"))
    if total_col:
        out = out.withColumn(total_col, F.col("_n_all").cast("bigint"))
    if total_sum_col and value:
        out = out.withColumn(total_sum_col, F.col("_s_all"))
    return out.drop("_pid", "_lpos", "_lrun", "_n_before", "_s_before", "_n_all", "_s_all")
