"""Per-entity ordered balances that stay parallel when one entity is huge.

A running total or a previous-row sum is naturally a window partitioned by
the entity (an item, a sensor).  When one entity holds a large share of all
rows, that window runs in a single task.  Here the rows are windowed by
``(entity, chunk)`` instead, where the chunk columns are a coarsening of the
row order (for example the row's date).  A partial (map-side) aggregate
gives each chunk's total and last value; those few rows per entity form a
small carry table, windowed per entity, and joined back on the
``(entity, chunk)`` key the rows are already partitioned by.  The rows
themselves are shuffled once; only per-chunk aggregates are shuffled again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(cols: Sequence[str]):
    return [F.col(c).asc_nulls_first() for c in cols]


def sequence_balances(df: DataFrame, entity: str, chunk: Sequence[str],
                      order: Sequence[str], value: str,
                      previous_col: str | None = None,
                      running_col: str | None = None,
                      entity_totals: Mapping[str, Column] | None = None) -> DataFrame:
    """Add previous-row and running sums of ``value`` per ``entity``.

    ``order`` gives the total row order inside an entity (ascending, nulls
    first).  ``chunk`` must be columns whose ascending, nulls-first order
    never contradicts ``order``: every row of an earlier chunk comes before
    every row of a later one.

    ``previous_col`` receives ``value`` plus the previous row's value (0 on
    an entity's first row); ``running_col`` receives the sum of ``value``
    over the entity's rows up to and including this one.  Each entry of
    ``entity_totals`` names a numeric expression summed over all the
    entity's rows and added as a column.
    """
    chunk = list(chunk)
    totals = dict(entity_totals or {})
    # Chunk columns may be null, and null never equals null in a join; the
    # rows are partitioned and joined on a null flag plus the value as text,
    # which is never null and tells every distinct value apart.
    keys = []
    encoded = {}
    for i, c in enumerate(chunk):
        encoded[f"_seqn{i}"] = F.col(c).isNull()
        encoded[f"_seqv{i}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
        keys += [f"_seqn{i}", f"_seqv{i}"]
    df = df.withColumns(encoded)
    w_in = Window.partitionBy(entity, *keys).orderBy(*_ordered(order))
    cols = {
        "_seq_lag": F.lag(value).over(w_in),
        "_seq_first": F.lag(F.lit(1)).over(w_in).isNull(),
        "_seq_run": F.sum(value).over(w_in.rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow)),
    }
    rows = df.withColumns(cols)

    # One row per chunk: its total, its last value and the entity totals'
    # parts, aggregated map-side before the shuffle.
    order_key = F.struct(*[F.col(c) for c in order])
    chunks = df.groupBy(entity, *keys).agg(
        *[F.first(c).alias(c) for c in chunk],
        F.sum(value).alias("_seq_chunk_sum"),
        F.max_by(value, order_key).alias("_seq_chunk_last"),
        *[F.sum(expr).alias(f"_seq_chunk_{name}") for name, expr in totals.items()])
    w_chunks = Window.partitionBy(entity).orderBy(*_ordered(chunk))
    w_entity = w_chunks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = chunks.select(
        entity, *keys,
        F.lag("_seq_chunk_last").over(w_chunks).alias("_seq_prev_chunk_last"),
        F.coalesce(F.sum("_seq_chunk_sum").over(
            w_chunks.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_seq_offset"),
        *[F.sum(f"_seq_chunk_{name}").over(w_entity).alias(name) for name in totals])

    out = rows.join(carry, on=[entity, *keys], how="inner")
    if previous_col:
        prev = F.when(F.col("_seq_first"), F.col("_seq_prev_chunk_last")) \
                .otherwise(F.col("_seq_lag"))
        out = out.withColumn(previous_col, F.coalesce(prev, F.lit(0)) + F.col(value))
    if running_col:
        out = out.withColumn(running_col, F.col("_seq_offset") + F.col("_seq_run"))
    return out.drop(*cols, *keys, "_seq_prev_chunk_last", "_seq_offset")
