"""The item master: duplicate names and keyed patches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import normalised_name


def duplicate_item_names(items: DataFrame) -> DataFrame:
    """Items whose normalised names are shared with at least one other item.

    Group sizes come from a grouped aggregate joined back on the name, so a
    name shared by very many items is split across tasks by adaptive skew
    handling rather than landing in one window partition.
    """
    named = items.select("StockItemID", normalised_name("StockItemName").alias("normalized_name"))
    groups = named.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min("StockItemID").alias("first_item_id")).filter(F.col("group_size") > 1)
    return named.join(groups, "normalized_name", "inner").select(
        "StockItemID", "normalized_name", "group_size", "first_item_id")


class DuplicatePatchKeyError(ValueError):
    """A patch names the same key more than once."""


def check_unique_keys(patch: DataFrame, key: str) -> None:
    """Raise :class:`DuplicatePatchKeyError` when ``patch`` repeats a key."""
    repeated = patch.groupBy(key).count().filter(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise DuplicatePatchKeyError(
            f"patch repeats {key} {[r[key] for r in repeated]}; nothing was changed")


def apply_patch(table: DataFrame, patch: DataFrame, key: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``table`` with the patched columns taken from ``patch``.

    A matched row takes the patch's values, nulls included (a match marker
    decides, not ``coalesce``); unmatched rows and patch rows without a
    matching key change nothing.  The patch must not repeat a key.
    """
    columns = list(columns or [c for c in patch.columns if c != key])
    check_unique_keys(patch, key)
    p = patch.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]) \
        .withColumn("_matched", F.lit(True))
    joined = table.join(p, key, "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}").cast(table.schema[c].dataType))
         .otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in table.columns])
