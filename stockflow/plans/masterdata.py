"""Jobs over a table folder: typing, validation, chains and the item master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import chains as CH
from stockflow.operators import conform as CF
from stockflow.operators import items as IT
from stockflow.operators import references as R
from stockflow.sources.sinks import qualified_name, replace_table, write_table
from stockflow.sources.tables import WAREHOUSE_TABLES, Warehouse


def _write_pair(typed: DataFrame, quarantine: DataFrame, table: str) -> DataFrame:
    write_table(quarantine, f"{table}_quarantine")
    return write_table(typed, f"{table}_typed")


def conform_sales_orders(spark: SparkSession, base: str) -> DataFrame:
    """Write ``sales_orders_typed`` and ``sales_orders_quarantine``; return the first."""
    return _write_pair(*CF.conform_sales_orders(Warehouse(spark, base).sales_orders),
                       "sales_orders")


def conform_sales_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return _write_pair(*CF.conform_sales_order_lines(Warehouse(spark, base).sales_orderlines),
                       "sales_orderlines")


def conform_purchase_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return _write_pair(*CF.conform_purchase_order_lines(
        Warehouse(spark, base).purchasing_purchaseorderlines), "purchasing_purchaseorderlines")


def conform_suppliers(spark: SparkSession, base: str) -> DataFrame:
    return _write_pair(*CF.conform_suppliers(Warehouse(spark, base).purchasing_suppliers),
                       "purchasing_suppliers")


def quarantine_bad_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write clean lines and broken lines with reasons; return the broken ones."""
    w = Warehouse(spark, base)
    clean, broken = CF.validate_order_lines(w.sales_orderlines, w.sales_orders,
                                            w.warehouse_stockitems)
    write_table(clean, "sales_orderlines_clean")
    return write_table(broken, "sales_orderlines_rejected")


def bill_to_root_resolution(spark: SparkSession, base: str) -> DataFrame:
    return CH.bill_to_root_resolution(Warehouse(spark, base).sales_customers)


def backorder_chain_roots(spark: SparkSession, base: str) -> DataFrame:
    return CH.backorder_chain_roots(Warehouse(spark, base).sales_orders)


def duplicate_item_names(spark: SparkSession, base: str) -> DataFrame:
    return IT.duplicate_item_names(Warehouse(spark, base).warehouse_stockitems)


def update_stock_items(spark: SparkSession, table: str, patch: DataFrame,
                       columns: tuple[str, ...] = ("StockItemName", "ColorID")) -> DataFrame:
    """Apply a keyed patch of names and colours to the stored item table.

    A patch that repeats a ``StockItemID`` is rejected before anything is
    written.  The stored table is replaced through a staging table.
    """
    current = spark.table(qualified_name(spark, table))
    updated = IT.apply_patch(current, patch, "StockItemID", list(columns))
    return replace_table(spark, table, updated)


def broken_references(spark: SparkSession, base: str) -> DataFrame:
    """Every key in the export's tables that points at a missing row."""
    w = Warehouse(spark, base)
    return R.broken_references({name: w.table(name) for name in WAREHOUSE_TABLES})
