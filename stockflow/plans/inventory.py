"""Jobs over a table folder: the stock ledger and what is built on it.

Each job takes a session and the folder holding the export's Parquet tables
and returns a lazy DataFrame.  Parameters default to the snapshot the export
was taken on (2016-05-31).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import allocation as A
from stockflow.operators import ledger as L
from stockflow.operators import orders as O
from stockflow.operators import substitutes as SU
from stockflow.sources.tables import Warehouse

# Names under which the ledger is published for SQL users.
LEDGER_VIEW = "vw_stock_transactions"
RUNNING_LEDGER_VIEW = "vw_stock_transactions_running"


def _ledger(spark: SparkSession, base: str, balance: str, **params) -> DataFrame:
    w = Warehouse(spark, base)
    return L.ledger_with_order_keys(
        w.warehouse_stockitemholdings, w.warehouse_stockitems,
        w.sales_orderlines, w.sales_orders,
        w.purchasing_purchaseorderlines, w.purchasing_purchaseorders,
        balance=balance, **params)


def open_sales_lines(spark: SparkSession, base: str, as_of=O.SNAPSHOT_DAY) -> DataFrame:
    w = Warehouse(spark, base)
    return O.open_sales_lines(w.sales_orderlines, w.sales_orders, as_of)


def open_purchase_lines(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return O.open_purchase_lines(w.purchasing_purchaseorderlines, w.purchasing_purchaseorders)


def ledger_rows(spark: SparkSession, base: str, **params) -> DataFrame:
    """The ledger with the previous-row balance."""
    return _ledger(spark, base, "previous", **params).drop("_type_rank")


def running_ledger_rows(spark: SparkSession, base: str, **params) -> DataFrame:
    """The ledger with a true running balance."""
    return _ledger(spark, base, "running", **params).drop("_type_rank")


def stock_ledger(spark: SparkSession, base: str, **params) -> DataFrame:
    """The ledger with the previous-row balance, published as a view."""
    out = ledger_rows(spark, base, **params)
    out.createOrReplaceTempView(LEDGER_VIEW)
    return out


def stock_ledger_running(spark: SparkSession, base: str, **params) -> DataFrame:
    """The ledger with a true running balance, published as a view."""
    out = running_ledger_rows(spark, base, **params)
    out.createOrReplaceTempView(RUNNING_LEDGER_VIEW)
    return out


def stock_at_risk(spark: SparkSession, base: str, **params) -> DataFrame:
    """Ledger rows of every item whose projected balance goes below zero anywhere."""
    return L.stock_at_risk(_ledger(spark, base, "previous", **params))


def stock_at_risk_running(spark: SparkSession, base: str, **params) -> DataFrame:
    """Running-balance ledger rows of every item whose running balance goes negative."""
    return L.stock_at_risk(_ledger(spark, base, "running", **params))


def find_stock_items(spark: SparkSession, base: str, fragment: str | None = "widget",
                     **params) -> DataFrame:
    w = Warehouse(spark, base)
    return L.find_stock_items(w.warehouse_stockitems,
                              _ledger(spark, base, "previous", **params), fragment)


def item_inventory(spark: SparkSession, base: str, item_id: int = 7, **params) -> DataFrame:
    return L.item_inventory(_ledger(spark, base, "previous", **params), item_id)


def first_shortfall_date(spark: SparkSession, base: str, **params) -> DataFrame:
    return L.first_shortfall_date(_ledger(spark, base, "running", **params))


def expedite_candidates(spark: SparkSession, base: str, as_of=O.SNAPSHOT_DAY,
                        **params) -> DataFrame:
    return L.expedite_candidates(_ledger(spark, base, "running", as_of=as_of, **params),
                                 as_of)


def open_order_book(spark: SparkSession, base: str) -> DataFrame:
    """Stock on hand against all open sales demand and open purchase supply.

    Demand counts every unpicked sales line with a header, whatever its due
    date; supply every open purchase line, no order excluded.
    """
    w = Warehouse(spark, base)
    return L.open_order_book(
        w.warehouse_stockitemholdings, w.warehouse_stockitems,
        O.unpicked_sales_lines(w.sales_orderlines, w.sales_orders),
        O.open_purchase_lines(w.purchasing_purchaseorderlines, w.purchasing_purchaseorders))


def reorder_suggestions(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return L.reorder_suggestions(open_order_book(spark, base),
                                 w.warehouse_stockitemholdings, w.warehouse_stockitems)


def overdue_purchase_lines(spark: SparkSession, base: str, as_of=O.SNAPSHOT_DAY) -> DataFrame:
    w = Warehouse(spark, base)
    return O.overdue_purchase_lines(w.purchasing_purchaseorderlines,
                                    w.purchasing_purchaseorders, as_of)


def backorder_lines(spark: SparkSession, base: str, as_of=O.SNAPSHOT_DAY) -> DataFrame:
    w = Warehouse(spark, base)
    return O.backorder_lines(w.sales_orderlines, w.sales_orders, as_of)


def order_fill_status(spark: SparkSession, base: str) -> DataFrame:
    return O.order_fill_status(Warehouse(spark, base).sales_orderlines)


def _orders_and_stock(spark: SparkSession, base: str) -> tuple[DataFrame, ...]:
    w = Warehouse(spark, base)
    return (w.warehouse_stockitemholdings, w.warehouse_stockitems, w.sales_orderlines, w.sales_orders,
            w.purchasing_purchaseorderlines, w.purchasing_purchaseorders)


def order_promise_dates(spark: SparkSession, base: str, as_of=O.SNAPSHOT_DAY) -> DataFrame:
    """The day on which each open sales order line can be filled."""
    return A.order_promise_dates(*_orders_and_stock(spark, base), as_of=as_of)


def supplier_delay_impact(spark: SparkSession, base: str, delay_days: int = 14) -> DataFrame:
    """Open sales order lines that wait longer if a supplier delivers late."""
    return A.supplier_delay_impact(*_orders_and_stock(spark, base), delay_days=delay_days)


def stock_age_layers(spark: SparkSession, base: str, as_of=O.SNAPSHOT_DAY) -> DataFrame:
    """The receipts that each item's stock stems from."""
    w = Warehouse(spark, base)
    return A.stock_age_layers(w.warehouse_stockitemholdings, w.warehouse_stockitemtransactions, as_of)


def reorder_level_review(spark: SparkSession, base: str) -> DataFrame:
    """Reorder levels against the demand of all past lead times."""
    w = Warehouse(spark, base)
    return A.reorder_level_review(w.warehouse_stockitemholdings, w.warehouse_stockitems, w.warehouse_stockitemtransactions)


def item_substitutes(spark: SparkSession, base: str, best: int = 5) -> DataFrame:
    """Items in stock that customers would most likely accept for those that run short."""
    w = Warehouse(spark, base)
    return SU.item_substitutes(first_shortfall_date(spark, base), w.warehouse_stockitemholdings, w.warehouse_stockitems,
                               w.sales_orderlines, w.sales_orders, best)
