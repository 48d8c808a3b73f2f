"""Open order lines: what is still due in from suppliers and out to customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import (
    days_between,
    is_missing_text,
    parse_day_first_date,
)
from stockflow.functions.dates import as_date

SNAPSHOT_DAY = dt.date(2016, 5, 31)


def open_purchase_lines(po_lines: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Purchase order lines with no receipt yet, dated by the header.

    A line is open while ``LastReceiptDate`` is null, empty or the text
    ``NULL``.  Lines without a header drop out.  Quantity stays in outer
    packs (``OrderedOuters``); callers wanting units multiply by the item's
    ``QuantityPerOuter``.  Overdue lines stay: there is no date filter.
    """
    lines = po_lines.filter(is_missing_text("LastReceiptDate")).select(
        "PurchaseOrderID", "PurchaseOrderLineID", "StockItemID",
        F.col("OrderedOuters").cast("int").alias("Quantity"))
    headers = po_headers.select("PurchaseOrderID", "ExpectedDeliveryDate")
    return lines.join(headers, "PurchaseOrderID", "inner").select(
        "PurchaseOrderID", "PurchaseOrderLineID", "StockItemID", "Quantity",
        F.col("ExpectedDeliveryDate").cast("date").alias("ExpectedDeliveryDate"))


def open_sales_lines(so_lines: DataFrame, so_headers: DataFrame,
                     as_of=SNAPSHOT_DAY) -> DataFrame:
    """Unpicked sales lines due after ``as_of``, as negative quantities.

    The due date is the header's day-first ``ExpectedDeliveryDate``; lines of
    orders whose date is missing or unreadable drop out, as do lines without
    a header.  Lines naming an unknown item stay.
    """
    lines = so_lines.filter(is_missing_text("PickingCompletedWhen")).select(
        "OrderID", "OrderLineID", "StockItemID", "Quantity")
    headers = so_headers.select(
        "OrderID",
        parse_day_first_date("ExpectedDeliveryDate").alias("InventoryImpactDate"),
    ).filter(F.col("InventoryImpactDate") > as_date(as_of))
    return lines.join(headers, "OrderID", "inner").select(
        "OrderID", "OrderLineID", "StockItemID",
        (-F.col("Quantity")).cast("int").alias("Quantity"),
        "InventoryImpactDate")


def unpicked_sales_lines(so_lines: DataFrame, so_headers: DataFrame) -> DataFrame:
    """Every unpicked sales line with a header, whatever its due date.

    Same columns as :func:`open_sales_lines` (quantity negated); the date is
    null when the header's due date is missing or unreadable.
    """
    lines = so_lines.filter(is_missing_text("PickingCompletedWhen")).select(
        "OrderID", "OrderLineID", "StockItemID", "Quantity")
    headers = so_headers.select(
        "OrderID",
        parse_day_first_date("ExpectedDeliveryDate").alias("InventoryImpactDate"))
    return lines.join(headers, "OrderID", "inner").select(
        "OrderID", "OrderLineID", "StockItemID",
        (-F.col("Quantity")).cast("int").alias("Quantity"),
        "InventoryImpactDate")


def overdue_purchase_lines(po_lines: DataFrame, po_headers: DataFrame,
                           as_of=SNAPSHOT_DAY) -> DataFrame:
    """Open purchase lines whose expected delivery is on or before ``as_of``."""
    lines = po_lines.filter(is_missing_text("LastReceiptDate")).select(
        "PurchaseOrderLineID", "PurchaseOrderID", "StockItemID",
        F.col("OrderedOuters").cast("int").alias("Quantity"))
    headers = po_headers.select("PurchaseOrderID", "SupplierID", "ExpectedDeliveryDate") \
        .filter(F.col("ExpectedDeliveryDate") <= as_date(as_of))
    return lines.join(headers, "PurchaseOrderID", "inner").select(
        "PurchaseOrderLineID", "PurchaseOrderID", "SupplierID", "StockItemID",
        "Quantity", "ExpectedDeliveryDate",
        days_between(as_date(as_of), "ExpectedDeliveryDate").cast("int").alias("days_overdue"))


def backorder_lines(so_lines: DataFrame, so_headers: DataFrame,
                    as_of=SNAPSHOT_DAY) -> DataFrame:
    """Unpicked sales lines already due on ``as_of``, with days late."""
    lines = so_lines.filter(is_missing_text("PickingCompletedWhen")).select(
        "OrderLineID", "OrderID", "StockItemID", "Quantity")
    headers = so_headers.select(
        "OrderID", "CustomerID",
        parse_day_first_date("ExpectedDeliveryDate").alias("ExpectedDeliveryDate"),
    ).filter(F.col("ExpectedDeliveryDate") <= as_date(as_of))
    return lines.join(headers, "OrderID", "inner").select(
        "OrderLineID", "OrderID", "CustomerID", "StockItemID", "Quantity",
        "ExpectedDeliveryDate",
        days_between(as_date(as_of), "ExpectedDeliveryDate").cast("int").alias("days_late"))


def order_fill_status(so_lines: DataFrame) -> DataFrame:
    """Per sales order: lines, picked lines, completeness and units."""
    picked = ~is_missing_text("PickingCompletedWhen")
    return so_lines.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(picked, 1)).alias("picked_lines"),
        F.sum("Quantity").cast("bigint").alias("ordered_units"),
        F.sum("PickedQuantity").cast("bigint").alias("picked_units"),
    ).select("OrderID", "lines", "picked_lines",
             (F.col("picked_lines") == F.col("lines")).alias("fully_picked"),
             "ordered_units", "picked_units")


# Reference SQL (DuckDB dialect) for the operators above, at the default
# snapshot 2016-05-31; tests compare the two.
_OPEN_LINE = "(l.{c} IS NULL OR trim(l.{c}) IN ('', 'NULL'))"
_DAY_FIRST = (r"CASE WHEN regexp_full_match(trim({c}), '\d{{2}}/\d{{2}}/\d{{4}}') "
              r"THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END")

OPEN_SALES_LINES_SQL = f"""
SELECT l.OrderID, l.OrderLineID, l.StockItemID, CAST(-l.Quantity AS INTEGER) AS Quantity,
       h.due AS InventoryImpactDate
FROM sales_orderlines l
JOIN (SELECT OrderID, {_DAY_FIRST.format(c='ExpectedDeliveryDate')} AS due FROM sales_orders) h
  ON l.OrderID = h.OrderID
WHERE {_OPEN_LINE.format(c='PickingCompletedWhen')} AND h.due >= DATE '2016-06-01'"""

OPEN_PURCHASE_LINES_SQL = f"""
SELECT l.PurchaseOrderID, l.PurchaseOrderLineID, l.StockItemID,
       CAST(l.OrderedOuters AS INTEGER) AS Quantity, h.ExpectedDeliveryDate
FROM purchasing_purchaseorderlines l
JOIN purchasing_purchaseorders h ON l.PurchaseOrderID = h.PurchaseOrderID
WHERE {_OPEN_LINE.format(c='LastReceiptDate')}"""

OVERDUE_PURCHASE_LINES_SQL = f"""
SELECT l.PurchaseOrderLineID, l.PurchaseOrderID, h.SupplierID, l.StockItemID,
       CAST(l.OrderedOuters AS INTEGER) AS Quantity, h.ExpectedDeliveryDate,
       CAST(DATE '2016-05-31' - h.ExpectedDeliveryDate AS INTEGER) AS days_overdue
FROM purchasing_purchaseorderlines l
JOIN purchasing_purchaseorders h ON l.PurchaseOrderID = h.PurchaseOrderID
WHERE {_OPEN_LINE.format(c='LastReceiptDate')} AND h.ExpectedDeliveryDate <= DATE '2016-05-31'"""

BACKORDER_LINES_SQL = f"""
SELECT l.OrderLineID, l.OrderID, h.CustomerID, l.StockItemID, l.Quantity,
       h.due AS ExpectedDeliveryDate, CAST(DATE '2016-05-31' - h.due AS INTEGER) AS days_late
FROM sales_orderlines l
JOIN (SELECT OrderID, CustomerID, {_DAY_FIRST.format(c='ExpectedDeliveryDate')} AS due
      FROM sales_orders) h ON l.OrderID = h.OrderID
WHERE {_OPEN_LINE.format(c='PickingCompletedWhen')} AND h.due <= DATE '2016-05-31'"""

ORDER_FILL_STATUS_SQL = """
SELECT OrderID, count(*) AS lines,
       count(*) FILTER (WHERE NOT (PickingCompletedWhen IS NULL OR trim(PickingCompletedWhen) IN ('', 'NULL'))) AS picked_lines,
       count(*) FILTER (WHERE NOT (PickingCompletedWhen IS NULL OR trim(PickingCompletedWhen) IN ('', 'NULL'))) = count(*) AS fully_picked,
       CAST(sum(Quantity) AS BIGINT) AS ordered_units, CAST(sum(PickedQuantity) AS BIGINT) AS picked_units
FROM sales_orderlines GROUP BY OrderID"""
