"""Typing the export's tables and quarantining what does not parse.

Each ``conform_*`` function returns ``(typed, quarantine)``.  ``typed`` keeps
every input row (repeats included) with the text columns turned into dates,
timestamps or decimals; ``quarantine`` lists the key, column name and raw
text of every value that was present but unreadable.  Missing values (null,
empty or the text ``NULL``) become null and are not quarantined.  Nothing
here raises on bad text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import (
    decimal_comma,
    is_missing_text,
    parse_day_first_date,
    parse_fraction_timestamp,
    parse_iso_date,
)


def _conform(df: DataFrame, key: str,
             parsers: dict[str, Callable[[Column], Column]]) -> tuple[DataFrame, DataFrame]:
    typed = df.select(*[parsers[c](F.col(c)).alias(c) if c in parsers else F.col(c)
                        for c in df.columns])
    bad = F.array(*[
        F.when(~is_missing_text(c) & parsers[c](F.col(c)).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in parsers])
    quarantine = df.select(F.col(key), F.explode(F.array_compact(bad)).alias("_b")) \
        .select(key, "_b.column_name", "_b.raw_value")
    return typed, quarantine


def conform_sales_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Day-first ``OrderDate`` and ``ExpectedDeliveryDate`` as dates."""
    return _conform(orders, "OrderID", {
        "OrderDate": parse_day_first_date,
        "ExpectedDeliveryDate": parse_day_first_date,
    })


def conform_sales_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``PickingCompletedWhen`` as a timestamp, plus ``IsPicked``."""
    typed, quarantine = _conform(lines, "OrderLineID", {
        "PickingCompletedWhen": parse_fraction_timestamp})
    return typed.withColumn("IsPicked", F.col("PickingCompletedWhen").isNotNull()), quarantine


def conform_purchase_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``LastReceiptDate`` as a date, plus ``IsReceived``; outers stay outers."""
    typed, quarantine = _conform(lines, "PurchaseOrderLineID", {
        "LastReceiptDate": parse_iso_date})
    return typed.withColumn("IsReceived", F.col("LastReceiptDate").isNotNull()), quarantine


def conform_suppliers(suppliers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivery coordinates written with a decimal comma as ``decimal(10,7)``.

    Values outside -90..90 (latitude) or -180..180 (longitude) become null.
    """
    return _conform(suppliers, "SupplierID", {
        "DeliveryLocationLat": lambda c: decimal_comma(c, 10, 7, -90, 90),
        "DeliveryLocationLong": lambda c: decimal_comma(c, 10, 7, -180, 180),
    })


QUARANTINE_REASONS = ("missing_order", "unknown_item", "negative_quantity",
                      "missing_price", "bad_due_date")


def validate_order_lines(lines: DataFrame, orders: DataFrame,
                         items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales lines into clean lines and ``(OrderLineID, OrderID, reason)``.

    A line breaking several rules gets one quarantine row per rule.  Header
    and item lookups are reduced to one row per key before the left joins, so
    the split never multiplies lines.
    """
    headers = orders.groupBy("OrderID").agg(
        F.max(parse_day_first_date("ExpectedDeliveryDate").isNull().cast("int")).alias("_bad_due"))
    known = items.select("StockItemID").distinct().withColumn("_item", F.lit(True))
    checked = lines.join(headers.withColumn("_order", F.lit(True)), "OrderID", "left") \
        .join(known, "StockItemID", "left")
    rules = {
        "missing_order": F.col("_order").isNull(),
        "unknown_item": F.col("_item").isNull(),
        "negative_quantity": F.col("Quantity") < 0,
        "missing_price": F.col("UnitPrice").isNull(),
        "bad_due_date": F.col("_order").isNotNull() & (F.col("_bad_due") == 1),
    }
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]))
    flagged = checked.withColumn("_reasons", reasons)
    clean = flagged.filter(F.size("_reasons") == 0).select(*lines.columns)
    broken = flagged.select("OrderLineID", "OrderID", F.explode("_reasons").alias("reason"))
    return clean, broken


# Reference SQL (DuckDB dialect); tests compare the operators above with it.
_DF = (r"CASE WHEN regexp_full_match(trim({c}), '\d{{2}}/\d{{2}}/\d{{4}}') "
       r"THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END")

CONFORM_SALES_ORDERS_SQL = f"""
SELECT OrderID, CustomerID, SalespersonPersonID, BackorderOrderID,
       {_DF.format(c='OrderDate')} AS OrderDate,
       {_DF.format(c='ExpectedDeliveryDate')} AS ExpectedDeliveryDate,
       CustomerPurchaseOrderNumber, IsUndersupplyBackordered, Comments, LastEditedWhen
FROM sales_orders"""

CONFORM_SALES_ORDER_LINES_SQL = r"""
SELECT OrderLineID, OrderID, StockItemID, Description, PackageTypeID, Quantity, UnitPrice, TaxRate,
       PickedQuantity,
       CASE WHEN regexp_full_match(trim(PickingCompletedWhen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,7})?')
            THEN try_cast(substr(trim(PickingCompletedWhen), 1, 26) AS TIMESTAMP) END AS PickingCompletedWhen,
       LastEditedWhen,
       CASE WHEN regexp_full_match(trim(PickingCompletedWhen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,7})?')
            THEN try_cast(substr(trim(PickingCompletedWhen), 1, 26) AS TIMESTAMP) END IS NOT NULL AS IsPicked
FROM sales_orderlines"""

CONFORM_PURCHASE_ORDER_LINES_SQL = r"""
SELECT PurchaseOrderLineID, PurchaseOrderID, StockItemID, OrderedOuters, Description, ReceivedOuters,
       PackageTypeID, ExpectedUnitPricePerOuter,
       CASE WHEN regexp_full_match(trim(LastReceiptDate), '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(trim(LastReceiptDate), '%Y-%m-%d') AS DATE) END AS LastReceiptDate,
       IsOrderLineFinalized, LastEditedWhen,
       CASE WHEN regexp_full_match(trim(LastReceiptDate), '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(trim(LastReceiptDate), '%Y-%m-%d') AS DATE) END IS NOT NULL AS IsReceived
FROM purchasing_purchaseorderlines"""

_COORD = (r"CASE WHEN regexp_full_match(trim({c}), '-?\d+(,\d+)?') "
          r"AND abs(try_cast(replace(trim({c}), ',', '.') AS DECIMAL(10,7))) <= {lim} "
          r"THEN try_cast(replace(trim({c}), ',', '.') AS DECIMAL(10,7)) END")

CONFORM_SUPPLIERS_SQL = f"""
SELECT SupplierID, SupplierName, SupplierCategoryID, PrimaryContactPersonID, AlternateContactPersonID,
       DeliveryMethodID, DeliveryCityID, PostalCityID, SupplierReference, PaymentDays, PhoneNumber,
       WebsiteURL, DeliveryAddressLine,
       {_COORD.format(c='DeliveryLocationLat', lim=90)} AS DeliveryLocationLat,
       {_COORD.format(c='DeliveryLocationLong', lim=180)} AS DeliveryLocationLong
FROM purchasing_suppliers"""

QUARANTINE_BAD_ORDER_LINES_SQL = f"""
WITH h AS (
  SELECT OrderID, max(CASE WHEN {_DF.format(c='ExpectedDeliveryDate')} IS NULL THEN 1 ELSE 0 END) AS bad
  FROM sales_orders GROUP BY 1
), x AS (
  SELECT l.OrderLineID, l.OrderID,
         [CASE WHEN h.OrderID IS NULL THEN 'missing_order' END,
          CASE WHEN l.StockItemID NOT IN (SELECT StockItemID FROM warehouse_stockitems)
                 OR l.StockItemID IS NULL THEN 'unknown_item' END,
          CASE WHEN l.Quantity < 0 THEN 'negative_quantity' END,
          CASE WHEN l.UnitPrice IS NULL THEN 'missing_price' END,
          CASE WHEN h.OrderID IS NOT NULL AND h.bad = 1 THEN 'bad_due_date' END] AS rs
  FROM sales_orderlines l LEFT JOIN h ON l.OrderID = h.OrderID
)
SELECT OrderLineID, OrderID, reason FROM (SELECT OrderLineID, OrderID, unnest(rs) AS reason FROM x)
WHERE reason IS NOT NULL"""
