"""Keys that point at rows which are not there."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table that each referring column points into, by that table's first column.
REFERENCES = {
    "TransactionTypeID": "application_transactiontypes",
    "SupplierID": "purchasing_suppliers",
    "StockItemID": "warehouse_stockitems",
    "CustomerID": "sales_customers",
    "BillToCustomerID": "sales_customers",
    "PurchaseOrderID": "purchasing_purchaseorders",
    "OrderID": "sales_orders",
    "BackorderOrderID": "sales_orders",
    "InvoiceID": "sales_invoices",
}


def broken_references(tables: Mapping[str, DataFrame], references: Mapping[str, str] = REFERENCES) -> DataFrame:
    """Every value that refers to a missing row, with the number of rows that hold it.

    ``references`` names the table that a column points into, wherever it stands; a table's own
    key refers to nothing, and neither does null.  Each table is read once for all its references.
    Values are counted before they are compared with the keys, so a common one is one row by then.
    """
    counts, keys = [], []
    for name, table in tables.items():
        key = table.columns[0]
        if name in references.values():
            keys.append(table.select(F.lit(name).alias("_target"), F.col(key).cast("bigint").alias("missing_key")))
        held = [F.struct(F.lit(c).alias("column_name"), F.lit(references[c]).alias("_target"), F.col(c).cast("bigint").alias("missing_key"))
                for c in table.columns if c in references and (c != key or references[c] != name)]
        if held:
            counts.append(table.select(F.explode(F.array(*held)).alias("r")).select(F.lit(name).alias("table_name"), "r.*")
                          .where("missing_key is not null").groupBy("table_name", "column_name", "_target", "missing_key")
                          .agg(F.count(F.lit(1)).alias("rows")))
    found = reduce(DataFrame.unionByName, counts)
    return found.join(reduce(DataFrame.unionByName, keys), ["_target", "missing_key"], "left_anti") \
        .select("table_name", "column_name", "missing_key", "rows")


BROKEN_REFERENCES_SQL = """
WITH held AS (
  SELECT 'warehouse_stockitems' AS table_name, 'SupplierID' AS column_name, SupplierID AS missing_key FROM warehouse_stockitems
  UNION ALL SELECT 'warehouse_stockitemholdings', 'StockItemID', StockItemID FROM warehouse_stockitemholdings
  UNION ALL SELECT 'sales_customers', 'BillToCustomerID', BillToCustomerID FROM sales_customers
  UNION ALL SELECT 'purchasing_purchaseorders', 'SupplierID', SupplierID FROM purchasing_purchaseorders
  UNION ALL SELECT 'purchasing_purchaseorderlines', 'PurchaseOrderID', PurchaseOrderID FROM purchasing_purchaseorderlines
  UNION ALL SELECT 'purchasing_purchaseorderlines', 'StockItemID', StockItemID FROM purchasing_purchaseorderlines
  UNION ALL SELECT 'sales_orders', 'CustomerID', CustomerID FROM sales_orders
  UNION ALL SELECT 'sales_orders', 'BackorderOrderID', BackorderOrderID FROM sales_orders
  UNION ALL SELECT 'sales_orderlines', 'OrderID', OrderID FROM sales_orderlines
  UNION ALL SELECT 'sales_orderlines', 'StockItemID', StockItemID FROM sales_orderlines
  UNION ALL SELECT 'sales_invoices', 'CustomerID', CustomerID FROM sales_invoices
  UNION ALL SELECT 'sales_invoices', 'OrderID', OrderID FROM sales_invoices
  UNION ALL SELECT 'warehouse_stockitemtransactions', c.name, c.held FROM (
    SELECT unnest([{name: 'StockItemID', held: StockItemID}, {name: 'TransactionTypeID', held: TransactionTypeID},
                   {name: 'CustomerID', held: CustomerID}, {name: 'InvoiceID', held: InvoiceID},
                   {name: 'SupplierID', held: SupplierID}, {name: 'PurchaseOrderID', held: PurchaseOrderID}]) AS c
    FROM warehouse_stockitemtransactions)
), known AS (
  SELECT ['TransactionTypeID'] AS columns, TransactionTypeID AS key FROM application_transactiontypes
  UNION ALL SELECT ['SupplierID'], SupplierID FROM purchasing_suppliers
  UNION ALL SELECT ['StockItemID'], StockItemID FROM warehouse_stockitems
  UNION ALL SELECT ['CustomerID', 'BillToCustomerID'], CustomerID FROM sales_customers
  UNION ALL SELECT ['PurchaseOrderID'], PurchaseOrderID FROM purchasing_purchaseorders
  UNION ALL SELECT ['OrderID', 'BackorderOrderID'], OrderID FROM sales_orders
  UNION ALL SELECT ['InvoiceID'], InvoiceID FROM sales_invoices
), targets AS (SELECT DISTINCT unnest(columns) AS column_name, key AS missing_key FROM known)
SELECT table_name, column_name, missing_key, count(*) AS rows
FROM held ANTI JOIN targets USING (column_name, missing_key)
WHERE missing_key IS NOT NULL GROUP BY 1, 2, 3"""
