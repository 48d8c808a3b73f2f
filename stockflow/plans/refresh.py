"""Turning a folder of CSV exports into stored tables, views and functions.

Everything is stored in the catalog, so any session that shares it can query the result:

* ``<database>_import``: each file as a table of text, values as written;
* ``<database>``: the same tables with their types, the open order lines and both stock
  ledgers as tables, and views and SQL functions over them.

Table functions are called without a database name, so ``USE <database>`` comes first.

Each step replaces what an earlier run left, so a stopped run can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans import catalog, inventory
from stockflow.sources.csv_folder import csv_folder_load, file_manifest
from stockflow.sources.sinks import write_table
from stockflow.sources.tables import CATALOG, read_table

LOADED = "stockflow.loaded"  # marks tables that a refresh made

# Stored views.  Those over a table of the same content have its name as their source.
STORED_VIEWS = {
    "vw_purchasing_purchaseorders": """
SELECT CAST(day_interval(ExpectedDeliveryDate, OrderDate) AS INT) AS ExpectedLeadDays, * FROM purchasing_purchaseorders""",
    "vw_purchasing_suppliers": """
SELECT s.*, l.AverageLeadDays
FROM purchasing_suppliers s LEFT JOIN (
  SELECT SupplierID, CAST(round(avg(ExpectedLeadDays), 0) AS DOUBLE) AS AverageLeadDays
  FROM vw_purchasing_purchaseorders GROUP BY SupplierID) l ON s.SupplierID = l.SupplierID""",
    "vw_warehouse_stockitemtransaction": """
SELECT m.StockItemTransactionID, m.StockItemID, i.StockItemName, m.TransactionTypeID, t.TransactionTypeName,
       m.CustomerID, c.CustomerName, m.InvoiceID, m.SupplierID, s.SupplierName, m.PurchaseOrderID,
       m.TransactionOccurredWhen, m.Quantity
FROM warehouse_stockitemtransactions m
LEFT JOIN warehouse_stockitems i ON m.StockItemID = i.StockItemID
LEFT JOIN application_transactiontypes t ON m.TransactionTypeID = t.TransactionTypeID
LEFT JOIN sales_customers c ON m.CustomerID = c.CustomerID
LEFT JOIN purchasing_suppliers s ON m.SupplierID = s.SupplierID""",
    "vw_purchasing_unfilled": "SELECT * FROM open_purchase_lines",
    "vw_sales_unfilled": "SELECT * FROM open_sales_lines",
    "vw_stock_transactions": "SELECT * FROM stock_ledger",
    "vw_stock_transactions_running": "SELECT * FROM stock_ledger_running",
}


def _store(rows: DataFrame, database: str, name: str) -> None:
    write_table(rows, f"`{database}`.`{name}`")
    rows.sparkSession.sql(f"ALTER TABLE `{database}`.`{name}` SET TBLPROPERTIES ('{LOADED}' = 'true')")


def forget_tables(spark: SparkSession, database: str, keep: set[str]) -> list[str]:
    """Remove the tables that refreshes made, but for those in ``keep``, from a database; return their names.

    Tables of other origin stay.  The files of a removed table are left where they are.
    """
    gone = []
    for table in spark.catalog.listTables(f"`{database}`"):
        if table.isTemporary or table.tableType == "VIEW" or table.name in keep:
            continue
        name = f"`{database}`.`{table.name}`"
        if any(r.key == LOADED for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()):
            spark.sql(f"DROP TABLE {name}")
            gone.append(table.name)
    return gone


def refresh_from_export(spark: SparkSession, root: str, database: str, reset: bool = False) -> DataFrame:
    """Load all CSV files below ``root``, store what is built on them, and return the stored ledger.

    With ``reset``, tables of earlier refreshes that ``root`` no longer holds are
    removed first; without it they stay.  The ledger needs the tables of items,
    holdings and orders.
    """
    imported = f"{database}_import"
    for name in (database, imported):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    names = [r.table_name for r in file_manifest(spark, root).select("table_name").distinct().collect()]
    if reset:
        for name in (database, imported):
            forget_tables(spark, name, set(names))
    csv_folder_load(spark, root, imported)
    for name in names:
        spark.sql(f"ALTER TABLE `{imported}`.`{name}` SET TBLPROPERTIES ('{LOADED}' = 'true')")
        _store(read_table(spark, CATALOG + imported, name), database, name)
    tables = CATALOG + database
    for name, job in (("open_purchase_lines", inventory.open_purchase_lines), ("open_sales_lines", inventory.open_sales_lines),
                      ("stock_ledger", inventory.ledger_rows), ("stock_ledger_running", inventory.running_ledger_rows)):
        _store(job(spark, tables), database, name)
    # Views and functions keep the database that is current when they are made; the caller's stays as it is.
    session = spark.newSession()
    session.sql(f"USE `{database}`")
    session.sql(catalog.stored(catalog.DAY_INTERVAL_SQL))
    for name, query in STORED_VIEWS.items():
        session.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    for statement in catalog.TABLE_FUNCTIONS:
        session.sql(catalog.stored(statement))
    return spark.table(f"`{database}`.`vw_stock_transactions`")
