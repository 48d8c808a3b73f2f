"""Reading the warehouse tables from a folder of Parquet files or a loaded CSV export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stockflow.functions.parsing import MISSING_TEXT, missing_to_null

CATALOG = "catalog:"  # before the name of a database that holds a loaded export

# The tables of the wholesaler export, by the name each one loads under.
WAREHOUSE_TABLES = (
    "application_transactiontypes",
    "purchasing_suppliers",
    "warehouse_stockitems",
    "warehouse_stockitemholdings",
    "sales_customers",
    "purchasing_purchaseorders",
    "purchasing_purchaseorderlines",
    "sales_orders",
    "sales_orderlines",
    "sales_invoices",
    "warehouse_stockitemtransactions",
    "warehouse_coldroomtemperatures",
)


# Column types of the export's tables, in column order.  Reading with a
# declared schema skips Spark's schema inference (one small job per read)
# and fails loudly on a file of the wrong shape.
WAREHOUSE_SCHEMAS = {
    "application_transactiontypes": (
        "TransactionTypeID BIGINT, TransactionTypeName STRING"),
    "purchasing_suppliers": (
        "SupplierID BIGINT, SupplierName STRING, SupplierCategoryID BIGINT, "
        "PrimaryContactPersonID BIGINT, AlternateContactPersonID BIGINT, DeliveryMethodID BIGINT, "
        "DeliveryCityID BIGINT, PostalCityID BIGINT, SupplierReference STRING, PaymentDays INT, "
        "PhoneNumber STRING, WebsiteURL STRING, DeliveryAddressLine STRING, "
        "DeliveryLocationLat STRING, DeliveryLocationLong STRING"),
    "warehouse_stockitems": (
        "StockItemID BIGINT, StockItemName STRING, SupplierID BIGINT, ColorID BIGINT, "
        "UnitPackageID BIGINT, OuterPackageID BIGINT, Brand STRING, Size STRING, LeadTimeDays INT, "
        "QuantityPerOuter INT, IsChillerStock BOOLEAN, Barcode STRING, TaxRate DECIMAL(18,3), "
        "UnitPrice DECIMAL(18,2), RecommendedRetailPrice DECIMAL(18,2), "
        "TypicalWeightPerUnit DECIMAL(18,3), MarketingComments STRING"),
    "warehouse_stockitemholdings": (
        "StockItemID BIGINT, QuantityOnHand INT, BinLocation STRING, LastStocktakeQuantity INT, "
        "LastCostPrice DECIMAL(18,2), ReorderLevel INT, TargetStockLevel INT"),
    "sales_customers": (
        "CustomerID BIGINT, CustomerName STRING, BillToCustomerID BIGINT, CustomerCategoryID BIGINT, "
        "BuyingGroupID BIGINT, DeliveryCityID BIGINT, CreditLimit DECIMAL(18,2), "
        "AccountOpenedDate DATE, PaymentDays INT, IsOnCreditHold BOOLEAN, PhoneNumber STRING"),
    "purchasing_purchaseorders": (
        "PurchaseOrderID BIGINT, SupplierID BIGINT, OrderDate DATE, DeliveryMethodID BIGINT, "
        "ContactPersonID BIGINT, ExpectedDeliveryDate DATE, SupplierReference STRING, "
        "IsOrderFinalized BOOLEAN, Comments STRING, LastEditedWhen TIMESTAMP_NTZ"),
    "purchasing_purchaseorderlines": (
        "PurchaseOrderLineID BIGINT, PurchaseOrderID BIGINT, StockItemID BIGINT, OrderedOuters INT, "
        "Description STRING, ReceivedOuters INT, PackageTypeID BIGINT, "
        "ExpectedUnitPricePerOuter DECIMAL(18,2), LastReceiptDate STRING, "
        "IsOrderLineFinalized BOOLEAN, LastEditedWhen TIMESTAMP_NTZ"),
    "sales_orders": (
        "OrderID BIGINT, CustomerID BIGINT, SalespersonPersonID BIGINT, BackorderOrderID BIGINT, "
        "OrderDate STRING, ExpectedDeliveryDate STRING, CustomerPurchaseOrderNumber STRING, "
        "IsUndersupplyBackordered BOOLEAN, Comments STRING, LastEditedWhen TIMESTAMP_NTZ"),
    "sales_orderlines": (
        "OrderLineID BIGINT, OrderID BIGINT, StockItemID BIGINT, Description STRING, "
        "PackageTypeID BIGINT, Quantity INT, UnitPrice DECIMAL(18,2), TaxRate DECIMAL(18,3), "
        "PickedQuantity INT, PickingCompletedWhen STRING, LastEditedWhen TIMESTAMP_NTZ"),
    "sales_invoices": (
        "InvoiceID BIGINT, CustomerID BIGINT, OrderID BIGINT, InvoiceDate DATE, "
        "DeliveryInstructions STRING, TotalDryItems INT, TotalChillerItems INT, "
        "LastEditedWhen TIMESTAMP_NTZ"),
    "warehouse_stockitemtransactions": (
        "StockItemTransactionID BIGINT, StockItemID BIGINT, TransactionTypeID BIGINT, "
        "CustomerID BIGINT, InvoiceID BIGINT, SupplierID BIGINT, PurchaseOrderID BIGINT, "
        "TransactionOccurredWhen TIMESTAMP_NTZ, Quantity INT, LastEditedWhen TIMESTAMP_NTZ"),
    "warehouse_coldroomtemperatures": (
        "ColdRoomTemperatureID BIGINT, ColdRoomSensorNumber INT, RecordedWhen TIMESTAMP_NTZ, "
        "Temperature DECIMAL(10,2), ReceivedWhen TIMESTAMP_NTZ"),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def typed(table: DataFrame, schema: str) -> DataFrame:
    """An export table loaded as text, with the columns and types of ``schema``.

    Missing values become null; other text stays as written.  Text that does
    not fit its column's type fails the query, as a wrong file would.
    """
    return table.select(*[
        (F.nullif(F.col(f.name), F.lit(MISSING_TEXT)) if isinstance(f.dataType, StringType)
         else missing_to_null(f.name).cast(f.dataType)).alias(f.name) for f in StructType.fromDDL(schema)])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table, read lazily; filters and projections reach the scan.

    ``base`` is a folder of Parquet files, or ``catalog:`` and the name of a
    database into which a CSV export was loaded.  Export tables are read with
    their declared schema; any other table's schema is inferred from its files.
    """
    if base.startswith(CATALOG):
        table = spark.table(f"`{base[len(CATALOG):]}`.`{name}`")
        return typed(table, WAREHOUSE_SCHEMAS[name]) if name in WAREHOUSE_SCHEMAS else table
    reader = spark.read
    if name in WAREHOUSE_SCHEMAS:
        reader = reader.schema(WAREHOUSE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Warehouse:
    """Lazy access to every table of one export folder by attribute name.

    ``Warehouse(spark, path).sales_orders`` is the same as
    ``read_table(spark, path, "sales_orders")``.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
