"""On-hand stock: stocktake variance and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def stocktake_variance(holdings: DataFrame) -> DataFrame:
    """Quantity on hand against the last stocktake count, in units and value."""
    variance = F.col("QuantityOnHand").cast("bigint") - F.col("LastStocktakeQuantity")
    return holdings.filter(F.col("LastStocktakeQuantity").isNotNull()).select(
        "StockItemID", "QuantityOnHand", "LastStocktakeQuantity",
        variance.alias("variance"),
        F.when(F.col("LastStocktakeQuantity") != 0,
               variance / F.col("LastStocktakeQuantity")).cast("double").alias("variance_ratio"),
        (variance * F.col("LastCostPrice")).cast(MONEY).alias("variance_value"))


def stock_valuation(holdings: DataFrame, items: DataFrame) -> DataFrame:
    """Items, units and value at last cost per supplier."""
    qty = F.col("QuantityOnHand")
    return holdings.select("StockItemID", "QuantityOnHand", "LastCostPrice") \
        .join(items.select("StockItemID", "SupplierID"), "StockItemID", "inner") \
        .groupBy("SupplierID").agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(qty).cast("bigint").alias("units"),
            F.sum(qty * F.col("LastCostPrice")).cast(MONEY).alias("stock_value"),
            F.count(F.when(qty < 0, 1)).alias("negative_items"))


STOCKTAKE_VARIANCE_SQL = """
SELECT StockItemID, QuantityOnHand, LastStocktakeQuantity,
       CAST(QuantityOnHand - LastStocktakeQuantity AS BIGINT) AS variance,
       CASE WHEN LastStocktakeQuantity <> 0
            THEN CAST(QuantityOnHand - LastStocktakeQuantity AS DOUBLE) / LastStocktakeQuantity END AS variance_ratio,
       CAST((QuantityOnHand - LastStocktakeQuantity) * LastCostPrice AS DECIMAL(38,2)) AS variance_value
FROM warehouse_stockitemholdings WHERE LastStocktakeQuantity IS NOT NULL"""

STOCK_VALUATION_SQL = """
SELECT s.SupplierID, count(*) AS items, CAST(sum(h.QuantityOnHand) AS BIGINT) AS units,
       CAST(sum(h.QuantityOnHand * h.LastCostPrice) AS DECIMAL(38,2)) AS stock_value,
       count(*) FILTER (WHERE h.QuantityOnHand < 0) AS negative_items
FROM warehouse_stockitemholdings h JOIN warehouse_stockitems s ON h.StockItemID = s.StockItemID
GROUP BY 1"""
