"""Jobs over a table folder: forecasts, receipt predictions, clusters and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import planning as PL
from stockflow.sources.tables import Warehouse


def demand_forecast(spark: SparkSession, base: str, horizon_weeks: int = 8) -> DataFrame:
    w = Warehouse(spark, base)
    return PL.demand_forecast(w.sales_orderlines, w.sales_orders, horizon_weeks=horizon_weeks)


def receipt_date_prediction(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return PL.receipt_date_prediction(w.purchasing_purchaseorderlines,
                                      w.purchasing_purchaseorders, w.warehouse_stockitems)


def item_demand_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    w = Warehouse(spark, base)
    return PL.item_demand_clusters(w.sales_orderlines, w.sales_orders, k=k)


def replenishment_plan(spark: SparkSession, base: str, horizon_days: int = 42) -> DataFrame:
    w = Warehouse(spark, base)
    return PL.replenishment_plan(
        w.warehouse_stockitemholdings, w.warehouse_stockitems, w.sales_orderlines,
        w.sales_orders, w.purchasing_purchaseorderlines, w.purchasing_purchaseorders,
        horizon_days=horizon_days)
