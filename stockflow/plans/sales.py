"""Jobs over a table folder: sales analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import sales as S
from stockflow.sources.tables import Warehouse


def monthly_item_sales(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return S.monthly_item_sales(w.sales_orderlines, w.sales_orders)


def weekly_item_demand(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return S.weekly_item_demand(w.sales_orderlines, w.sales_orders)


def customer_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return S.customer_sales_summary(w.sales_customers, w.sales_orders, w.sales_orderlines)


def top_items_by_units(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    w = Warehouse(spark, base)
    return S.top_items_by_units(w.sales_orderlines, w.warehouse_stockitems, k)


def top_items_per_supplier(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    w = Warehouse(spark, base)
    return S.top_items_per_supplier(w.sales_orderlines, w.warehouse_stockitems, k)


def customer_credit_exposure(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return S.customer_credit_exposure(w.sales_customers, w.sales_orders, w.sales_orderlines)


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return S.customer_rfm_scores(w.sales_orders, w.sales_orderlines)


def abc_classification(spark: SparkSession, base: str) -> DataFrame:
    return S.abc_classification(Warehouse(spark, base).sales_orderlines)


def basket_item_pairs(spark: SparkSession, base: str, min_orders: int = 3) -> DataFrame:
    return S.basket_item_pairs(Warehouse(spark, base).sales_orderlines, min_orders)


def head_office_rollup(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return S.head_office_rollup(w.sales_customers, w.sales_orders, w.sales_orderlines)
