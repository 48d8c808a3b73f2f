"""Jobs over a table folder: purchase orders and supplier performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import purchasing as P
from stockflow.sources.tables import Warehouse

# Names under which the purchase order and supplier views are published.
PO_VIEW = "vw_purchasing_purchaseorders"
SUPPLIER_VIEW = "vw_purchasing_suppliers"


def po_lead_days(spark: SparkSession, base: str) -> DataFrame:
    out = P.po_lead_days(Warehouse(spark, base).purchasing_purchaseorders)
    out.createOrReplaceTempView(PO_VIEW)
    return out


def supplier_lead_times(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    out = P.supplier_lead_times(w.purchasing_suppliers, w.purchasing_purchaseorders)
    out.createOrReplaceTempView(SUPPLIER_VIEW)
    return out


def pos_by_supplier(spark: SparkSession, base: str) -> DataFrame:
    return P.pos_by_supplier(Warehouse(spark, base).purchasing_purchaseorders)


def distinct_suppliers(spark: SparkSession, base: str) -> DataFrame:
    return P.distinct_suppliers(Warehouse(spark, base).purchasing_purchaseorders)


def top_suppliers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    w = Warehouse(spark, base)
    return P.top_suppliers(w.purchasing_purchaseorders, w.purchasing_suppliers, n)


def supplier_actual_lead_times(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return P.supplier_actual_lead_times(w.purchasing_purchaseorderlines,
                                        w.purchasing_purchaseorders)


def supplier_on_time_rate(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return P.supplier_on_time_rate(w.purchasing_purchaseorderlines, w.purchasing_purchaseorders)


def supplier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return P.supplier_scorecard(w.purchasing_suppliers, w.purchasing_purchaseorders,
                                w.purchasing_purchaseorderlines)


def supplier_monthly_spend(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return P.supplier_monthly_spend(w.purchasing_purchaseorders, w.purchasing_purchaseorderlines)


def approx_supplier_lead_quantiles(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return P.approx_supplier_lead_quantiles(w.purchasing_purchaseorderlines,
                                            w.purchasing_purchaseorders)


def supplier_slip_trend(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return P.supplier_slip_trend(w.purchasing_purchaseorderlines, w.purchasing_purchaseorders)
