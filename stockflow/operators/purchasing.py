"""Purchasing: purchase orders, supplier lead times and supplier performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import day_interval, days_between, month_start, parse_iso_date

SUPPLIER_COLUMNS = [
    "SupplierID", "SupplierName", "SupplierCategoryID", "PrimaryContactPersonID",
    "AlternateContactPersonID", "DeliveryMethodID", "DeliveryCityID", "PostalCityID",
    "SupplierReference", "PaymentDays", "PhoneNumber", "WebsiteURL",
    "DeliveryAddressLine", "DeliveryLocationLat", "DeliveryLocationLong",
]


def po_lead_days(po_headers: DataFrame) -> DataFrame:
    """Every purchase order with ``ExpectedLeadDays`` in front.

    The lead is the unsigned number of days between order date and expected
    delivery date; null when either is missing.
    """
    return po_headers.select(
        day_interval("ExpectedDeliveryDate", "OrderDate").cast("int").alias("ExpectedLeadDays"),
        "*")


def supplier_lead_times(suppliers: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Every supplier with its mean promised lead, rounded half away from zero.

    Null for suppliers without orders or with only undated orders.  Orders of
    suppliers missing from the master are ignored.
    """
    lead = po_lead_days(po_headers).groupBy("SupplierID").agg(
        F.round(F.avg("ExpectedLeadDays"), 0).cast("double").alias("AverageLeadDays"))
    return suppliers.join(lead, "SupplierID", "left").select(
        *SUPPLIER_COLUMNS, "AverageLeadDays")


def pos_by_supplier(po_headers: DataFrame) -> DataFrame:
    """All purchase orders sorted by supplier number."""
    return po_headers.orderBy(F.col("SupplierID").cast("bigint").asc_nulls_first())


def distinct_suppliers(po_headers: DataFrame) -> DataFrame:
    """Distinct supplier IDs on purchase orders, in numeric order."""
    return po_headers.select(F.col("SupplierID").cast("bigint").alias("SupplierID")) \
        .distinct().orderBy(F.col("SupplierID").asc_nulls_first())


def top_suppliers(po_headers: DataFrame, suppliers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` suppliers with the most purchase orders, ranked 1..n.

    Ties go to the lower supplier ID.  Counting is a partially aggregated
    group-by; only the top ``n`` rows reach the ranking step, so the final
    window and the name lookup work on at most ``n`` rows.
    """
    counts = po_headers.filter(F.col("SupplierID").isNotNull()) \
        .groupBy("SupplierID").agg(F.count(F.lit(1)).alias("po_count"))
    top = counts.orderBy(F.col("po_count").desc(), F.col("SupplierID").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(
            Window.partitionBy(F.lit(0)).orderBy(F.col("po_count").desc(),
                                                  F.col("SupplierID").asc())).cast("int"))
    names = suppliers.select("SupplierID", "SupplierName")
    return F.broadcast(ranked).join(names, "SupplierID", "left").select(
        "rank", "SupplierID", "SupplierName", "po_count")


def received_lines(po_lines: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Purchase lines with a readable receipt date, joined to their header.

    Adds ``ReceiptDate`` and ``actual_lead_days`` (receipt minus order date,
    signed).  Lines without a header drop out.
    """
    lines = po_lines.select(
        "PurchaseOrderLineID", "PurchaseOrderID", "StockItemID", "OrderedOuters",
        "ReceivedOuters", parse_iso_date("LastReceiptDate").alias("ReceiptDate"),
    ).filter(F.col("ReceiptDate").isNotNull())
    headers = po_headers.select("PurchaseOrderID", "SupplierID", "OrderDate",
                                "ExpectedDeliveryDate")
    return lines.join(headers, "PurchaseOrderID", "inner").withColumn(
        "actual_lead_days", days_between("ReceiptDate", "OrderDate").cast("int"))


def supplier_actual_lead_times(po_lines: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Per supplier: received lines and their actual lead days."""
    return received_lines(po_lines, po_headers).groupBy("SupplierID").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.avg("actual_lead_days").cast("double").alias("avg_actual_lead_days"),
        F.min("actual_lead_days").alias("min_actual_lead_days"),
        F.max("actual_lead_days").alias("max_actual_lead_days"))


def supplier_on_time_rate(po_lines: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Per supplier: share of received lines that came by the promised date."""
    rated = received_lines(po_lines, po_headers) \
        .filter(F.col("ExpectedDeliveryDate").isNotNull())
    return rated.groupBy("SupplierID").agg(
        F.count(F.lit(1)).alias("rated_lines"),
        F.count(F.when(F.col("ReceiptDate") <= F.col("ExpectedDeliveryDate"), 1))
         .alias("on_time_lines"),
    ).withColumn("on_time_rate",
                 (F.col("on_time_lines") / F.col("rated_lines")).cast("double"))


def supplier_scorecard(suppliers: DataFrame, po_headers: DataFrame,
                       po_lines: DataFrame) -> DataFrame:
    """One row per supplier: orders, promised and actual lead, on-time and fill.

    Two grouped aggregates, one over order headers and one over received
    lines, each joined once to the supplier master.
    """
    orders = po_lead_days(po_headers).groupBy("SupplierID").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.round(F.avg("ExpectedLeadDays"), 0).cast("double").alias("AverageLeadDays"))
    rec = received_lines(po_lines, po_headers)
    on_time = F.col("ReceiptDate") <= F.col("ExpectedDeliveryDate")
    rated = F.col("ExpectedDeliveryDate").isNotNull()
    lines = rec.groupBy("SupplierID").agg(
        F.avg("actual_lead_days").cast("double").alias("avg_actual_lead_days"),
        F.count(F.when(rated, 1)).alias("_rated"),
        F.count(F.when(rated & on_time, 1)).alias("_on_time"),
        F.sum("ReceivedOuters").alias("_received"),
        F.sum("OrderedOuters").alias("_ordered"))
    out = suppliers.select("SupplierID", "SupplierName") \
        .join(orders, "SupplierID", "left").join(lines, "SupplierID", "left")
    return out.select(
        "SupplierID", "SupplierName",
        F.coalesce(F.col("po_count"), F.lit(0).cast("bigint")).alias("po_count"),
        "AverageLeadDays", "avg_actual_lead_days",
        F.when(F.col("_rated") > 0, F.col("_on_time") / F.col("_rated"))
         .cast("double").alias("on_time_rate"),
        F.when(F.col("_ordered") != 0, F.col("_received") / F.col("_ordered"))
         .cast("double").alias("fill_rate"))


def supplier_monthly_spend(po_headers: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Ordered value and outers per supplier and order month."""
    lines = po_lines.select("PurchaseOrderID", "OrderedOuters", "ExpectedUnitPricePerOuter")
    headers = po_headers.select("PurchaseOrderID", "SupplierID",
                                month_start("OrderDate").alias("month"))
    price = F.col("ExpectedUnitPricePerOuter")
    return lines.join(headers, "PurchaseOrderID", "inner").groupBy("SupplierID", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(price).alias("priced_lines"),
        F.sum("OrderedOuters").cast("bigint").alias("ordered_outers"),
        F.sum(F.col("OrderedOuters") * price).cast("decimal(38,2)").alias("ordered_value"))


def approx_supplier_lead_quantiles(po_lines: DataFrame, po_headers: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of actual lead days per supplier.

    Uses Spark's mergeable quantile summary (``percentile_approx``); its rank
    error is at most ``1 / accuracy`` of the supplier's line count, so memory
    per group stays bounded however many lines a supplier has.
    """
    q = F.percentile_approx("actual_lead_days", [0.5, 0.9], accuracy)
    return received_lines(po_lines, po_headers).groupBy("SupplierID").agg(
        F.count(F.lit(1)).alias("received_lines"), q.alias("_q")
    ).select("SupplierID", "received_lines",
             F.col("_q")[0].cast("int").alias("median_lead_days"),
             F.col("_q")[1].cast("int").alias("p90_lead_days"))


# Reference SQL (DuckDB dialect); tests compare the operators above with it.
PO_LEAD_DAYS_SQL = """
SELECT CAST(abs(ExpectedDeliveryDate - OrderDate) AS INTEGER) AS ExpectedLeadDays, *
FROM purchasing_purchaseorders"""

SUPPLIER_LEAD_TIMES_SQL = """
SELECT s.*, CAST(round(l.a, 0) AS DOUBLE) AS AverageLeadDays
FROM purchasing_suppliers s
LEFT JOIN (SELECT SupplierID, avg(abs(ExpectedDeliveryDate - OrderDate)) AS a
           FROM purchasing_purchaseorders GROUP BY SupplierID) l
  ON s.SupplierID = l.SupplierID"""

POS_BY_SUPPLIER_SQL = "SELECT * FROM purchasing_purchaseorders ORDER BY SupplierID"

DISTINCT_SUPPLIERS_SQL = """
SELECT DISTINCT SupplierID FROM purchasing_purchaseorders ORDER BY SupplierID NULLS FIRST"""

TOP_SUPPLIERS_SQL = """
WITH c AS (
  SELECT SupplierID, count(*) AS po_count FROM purchasing_purchaseorders
  WHERE SupplierID IS NOT NULL GROUP BY SupplierID
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY po_count DESC, SupplierID) AS INTEGER) AS rank,
         SupplierID, po_count FROM c
)
SELECT r.rank, r.SupplierID, s.SupplierName, r.po_count
FROM r LEFT JOIN purchasing_suppliers s ON r.SupplierID = s.SupplierID
WHERE r.rank <= 10"""

_RECEIVED_SQL = r"""
WITH rec AS (
  SELECT l.*, h.SupplierID, h.OrderDate, h.ExpectedDeliveryDate,
         CAST(try_strptime(trim(l.LastReceiptDate), '%Y-%m-%d') AS DATE) AS ReceiptDate,
         CAST(CAST(try_strptime(trim(l.LastReceiptDate), '%Y-%m-%d') AS DATE) - h.OrderDate AS INTEGER) AS lead
  FROM purchasing_purchaseorderlines l
  JOIN purchasing_purchaseorders h ON l.PurchaseOrderID = h.PurchaseOrderID
  WHERE regexp_full_match(trim(l.LastReceiptDate), '\d{4}-\d{2}-\d{2}')
    AND try_strptime(trim(l.LastReceiptDate), '%Y-%m-%d') IS NOT NULL
)
"""

SUPPLIER_ACTUAL_LEAD_TIMES_SQL = _RECEIVED_SQL + """
SELECT SupplierID, count(*) AS received_lines, CAST(avg(lead) AS DOUBLE) AS avg_actual_lead_days,
       min(lead) AS min_actual_lead_days, max(lead) AS max_actual_lead_days
FROM rec GROUP BY SupplierID"""

SUPPLIER_ON_TIME_RATE_SQL = _RECEIVED_SQL + """
SELECT SupplierID, count(*) AS rated_lines,
       count(*) FILTER (WHERE ReceiptDate <= ExpectedDeliveryDate) AS on_time_lines,
       CAST(count(*) FILTER (WHERE ReceiptDate <= ExpectedDeliveryDate) AS DOUBLE) / count(*) AS on_time_rate
FROM rec WHERE ExpectedDeliveryDate IS NOT NULL GROUP BY SupplierID"""

SUPPLIER_SCORECARD_SQL = _RECEIVED_SQL + """
, po AS (
  SELECT SupplierID, count(*) AS n, round(avg(abs(ExpectedDeliveryDate - OrderDate)), 0) AS a
  FROM purchasing_purchaseorders GROUP BY SupplierID
), ln AS (
  SELECT SupplierID, avg(lead) AS act,
         count(*) FILTER (WHERE ExpectedDeliveryDate IS NOT NULL) AS rated,
         count(*) FILTER (WHERE ReceiptDate <= ExpectedDeliveryDate) AS on_time,
         sum(ReceivedOuters) AS rcv, sum(OrderedOuters) AS ord
  FROM rec GROUP BY SupplierID
)
SELECT s.SupplierID, s.SupplierName, CAST(coalesce(po.n, 0) AS BIGINT) AS po_count,
       CAST(po.a AS DOUBLE) AS AverageLeadDays, CAST(ln.act AS DOUBLE) AS avg_actual_lead_days,
       CASE WHEN ln.rated > 0 THEN CAST(ln.on_time AS DOUBLE) / ln.rated END AS on_time_rate,
       CASE WHEN ln.ord <> 0 THEN CAST(ln.rcv AS DOUBLE) / ln.ord END AS fill_rate
FROM purchasing_suppliers s
LEFT JOIN po ON s.SupplierID = po.SupplierID
LEFT JOIN ln ON s.SupplierID = ln.SupplierID"""

SUPPLIER_MONTHLY_SPEND_SQL = """
SELECT h.SupplierID, CAST(date_trunc('month', h.OrderDate) AS DATE) AS month,
       count(*) AS lines, count(l.ExpectedUnitPricePerOuter) AS priced_lines,
       CAST(sum(l.OrderedOuters) AS BIGINT) AS ordered_outers,
       CAST(sum(l.OrderedOuters * l.ExpectedUnitPricePerOuter) AS DECIMAL(38,2)) AS ordered_value
FROM purchasing_purchaseorderlines l
JOIN purchasing_purchaseorders h ON l.PurchaseOrderID = h.PurchaseOrderID
GROUP BY 1, 2"""


def supplier_slip_trend(po_lines: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Per supplier and receipt month: how late received lines came.

    Only received lines whose order has a promised date count.  ``slip`` is
    receipt date minus promised date in days (negative when early).
    """
    rec = received_lines(po_lines, po_headers) \
        .filter(F.col("ExpectedDeliveryDate").isNotNull()) \
        .withColumn("_slip", days_between("ReceiptDate", "ExpectedDeliveryDate"))
    return rec.groupBy("SupplierID", month_start("ReceiptDate").alias("month")).agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.count(F.when(F.col("_slip") > 0, 1)).alias("late_lines"),
        F.avg("_slip").cast("double").alias("avg_slip_days"),
        F.max("_slip").cast("int").alias("max_slip_days"),
    ).withColumn("late_share", (F.col("late_lines") / F.col("received_lines")).cast("double"))


SUPPLIER_SLIP_TREND_SQL = _RECEIVED_SQL + """
SELECT SupplierID, CAST(date_trunc('month', ReceiptDate) AS DATE) AS month, count(*) AS received_lines,
       count(*) FILTER (WHERE ReceiptDate > ExpectedDeliveryDate) AS late_lines,
       CAST(avg(ReceiptDate - ExpectedDeliveryDate) AS DOUBLE) AS avg_slip_days,
       CAST(max(ReceiptDate - ExpectedDeliveryDate) AS INTEGER) AS max_slip_days,
       CAST(count(*) FILTER (WHERE ReceiptDate > ExpectedDeliveryDate) AS DOUBLE) / count(*) AS late_share
FROM rec WHERE ExpectedDeliveryDate IS NOT NULL GROUP BY 1, 2"""
