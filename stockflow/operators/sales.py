"""Sales analytics: item and customer summaries, rankings and baskets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import (
    days_between,
    is_missing_text,
    month_start,
    parse_day_first_date,
    week_start,
)
from stockflow.functions.dates import as_date
from stockflow.operators.ranking import global_positions

SNAPSHOT_DAY = dt.date(2016, 5, 31)
MONEY = "decimal(38,2)"


def line_revenue() -> F.Column:
    """Quantity times unit price, exact, excluding tax; null when unpriced."""
    return F.col("Quantity") * F.col("UnitPrice")


def _dated_lines(so_lines: DataFrame, so_headers: DataFrame) -> DataFrame:
    headers = so_headers.select(
        "OrderID", parse_day_first_date("OrderDate").alias("OrderDay")
    ).filter(F.col("OrderDay").isNotNull())
    return so_lines.select("OrderID", "StockItemID", "Quantity", "UnitPrice") \
        .join(headers, "OrderID", "inner")


def monthly_item_sales(so_lines: DataFrame, so_headers: DataFrame) -> DataFrame:
    """Units and revenue ordered per item and order month."""
    return _dated_lines(so_lines, so_headers) \
        .groupBy("StockItemID", month_start("OrderDay").alias("month")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Quantity").cast("bigint").alias("units"),
            F.sum(line_revenue()).cast(MONEY).alias("revenue"))


def weekly_item_demand(so_lines: DataFrame, so_headers: DataFrame) -> DataFrame:
    """Units and distinct orders per item and week (weeks start on Monday)."""
    return _dated_lines(so_lines, so_headers) \
        .groupBy("StockItemID", week_start("OrderDay").alias("week_start")).agg(
            F.sum("Quantity").cast("bigint").alias("units"),
            F.countDistinct("OrderID").alias("orders"))


def customer_sales_summary(customers: DataFrame, so_headers: DataFrame,
                           so_lines: DataFrame) -> DataFrame:
    """Orders, lines, units, revenue and first/last order date per customer.

    Lines are summed per order before they meet the order headers, so the
    join carries one row per order.
    """
    per_order = so_lines.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("Quantity").alias("_units"),
        F.sum(line_revenue()).alias("_revenue"))
    orders = so_headers.select(
        "OrderID", "CustomerID", parse_day_first_date("OrderDate").alias("_day"))
    per_customer = orders.join(per_order, "OrderID", "left").groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").alias("units"),
        F.sum("_revenue").alias("revenue"),
        F.min("_day").alias("first_order_date"),
        F.max("_day").alias("last_order_date"))
    zero = F.lit(0).cast("bigint")
    return customers.select("CustomerID", "CustomerName") \
        .join(per_customer, "CustomerID", "left").select(
            "CustomerID", "CustomerName",
            F.coalesce("orders", zero).alias("orders"),
            F.coalesce(F.col("lines").cast("bigint"), zero).alias("lines"),
            F.coalesce(F.col("units").cast("bigint"), zero).alias("units"),
            F.col("revenue").cast(MONEY).alias("revenue"),
            "first_order_date", "last_order_date")


def _units_per_item(so_lines: DataFrame) -> DataFrame:
    return so_lines.groupBy("StockItemID").agg(F.sum("Quantity").cast("bigint").alias("units"))


def top_items_by_units(so_lines: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the most units ordered, ranked 1..k."""
    top = _units_per_item(so_lines) \
        .orderBy(F.col("units").desc(), F.col("StockItemID").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("units").desc(),
                                              F.col("StockItemID").asc())).cast("int"))
    return F.broadcast(ranked).join(items.select("StockItemID", "StockItemName"),
                                    "StockItemID", "left") \
        .select("rank", "StockItemID", "StockItemName", "units")


def top_items_per_supplier(so_lines: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """Each supplier's ``k`` best-selling items by units, ranked 1..k.

    The ``row_number() <= k`` filter lets Spark keep only the top ``k`` per
    supplier in each partition before the shuffle (a window group limit).
    """
    units = _units_per_item(so_lines).join(
        items.select("StockItemID", "SupplierID"), "StockItemID", "inner")
    w = Window.partitionBy("SupplierID").orderBy(F.col("units").desc(),
                                                 F.col("StockItemID").asc())
    return units.withColumn("rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("rank") <= k).select("SupplierID", "rank", "StockItemID", "units")


def customer_credit_exposure(customers: DataFrame, so_headers: DataFrame,
                             so_lines: DataFrame) -> DataFrame:
    """Value of unpicked lines per customer against its credit limit."""
    open_lines = so_lines.filter(is_missing_text("PickingCompletedWhen")) \
        .select("OrderID", "Quantity", "UnitPrice")
    per_order = open_lines.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(line_revenue()).alias("_v"))
    per_customer = per_order.join(so_headers.select("OrderID", "CustomerID"), "OrderID", "inner") \
        .groupBy("CustomerID").agg(F.sum("_n").alias("_n"), F.sum("_v").alias("_v"))
    value = F.coalesce(F.col("_v"), F.lit(0)).cast(MONEY)
    return customers.filter(F.col("CreditLimit").isNotNull()) \
        .select("CustomerID", "CreditLimit", "IsOnCreditHold") \
        .join(per_customer, "CustomerID", "left").select(
            "CustomerID", "CreditLimit",
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("open_lines"),
            value.alias("open_value"),
            (value > F.col("CreditLimit")).alias("over_limit"),
            "IsOnCreditHold")


def customer_rfm_scores(so_headers: DataFrame, so_lines: DataFrame,
                        as_of=SNAPSHOT_DAY) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1 to 5.

    Customers are placed from worst to best on each measure (ties by ID);
    position ``p`` of ``n`` scores ``1 + floor(5 (p - 1) / n)``.  Positions
    come from a distributed sort, never from a single-task window.
    """
    per_order = so_lines.groupBy("OrderID").agg(F.sum(line_revenue()).alias("_v"))
    orders = so_headers.select("OrderID", "CustomerID",
                               parse_day_first_date("OrderDate").alias("_day"))
    base = orders.join(per_order, "OrderID", "left").groupBy("CustomerID").agg(
        F.max("_day").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast(MONEY).alias("monetary"),
    ).filter(F.col("_last").isNotNull()).select(
        "CustomerID",
        days_between(as_date(as_of), "_last").cast("int").alias("recency_days"),
        "frequency", "monetary")

    def score(df, measure_order, name):
        ranked = global_positions(df, [measure_order, F.col("CustomerID").asc()],
                                  position_col="_p", total_col="_n")
        return ranked.withColumn(
            name, (F.lit(1) + F.floor(F.lit(5) * (F.col("_p") - 1) / F.col("_n"))).cast("int")) \
            .drop("_p", "_n")

    out = score(base, F.col("recency_days").desc(), "r_score")
    out = score(out, F.col("frequency").asc(), "f_score")
    out = score(out, F.col("monetary").asc(), "m_score")
    return out.select("CustomerID", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


def abc_classification(so_lines: DataFrame) -> DataFrame:
    """Class items A, B or C by cumulative share of sales revenue.

    Items are sorted by revenue (highest first, ties by ID); an item is A
    while the cumulative share is at most 0.8, B up to 0.95, else C.  The
    first item is always A.  Without any revenue every share is 0.
    """
    revenue = so_lines.filter(F.col("UnitPrice").isNotNull()).groupBy("StockItemID") \
        .agg(F.sum(line_revenue()).cast(MONEY).alias("revenue"))
    ranked = global_positions(revenue, [F.col("revenue").desc(), F.col("StockItemID").asc()],
                              value="revenue", position_col="_p", running_col="_run",
                              total_sum_col="_total")
    share = F.coalesce(F.try_divide(F.col("_run").cast("double"), F.col("_total").cast("double")), F.lit(0.0))
    return ranked.withColumn("cumulative_share", share).select(
            "StockItemID", "revenue", "cumulative_share",
            F.when((F.col("_p") == 1) | (F.col("cumulative_share") <= 0.8), "A")
             .when(F.col("cumulative_share") <= 0.95, "B").otherwise("C").alias("class"))


def basket_item_pairs(so_lines: DataFrame, min_orders: int = 3,
                      part_items: int = 500) -> DataFrame:
    """Pairs of items ordered together in at least ``min_orders`` orders.

    Items in fewer than ``min_orders`` orders cannot be part of such a pair
    and are removed first (the a-priori rule).  The items of each order are
    dealt into parts of about ``part_items``; each part meets all items of
    the order under a key of its own, so the pairs of a very large order are
    formed by many tasks.
    """
    baskets = so_lines.select("OrderID", "StockItemID") \
        .filter(F.col("StockItemID").isNotNull() & F.col("OrderID").isNotNull()).distinct()
    frequent = baskets.groupBy("StockItemID").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") >= min_orders).select("StockItemID")
    kept = baskets.join(frequent, "StockItemID", "left_semi")
    parts = kept.groupBy("OrderID").agg(F.ceil(F.count(F.lit(1)) / part_items).alias("_parts"))
    dealt = kept.join(parts, "OrderID", "inner")
    first = dealt.select("OrderID", F.pmod(F.xxhash64("StockItemID"), "_parts").alias("_part"),
                         F.col("StockItemID").alias("item_a"))
    second = dealt.select("OrderID", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part"),
                          F.col("StockItemID").alias("item_b"))
    return first.join(second, ["OrderID", "_part"], "inner").filter(F.col("item_a") < F.col("item_b")) \
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")) \
        .filter(F.col("orders") >= min_orders)


def head_office_rollup(customers: DataFrame, so_headers: DataFrame,
                       so_lines: DataFrame) -> DataFrame:
    """Customers, orders and revenue per paying head office (one level)."""
    bill_to = customers.select("CustomerID", "BillToCustomerID")
    per_order = so_lines.groupBy("OrderID").agg(F.sum(line_revenue()).alias("_v"))
    orders = so_headers.select("OrderID", "CustomerID").join(per_order, "OrderID", "left") \
        .join(bill_to, "CustomerID", "inner").groupBy("BillToCustomerID").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("_v").alias("_v"))
    counts = bill_to.groupBy("BillToCustomerID").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(orders, "BillToCustomerID", "left").select(
        "BillToCustomerID", "customers",
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce(F.col("_v"), F.lit(0)).cast(MONEY).alias("revenue"))


# Reference SQL (DuckDB dialect); tests compare the operators above with it.
_ORDER_DAY = (r"CASE WHEN regexp_full_match(trim(OrderDate), '\d{2}/\d{2}/\d{4}') "
              r"THEN CAST(try_strptime(trim(OrderDate), '%d/%m/%Y') AS DATE) END")

MONTHLY_ITEM_SALES_SQL = f"""
SELECT l.StockItemID, CAST(date_trunc('month', h.d) AS DATE) AS month, count(*) AS lines,
       CAST(sum(l.Quantity) AS BIGINT) AS units,
       CAST(sum(l.Quantity * l.UnitPrice) AS DECIMAL(38,2)) AS revenue
FROM sales_orderlines l
JOIN (SELECT OrderID, {_ORDER_DAY} AS d FROM sales_orders) h ON l.OrderID = h.OrderID
WHERE h.d IS NOT NULL GROUP BY 1, 2"""

WEEKLY_ITEM_DEMAND_SQL = f"""
SELECT l.StockItemID, CAST(date_trunc('week', h.d) AS DATE) AS week_start,
       CAST(sum(l.Quantity) AS BIGINT) AS units, count(DISTINCT l.OrderID) AS orders
FROM sales_orderlines l
JOIN (SELECT OrderID, {_ORDER_DAY} AS d FROM sales_orders) h ON l.OrderID = h.OrderID
WHERE h.d IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH o AS (
  SELECT CustomerID, count(*) AS orders, min({_ORDER_DAY}) AS f, max({_ORDER_DAY}) AS la
  FROM sales_orders GROUP BY CustomerID
), l AS (
  SELECT h.CustomerID, count(*) AS lines, sum(l.Quantity) AS units,
         sum(l.Quantity * l.UnitPrice) AS revenue
  FROM sales_orderlines l JOIN sales_orders h ON l.OrderID = h.OrderID GROUP BY h.CustomerID
)
SELECT c.CustomerID, c.CustomerName, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, CAST(coalesce(l.units, 0) AS BIGINT) AS units,
       CAST(l.revenue AS DECIMAL(38,2)) AS revenue, o.f AS first_order_date, o.la AS last_order_date
FROM sales_customers c LEFT JOIN o ON c.CustomerID = o.CustomerID
LEFT JOIN l ON c.CustomerID = l.CustomerID"""

TOP_ITEMS_BY_UNITS_SQL = """
WITH u AS (SELECT StockItemID, CAST(sum(Quantity) AS BIGINT) AS units FROM sales_orderlines GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY units DESC, StockItemID) AS INTEGER) AS rank, * FROM u)
SELECT r.rank, r.StockItemID, s.StockItemName, r.units
FROM r LEFT JOIN warehouse_stockitems s ON r.StockItemID = s.StockItemID WHERE r.rank <= 20"""

TOP_ITEMS_PER_SUPPLIER_SQL = """
WITH u AS (SELECT StockItemID, CAST(sum(Quantity) AS BIGINT) AS units FROM sales_orderlines GROUP BY 1),
r AS (
  SELECT s.SupplierID, CAST(row_number() OVER (PARTITION BY s.SupplierID ORDER BY u.units DESC, u.StockItemID) AS INTEGER) AS rank,
         u.StockItemID, u.units
  FROM u JOIN warehouse_stockitems s ON u.StockItemID = s.StockItemID
)
SELECT * FROM r WHERE rank <= 3"""

CUSTOMER_CREDIT_EXPOSURE_SQL = """
WITH o AS (
  SELECT h.CustomerID, count(*) AS n, sum(l.Quantity * l.UnitPrice) AS v
  FROM sales_orderlines l JOIN sales_orders h ON l.OrderID = h.OrderID
  WHERE l.PickingCompletedWhen IS NULL OR trim(l.PickingCompletedWhen) IN ('', 'NULL')
  GROUP BY h.CustomerID
)
SELECT c.CustomerID, c.CreditLimit, CAST(coalesce(o.n, 0) AS BIGINT) AS open_lines,
       CAST(coalesce(o.v, 0) AS DECIMAL(38,2)) AS open_value,
       coalesce(o.v, 0) > c.CreditLimit AS over_limit, c.IsOnCreditHold
FROM sales_customers c LEFT JOIN o ON c.CustomerID = o.CustomerID
WHERE c.CreditLimit IS NOT NULL"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH v AS (SELECT OrderID, sum(Quantity * UnitPrice) AS v FROM sales_orderlines GROUP BY 1),
b AS (
  SELECT h.CustomerID, CAST(DATE '2016-05-31' - max({_ORDER_DAY}) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(v.v), 0) AS DECIMAL(38,2)) AS monetary
  FROM sales_orders h LEFT JOIN v ON h.OrderID = v.OrderID
  GROUP BY h.CustomerID HAVING max({_ORDER_DAY}) IS NOT NULL
)
SELECT CustomerID, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, CustomerID) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, CustomerID) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, CustomerID) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM b"""

ABC_CLASSIFICATION_SQL = """
WITH r AS (
  SELECT StockItemID, CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,2)) AS revenue
  FROM sales_orderlines WHERE UnitPrice IS NOT NULL GROUP BY 1
), c AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, StockItemID) AS p,
         CAST(sum(revenue) OVER (ORDER BY revenue DESC, StockItemID ROWS UNBOUNDED PRECEDING) AS DOUBLE)
           / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share
  FROM r
)
SELECT StockItemID, revenue, cumulative_share,
       CASE WHEN p = 1 OR cumulative_share <= 0.8 THEN 'A'
            WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM c"""

BASKET_ITEM_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT OrderID, StockItemID FROM sales_orderlines WHERE StockItemID IS NOT NULL)
SELECT x.StockItemID AS item_a, y.StockItemID AS item_b, count(*) AS orders
FROM b x JOIN b y ON x.OrderID = y.OrderID AND x.StockItemID < y.StockItemID
GROUP BY 1, 2 HAVING count(*) >= 3"""

HEAD_OFFICE_ROLLUP_SQL = """
WITH v AS (SELECT OrderID, sum(Quantity * UnitPrice) AS v FROM sales_orderlines GROUP BY 1),
o AS (
  SELECT c.BillToCustomerID, count(*) AS orders, sum(v.v) AS rev
  FROM sales_orders h JOIN sales_customers c ON h.CustomerID = c.CustomerID
  LEFT JOIN v ON h.OrderID = v.OrderID GROUP BY 1
), k AS (SELECT BillToCustomerID, count(*) AS customers FROM sales_customers GROUP BY 1)
SELECT k.BillToCustomerID, k.customers, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.rev, 0) AS DECIMAL(38,2)) AS revenue
FROM k LEFT JOIN o ON k.BillToCustomerID = o.BillToCustomerID"""
