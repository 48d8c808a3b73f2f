"""Past stock movements: current versions, labels, summaries and checks.

The movement feed delivers rows in arrival order.  A movement may arrive
twice as an exact copy, or again later as a correction with a later
``LastEditedWhen``; the latest edit is the valid one.  Most reports here
work on the *current versions*: one row per ``StockItemTransactionID``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import as_date, month_start

SNAPSHOT_DAY = dt.date(2016, 5, 31)
ISSUE_TYPE = 10  # a stock issue to a customer

MOVEMENT_COLUMNS = [
    "StockItemTransactionID", "StockItemID", "TransactionTypeID", "CustomerID",
    "InvoiceID", "SupplierID", "PurchaseOrderID", "TransactionOccurredWhen",
    "Quantity", "LastEditedWhen",
]


def current_versions(movements: DataFrame, key: str = "StockItemTransactionID",
                     version: str = "LastEditedWhen",
                     columns: list[str] | None = None) -> DataFrame:
    """The latest edit of each movement; exact repeats collapse to one row.

    A grouped ``max_by`` rather than a window: the aggregate is partial, so
    repeats are dropped on the map side before the shuffle.  ``columns``
    limits the output (and so the scan) to the columns a report needs;
    Spark cannot prune fields packed into the aggregate's struct itself.
    """
    keep = columns or [c for c in movements.columns if c not in (key, version)]
    cols = [c for c in keep if c not in (key, version)] + [version]
    latest = movements.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    out = latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
    return out.select(*[c for c in movements.columns if c in out.columns])


def enriched_movements(movements: DataFrame, items: DataFrame, types: DataFrame,
                       customers: DataFrame, suppliers: DataFrame,
                       invoices: DataFrame | None = None,
                       purchase_orders: DataFrame | None = None) -> DataFrame:
    """Every movement, repeats included, with item, type, customer and supplier names.

    Each lookup is narrowed to its key and name before the left join.
    Invoices and purchase orders add no columns; they are joined only when
    passed, and then only on their distinct keys so they never multiply rows.
    """
    out = movements
    lookups = [
        (items, "StockItemID", "StockItemName"),
        (types, "TransactionTypeID", "TransactionTypeName"),
        (customers, "CustomerID", "CustomerName"),
        (suppliers, "SupplierID", "SupplierName"),
    ]
    for table, key, name in lookups:
        out = out.join(table.select(key, name), key, "left")
    for table, key in ((invoices, "InvoiceID"), (purchase_orders, "PurchaseOrderID")):
        if table is not None:
            out = out.join(table.select(key).distinct(), key, "left")
    return out.select(
        "StockItemTransactionID", "StockItemID", "StockItemName", "TransactionTypeID",
        "TransactionTypeName", "CustomerID", "CustomerName", "InvoiceID", "SupplierID",
        "SupplierName", "PurchaseOrderID", "TransactionOccurredWhen", "Quantity")


def movement_type_summary(current: DataFrame, types: DataFrame) -> DataFrame:
    """Movements and signed quantity per transaction type and month."""
    agg = current.groupBy("TransactionTypeID",
                          month_start("TransactionOccurredWhen").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"))
    return agg.join(types.select("TransactionTypeID", "TransactionTypeName"),
                    "TransactionTypeID", "left").select(
        "TransactionTypeID", "month", "TransactionTypeName", "movements", "total_quantity")


def daily_item_movements(current: DataFrame) -> DataFrame:
    """Units issued, received and net per item and day."""
    q = F.col("Quantity")
    return current.groupBy("StockItemID",
                           F.to_date("TransactionOccurredWhen").alias("day")).agg(
        F.count(F.lit(1)).alias("movements"),
        (-F.coalesce(F.sum(F.when(q < 0, q)), F.lit(0))).cast("bigint").alias("out_units"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("in_units"),
        F.sum(q).cast("bigint").alias("net_units"))


def stock_history_by_day(current: DataFrame, holdings: DataFrame,
                         as_of=SNAPSHOT_DAY) -> DataFrame:
    """End-of-day stock per item and movement day, worked back from the snapshot.

    Movements are summed per item and day first; the backwards running sum
    then runs over at most one row per day, so a busy item costs no more
    than a quiet one.
    """
    from pyspark.sql import Window

    held = holdings.select("StockItemID", "QuantityOnHand")
    daily = current.select("StockItemID", F.to_date("TransactionOccurredWhen").alias("day"),
                           "Quantity") \
        .filter(F.col("day") <= as_date(as_of)) \
        .join(held.select("StockItemID"), "StockItemID", "left_semi") \
        .groupBy("StockItemID", "day").agg(F.sum("Quantity").cast("bigint").alias("day_net"))
    # Quantities dated after a day = the item's total minus the running sum
    # up to that day; both frames are evaluated in one linear pass, unlike a
    # "following" frame, which re-aggregates the rest of the partition per row.
    by_item = Window.partitionBy("StockItemID")
    upto = by_item.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum("day_net").over(by_item) - F.sum("day_net").over(upto)
    return daily.withColumn("_after", after) \
        .join(held, "StockItemID", "inner").select(
            "StockItemID", "day", "day_net",
            (F.col("QuantityOnHand").cast("bigint") - F.col("_after")).alias("closing_quantity"))


def _delay_micros(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def late_arrival_report(movements: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Rows, rows over a day late, and the worst delay per arrival day."""
    delay = _delay_micros("TransactionOccurredWhen", "LastEditedWhen")
    return movements.select(F.to_date("LastEditedWhen").alias("arrival_day"),
                            delay.alias("_delay")) \
        .groupBy("arrival_day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > late_after_hours * 3_600_000_000, 1)).alias("late_rows"),
            (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def duplicate_movement_report(movements: DataFrame) -> DataFrame:
    """Movement keys that arrived more than once: re-sends versus corrections."""
    return movements.groupBy("StockItemTransactionID").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("LastEditedWhen").alias("versions"),
        (F.countDistinct("Quantity") > 1).alias("quantity_changed"),
        F.min("LastEditedWhen").alias("first_edited"),
        F.max("LastEditedWhen").alias("last_edited"),
    ).filter(F.col("copies") > 1).select(
        "StockItemTransactionID", "copies", "versions",
        (F.col("copies") - F.col("versions")).alias("exact_repeats"),
        "quantity_changed", "first_edited", "last_edited")


def invoice_movement_mismatch(current: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customer-side movements whose invoice is missing, unknown or mismatched."""
    inv = invoices.select("InvoiceID", F.col("CustomerID").alias("invoice_customer_id"),
                          F.lit(True).alias("_found"))
    rows = current.filter(F.col("CustomerID").isNotNull()) \
        .select("StockItemTransactionID", "InvoiceID", "CustomerID") \
        .join(inv, "InvoiceID", "left")
    problem = F.when(F.col("InvoiceID").isNull(), "missing_invoice") \
        .when(F.col("_found").isNull(), "unknown_invoice") \
        .when(~F.col("invoice_customer_id").eqNullSafe(F.col("CustomerID")), "customer_mismatch")
    return rows.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "StockItemTransactionID", "problem", "InvoiceID", "CustomerID", "invoice_customer_id")


def days_of_cover(current: DataFrame, holdings: DataFrame, as_of=SNAPSHOT_DAY,
                  window_days: int = 90) -> DataFrame:
    """Days each item's stock lasts at its average daily issue rate."""
    start = F.date_sub(as_date(as_of), window_days - 1)
    day = F.to_date("TransactionOccurredWhen")
    issued = current.filter((F.col("TransactionTypeID") == ISSUE_TYPE)
                            & (day >= start) & (day <= as_date(as_of))) \
        .groupBy("StockItemID").agg((-F.sum("Quantity")).cast("bigint").alias("_issued"))
    rate = F.col("issued_units") / F.lit(float(window_days))
    return holdings.select("StockItemID", "QuantityOnHand") \
        .join(issued, "StockItemID", "left") \
        .withColumn("issued_units", F.coalesce(F.col("_issued"), F.lit(0).cast("bigint"))) \
        .withColumn("avg_daily_issue", rate.cast("double")) \
        .select("StockItemID", "QuantityOnHand", "issued_units", "avg_daily_issue",
                F.when(F.col("avg_daily_issue") != 0,
                       F.col("QuantityOnHand") / F.col("avg_daily_issue"))
                 .cast("double").alias("days_of_cover"))


def slow_moving_items(current: DataFrame, holdings: DataFrame, as_of=SNAPSHOT_DAY,
                      idle_days: int = 180) -> DataFrame:
    """Stocked items not issued for ``idle_days`` days, and their value.

    An issue dated from ``as_of - idle_days`` through ``as_of`` (both
    included) counts as recent.
    """
    start = F.date_sub(as_date(as_of), idle_days)
    day = F.to_date("TransactionOccurredWhen")
    issues = current.filter(F.col("TransactionTypeID") == ISSUE_TYPE).groupBy("StockItemID").agg(
        F.max(day).alias("last_issue_date"),
        F.count(F.when((day >= start) & (day <= as_date(as_of)), 1)).alias("_recent"))
    return holdings.filter(F.col("QuantityOnHand") > 0) \
        .select("StockItemID", "QuantityOnHand", "LastCostPrice") \
        .join(issues, "StockItemID", "left") \
        .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
            "StockItemID", "QuantityOnHand", "last_issue_date",
            (F.col("QuantityOnHand") * F.col("LastCostPrice")).cast("decimal(38,2)")
            .alias("stock_value"))


def approx_distinct_customers_per_item(movements: DataFrame, log_cells: int = 14) -> DataFrame:
    """Estimated distinct customers per item with a HyperLogLog sketch.

    A sketch lists the few customers of a small item and grows to at most
    ``2 ** log_cells`` cells; sketches are merged map-side before the shuffle.
    """
    return movements.filter(F.col("CustomerID").isNotNull()).groupBy("StockItemID").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", log_cells)).cast("double").alias("approx_customers"))


def closed_month_restatements(movements: DataFrame) -> DataFrame:
    """Items and months whose movements add up to something else than when the month was closed.

    A month closes as the next one begins.  What was known then are the rows edited before.
    A row counts at the close of its month if it is the latest of its movement by then, and now if it is the
    latest of all; a correction that moves a movement to another item or month changes both.
    ``late_units`` are today's units of movements of which nothing was known at the close.
    """
    movement = Window.partitionBy("StockItemTransactionID")
    month = month_start("TransactionOccurredWhen")
    closed = F.add_months("month", 1).cast("timestamp_ntz")
    # Copies of a row follow each other; only the last of them has a later row, or none, after it.
    rows = movements.select(
        "StockItemID", month.alias("month"), F.col("Quantity").cast("bigint").alias("Quantity"), F.col("LastEditedWhen").alias("edited"),
        F.lead("LastEditedWhen").over(movement.orderBy("LastEditedWhen")).alias("replaced"),
        F.min("LastEditedWhen").over(movement).alias("known")).withColumn("closed", closed)
    latest = F.col("replaced").isNull()

    def units(counts):
        return F.sum(F.when(counts, F.col("Quantity")).otherwise(0))
    return rows.groupBy("StockItemID", "month").agg(
        units((F.col("edited") < F.col("closed")) & (latest | (F.col("replaced") >= F.col("closed")))).alias("units_at_close"),
        units(latest).alias("units_now"),
        units(latest & (F.col("known") >= F.col("closed"))).alias("late_units")).where("units_at_close <> units_now")


# Reference SQL (DuckDB dialect); tests compare the operators above with it.
_CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY StockItemTransactionID ORDER BY LastEditedWhen DESC) AS rn
    FROM warehouse_stockitemtransactions) WHERE rn = 1
)
"""

MOVEMENT_CURRENT_VERSIONS_SQL = _CURRENT_SQL + """
SELECT StockItemTransactionID, StockItemID, TransactionTypeID, CustomerID, InvoiceID, SupplierID,
       PurchaseOrderID, TransactionOccurredWhen, Quantity, LastEditedWhen FROM cur"""

MOVEMENT_TYPE_SUMMARY_SQL = _CURRENT_SQL + """
SELECT cur.TransactionTypeID, CAST(date_trunc('month', TransactionOccurredWhen) AS DATE) AS month,
       any_value(tt.TransactionTypeName) AS TransactionTypeName, count(*) AS movements,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM cur LEFT JOIN application_transactiontypes tt ON cur.TransactionTypeID = tt.TransactionTypeID
GROUP BY 1, 2"""

DAILY_ITEM_MOVEMENTS_SQL = _CURRENT_SQL + """
SELECT StockItemID, CAST(TransactionOccurredWhen AS DATE) AS day, count(*) AS movements,
       CAST(-coalesce(sum(Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS out_units,
       CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS in_units,
       CAST(sum(Quantity) AS BIGINT) AS net_units
FROM cur GROUP BY 1, 2"""

STOCK_HISTORY_BY_DAY_SQL = _CURRENT_SQL + """
, d AS (
  SELECT StockItemID, CAST(TransactionOccurredWhen AS DATE) AS day, CAST(sum(Quantity) AS BIGINT) AS day_net
  FROM cur
  WHERE CAST(TransactionOccurredWhen AS DATE) <= DATE '2016-05-31'
    AND StockItemID IN (SELECT StockItemID FROM warehouse_stockitemholdings)
  GROUP BY 1, 2
)
SELECT d.StockItemID, d.day, d.day_net,
       CAST(h.QuantityOnHand - coalesce(sum(d.day_net) OVER (PARTITION BY d.StockItemID ORDER BY d.day
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS BIGINT) AS closing_quantity
FROM d JOIN warehouse_stockitemholdings h ON d.StockItemID = h.StockItemID"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(LastEditedWhen AS DATE) AS arrival_day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(LastEditedWhen) - epoch_us(TransactionOccurredWhen) > 86400000000) AS late_rows,
       max(epoch_us(LastEditedWhen) - epoch_us(TransactionOccurredWhen)) / 3600000000.0 AS max_delay_hours
FROM warehouse_stockitemtransactions GROUP BY 1"""

DUPLICATE_MOVEMENT_REPORT_SQL = """
SELECT StockItemTransactionID, count(*) AS copies, count(DISTINCT LastEditedWhen) AS versions,
       count(*) - count(DISTINCT LastEditedWhen) AS exact_repeats,
       count(DISTINCT Quantity) > 1 AS quantity_changed,
       min(LastEditedWhen) AS first_edited, max(LastEditedWhen) AS last_edited
FROM warehouse_stockitemtransactions GROUP BY 1 HAVING count(*) > 1"""

INVOICE_MOVEMENT_MISMATCH_SQL = _CURRENT_SQL + """
SELECT * FROM (
  SELECT cur.StockItemTransactionID,
         CASE WHEN cur.InvoiceID IS NULL THEN 'missing_invoice'
              WHEN i.InvoiceID IS NULL THEN 'unknown_invoice'
              WHEN i.CustomerID IS DISTINCT FROM cur.CustomerID THEN 'customer_mismatch' END AS problem,
         cur.InvoiceID, cur.CustomerID, i.CustomerID AS invoice_customer_id
  FROM cur LEFT JOIN sales_invoices i ON cur.InvoiceID = i.InvoiceID
  WHERE cur.CustomerID IS NOT NULL
) WHERE problem IS NOT NULL"""

DAYS_OF_COVER_SQL = _CURRENT_SQL + """
, iss AS (
  SELECT StockItemID, -sum(Quantity) AS issued FROM cur
  WHERE TransactionTypeID = 10
    AND CAST(TransactionOccurredWhen AS DATE) BETWEEN DATE '2016-03-03' AND DATE '2016-05-31'
  GROUP BY 1
)
SELECT h.StockItemID, h.QuantityOnHand, CAST(coalesce(iss.issued, 0) AS BIGINT) AS issued_units,
       coalesce(iss.issued, 0) / 90.0 AS avg_daily_issue,
       CASE WHEN coalesce(iss.issued, 0) <> 0 THEN h.QuantityOnHand / (iss.issued / 90.0) END AS days_of_cover
FROM warehouse_stockitemholdings h LEFT JOIN iss ON h.StockItemID = iss.StockItemID"""

SLOW_MOVING_ITEMS_SQL = _CURRENT_SQL + """
, iss AS (
  SELECT StockItemID, max(CAST(TransactionOccurredWhen AS DATE)) AS last_issue_date,
         count(*) FILTER (WHERE CAST(TransactionOccurredWhen AS DATE) BETWEEN DATE '2015-12-03' AND DATE '2016-05-31') AS recent
  FROM cur WHERE TransactionTypeID = 10 GROUP BY 1
)
SELECT h.StockItemID, h.QuantityOnHand, iss.last_issue_date,
       CAST(h.QuantityOnHand * h.LastCostPrice AS DECIMAL(38,2)) AS stock_value
FROM warehouse_stockitemholdings h LEFT JOIN iss ON h.StockItemID = iss.StockItemID
WHERE h.QuantityOnHand > 0 AND coalesce(iss.recent, 0) = 0"""


def cover_below_lead_time(cover: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose stock runs out, at the recent issue rate, within the lead time.

    Takes :func:`days_of_cover` output; items with no recent issues have no
    cover figure and are not listed.  ``gap_days`` is the lead time minus the
    days of cover: how long the item would be out of stock if ordered today.
    """
    return cover.filter(F.col("days_of_cover").isNotNull()) \
        .join(items.select("StockItemID", "SupplierID", "LeadTimeDays"), "StockItemID", "inner") \
        .filter(F.col("days_of_cover") < F.col("LeadTimeDays")).select(
            "StockItemID", "SupplierID", "QuantityOnHand", "avg_daily_issue", "days_of_cover",
            "LeadTimeDays",
            (F.col("LeadTimeDays") - F.col("days_of_cover")).alias("gap_days"))


COVER_BELOW_LEAD_TIME_SQL = _CURRENT_SQL + """
, iss AS (
  SELECT StockItemID, -sum(Quantity) AS issued FROM cur
  WHERE TransactionTypeID = 10
    AND CAST(TransactionOccurredWhen AS DATE) BETWEEN DATE '2016-03-03' AND DATE '2016-05-31'
  GROUP BY 1
), c AS (
  SELECT h.StockItemID, h.QuantityOnHand, iss.issued / 90.0 AS avg_daily_issue,
         h.QuantityOnHand / (iss.issued / 90.0) AS days_of_cover
  FROM warehouse_stockitemholdings h JOIN iss ON h.StockItemID = iss.StockItemID
  WHERE iss.issued <> 0
)
SELECT c.StockItemID, s.SupplierID, c.QuantityOnHand, c.avg_daily_issue, c.days_of_cover,
       s.LeadTimeDays, s.LeadTimeDays - c.days_of_cover AS gap_days
FROM c JOIN warehouse_stockitems s ON c.StockItemID = s.StockItemID
WHERE c.days_of_cover < s.LeadTimeDays"""


def stock_turnover(current: DataFrame, holdings: DataFrame, as_of=SNAPSHOT_DAY,
                   window_days: int = 365) -> DataFrame:
    """Stock turns per item over the last ``window_days`` days.

    ``issued_units`` is minus the sum of issue quantities dated in the window.
    ``avg_on_hand`` is the mean end-of-day stock over the window's days, with
    stock reconstructed from the snapshot back through the movements (as in
    :func:`stock_history_by_day`) and held constant between movement days;
    before an item's first movement its stock is that movement's opening
    level.  ``turnover`` is issued units over average stock (null unless the
    average is positive) and ``days_on_hand`` the window length over it.

    Everything runs on one row per item and movement day, so a busy item
    costs no more than a quiet one.
    """
    from pyspark.sql import Window

    end = as_date(as_of)
    start = F.date_sub(end, window_days - 1)
    history = stock_history_by_day(current, holdings, as_of)
    by_item = Window.partitionBy("StockItemID").orderBy("day")
    seg = history.withColumn("_next", F.lead("day").over(by_item)).withColumn(
        "_first", F.lag("day").over(by_item).isNull())
    seg_end = F.least(F.coalesce(F.date_sub("_next", 1), end), end)
    seg_start = F.greatest(F.col("day"), start)
    held_days = F.greatest(F.datediff(seg_end, seg_start) + 1, F.lit(0))
    before_days = F.when(F.col("_first"),
                         F.greatest(F.datediff(F.col("day"), start), F.lit(0))).otherwise(0)
    opening = F.col("closing_quantity") - F.col("day_net")
    weighted = seg.select(
        "StockItemID",
        (F.col("closing_quantity") * held_days + opening * before_days).alias("_stock_days"))
    stock = weighted.groupBy("StockItemID").agg(F.sum("_stock_days").alias("_stock_days"))
    day = F.to_date("TransactionOccurredWhen")
    issued = current.filter((F.col("TransactionTypeID") == ISSUE_TYPE)
                            & (day >= start) & (day <= end)) \
        .groupBy("StockItemID").agg((-F.sum("Quantity")).cast("bigint").alias("_issued"))
    base = holdings.select("StockItemID", "QuantityOnHand") \
        .join(stock, "StockItemID", "left").join(issued, "StockItemID", "left")
    # Items without any movement held their snapshot stock all along.
    avg = (F.coalesce(F.col("_stock_days"),
                      F.col("QuantityOnHand").cast("bigint") * window_days)
           / F.lit(float(window_days)))
    out = base.select(
        "StockItemID",
        F.coalesce(F.col("_issued"), F.lit(0).cast("bigint")).alias("issued_units"),
        avg.cast("double").alias("avg_on_hand"))
    turnover = F.when(F.col("avg_on_hand") > 0, F.col("issued_units") / F.col("avg_on_hand"))
    return out.withColumn("turnover", turnover.cast("double")).withColumn(
        "days_on_hand",
        F.when(F.col("turnover") > 0, F.lit(float(window_days)) / F.col("turnover")))

CLOSED_MONTH_RESTATEMENTS_SQL = """
WITH v AS (
  SELECT DISTINCT StockItemTransactionID AS id, StockItemID, Quantity, LastEditedWhen AS edited,
         CAST(date_trunc('month', TransactionOccurredWhen) AS DATE) AS month,
         date_trunc('month', TransactionOccurredWhen) + INTERVAL 1 MONTH AS closed
  FROM warehouse_stockitemtransactions
), at_close AS (
  SELECT v.id, v.month, v.edited FROM v JOIN v k ON k.id = v.id AND k.edited < v.closed
  GROUP BY ALL HAVING max(k.edited) = v.edited
), totals AS (
  SELECT StockItemID, month, Quantity AS before, 0 AS now, 0 AS late FROM v JOIN at_close USING (id, month, edited)
  UNION ALL
  SELECT StockItemID, month, 0, Quantity, CASE WHEN first_known >= closed THEN Quantity ELSE 0 END
  FROM v JOIN (SELECT id, max(edited) AS edited, min(edited) AS first_known FROM v GROUP BY id) USING (id, edited)
)
SELECT StockItemID, month, CAST(sum(before) AS BIGINT) AS units_at_close, CAST(sum(now) AS BIGINT) AS units_now,
       CAST(sum(late) AS BIGINT) AS late_units
FROM totals GROUP BY 1, 2 HAVING sum(before) <> sum(now)"""
