"""Forecasts and plans built on the order history.

* :func:`demand_forecast` - weekly units per item after the snapshot, by
  simple exponential smoothing of the weekly series.
* :func:`predict_receipt_dates` - when open purchase lines will arrive,
  learned from how late received lines of the same supplier and item were.
* :func:`item_demand_clusters` - items grouped by the shape of their weekly
  demand with k-means.
* :func:`replenishment_plan` - day-by-day purchase orders per item, placed a
  lead time ahead, that keep projected stock at or above the reorder level.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import days_between, parse_iso_date, week_start
from stockflow.functions.dates import as_date
from stockflow.operators.orders import open_purchase_lines, open_sales_lines
from stockflow.operators.sales import _dated_lines
from stockflow.session import cut_lineage

SNAPSHOT_DAY = dt.date(2016, 5, 31)


def weekly_series(so_lines: DataFrame, so_headers: DataFrame) -> DataFrame:
    """``(StockItemID, week_start, units)`` for weeks with at least one line."""
    return _dated_lines(so_lines, so_headers) \
        .groupBy("StockItemID", week_start("OrderDay").alias("week_start")) \
        .agg(F.sum("Quantity").cast("double").alias("units"))


def last_full_week(as_of=SNAPSHOT_DAY) -> dt.date:
    """Monday of the last week that ends on or before ``as_of``."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    monday = day - dt.timedelta(days=day.weekday())
    return monday if day.weekday() == 6 else monday - dt.timedelta(days=7)


def demand_forecast(so_lines: DataFrame, so_headers: DataFrame, as_of=SNAPSHOT_DAY,
                    horizon_weeks: int = 8, alpha: float = 0.3) -> DataFrame:
    """Forecast weekly units per item for ``horizon_weeks`` weeks after ``as_of``.

    Forecast weeks start on the first Monday after ``as_of``.  Simple exponential smoothing over the item's weekly series, from its
    first ordering week to the last full week before ``as_of``, with weeks
    without orders counted as zero.  Its closed form is a weighted sum,
    ``S = (1-a)^(n-1) y_1 + sum_{t>=2} a (1-a)^(n-t) y_t``, so the whole
    forecast is one grouped aggregate over the weeks that have orders; the
    zero weeks never need to be materialised.
    """
    end = last_full_week(as_of)
    series = weekly_series(so_lines, so_headers).filter(F.col("week_start") <= F.lit(end))
    first = F.min("week_start").over(_by_item())
    t = (F.datediff(F.col("week_start"), first) / 7).cast("int")
    n = (F.datediff(F.lit(end), first) / 7).cast("int") + 1
    decay = 1.0 - alpha
    weight = F.when(t == 0, F.pow(F.lit(decay), n - 1)) \
        .otherwise(F.lit(alpha) * F.pow(F.lit(decay), n - 1 - t))
    level = series.withColumn("_w", weight).groupBy("StockItemID").agg(
        F.sum(F.col("_w") * F.col("units")).alias("forecast_units"),
        F.min("week_start").alias("first_week"),
        F.sum("units").alias("_total"))
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    first_future = day + dt.timedelta(days=7 - day.weekday())
    horizon = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("ahead")
    return level.select("StockItemID", "forecast_units", "first_week", horizon).select(
        "StockItemID",
        F.date_add(F.lit(first_future), (F.col("ahead") - 1) * 7).alias("week_start"),
        F.col("ahead").cast("int").alias("weeks_ahead"),
        F.col("forecast_units").cast("double").alias("forecast_units"),
        ((F.datediff(F.lit(end), "first_week") / 7).cast("int") + 1).alias("history_weeks"))


def _by_item():
    from pyspark.sql import Window
    return Window.partitionBy("StockItemID")


def received_history(po_lines: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Received lines with supplier, dates and ``slip_days`` (receipt minus promise)."""
    lines = po_lines.select("PurchaseOrderID", "StockItemID",
                            parse_iso_date("LastReceiptDate").alias("ReceiptDate")) \
        .filter(F.col("ReceiptDate").isNotNull())
    headers = po_headers.select("PurchaseOrderID", "SupplierID", "OrderDate",
                                "ExpectedDeliveryDate")
    return lines.join(headers, "PurchaseOrderID", "inner").select(
        "SupplierID", "StockItemID", "OrderDate", "ExpectedDeliveryDate", "ReceiptDate",
        days_between("ReceiptDate", "ExpectedDeliveryDate").alias("slip_days"),
        days_between("ReceiptDate", "OrderDate").alias("lead_days"))


def predict_receipt_dates(history: DataFrame, targets: DataFrame, items: DataFrame,
                          prior_lines: float = 5.0, as_of=None) -> DataFrame:
    """Predict a receipt date for each target purchase line.

    ``targets`` needs ``PurchaseOrderLineID, PurchaseOrderID, StockItemID,
    SupplierID, OrderDate, ExpectedDeliveryDate``.  The median slip past the
    promised date is learned per supplier and item, per supplier and over all
    received lines.  Each is blended with the wider one by its number of
    lines, the wider one counting as ``prior_lines`` lines.  Lines without a
    promised date are dated by the order date plus a lead, blended likewise
    from the supplier's median and the item's stated lead time.

    With ``as_of``, the targets are still open on that day.  A prediction up to
    that day is replaced by the median over the received lines that were later
    than the line is already, and at least by the next day.
    """
    def med(c):
        return F.percentile_approx(c, 0.5, 10000)

    by_pair = history.groupBy("SupplierID", "StockItemID").agg(
        med("slip_days").alias("_slip_pair"), F.count("slip_days").alias("_n_pair"))
    by_supplier = history.groupBy("SupplierID").agg(
        med("slip_days").alias("_slip_sup"), F.count("slip_days").alias("_n_sup"),
        med("lead_days").alias("_lead_sup"), F.count("lead_days").alias("_n_lead"))
    # One row per day of slip, however many lines were received.
    slips = history.filter(F.col("slip_days").isNotNull()).groupBy("slip_days").agg(F.count(F.lit(1)).alias("_n"))
    overall = history.agg(med("slip_days")).first()[0] or 0

    def blend(value, n, wider):
        return F.coalesce((value * n + prior_lines * wider) / (n + prior_lines), wider)

    t = targets.join(by_pair, ["SupplierID", "StockItemID"], "left") \
        .join(by_supplier, "SupplierID", "left") \
        .join(items.select("StockItemID", "LeadTimeDays"), "StockItemID", "left")
    slip = blend(F.col("_slip_pair"), F.col("_n_pair"),
                 blend(F.col("_slip_sup"), F.col("_n_sup"), F.lit(float(overall))))
    lead = blend(F.col("_lead_sup"), F.col("_n_lead"), F.coalesce(F.col("LeadTimeDays").cast("double"), F.col("_lead_sup").cast("double")))
    promised = F.col("ExpectedDeliveryDate").isNotNull()
    t = t.withColumn("_date", F.when(promised, F.date_add("ExpectedDeliveryDate", F.round(slip).cast("int")))
                     .otherwise(F.date_add("OrderDate", F.round(lead).cast("int")))) \
        .withColumn("basis", F.when(promised, "promised_date").when(F.col("_date").isNotNull(), "order_date"))
    if as_of is not None:
        day = as_date(as_of)
        late = F.datediff(day, "ExpectedDeliveryDate")
        # One row for each number of days, so one task can go through them from the longest slip down.
        delays = t.filter(promised & (F.col("_date") <= day)).select(late.alias("_late")).distinct()
        marks = slips.select("slip_days", "_n", F.col("slip_days").alias("_at"), F.lit(None).cast("int").alias("_late")).unionByName(
            delays.select(F.lit(None).cast("int").alias("slip_days"), F.lit(0).cast("bigint").alias("_n"), F.col("_late").alias("_at"), "_late"))
        above = Window.partitionBy(F.lit(0)).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
        longer = marks.withColumn("_slip_late", F.percentile("slip_days", F.lit(0.5), F.col("_n")).over(above)) \
            .where("_late is not null").select("_late", "_slip_late")
        t = t.withColumn("_late", late).join(longer, "_late", "left")
        overdue = F.greatest(F.date_add(day, 1), F.date_add("ExpectedDeliveryDate", F.ceil("_slip_late").cast("int")))
        t = t.withColumn("basis", F.when(F.col("_date") <= day, "overdue").otherwise(F.col("basis"))) \
            .withColumn("_date", F.when(F.col("_date") <= day, overdue).otherwise(F.col("_date")))
    return t.select(
        "PurchaseOrderLineID", "PurchaseOrderID", "SupplierID", "StockItemID", "OrderDate",
        "ExpectedDeliveryDate", F.col("_date").alias("predicted_receipt_date"),
        days_between(F.col("_date"), "OrderDate").cast("int").alias("predicted_lead_days"), "basis")


def receipt_date_prediction(po_lines: DataFrame, po_headers: DataFrame,
                            items: DataFrame, as_of=SNAPSHOT_DAY) -> DataFrame:
    """Predicted receipt dates, after ``as_of``, for every open purchase line with a header."""
    open_lines = open_purchase_lines(po_lines, po_headers).select(
        "PurchaseOrderLineID", "PurchaseOrderID", "StockItemID")
    targets = open_lines.join(po_headers.select("PurchaseOrderID", "SupplierID", "OrderDate",
                                                "ExpectedDeliveryDate"),
                              "PurchaseOrderID", "inner")
    return predict_receipt_dates(received_history(po_lines, po_headers), targets, items, as_of=as_of)


def item_demand_clusters(so_lines: DataFrame, so_headers: DataFrame, as_of=SNAPSHOT_DAY,
                         k: int = 4, seed: int = 42, max_iter: int = 200) -> DataFrame:
    """Cluster all items with order lines by the shape of their weekly demand.

    Each item's weekly units (zero for weeks without orders), from the first
    week of any order to the last full week before ``as_of``, form a vector,
    scaled to unit length so that the pattern, not the volume, decides.  Items
    without demand in that time have a zero vector.  Spark ML's k-means
    refines the centres in distributed passes; a warning tells if they still
    moved after ``max_iter`` passes.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector, vector_to_array

    end = last_full_week(as_of)
    series = weekly_series(so_lines, so_headers).filter(F.col("week_start") <= F.lit(end))
    start = series.agg(F.min("week_start")).first()[0] or end
    weeks = (end - start).days // 7 + 1
    idx = (F.datediff(F.col("week_start"), F.lit(start)) / 7).cast("int")
    # One entry per item and week, so the map per item is bounded by the calendar.
    per_item = series.groupBy("StockItemID").agg(
        F.map_from_entries(F.collect_list(F.struct(idx, F.col("units")))).alias("_m"),
        F.sum("units").alias("total_units"))
    every = so_lines.filter(F.col("StockItemID").isNotNull()).select("StockItemID").distinct()
    dense = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)),
                        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0.0)))
    raw = every.join(per_item, "StockItemID", "left").select(
        "StockItemID", F.coalesce("total_units", F.lit(0.0)).alias("total_units"), array_to_vector(dense).alias("_raw"))
    # Materialise the features: k-means passes over them many times.
    features = cut_lineage(Normalizer(inputCol="_raw", outputCol="features", p=2.0).transform(raw))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"the cluster centres still moved after {max_iter} passes", stacklevel=2)
    centres = model.clusterCenters()
    scored = model.transform(features)
    arr = scored.select("StockItemID", "cluster", "total_units",
                        vector_to_array("features").alias("_f"))
    # k centres: a table whose size is fixed by k, safe to broadcast.
    centre_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centres)]
    centre_df = features.sparkSession.createDataFrame(centre_rows, "cluster int, _c array<double>")
    dist = F.sqrt(F.aggregate(F.zip_with("_f", "_c", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return arr.join(F.broadcast(centre_df), "cluster", "inner").select(
        "StockItemID", F.col("cluster").cast("int").alias("cluster"),
        F.col("total_units").cast("double").alias("total_units"),
        dist.alias("distance_to_centre"))


def replenishment_plan(holdings: DataFrame, items: DataFrame, so_lines: DataFrame,
                       so_headers: DataFrame, po_lines: DataFrame, po_headers: DataFrame,
                       as_of=SNAPSHOT_DAY, horizon_days: int = 42) -> DataFrame:
    """Purchase orders to place, day by day, over the next ``horizon_days`` days.

    An order placed today arrives after the item's lead time, so each day looks
    at the stock projected for that arrival day: stock on hand, plus open and
    planned purchases, minus demand.  If it is below the reorder level, whole
    outer packs that lift it to the target level are ordered.  Demand of a day
    is what is booked for it, or a seventh of the item's weekly forecast if that
    is more.  Open purchases already overdue, or without a date, count from the
    first day.  Stock can fall below the level only before the first order could
    arrive.

    ``position_before`` is the projected stock that led to the order.  Open
    lines are summed per item and day first, so an item's walk reads one entry
    per day, whatever its order volume.
    """
    def day_number(day):
        return F.greatest(F.datediff(day, as_date(as_of)), F.lit(1))

    booked = open_sales_lines(so_lines, so_headers, as_of).select(
        "StockItemID", day_number("InventoryImpactDate").alias("day"),
        F.col("Quantity").cast("double").alias("booked"), F.lit(0.0).alias("due"))
    due = open_purchase_lines(po_lines, po_headers).join(
        items.select("StockItemID", "QuantityPerOuter"), "StockItemID", "inner").select(
        "StockItemID", F.coalesce(day_number("ExpectedDeliveryDate"), F.lit(1)).alias("day"),
        F.lit(0.0).alias("booked"), (F.col("Quantity") * F.col("QuantityPerOuter")).cast("double").alias("due"))
    flows = booked.unionByName(due).groupBy("StockItemID", "day").agg(F.sum("booked").alias("booked"), F.sum("due").alias("due")) \
        .groupBy("StockItemID").agg(F.map_from_entries(F.collect_list(F.struct("day", F.struct("booked", "due")))).alias("_flows"))
    weekly = demand_forecast(so_lines, so_headers, as_of, horizon_weeks=1).select("StockItemID", "forecast_units")
    stock = holdings.select("StockItemID", "QuantityOnHand", "ReorderLevel", "TargetStockLevel") \
        .join(items.select("StockItemID", F.greatest("QuantityPerOuter", F.lit(1)).alias("_per"),
                           F.greatest("LeadTimeDays", F.lit(0)).alias("_lead")), "StockItemID", "inner") \
        .join(flows, "StockItemID", "left").join(weekly, "StockItemID", "left") \
        .withColumn("_daily", F.greatest(F.coalesce("forecast_units", F.lit(0.0)), F.lit(0.0)) / 7)

    def change(day):
        flow = F.try_element_at("_flows", day)
        return F.coalesce(flow["due"], F.lit(0.0)) + F.least(F.coalesce(flow["booked"], F.lit(0.0)), -F.col("_daily"))

    def walk(state, day):
        projected = state["stock"] + change(F.col("_lead") + day)
        short = F.coalesce(projected < F.col("ReorderLevel"), F.lit(False))
        outers = F.greatest(F.ceil((F.col("TargetStockLevel") - projected) / F.col("_per")), F.lit(1).cast("long"))
        order = F.struct(day.alias("day"), outers.alias("outers"), F.floor(projected).alias("position"))
        return F.struct(F.when(short, projected + outers * F.col("_per")).otherwise(projected).alias("stock"),
                        F.when(short, F.concat(state["orders"], F.array(order))).otherwise(state["orders"]).alias("orders"))

    days = F.sequence(F.lit(1), F.lit(horizon_days))
    before = F.aggregate(F.slice(F.sequence(F.lit(0), F.col("_lead")), F.lit(2), F.col("_lead")),
                         F.col("QuantityOnHand").cast("double"), lambda total, day: total + change(day))
    none = F.array().cast("array<struct<day:int,outers:bigint,position:bigint>>")
    orders = F.aggregate(days, F.struct(F.col("_before").alias("stock"), none.alias("orders")), walk, lambda state: state["orders"])
    placed = stock.withColumn("_before", before).select("*", F.explode(orders).alias("o"))
    ordered = F.date_add(as_date(as_of), F.col("o.day"))
    return placed.select(
        "StockItemID", ordered.alias("order_date"), F.date_add(ordered, F.col("_lead")).alias("arrival_date"),
        F.col("o.outers").alias("order_outers"), (F.col("o.outers") * F.col("_per")).alias("order_units"),
        F.col("o.position").alias("position_before"), "ReorderLevel", "TargetStockLevel")
