"""Forecast, receipt prediction, clustering and replenishment checks."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from stockflow.operators import planning as PL
from stockflow.plans import planning as PP
from stockflow.sources.tables import Warehouse


def test_smoothing_closed_form_matches_recursion(spark):
    # A made-up weekly series with gaps (zero weeks) for two items.
    end = PL.last_full_week()
    weeks = {1: {0: 10.0, 1: 0.0, 2: 5.0, 5: 7.0}, 2: {0: 4.0}}
    first = {1: end - dt.timedelta(weeks=5), 2: end - dt.timedelta(weeks=2)}
    rows = []
    for item, series in weeks.items():
        for t, units in series.items():
            if units:
                rows.append((len(rows) + 1, item, 1, int(units), first[item] + dt.timedelta(weeks=t)))
    lines = spark.createDataFrame([(r[0], r[1], r[2], r[3]) for r in rows],
                                  "OrderID long, StockItemID long, UnitPrice int, Quantity int") \
        .withColumn("UnitPrice", F.lit(None).cast("decimal(18,2)"))
    headers = spark.createDataFrame([(r[0], r[4].strftime("%d/%m/%Y")) for r in rows],
                                    "OrderID long, OrderDate string")
    got = {r.StockItemID: r.forecast_units
           for r in PL.demand_forecast(lines, headers, alpha=0.3).filter("weeks_ahead = 1").collect()}
    for item, series in weeks.items():
        n = max(series) + 1 if item == 1 else 3
        level = None
        for t in range(n):
            y = series.get(t, 0.0)
            level = y if level is None else 0.3 * y + 0.7 * level
        assert math.isclose(got[item], level, rel_tol=1e-9)


def test_forecast_covers_every_item_and_week(spark, sf001):
    fc = PP.demand_forecast(spark, sf001)
    assert fc.groupBy("StockItemID").count().filter("count != 8").count() == 0
    assert fc.filter(F.col("week_start") <= F.lit(dt.date(2016, 5, 31))).count() == 0


def test_receipt_prediction_beats_the_promise_on_held_out_lines(spark, sf001):
    w = Warehouse(spark, sf001)
    hist = PL.received_history(w.purchasing_purchaseorderlines, w.purchasing_purchaseorders) \
        .withColumn("PurchaseOrderLineID", F.monotonically_increasing_id()) \
        .withColumn("PurchaseOrderID", F.lit(0).cast("long"))
    cut = F.lit(dt.date(2015, 6, 1))
    train, test = hist.filter(F.col("OrderDate") < cut), hist.filter(F.col("OrderDate") >= cut)
    pred = PL.predict_receipt_dates(train, test.drop("ReceiptDate", "slip_days", "lead_days"),
                                    w.warehouse_stockitems)
    scored = pred.join(test.select("PurchaseOrderLineID", "ReceiptDate"), "PurchaseOrderLineID") \
        .filter(F.col("ExpectedDeliveryDate").isNotNull()).agg(
            F.avg(F.abs(F.datediff("ReceiptDate", "predicted_receipt_date"))).alias("model"),
            F.avg(F.abs(F.datediff("ReceiptDate", "ExpectedDeliveryDate"))).alias("promise")).first()
    assert scored.model < scored.promise


def test_every_open_line_gets_a_prediction(spark, sf001):
    pred = PP.receipt_date_prediction(spark, sf001)
    assert pred.filter(F.col("predicted_receipt_date").isNull()
                       & F.col("ExpectedDeliveryDate").isNotNull()).count() == 0
    assert pred.filter(F.col("predicted_receipt_date") <= F.lit(dt.date(2016, 5, 31))).count() == 0


def test_every_ordered_item_has_a_cluster(spark, sf001):
    res = PP.item_demand_clusters(spark, sf001).collect()
    assert res and len({r.cluster for r in res}) <= 4
    lines = Warehouse(spark, sf001).sales_orderlines
    assert {r.StockItemID for r in res} == {r[0] for r in lines.select("StockItemID").distinct().collect() if r[0] is not None}


def test_replenishment_keeps_position_above_reorder_level(spark):
    # A made-up item: 100 on hand, reorder at 50, target 120, packs of 10,
    # lead 3 days, and sales of 30 units due on three days.
    holdings = spark.createDataFrame([(1, 100, 50, 120)],
                                     "StockItemID long, QuantityOnHand int, ReorderLevel int, TargetStockLevel int")
    items = spark.createDataFrame([(1, 10, 3)], "StockItemID long, QuantityPerOuter int, LeadTimeDays int")
    so = spark.createDataFrame([(1, "31/05/2016", "02/06/2016"), (2, "31/05/2016", "04/06/2016"), (3, "31/05/2016", "06/06/2016")],
                               "OrderID long, OrderDate string, ExpectedDeliveryDate string")
    sl = spark.createDataFrame([(i, i, 1, 30, 1, "NULL") for i in (1, 2, 3)],
                               "OrderLineID long, OrderID long, StockItemID long, Quantity int, UnitPrice int, PickingCompletedWhen string")
    po = spark.createDataFrame([(9, dt.date(2016, 6, 3))], "PurchaseOrderID long, ExpectedDeliveryDate date")
    pl = spark.createDataFrame([(1, 9, 1, 1, "NULL")],
                               "PurchaseOrderLineID long, PurchaseOrderID long, StockItemID long, OrderedOuters int, LastReceiptDate string")
    plan = PL.replenishment_plan(holdings, items, sl, so, pl, po, horizon_days=10).collect()
    # Day 2: 70; day 3: 80; day 4: 50; day 6: 20 -> order 10 packs three days before.
    assert [(r.order_date, r.order_outers, r.position_before) for r in plan] == \
        [(dt.date(2016, 6, 3), 10, 20)]
    assert plan[0].arrival_date == dt.date(2016, 6, 6)


def test_plan_leaves_no_avoidable_shortage(spark, sf001):
    w, start, horizon = Warehouse(spark, sf001), PL.SNAPSHOT_DAY, 42
    plan = PP.replenishment_plan(spark, sf001, horizon_days=horizon).collect()
    assert plan and all(r.order_outers >= 1 and r.position_before < r.ReorderLevel for r in plan)
    packs = {r.StockItemID: r for r in w.warehouse_stockitems.collect()}
    flows = {}
    for r in PL.open_sales_lines(w.sales_orderlines, w.sales_orders).collect():
        flows.setdefault((r.StockItemID, (r.InventoryImpactDate - start).days), [0, 0])[0] += r.Quantity
    for r in PL.open_purchase_lines(w.purchasing_purchaseorderlines, w.purchasing_purchaseorders).collect():
        day = max((r.ExpectedDeliveryDate - start).days, 1) if r.ExpectedDeliveryDate else 1
        if r.StockItemID in packs:
            flows.setdefault((r.StockItemID, day), [0, 0])[1] += r.Quantity * packs[r.StockItemID].QuantityPerOuter
    for r in plan:
        flows.setdefault((r.StockItemID, (r.arrival_date - start).days), [0, 0])[1] += r.order_units
    weekly = {r.StockItemID: r.forecast_units for r in PP.demand_forecast(spark, sf001, 1).collect()}
    for r in w.warehouse_stockitemholdings.join(w.warehouse_stockitems.select("StockItemID"), "StockItemID").collect():
        stock, lead = r.QuantityOnHand, packs[r.StockItemID].LeadTimeDays
        for day in range(1, lead + horizon + 1):
            booked, due = flows.get((r.StockItemID, day), (0, 0))
            stock += due + min(booked, -max(weekly.get(r.StockItemID, 0), 0) / 7)
            assert day <= lead or stock >= r.ReorderLevel - 1e-6
