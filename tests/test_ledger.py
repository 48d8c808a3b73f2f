"""The stock ledger family against DuckDB and against a hand-worked ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.operators import ledger as L
from stockflow.operators import orders as O
from stockflow.plans import inventory as I
from tests.oracle import assert_matches

CASES = [
    ("open_sales_lines", I.open_sales_lines, O.OPEN_SALES_LINES_SQL, None),
    ("open_purchase_lines", I.open_purchase_lines, O.OPEN_PURCHASE_LINES_SQL, None),
    ("overdue_purchase_lines", I.overdue_purchase_lines, O.OVERDUE_PURCHASE_LINES_SQL, None),
    ("backorder_lines", I.backorder_lines, O.BACKORDER_LINES_SQL, None),
    ("order_fill_status", I.order_fill_status, O.ORDER_FILL_STATUS_SQL, None),
    ("stock_ledger", I.stock_ledger, L.STOCK_LEDGER_SQL, None),
    ("stock_ledger_running", I.stock_ledger_running, L.STOCK_LEDGER_RUNNING_SQL, None),
    ("stock_at_risk", I.stock_at_risk, L.STOCK_AT_RISK_SQL, ["StockItemID"]),
    ("stock_at_risk_running", I.stock_at_risk_running, L.STOCK_AT_RISK_RUNNING_SQL, ["StockItemID"]),
    ("find_stock_items", I.find_stock_items, L.FIND_STOCK_ITEMS_SQL, ["StockItemID"]),
    ("item_inventory", I.item_inventory, L.ITEM_INVENTORY_SQL, ["InventoryImpactDate"]),
    ("first_shortfall_date", I.first_shortfall_date, L.FIRST_SHORTFALL_DATE_SQL, None),
    ("expedite_candidates", I.expedite_candidates, L.EXPEDITE_CANDIDATES_SQL, None),
    ("open_order_book", I.open_order_book, L.OPEN_ORDER_BOOK_SQL, None),
    ("reorder_suggestions", I.reorder_suggestions, L.REORDER_SUGGESTIONS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd", "sf01"])
def test_matches_oracle(spark, request, scale, name, job, sql, order):
    base = request.getfixturevalue(scale)
    assert_matches(job(spark, base), base, sql, ordered_by=order)


def _golden(spark):
    # A hand-worked export: five items, seven sales lines and four purchase
    # lines that cover the cut-off day, a false alarm, a real shortfall,
    # same-day ties, an overdue purchase and an excluded order.
    items = spark.createDataFrame(
        [(1, "Red Widget", 7, 7, 12), (2, "blue widget", 7, 2, 6),
         (3, "Gear", 7, 3, 1), (4, "Spare Widget", 7, 3, 1), (10, "Old Widget", 7, 3, 1)],
        "StockItemID long, StockItemName string, SupplierID long, LeadTimeDays int, QuantityPerOuter int")
    holdings = spark.createDataFrame(
        [(1, 100), (2, 10), (3, 999), (4, 1000), (10, 5000)],
        "StockItemID long, QuantityOnHand int")
    so = spark.createDataFrame(
        [(11, "01/06/2016"), (12, "02/06/2016"), (13, "03/06/2016"), (14, "31/05/2016"),
         (15, "05/06/2016")], "OrderID long, ExpectedDeliveryDate string")
    sl = spark.createDataFrame(
        [(1, 11, 1, 30, "NULL"), (2, 12, 1, 20, "NULL"), (3, 13, 2, 25, "NULL"),
         (4, 14, 4, 5, "NULL"), (5, 13, 4, 5, "2016-05-01 10:00:00.0000000"),
         (6, 15, 10, 7, "NULL"), (7, 15, 99, 1, "NULL")],
        "OrderLineID long, OrderID long, StockItemID long, Quantity int, PickingCompletedWhen string")
    po = spark.createDataFrame(
        [(21, dt.date(2016, 6, 10)), (22, dt.date(2016, 5, 20)), (23, dt.date(2016, 6, 5)),
         (900, dt.date(2016, 6, 4))], "PurchaseOrderID long, ExpectedDeliveryDate date")
    pl = spark.createDataFrame(
        [(1, 21, 2, 40, "NULL"), (2, 22, 10, 5, "NULL"), (3, 23, 10, 3, ""), (4, 900, 4, 9, "NULL")],
        "PurchaseOrderLineID long, PurchaseOrderID long, StockItemID long, OrderedOuters int, LastReceiptDate string")
    return holdings, items, sl, so, pl, po


EXPECTED = [  # item, type, day of June 2016 (May as negative), qty, previous, running
    (1, "ON-HAND", -31, 100, 100, 100), (1, "SALES", 1, -30, 70, 70), (1, "SALES", 2, -20, -50, 50),
    (2, "ON-HAND", -31, 10, 10, 10), (2, "SALES", 3, -25, -15, -15), (2, "PURCHASE", 10, 40, 15, 25),
    (3, "ON-HAND", -31, 999, 999, 999),
    (10, "PURCHASE", -20, 5, 5, 5), (10, "ON-HAND", -31, 5000, 5005, 5005),
    (10, "SALES", 5, -7, 4993, 4998), (10, "PURCHASE", 5, 3, -4, 5001),
]


def _day(n):
    return dt.date(2016, 5, -n) if n < 0 else dt.date(2016, 6, n)


@pytest.mark.parametrize("balance,col", [("previous", 4), ("running", 5)])
def test_golden_ledger(spark, balance, col):
    t = _golden(spark)
    led = L.ledger_with_order_keys(*t, exclude_pos=(900,), balance=balance)
    got = sorted((r.StockItemID, r.OrderType, r.InventoryImpactDate, r.Quantity, r.ExpectedQuantityOnHand)
                 for r in led.collect())
    want = sorted((e[0], e[1], _day(e[2]), e[3], e[col]) for e in EXPECTED)
    assert got == want


def test_golden_risk_and_expedite(spark):
    t = _golden(spark)
    prev = L.ledger_with_order_keys(*t, exclude_pos=(900,), balance="previous")
    run = L.ledger_with_order_keys(*t, exclude_pos=(900,), balance="running")
    risk_prev = {r.StockItemID for r in L.stock_at_risk(prev).collect()}
    risk_run = {r.StockItemID for r in L.stock_at_risk(run).collect()}
    assert risk_prev == {1, 2, 10} and risk_run == {2}
    found = [r.StockItemID for r in L.find_stock_items(t[1], prev, "WIDGET").collect()]
    assert found == [1, 2, 10]
    exp = L.expedite_candidates(run).collect()
    assert [(r.StockItemID, r.PurchaseOrderID, r.short_date, r.rush_date) for r in exp] == \
        [(2, 21, dt.date(2016, 6, 3), dt.date(2016, 6, 2))]


def test_wildcards_and_null_fragment(spark):
    t = _golden(spark)
    prev = L.ledger_with_order_keys(*t, exclude_pos=(900,))
    assert L.find_stock_items(t[1], prev, None).count() == 0
    assert L.find_stock_items(t[1], prev, "").count() == 4
    assert [r.StockItemID for r in L.find_stock_items(t[1], prev, "r_d").collect()] == [1]


def test_balance_laws_hold_under_repartitioning(spark, sf001):
    run = I.stock_ledger_running(spark, sf001)
    keyed = I._ledger(spark, sf001, "running")
    last = keyed.groupBy("StockItemID").agg(
        F.max_by("ExpectedQuantityOnHand", F.struct(*L.LEDGER_ORDER)).alias("b"),
        F.sum("Quantity").alias("s"))
    # The last balance equals the quantity sum for every item.
    assert last.filter(F.col("b") != F.col("s")).count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = I.stock_ledger_running(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, run.collect()), key=repr)
    risky_prev = {r[0] for r in I.stock_at_risk(spark, sf001).select("StockItemID").distinct().collect()}
    risky_run = {r[0] for r in I.stock_at_risk_running(spark, sf001).select("StockItemID").distinct().collect()}
    assert risky_run <= risky_prev
