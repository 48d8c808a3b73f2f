"""Promised dates, age of stock and reorder levels against a plain walk over each item."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stockflow.operators import allocation
from stockflow.plans import inventory
from stockflow.sources.tables import table_path

DAY, FIRST = dt.date(2016, 5, 31), dt.date(2013, 1, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def table(base, name):
    return pq.read_table(table_path(base, name)).to_pylist()


def missing(text):
    return text is None or text.strip() in ("", "NULL")


def due(text):
    try:
        return dt.datetime.strptime(text.strip(), "%d/%m/%Y").date() if text else None
    except ValueError:
        return None


def facts(base):
    """Open lines by item in serving order, and supply by item as (day, units, supplier)."""
    orders, packs = defaultdict(list), defaultdict(list)
    for r in table(base, "sales_orders"):
        orders[r["OrderID"]].append(due(r["ExpectedDeliveryDate"]))
    for r in table(base, "warehouse_stockitems"):
        packs[r["StockItemID"]].append(r["QuantityPerOuter"])
    lines, supply, headers = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in table(base, "sales_orderlines"):
        if missing(r["PickingCompletedWhen"]) and r["Quantity"] is not None and r["Quantity"] > 0:
            lines[r["StockItemID"]] += [(d or dt.date.max, r["OrderID"], r["OrderLineID"], r["Quantity"]) for d in orders[r["OrderID"]]]
    for r in table(base, "warehouse_stockitemholdings"):
        supply[r["StockItemID"]].append((DAY, r["QuantityOnHand"] or 0, None))
    for r in table(base, "purchasing_purchaseorders"):
        headers[r["PurchaseOrderID"]].append((r["ExpectedDeliveryDate"], r["SupplierID"]))
    for r in table(base, "purchasing_purchaseorderlines"):
        for day, supplier in headers[r["PurchaseOrderID"]]:
            if missing(r["LastReceiptDate"]) and day:
                supply[r["StockItemID"]] += [(max(day, DAY + dt.timedelta(1)), r["OrderedOuters"] * n, supplier) for n in packs[r["StockItemID"]]]
    return {i: sorted(x) for i, x in lines.items()}, supply


def promises(lines, supply):
    """The first day on which the supply reaches all units up to each line."""
    days, needed, out = sorted({d for d, _, _ in supply}), 0, []
    totals = [sum(u for e, u, _ in supply if e <= d) for d in days]
    for line in lines:
        needed += line[3]
        out.append(next((d for d, t in zip(days, totals) if t >= needed), None))
    return out


@pytest.mark.parametrize("block", [50_000, 37])
def test_promises_equal_a_walk(spark, base, monkeypatch, block):
    monkeypatch.setattr(allocation, "BLOCK_UNITS", block)
    lines, supply = facts(base)
    want, late = {}, {}
    for item, served in lines.items():
        normal = promises(served, supply[item])
        for line, day in zip(served, normal):
            known = line[0] != dt.date.max
            want[line[2]] = (line[1], item, line[3], line[0] if known else None, day, max((day - line[0]).days, 0) if day and known else None)
        for s in {s for _, _, s in supply[item] if s is not None}:
            moved = promises(served, [(d + dt.timedelta(14) if who == s else d, u, who) for d, u, who in supply[item]])
            for line, day, later in zip(served, normal, moved):
                if day and (later is None or later > day):
                    late[s, line[2]] = (item, day, later, line[0] != dt.date.max and day <= line[0] and (later is None or later > line[0]))
    got = inventory.order_promise_dates(spark, base).collect()
    assert {r.OrderLineID: tuple(r)[1:] for r in got} == want and any(r.promise_date is None for r in got)
    got = inventory.supplier_delay_impact(spark, base).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == late and len(got) == len(late)


def current(base, kind):
    latest = {}
    for r in table(base, "warehouse_stockitemtransactions"):
        old = latest.get(r["StockItemTransactionID"])
        if old is None or r["LastEditedWhen"] > old["LastEditedWhen"]:
            latest[r["StockItemTransactionID"]] = r
    return [r for r in latest.values() if r["TransactionTypeID"] == kind]


def test_age_layers_equal_a_walk(spark, sf001):
    receipts, want = defaultdict(list), set()
    for r in current(sf001, 11):
        if r["Quantity"] > 0 and r["TransactionOccurredWhen"].date() <= DAY:
            receipts[r["StockItemID"]].append((r["TransactionOccurredWhen"], r["StockItemTransactionID"], r["Quantity"]))
    held = {r["StockItemID"]: r["QuantityOnHand"] for r in table(sf001, "warehouse_stockitemholdings")}
    for item, left in held.items():
        for when, number, units in sorted(receipts[item], reverse=True):
            if left > 0:
                want.add((item, number, when.date(), (DAY - when.date()).days, min(units, left)))
                left -= min(units, left)
        if left > 0:
            want.add((item, None, None, None, left))
    got = [tuple(r) for r in inventory.stock_age_layers(spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want)


def test_reorder_levels_equal_every_window(spark, sf001):
    days, demand = (DAY - FIRST).days + 1, defaultdict(lambda: defaultdict(int))
    for r in current(sf001, 10):
        demand[r["StockItemID"]][(r["TransactionOccurredWhen"].date() - FIRST).days] -= r["Quantity"]
    lead = {r["StockItemID"]: r["LeadTimeDays"] for r in table(sf001, "warehouse_stockitems")}
    got = {r.StockItemID: r for r in inventory.reorder_level_review(spark, sf001).collect()}
    held = {r["StockItemID"]: r["ReorderLevel"] for r in table(sf001, "warehouse_stockitemholdings") if r["StockItemID"] in lead}
    assert got.keys() == held.keys()
    for item, level in held.items():
        daily, size = [demand[item].get(d, 0) for d in range(days)], max(lead[item], 1)
        totals = sorted(sum(daily[s:s + size]) for s in range(days - size + 1))
        row = got[item]
        assert row.peak_demand == totals[-1] and row.suggested_level == totals[math.ceil(0.95 * len(totals)) - 1]
        assert row.covered_share == pytest.approx(sum(t <= level for t in totals) / len(totals))


def test_lead_time_longer_than_the_history(spark):
    holdings = spark.createDataFrame([(1, 5), (2, 5)], "StockItemID BIGINT, ReorderLevel INT")
    items = spark.createDataFrame([(1, 2000), (2, 3)], "StockItemID BIGINT, LeadTimeDays INT")
    moves = spark.createDataFrame([], "StockItemTransactionID BIGINT, StockItemID BIGINT, TransactionTypeID BIGINT, "
                                      "TransactionOccurredWhen TIMESTAMP_NTZ, Quantity INT, LastEditedWhen TIMESTAMP_NTZ")
    got = {r.StockItemID: tuple(r)[3:] for r in allocation.reorder_level_review(holdings, items, moves).collect()}
    assert got == {1: (None, None, None), 2: (0, 1.0, 0)}
