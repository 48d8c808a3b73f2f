"""Deliveries traced to customers, against a plain walk over each item's movements."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from stockflow.operators import tracing
from stockflow.operators.movements import current_versions
from stockflow.plans import movements as jobs
from stockflow.sources.tables import Warehouse

END = dt.datetime(2016, 6, 1)
MOVEMENTS = ("StockItemTransactionID BIGINT, StockItemID BIGINT, TransactionTypeID BIGINT, CustomerID BIGINT, SupplierID BIGINT, "
             "PurchaseOrderID BIGINT, TransactionOccurredWhen TIMESTAMP_NTZ, Quantity INT, LastEditedWhen TIMESTAMP_NTZ")


def walked(current, holdings):
    """Every item's stock as a queue of [delivery or None, units left]."""
    held = {r.StockItemID: r.QuantityOnHand or 0 for r in holdings.collect()}
    items, got = defaultdict(list), {}
    for r in current.collect():
        if r.TransactionOccurredWhen < END:
            items[r.StockItemID].append(r)
    for item, rows in items.items():
        stock = deque([[None, max(held.get(item, 0) - sum(r.Quantity for r in rows), 0)]])
        for r in sorted(rows, key=lambda r: (r.TransactionOccurredWhen, r.StockItemTransactionID)):
            if r.Quantity > 0:
                stock.append([r if r.TransactionTypeID == 11 else None, r.Quantity])
            wanted = max(-r.Quantity, 0)
            while wanted and stock:
                taken = min(wanted, stock[0][1])
                source, day = stock[0][0], r.TransactionOccurredWhen.date()
                if taken and source and r.TransactionTypeID == 10:
                    key = (source.StockItemTransactionID, r.CustomerID, item, source.SupplierID, source.PurchaseOrderID)
                    units, first, last = got.get(key, (0, day, day))
                    got[key] = (units + taken, min(first, day), max(last, day))
                wanted -= taken
                stock[0][1] -= taken
                if not stock[0][1]:
                    stock.popleft()
    return {(*k, *v) for k, v in got.items()}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_trace_equals_a_walk(spark, request, scale):
    base = request.getfixturevalue(scale)
    w = Warehouse(spark, base)
    found = [tuple(r) for r in jobs.recall_trace(spark, base).collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == walked(current_versions(w.warehouse_stockitemtransactions), w.warehouse_stockitemholdings)


def test_items_that_run_out_and_blocks(spark, monkeypatch):
    """Made-up movements of few days, many of which ask for more than there is."""
    monkeypatch.setattr(tracing, "BLOCK_UNITS", 7)
    draw = random.Random(3)
    rows = []
    for i in range(1500):
        when = dt.datetime(2016, 5, draw.randint(1, 6), draw.randint(0, 3))
        kind = draw.choice([10, 10, 11, 12])
        units = draw.randint(0, 30) * (1 if kind == 11 else -1 if kind == 10 else draw.choice([1, -1]))
        rows.append((i, draw.choice([1, 1, 1, 2, 3]), kind, draw.choice([None, 1, 2]), i % 4, None, when, units, when))
    table = spark.createDataFrame(rows, MOVEMENTS)
    holdings = spark.createDataFrame([(1, 40), (2, -5)], "StockItemID BIGINT, QuantityOnHand INT")
    found = {tuple(r) for r in tracing.recall_trace(table, holdings).collect()}
    assert found == walked(table, holdings) and len(found) > 300
    assert tracing.recall_trace(table.limit(0), holdings).count() == 0
