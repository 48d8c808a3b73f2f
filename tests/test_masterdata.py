"""Typing, validation, chain resolution and item-master operators."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from stockflow.operators import chains as CH
from stockflow.operators import conform as CF
from stockflow.operators import items as IT
from stockflow.plans import masterdata as MD
from stockflow.sources.tables import Warehouse
from tests.oracle import assert_matches

CASES = [
    ("conform_sales_orders", MD.conform_sales_orders, CF.CONFORM_SALES_ORDERS_SQL),
    ("conform_sales_order_lines", MD.conform_sales_order_lines, CF.CONFORM_SALES_ORDER_LINES_SQL),
    ("conform_purchase_order_lines", MD.conform_purchase_order_lines,
     CF.CONFORM_PURCHASE_ORDER_LINES_SQL),
    ("conform_suppliers", MD.conform_suppliers, CF.CONFORM_SUPPLIERS_SQL),
    ("quarantine_bad_order_lines", MD.quarantine_bad_order_lines, CF.QUARANTINE_BAD_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, scale, name, job, sql):
    base = request.getfixturevalue(scale)
    assert_matches(job(spark, base), base, sql)


def test_quarantine_lists_unparseable_dates(spark):
    orders = spark.createDataFrame(
        [(1, "03/06/2016", "31/02/2016"), (2, " 17/10/2015 ", "2016-06-03"),
         (3, "NULL", ""), (4, None, "1/6/2016")],
        "OrderID long, OrderDate string, ExpectedDeliveryDate string")
    typed, bad = CF.conform_sales_orders(orders)
    assert typed.count() == 4
    got = sorted((r.OrderID, r.column_name, r.raw_value) for r in bad.collect())
    assert got == [(1, "ExpectedDeliveryDate", "31/02/2016"),
                   (2, "ExpectedDeliveryDate", "2016-06-03"),
                   (4, "ExpectedDeliveryDate", "1/6/2016")]


def test_clean_and_rejected_lines_partition_the_input(spark, sf001):
    w = Warehouse(spark, sf001)
    clean, broken = CF.validate_order_lines(w.sales_orderlines, w.sales_orders,
                                            w.warehouse_stockitems)
    broken_ids = {r[0] for r in broken.select("OrderLineID").distinct().collect()}
    clean_ids = {r[0] for r in clean.select("OrderLineID").collect()}
    assert not (broken_ids & clean_ids)
    assert len(broken_ids) + clean.count() == w.sales_orderlines.count()


def _walk(pointers: dict, start, terminal):
    seen, node, steps = set(), start, 0
    while True:
        if node not in pointers or terminal(node):
            return node, steps, False
        if node in seen:
            return None, None, True
        seen.add(node)
        node, steps = pointers[node], steps + 1


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_bill_to_roots_match_a_walk(spark, request, scale):
    base = request.getfixturevalue(scale)
    rows = Warehouse(spark, base).sales_customers.select("CustomerID", "BillToCustomerID").collect()
    ptr = {r[0]: r[1] for r in rows}
    got = {r.CustomerID: (r.root_customer_id, r.depth, r.in_cycle)
           for r in MD.bill_to_root_resolution(spark, base).collect()}
    for c in ptr:
        assert got[c] == _walk(ptr, c, lambda x: ptr.get(x) == x)


def test_chains_with_cycles_and_missing_roots(spark):
    # Made-up pointers: a long chain, a two-node cycle with a tail, a
    # self-billing root and a pointer to an ID that is not in the table.
    rows = [(i, i + 1) for i in range(1, 40)] + [(40, 40)]
    rows += [(100, 101), (101, 100), (102, 100), (200, 999), (300, 300)]
    customers = spark.createDataFrame(rows, "CustomerID long, BillToCustomerID long")
    got = {r.CustomerID: (r.root_customer_id, r.depth, r.in_cycle)
           for r in CH.bill_to_root_resolution(customers).collect()}
    assert got[1] == (40, 39, False) and got[40] == (40, 0, False)
    assert got[100] == (None, None, True) and got[102] == (None, None, True)
    assert got[200] == (999, 1, False) and got[300] == (300, 0, False)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_backorder_roots_match_a_walk(spark, request, scale):
    base = request.getfixturevalue(scale)
    rows = Warehouse(spark, base).sales_orders.select("OrderID", "BackorderOrderID").collect()
    ptr = {r[0]: r[1] for r in rows}
    got = {r.OrderID: (r.root_order_id, r.hops, r.in_cycle)
           for r in MD.backorder_chain_roots(spark, base).collect()}
    assert set(got) == {o for o, b in ptr.items() if b is not None}
    for o in got:
        assert got[o] == _walk(ptr, o, lambda x: ptr.get(x) is None)


def test_duplicate_names_brute_force(spark, sf001):
    items = Warehouse(spark, sf001).warehouse_stockitems
    names = {r[0]: r[1] for r in items.select("StockItemID", "StockItemName").collect()}
    norm = {i: " ".join(unicodedata.normalize("NFKC", n).casefold().split()) for i, n in names.items()}
    groups = {}
    for i, n in norm.items():
        groups.setdefault(n, []).append(i)
    want = {(i, n, len(groups[n]), min(groups[n])) for i, n in norm.items() if len(groups[n]) > 1}
    got = {tuple(r) for r in IT.duplicate_item_names(items).collect()}
    assert got == want


def test_name_folding_laws(spark):
    # Made-up names: case, blanks, composed versus decomposed accents.
    rows = [(1, "Crème  Brûlée"), (2, " CRÈME BRÛLÉE "), (3, "Crème Brûlée"),
            (4, '"Crème Brûlée"'), (5, "widget pro"), (6, "Widget Pro")]
    df = spark.createDataFrame(rows, "StockItemID long, StockItemName string")
    got = {r.StockItemID: r.first_item_id for r in IT.duplicate_item_names(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5}


def test_patch_sets_values_and_rejects_repeated_keys(spark):
    table = spark.createDataFrame([(1, "a", 3), (2, "b", 4), (3, "c", None)],
                                  "StockItemID long, StockItemName string, ColorID long")
    patch = spark.createDataFrame([(1, "A", None), (3, "C", 18), (-1, "x", 1)],
                                  "StockItemID long, StockItemName string, ColorID long")
    got = sorted(tuple(r) for r in IT.apply_patch(table, patch, "StockItemID").collect())
    assert got == [(1, "A", None), (2, "b", 4), (3, "C", 18)]
    twice = patch.unionByName(patch.filter(F.col("StockItemID") == 1))
    with pytest.raises(IT.DuplicatePatchKeyError):
        IT.apply_patch(table, twice, "StockItemID")


def test_update_replaces_stored_table(spark, sf001):
    Warehouse(spark, sf001).warehouse_stockitems.write.mode("overwrite").saveAsTable("items_patch_test")
    patch = spark.createDataFrame([(1, "NEW NAME", None)],
                                  "StockItemID long, StockItemName string, ColorID long")
    out = MD.update_stock_items(spark, "items_patch_test", patch)
    row = out.filter("StockItemID = 1").first()
    assert row.StockItemName == "NEW NAME" and row.ColorID is None
    assert spark.table("items_patch_test").count() == Warehouse(spark, sf001).warehouse_stockitems.count()
    bad = patch.unionByName(patch)
    with pytest.raises(IT.DuplicatePatchKeyError):
        MD.update_stock_items(spark, "items_patch_test", bad)
    assert spark.table("items_patch_test").filter("StockItemID = 1").first().StockItemName == "NEW NAME"


def test_tables_can_be_written_over_leftover_files(spark):
    from stockflow.sources.sinks import table_folder, write_table
    spark.range(3).write.parquet(table_folder(spark, "leftover_rows"))  # files that the catalog does not know
    assert write_table(spark.range(5), "leftover_rows").count() == 5
    assert write_table(spark.range(4), "leftover_rows").count() == 4


def test_item_search_takes_letters_one_by_one(spark):
    from stockflow.operators.ledger import find_stock_items
    items = spark.createDataFrame([(1, "Maßkrug"), (2, "a\\b widget"), (3, "50^2 Mass")], "StockItemID long, StockItemName string")
    def found(fragment):
        return [r[0] for r in find_stock_items(items, items, fragment).collect()]
    assert (found("MASS"), found("a\\b"), found("a\\"), found("0^2"), found("m_ß"), found(""), found(None)) == \
        ([3], [2], [2], [3], [1], [1, 2, 3], [])
