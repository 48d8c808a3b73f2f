"""Purchasing and sales operators against DuckDB."""

from __future__ import annotations

import pytest

from stockflow.operators import purchasing as P
from stockflow.operators import sales as S
from stockflow.plans import purchasing as PP
from stockflow.plans import sales as SP
from tests.oracle import assert_matches

CASES = [
    ("po_lead_days", PP.po_lead_days, P.PO_LEAD_DAYS_SQL, None),
    ("supplier_lead_times", PP.supplier_lead_times, P.SUPPLIER_LEAD_TIMES_SQL, None),
    ("pos_by_supplier", PP.pos_by_supplier, P.POS_BY_SUPPLIER_SQL, ["SupplierID"]),
    ("distinct_suppliers", PP.distinct_suppliers, P.DISTINCT_SUPPLIERS_SQL, ["SupplierID"]),
    ("top_suppliers", PP.top_suppliers, P.TOP_SUPPLIERS_SQL, None),
    ("supplier_actual_lead_times", PP.supplier_actual_lead_times, P.SUPPLIER_ACTUAL_LEAD_TIMES_SQL, None),
    ("supplier_on_time_rate", PP.supplier_on_time_rate, P.SUPPLIER_ON_TIME_RATE_SQL, None),
    ("supplier_scorecard", PP.supplier_scorecard, P.SUPPLIER_SCORECARD_SQL, None),
    ("supplier_monthly_spend", PP.supplier_monthly_spend, P.SUPPLIER_MONTHLY_SPEND_SQL, None),
    ("supplier_slip_trend", PP.supplier_slip_trend, P.SUPPLIER_SLIP_TREND_SQL, None),
    ("monthly_item_sales", SP.monthly_item_sales, S.MONTHLY_ITEM_SALES_SQL, None),
    ("weekly_item_demand", SP.weekly_item_demand, S.WEEKLY_ITEM_DEMAND_SQL, None),
    ("customer_sales_summary", SP.customer_sales_summary, S.CUSTOMER_SALES_SUMMARY_SQL, None),
    ("top_items_by_units", SP.top_items_by_units, S.TOP_ITEMS_BY_UNITS_SQL, None),
    ("top_items_per_supplier", SP.top_items_per_supplier, S.TOP_ITEMS_PER_SUPPLIER_SQL, None),
    ("customer_credit_exposure", SP.customer_credit_exposure, S.CUSTOMER_CREDIT_EXPOSURE_SQL, None),
    ("customer_rfm_scores", SP.customer_rfm_scores, S.CUSTOMER_RFM_SCORES_SQL, None),
    ("abc_classification", SP.abc_classification, S.ABC_CLASSIFICATION_SQL, None),
    ("basket_item_pairs", SP.basket_item_pairs, S.BASKET_ITEM_PAIRS_SQL, None),
    ("head_office_rollup", SP.head_office_rollup, S.HEAD_OFFICE_ROLLUP_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, scale, name, job, sql, order):
    base = request.getfixturevalue(scale)
    assert_matches(job(spark, base), base, sql, ordered_by=order)


def test_lead_quantiles_within_rank_error(spark, sf001):
    got = {r.SupplierID: r for r in PP.approx_supplier_lead_quantiles(spark, sf001).collect()}
    exact = PP.supplier_actual_lead_times(spark, sf001).collect()
    assert set(got) == {r.SupplierID for r in exact}
    from stockflow.operators.purchasing import received_lines
    from stockflow.sources.tables import Warehouse
    w = Warehouse(spark, sf001)
    leads = {}
    for r in received_lines(w.purchasing_purchaseorderlines, w.purchasing_purchaseorders) \
            .select("SupplierID", "actual_lead_days").collect():
        leads.setdefault(r.SupplierID, []).append(r.actual_lead_days)
    for sid, values in leads.items():
        values.sort()
        n = len(values)
        assert got[sid].received_lines == n
        assert got[sid].median_lead_days <= got[sid].p90_lead_days
        for q, v in ((0.5, got[sid].median_lead_days), (0.9, got[sid].p90_lead_days)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("part_items", [2, 3, 500])
def test_basket_pairs_with_large_orders_match_brute_force(spark, part_items):
    # Made-up orders: one very large order, three medium ones that share
    # items with it, small ones, repeated lines and a null item.
    import itertools
    import random
    rng = random.Random(5)
    rows = [(1, i) for i in range(1, 30)]
    for o in (2, 3, 4):
        rows += [(o, i) for i in (1, 2, 3, 4, 5 + o)]
    for o in range(5, 60):
        rows += [(o, rng.randint(1, 12)) for _ in range(rng.randint(1, 4))]
    rows += [(5, 1), (5, 1), (6, None)]
    df = spark.createDataFrame(rows, "OrderID long, StockItemID long")
    got = {tuple(r) for r in S.basket_item_pairs(df, 3, part_items=part_items).collect()}
    baskets = {}
    for o, i in rows:
        if i is not None:
            baskets.setdefault(o, set()).add(i)
    counts = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == {(a, b, n) for (a, b), n in counts.items() if n >= 3}


def test_classes_use_the_exact_share(spark):
    # Made-up revenue: the first two items hold 0.80000001 of it, just past the limit of class A.
    rows = [(1, 1, "40000000.00"), (2, 1, "40000001.00"), (3, 1, "19999999.00")]
    lines = spark.createDataFrame(rows, "StockItemID long, Quantity int, price string").selectExpr(
        "StockItemID", "Quantity", "cast(price as decimal(18,2)) UnitPrice")
    assert {r.StockItemID: r["class"] for r in S.abc_classification(lines).collect()} == {2: "A", 1: "B", 3: "C"}
