"""Movement, holdings and cold-room operators against DuckDB and brute force."""

from __future__ import annotations

import pytest

from stockflow.operators import coldroom as C
from stockflow.operators import holdings as H
from stockflow.operators import movements as M
from stockflow.plans import movements as MP
from tests.oracle import assert_matches, duck

CASES = [
    ("movement_current_versions", MP.movement_current_versions, M.MOVEMENT_CURRENT_VERSIONS_SQL),
    ("movement_type_summary", MP.movement_type_summary, M.MOVEMENT_TYPE_SUMMARY_SQL),
    ("daily_item_movements", MP.daily_item_movements, M.DAILY_ITEM_MOVEMENTS_SQL),
    ("stock_history_by_day", MP.stock_history_by_day, M.STOCK_HISTORY_BY_DAY_SQL),
    ("late_arrival_report", MP.late_arrival_report, M.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_movement_report", MP.duplicate_movement_report, M.DUPLICATE_MOVEMENT_REPORT_SQL),
    ("invoice_movement_mismatch", MP.invoice_movement_mismatch, M.INVOICE_MOVEMENT_MISMATCH_SQL),
    ("days_of_cover", MP.days_of_cover, M.DAYS_OF_COVER_SQL),
    ("slow_moving_items", MP.slow_moving_items, M.SLOW_MOVING_ITEMS_SQL),
    ("cover_below_lead_time", MP.cover_below_lead_time, M.COVER_BELOW_LEAD_TIME_SQL),
    ("stocktake_variance", MP.stocktake_variance, H.STOCKTAKE_VARIANCE_SQL),
    ("stock_valuation", MP.stock_valuation, H.STOCK_VALUATION_SQL),
    ("cold_room_hourly_stats", MP.cold_room_hourly_stats_batch, C.COLD_ROOM_HOURLY_STATS_SQL),
    ("cold_room_excursions", MP.cold_room_excursions, C.COLD_ROOM_EXCURSIONS_SQL),
    ("cold_room_sensor_gaps", MP.cold_room_sensor_gaps, C.COLD_ROOM_SENSOR_GAPS_SQL),
    ("cold_room_feed_health", MP.cold_room_feed_health, C.COLD_ROOM_FEED_HEALTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, scale, name, job, sql):
    base = request.getfixturevalue(scale)
    assert_matches(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_customers_within_five_percent(spark, request, scale):
    base = request.getfixturevalue(scale)
    got = {r.StockItemID: r.approx_customers
           for r in MP.approx_distinct_customers_per_item(spark, base).collect()}
    exact = dict(duck(base).sql(
        "SELECT StockItemID, count(DISTINCT CustomerID) FROM warehouse_stockitemtransactions "
        "WHERE CustomerID IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for item, n in exact.items():
        assert abs(got[item] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_top_selling_items_bounds(spark, request, scale):
    base = request.getfixturevalue(scale)
    got = {r.StockItemID: r.est_units for r in MP.approx_top_selling_items(spark, base).collect()}
    rows = duck(base).sql("SELECT StockItemID, sum(Quantity) FROM sales_orderlines "
                          "WHERE Quantity > 0 AND StockItemID IS NOT NULL GROUP BY 1").fetchall()
    total = sum(u for _, u in rows)
    for item, u in rows:
        if u >= 0.01 * total:
            assert item in got
        if u < 0.005 * total:
            assert item not in got
        if item in got:
            assert abs(got[item] - u) <= 0.005 * total


def test_frequent_items_with_small_summaries(spark):
    # With only 3 counters per partition the summary must drop items, and the
    # bounds must still hold.
    from stockflow.operators.sketches import frequent_items
    rows = [(i % 50, 1) for i in range(2000)] + [(7, 1)] * 3000 + [(9, 1)] * 1500
    df = spark.createDataFrame(rows, "item long, w long").repartition(4)
    got = {r.item: r.estimate for r in frequent_items(df, "item", "w", 0.2, k=20).collect()}
    total = len(rows)
    assert 7 in got and 9 in got
    assert abs(got[7] - 3040) <= total / 21 and abs(got[9] - 1540) <= total / 21


def test_current_versions_store_is_idempotent(spark, sf001, scratch):
    import os
    store = os.path.join(scratch, "current")
    first = MP.movement_current_versions(spark, sf001, store=store)
    rows = sorted(map(tuple, first.collect()), key=repr)
    again = MP.movement_current_versions(spark, sf001, store=store)
    assert sorted(map(tuple, again.collect()), key=repr) == rows
    assert len(rows) == first.select("StockItemTransactionID").distinct().count()


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches(MP.late_arrival_report(spark, sf001), sf001, M.LATE_ARRIVAL_REPORT_SQL)
        assert_matches(MP.cold_room_hourly_stats_batch(spark, sf001), sf001,
                       C.COLD_ROOM_HOURLY_STATS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stock_turnover_matches_a_day_by_day_walk(spark, request, scale):
    import datetime as dt
    from stockflow.sources.tables import Warehouse
    sf001 = request.getfixturevalue(scale)
    w = Warehouse(spark, sf001)
    cur = M.current_versions(w.warehouse_stockitemtransactions).collect()
    held = {r.StockItemID: r.QuantityOnHand for r in w.warehouse_stockitemholdings.collect()}
    end, start = dt.date(2016, 5, 31), dt.date(2016, 5, 31) - dt.timedelta(days=364)
    net, issued = {}, {}
    for r in cur:
        d = r.TransactionOccurredWhen.date()
        if d <= end:
            net.setdefault(r.StockItemID, {}).setdefault(d, 0)
            net[r.StockItemID][d] += r.Quantity
        if r.TransactionTypeID == 10 and start <= d <= end:
            issued[r.StockItemID] = issued.get(r.StockItemID, 0) - r.Quantity
    got = {r.StockItemID: r for r in MP.stock_turnover(spark, sf001).collect()}
    assert set(got) == set(held)
    for item, qoh in held.items():
        days = net.get(item, {})
        # Stock at the end of day d = snapshot minus everything dated after d.
        total_after = sum(days.values())
        level = qoh - total_after  # before the first movement
        stock_sum = 0
        d = min(days) if days else start
        walk = min(d, start)
        while walk <= end:
            level += days.get(walk, 0)
            if walk >= start:
                stock_sum += level
            walk += dt.timedelta(days=1)
        avg = stock_sum / 365
        r = got[item]
        assert r.issued_units == issued.get(item, 0)
        assert abs(r.avg_on_hand - avg) < 1e-6


def test_enriched_movements_look_up_every_name(spark, sf001):
    con = duck(sf001)
    names = {key: dict(con.sql(f"SELECT * FROM (SELECT {key}, {name} FROM {table})").fetchall()) for key, name, table in (
        ("StockItemID", "StockItemName", "warehouse_stockitems"),
        ("TransactionTypeID", "TransactionTypeName", "application_transactiontypes"),
        ("CustomerID", "CustomerName", "sales_customers"), ("SupplierID", "SupplierName", "purchasing_suppliers"))}
    rows = MP.enriched_movements(spark, sf001).collect()
    assert len(rows) == con.sql("SELECT count(*) FROM warehouse_stockitemtransactions").fetchall()[0][0]
    for row in rows:
        for key, known in names.items():
            assert row[key.replace("ID", "Name")] == known.get(row[key])


def test_few_customers_are_counted_closely(spark):
    # Made-up movements: 2,000 items with 15 customers each.
    rows = spark.range(30000).selectExpr("id div 15 StockItemID", "id * 7919 CustomerID")
    assert M.approx_distinct_customers_per_item(rows).where("abs(approx_customers - 15) > 0.75").count() == 0
