"""Physical plan checks: what Spark is asked to run, not just what it returns."""

from __future__ import annotations

import pytest

from stockflow.plans import inventory, masterdata, movements, planning, purchasing, sales

JOBS = {
    **{n: getattr(inventory, n) for n in (
        "open_sales_lines", "open_purchase_lines", "overdue_purchase_lines", "backorder_lines",
        "order_fill_status", "stock_ledger", "stock_ledger_running", "stock_at_risk",
        "stock_at_risk_running", "find_stock_items", "item_inventory", "first_shortfall_date",
        "expedite_candidates", "open_order_book", "reorder_suggestions", "order_promise_dates",
        "supplier_delay_impact", "stock_age_layers", "reorder_level_review")},
    **{n: getattr(purchasing, n) for n in (
        "po_lead_days", "supplier_lead_times", "pos_by_supplier", "distinct_suppliers",
        "top_suppliers", "supplier_actual_lead_times", "supplier_on_time_rate",
        "supplier_scorecard", "supplier_monthly_spend", "approx_supplier_lead_quantiles",
        "supplier_slip_trend")},
    **{n: getattr(sales, n) for n in (
        "monthly_item_sales", "weekly_item_demand", "customer_sales_summary",
        "top_items_by_units", "top_items_per_supplier", "customer_credit_exposure",
        "customer_rfm_scores", "abc_classification", "basket_item_pairs", "head_office_rollup")},
    **{n: getattr(movements, n) for n in (
        "movement_current_versions", "enriched_movements", "movement_type_summary",
        "daily_item_movements", "stock_history_by_day", "late_arrival_report",
        "duplicate_movement_report", "invoice_movement_mismatch", "days_of_cover",
        "slow_moving_items", "approx_distinct_customers_per_item", "approx_top_selling_items",
        "stocktake_variance", "stock_valuation", "cold_room_excursions",
        "cold_room_sensor_gaps", "cold_room_feed_health", "cover_below_lead_time",
        "stock_turnover", "recall_trace", "closed_month_restatements")},
    **{n: getattr(masterdata, n) for n in (
        "bill_to_root_resolution", "backorder_chain_roots", "duplicate_item_names", "broken_references")},
    **{n: getattr(planning, n) for n in (
        "demand_forecast", "receipt_date_prediction", "item_demand_clusters",
        "replenishment_plan")},
}

# Jobs with a deliberate Arrow-batched Python step, and the operator it shows as.
PYTHON_STEPS = {
    "duplicate_item_names": "ArrowEvalPython",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    python_ops = [op for op in ("ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                                "PythonMapInArrow") if op in plan]
    assert python_ops == ([PYTHON_STEPS[name]] if name in PYTHON_STEPS else [])


def test_item_filter_reaches_the_scans(spark, sf0001):
    plan = _plan(inventory.item_inventory(spark, sf0001, 7))
    assert plan.count("EqualTo(StockItemID,7)") >= 3


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(movements.daily_item_movements(spark, sf0001))
    assert "ReadSchema: struct<StockItemTransactionID:bigint,StockItemID:bigint,TransactionOccurredWhen:timestamp_ntz,Qua" in plan
    assert "CustomerID" not in plan
