"""A refresh from an export stores tables, views and functions for every session, and forgets only its own tables."""

from __future__ import annotations

import pytest

from stockflow.plans import inventory
from stockflow.plans.refresh import refresh_from_export
from stockflow.sources.sinks import replace_table, write_table
from stockflow.sources.tables import WAREHOUSE_TABLES
from tests.test_loaded_export import write_export


def test_refresh_and_reset(spark, sf0001, tmp_path):
    write_export(spark, sf0001, tmp_path, WAREHOUSE_TABLES)
    (tmp_path / "Old.extra.csv").write_text("a;b\r\n1;x\r\n")
    ledger = sorted(map(str, refresh_from_export(spark, str(tmp_path), "refreshed").collect()))
    write_table(spark.range(3), "refreshed.made_elsewhere")
    (tmp_path / "Old.extra.csv").unlink()
    for reset in (False, True):
        again = refresh_from_export(spark, str(tmp_path), "refreshed", reset=reset)
        assert sorted(map(str, again.collect())) == ledger and ledger
        assert spark.catalog.tableExists("refreshed.old_extra") != reset
    assert spark.table("refreshed.made_elsewhere").count() == 3
    other = spark.newSession()
    assert other.table("refreshed.vw_stock_transactions").count() == len(ledger)
    assert other.sql("SELECT refreshed.day_interval(DATE '2016-01-01', DATE '2016-01-05') d").first().d == 4
    other.sql("USE refreshed")  # Spark knows table functions without a database only
    assert other.sql("SELECT * FROM stock_at_risk()").count() == inventory.stock_at_risk(spark, sf0001).count()
    assert other.sql("SELECT * FROM find_stockitemid('')").count() > 0
    for view in ("vw_purchasing_suppliers", "vw_warehouse_stockitemtransaction", "vw_sales_unfilled", "vw_purchasing_unfilled"):
        assert other.table(f"refreshed.{view}").count() > 0


def test_replaced_table_leaves_no_copy(spark, tmp_path):
    spark.sql(f"CREATE DATABASE replaced LOCATION '{tmp_path}/replaced'")
    write_table(spark.range(5), "replaced.numbers")
    for _ in range(2):
        replace_table(spark, "replaced.numbers", spark.table("replaced.numbers").selectExpr("id + 1 id"))
    assert sorted(r.id for r in spark.table("replaced.numbers").collect()) == [2, 3, 4, 5, 6]
    assert [p.name for p in (tmp_path / "replaced").iterdir()] == ["numbers"]


def test_a_folder_without_order_tables_has_no_ledger(spark, tmp_path):
    (tmp_path / "Some.thing.csv").write_text("a;b\r\n1;x\r\n")
    with pytest.raises(Exception, match="purchasing_purchaseorderlines|TABLE_OR_VIEW_NOT_FOUND"):
        refresh_from_export(spark, str(tmp_path), "without_orders")
