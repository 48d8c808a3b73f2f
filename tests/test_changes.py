"""Restated months and broken references, against reference SQL and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from stockflow.operators.movements import CLOSED_MONTH_RESTATEMENTS_SQL, closed_month_restatements
from stockflow.operators.references import BROKEN_REFERENCES_SQL, broken_references
from stockflow.plans import masterdata, movements
from tests.oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(movements.closed_month_restatements, CLOSED_MONTH_RESTATEMENTS_SQL),
                                     (masterdata.broken_references, BROKEN_REFERENCES_SQL)])
def test_equals_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    found = job(spark, base)
    assert_matches(found, base, sql)
    assert found.count() > 0


def test_restated_months_by_example(spark):
    """Made-up movements: on time, late, corrected after the close, and moved to another item."""
    def at(month, day):
        return dt.datetime(2016, month, day)
    rows = [(1, 7, at(3, 5), -10, at(3, 5)), (1, 7, at(3, 5), -12, at(3, 31)), (1, 7, at(3, 5), -12, at(3, 31)),
            (2, 7, at(3, 30), -3, at(4, 1)),
            (3, 8, at(3, 9), 20, at(3, 9)), (3, 9, at(3, 9), 25, at(4, 2)),
            (4, 5, at(3, 9), 20, at(3, 9)), (4, 5, at(4, 9), 20, at(5, 9))]
    table = spark.createDataFrame(rows, "StockItemTransactionID BIGINT, StockItemID BIGINT, TransactionOccurredWhen TIMESTAMP_NTZ, "
                                        "Quantity INT, LastEditedWhen TIMESTAMP_NTZ")
    march, april = dt.date(2016, 3, 1), dt.date(2016, 4, 1)
    assert {tuple(r) for r in closed_month_restatements(table).collect()} == {
        (7, march, -12, -15, -3), (8, march, 20, 0, 0), (9, march, 0, 25, 0), (5, march, 20, 0, 0), (5, april, 0, 20, 0)}


def test_reference_to_an_empty_table(spark):
    people = spark.sql("SELECT * FROM VALUES (1L, 1L), (2L, 9L), (3L, null) AS t(CustomerID, BillToCustomerID)")
    orders = spark.sql("SELECT * FROM VALUES (5L, 1L, 4L), (6L, 8L, 4L), (6L, 8L, null) AS t(OrderID, CustomerID, SupplierID)")
    tables = {"sales_customers": people, "sales_orders": orders, "purchasing_suppliers": spark.sql("SELECT 4L AS SupplierID").limit(0)}
    assert {tuple(r) for r in broken_references(tables).collect()} == {
        ("sales_customers", "BillToCustomerID", 9, 1), ("sales_orders", "CustomerID", 8, 2), ("sales_orders", "SupplierID", 4, 2)}
