"""Matching stock with demand: promised dates, late suppliers and the age of stock.

Demand and supply of an item are both running totals, so the supply that fills an
order line is found by merging the two in one sorted pass, without comparing each
line with each delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import as_date
from stockflow.operators.movements import current_versions
from stockflow.operators.orders import SNAPSHOT_DAY, open_purchase_lines, unpicked_sales_lines
from stockflow.operators.sequence import sequence_balances

RECEIPT_TYPE = 11     # stock received from a supplier
BLOCK_UNITS = 50_000  # units of an item's demand that are matched in one task


def open_demand(so_lines: DataFrame, so_headers: DataFrame) -> DataFrame:
    """Unpicked order lines that ask for units, with ``due_date`` and ``demand``: their units and those of all lines served before.

    An item's lines are served by due date (unknown last), then order and line.
    """
    lines = unpicked_sales_lines(so_lines, so_headers).select(
        "OrderLineID", "OrderID", "StockItemID", (-F.col("Quantity")).alias("Quantity"),
        F.col("InventoryImpactDate").alias("due_date")).where("Quantity > 0")
    undated = F.col("due_date").isNull()
    return sequence_balances(lines.withColumn("_undated", undated), "StockItemID", ["_undated", "due_date"],
                             ["_undated", "due_date", "OrderID", "OrderLineID"], "Quantity", running_col="demand").drop("_undated")


def expected_supply(po_lines: DataFrame, po_headers: DataFrame, items: DataFrame, as_of=SNAPSHOT_DAY) -> DataFrame:
    """Units that suppliers still owe, as ``SupplierID``, ``StockItemID``, ``day`` and ``units``.

    Overdue lines are expected the day after ``as_of``.  Lines without a date, or whose item is
    unknown, supply nothing.
    """
    lines = open_purchase_lines(po_lines, po_headers).where("ExpectedDeliveryDate is not null")
    return lines.join(items.select("StockItemID", "QuantityPerOuter"), "StockItemID") \
        .join(po_headers.select("PurchaseOrderID", "SupplierID"), "PurchaseOrderID") \
        .select("SupplierID", "StockItemID", F.greatest("ExpectedDeliveryDate", F.date_add(as_date(as_of), 1)).alias("day"),
                (F.col("Quantity").cast("bigint") * F.col("QuantityPerOuter")).alias("units"))


def filled_on(lines: DataFrame, supply: DataFrame, entity: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the first day by which the supply reaches a line's ``demand``; null if never.

    ``supply`` has ``day`` and ``units`` for each ``entity``, stock on hand included.  Each
    day that lifts the total stands at the total before it, so the last such day before a
    line in the merged order fills it.  Long rows of lines are cut into blocks, and the last
    day of each block is carried to the next ones.
    """
    entity = list(entity)
    days = supply.groupBy(*entity, "day").agg(F.sum("units").alias("units"))
    by_day = Window.partitionBy(*entity).orderBy("day")
    days = days.withColumn("total", F.sum("units").over(by_day)) \
        .withColumn("before", F.coalesce(F.max("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .where("total > before")
    rows = lines.select("*", F.col("demand").alias("_at"), F.lit(None).cast("struct<day:date,total:bigint>").alias("_day")) \
        .unionByName(days.select(*entity, F.col("before").alias("_at"), F.struct("day", "total").alias("_day")), allowMissingColumns=True) \
        .withColumn("_block", F.floor(F.col("_at") / BLOCK_UNITS))
    # At equal totals the line comes first: what was there before is enough for it.
    inside = Window.partitionBy(*entity, "_block").orderBy("_at", F.isnotnull("_day"))
    rows = rows.withColumn("_near", F.last("_day", ignorenulls=True).over(inside))
    carried = days.groupBy(*entity, F.floor(F.col("before") / BLOCK_UNITS).alias("_block")).agg(F.max(F.struct("day", "total")).alias("_last"))
    blocks = rows.select(*entity, "_block").distinct().join(carried, [*entity, "_block"], "left")
    blocks = blocks.select(*entity, "_block", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*entity).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    rows = rows.where("_day is null").join(blocks, [*entity, "_block"]).withColumn("_found", F.coalesce("_near", "_earlier"))
    return rows.select(*lines.columns, F.when(F.col("_found.total") >= F.col("demand"), F.col("_found.day")).alias(name))


def _on_hand(holdings: DataFrame, as_of) -> DataFrame:
    return holdings.select("StockItemID", as_date(as_of).alias("day"), F.col("QuantityOnHand").cast("bigint").alias("units"))


def order_promise_dates(holdings: DataFrame, items: DataFrame, so_lines: DataFrame, so_headers: DataFrame,
                        po_lines: DataFrame, po_headers: DataFrame, as_of=SNAPSHOT_DAY) -> DataFrame:
    """The day on which stock and expected deliveries can fill each open order line.

    Lines due earlier are served first.  ``promise_date`` is null if all known supply is
    not enough; ``days_late`` counts days after the due date.
    """
    supply = _on_hand(holdings, as_of).unionByName(
        expected_supply(po_lines, po_headers, items, as_of).drop("SupplierID"))
    promised = filled_on(open_demand(so_lines, so_headers), supply, ["StockItemID"], "promise_date")
    late = F.greatest(F.datediff("promise_date", "due_date"), F.lit(0))
    return promised.select("OrderLineID", "OrderID", "StockItemID", F.col("Quantity").cast("int").alias("Quantity"), "due_date", "promise_date",
                           F.when(F.col("promise_date").isNotNull() & F.col("due_date").isNotNull(), late).alias("days_late"))


def supplier_delay_impact(holdings: DataFrame, items: DataFrame, so_lines: DataFrame, so_headers: DataFrame,
                          po_lines: DataFrame, po_headers: DataFrame, delay_days: int = 14, as_of=SNAPSHOT_DAY) -> DataFrame:
    """Order lines that would be filled later if one supplier delivered ``delay_days`` late.

    Each supplier is looked at by itself: all other supply comes as expected.
    ``delayed_date`` is null if the line's units would then never come.
    """
    both, owed = ["SupplierID", "StockItemID"], expected_supply(po_lines, po_headers, items, as_of)
    stock = _on_hand(holdings, as_of)
    lines = filled_on(open_demand(so_lines, so_headers), stock.unionByName(owed.drop("SupplierID")), ["StockItemID"], "promise_date") \
        .where(F.col("promise_date") > as_date(as_of))
    # For each supplier of an item, the item's whole supply with this supplier's part put off.
    suppliers = owed.select(*both).distinct()
    others = stock.select("StockItemID", "day", "units", F.lit(None).cast("bigint").alias("from")).unionByName(
        owed.select("StockItemID", "day", "units", F.col("SupplierID").alias("from")))
    supply = suppliers.join(others, "StockItemID").withColumn(
        "day", F.when(F.col("from").eqNullSafe(F.col("SupplierID")), F.date_add("day", delay_days)).otherwise(F.col("day"))).drop("from")
    delayed = filled_on(lines.join(suppliers, "StockItemID"), supply, both, "delayed_date")
    later = F.col("delayed_date").isNull() | (F.col("delayed_date") > F.col("promise_date"))
    newly = (F.col("promise_date") <= F.col("due_date")) & (F.col("delayed_date").isNull() | (F.col("delayed_date") > F.col("due_date")))
    return delayed.where(later).select("SupplierID", "OrderLineID", "StockItemID", "promise_date", "delayed_date",
                                       F.coalesce(newly, F.lit(False)).alias("newly_late"))


def stock_age_layers(holdings: DataFrame, movements: DataFrame, as_of=SNAPSHOT_DAY) -> DataFrame:
    """The receipts that an item's stock on hand stems from, if the oldest stock leaves first.

    What is left of a receipt follows from the units received after it.  Stock that no
    receipt explains is in a row of its own, with nulls.
    """
    held = holdings.where("QuantityOnHand > 0").select("StockItemID", F.col("QuantityOnHand").cast("bigint").alias("_held"))
    received = F.to_date("TransactionOccurredWhen")
    receipts = current_versions(movements, columns=["StockItemID", "TransactionTypeID", "TransactionOccurredWhen", "Quantity"]) \
        .where((F.col("TransactionTypeID") == RECEIPT_TYPE) & (F.col("Quantity") > 0) & (received <= as_date(as_of))) \
        .select("StockItemID", "StockItemTransactionID", "TransactionOccurredWhen", F.col("Quantity").cast("bigint").alias("Quantity"),
                received.alias("received_on"))
    receipts = sequence_balances(receipts, "StockItemID", ["received_on"], ["TransactionOccurredWhen", "StockItemTransactionID"], "Quantity",
                                 running_col="_upto", entity_totals={"_all": F.col("Quantity")})
    left = F.least("Quantity", F.col("_held") - (F.col("_all") - F.col("_upto")))
    layers = receipts.join(held, "StockItemID").withColumn("units_left", left).where("units_left > 0").select(
        "StockItemID", "StockItemTransactionID", "received_on", F.datediff(as_date(as_of), "received_on").alias("age_days"), "units_left")
    known = receipts.groupBy("StockItemID").agg(F.sum("Quantity").alias("_all"))
    rest = held.join(known, "StockItemID", "left").withColumn("units_left", F.col("_held") - F.coalesce("_all", F.lit(0))).where("units_left > 0")
    return layers.unionByName(rest.select(
        "StockItemID", F.lit(None).cast("bigint").alias("StockItemTransactionID"), F.lit(None).cast("date").alias("received_on"),
        F.lit(None).cast("int").alias("age_days"), "units_left"))


def reorder_level_review(holdings: DataFrame, items: DataFrame, movements: DataFrame,
                         first_day="2013-01-01", last_day=SNAPSHOT_DAY, share: int = 95) -> DataFrame:
    """How well each item's reorder level covered the demand of past lead times.

    Every run of ``LeadTimeDays`` days in the history counts.  The demand of such a run
    changes only when a day with issues enters or leaves it, so an item has at most two
    rows for each such day, each standing for as many runs as follow without a change.
    ``suggested_level`` would have covered ``share`` percent of all runs.
    """
    first, last = as_date(first_day), as_date(last_day)
    level = holdings.select("StockItemID", "ReorderLevel").join(items.select("StockItemID", "LeadTimeDays"), "StockItemID") \
        .withColumn("_days", F.greatest("LeadTimeDays", F.lit(1))).withColumn("_runs", F.datediff(last, first) + 2 - F.col("_days"))
    day = F.to_date("TransactionOccurredWhen")
    demand = current_versions(movements, columns=["StockItemID", "TransactionTypeID", "TransactionOccurredWhen", "Quantity"]) \
        .where((F.col("TransactionTypeID") == 10) & day.between(first, last)) \
        .groupBy("StockItemID", F.datediff(day, first).alias("_day")).agg((-F.sum("Quantity")).alias("_units"))
    open_items = level.where("_runs > 0")
    entering = F.struct(F.greatest(F.col("_day") - F.col("_days") + 1, F.lit(0)).alias("start"), F.col("_units").alias("change"))
    leaving = F.struct((F.col("_day") + 1).alias("start"), (-F.col("_units")).alias("change"))
    changes = open_items.join(demand, "StockItemID").select("StockItemID", "_runs", F.explode(F.array(entering, leaving)).alias("c")) \
        .select("StockItemID", "_runs", "c.*").where("start < _runs") \
        .unionByName(open_items.select("StockItemID", "_runs", F.lit(0).alias("start"), F.lit(0).cast("bigint").alias("change"))) \
        .groupBy("StockItemID", "_runs", "start").agg(F.sum("change").alias("change"))
    by_start = Window.partitionBy("StockItemID").orderBy("start")
    runs = changes.select("StockItemID", F.sum("change").over(by_start).alias("total"),
                          (F.coalesce(F.lead("start").over(by_start), "_runs") - F.col("start")).alias("runs"))
    totals = runs.groupBy("StockItemID", "total").agg(F.sum("runs").alias("runs")) \
        .withColumn("_upto", F.sum("runs").over(Window.partitionBy("StockItemID").orderBy("total"))).join(open_items, "StockItemID")
    found = totals.groupBy("StockItemID").agg(
        F.max("total").alias("peak_demand"),
        (F.coalesce(F.sum(F.when(F.col("total") <= F.col("ReorderLevel"), F.col("runs"))), F.lit(0)) / F.max("_runs")).alias("covered_share"),
        F.min(F.when(100 * F.col("_upto") >= share * F.col("_runs"), F.col("total"))).alias("suggested_level"))
    return level.join(found, "StockItemID", "left").select(
        "StockItemID", "LeadTimeDays", "ReorderLevel", "peak_demand", "covered_share", "suggested_level")
