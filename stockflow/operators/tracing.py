"""Which customers got the units of which delivery.

An item's units are numbered in the order in which they come in.  As the oldest leave
first, they go out in the same order, so a delivery and a customer's issue are both
ranges of unit numbers, and what they share is what the customer got of the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import as_date
from stockflow.operators.movements import ISSUE_TYPE, current_versions
from stockflow.operators.orders import SNAPSHOT_DAY

RECEIPT_TYPE = 11     # stock received from a supplier
BLOCK_UNITS = 50_000  # unit numbers of an item that are matched in one task


def unit_ranges(movements: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` to each movement: the numbers of the units that it brings in or takes out.

    ``movements`` holds one row per movement.  An item starts with the stock on hand less the
    sum of its movements, at least 0.  Units taken out when none are left have no number; the range
    then ends early, or is empty.

    Sums and lowest balances are taken per item and day; one row per day carries them on, so a busy
    item is spread over many tasks.
    """
    when = F.to_date("TransactionOccurredWhen")
    rows = movements.withColumn("_day", when).withColumn("_in", F.greatest(F.col("Quantity").cast("bigint"), F.lit(0)))
    in_day = Window.partitionBy("StockItemID", "_day").orderBy("TransactionOccurredWhen", "StockItemTransactionID")
    upto, earlier = (in_day.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    rows = rows.withColumn("_net", F.sum("Quantity").over(upto)).withColumn("_received", F.sum("_in").over(upto)) \
        .withColumn("_low", F.min("_net").over(earlier))

    days = rows.groupBy("StockItemID", "_day").agg(
        F.sum("Quantity").alias("net"), F.sum("_in").alias("received"), F.min("_net").alias("low"))
    item = Window.partitionBy("StockItemID")
    before = item.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(holdings.select("StockItemID", F.col("QuantityOnHand").cast("bigint").alias("held")), "StockItemID", "left") \
        .withColumn("_first", F.greatest(F.coalesce("held", F.lit(0)) - F.sum("net").over(item), F.lit(0))) \
        .withColumn("_net_before", F.coalesce(F.sum("net").over(before), F.lit(0))) \
        .withColumn("_received_before", F.coalesce(F.sum("received").over(before), F.lit(0))) \
        .withColumn("_low_before", F.min(F.col("_net_before") + F.col("low")).over(before)) \
        .drop("net", "received", "low", "held")

    # Units asked for in vain lift the balance back to 0; the lowest balance so far tells how many there were.
    lowest = F.least(F.col("_low_before"), F.col("_net_before") + F.col("_low"))
    in_vain = F.greatest(-(F.col("_first") + lowest), F.lit(0))
    stock = F.col("_first") + F.col("_net_before") + F.col("_net") - F.col("Quantity") + in_vain
    received = F.col("_first") + F.col("_received_before") + F.col("_received")
    start = F.when(F.col("Quantity") > 0, received - F.col("_in")).otherwise(received - stock)
    units = F.when(F.col("Quantity") > 0, F.col("_in")).otherwise(F.least(stock, -F.col("Quantity")))
    return rows.join(days, ["StockItemID", "_day"]).withColumn("start", start).withColumn("end", F.col("start") + units) \
        .select(*movements.columns, "start", "end")


def recall_trace(movements: DataFrame, holdings: DataFrame, as_of=SNAPSHOT_DAY) -> DataFrame:
    """For each delivery, the customers who got units of it, how many, and the first and last day.

    Deliveries and issues are merged in one sorted pass over the unit numbers, in blocks of
    ``BLOCK_UNITS``, so neither is compared with all the others of its item.  Issues without a
    customer count as one customer, null.
    """
    columns = ["StockItemID", "TransactionTypeID", "CustomerID", "SupplierID", "PurchaseOrderID", "TransactionOccurredWhen", "Quantity"]
    current = current_versions(movements, columns=columns).where(F.to_date("TransactionOccurredWhen") <= as_date(as_of))
    delivery = (F.col("TransactionTypeID") == RECEIPT_TYPE) & (F.col("Quantity") > 0)
    issue = (F.col("TransactionTypeID") == ISSUE_TYPE) & (F.col("Quantity") < 0)
    ranges = unit_ranges(current, holdings).where((delivery | issue) & (F.col("end") > F.col("start"))).select(
        "StockItemID", "start", "end",
        F.when(delivery, F.struct("StockItemTransactionID", "SupplierID", "PurchaseOrderID", "end")).alias("_delivery"),
        F.when(issue, F.struct("CustomerID", F.to_date("TransactionOccurredWhen").alias("day"), "end")).alias("_issue"))
    # A range that reaches into several blocks has a row in each, so no block needs to know another.
    rows = ranges.withColumn("_block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_UNITS), F.floor((F.col("end") - 1) / BLOCK_UNITS)))) \
        .withColumn("start", F.greatest("start", F.col("_block") * BLOCK_UNITS))
    by_number = Window.partitionBy("StockItemID", "_block").orderBy("start")
    so_far = by_number.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = rows.select(
        "StockItemID", "start", F.last("_delivery", ignorenulls=True).over(so_far).alias("d"), F.last("_issue", ignorenulls=True).over(so_far).alias("i"),
        F.coalesce(F.lead("start").over(by_number), (F.col("_block") + 1) * BLOCK_UNITS).alias("next")) \
        .where("d is not null and i is not null") \
        .withColumn("units", F.least("next", "d.end", "i.end") - F.col("start")).where("units > 0")
    return shared.groupBy("d.StockItemTransactionID", "i.CustomerID", "StockItemID", "d.SupplierID", "d.PurchaseOrderID").agg(
        F.sum("units").alias("units"), F.min("i.day").alias("first_issued"), F.max("i.day").alias("last_issued"))
