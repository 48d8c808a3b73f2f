"""Jobs over a table folder: stock movements, holdings and cold-room readings."""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import coldroom as C
from stockflow.operators import holdings as H
from stockflow.operators import movements as M
from stockflow.operators import sketches as K
from stockflow.operators import tracing as T
from stockflow.session import shared_dir
from stockflow.sources.tables import Warehouse
from stockflow.streaming.store import KeyedStore

# Columns the per-item, per-day reports need from the current movements.
_ITEM_DAY = ("StockItemID", "TransactionOccurredWhen", "Quantity")

# Name under which the labelled movements are published.
MOVEMENTS_VIEW = "vw_warehouse_stockitemtransaction"


def _current(w: Warehouse, *columns: str) -> DataFrame:
    return M.current_versions(w.warehouse_stockitemtransactions,
                              columns=list(columns) or None)


def movement_current_versions(spark: SparkSession, base: str,
                              store: str | None = None) -> DataFrame:
    """Merge the movements into the stored current-movements table; return it.

    The table is kept by :class:`~stockflow.streaming.store.KeyedStore` at
    ``store``; name a folder to go on with a table from earlier runs.  By
    default a new one is made below the shared checkpoint folder.  Without a
    shared folder nothing can be stored: a warning says so and the current
    versions are returned as they are.
    """
    movements = Warehouse(spark, base).warehouse_stockitemtransactions
    if store is None:
        root = shared_dir(spark)
        if not root:
            warnings.warn("spark.checkpoint.dir is not set, so the current movements are not stored", stacklevel=2)
            return M.current_versions(movements)
        store = f"{root.rstrip('/')}/stockflow/current_movements-{uuid.uuid4().hex}"
    table = KeyedStore(spark, store, "StockItemTransactionID", "LastEditedWhen")
    table.merge(movements)
    return table.read()


def enriched_movements(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    out = M.enriched_movements(w.warehouse_stockitemtransactions, w.warehouse_stockitems,
                               w.application_transactiontypes, w.sales_customers,
                               w.purchasing_suppliers)
    out.createOrReplaceTempView(MOVEMENTS_VIEW)
    return out


def movement_type_summary(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return M.movement_type_summary(
        _current(w, "TransactionTypeID", "TransactionOccurredWhen", "Quantity"),
        w.application_transactiontypes)


def daily_item_movements(spark: SparkSession, base: str) -> DataFrame:
    return M.daily_item_movements(_current(Warehouse(spark, base), *_ITEM_DAY))


def stock_history_by_day(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return M.stock_history_by_day(_current(w, *_ITEM_DAY), w.warehouse_stockitemholdings)


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return M.late_arrival_report(Warehouse(spark, base).warehouse_stockitemtransactions)


def duplicate_movement_report(spark: SparkSession, base: str) -> DataFrame:
    return M.duplicate_movement_report(Warehouse(spark, base).warehouse_stockitemtransactions)


def invoice_movement_mismatch(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return M.invoice_movement_mismatch(_current(w, "InvoiceID", "CustomerID"), w.sales_invoices)


def days_of_cover(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return M.days_of_cover(_current(w, "TransactionTypeID", *_ITEM_DAY),
                           w.warehouse_stockitemholdings)


def cover_below_lead_time(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return M.cover_below_lead_time(days_of_cover(spark, base), w.warehouse_stockitems)


def stock_turnover(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return M.stock_turnover(_current(w, "TransactionTypeID", *_ITEM_DAY),
                            w.warehouse_stockitemholdings)


def slow_moving_items(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return M.slow_moving_items(_current(w, "TransactionTypeID", *_ITEM_DAY),
                               w.warehouse_stockitemholdings)


def approx_distinct_customers_per_item(spark: SparkSession, base: str) -> DataFrame:
    return M.approx_distinct_customers_per_item(
        Warehouse(spark, base).warehouse_stockitemtransactions)


def approx_top_selling_items(spark: SparkSession, base: str) -> DataFrame:
    return K.approx_top_selling_items(Warehouse(spark, base).sales_orderlines)


def stocktake_variance(spark: SparkSession, base: str) -> DataFrame:
    return H.stocktake_variance(Warehouse(spark, base).warehouse_stockitemholdings)


def stock_valuation(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return H.stock_valuation(w.warehouse_stockitemholdings, w.warehouse_stockitems)


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return C.unique_readings(Warehouse(spark, base).warehouse_coldroomtemperatures)


def cold_room_hourly_stats_batch(spark: SparkSession, base: str) -> DataFrame:
    """Hourly reading statistics per sensor, computed at once from the table."""
    return C.hourly_stats(_readings(spark, base))


def cold_room_excursions(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive readings above the chiller threshold, per sensor."""
    return C.excursions(_readings(spark, base))


def cold_room_sensor_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps of more than ten minutes between a sensor's readings."""
    return C.sensor_gaps(_readings(spark, base))


def cold_room_feed_health(spark: SparkSession, base: str) -> DataFrame:
    """Rows, unique, redelivered, late and null readings per sensor and day."""
    return C.feed_health(Warehouse(spark, base).warehouse_coldroomtemperatures)


def recall_trace(spark: SparkSession, base: str, as_of=M.SNAPSHOT_DAY) -> DataFrame:
    """The customers who got units of each supplier delivery."""
    w = Warehouse(spark, base)
    return T.recall_trace(w.warehouse_stockitemtransactions, w.warehouse_stockitemholdings, as_of)


def closed_month_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Items and months whose movements changed after the month was closed."""
    return M.closed_month_restatements(Warehouse(spark, base).warehouse_stockitemtransactions)
