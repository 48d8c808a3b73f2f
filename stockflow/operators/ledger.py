"""The stock ledger: opening stock, open sales and open purchases per item.

The ledger answers "which items will run short, and when?".  Each item gets
an ``ON-HAND`` row for the snapshot, a negative ``SALES`` row per open sales
line and a positive ``PURCHASE`` row per open purchase line, with a projected
balance per row.

Two balances are offered:

* ``"previous"`` (the default) is the long-standing report balance: this
  row's quantity plus the previous row's quantity.  It is *not* a running
  total; quantities 100, -30, -20 give 100, 70, -50.  Two consecutive sales
  therefore flag an item as at risk even when stock remains.
* ``"running"`` is the true running total of quantities.

Rows of one item are ordered by date (nulls first), then ``ON-HAND``,
``SALES``, ``PURCHASE``, then order ID, line ID and quantity, so the balance
is deterministic even when several rows share a day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import as_date
from stockflow.operators.orders import (
    SNAPSHOT_DAY,
    open_purchase_lines,
    open_sales_lines,
)
from stockflow.operators.sequence import sequence_balances
from stockflow.session import cut_lineage

LOW_STOCK = 1000
# Purchase orders left out of the ledger by default (a known bad order).
EXCLUDED_PURCHASE_ORDERS = (2074,)

ORDER_TYPE_RANK = {"ON-HAND": 0, "SALES": 1, "PURCHASE": 2}

LEDGER_COLUMNS = [
    "OrderType", "OrderID", "OrderLineID", "StockItemID", "Quantity",
    "InventoryImpactDate", "ExpectedQuantityOnHand", "StockItemName",
    "Stock_SupplierID", "Stock_LeadTimeDays",
]
# Columns that fix the order of an item's rows.
LEDGER_ORDER = ["InventoryImpactDate", "_type_rank", "OrderID", "OrderLineID", "Quantity"]


def _tagged(df: DataFrame, tag: str) -> DataFrame:
    return df.select(
        F.lit(tag).alias("OrderType"),
        F.col("OrderID").cast("bigint").alias("OrderID"),
        F.col("OrderLineID").cast("bigint").alias("OrderLineID"),
        F.col("StockItemID").cast("bigint").alias("StockItemID"),
        F.col("Quantity").cast("int").alias("Quantity"),
        F.col("InventoryImpactDate").cast("date").alias("InventoryImpactDate"),
        F.lit(ORDER_TYPE_RANK[tag]).alias("_type_rank"),
    )


def ledger_movements(so_lines: DataFrame, so_headers: DataFrame,
                     po_lines: DataFrame, po_headers: DataFrame,
                     as_of=SNAPSHOT_DAY,
                     exclude_pos: Iterable[int] = EXCLUDED_PURCHASE_ORDERS) -> DataFrame:
    """The ``SALES`` and ``PURCHASE`` rows of the ledger, before balances."""
    sales = _tagged(open_sales_lines(so_lines, so_headers, as_of), "SALES")
    purchases = open_purchase_lines(po_lines, po_headers)
    exclude = list(exclude_pos)
    if exclude:
        purchases = purchases.filter(~F.col("PurchaseOrderID").isin(exclude))
    purchases = _tagged(purchases.select(
        F.col("PurchaseOrderID").alias("OrderID"),
        F.col("PurchaseOrderLineID").alias("OrderLineID"),
        "StockItemID", "Quantity",
        F.col("ExpectedDeliveryDate").alias("InventoryImpactDate")), "PURCHASE")
    return sales.unionByName(purchases)


def ledger_with_order_keys(holdings: DataFrame, items: DataFrame,
                      so_lines: DataFrame, so_headers: DataFrame,
                      po_lines: DataFrame, po_headers: DataFrame,
                      as_of=SNAPSHOT_DAY, low_stock: int = LOW_STOCK,
                      exclude_pos: Iterable[int] = EXCLUDED_PURCHASE_ORDERS,
                      balance: str = "previous") -> DataFrame:
    if balance not in ("previous", "running"):
        raise ValueError(f"balance must be 'previous' or 'running', not {balance!r}")
    movements = ledger_movements(so_lines, so_headers, po_lines, po_headers,
                                 as_of, exclude_pos)
    # Every holding enters as an ON-HAND row.  One whose item has no sales or
    # purchase row is alone in its item, so it can be dropped after the
    # balances (when it is not low) without changing any other balance; the
    # per-item count of movements comes from the small carry table.
    on_hand = holdings.select(
        F.lit("ON-HAND").alias("OrderType"),
        F.lit(None).cast("bigint").alias("OrderID"),
        F.lit(None).cast("bigint").alias("OrderLineID"),
        F.col("StockItemID").cast("bigint").alias("StockItemID"),
        F.col("QuantityOnHand").cast("int").alias("Quantity"),
        as_date(as_of).alias("InventoryImpactDate"),
        F.lit(ORDER_TYPE_RANK["ON-HAND"]).alias("_type_rank"))
    rows = movements.unionByName(on_hand).withColumns({
        "_dated": F.col("InventoryImpactDate").isNotNull(),
        "_day": F.col("InventoryImpactDate"),
    })
    name = "_balance"
    rows = sequence_balances(
        rows, entity="StockItemID", chunk=["_dated", "_day", "_type_rank"],
        order=LEDGER_ORDER, value="Quantity",
        previous_col=name if balance == "previous" else None,
        running_col=name if balance == "running" else None,
        entity_totals={"_moves": (F.col("OrderType") != F.lit("ON-HAND")).cast("int")})
    rows = rows.filter((F.col("_type_rank") != ORDER_TYPE_RANK["ON-HAND"])
                       | (F.col("Quantity") < F.lit(low_stock)) | (F.col("_moves") > 0))
    master = items.select(
        F.col("StockItemID"), "StockItemName",
        F.col("SupplierID").alias("Stock_SupplierID"),
        F.col("LeadTimeDays").cast("int").alias("Stock_LeadTimeDays"))
    return rows.join(master, "StockItemID", "inner").select(
        *[c for c in LEDGER_COLUMNS[:6]],
        F.col(name).cast("int").alias("ExpectedQuantityOnHand"),
        "StockItemName", "Stock_SupplierID", "Stock_LeadTimeDays", "_type_rank")


def stock_ledger(holdings: DataFrame, items: DataFrame,
                 so_lines: DataFrame, so_headers: DataFrame,
                 po_lines: DataFrame, po_headers: DataFrame,
                 as_of=SNAPSHOT_DAY, low_stock: int = LOW_STOCK,
                 exclude_pos: Iterable[int] = EXCLUDED_PURCHASE_ORDERS,
                 balance: str = "previous") -> DataFrame:
    """The per-item stock ledger with projected balances.

    ``ON-HAND`` rows are written for holdings below ``low_stock`` and for
    every item with an open sales or purchase row; they are dated ``as_of``.
    Sales count when due after ``as_of``; purchases whatever their date,
    except the orders in ``exclude_pos``.  Items missing from the item
    master drop out.  ``balance`` picks ``"previous"`` or ``"running"``.
    """
    return ledger_with_order_keys(holdings, items, so_lines, so_headers, po_lines,
                             po_headers, as_of, low_stock, exclude_pos,
                             balance).drop("_type_rank")


def _at_risk(ledger: DataFrame) -> DataFrame:
    # The ledger feeds two branches (the per-item minimum and the rows kept);
    # materialising it once in the shared checkpoint folder avoids computing
    # it twice.
    ledger = cut_lineage(ledger)
    short_items = ledger.groupBy("StockItemID").agg(
        F.min("ExpectedQuantityOnHand").alias("_lowest")) \
        .filter(F.col("_lowest") < 0).select("StockItemID")
    return ledger.join(short_items, "StockItemID", "left_semi")


def stock_at_risk(ledger: DataFrame) -> DataFrame:
    """Every ledger row of each item whose balance goes below zero anywhere.

    Sorted by item, then date.  Works on either balance mode.  The ledger is
    computed (and checkpointed) when this is called.
    """
    return _at_risk(ledger).select(*LEDGER_COLUMNS).orderBy(
        F.col("StockItemID").asc_nulls_first(),
        F.col("InventoryImpactDate").asc_nulls_first())


def _capitals(text: str) -> str:
    """SQL for ``text`` upper-cased one character at a time; characters that would become several stay."""
    return (f"array_join(transform(regexp_extract_all({text}, '(?s).', 0), "
            "c -> if(length(upper(c)) = 1, upper(c), c)), '')")


def name_matches(name: str, fragment: str) -> str:
    """SQL condition: ``name`` contains ``fragment``, whose ``%`` and ``_`` are wildcards, ignoring case."""
    return f"{_capitals(name)} LIKE concat('%', replace({_capitals(fragment)}, '^', '^^'), '%') ESCAPE '^'"


def find_stock_items(items: DataFrame, ledger: DataFrame,
                     fragment: str | None) -> DataFrame:
    """Ledger items whose name contains ``fragment``, ignoring case.

    ``%`` and ``_`` in the fragment are wildcards, an empty fragment matches
    every name and a null one none.  The fragment is passed as a value, never
    spliced into SQL text.
    """
    hits = items.select("StockItemID", "StockItemName", F.lit(fragment).cast("string").alias("_fragment")) \
        .filter(F.expr(name_matches("StockItemName", "_fragment"))).drop("_fragment")
    return hits.join(ledger.select("StockItemID"), "StockItemID", "left_semi") \
        .orderBy("StockItemID")


def item_inventory(ledger_with_keys: DataFrame, item_id) -> DataFrame:
    """One item's ledger rows in ledger order (date first, nulls first)."""
    return ledger_with_keys.filter(F.col("StockItemID") == F.lit(item_id)) \
        .orderBy(*[F.col(c).asc_nulls_first() for c in LEDGER_ORDER]) \
        .select(*LEDGER_COLUMNS)


def first_shortfall_date(running_ledger: DataFrame) -> DataFrame:
    """Per item that runs short: first shortfall, lowest point, final balance.

    One grouped aggregate: the smallest ``(order key)`` among negative rows
    is the first shortfall, and the smallest ``(balance, order key)`` is the
    lowest point reached first.
    """
    bal = F.col("ExpectedQuantityOnHand")
    key = [F.col(c) for c in LEDGER_ORDER]
    agg = running_ledger.groupBy("StockItemID").agg(
        F.min(F.when(bal < 0, F.struct(*key, bal.alias("b")))).alias("_short"),
        F.min(F.struct(bal.alias("b"), *key)).alias("_low"),
        F.sum("Quantity").alias("_final"),
    )
    return agg.filter(F.col("_short").isNotNull()).select(
        "StockItemID",
        F.col("_short.InventoryImpactDate").alias("short_date"),
        F.col("_short.b").cast("int").alias("short_balance"),
        F.col("_low.InventoryImpactDate").alias("lowest_date"),
        F.col("_low.b").cast("int").alias("lowest_balance"),
        F.col("_final").cast("int").alias("final_balance"))


def expedite_candidates(running_ledger: DataFrame,
                        as_of=SNAPSHOT_DAY) -> DataFrame:
    """Open purchase lines that could be rushed to cover a first shortfall.

    For each item whose running balance goes negative, ``short_date`` is the
    date of the first negative row and ``rush_date`` is ``as_of`` plus the
    item's lead time.  A purchase due on or after ``short_date`` qualifies
    when ``rush_date`` is not later than ``short_date``.
    """
    # Used twice below (shortfalls and purchase rows): materialise it once.
    ledger = cut_lineage(running_ledger)
    bal = F.col("ExpectedQuantityOnHand")
    key = [F.col(c) for c in LEDGER_ORDER]
    shorts = ledger.groupBy("StockItemID").agg(
        F.min(F.when(bal < 0, F.struct(*key))).alias("_short"),
        F.first("Stock_LeadTimeDays", ignorenulls=True).alias("_lead"),
    ).filter(F.col("_short").isNotNull()).select(
        "StockItemID",
        F.col("_short.InventoryImpactDate").alias("short_date"),
        F.date_add(as_date(as_of), F.col("_lead")).alias("rush_date"),
    ).filter(F.col("rush_date") <= F.col("short_date"))
    purchases = ledger.filter(F.col("OrderType") == "PURCHASE").select(
        "StockItemID",
        F.col("OrderID").alias("PurchaseOrderID"),
        F.col("OrderLineID").alias("PurchaseOrderLineID"),
        F.col("InventoryImpactDate").alias("ExpectedDeliveryDate"),
        "Quantity")
    return purchases.join(shorts, "StockItemID", "inner") \
        .filter(F.col("ExpectedDeliveryDate") >= F.col("short_date")) \
        .select("StockItemID", "short_date", "rush_date", "PurchaseOrderID",
                "PurchaseOrderLineID", "ExpectedDeliveryDate", "Quantity")


def open_order_book(holdings: DataFrame, items: DataFrame,
                    open_sales: DataFrame, open_purchases: DataFrame) -> DataFrame:
    """Net each item's stock on hand against open demand and open supply.

    Built as one union and one grouped aggregate rather than a chain of full
    outer joins, so the only wide step is a partially aggregated shuffle.
    Supply is converted from outer packs to units with the item's
    ``QuantityPerOuter``; it is null when an item has supply but no master
    row.
    """
    null_long = F.lit(None).cast("bigint")
    held = holdings.select(
        "StockItemID", F.col("QuantityOnHand").cast("int").alias("on_hand"),
        F.lit(0).cast("bigint").alias("demand"), F.lit(0).cast("bigint").alias("outers"),
        null_long.alias("units"), F.lit(0).alias("supply_line"))
    demand = open_sales.select(
        "StockItemID", F.lit(None).cast("int").alias("on_hand"),
        (-F.col("Quantity")).cast("bigint").alias("demand"),
        F.lit(0).cast("bigint").alias("outers"), null_long.alias("units"),
        F.lit(0).alias("supply_line"))
    supply = open_purchases.join(
        items.select("StockItemID", "QuantityPerOuter"), "StockItemID", "left"
    ).select(
        "StockItemID", F.lit(None).cast("int").alias("on_hand"),
        F.lit(0).cast("bigint").alias("demand"),
        F.col("Quantity").cast("bigint").alias("outers"),
        (F.col("Quantity").cast("bigint") * F.col("QuantityPerOuter")).alias("units"),
        F.lit(1).alias("supply_line"))
    book = held.unionByName(demand).unionByName(supply).groupBy("StockItemID").agg(
        F.max("on_hand").alias("on_hand"),
        F.sum("demand").alias("open_demand"),
        F.sum("outers").alias("open_supply_outers"),
        F.when(F.sum("supply_line") > 0, F.sum("units"))
         .otherwise(F.lit(0).cast("bigint")).alias("open_supply_units"),
    )
    return book.select(
        "StockItemID", "on_hand", "open_demand", "open_supply_outers",
        "open_supply_units",
        (F.coalesce(F.col("on_hand").cast("bigint"), F.lit(0).cast("bigint"))
         - F.col("open_demand")
         + F.coalesce(F.col("open_supply_units"), F.lit(0).cast("bigint"))).alias("net_units"))


def reorder_suggestions(book: DataFrame, holdings: DataFrame, items: DataFrame) -> DataFrame:
    """Outer packs to order for items whose net position is below reorder level.

    ``suggested_outers`` is the smallest whole number of packs that lifts
    ``net_units`` to the target stock level, and at least one.
    """
    levels = holdings.select("StockItemID", "ReorderLevel", "TargetStockLevel")
    master = items.select("StockItemID", "SupplierID", "QuantityPerOuter")
    joined = book.select("StockItemID", "net_units") \
        .join(levels, "StockItemID", "inner").join(master, "StockItemID", "inner") \
        .filter(F.col("net_units") < F.col("ReorderLevel"))
    gap = F.col("TargetStockLevel").cast("bigint") - F.col("net_units")
    per = F.col("QuantityPerOuter").cast("bigint")
    packs = F.when(per > 0, F.ceil(gap / per))
    return joined.select(
        "StockItemID", "SupplierID", "net_units", "ReorderLevel", "TargetStockLevel",
        "QuantityPerOuter",
        F.greatest(packs.cast("bigint"), F.lit(1).cast("bigint")).alias("suggested_outers"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
# Tests compare the DataFrame operators above with these statements.  They
# use the default parameters: snapshot 2016-05-31, low stock 1000, purchase
# order 2074 excluded.
_LEDGER_ROWS_SQL = r"""
WITH so AS (
  SELECT OrderID,
         CASE WHEN regexp_full_match(trim(ExpectedDeliveryDate), '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(trim(ExpectedDeliveryDate), '%d/%m/%Y') AS DATE) END AS due
  FROM sales_orders
), sales AS (
  SELECT 'SALES' AS OrderType, l.OrderID, l.OrderLineID, l.StockItemID,
         CAST(-l.Quantity AS INTEGER) AS Quantity, so.due AS InventoryImpactDate, 1 AS type_rank
  FROM sales_orderlines l JOIN so ON l.OrderID = so.OrderID
  WHERE (l.PickingCompletedWhen IS NULL OR trim(l.PickingCompletedWhen) IN ('', 'NULL'))
    AND so.due >= DATE '2016-06-01'
), purchases AS (
  SELECT 'PURCHASE', l.PurchaseOrderID, l.PurchaseOrderLineID, l.StockItemID,
         CAST(l.OrderedOuters AS INTEGER), h.ExpectedDeliveryDate, 2
  FROM purchasing_purchaseorderlines l
  JOIN purchasing_purchaseorders h ON l.PurchaseOrderID = h.PurchaseOrderID
  WHERE (l.LastReceiptDate IS NULL OR trim(l.LastReceiptDate) IN ('', 'NULL'))
    AND l.PurchaseOrderID <> 2074
), moves AS (
  SELECT * FROM sales UNION ALL SELECT * FROM purchases
), onhand AS (
  SELECT 'ON-HAND', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), StockItemID,
         QuantityOnHand, DATE '2016-05-31', 0
  FROM warehouse_stockitemholdings
  WHERE QuantityOnHand < 1000 OR StockItemID IN (SELECT StockItemID FROM moves)
), all_rows AS (
  SELECT * FROM moves UNION ALL SELECT * FROM onhand
)
"""

_LEDGER_WINDOW = ("PARTITION BY StockItemID ORDER BY InventoryImpactDate NULLS FIRST, "
                  "type_rank, OrderID NULLS FIRST, OrderLineID NULLS FIRST, Quantity")


def _ledger_sql(balance_expr: str) -> str:
    return _LEDGER_ROWS_SQL + f"""
, bal AS (
  SELECT *, CAST({balance_expr} AS INTEGER) AS ExpectedQuantityOnHand
  FROM all_rows WINDOW w AS ({_LEDGER_WINDOW})
), ledger AS (
  SELECT b.OrderType, b.OrderID, b.OrderLineID, b.StockItemID, b.Quantity,
         b.InventoryImpactDate, b.ExpectedQuantityOnHand, s.StockItemName,
         s.SupplierID AS Stock_SupplierID, s.LeadTimeDays AS Stock_LeadTimeDays, b.type_rank
  FROM bal b JOIN warehouse_stockitems s ON b.StockItemID = s.StockItemID
)
"""


_PREVIOUS_LEDGER_CTE = _ledger_sql("coalesce(lag(Quantity) OVER w, 0) + Quantity")
_RUNNING_LEDGER_CTE = _ledger_sql(
    "sum(Quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
_LEDGER_SELECT = """SELECT OrderType, OrderID, OrderLineID, StockItemID, Quantity,
  InventoryImpactDate, ExpectedQuantityOnHand, StockItemName, Stock_SupplierID, Stock_LeadTimeDays
FROM ledger"""

STOCK_LEDGER_SQL = _PREVIOUS_LEDGER_CTE + _LEDGER_SELECT
STOCK_LEDGER_RUNNING_SQL = _RUNNING_LEDGER_CTE + _LEDGER_SELECT
_AT_RISK_FILTER = """
WHERE StockItemID IN (SELECT StockItemID FROM ledger WHERE ExpectedQuantityOnHand < 0)
ORDER BY StockItemID, InventoryImpactDate NULLS FIRST"""
STOCK_AT_RISK_SQL = _PREVIOUS_LEDGER_CTE + _LEDGER_SELECT + _AT_RISK_FILTER
STOCK_AT_RISK_RUNNING_SQL = _RUNNING_LEDGER_CTE + _LEDGER_SELECT + _AT_RISK_FILTER

FIND_STOCK_ITEMS_SQL = _PREVIOUS_LEDGER_CTE + """
SELECT StockItemID, StockItemName FROM warehouse_stockitems
WHERE upper(StockItemName) LIKE '%' || upper('widget') || '%'
  AND StockItemID IN (SELECT StockItemID FROM ledger)
ORDER BY StockItemID"""

ITEM_INVENTORY_SQL = _PREVIOUS_LEDGER_CTE + _LEDGER_SELECT + """
WHERE StockItemID = 7
ORDER BY InventoryImpactDate NULLS FIRST, type_rank, OrderID NULLS FIRST,
         OrderLineID NULLS FIRST, Quantity"""

FIRST_SHORTFALL_DATE_SQL = _RUNNING_LEDGER_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER ({_LEDGER_WINDOW}) AS pos FROM ledger
), firsts AS (
  SELECT StockItemID,
         arg_min(InventoryImpactDate, pos) FILTER (WHERE ExpectedQuantityOnHand < 0) AS short_date,
         arg_min(ExpectedQuantityOnHand, pos) FILTER (WHERE ExpectedQuantityOnHand < 0) AS short_balance,
         min(ExpectedQuantityOnHand) AS lowest_balance,
         CAST(sum(Quantity) AS INTEGER) AS final_balance
  FROM ranked GROUP BY StockItemID
  HAVING count(*) FILTER (WHERE ExpectedQuantityOnHand < 0) > 0
)
SELECT f.StockItemID, f.short_date, f.short_balance,
       (SELECT arg_min(r.InventoryImpactDate, r.pos) FROM ranked r
        WHERE r.StockItemID = f.StockItemID AND r.ExpectedQuantityOnHand = f.lowest_balance) AS lowest_date,
       f.lowest_balance, f.final_balance
FROM firsts f"""

EXPEDITE_CANDIDATES_SQL = _RUNNING_LEDGER_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER ({_LEDGER_WINDOW}) AS pos FROM ledger
), shorts AS (
  SELECT StockItemID,
         arg_min(InventoryImpactDate, pos) FILTER (WHERE ExpectedQuantityOnHand < 0) AS short_date,
         CAST(DATE '2016-05-31' + INTERVAL (any_value(Stock_LeadTimeDays)) DAY AS DATE) AS rush_date
  FROM ranked GROUP BY StockItemID
  HAVING count(*) FILTER (WHERE ExpectedQuantityOnHand < 0) > 0
)
SELECT s.StockItemID, s.short_date, s.rush_date, l.OrderID AS PurchaseOrderID,
       l.OrderLineID AS PurchaseOrderLineID, l.InventoryImpactDate AS ExpectedDeliveryDate, l.Quantity
FROM ledger l JOIN shorts s ON l.StockItemID = s.StockItemID
WHERE l.OrderType = 'PURCHASE' AND l.InventoryImpactDate >= s.short_date
  AND s.rush_date <= s.short_date"""

_OPEN_BOOK_CTE = r"""
WITH so AS (
  SELECT OrderID,
         CASE WHEN regexp_full_match(trim(ExpectedDeliveryDate), '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(trim(ExpectedDeliveryDate), '%d/%m/%Y') AS DATE) END AS due
  FROM sales_orders
), demand AS (
  SELECT l.StockItemID, sum(l.Quantity) AS d
  FROM sales_orderlines l JOIN so ON l.OrderID = so.OrderID
  WHERE l.PickingCompletedWhen IS NULL OR trim(l.PickingCompletedWhen) IN ('', 'NULL')
  GROUP BY l.StockItemID
), supply AS (
  SELECT l.StockItemID, sum(l.OrderedOuters) AS outers,
         sum(CAST(l.OrderedOuters AS BIGINT) * s.QuantityPerOuter) AS units
  FROM purchasing_purchaseorderlines l
  JOIN purchasing_purchaseorders h ON l.PurchaseOrderID = h.PurchaseOrderID
  LEFT JOIN warehouse_stockitems s ON l.StockItemID = s.StockItemID
  WHERE l.LastReceiptDate IS NULL OR trim(l.LastReceiptDate) IN ('', 'NULL')
  GROUP BY l.StockItemID
), ids AS (
  SELECT StockItemID FROM warehouse_stockitemholdings
  UNION SELECT StockItemID FROM demand UNION SELECT StockItemID FROM supply
), book AS (
  SELECT i.StockItemID, h.QuantityOnHand AS on_hand,
         CAST(coalesce(d.d, 0) AS BIGINT) AS open_demand,
         CAST(coalesce(s.outers, 0) AS BIGINT) AS open_supply_outers,
         CAST(CASE WHEN s.StockItemID IS NULL THEN 0 ELSE s.units END AS BIGINT) AS open_supply_units
  FROM ids i
  LEFT JOIN warehouse_stockitemholdings h ON i.StockItemID = h.StockItemID
  LEFT JOIN demand d ON i.StockItemID = d.StockItemID
  LEFT JOIN supply s ON i.StockItemID = s.StockItemID
)
"""

OPEN_ORDER_BOOK_SQL = _OPEN_BOOK_CTE + """
SELECT StockItemID, on_hand, open_demand, open_supply_outers, open_supply_units,
       CAST(coalesce(on_hand, 0) - open_demand + coalesce(open_supply_units, 0) AS BIGINT) AS net_units
FROM book"""

REORDER_SUGGESTIONS_SQL = _OPEN_BOOK_CTE + """
, net AS (
  SELECT StockItemID, CAST(coalesce(on_hand, 0) - open_demand + coalesce(open_supply_units, 0) AS BIGINT) AS net_units
  FROM book
)
SELECT n.StockItemID, s.SupplierID, n.net_units, h.ReorderLevel, h.TargetStockLevel,
       s.QuantityPerOuter,
       CAST(greatest(ceil((h.TargetStockLevel - n.net_units) / s.QuantityPerOuter), 1) AS BIGINT) AS suggested_outers
FROM net n JOIN warehouse_stockitemholdings h ON n.StockItemID = h.StockItemID
JOIN warehouse_stockitems s ON n.StockItemID = s.StockItemID
WHERE n.net_units < h.ReorderLevel"""
