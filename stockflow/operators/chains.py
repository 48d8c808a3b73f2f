"""Following pointer chains to their roots: bill-to accounts and backorders.

Chains are resolved by pointer doubling: every node keeps a jump
``(target, steps)``; each round replaces a jump by the target's own jump, so
round ``r`` sees ``2**r`` pointers ahead and a chain of length ``L`` needs
about ``log2(L)`` rounds, each one join.  A node whose target is terminal
(no further pointer, or missing from the table) is finished.  Nodes still
unfinished are on, or lead into, a cycle once a round finishes no new node:
an unresolved chain that ends at a root always finishes at least one more
node per round (the one just beyond the current reach from its root).  So
the number of rounds is about ``log2`` of the longest chain, even with
cycles.  Every round is checkpointed so the plan does not grow with the
number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import cut_lineage


def resolve_roots(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Resolve ``(node, next)`` pointers to ``(node, root, steps, in_cycle)``.

    ``next`` is null for a terminal node; a ``next`` missing from ``node`` is
    itself a terminal (a root outside the table).  A terminal node resolves to
    itself with 0 steps.  ``root`` and ``steps`` are null on cycles.
    """
    nodes = cut_lineage(edges.select(F.col("node"), F.col("next")).dropDuplicates(["node"]))
    n = nodes.count()
    jumps = nodes.select(
        "node",
        F.coalesce("next", "node").alias("target"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("steps"),
        F.col("next").isNull().alias("done"))
    # A pointer into a missing ID is finished at once: that ID is the root.
    known = nodes.select(F.col("node").alias("target"), F.lit(True).alias("_known"))
    jumps = jumps.join(known, "target", "left").select(
        "node", "target", "steps", (F.col("done") | F.col("_known").isNull()).alias("done"))
    jumps = cut_lineage(jumps)
    reach, rounds = 1, 0
    limit = max_rounds if max_rounds is not None else 64
    pending_before = None
    while reach <= n and rounds < limit:
        pending = jumps.filter(~F.col("done")).count()
        if pending == 0 or pending == pending_before:
            break
        pending_before = pending
        ahead = jumps.select(F.col("node").alias("target"), F.col("target").alias("_t2"),
                             F.col("steps").alias("_s2"), F.col("done").alias("_d2"))
        stepped = jumps.join(ahead, "target", "left").select(
            "node",
            F.when(F.col("done"), F.col("target")).otherwise(F.col("_t2")).alias("target"),
            F.when(F.col("done"), F.col("steps")).otherwise(F.col("steps") + F.col("_s2"))
             .alias("steps"),
            (F.col("done") | F.col("_d2")).alias("done"))
        jumps = cut_lineage(stepped)
        reach *= 2
        rounds += 1
    return jumps.select(
        "node",
        F.when(F.col("done"), F.col("target")).alias("root"),
        F.when(F.col("done"), F.col("steps")).alias("steps"),
        (~F.col("done")).alias("in_cycle"))


def bill_to_root_resolution(customers: DataFrame) -> DataFrame:
    """Each customer's ultimate paying account, with depth and cycle flag.

    A customer billed to itself is a root (depth 0); a bill-to ID missing
    from the table is the root of the chains that reach it.
    """
    edges = customers.select(
        F.col("CustomerID").alias("node"),
        F.when(F.col("BillToCustomerID") != F.col("CustomerID"),
               F.col("BillToCustomerID")).alias("next"))
    res = resolve_roots(edges)
    return customers.select("CustomerID").join(
        res.withColumnRenamed("node", "CustomerID"), "CustomerID", "inner").select(
        "CustomerID", F.col("root").alias("root_customer_id"),
        F.col("steps").cast("int").alias("depth"), "in_cycle")


def backorder_chain_roots(orders: DataFrame) -> DataFrame:
    """For each backorder, the original order its shortfall came from."""
    edges = orders.select(F.col("OrderID").alias("node"),
                          F.col("BackorderOrderID").alias("next"))
    res = resolve_roots(edges)
    return orders.filter(F.col("BackorderOrderID").isNotNull()).select("OrderID").join(
        res.withColumnRenamed("node", "OrderID"), "OrderID", "inner").select(
        "OrderID", F.col("root").alias("root_order_id"),
        F.col("steps").cast("int").alias("hops"), "in_cycle")
