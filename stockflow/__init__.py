"""stockflow: inventory and supply-chain analytics on Apache Spark.

The library turns a wholesaler's export (item master, on-hand stock, suppliers,
customers, purchase and sales orders, invoices, stock movements and cold-room
sensor readings) into typed tables and answers the questions a planner asks:
what is on hand, what is due in or out, which items will run short and when,
how long suppliers take, and how healthy the data feeds are.

Every operator is a plain function from DataFrames to a DataFrame, written with
Spark's own expressions so Catalyst can push filters into the scans, prune
columns and pick join strategies.  Jobs that read a folder of tables live in
:mod:`stockflow.plans`; streaming jobs in :mod:`stockflow.streaming`.
"""

__version__ = "0.1.0"
