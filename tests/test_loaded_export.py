"""A loaded CSV export answers the same questions as the Parquet folder."""

from __future__ import annotations

import csv

from stockflow.plans import inventory
from stockflow.sources.csv_folder import csv_folder_load, read_export_csv
from stockflow.sources.tables import WAREHOUSE_SCHEMAS, read_table

TABLES = ("warehouse_stockitemholdings", "warehouse_stockitems", "sales_orders", "sales_orderlines",
          "purchasing_purchaseorders", "purchasing_purchaseorderlines")


def write_export(spark, base, root, tables=TABLES):
    """The tables as the export writes them: byte-order mark, CRLF, ``;`` and the text NULL."""
    for name in tables:
        table = read_table(spark, base, name)
        with open(root / f"{name.replace('_', '.', 1)}.csv", "w", encoding="utf-8-sig", newline="") as file:
            writer = csv.writer(file, delimiter=";", lineterminator="\r\n")
            writer.writerow(table.columns)
            writer.writerows(["NULL" if v is None else int(v) if isinstance(v, bool) else v for v in row] for row in table.collect())


def test_ledger_of_loaded_export(spark, sf001, tmp_path):
    write_export(spark, sf001, tmp_path)
    assert csv_folder_load(spark, str(tmp_path), "loaded_export").count() == len(TABLES)
    loaded = inventory.stock_ledger(spark, "catalog:loaded_export")
    expected = inventory.stock_ledger(spark, sf001)
    assert loaded.schema.simpleString() == expected.schema.simpleString()
    assert expected.count() and not loaded.exceptAll(expected).count() and not expected.exceptAll(loaded).count()


def test_loaded_tables_are_typed(spark, sf001, tmp_path):
    write_export(spark, sf001, tmp_path)
    csv_folder_load(spark, str(tmp_path), "loaded_types")
    for name in TABLES:
        typed, given = read_table(spark, "catalog:loaded_types", name), read_table(spark, sf001, name)
        assert name in WAREHOUSE_SCHEMAS and typed.dtypes == given.dtypes
    typed, given = (read_table(spark, b, "purchasing_purchaseorders") for b in ("catalog:loaded_types", sf001))
    assert not typed.exceptAll(given).count() and not given.exceptAll(typed).count()


def test_many_tasks_read_a_large_file(spark, tmp_path):
    """Made-up rows with quotes, separators and blanks; one value of the second file holds a line break."""
    rows = [[str(i), f' "{i}"; é ', "" if i % 3 else "NULL"] for i in range(5000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, last in (("plain", "end"), ("broken", 'two\n"lines"')):
            given = [*rows, ["5000", last, " "]]
            with open(tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline="") as file:
                csv.writer(file, delimiter=";", lineterminator="\r\n").writerows([["Key", "Text", "Last"], *given])
            table = read_export_csv(spark, str(tmp_path / f"{name}.csv"))
            assert table.columns == ["Key", "Text", "Last"]
            assert sorted(map(list, table.collect())) == sorted(given)
            assert table.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_breaks_across_blocks_of_a_file(spark, tmp_path):
    """Made-up values with every kind of line break; one is longer than several blocks of the file."""
    values = ["a\r\nb", "\n", '"\r\n";"\n', "x\ry", "plain", "", 'q"', "\n\n;\r\n", " é\n "]
    given = [[str(i), values[i % 9], values[i * 7 % 9 - 1]] for i in range(900)]
    given[400][1] = 'long;"line"\r\n' * 900
    with open(tmp_path / "t.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, delimiter=";", lineterminator="\r\n").writerows([["Key", "Text", "Last"], *given])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert sorted(map(list, read_export_csv(spark, str(tmp_path / "t.csv")).collect())) == sorted(given)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
