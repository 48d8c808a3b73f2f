"""Loading a folder tree of semicolon-separated CSV exports into tables.

The export writes one file per table, in nested folders, with a header row,
``;`` between fields, a UTF-8 byte-order mark, CRLF line ends, quotes doubled
inside quoted fields, and the text ``NULL`` for a missing value.  Each file
``A/B.C.csv`` loads into the table ``b_c``; every column is a string, values
exactly as written.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.session import cut_lineage
from stockflow.sources.sinks import write_table

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


class TableNameClash(ValueError):
    """Two files would load into the same table."""


def _root_uri(spark: SparkSession, root: str) -> str:
    """``root`` as its file system lists it, scheme included."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(path).getPath().toString().rstrip("/")


def table_name_of(path_col) -> F.Column:
    """File name without folders or last extension, dots to underscores, lower case."""
    base = F.regexp_extract(path_col, r"([^/]+)$", 1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    return F.lower(F.translate(stem, ".", "_"))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` file under ``root`` (any depth, case-sensitive suffix).

    Listing runs through Spark's file index, so it works the same on a
    cluster file system; file contents are not read.  Files whose names
    start with ``_`` or ``.`` are skipped by Spark's listing.
    """
    files = spark.read.format("binaryFile") \
        .option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.csv") \
        .load(root).select("path")
    prefix = _root_uri(spark, root) + "/"
    rel = F.when(F.col("path").startswith(prefix),
                 F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(F.col("path"))
    listed = files.select(rel.alias("relative_path"), table_name_of(F.col("path")).alias("table_name"))
    per_name = Window.partitionBy("table_name")
    return listed.withColumn("duplicate_name", F.count(F.lit(1)).over(per_name) > 1) \
        .select("relative_path", "table_name", "duplicate_name")


def _quotes():
    """The number of quotes in a line."""
    return F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))


def _one_line_records(spark: SparkSession, path: str) -> bool:
    """Whether no value holds a line break: each line then has an even number of quotes."""
    return spark.read.text(path).where(_quotes() % 2 == 1).isEmpty()


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record after the header, where values may hold line breaks.

    A line begins a record if the number of quotes before it in the file is even.  Each block
    of the file, as Spark splits it, is counted by a task of its own; only one row per block is collected.
    """
    lines = cut_lineage(spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value"))
    blocks = lines.groupBy("block").agg(F.sum(_quotes()).alias("quotes"), F.min("line").alias("first")).orderBy("block").collect()
    before = dict(zip((b.block for b in blocks), accumulate((b.quotes for b in blocks), initial=0)))
    within = [block for block, quotes in before.items() if quotes % 2]  # blocks that begin inside a value
    in_order = Window.partitionBy("block").orderBy("line")
    ahead = F.coalesce(F.sum(_quotes()).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.withColumn("begins", (ahead + F.col("block").isin(within).cast("int")) % 2 == 0) \
        .withColumn("record", F.last(F.when(F.col("begins"), F.col("line")), ignorenulls=True).over(in_order))
    if within:  # their first lines belong to the last record that began in an earlier block
        last, begun = None, {}
        for row in marked.groupBy("block").agg(F.max("record").alias("last")).orderBy("block").collect():
            begun[row.block], last = last, last if row.last is None else row.last
        earlier = F.create_map(*[F.lit(x) for block in within for x in (block, begun[block])])
        marked = marked.withColumn("record", F.coalesce("record", earlier[F.col("block")]))
    marked = marked.where(F.col("record") != blocks[0].first)
    whole = F.col("begins") & (_quotes() % 2 == 0)
    joined = marked.where(~whole).groupBy("record") \
        .agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines")) \
        .select(F.array_join("lines.value", "\n").alias("value"))
    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return marked.where(whole).select("value").unionByName(joined).select(text.alias("value")).where("value <> ''")


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """One export file as a DataFrame of strings, values as written.

    Many tasks share a file, also one whose values hold line breaks.

    The export writes a missing value as the text ``NULL``, so an empty field
    is an empty string, never null.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    names = [c.replace("\ufeff", "").strip("\r") for c in df.columns]
    if len(names) > 1 and _one_line_records(spark, path):
        df = spark.read.options(**CSV_OPTIONS | {"multiLine": "false"}).csv(path)
    elif len(names) > 1:
        fields = ", ".join(f"c{i} STRING" for i in range(len(names)))
        options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "inferSchema")}
        df = _records(spark, path).select(F.from_csv("value", fields, options).alias("r")).select("r.*")
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in zip(df.columns, names)])


def csv_folder_load(spark: SparkSession, root: str, database: str | None = None,
                    fmt: str = "parquet", parallel_loads: int = 4) -> DataFrame:
    """Load every CSV file under ``root`` into its own table, replacing old loads.

    Fails before writing anything when two files map to one table name.
    Each table is overwritten, never appended, so a rerun after a stop
    leaves every table loaded exactly once.  Up to ``parallel_loads`` files
    are loaded at the same time (each load is its own distributed read and
    write).  Returns ``(table_name, rows, columns)`` per file.
    """
    from concurrent.futures import ThreadPoolExecutor

    manifest = file_manifest(spark, root)
    # One row per file: a listing, bounded by the number of files.
    entries = manifest.collect()
    clashes = sorted({e.table_name for e in entries if e.duplicate_name})
    if clashes:
        raise TableNameClash(f"several files load into {clashes}")
    prefix = _root_uri(spark, root)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def load(e):
        name = f"`{database}`.`{e.table_name}`" if database else f"`{e.table_name}`"
        loaded = write_table(read_export_csv(spark, f"{prefix}/{e.relative_path}"), name, fmt)
        return e.table_name, loaded.count(), len(loaded.columns)

    ordered = sorted(entries, key=lambda e: e.table_name)
    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        results = list(pool.map(load, ordered))
    return spark.createDataFrame(results, "table_name string, rows bigint, columns int")


def export_changes(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two exports of a table, by their first column.

    ``change`` is ``added``, ``removed`` or ``changed``, the latter with the names
    of ``changed_columns`` in table order; a column that only one export has
    counts as changed.  Values compare as text, exactly.  Only
    the key and a 64-bit number for each value are shuffled.  Rows that
    repeat a key are compared in the order of their values.
    """
    key = new.columns[0]
    columns = [*new.columns, *[c for c in previous.columns if c not in new.columns]]

    def numbered(table: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.xxhash64(F.col(f"`{c}`")) if c in table.columns else F.lit(None).cast("bigint") for c in columns])
        rows = table.select(F.col(f"`{key}`").alias("key"), values.alias(name))
        return rows.withColumn("repeat", F.row_number().over(Window.partitionBy("key").orderBy(name)))

    joined = numbered(previous, "old").join(numbered(new, "now"), ["key", "repeat"], "full")
    differ = F.filter(F.transform(F.arrays_zip("old", "now", F.array(*map(F.lit, columns)).alias("column")),
                                  lambda v: F.when(~v["old"].eqNullSafe(v["now"]), v["column"])), F.isnotnull)
    change = F.when(F.isnull("old"), "added").when(F.isnull("now"), "removed").otherwise("changed")
    return joined.select(F.col("key").try_cast("bigint").alias("row_key"), change.alias("change"),
                         F.when(change == "changed", differ).alias("changed_columns")) \
        .where("change <> 'changed' or size(changed_columns) > 0")


def folder_changes(spark: SparkSession, previous_root: str, new_root: str) -> DataFrame:
    """:func:`export_changes` of every table that both folders hold, with its ``table_name``."""
    files = []
    for root in (previous_root, new_root):
        files.append({r.table_name: f"{_root_uri(spark, root)}/{r.relative_path}" for r in file_manifest(spark, root).collect()})
    tables = [export_changes(*(read_export_csv(spark, f[name]) for f in files)).select(F.lit(name).alias("table_name"), "*")
              for name in sorted(files[0].keys() & files[1].keys())]
    if not tables:
        raise ValueError("the two folders have no table in common")
    return reduce(DataFrame.unionByName, tables)
