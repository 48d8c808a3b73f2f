"""Writing tables: overwrite, and replace a table that is also being read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> DataFrame:
    """Create or fully replace the table ``name`` with ``df``.

    Rerunning the same write leaves the same table: overwrite, never append.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt).option("path", table_folder(spark, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(qualified_name(spark, name))


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the table's files go: its usual folder below the database.

    Naming the folder lets Spark overwrite files that an interrupted write or
    a session with another catalog left there.
    """
    parts = [p.strip("`") for p in name.split(".")]
    database = parts[-2] if len(parts) > 1 else spark.catalog.currentDatabase()
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{parts[-1].lower()}"


def qualified_name(spark: SparkSession, name: str) -> str:
    """``name`` with catalog and database, so a temporary view cannot shadow it."""
    parts = [p.strip("`") for p in name.split(".")]
    if len(parts) == 1:
        parts = [spark.catalog.currentDatabase()] + parts
    if len(parts) == 2:
        parts = [spark.catalog.currentCatalog()] + parts
    return ".".join(f"`{p}`" for p in parts)


def replace_table(spark: SparkSession, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Replace ``name`` with ``df`` even when ``df`` reads from ``name``.

    Spark cannot overwrite a table that it is reading, so the new rows first go to a
    folder of their own and from there into the table.  The folder is removed at
    the end.  A run that stops before leaves it complete, next to the table.
    """
    staging = f"{table_folder(spark, name)}__staging_{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).save(staging)
    replaced = write_table(spark.read.format(fmt).schema(df.schema).load(staging), name, fmt)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return replaced
