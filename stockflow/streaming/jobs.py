"""Streaming jobs over arriving Parquet files of stock movements and readings.

Every job reads its source folder with ``readStream`` (files in arrival
order, ``maxFilesPerTrigger`` at a time), keeps its progress in a checkpoint
folder and writes its result through :class:`~stockflow.streaming.store.KeyedStore`
versions.  No watermark is set: rows are never dropped for lateness, so
after all files have arrived the result equals the batch computation on the
whole table.  With ``available_now=True`` (the default) a run processes what
has arrived and stops; run it again later, or with ``available_now=False``
for a continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import coldroom as C
from stockflow.session import cut_lineage
from stockflow.streaming.store import KeyedStore

ISSUE_TYPE = 10
BUCKET_BYTES = 16 << 20  # of arriving files, for each bucket of the movement stores


def _stream(spark: SparkSession, source: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def _run(query_df: DataFrame, handler, checkpoint: str, available_now: bool,
         output_mode: str = "append"):
    writer = query_df.writeStream.outputMode(output_mode).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def movement_stores(spark: SparkSession, output: str, buckets: int = 16) -> dict[str, KeyedStore]:
    """The stores written by :func:`ingest_movements` under ``output``; ``buckets`` holds for new ones."""
    return {
        "current": KeyedStore(spark, f"{output}/current", "StockItemTransactionID",
                              "LastEditedWhen", "latest", buckets),
        "item_net": KeyedStore(spark, f"{output}/item_net", "StockItemID", "_version", buckets=buckets),
        "daily_issues": KeyedStore(spark, f"{output}/daily_issues", ["StockItemID", "day"],
                                   "_version", buckets=buckets),
    }


def _buckets_for(spark: SparkSession, source: str) -> int:
    """One bucket for every ``BUCKET_BYTES`` that have arrived, 16 at least."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max(16, files.getContentSummary(path).getLength() // BUCKET_BYTES)


def item_net_movements(current: DataFrame) -> DataFrame:
    """Movements, net quantity and latest occurrence per item."""
    return current.groupBy("StockItemID").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("Quantity").cast("bigint").alias("net_quantity"),
        F.max("TransactionOccurredWhen").alias("last_occurred"))


def daily_item_issues(current: DataFrame) -> DataFrame:
    """Issues and issued units per item and day of occurrence."""
    return current.filter(F.col("TransactionTypeID") == ISSUE_TYPE).groupBy(
        "StockItemID", F.to_date("TransactionOccurredWhen").alias("day")).agg(
        F.count(F.lit(1)).alias("issues"),
        (-F.sum("Quantity")).cast("bigint").alias("issued_units"))


def ingest_movements(spark: SparkSession, source: str, output: str, checkpoint: str,
                     max_files: int = 1, available_now: bool = True) -> dict[str, DataFrame]:
    """Keep current movements, per-item nets and daily issues up to date.

    Per micro-batch: merge the rows into the current-version store, then total
    its movements per item and per day and put the totals in place of the
    earlier ones.  So a correction also leaves the item and day that it moved
    away from.  Returns the three tables as they stand.
    """
    stores = movement_stores(spark, output, _buckets_for(spark, source))
    schema = spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int):
        version = batch_id + 1
        stores["current"].merge(batch, version)
        current = stores["current"].read()
        for name, totals in (("item_net", item_net_movements), ("daily_issues", daily_item_issues)):
            # Tables of earlier runs have these two columns, and rows that are gone.
            stores[name].replace(totals(current).withColumn("_version", F.lit(version)).withColumn("_gone", F.lit(False)), version)

    _run(_stream(spark, source, schema, max_files), handle, checkpoint, available_now)
    current = stores["current"].read()
    return {
        "current": current,
        "item_net": _live(stores["item_net"]),
        "daily_issues": _live(stores["daily_issues"]),
    }


def _live(store: KeyedStore) -> DataFrame | None:
    df = store.read()
    if df is None:
        return None
    return df.filter(~F.col("_gone")).drop("_version", "_gone")


def dedup_readings(spark: SparkSession, source: str, output: str, checkpoint: str,
                   max_files: int = 1, available_now: bool = True) -> DataFrame:
    """Keep each cold-room reading once: its first delivery, however late."""
    store = KeyedStore(spark, f"{output}/readings", "ColdRoomTemperatureID",
                       "ReceivedWhen", "earliest")
    schema = spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int):
        store.merge(batch, batch_id + 1)

    _run(_stream(spark, source, schema, max_files), handle, checkpoint, available_now)
    return store.read()


def hourly_reading_stats(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files: int = 1, available_now: bool = True) -> DataFrame:
    """Per sensor and hour: readings and temperature statistics, kept current.

    Streaming de-duplication by reading ID feeds an hourly windowed
    aggregation in update mode; every micro-batch emits the windows it
    changed, and they replace their earlier values in the hourly table.
    There is no watermark, so late readings still update their hour.
    """
    store = KeyedStore(spark, f"{output}/hourly", ["ColdRoomSensorNumber", "window_start"],
                       "_version")
    schema = spark.read.parquet(source).schema
    t = F.col("Temperature")
    stats = _stream(spark, source, schema, max_files) \
        .dropDuplicates(["ColdRoomTemperatureID"]) \
        .groupBy("ColdRoomSensorNumber", F.window("RecordedWhen", "1 hour").alias("w")) \
        .agg(F.count(F.lit(1)).alias("readings"), F.count(t).alias("valid_readings"),
             F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
             F.sum(t).alias("_sum"))

    def handle(batch: DataFrame, batch_id: int):
        rows = batch.select(
            "ColdRoomSensorNumber",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            "readings", "valid_readings", "min_temperature", "max_temperature",
            (F.col("_sum").cast("double") / F.col("valid_readings")).alias("avg_temperature"),
            F.lit(batch_id + 1).alias("_version"))
        store.merge(cut_lineage(rows), batch_id + 1)

    _run(stats, handle, checkpoint, available_now, output_mode="update")
    out = store.read()
    return None if out is None else out.drop("_version")


def _changed_since(batch: DataFrame, previous: DataFrame | None, threshold: float) -> DataFrame:
    """From when on each sensor's excursions may differ: the last reading before the batch that was not too warm."""
    first = batch.groupBy("ColdRoomSensorNumber").agg(F.min("RecordedWhen").alias("first"))
    if previous is None:
        return first.select("ColdRoomSensorNumber", F.lit(None).cast("timestamp_ntz").alias("since"))
    cool = previous.where(F.col("Temperature") <= threshold).select("ColdRoomSensorNumber", "RecordedWhen")
    return first.join(cool, "ColdRoomSensorNumber", "left").groupBy("ColdRoomSensorNumber").agg(
        F.max(F.when(F.col("RecordedWhen") < F.col("first"), F.col("RecordedWhen"))).alias("since"))


def excursion_alerts(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int = 1,
                     available_now: bool = True, threshold: float = C.CHILLER_THRESHOLD, settle_hours: int = 6) -> DataFrame:
    """Alerts on cold rooms that are too warm, kept current while readings arrive.

    Each batch adds its readings to a store and finds the excursions anew, for its sensors
    and from the last reading on that was not too warm and lies before the batch.  They replace the published ones of that
    time, so a late reading may lengthen, join or split excursions however late it comes.
    An alert is ``open`` until a cooler reading follows, then ``closed``, and
    ``settled`` once that lies ``settle_hours`` before the latest reading.
    """
    readings = KeyedStore(spark, f"{output}/readings", "ColdRoomTemperatureID", "ReceivedWhen", "earliest")
    alerts = KeyedStore(spark, f"{output}/alerts", "alert_id", "_version")
    schema = spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int):
        version = batch_id + 1
        since = cut_lineage(_changed_since(batch, readings.read(before=version), threshold))
        readings.merge(batch, version)

        def concerned(rows: DataFrame, time: str) -> DataFrame:
            later = F.col("since").isNull() | (F.col(time) >= F.col("since"))
            return rows.join(since, "ColdRoomSensorNumber").where(later).drop("since")
        found = C.excursion_alerts(concerned(readings.read(), "RecordedWhen"), threshold).withColumn("_gone", F.lit(False))
        published = alerts.read(before=version)
        if published is not None:  # alerts that are now part of another one, or none at all
            gone = concerned(published.where("not _gone"), "start_time").join(found.select("alert_id"), "alert_id", "left_anti")
            found = found.unionByName(gone.drop("_version").withColumn("_gone", F.lit(True)))
        alerts.merge(cut_lineage(found.withColumn("_version", F.lit(version))), version)

    _run(_stream(spark, source, schema, max_files), handle, checkpoint, available_now)
    latest = readings.read().agg((F.max("RecordedWhen") - F.expr(f"INTERVAL {settle_hours} HOURS")).alias("settled"))
    status = F.when(F.col("closed_time").isNull(), "open").when(F.col("closed_time") < F.lit(latest.first().settled), "settled").otherwise("closed")
    return _live(alerts).select("alert_id", "ColdRoomSensorNumber", "start_time", "end_time", "closed_time", "readings",
                                "max_temperature", status.alias("status"))


def batch_hourly_reading_stats(readings: DataFrame) -> DataFrame:
    """The same hourly table computed at once from a static table."""
    return C.hourly_stats(C.unique_readings(readings))



# Reference SQL (DuckDB dialect) for the final tables of the streams above.
_CURRENT_MOVEMENTS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY StockItemTransactionID ORDER BY LastEditedWhen DESC) AS rn
    FROM warehouse_stockitemtransactions) WHERE rn = 1
)
"""

ITEM_NET_MOVEMENTS_SQL = _CURRENT_MOVEMENTS_SQL + """
SELECT StockItemID, count(*) AS movements, CAST(sum(Quantity) AS BIGINT) AS net_quantity,
       max(TransactionOccurredWhen) AS last_occurred
FROM cur GROUP BY 1"""

DAILY_ITEM_ISSUES_SQL = _CURRENT_MOVEMENTS_SQL + """
SELECT StockItemID, CAST(TransactionOccurredWhen AS DATE) AS day, count(*) AS issues,
       CAST(-sum(Quantity) AS BIGINT) AS issued_units
FROM cur WHERE TransactionTypeID = 10 GROUP BY 1, 2"""
