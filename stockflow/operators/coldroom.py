"""Cold-room sensor readings: de-duplication, hourly statistics and checks.

Readings may be delivered twice (same ID and values, later ``ReceivedWhen``)
and may arrive late.  Per-sensor sequences (gaps, runs above a threshold)
are computed per sensor *and day*, with a small per-day table carrying the
last reading of each day forward, so one busy sensor never becomes a single
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READING_COLUMNS = ["ColdRoomTemperatureID", "ColdRoomSensorNumber", "RecordedWhen",
                   "Temperature", "ReceivedWhen"]
CHILLER_THRESHOLD = 5.00


def unique_readings(readings: DataFrame) -> DataFrame:
    """One row per reading ID: its first delivery (smallest ``ReceivedWhen``)."""
    cols = [c for c in readings.columns if c != "ColdRoomTemperatureID"]
    first = readings.groupBy("ColdRoomTemperatureID").agg(
        F.min_by(F.struct(*cols), F.col("ReceivedWhen")).alias("_r"))
    return first.select("ColdRoomTemperatureID", *[F.col(f"_r.{c}").alias(c) for c in cols]) \
        .select(*readings.columns)


def hourly_stats(unique: DataFrame) -> DataFrame:
    """Count, valid count, min, max and mean temperature per sensor and hour."""
    t = F.col("Temperature")
    return unique.groupBy(
        "ColdRoomSensorNumber",
        F.date_trunc("hour", F.col("RecordedWhen")).cast("timestamp_ntz").alias("window_start"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(t).alias("valid_readings"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        (F.sum(t).cast("double") / F.count(t)).alias("avg_temperature"))


def excursions(unique: DataFrame, threshold: float = CHILLER_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive readings above ``threshold`` per sensor.

    Readings are ordered by time, then ID.  Each reading above the threshold
    belongs to the run that starts after the most recent reading *not* above
    it; that "last break" is found within the reading's day and, for the
    first rows of a day, from a per-day carry table.  Runs are then a plain
    grouped aggregate, which may span days.
    """
    key = F.struct("RecordedWhen", "ColdRoomTemperatureID")
    rows = unique.filter(F.col("Temperature").isNotNull()).select(
        "ColdRoomSensorNumber", "RecordedWhen", "ColdRoomTemperatureID", "Temperature",
        F.to_date("RecordedWhen").alias("_day"),
        (F.col("Temperature") > F.lit(threshold)).alias("_hot"))
    brk = F.when(~F.col("_hot"), key)
    w_day = Window.partitionBy("ColdRoomSensorNumber", "_day") \
        .orderBy("RecordedWhen", "ColdRoomTemperatureID") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_brk_in_day", F.max(brk).over(w_day))
    per_day = rows.groupBy("ColdRoomSensorNumber", "_day").agg(F.max(brk).alias("_day_brk"))
    w_days = Window.partitionBy("ColdRoomSensorNumber").orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("ColdRoomSensorNumber", "_day",
                           F.max("_day_brk").over(w_days).alias("_brk_before"))
    hot = rows.filter("_hot").join(carry, ["ColdRoomSensorNumber", "_day"], "inner") \
        .withColumn("_run", F.coalesce(F.col("_brk_in_day"), F.col("_brk_before")))
    # A null run key means "no break since the sensor's first reading".
    runs = hot.groupBy("ColdRoomSensorNumber", "_run").agg(
        F.min("RecordedWhen").alias("start_time"),
        F.max("RecordedWhen").alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        F.max("Temperature").alias("max_temperature"))
    return runs.select("ColdRoomSensorNumber", "start_time", "end_time", "readings",
                       "max_temperature")


def excursion_alerts(unique: DataFrame, threshold: float = CHILLER_THRESHOLD) -> DataFrame:
    """The runs of :func:`excursions`, each with ``alert_id`` and ``closed_time``.

    ``alert_id`` is the first reading of the run, ``closed_time`` the time of the
    reading that ended it, null while the run is open.  The reading
    that ends a run is looked for like the one before it: within the day, then in
    a table with one row for each later day.
    """
    key = F.struct("RecordedWhen", "ColdRoomTemperatureID")
    rows = unique.filter(F.col("Temperature").isNotNull()).select(
        "ColdRoomSensorNumber", "RecordedWhen", "ColdRoomTemperatureID", "Temperature", F.to_date("RecordedWhen").alias("_day"),
        F.when(F.col("Temperature") <= F.lit(threshold), key).alias("_brk"))
    in_day = Window.partitionBy("ColdRoomSensorNumber", "_day").orderBy("RecordedWhen", "ColdRoomTemperatureID")
    # Ordered the same way, so the rows are sorted once: what ends a run is the first break after it.
    rows = rows.withColumns({
        "_last": F.last("_brk", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.first("_brk", ignorenulls=True).over(in_day.rowsBetween(0, Window.unboundedFollowing))})
    days = Window.partitionBy("ColdRoomSensorNumber").orderBy("_day")
    carried = rows.groupBy("ColdRoomSensorNumber", "_day").agg(F.max("_brk").alias("_max"), F.min("_brk").alias("_min")).select(
        "ColdRoomSensorNumber", "_day", F.max("_max").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_min").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    hot = rows.filter("_brk is null").join(carried, ["ColdRoomSensorNumber", "_day"])
    return hot.groupBy("ColdRoomSensorNumber", F.coalesce("_last", "_before").alias("_run")).agg(
        F.min(key).alias("_first"), F.max("RecordedWhen").alias("end_time"), F.min(F.coalesce("_next", "_after")).alias("_end"),
        F.count(F.lit(1)).alias("readings"), F.max("Temperature").alias("max_temperature")).select(
            F.col("_first.ColdRoomTemperatureID").alias("alert_id"), "ColdRoomSensorNumber", F.col("_first.RecordedWhen").alias("start_time"),
            "end_time", F.col("_end.RecordedWhen").alias("closed_time"), "readings", "max_temperature")


def sensor_gaps(unique: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Gaps longer than ``gap_minutes`` between a sensor's consecutive readings."""
    times = unique.select("ColdRoomSensorNumber", "RecordedWhen").distinct() \
        .withColumn("_day", F.to_date("RecordedWhen"))
    w_day = Window.partitionBy("ColdRoomSensorNumber", "_day").orderBy("RecordedWhen")
    times = times.withColumn("_prev_in_day", F.lag("RecordedWhen").over(w_day))
    per_day = times.groupBy("ColdRoomSensorNumber", "_day").agg(F.max("RecordedWhen").alias("_last"))
    w_days = Window.partitionBy("ColdRoomSensorNumber").orderBy("_day")
    carry = per_day.select("ColdRoomSensorNumber", "_day",
                           F.lag("_last").over(w_days).alias("_prev_day_last"))
    pairs = times.join(carry, ["ColdRoomSensorNumber", "_day"], "inner").select(
        "ColdRoomSensorNumber",
        F.coalesce("_prev_in_day", "_prev_day_last").alias("gap_start"),
        F.col("RecordedWhen").alias("gap_end"))
    minutes = F.expr("timestampdiff(MICROSECOND, gap_start, gap_end)") / F.lit(60_000_000.0)
    return pairs.filter(F.col("gap_start").isNotNull()) \
        .withColumn("gap_minutes", minutes.cast("double")) \
        .filter(F.col("gap_minutes") > gap_minutes)


def feed_health(readings: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Rows, unique readings, redeliveries, late and null readings per sensor-day."""
    per_reading = readings.groupBy("ColdRoomTemperatureID").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("ColdRoomSensorNumber").alias("ColdRoomSensorNumber"),
        F.min("RecordedWhen").alias("_recorded"),
        F.min("ReceivedWhen").alias("_first_received"),
        F.max(F.col("Temperature").isNull().cast("int")).alias("_null"))
    late = F.col("_first_received") > F.col("_recorded") + F.expr(f"INTERVAL {late_minutes} MINUTES")
    return per_reading.groupBy("ColdRoomSensorNumber", F.to_date("_recorded").alias("day")).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, 1)).alias("late_readings"),
        F.sum("_null").cast("bigint").alias("null_readings"),
    ).select("ColdRoomSensorNumber", "day", "rows", "readings",
             (F.col("rows") - F.col("readings")).alias("redelivered"),
             "late_readings", "null_readings")


# Reference SQL (DuckDB dialect); tests compare the operators above with it.
_UNIQUE_SQL = """
WITH u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ColdRoomTemperatureID ORDER BY ReceivedWhen) AS rn
    FROM warehouse_coldroomtemperatures) WHERE rn = 1
)
"""

COLD_ROOM_READING_DEDUP_SQL = _UNIQUE_SQL + """
SELECT ColdRoomTemperatureID, ColdRoomSensorNumber, RecordedWhen, Temperature, ReceivedWhen FROM u"""

COLD_ROOM_HOURLY_STATS_SQL = _UNIQUE_SQL + """
SELECT ColdRoomSensorNumber, date_trunc('hour', RecordedWhen) AS window_start, count(*) AS readings,
       count(Temperature) AS valid_readings, min(Temperature) AS min_temperature,
       max(Temperature) AS max_temperature, CAST(avg(Temperature) AS DOUBLE) AS avg_temperature
FROM u GROUP BY 1, 2"""

COLD_ROOM_EXCURSIONS_SQL = _UNIQUE_SQL + """
, v AS (
  SELECT *, Temperature > 5.00 AS hot,
         row_number() OVER (PARTITION BY ColdRoomSensorNumber ORDER BY RecordedWhen, ColdRoomTemperatureID) AS pos
  FROM u WHERE Temperature IS NOT NULL
), g AS (
  SELECT *, pos - row_number() OVER (PARTITION BY ColdRoomSensorNumber, hot ORDER BY pos) AS grp FROM v
)
SELECT ColdRoomSensorNumber, min(RecordedWhen) AS start_time, max(RecordedWhen) AS end_time,
       count(*) AS readings, max(Temperature) AS max_temperature
FROM g WHERE hot GROUP BY ColdRoomSensorNumber, grp"""

COLD_ROOM_SENSOR_GAPS_SQL = _UNIQUE_SQL + """
, t AS (SELECT DISTINCT ColdRoomSensorNumber, RecordedWhen FROM u),
p AS (
  SELECT ColdRoomSensorNumber,
         lag(RecordedWhen) OVER (PARTITION BY ColdRoomSensorNumber ORDER BY RecordedWhen) AS gap_start,
         RecordedWhen AS gap_end FROM t
)
SELECT ColdRoomSensorNumber, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 600000000"""

COLD_ROOM_FEED_HEALTH_SQL = """
WITH r AS (
  SELECT ColdRoomTemperatureID, count(*) AS copies, any_value(ColdRoomSensorNumber) AS s,
         min(RecordedWhen) AS rec, min(ReceivedWhen) AS first_rcv,
         max(CASE WHEN Temperature IS NULL THEN 1 ELSE 0 END) AS nul
  FROM warehouse_coldroomtemperatures GROUP BY 1
)
SELECT s AS ColdRoomSensorNumber, CAST(rec AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS readings, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE first_rcv > rec + INTERVAL 10 MINUTE) AS late_readings,
       CAST(sum(nul) AS BIGINT) AS null_readings
FROM r GROUP BY 1, 2"""


COLD_ROOM_EXCURSION_ALERTS_SQL = _UNIQUE_SQL + """
, v AS (
  SELECT *, Temperature > 5.00 AS hot,
         row_number() OVER (PARTITION BY ColdRoomSensorNumber ORDER BY RecordedWhen, ColdRoomTemperatureID) AS pos
  FROM u WHERE Temperature IS NOT NULL
), g AS (
  SELECT *, pos - row_number() OVER (PARTITION BY ColdRoomSensorNumber, hot ORDER BY pos) AS grp FROM v
), r AS (
  SELECT ColdRoomSensorNumber, arg_min(ColdRoomTemperatureID, pos) AS alert_id, min(RecordedWhen) AS start_time,
         max(RecordedWhen) AS end_time, count(*) AS readings, max(Temperature) AS max_temperature, max(pos) AS final
  FROM g WHERE hot GROUP BY ColdRoomSensorNumber, grp
)
SELECT r.alert_id, r.ColdRoomSensorNumber, r.start_time, r.end_time, v.RecordedWhen AS closed_time, r.readings, r.max_temperature,
       CASE WHEN v.RecordedWhen IS NULL THEN 'open'
            WHEN v.RecordedWhen < (SELECT max(RecordedWhen) FROM u) - INTERVAL 6 HOUR THEN 'settled' ELSE 'closed' END AS status
FROM r LEFT JOIN v ON v.ColdRoomSensorNumber = r.ColdRoomSensorNumber AND v.pos = r.final + 1"""
