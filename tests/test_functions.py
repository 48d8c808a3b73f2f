"""Column functions on odd text: padding, impossible dates, long fractions."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from stockflow.functions import (
    day_interval,
    decimal_comma,
    is_missing_text,
    month_start,
    parse_day_first_date,
    parse_fraction_timestamp,
    parse_iso_date,
    week_start,
)


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_text(spark):
    got = _one(spark, [None, "", "  ", "NULL", " NULL ", "null", "x"], is_missing_text)
    assert got == [True, True, True, True, True, False, False]


def test_day_first_dates(spark):
    got = _one(spark, ["03/06/2016", " 17/10/2015 ", "31/02/2016", "2016-06-03", "1/6/2016",
                       "29/02/2016", "29/02/2015", "NULL", None], parse_day_first_date)
    assert got == [dt.date(2016, 6, 3), dt.date(2015, 10, 17), None, None, None,
                   dt.date(2016, 2, 29), None, None, None]


def test_iso_dates(spark):
    got = _one(spark, ["2016-01-20", " 2016-01-20", "2016-13-01", "20/01/2016", ""], parse_iso_date)
    assert got == [dt.date(2016, 1, 20), dt.date(2016, 1, 20), None, None, None]


def test_fraction_timestamps_keep_microseconds(spark):
    got = _one(spark, ["2013-01-07 20:34:29.8679823", "2013-01-07 20:34:29", "2013-01-07 20:34:29.5",
                       "2013-01-07", "2013-01-07T20:34:29", "NULL"], parse_fraction_timestamp)
    assert got == [dt.datetime(2013, 1, 7, 20, 34, 29, 867982), dt.datetime(2013, 1, 7, 20, 34, 29),
                   dt.datetime(2013, 1, 7, 20, 34, 29, 500000), None, None, None]


def test_decimal_comma_with_range(spark):
    got = _one(spark, ["39,9508733", " -74,5216760 ", "12", "91,5", "1.5", "", None],
               lambda c: decimal_comma(c, 10, 7, -90, 90))
    assert got == [decimal.Decimal("39.9508733"), decimal.Decimal("-74.5216760"),
                   decimal.Decimal("12.0000000"), None, None, None, None]


def test_day_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2016, 3, 27), dt.date(2016, 3, 26)),
                                (dt.date(2016, 1, 1), dt.date(2016, 1, 31)),
                                (None, dt.date(2016, 1, 1))], "a date, b date")
    got = [r[0] for r in df.select(day_interval("a", "b")).collect()]
    assert got == [1, 30, None]
    row = spark.createDataFrame([(dt.date(2016, 6, 5),)], "d date") \
        .select(week_start("d"), month_start("d")).first()
    assert tuple(row) == (dt.date(2016, 5, 30), dt.date(2016, 6, 1))
