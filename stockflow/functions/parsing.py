"""Typing the export's text fields.

The export writes a missing value as the four letters ``NULL``, sometimes as
an empty field, and dates in two different layouts.  These helpers turn such
text into typed values with Spark expressions.  A value that does not parse
becomes null instead of failing the job; callers that keep a quarantine can
tell "missing" from "unparseable" with :func:`is_missing_text`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.dates import _col

# The text the export writes for a missing value.
MISSING_TEXT = "NULL"

DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4}$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
FRACTION_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,7})?$"
DECIMAL_COMMA_PATTERN = r"^-?\d+(,\d+)?$"


def is_missing_text(c) -> Column:
    """True for null, empty (after trimming) or the text ``NULL``."""
    c = _col(c)
    t = F.trim(c)
    return c.isNull() | (t == F.lit("")) | (t == F.lit(MISSING_TEXT))


def missing_to_null(c) -> Column:
    """The trimmed text, or null where the export marks a missing value."""
    c = _col(c)
    return F.when(is_missing_text(c), F.lit(None).cast("string")).otherwise(F.trim(c))


def parse_day_first_date(c) -> Column:
    """``dd/MM/yyyy`` text (surrounding blanks allowed) as a date, else null.

    The layout is checked before parsing, so one-digit days, ISO dates and
    impossible days such as 31/02 all give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DAY_FIRST_PATTERN),
                  F.try_to_date(t, "dd/MM/yyyy"))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text (surrounding blanks allowed) as a date, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_fraction_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,7}]`` text as a timestamp without zone.

    Fractions beyond the microsecond are dropped, not rounded.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(FRACTION_TIMESTAMP_PATTERN),
                  F.substring(t, 1, 26).try_cast("timestamp_ntz"))


def decimal_comma(c, precision: int = 10, scale: int = 7,
                  low: float | None = None, high: float | None = None) -> Column:
    """Text such as ``-74,5216760`` as a decimal, optionally range-checked."""
    t = F.trim(_col(c))
    value = F.when(t.rlike(DECIMAL_COMMA_PATTERN),
                   F.regexp_replace(t, ",", ".").try_cast(f"decimal({precision},{scale})"))
    ok = F.lit(True)
    if low is not None:
        ok = ok & (value >= F.lit(low))
    if high is not None:
        ok = ok & (value <= F.lit(high))
    return F.when(ok, value)
