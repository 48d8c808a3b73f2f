"""Column functions: parsing the export's text fields and date arithmetic.

All of them build Spark expressions, so they run inside whole-stage code
generation and never call into Python per row.
"""

from stockflow.functions.dates import (
    day_interval,
    days_between,
    month_start,
    week_start,
)
from stockflow.functions.parsing import (
    decimal_comma,
    is_missing_text,
    missing_to_null,
    parse_day_first_date,
    parse_fraction_timestamp,
    parse_iso_date,
)

__all__ = [
    "day_interval",
    "days_between",
    "month_start",
    "week_start",
    "decimal_comma",
    "is_missing_text",
    "missing_to_null",
    "parse_day_first_date",
    "parse_fraction_timestamp",
    "parse_iso_date",
]
