"""UTC days and months. Only date arithmetic is used, so the session time zone has no effect.

Valid timestamps span the years 1969 to 2068. A monthly table therefore has at most 1,200 rows
and a daily table at most 36,525, regardless of the ledger's size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    to_date,
    trunc,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Month format used in stored results. Two-digit years of 69 and above map to the 1900s.
MONTH_LABEL_FORMAT = "MM-yy"
FIRST_YEAR_OF_1900S = 69

# Label for the period that covers all months.
ALL_TIME = "all"


def utc_day(unix_seconds: Column | str = "block_timestamp") -> Column:
    """Return the UTC date of a Unix timestamp in seconds."""
    unix_seconds = col(unix_seconds) if isinstance(unix_seconds, str) else unix_seconds
    return date_from_unix_date(floor(unix_seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_month(unix_seconds: Column | str = "block_timestamp") -> Column:
    """Truncate a Unix timestamp in seconds to the first day of its UTC month."""
    return trunc(utc_day(unix_seconds), "month")


def month_label(day: Column | str = "month_start") -> Column:
    """Format a date as an ``MM-yy`` label."""
    return date_format(day, MONTH_LABEL_FORMAT)


def parse_month_label(label: Column | str) -> Column:
    """Parse an ``MM-yy`` label into the first day of that month."""
    month_start = to_date(label, MONTH_LABEL_FORMAT)
    previous_century = add_months(month_start, -1200)
    return when(
        year(month_start) >= 2000 + FIRST_YEAR_OF_1900S, previous_century
    ).otherwise(month_start)


def enclosing_periods(day: Column | str = "month_start") -> Column:
    """Return an array of the periods containing a date: ``yyyy-MM``, ``yyyy`` and ``all``."""
    return array(date_format(day, "yyyy-MM"), date_format(day, "yyyy"), lit(ALL_TIME))
