"""Calendar features, and UTC time buckets that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_date(name: str) -> Column:
    """Cast a column to date, returning null for invalid dates instead of raising an error."""
    return F.col(name).try_cast("date")


def day_of_year(name: str) -> Column:
    """Extract the day of year (1-366) from a date or date string."""
    return F.dayofyear(as_date(name))


def month_of(name: str) -> Column:
    """Extract the month (1-12) from a date or date string."""
    return F.month(as_date(name))


def year_of(name: str) -> Column:
    """Extract the calendar year from a date or date string."""
    return F.year(as_date(name))


def year_month(name: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(name, "yyyy-MM")


def period_start_micros(name: str, period_micros: int) -> Column:
    """Floor a timestamp to the start of its fixed-length period, in epoch microseconds."""
    micros = F.unix_micros(name)
    return micros - F.pmod(micros, F.lit(period_micros))


def utc_hour(name: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(period_start_micros(name, MICROS_PER_HOUR))


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (period_start_micros(name, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )
