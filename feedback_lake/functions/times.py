"""Calendar fields in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    year,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
WEEK_MICROS = 7 * DAY_MICROS

# The Unix epoch was a Thursday, four days before the first Monday.
_FIRST_MONDAY_MICROS = 4 * DAY_MICROS


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch, negative for earlier timestamps."""
    return floor(unix_seconds(timestamp) / 86_400)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(utc_day_number(timestamp))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp)).cast("smallint")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def utc_week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros - _FIRST_MONDAY_MICROS, lit(WEEK_MICROS))
    )


def month_number(month: Column | str) -> Column:
    """Convert a yyyy-MM month to a sequential index for computing month differences."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")
