"""Date expressions that are independent of the session time zone."""

import calendar

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_add,
    when,
)

MILLIS_PER_DAY = 86_400_000


def date_of_millis(epoch_millis: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``zone``, or null if the value is out of range for a date."""
    utc_date = date_from_unix_date(floor(epoch_millis / MILLIS_PER_DAY).try_cast("int"))
    if zone == "UTC":
        return utc_date
    millis_of_day = pmod(epoch_millis, lit(MILLIS_PER_DAY))
    utc_timestamp = timestamp_add(
        "MILLISECOND", millis_of_day, utc_date.cast("timestamp_ntz")
    )
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp).cast("date")


def year_start_millis(year: int) -> int:
    """Return the start of ``year`` in UTC as epoch milliseconds."""
    return (365 * (year - 1970) + calendar.leapdays(1970, year)) * MILLIS_PER_DAY


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``YYYY-MM``, or return null if the year is null."""
    return when(year.isNotNull(), format_string("%04d-%02d", year, month))
