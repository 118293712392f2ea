"""Wall-clock arithmetic on timezone-naive timestamps.

`timestampdiff`, `date_trunc` and `unix_timestamp` use the session time zone and give incorrect
results around daylight saving transitions. These expressions are unaffected.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, make_dt_interval, trunc, weekday

from farelane.functions.logic import any_of

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_MAX_DATE_RANGES = 32


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp `hour` hours after the start of `day`."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def start_of_month(value: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(value.cast("date"), "month")


def month_label(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(day, "yyyy-MM")


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Check whether `day` is in `dates`, in a form that supports predicate pushdown.

    Consecutive dates are merged into ranges. Parquet statistics allow data skipping on ranges,
    even when `day` is derived from a timestamp, whereas a long IN list would be ignored. With too
    many ranges, a set lookup is used instead of one comparison per range.
    """
    dates = sorted(set(dates))
    ranges: list[list[date]] = []
    for current in dates:
        if ranges and current - ranges[-1][1] == timedelta(days=1):
            ranges[-1][1] = current
        else:
            ranges.append([current, current])
    if len(ranges) > _MAX_DATE_RANGES:
        return day.between(dates[0], dates[-1]) & day.isin(dates)
    return any_of(day.between(start, end) for start, end in ranges)


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5
