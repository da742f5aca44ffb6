"""Expressions for timezone-naive timestamps. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return (end - start).cast("decimal(20, 6)").cast("double") / SECONDS_PER_DAY


def minute_number(time: Column) -> Column:
    """Return whole minutes since the Unix epoch, for time bucketing."""
    seconds = (time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")
    return F.floor(seconds / 60)
