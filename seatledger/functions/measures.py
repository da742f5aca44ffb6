"""Numeric expressions for seat and student counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN. Null if the input is null."""
    return (value > float("-inf")) & (value < float("inf"))


def to_whole_number_strict(value: Column, name: str) -> Column:
    """Cast to bigint, truncating toward zero. Fail the query on null or 64-bit overflow."""
    error = F.raise_error(F.lit(f"{name} is missing or is not a usable number"))
    return F.coalesce(value.try_cast("bigint"), error)


def seats_remaining(seats: Column, students: Column) -> Column:
    """Return the number of available seats, which is negative when the grade is over capacity."""
    return seats - students


def fill_ratio(students: Column, seats: Column) -> Column:
    """Return students per seat to three decimal places, or null if `seats` is zero or null.

    The scaled double is rounded half to even, so 1/16 gives 0.062. `round` and `bround` operate on
    the decimal value instead and would change some published figures by 0.001.
    """
    return F.rint(F.try_divide(students, seats) * 1000) / 1000
