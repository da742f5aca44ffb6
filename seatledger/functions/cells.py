"""Column expressions for parsing manually entered spreadsheet cells."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The two headings that identify the header row of a budget tab.
GRADE_HEADING = "Grade"
SEATS_HEADING = "Budgeted Enrollment"

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Spreadsheets store 15 significant digits, so larger values cannot be exact counts.
NUMBER_LIMIT = 1e15


def clean_cell(cell: Column) -> Column:
    """Cast the cell to a string and trim whitespace. Null becomes an empty string."""
    return F.coalesce(F.btrim(cell.cast("string"), F.lit(WHITE_SPACE)), F.lit(""))


def is_blank(cell: Column) -> Column:
    """Check whether the cell is null, empty or only whitespace."""
    return clean_cell(cell) == ""


def to_number(cell: Column) -> Column:
    """Parse the cell as a plain decimal number, returning null if it is invalid.

    The regex check is needed because a cast alone would accept '6d', 'nan' and 'inf'.
    """
    text = clean_cell(cell)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < NUMBER_LIMIT), number)


def to_whole_number(cell: Column) -> Column:
    """Parse the cell as a number and truncate toward zero, returning null if it is invalid."""
    return to_number(cell).cast("bigint")


def is_header_row(cells: Sequence[Column]) -> Column:
    """Check whether one cell equals the grade heading and one contains the seats heading."""
    has_seats = reduce(operator.or_, (cell.contains(SEATS_HEADING) for cell in cells))
    has_grade = reduce(
        operator.or_, (clean_cell(cell) == GRADE_HEADING for cell in cells)
    )
    return F.coalesce(has_seats, F.lit(False)) & has_grade
