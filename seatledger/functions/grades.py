"""Numeric grade levels: -1 for transitional kindergarten, 0 for kindergarten, then 1 to 12."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatledger.functions.cells import clean_cell, to_whole_number

LOWEST_GRADE = -1
HIGHEST_GRADE = 12

# Label-to-grade mappings for each source.
NUMBERED_GRADES = {
    "1st Grade": 1,
    "2nd Grade": 2,
    "3rd Grade": 3,
    "4th Grade": 4,
    "5th Grade": 5,
    "6th Grade": 6,
    "7th Grade": 7,
    "8th Grade": 8,
    "9th Grade": 9,
    "10th Grade": 10,
    "11th Grade": 11,
    "12th Grade": 12,
}
SHEET_GRADES = {"TK": -1, "K": 0, "Kinder.": 0, "Kindergarten": 0, **NUMBERED_GRADES}
REGISTRATION_GRADES = {"TK": -1, "K": 0}
# Existing forecasts map the survey label 'K' to 1, unlike the other sources. Pass a corrected
# mapping to override this; `survey_grade_check` reports how many responses are affected.
SURVEY_GRADES = {"TK": -1, "Kindergarten": 0, "K": 1, **NUMBERED_GRADES}

INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def grade_from_label(label: Column, labels: Mapping[str, int]) -> Column:
    """Look up `label` in `labels` by exact match, returning null if it is not found."""
    entries = [F.lit(part) for entry in labels.items() for part in entry]
    return F.try_element_at(F.create_map(*entries).cast("map<string, bigint>"), label)


def survey_grade(label: Column, labels: Mapping[str, int] = SURVEY_GRADES) -> Column:
    """Parse the current grade from a family's survey response. Unknown labels become null."""
    return grade_from_label(label, labels)


def registration_grade(label: Column) -> Column:
    """Parse a registration grade: 'TK', 'K' or a plain integer. Anything else becomes null."""
    number = F.when(label.rlike(INTEGER_PATTERN), label.try_cast("bigint"))
    return F.coalesce(grade_from_label(label, REGISTRATION_GRADES), number)


def sheet_grade(cell: Column) -> Column:
    """Parse a grade from a workbook cell: a known label, or any number truncated toward zero."""
    return F.coalesce(
        grade_from_label(clean_cell(cell), SHEET_GRADES), to_whole_number(cell)
    )


def promote(grade: Column) -> Column:
    """Return next year's grade."""
    return grade + 1


def is_in_school(grade: Column) -> Column:
    """Check whether a student in this grade has not yet graduated. Null if the grade is null."""
    return grade <= HIGHEST_GRADE


def is_valid_grade(grade: Column) -> Column:
    """Check whether the grade is between `LOWEST_GRADE` and `HIGHEST_GRADE`, inclusive."""
    return grade.between(LOWEST_GRADE, HIGHEST_GRADE)
