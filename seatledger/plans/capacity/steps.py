"""Intermediate capacity report results, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.measures import to_whole_number_strict
from seatledger.operators.lookups import lookup
from seatledger.plans.capacity import report
from seatledger.plans.capacity.queries import capacity_report
from seatledger.plans.capacity.report import SCHOOL_GRADE_KEYS, filter_by_year
from seatledger.schemas import CAPACITY, ROSTER, conform_to_schema, no_rows
from seatledger.school_calendar import ACTIVE_YEAR
from seatledger.scratch import new_scratch_path
from seatledger.sources.csv_files import CsvExport
from seatledger.sources.inputs import Inputs


def whole_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full roster, conformed to its declared schema."""
    return conform_to_schema(Inputs(spark, data_dir).roster, ROSTER, "roster")


def roster_of_year(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the roster rows used as input to the year's report."""
    return filter_by_year(whole_roster(spark, data_dir), year)


def roster_counts(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Count roster rows per school and grade, including unbudgeted grades."""
    return report.count_roster_rows(Inputs(spark, data_dir).roster, year)


def ordered_roster_counts(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the roster counts sorted by school and grade, nulls last."""
    return report.sort_by_school_and_grade(roster_counts(spark, data_dir, year))


def budget_grade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade-level budget rows for all years, using the roster's column names."""
    return report.select_grade_rows(Inputs(spark, data_dir).budget)


def seat_targets(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the year's budget rows that have both a grade and a seat count."""
    return report.get_seat_targets(filter_by_year(Inputs(spark, data_dir).budget, year))


def budget_whole_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade-level budget rows with an integer `grade_level`. Fails on 64-bit overflow."""
    grade_rows = Inputs(spark, data_dir).budget.filter(report.is_grade_row())
    return grade_rows.withColumn(
        "grade_level", to_whole_number_strict(F.col("grade"), "budget.grade")
    )


def matched_targets(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Join seat targets to roster counts, leaving the count null for unmatched targets."""
    targets = seat_targets(spark, data_dir, year)
    counts = roster_counts(spark, data_dir, year)
    return lookup(targets, counts, SCHOOL_GRADE_KEYS, null_matches=["school_name"])


def counted_targets(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Join seat targets to roster counts, defaulting the count to 0 for unmatched targets."""
    targets = seat_targets(spark, data_dir, year)
    counts = roster_counts(spark, data_dir, year)
    return report.with_student_count(targets, counts)


def free_seats(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the seats remaining in each budgeted grade."""
    return capacity_report(spark, data_dir, year).select(
        *SCHOOL_GRADE_KEYS, "seats_remaining"
    )


def fill_ratios(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the share of seats filled in each budgeted grade."""
    return capacity_report(spark, data_dir, year).select(
        *SCHOOL_GRADE_KEYS, "percent_of_seats_filled"
    )


def audit_copy(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Write the report to CSV and read it back. Empty school names become null."""
    export = CsvExport(spark, new_scratch_path(spark, "audit-copy"), CAPACITY)
    written = export.replace(capacity_report(spark, data_dir, year))
    return export.read() if written else no_rows(spark, CAPACITY)
