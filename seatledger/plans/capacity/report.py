"""The capacity report and helpers shared with other reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.measures import (
    fill_ratio,
    is_finite,
    coalesce_zero,
    seats_remaining,
    sum_or_zero,
)
from seatledger.operators.lookups import lookup
from seatledger.operators.selection import filter_not_null
from seatledger.operators.sorting import sort_with_tiebreakers
from seatledger.schemas import BUDGET, CAPACITY, require_columns

# Composite key identifying one grade at one school.
SCHOOL_GRADE_KEYS = ("school_name", "grade_level")


def filter_by_year(df: DataFrame, year: str) -> DataFrame:
    """Return the rows whose `year` exactly matches the given label."""
    return df.filter(F.col("year") == year)


def require_capacity_columns(roster: DataFrame, budget: DataFrame) -> None:
    """Fail fast if an input lacks a required column, naming it in the error."""
    require_columns(roster, "roster", [*SCHOOL_GRADE_KEYS, "year"])
    require_columns(budget, "budget", BUDGET.names)


def is_grade_row() -> Column:
    """Return whether a budget row is for a single grade rather than a school total."""
    return is_finite(F.col("grade"))


def select_grade_rows(budget: DataFrame) -> DataFrame:
    """Select grade-level budget rows, using the roster's column names and integer grades."""
    return budget.filter(is_grade_row()).select(
        F.col("school").alias("school_name"),
        F.col("grade").try_cast("bigint").alias("grade_level"),
        "budgeted_enrollment",
        "year",
        "program_id",
    )


def get_seat_targets(budget: DataFrame) -> DataFrame:
    """Return the grade-level rows with a non-null seat count."""
    return filter_not_null(select_grade_rows(budget), "budgeted_enrollment")


def sum_seats_by_school_grade(budget: DataFrame, year: str) -> DataFrame:
    """Sum the year's `seats` per school and grade, including duplicate budget rows."""
    targets = get_seat_targets(filter_by_year(budget, year))
    return targets.groupBy(*SCHOOL_GRADE_KEYS).agg(
        F.sum("budgeted_enrollment").alias("seats")
    )


def count_roster_rows(roster: DataFrame, year: str) -> DataFrame:
    """Count the year's roster rows per school and grade, without deduplicating students."""
    return (
        filter_by_year(roster, year)
        .groupBy(*SCHOOL_GRADE_KEYS)
        .agg(F.count("*").alias("student_count"))
    )


def with_student_count(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `student_count` by joining on the other columns of `counts`; unmatched rows get 0."""
    join_keys = [name for name in counts.columns if name != "student_count"]
    joined = lookup(df, counts, join_keys, null_matches=["school_name"])
    return joined.withColumn("student_count", coalesce_zero("student_count"))


def build_capacity_rows(targets: DataFrame, counts: DataFrame) -> DataFrame:
    """Build one capacity row per seat target from pre-aggregated counts."""
    students = F.col("student_count")
    seats = F.col("budgeted_enrollment")
    measures = {
        "seats_remaining": seats_remaining(seats, students),
        "percent_of_seats_filled": fill_ratio(students, seats),
    }
    return (
        with_student_count(targets, counts).withColumns(measures).select(CAPACITY.names)
    )


def sort_by_school_and_grade(df: DataFrame) -> DataFrame:
    """Sort by school, then grade, nulls last."""
    return sort_with_tiebreakers(
        df, *[F.asc_nulls_last(name) for name in SCHOOL_GRADE_KEYS]
    )


def capacity_report(roster: DataFrame, budget: DataFrame, year: str) -> DataFrame:
    """Return the year's grade-level budget rows with roster count, remaining seats and fill ratio.

    The roster is aggregated before the join, so each task shuffles one row per school and grade.
    Roster groups without a budget row are excluded; `unbudgeted_enrollment` lists them.
    """
    require_capacity_columns(roster, budget)
    capacity = build_capacity_rows(
        get_seat_targets(filter_by_year(budget, year)), count_roster_rows(roster, year)
    )
    return sort_by_school_and_grade(capacity)


def fill_missing_year(budget: DataFrame, default_year: str) -> DataFrame:
    """Fill null budget years with `default_year`."""
    return budget.withColumn("year", F.coalesce("year", F.lit(default_year)))


def capacity_of_all_years(
    roster: DataFrame, budget: DataFrame, default_year: str
) -> DataFrame:
    """Compute capacity rows for every budget year in a single pass over the roster."""
    require_capacity_columns(roster, budget)
    counts = roster.groupBy("year", *SCHOOL_GRADE_KEYS).agg(
        F.count("*").alias("student_count")
    )
    return build_capacity_rows(
        get_seat_targets(fill_missing_year(budget, default_year)), counts
    )


def aggregate_capacity_by_school_grade(report: DataFrame) -> DataFrame:
    """Aggregate a report by school and grade, summing `seats` without double-counting students."""
    return report.groupBy(*SCHOOL_GRADE_KEYS).agg(
        F.sum("budgeted_enrollment").alias("seats"),
        F.max("student_count").alias("student_count"),
    )


def control_total_exprs() -> list[Column]:
    """Return the aggregate expressions for a report's row, student and seat totals."""
    return [
        F.count("*").alias("grade_rows"),
        sum_or_zero("student_count").alias("students"),
        sum_or_zero("budgeted_enrollment").alias("seats"),
    ]


def capacity_summary(report: DataFrame, year: str) -> DataFrame:
    """Return a report's control totals as a single row."""
    return report.agg(F.lit(year).alias("year"), *control_total_exprs())


def with_seats_remaining(counts: DataFrame, budget: DataFrame, year: str) -> DataFrame:
    """Add `seats` and `seats_remaining` to school grade counts; both are null if unbudgeted."""
    joined = lookup(
        counts,
        sum_seats_by_school_grade(budget, year),
        SCHOOL_GRADE_KEYS,
        null_matches=["school_name"],
    )
    remaining = seats_remaining(F.col("seats"), F.col("student_count"))
    return joined.withColumn("seats_remaining", remaining)
