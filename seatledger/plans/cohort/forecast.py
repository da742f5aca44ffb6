"""Enrollment forecasts by program and grade, with program totals and accuracy metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.measures import sum_or_zero
from seatledger.operators.lookups import lookup
from seatledger.operators.reshape import union_by_name, with_total_rows
from seatledger.operators.selection import filter_not_null
from seatledger.operators.sorting import sort_as_text, sort_with_tiebreakers
from seatledger.plans.capacity.report import filter_by_year, get_seat_targets
from seatledger.plans.cohort.students import with_current_school

MEASURES = ("new_count", "returning_count", "total_enrollment", "budgeted_enrollment")


def with_program_totals(forecast: DataFrame, numeric_order: bool = False) -> DataFrame:
    """Add a subtotal row with the grade 'total' after each program's forecast rows.

    Programs and grades are sorted lexicographically (1, 10, 2) unless `numeric_order` is set.
    """
    with_totals = with_total_rows(forecast, "program_id", "school", "grade", MEASURES)
    if numeric_order:
        program_order = F.asc_nulls_last("program_id")
        grade_order = F.col("grade").try_cast("bigint").asc_nulls_last()
        return sort_with_tiebreakers(
            with_totals, program_order, grade_order, F.asc_nulls_first("grade")
        )
    return sort_as_text(with_totals, "program_id", "grade")


def build_enrollment_forecast(
    placements: DataFrame, budget: DataFrame, school_dim: DataFrame, year: str
) -> DataFrame:
    """Count new and returning students per program and grade, with budgeted seats for `year`."""
    keys = ["program_id", "grade"]
    students = placements.select(*keys, "new_or_returning")
    seats = get_seat_targets(filter_by_year(budget, year)).withColumnRenamed(
        "grade_level", "grade"
    )
    student_type = F.col("new_or_returning")
    grade_counts = (
        filter_not_null(
            union_by_name(students, seats.select(*keys, "budgeted_enrollment")), *keys
        )
        .groupBy(keys)
        .agg(
            F.count_if(student_type == "new").alias("new_count"),
            F.count_if(student_type == "returning").alias("returning_count"),
            F.count(student_type).alias("total_enrollment"),
            F.sum("budgeted_enrollment").alias("budgeted_enrollment"),
        )
    )
    with_school = with_current_school(grade_counts, school_dim)
    return with_program_totals(
        with_school.select("program_id", "school", "grade", *MEASURES)
    )


def compute_forecast_accuracy(
    forecast: DataFrame, roster: DataFrame, school_dim: DataFrame, year: str
) -> DataFrame:
    """Compare planned and actual enrollment per program.

    `bias` uses signed errors, which can cancel across grades; `error_rate` uses absolute errors.
    """
    planned = lookup(
        filter_not_null(forecast, "grade", "total_enrollment").drop("school"),
        school_dim.select("program_id", "school"),
        ["program_id"],
        "inner",
    )
    actual = (
        filter_not_null(filter_by_year(roster, year), "student_number", "grade_level")
        .groupBy(
            F.col("school_name").alias("school"), F.col("grade_level").alias("grade")
        )
        .agg(F.count_distinct("student_number").alias("actual"))
        .join(planned.select("program_id", "school").distinct(), "school")
    )
    error = F.col("planned") - F.col("actual")
    return (
        union_by_name(planned.withColumnRenamed("total_enrollment", "planned"), actual)
        .groupBy("program_id", "grade")
        .agg(
            sum_or_zero("planned").alias("planned"),
            sum_or_zero("actual").alias("actual"),
        )
        .groupBy("program_id")
        .agg(
            F.sum("planned").alias("planned"),
            F.sum("actual").alias("actual"),
            F.sum(F.abs(error)).alias("absolute_error"),
        )
        .withColumn("bias", F.try_divide(error, "actual"))
        .withColumn("error_rate", F.try_divide("absolute_error", "actual"))
    )
