"""Year-over-year enrollment trends and multi-year projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.measures import coalesce_zero, sum_or_zero
from seatledger.operators.lookups import lookup
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null
from seatledger.plans.capacity.report import (
    SCHOOL_GRADE_KEYS,
    get_seat_targets,
    fill_missing_year,
)
from seatledger.school_calendar import previous_year
from seatledger.scratch import materialize


def compare_year_over_year(
    roster: DataFrame, budget: DataFrame, year: str
) -> DataFrame:
    """Compare distinct students and budgeted seats per school and grade with the prior year."""
    prior_year = previous_year(year)
    is_prior = F.col("year") == prior_year
    is_current = F.col("year") == year
    students = (
        filter_not_null(
            roster.filter(is_prior | is_current), "student_number", *SCHOOL_GRADE_KEYS
        )
        .groupBy(*SCHOOL_GRADE_KEYS, "student_number")
        .agg(
            F.bool_or(is_prior).alias("was_enrolled"),
            F.bool_or(is_current).alias("is_enrolled"),
        )
    )
    seats = filter_not_null(
        get_seat_targets(fill_missing_year(budget, prior_year)).filter(
            is_prior | is_current
        ),
        *SCHOOL_GRADE_KEYS
    )
    growth_rate = F.try_divide(
        F.col("students_now") - F.col("students_before"), "students_before"
    )
    return (
        union_by_name(students, seats)
        .groupBy(*SCHOOL_GRADE_KEYS)
        .agg(
            F.count_if("was_enrolled").alias("students_before"),
            F.count_if("is_enrolled").alias("students_now"),
            F.sum(F.when(is_prior, F.col("budgeted_enrollment"))).alias("seats_before"),
            F.sum(F.when(is_current, F.col("budgeted_enrollment"))).alias("seats_now"),
        )
        .withColumn("student_growth", growth_rate)
        .withColumn("seat_change", F.col("seats_now") - F.col("seats_before"))
    )


def compute_cohort_retention(roster: DataFrame, years: Sequence[str]) -> DataFrame:
    """Count students who stayed, moved or departed per school and grade, for all but the last year.

    Each student's enrolled years are encoded as bitmasks, per school and across all schools.
    Retention is then a check of the next year's bit, which avoids a year-to-year self-join.
    """
    year_position = F.array_position(F.lit(list(years)), F.col("year")).cast("int")
    student_schools = (
        filter_not_null(
            roster.filter(F.col("year").isin(*years)), "student_number", "school_name"
        )
        .groupBy("student_number", "school_name")
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), year_position)
            ).alias("here"),
            F.collect_set(F.struct("year", "grade_level")).alias("cohorts"),
        )
    )
    multi_school_students = (
        student_schools.groupBy("student_number")
        .agg(F.bit_or("here").alias("anywhere"), F.count("*").alias("schools"))
        .filter(F.col("schools") > 1)
    )
    returns_to_same_school = F.getbit("here", year_position + 1) == 1
    returns_to_any_school = (
        F.getbit(F.coalesce("anywhere", "here"), year_position + 1) == 1
    )
    return (
        lookup(student_schools, multi_school_students, ["student_number"])
        .select("school_name", "here", "anywhere", F.inline("cohorts"))
        .filter((F.col("year") != years[-1]) & F.col("grade_level").isNotNull())
        .groupBy("year", *SCHOOL_GRADE_KEYS)
        .agg(
            F.count("*").alias("students"),
            F.count_if(returns_to_same_school).alias("stayed"),
            F.count_if(returns_to_any_school & ~returns_to_same_school).alias("moved"),
            F.count_if(~returns_to_any_school).alias("departed"),
        )
        .withColumn("retention", F.col("stayed") / F.col("students"))
    )


def compute_student_flows(roster: DataFrame, year: str) -> DataFrame:
    """Count `students` by school grade in the prior year (`source`) and in `year` (`target`).

    A null source is intake and a null target is departure. A student with several rows in a year
    is assigned to the school grade with the latest entry date.
    """
    entry_day = F.unix_date("entry_date")
    sort_key = F.struct(
        entry_day.isNull(), -entry_day, F.struct(*SCHOOL_GRADE_KEYS).alias("cell")
    )

    def get_latest_school_grade(year_label: str) -> Column:
        return F.min(F.when(F.col("year") == year_label, sort_key))["cell"]

    prior_year = previous_year(year)
    return (
        filter_not_null(
            roster.filter(F.col("year").isin(prior_year, year)),
            "student_number",
            *SCHOOL_GRADE_KEYS
        )
        .groupBy("student_number")
        .agg(
            get_latest_school_grade(prior_year).alias("source"),
            get_latest_school_grade(year).alias("target"),
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("students"))
    )


def project_enrollment(roster: DataFrame, year: str, horizon: int) -> DataFrame:
    """Project enrollment per school and grade for the `horizon` years after `year`.

    Assumes constant intake and transition rates. Each year is one sparse matrix product over the
    flows between school grades; the roster is read once.
    """
    flows = compute_student_flows(roster, year)
    source_totals = flows.groupBy("source").agg(F.sum("students").alias("source_size"))
    transition_rate = (F.col("students") / F.col("source_size")).alias("rate")
    flows_with_totals = lookup(
        flows, source_totals, ["source"], null_matches=["source"]
    )
    flows = materialize(
        filter_not_null(flows_with_totals, "target").select(
            "source", "target", "students", transition_rate
        )
    )

    # Accumulate all years in one array per school grade to keep the plan a single chain of joins.
    current_size = F.sum("students").cast("double")
    projections = flows.groupBy("target").agg(F.array(current_size).alias("sizes"))
    for years_ahead in range(1, horizon + 1):
        future_sizes = [
            sum_or_zero(_projected_inflow(F.col("sizes")[index]))
            for index in range(years_ahead)
        ]
        flows_with_sizes = lookup(
            flows, projections.toDF("source", "sizes"), ["source"]
        )
        projections = flows_with_sizes.groupBy("target").agg(
            F.array(current_size, *future_sizes).alias("sizes")
        )
    return (
        projections.select(
            "target.*", F.posexplode("sizes").alias("years_ahead", "projected_students")
        )
        .filter(F.col("years_ahead") > 0)
        .withColumn("years_ahead", F.col("years_ahead").cast("bigint"))
    )


def _projected_inflow(source_size: Column) -> Column:
    expected_transitions = F.col("rate") * coalesce_zero(source_size)
    return F.when(F.col("source").isNull(), F.col("students")).otherwise(
        expected_transitions
    )
