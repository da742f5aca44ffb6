"""Roster reports over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatledger.jobs import records
from seatledger.operators.reshape import union_by_name
from seatledger.plans.roster import estimates, lag, staffing, stays, trends
from seatledger.school_calendar import (
    ACTIVE_YEAR,
    FIRST_SCHOOL_DAY,
    LAST_RECORDED_DAY,
    previous_year,
    years_through,
)
from seatledger.scratch import new_scratch_path
from seatledger.sources.inputs import Inputs
from seatledger.sources.outputs import Outputs


def enrollment_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's stays (continuous enrollment periods) at a school."""
    return stays.build_enrollment_stays(Inputs(spark, data_dir).roster)


def concurrent_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with overlapping enrollments at two schools."""
    return stays.find_concurrent_enrollments(Inputs(spark, data_dir).roster)


def daily_enrollment(
    spark: SparkSession,
    data_dir: str,
    year: str = ACTIVE_YEAR,
    first_day: date = FIRST_SCHOOL_DAY,
    last_day: date = LAST_RECORDED_DAY,
) -> DataFrame:
    """Compute daily enrollment and remaining seats per school."""
    inputs = Inputs(spark, data_dir)
    return stays.compute_daily_enrollment(
        inputs.roster, inputs.budget, year, first_day, last_day
    )


def overfull_periods(
    spark: SparkSession, data_dir: str, untagged_year: str = previous_year(ACTIVE_YEAR)
) -> DataFrame:
    """Find periods when enrollment exceeded capacity, per school and grade."""
    inputs = Inputs(spark, data_dir)
    return stays.find_over_capacity_periods(inputs.roster, inputs.budget, untagged_year)


def roster_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's data entry lag and peak backlog of unrecorded roster rows."""
    return lag.compute_entry_lag(Inputs(spark, data_dir).roster)


def conform_roster(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Write the clean roster and quarantine tables and return their union.

    Clean rows have a null `problem`. The tables are written to `folder`, which defaults to a path
    in the session's scratch directory.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, folder or new_scratch_path(spark, "roster"))
    records.conform_roster(inputs.roster, inputs.school_dim, outputs)
    return union_by_name(
        outputs.clean_roster.read(), outputs.quarantine("conform_roster").read()
    )


def teacher_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per teacher, splitting shared students evenly between their teachers."""
    return staffing.compute_teacher_load(Inputs(spark, data_dir).roster)


def enrollment_year_over_year(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Compare enrollment and seats per school and grade with the previous year."""
    inputs = Inputs(spark, data_dir)
    return trends.compare_year_over_year(inputs.roster, inputs.budget, year)


def cohort_retention(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR, cohorts: int = 3
) -> DataFrame:
    """Compute retention, transfers and attrition per school and grade for years up to `year`."""
    return trends.compute_cohort_retention(
        Inputs(spark, data_dir).roster, years_through(year, cohorts + 1)
    )


def enrollment_projection(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR, horizon: int = 5
) -> DataFrame:
    """Project future enrollment per school and grade, assuming last year's transitions repeat."""
    return trends.project_enrollment(Inputs(spark, data_dir).roster, year, horizon)


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students per year at the school, network and system levels."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_distinct_students(inputs.roster, inputs.school_dim)


def approx_year_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the student overlap between each pair of years at a school."""
    return estimates.estimate_year_overlap(Inputs(spark, data_dir).roster)


def roster_audit_sample(
    spark: SparkSession,
    data_dir: str,
    year: str = ACTIVE_YEAR,
    size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of students, stratified by school and grade."""
    return estimates.draw_audit_sample(Inputs(spark, data_dir).roster, year, size, seed)
