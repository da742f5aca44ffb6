"""Cohort reports over a directory of input tables. `year` is the year the survey asks about."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.plans.cohort import answers, forecast, students
from seatledger.run_log import log_rows
from seatledger.school_calendar import ACTIVE_YEAR
from seatledger.scratch import new_scratch_path
from seatledger.sources.inputs import Inputs
from seatledger.sources.tables import StoredTable


def returning_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rostered students who plan to return, with next year's grade and school.

    Unfiltered answer counts are logged as a report to help detect changes to the survey form.
    """
    inputs = Inputs(spark, data_dir)
    cohort = students.build_returning_cohort(
        inputs.intent, inputs.roster, inputs.school_dim
    )
    log_rows(
        answers.count_answers(inputs.intent, inputs.roster),
        "answers of rostered students",
    )
    return cohort


def new_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert completed registrations to cohort rows."""
    inputs = Inputs(spark, data_dir)
    return students.new_students(inputs.registrations, inputs.school_dim)


def incoming_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union new and returning students without deduplicating."""
    inputs = Inputs(spark, data_dir)
    return students.build_incoming_cohort(
        inputs.registrations, inputs.intent, inputs.roster, inputs.school_dim
    )


def incoming_students_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one placement per incoming student, from their latest response or registration."""
    inputs = Inputs(spark, data_dir)
    return students.build_unique_placements(
        inputs.registrations, inputs.intent, inputs.roster, inputs.school_dim
    )


def enrollment_forecast(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR, table: str = ""
) -> DataFrame:
    """Write and return the table of forecast and budgeted enrollment per school and grade.

    Overwrites the table at `table`, which defaults to a path in the session's scratch directory.
    """
    inputs = Inputs(spark, data_dir)
    placements = incoming_students_unique(spark, data_dir)
    forecast_table = StoredTable(spark, table or new_scratch_path(spark, "forecast"))
    forecast_table.replace(
        forecast.build_enrollment_forecast(
            placements, inputs.budget, inputs.school_dim, year
        )
    )
    return forecast_table.read()


def with_program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planners' forecast with a subtotal row after each program."""
    return forecast.with_program_totals(Inputs(spark, data_dir).forecast)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Compare the planners' forecast with actual enrollment per school."""
    inputs = Inputs(spark, data_dir)
    return forecast.compute_forecast_accuracy(
        inputs.forecast, inputs.roster, inputs.school_dim, year
    )


def survey_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey responses by answer for rostered students."""
    inputs = Inputs(spark, data_dir)
    return answers.count_answers(inputs.intent, inputs.roster)


def survey_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per school by why the returning cohort includes or excludes them."""
    inputs = Inputs(spark, data_dir)
    return answers.count_drop_reasons(inputs.intent, inputs.roster)


def survey_grade_check(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Compare the grades reported in the survey with the grades on the roster."""
    inputs = Inputs(spark, data_dir)
    return answers.check_reported_grades(inputs.intent, inputs.roster, year)


def survey_follow_up(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """List students with a missing or unclear survey answer, per school."""
    inputs = Inputs(spark, data_dir)
    return answers.build_follow_up_list(inputs.intent, inputs.roster, year)


def survey_response_rate(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Compute the survey response rate per school and grade."""
    inputs = Inputs(spark, data_dir)
    return answers.compute_response_rate(inputs.intent, inputs.roster, year)


def survey_vs_actual(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Count students who re-enrolled, per school and survey answer."""
    inputs = Inputs(spark, data_dir)
    return answers.compare_answers_to_roster(inputs.intent, inputs.roster, year)


def feeder_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students planning to transfer, per origin and destination school."""
    inputs = Inputs(spark, data_dir)
    return answers.feeder_flows(inputs.intent, inputs.school_dim)


def approx_frequent_destinations(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent free-text destinations that are not in the school dimension."""
    inputs = Inputs(spark, data_dir)
    return answers.find_frequent_destinations(
        inputs.intent, inputs.school_dim, min_share
    )
