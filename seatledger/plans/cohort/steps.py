"""Intermediate cohort and forecast results, for tracing a student through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.grades import promote, registration_grade, survey_grade
from seatledger.functions.text import display_name
from seatledger.operators.reshape import group_totals, union_by_name
from seatledger.operators.sorting import sort_as_text
from seatledger.plans.cohort import students
from seatledger.plans.cohort.answers import count_answers, plans_to_return
from seatledger.plans.cohort.forecast import MEASURES
from seatledger.sources.inputs import Inputs


def rostered_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each response once per roster row for that student."""
    inputs = Inputs(spark, data_dir)
    return students.repeat_per_roster_row(inputs.intent, inputs.roster)


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rostered students' responses by answer, in descending order of frequency."""
    inputs = Inputs(spark, data_dir)
    return count_answers(inputs.intent, inputs.roster).drop("students")


def returning_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to responses that indicate an intent to return."""
    return Inputs(spark, data_dir).intent.filter(plans_to_return())


def current_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's raw grade label and parsed grade."""
    current_grade = survey_grade(F.col("grade")).alias("current_grade")
    return Inputs(spark, data_dir).intent.select("response_id", "grade", current_grade)


def next_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's current and next grade, including graduating students."""
    return current_grades(spark, data_dir).withColumn(
        "next_grade", promote(F.col("current_grade"))
    )


def promoted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with next year's grade, excluding graduates and unknown grade labels."""
    return students.promote_to_next_grade(Inputs(spark, data_dir).intent)


def current_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's program and school acronym, which is null for an unknown program."""
    inputs = Inputs(spark, data_dir)
    programs = inputs.intent.select("response_id", "program_id")
    return students.with_current_school(programs, inputs.school_dim)


def next_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's next program: the destination's if known, else the current one."""
    inputs = Inputs(spark, data_dir)
    placements = students.with_next_school(inputs.intent, inputs.school_dim)
    return placements.select("response_id", "school_attending", "program_id")


def next_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's next school: the destination if known, else the current school."""
    inputs = Inputs(spark, data_dir)
    placements = students.with_next_school(inputs.intent, inputs.school_dim)
    return placements.select("response_id", "school_attending", "school")


def carried_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response columns that pass through to the cohort, with the raw grade label."""
    responses = students.drop_form_fields(Inputs(spark, data_dir).intent)
    return responses.withColumnRenamed("grade", "grade_label")


def placed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign next year's school to every response, regardless of intent to return."""
    inputs = Inputs(spark, data_dir)
    return students.resolve_destination(inputs.intent, inputs.school_dim)


def registered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student's display name for each registration."""
    student_name = display_name(F.col("fname"), F.col("lname")).alias("student_name")
    return Inputs(spark, data_dir).registrations.select("registration_id", student_name)


def registered_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's raw grade text and parsed grade."""
    grade_level = registration_grade(F.col("grade")).alias("grade_level")
    return Inputs(spark, data_dir).registrations.select(
        "registration_id", "grade", grade_level
    )


def registrations_tagged_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with `new_or_returning` set to 'new'."""
    return Inputs(spark, data_dir).registrations.withColumn(
        "new_or_returning", F.lit("new")
    )


def cohort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all registrations and responses, for looking up a student's source records."""
    responses = Inputs(spark, data_dir).intent.withColumn(
        "new_or_returning", F.lit("returning")
    )
    return union_by_name(registrations_tagged_new(spark, data_dir), responses)


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the forecast's subtotal rows, with each program's school and summed measures."""
    return group_totals(
        Inputs(spark, data_dir).forecast, "program_id", "school", MEASURES
    )


def program_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the forecast measures per program."""
    return program_totals(spark, data_dir).drop("school")


def program_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school label for each program's subtotal row."""
    return program_totals(spark, data_dir).select("program_id", "school")


def forecast_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the forecast's detail rows in the same order as the report with subtotals."""
    return sort_as_text(Inputs(spark, data_dir).forecast, "program_id", "grade")
