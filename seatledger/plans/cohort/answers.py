"""Analysis and data quality checks for families' intent-to-return survey responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.grades import (
    HIGHEST_GRADE,
    is_in_school,
    promote,
    survey_grade,
)
from seatledger.functions.measures import sum_or_zero
from seatledger.functions.text import normalize_text
from seatledger.operators.lookups import flag_matches, lookup
from seatledger.operators.selection import filter_not_null, last_per_key
from seatledger.plans.capacity.report import SCHOOL_GRADE_KEYS, filter_by_year
from seatledger.plans.schools import build_school_lookup
from seatledger.schemas import require_columns
from seatledger.school_calendar import previous_year

# The form's answer options, and its placeholder for a school not yet chosen.
YES, MAYBE, NO = "Yes", "Maybe", "No"
UNDECIDED_DESTINATION = "TBD"

# This many counters keeps the frequent-items sketch's error below 0.1% of the row count.
SKETCH_COUNTERS = 4096


def is_valid_answer() -> Column:
    """Return whether the answer exactly matches one of the form's options. Never null."""
    return F.coalesce(F.col("student_returning").isin(YES, MAYBE, NO), F.lit(False))


def is_open_to_returning() -> Column:
    """Return whether the answer is 'Yes' or 'Maybe'. Never null."""
    answer = F.col("student_returning")
    return answer.isNotNull() & answer.isin(YES, MAYBE)


def is_undecided() -> Column:
    """Return whether the answer is 'Maybe' with no school chosen. Never null."""
    school = F.col("school_attending")
    return F.col("student_returning").eqNullSafe(MAYBE) & (
        school.isNull() | (school == UNDECIDED_DESTINATION)
    )


def plans_to_return() -> Column:
    """Return whether the answer is 'Yes', or 'Maybe' with a school chosen."""
    return is_open_to_returning() & ~is_undecided()


def get_latest_responses(intent: DataFrame) -> DataFrame:
    """Return the latest response for each student, treating null timestamps as oldest."""
    recency_columns = ["submitted_at", "response_id"]
    return last_per_key(
        filter_not_null(intent, "student_id"), ["student_id"], recency_columns
    )


def count_roster_rows_by_student(roster: DataFrame) -> DataFrame:
    """Count `roster_rows` per `student_id` across all years."""
    require_columns(roster, "roster", ["student_number"])
    by_student = roster.groupBy(F.col("student_number").alias("student_id"))
    return by_student.agg(F.count("*").alias("roster_rows"))


def get_destination_schools(school_dim: DataFrame, *columns: str) -> DataFrame:
    """Return the schools that families can choose, keyed by `school_attending`."""
    return build_school_lookup(
        school_dim, "destination", *columns, named="school_attending"
    )


def count_answers(intent: DataFrame, roster: DataFrame) -> DataFrame:
    """Count response-roster row pairs and distinct students per answer, most frequent first.

    Multiplying each student's response and roster row counts avoids a many-to-many join.
    """
    grouped_responses = filter_not_null(intent, "student_returning").groupBy(
        "student_id", "student_returning"
    )
    return (
        lookup(
            grouped_responses.count(),
            count_roster_rows_by_student(roster),
            ["student_id"],
            "inner",
        )
        .groupBy("student_returning")
        .agg(
            F.sum(F.col("count") * F.col("roster_rows")).alias("row_count"),
            F.count("*").alias("students"),
        )
        .orderBy(F.desc("row_count"), "student_returning")
    )


def count_drop_reasons(intent: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the responses per program that are kept or dropped by each returning-cohort filter."""
    next_grade = promote(survey_grade(F.col("grade")))
    outcome = (
        F.when(F.col("roster_rows").isNull(), "not_rostered")
        .when(~is_open_to_returning(), "not_returning")
        .when(is_undecided(), "undecided")
        .when(next_grade.isNull(), "unknown_grade")
        .when(~is_in_school(next_grade), "graduating")
        .otherwise("kept")
    )
    cohort_rows = sum_or_zero(F.when(F.col("outcome") == "kept", F.col("roster_rows")))
    return (
        lookup(intent, count_roster_rows_by_student(roster), ["student_id"])
        .withColumn("outcome", outcome)
        .groupBy("program_id", "outcome")
        .agg(F.count("*").alias("responses"), cohort_rows.alias("cohort_rows"))
    )


def check_reported_grades(intent: DataFrame, roster: DataFrame, year: str) -> DataFrame:
    """Compare the grade labels reported for `year` with each student's highest prior-year grade."""
    roster_grades = (
        filter_not_null(filter_by_year(roster, previous_year(year)), "grade_level")
        .groupBy(F.col("student_number").alias("student_id"))
        .agg(F.max("grade_level").alias("roster_grade"))
    )
    reported_grade = survey_grade(F.col("label"))
    return (
        lookup(intent, roster_grades, ["student_id"], "inner")
        .groupBy(F.col("grade").alias("label"), "roster_grade")
        .agg(F.count_distinct("response_id").alias("responses"))
        .select(
            "label",
            "roster_grade",
            reported_grade.alias("survey_grade"),
            "responses",
            reported_grade.eqNullSafe(F.col("roster_grade")).alias("agrees"),
        )
    )


def build_follow_up_list(intent: DataFrame, roster: DataFrame, year: str) -> DataFrame:
    """List non-graduating prior-year students whose answer is missing, undecided or invalid."""
    grade = F.col("grade_level")
    students = (
        filter_not_null(
            filter_by_year(roster, previous_year(year)), "student_number", "school_name"
        )
        .groupBy("student_number", "school_name")
        .agg(F.max(grade).alias("grade_level"))
        .filter(grade.isNull() | (grade < HIGHEST_GRADE))
    )
    latest = _select_latest_responses(intent, "school_attending").withColumnRenamed(
        "student_id", "student_number"
    )
    reason = (
        F.when(F.col("response_id").isNull(), "no_response")
        .when(is_undecided(), "undecided")
        .when(~is_valid_answer(), "unreadable")
    )
    classified = lookup(students, latest, ["student_number"]).withColumn(
        "reason", reason
    )
    return filter_not_null(classified, "reason").select(
        *students.columns, "reason", "response_id"
    )


def compute_response_rate(intent: DataFrame, roster: DataFrame, year: str) -> DataFrame:
    """Compute the share of prior-year students with any response, per school and grade."""
    students = (
        filter_not_null(filter_by_year(roster, previous_year(year)), "student_number")
        .select(*SCHOOL_GRADE_KEYS, F.col("student_number").alias("student_id"))
        .distinct()
    )
    return (
        flag_matches(students, intent, ["student_id"], "has_responded")
        .groupBy(*SCHOOL_GRADE_KEYS)
        .agg(
            F.count("*").alias("students"),
            F.count_if("has_responded").alias("responded"),
        )
        .withColumn("response_rate", F.col("responded") / F.col("students"))
    )


def compare_answers_to_roster(
    intent: DataFrame, roster: DataFrame, year: str
) -> DataFrame:
    """Count the surveyed students who re-enrolled in `year`, per program and latest answer."""
    survey_year = previous_year(year)
    surveyed_students = (
        roster.filter(F.col("year").isin(survey_year, year))
        .groupBy(F.col("student_number").alias("student_id"))
        .agg(
            F.bool_or(F.col("year") == survey_year).alias("was_enrolled"),
            F.bool_or(F.col("year") == year).alias("is_enrolled"),
        )
        .filter("was_enrolled")
    )
    answer = F.when(is_valid_answer(), F.col("student_returning")).otherwise("Other")
    return (
        _select_latest_responses(intent, "program_id")
        .join(surveyed_students, "student_id")
        .groupBy("program_id", answer.alias("answer"))
        .agg(
            F.count("*").alias("students"), F.count_if("is_enrolled").alias("came_back")
        )
        .withColumn("return_rate", F.col("came_back") / F.col("students"))
    )


def feeder_flows(intent: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Count planned transfers per program pair, with each pair's share of the sender's total."""
    destinations = get_destination_schools(school_dim, "program_id").toDF(
        "school_attending", "to_program_id"
    )
    returning = _select_latest_responses(
        intent, "school_attending", "program_id"
    ).filter(is_open_to_returning())
    flows = (
        lookup(returning, destinations, ["school_attending"], "inner")
        .filter(F.col("program_id") != F.col("to_program_id"))
        .groupBy(F.col("program_id").alias("from_program_id"), "to_program_id")
        .agg(F.count("*").alias("students"))
    )
    sender_totals = flows.groupBy("from_program_id").agg(
        F.sum("students").alias("movers")
    )
    share = F.col("students") / F.col("movers")
    return lookup(flows, sender_totals, ["from_program_id"]).select(
        *flows.columns, share.alias("share")
    )


def find_frequent_destinations(
    intent: DataFrame, school_dim: DataFrame, min_share: float
) -> DataFrame:
    """Find unlisted destinations that account for at least `min_share` of all unlisted mentions.

    A fixed-size sketch per task avoids shuffling the long tail of free-text values. The threshold
    is 25% below `min_share` so that approximation error cannot exclude a frequent value.
    """
    destination = normalize_text(F.col("school_attending")).alias("destination")
    listed = school_dim.select(
        normalize_text(F.col("destination")).alias("destination")
    ).distinct()
    reported = intent.select(destination).filter(
        ~F.col("destination").isin("", UNDECIDED_DESTINATION.lower())
    )
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    max_items_tracked = max(SKETCH_COUNTERS, 32 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("destination"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        lookup(reported, listed, ["destination"], "left_anti")
        .agg(top_k.alias("leaders"), F.count("*").alias("rows"))
        .select("rows", F.inline("leaders").alias("destination", "mentions"))
        .filter(F.col("mentions") >= threshold * F.col("rows"))
        .drop("rows")
    )


def _select_latest_responses(intent: DataFrame, *columns: str) -> DataFrame:
    """Return the latest responses, pruning columns first to avoid shuffling free-text remarks."""
    return get_latest_responses(
        intent.select(
            "student_id", "submitted_at", "response_id", "student_returning", *columns
        )
    )
