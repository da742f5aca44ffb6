"""Student retention model: each student's probability of returning next year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.grades import HIGHEST_GRADE
from seatledger.models.cross_fit import cross_fitted_probability
from seatledger.operators.selection import filter_not_null
from seatledger.plans.cohort.answers import (
    UNDECIDED_DESTINATION,
    is_valid_answer,
    get_latest_responses,
)
from seatledger.school_calendar import years_through

PREDICTORS = ("grade", "answer", "plan", "answer_if_senior", "left_early", "history")

# An exit more than this many days before the most common exit date counts as a withdrawal.
EARLY_EXIT_DAYS = 7


def return_probability(roster: DataFrame, intent: DataFrame, year: str) -> DataFrame:
    """Return the `came_back` label and its predicted `probability` for each prior-year student.

    The roster for `year` is used only for the label. Students with no survey response are scored
    from their grade and roster history, with non-response as a feature.
    """
    columns = [
        "student_id",
        "submitted_at",
        "response_id",
        "student_returning",
        "school_attending",
    ]
    latest = get_latest_responses(intent.select(columns))
    answer = (
        F.when(F.col("response_id").isNull(), "silent")
        .when(is_valid_answer(), F.col("student_returning"))
        .otherwise("unreadable")
    )
    school = F.col("school_attending")
    choice = (
        F.when(school.isNull(), "none")
        .when(school == UNDECIDED_DESTINATION, "open")
        .otherwise("named")
    )
    examples = (
        _summarize_students(roster, year)
        .join(
            latest.withColumnRenamed("student_id", "student_number"),
            "student_number",
            "left",
        )
        .select(
            "student_number",
            "grade_level",
            "came_back",
            F.col("grade_level").alias("grade"),
            answer.alias("answer"),
            F.concat_ws("/", answer, choice).alias("plan"),
            F.when(F.col("grade_level") == HIGHEST_GRADE, answer).alias(
                "answer_if_senior"
            ),
            "left_early",
            "history",
        )
    )
    return cross_fitted_probability(examples, PREDICTORS, "came_back", "student_number")


def _summarize_students(roster: DataFrame, year: str) -> DataFrame:
    *earlier_years, prior_year, _ = years = years_through(year, 4)
    in_prior = F.col("year") == prior_year
    modal_exit_date = (
        roster.filter(in_prior).agg(F.mode("exit_date", deterministic=True)).scalar()
    )
    ended_early = F.date_diff(modal_exit_date, "exit_date") > EARLY_EXIT_DAYS
    return (
        filter_not_null(roster.filter(F.col("year").isin(years)), "student_number")
        .withColumn("ended_early", F.coalesce(ended_early, F.lit(False)))
        .groupBy("student_number")
        .agg(
            F.bool_or(in_prior).alias("was_enrolled"),
            F.bool_or(F.col("year") == year).alias("came_back"),
            F.max(F.when(in_prior, F.col("grade_level"))).alias("grade_level"),
            F.bool_and(F.when(in_prior, F.col("ended_early"))).alias("left_early"),
            F.array([F.bool_or(F.col("year") == y) for y in earlier_years]).alias(
                "history"
            ),
        )
        .filter("was_enrolled")
    )
