"""Enrollment forecasts per school and grade, trained on past year-over-year changes."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.grades import is_valid_grade
from seatledger.functions.measures import coalesce_zero
from seatledger.models.fitting import fit_without_summary
from seatledger.operators.selection import filter_not_null
from seatledger.plans.capacity.report import SCHOOL_GRADE_KEYS
from seatledger.plans.schools import filter_listed_schools
from seatledger.school_calendar import years_through
from seatledger.scratch import materialize_with_metrics

HISTORY_YEARS = 3

# Regularization strength, expressed as a number of training rows. It shrinks the fit towards
# "no change" when there is little history, and has less effect as history grows.
PRIOR_ROWS = 1.0

# A grade is an entry grade if enrollment in the grade below is under this fraction of its own.
ENTRY_GRADE_SHARE = 0.2


def grade_enrollment(roster: DataFrame, school_dim: DataFrame, year: str) -> DataFrame:
    """Return previous, actual and predicted enrollment for each prior-year school and grade.

    Most grades track the cohort moving up from the grade below, while entry grades revert to their
    average size. A ridge regression on the year-over-year change learns both sets of coefficients
    using only the years before `year`.
    """
    examples, metrics = materialize_with_metrics(
        _with_features(_count_students(roster, school_dim, year)),
        past=F.count_if(F.col("step") < HISTORY_YEARS),
    )
    latest = examples.filter(F.col("step") == HISTORY_YEARS)
    if metrics["past"]:
        penalty = PRIOR_ROWS / metrics["past"]
        regression = LinearRegression(
            labelCol="change", weightCol="weight", regParam=penalty
        )
        training = examples.filter(F.col("step") < HISTORY_YEARS)
        predictions = fit_without_summary(regression, training).transform(latest)
    else:
        predictions = latest.withColumn("prediction", F.lit(0.0))
    return predictions.select(
        *SCHOOL_GRADE_KEYS,
        F.col("students").alias("previous_students"),
        F.col("next_students").alias("actual_students"),
        F.greatest(F.col("students") + F.col("prediction"), F.lit(0.0)).alias(
            "predicted_students"
        ),
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a prior-year baseline."""
    actual = F.col("actual_students")
    return predictions.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted_students") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("previous_students") - actual)).alias("baseline_error"),
    )


def _count_students(roster: DataFrame, school_dim: DataFrame, year: str) -> DataFrame:
    """Count distinct students per school, grade and `step` (a 1-based year index up to `year`)."""
    years = years_through(year, HISTORY_YEARS + 1)
    counts = (
        filter_not_null(roster, "student_number")
        .filter(F.col("year").isin(years) & is_valid_grade(F.col("grade_level")))
        .groupBy(
            *SCHOOL_GRADE_KEYS,
            F.array_position(F.lit(years), F.col("year")).alias("step"),
        )
        .agg(F.count_distinct("student_number").alias("students"))
    )
    return filter_listed_schools(counts, school_dim)


def _with_features(counts: DataFrame) -> DataFrame:
    # A school has at most one row per grade and year, so these window partitions stay small.
    year_window = Window.partitionBy(*SCHOOL_GRADE_KEYS).orderBy("step")
    grade_window = Window.partitionBy("school_name", "step").orderBy("grade_level")
    school_window = Window.partitionBy("school_name").orderBy("step")
    students = F.col("students")
    grade = F.col("grade_level")
    grade_stats = counts.repartition("school_name").withColumns(
        {
            "next_students": coalesce_zero(
                F.sum(students).over(year_window.rangeBetween(1, 1))
            ),
            "cohort": coalesce_zero(
                F.sum(students).over(grade_window.rangeBetween(-1, -1))
            ),
            "usual": F.avg(students).over(year_window),
            "typical_grade": coalesce_zero(
                F.avg(F.when(grade >= 0, students)).over(school_window)
            ),
        }
    )
    is_entry = (grade == 0) | (F.col("cohort") < ENTRY_GRADE_SHARE * F.col("usual"))
    grade_type = (
        F.when(grade < 0, "optional").when(is_entry, "entry").otherwise("continuing")
    )
    interactions = {
        f"{type_name}_{size_col}": F.when(
            grade_type == type_name, F.col(size_col)
        ).otherwise(0)
        for type_name in ("optional", "entry", "continuing")
        for size_col in ("students", "cohort", "usual", "typical_grade")
    }
    # Variance grows with enrollment, so weight each row by the inverse of its average enrollment.
    target = {"change": F.col("next_students") - students, "weight": 1 / F.col("usual")}
    weighted = grade_stats.withColumns(interactions | target)
    return VectorAssembler(
        inputCols=list(interactions), outputCol="features"
    ).transform(weighted)
