"""Control totals and reconciliation checks used before and after a budget load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.measures import coalesce_zero, sum_or_zero
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null


def compute_control_totals(budget: DataFrame, year: str) -> DataFrame:
    """Return one row with the budget's row count, grade-level seats and school-total seats."""
    return budget.agg(
        F.lit(year).alias("year"),
        F.count("*").alias("budget_rows"),
        sum_or_zero(_grade_seats()).alias("grade_seats"),
        sum_or_zero(_total_seats()).alias("total_seats"),
    )


def compute_totals_by_year(budget: DataFrame) -> DataFrame:
    """Count rows (`n`) and sum grade-level seats (`grade_budget`) per year, null year first."""
    return (
        budget.groupBy("year")
        .agg(
            F.count("*").alias("n"),
            F.sum(_grade_seats().otherwise(0)).alias("grade_budget"),
        )
        .orderBy(F.asc_nulls_first("year"))
    )


def reconcile_totals(budget: DataFrame) -> DataFrame:
    """Check whether grade-level seats sum to the stated total for each program and year."""
    status = (
        F.when(F.col("total_rows") == 0, "no_total")
        .when(F.col("total_rows") > 1, "several_totals")
        .when(F.col("difference") != 0, "mismatch")
        .otherwise("ok")
    )
    return (
        filter_not_null(budget, "budgeted_enrollment")
        .groupBy("year", "program_id")
        .agg(
            sum_or_zero(_grade_seats()).alias("grade_seats"),
            F.count(_total_seats()).alias("total_rows"),
            F.sum(_total_seats()).alias("total_seats"),
        )
        .withColumn("difference", F.col("total_seats") - F.col("grade_seats"))
        .withColumn("status", status)
    )


def diff_budgets(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return the program and grade targets that would change if `extracted` replaced `stored`."""
    keys = ["program_id", "grade"]
    seats = coalesce_zero("budgeted_enrollment")
    combined = union_by_name(
        stored.select(*keys, seats.alias("stored_seats")),
        extracted.select(*keys, seats.alias("sheet_seats")),
    )
    before = F.col("stored_seats")
    after = F.col("sheet_seats")
    outcome = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        combined.groupBy(keys)
        .agg(F.sum(before).alias("stored_seats"), F.sum(after).alias("sheet_seats"))
        .filter(~before.eqNullSafe(after))
        .withColumns(
            {
                "difference": coalesce_zero(after) - coalesce_zero(before),
                "outcome": outcome,
            }
        )
    )


def _grade_seats() -> Column:
    return F.when(F.col("grade").isNotNull(), F.col("budgeted_enrollment"))


def _total_seats() -> Column:
    return F.when(F.col("grade").isNull(), F.col("budgeted_enrollment"))
