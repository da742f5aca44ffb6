"""Standardize, deduplicate and validate roster rows before aggregation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.grades import is_valid_grade
from seatledger.operators.lookups import lookup
from seatledger.schemas import ROSTER, conform_to_schema

YEAR_LABEL_PATTERN = r"\A[0-9]{2}-[0-9]{2}\z"
LONG_YEAR_LABEL_PATTERN = r"\A20([0-9]{2})-20([0-9]{2})\z"


def conform_roster_rows(roster: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Standardize and deduplicate rows, adding `copies` and `repaired` counts and a `problem` code.

    An unmatched school name takes its spelling from `school_dim` if it differs only in surrounding
    spaces and ASCII case. A year like '2026-2027' becomes '26-27'. `problem` is null on valid rows.
    """
    spelling_lookup = school_dim.groupBy(
        _normalize_name(F.col("school")).alias("loose")
    ).agg(
        F.collect_set("school").alias("listed"),
        F.min_by("school", "program_id").alias("usual"),
    )
    name, year = F.col("school_name"), F.col("year")
    canonical_name = F.when(
        ~F.array_contains("listed", name), F.col("usual")
    ).otherwise(name)
    short_year = F.regexp_replace(year, LONG_YEAR_LABEL_PATTERN, "$1-$2")
    derived_columns = {
        "changed": (canonical_name != name) | (short_year != year),
        "school_name": canonical_name,
        "year": short_year,
        "is_listed": F.col("usual").isNotNull(),
    }
    conformed = conform_to_schema(roster, ROSTER, "roster").withColumn(
        "loose", _normalize_name(name)
    )
    deduplicated = (
        lookup(conformed, spelling_lookup, ["loose"])
        .withColumns(derived_columns)
        .groupBy(*ROSTER.names, "is_listed")
        .agg(F.count("*").alias("copies"), F.count_if("changed").alias("repaired"))
    )
    entry_date = F.col("entry_date")
    exit_date = F.col("exit_date")
    validation_error = (
        F.when(F.col("student_number").isNull(), "no_student")
        .when(~F.col("is_listed"), "unknown_school")
        .when(~year.rlike(YEAR_LABEL_PATTERN).eqNullSafe(True), "bad_year")
        .when(~is_valid_grade(F.col("grade_level")).eqNullSafe(True), "bad_grade")
        .when(entry_date.isNull() | (exit_date <= entry_date), "bad_dates")
    )
    return deduplicated.withColumn("problem", validation_error).drop("is_listed")


def _normalize_name(name: Column) -> Column:
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)
