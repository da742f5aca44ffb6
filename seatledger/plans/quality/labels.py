"""Detect ambiguous, unmapped and misspelled labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.grades import SURVEY_GRADES
from seatledger.functions.text import normalize_text
from seatledger.operators.reshape import unpivot_labels, union_by_name
from seatledger.operators.selection import first_per_key, filter_not_null
from seatledger.operators.similarity import fuzzy_join
from seatledger.plans.cohort.answers import UNDECIDED_DESTINATION

SCHOOL_LABELS = ("school", "full_name", "tab", "destination")

# Maps each source field to its join key in the school dimension.
SCHOOL_LOOKUPS = {
    "roster.school_name": "school",
    "registrations.school_name": "full_name",
    "intent.school_attending": "destination",
    "intent.program_id": "program_id",
}


def find_ambiguous_labels(school_dim: DataFrame) -> DataFrame:
    """Find labels shared by multiple schools, with the program each resolves to in lookups."""
    return (
        unpivot_labels(school_dim, {name: name for name in SCHOOL_LABELS}, "program_id")
        .groupBy("field", "label")
        .agg(
            F.count("*").alias("programs"),
            F.min("program_id").alias("chosen_program_id"),
        )
        .filter(F.col("programs") > 1)
    )


def find_unmapped_labels(
    roster: DataFrame,
    registrations: DataFrame,
    intent: DataFrame,
    school_dim: DataFrame,
) -> DataFrame:
    """Find school and grade labels with no lookup match, with a row count for each."""
    sources = {
        "roster": (roster, ["school_name"]),
        "registrations": (registrations, ["school_name"]),
        "intent": (intent, ["school_attending", "program_id", "grade"]),
    }
    source_labels = [
        unpivot_labels(df, {f"{table}.{column}": column for column in columns})
        for table, (df, columns) in sources.items()
    ]
    field, label = F.col("field"), F.col("label")
    is_placeholder = (field == "intent.school_attending") & (
        label == UNDECIDED_DESTINATION
    )
    is_known_grade = (field == "intent.grade") & label.isin(*SURVEY_GRADES)
    known_labels = unpivot_labels(school_dim, SCHOOL_LOOKUPS).distinct()
    return (
        union_by_name(*source_labels)
        .filter(~is_placeholder & ~is_known_grade)
        .groupBy(field, label)
        .agg(F.count("*").alias("row_count"))
        .join(known_labels, ["field", "label"], "left_anti")
    )


def suggest_school_names(
    registrations: DataFrame, school_dim: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match unknown registration school names to the closest full name within `max_edits`."""
    full_names = school_dim.select(F.col("full_name").alias("school_name")).distinct()
    unmatched_names = (
        filter_not_null(registrations, "school_name")
        .groupBy("school_name")
        .agg(F.count("*").alias("row_count"))
        .join(full_names, "school_name", "left_anti")
    )
    blocking_key = F.lit(0).alias("block")
    normalized_names = unmatched_names.select(
        F.col("school_name").alias("id"),
        blocking_key,
        normalize_text(F.col("school_name")).alias("text"),
    )
    candidates = school_dim.select(
        F.struct("program_id", "full_name").alias("id"),
        blocking_key,
        normalize_text(F.col("full_name")).alias("text"),
    )
    matches = fuzzy_join(
        normalized_names, first_per_key(candidates, ["text"], ["id"]), max_edits
    )
    best_matches = first_per_key(matches, ["left_id"], ["distance", "right_id"]).select(
        F.col("left_id").alias("school_name"), "right_id.*", "distance"
    )
    return unmatched_names.join(best_matches, "school_name", "left")
