"""Label quality checks over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.plans.quality import labels
from seatledger.sources.inputs import Inputs


def school_dim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that map to more than one school."""
    return labels.find_ambiguous_labels(Inputs(spark, data_dir).school_dim)


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school and grade labels with no lookup match, with a row count for each."""
    inputs = Inputs(spark, data_dir)
    return labels.find_unmapped_labels(
        inputs.roster, inputs.registrations, inputs.intent, inputs.school_dim
    )


def school_label_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest match for each misspelled school name in the registrations."""
    inputs = Inputs(spark, data_dir)
    return labels.suggest_school_names(
        inputs.registrations, inputs.school_dim, max_edits
    )
