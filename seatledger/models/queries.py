"""Run the models on a directory of input tables.

Supervised models log their held-out error alongside a baseline's.
"""

from pyspark.sql import DataFrame, SparkSession

from seatledger.models import enrollment, offers, peers, returning, topics
from seatledger.models.cross_fit import held_out_error
from seatledger.plans.capacity.report import capacity_report
from seatledger.run_log import log_totals
from seatledger.school_calendar import ACTIVE_YEAR
from seatledger.scratch import materialize
from seatledger.sources.inputs import Inputs


def return_probability(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Predict each student's probability of returning, whether or not their family responded."""
    inputs = Inputs(spark, data_dir)
    scored = returning.return_probability(inputs.roster, inputs.intent, year)
    error = held_out_error(scored, "came_back", ["grade_level"])
    log_totals(error, "mean squared error on held-out students")
    return scored


def offer_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each offer results in a completed registration."""
    scored = offers.offer_yield(Inputs(spark, data_dir).wide_export)
    log_totals(
        held_out_error(scored, "completed"), "mean squared error on held-out offers"
    )
    return scored


def offers_to_make(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Estimate the additional offers needed to fill the open seats in each school and grade."""
    inputs = Inputs(spark, data_dir)
    scored = materialize(offers.offer_yield(inputs.wide_export, "grade_level"))
    log_totals(
        held_out_error(scored, "completed"), "mean squared error on held-out offers"
    )
    report = capacity_report(inputs.roster, inputs.budget, year)
    return offers.offers_to_make(inputs.wide_export, scored, report)


def grade_enrollment_model(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Predict enrollment per school and grade using only earlier years."""
    inputs = Inputs(spark, data_dir)
    predictions = enrollment.grade_enrollment(inputs.roster, inputs.school_dim, year)
    log_totals(
        enrollment.prediction_error(predictions),
        "mean absolute error on the held-out year",
    )
    return predictions


def school_peer_groups(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR, groups: int = 5
) -> DataFrame:
    """Cluster schools by size, grades taught and turnover."""
    inputs = Inputs(spark, data_dir)
    return peers.peer_groups(inputs.roster, inputs.school_dim, year, groups)


def survey_remark_topics(
    spark: SparkSession, data_dir: str, count: int = 8, seed: int = 0
) -> DataFrame:
    """Return the topics in families' survey remarks, sorted by `leaving_share` descending."""
    return topics.remark_topics(Inputs(spark, data_dir).intent, count, seed)
