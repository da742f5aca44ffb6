"""Capacity reports over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatledger.plans.capacity import hindsight, report, transfers
from seatledger.school_calendar import ACTIVE_YEAR, CENSUS_DAY, FIRST_SCHOOL_DAY
from seatledger.sources.inputs import Inputs


def capacity_report(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Compare roster counts with budgeted seats per school and grade."""
    inputs = Inputs(spark, data_dir)
    return report.capacity_report(inputs.roster, inputs.budget, year)


def capacity_summary(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the capacity report's control totals: rows, students and seats."""
    return report.capacity_summary(capacity_report(spark, data_dir, year), year)


def capacity_as_of(
    spark: SparkSession,
    data_dir: str,
    year: str = ACTIVE_YEAR,
    day: date = FIRST_SCHOOL_DAY,
) -> DataFrame:
    """Return capacity as known on `day`, flagging grades that looked open due to late rows."""
    inputs = Inputs(spark, data_dir)
    return hindsight.compute_capacity_as_of(inputs.roster, inputs.budget, year, day)


def overflow_transfers(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Plan transfers of excess students to open seats in their network and count those unplaced."""
    school_dim = Inputs(spark, data_dir).school_dim
    return transfers.plan_overflow_transfers(
        capacity_report(spark, data_dir, year), school_dim
    )
