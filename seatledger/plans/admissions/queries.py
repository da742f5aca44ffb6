"""Admissions reports over a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatledger.jobs import records
from seatledger.operators.lookups import lookup
from seatledger.plans.admissions import families, lottery, registrations
from seatledger.plans.capacity.report import capacity_report, filter_by_year
from seatledger.school_calendar import ACTIVE_YEAR, LOTTERY_DAY, previous_year
from seatledger.scratch import new_scratch_path
from seatledger.sources.inputs import Inputs
from seatledger.sources.outputs import Outputs
from seatledger.sources.tables import StoredTable


def split_by_prefix(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Store the admissions export as two tables, and return the registrations.

    The tables are `registrations` and `applications` in `folder`, or else in the session's shared
    folder.
    """
    folder = folder or new_scratch_path(spark, "admissions")
    registered, applied = registrations.split_export(
        Inputs(spark, data_dir).wide_export
    )
    StoredTable(spark, f"{folder}/applications").replace(applied)
    stored = StoredTable(spark, f"{folder}/registrations")
    stored.replace(registered)
    return stored.read()


def flag_transitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each registration is for a school that receives students from lower schools."""
    data = Inputs(spark, data_dir)
    rows = data.registrations.select(
        "registration_id", "student_id", "school_code_registering"
    )
    return registrations.flag_transitioning(rows, data.school_dim)


def registration_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the registration feed and the admissions export disagree."""
    data = Inputs(spark, data_dir)
    return registrations.reconcile_registrations(data.wide_export, data.registrations)


def registration_show_rate(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """How many of each school's registered students came, went elsewhere or never showed up."""
    data = Inputs(spark, data_dir)
    return registrations.compute_show_rate(
        data.registrations, data.roster, data.school_dim, year
    )


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, offers and registrations per school and grade."""
    return registrations.build_application_funnel(Inputs(spark, data_dir).wide_export)


def waitlist_offers(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Each waitlist in lottery order, marking the applicants that open seats could take."""
    data = Inputs(spark, data_dir)
    report = capacity_report(data.roster, data.budget, year)
    return lottery.compute_waitlist_offers(data.wide_export, report)


def seat_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one planned seat per applicant, by ranked choices and lottery numbers."""
    data = Inputs(spark, data_dir)
    return lottery.seat_assignment(data.wide_export, data.forecast)


def duplicate_applicants(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Children who appear to have applied under two student ids."""
    return families.find_duplicate_applicants(
        Inputs(spark, data_dir).wide_export, max_edits
    )


def merge_applicant_records(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Store one master record per child, and return each student id with its child's record.

    The tables are written in the output folder `folder`, or else in the session's shared folder.
    """
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, folder or new_scratch_path(spark, "applicants"))
    records.merge_applicant_records(data.wide_export, data.roster, outputs)
    return lookup(outputs.master_ids.read(), outputs.children.read(), ["master_id"])


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants grouped into households by their guardians' contacts."""
    return families.assign_households(Inputs(spark, data_dir).wide_export)
