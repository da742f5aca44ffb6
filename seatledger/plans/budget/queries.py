"""Budget reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.plans.budget import exports, totals, workbook
from seatledger.plans.capacity.report import filter_by_year
from seatledger.run_log import report_problems
from seatledger.school_calendar import ACTIVE_YEAR, COMING_YEAR
from seatledger.scratch import materialize, new_scratch_path
from seatledger.sources.inputs import Inputs
from seatledger.sources.tables import StoredTable


def extract_budget(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR, strict: bool = False
) -> DataFrame:
    """Extract budget rows per school and grade from the workbook's tabs.

    Unreadable listed tabs are written to a report. If `strict` is set, they raise an error.
    """
    inputs = Inputs(spark, data_dir)
    headers = materialize(
        workbook.find_listed_headers(inputs.sheet_rows, inputs.school_dim)
    )
    unreadable_tabs = workbook.unreadable_tabs(headers)
    report_problems(unreadable_tabs, "listed tabs are missing or lack a header", strict)
    budget = workbook.to_budget_schema(
        workbook.extract_usable_rows(inputs.sheet_rows, headers), year
    )
    return workbook.sort_by_program_and_grade(budget)


def budget_control_totals(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the workbook's row count, grade-level seats and school-total seats before loading."""
    inputs = Inputs(spark, data_dir)
    extracted = workbook.extract_budget(inputs.sheet_rows, inputs.school_dim, year)
    return totals.compute_control_totals(extracted, year)


def budget_reload_diff(
    spark: SparkSession, data_dir: str, year: str = ACTIVE_YEAR
) -> DataFrame:
    """Return the targets that a workbook load would add, remove or change in the stored budget."""
    inputs = Inputs(spark, data_dir)
    extracted = workbook.extract_budget(inputs.sheet_rows, inputs.school_dim, year)
    return totals.diff_budgets(filter_by_year(inputs.budget, year), extracted)


def budget_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored budget's row count and grade-level seats per year."""
    return totals.compute_totals_by_year(Inputs(spark, data_dir).budget)


def budget_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each school's grade-level seats with its stated total for every budget year."""
    return totals.reconcile_totals(Inputs(spark, data_dir).budget)


def sheet_tab_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each school has a workbook tab with a header and usable rows."""
    inputs = Inputs(spark, data_dir)
    return workbook.check_tabs(inputs.sheet_rows, inputs.school_dim)


def sheet_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each CSV export can be loaded, and report the reason if not."""
    inputs = Inputs(spark, data_dir)
    return exports.check_exports(
        exports.parse_exports(inputs.sheet_files, inputs.school_dim)
    )


def rollover_readiness(
    spark: SparkSession, data_dir: str, year: str = COMING_YEAR
) -> DataFrame:
    """Check each school for a usable export for `year` and count its unbudgeted roster rows."""
    inputs = Inputs(spark, data_dir)
    parsed = exports.parse_exports(inputs.sheet_files, inputs.school_dim)
    return exports.check_rollover_readiness(
        exports.get_tab_status(parsed, inputs.school_dim), inputs.roster, year
    )


def sheet_rejected_rows(
    spark: SparkSession, data_dir: str, table: str = ""
) -> DataFrame:
    """Write the workbook rows that schools need to correct to a quarantine table and return them.

    The table is written to `table` if given, otherwise to the session's shared directory.
    """
    inputs = Inputs(spark, data_dir)
    quarantine = StoredTable(spark, table or new_scratch_path(spark, "rejected-rows"))
    quarantine.replace(
        workbook.find_rejected_rows(inputs.sheet_rows, inputs.school_dim)
    )
    return quarantine.read()
