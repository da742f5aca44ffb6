"""Jobs that load a year's seat budget into the budget table."""

from pyspark.sql import DataFrame, Row

from seatledger.errors import InputError
from seatledger.plans.budget import exports, totals, workbook
from seatledger.run_log import log_rows, log_totals, report_problems
from seatledger.schemas import BUDGET, STRING, conform_to_schema, build_schema
from seatledger.scratch import cached
from seatledger.sources.outputs import Outputs
from seatledger.sources.tables import YearPartitionedTable


def import_budget(budget: DataFrame, outputs: Outputs) -> None:
    """Initialize the budget table from an existing budget. The `year` column is optional."""
    if outputs.budget.exists():
        raise InputError(f"there is a budget table at {outputs.budget.path} already")
    column_types = {field.name: field.dataType for field in BUDGET}
    if "year" not in budget.columns:
        del column_types["year"]
    conformed = conform_to_schema(budget, build_schema(**column_types), "budget")
    YearPartitionedTable(outputs.spark, outputs.budget.path).replace(conformed)


def load_workbook(
    grid: DataFrame,
    school_dim: DataFrame,
    year: str,
    backfill_year: str,
    outputs: Outputs,
    strict: bool = False,
) -> Row:
    """Overwrite the budget table's `year` partition from the workbook and return control totals.

    Listed tabs that are missing or have no header are written to the 'unreadable_tabs' report. In
    `strict` mode, they fail the job before anything is written.
    """
    with cached(workbook.find_listed_headers(grid, school_dim)) as headers:
        unreadable = workbook.unreadable_tabs(headers)
        report = outputs.report("unreadable_tabs")
        report_problems(
            unreadable, "listed tabs are missing or lack a header", strict, report
        )
        budget = workbook.to_budget_schema(
            workbook.extract_usable_rows(grid, headers), year
        )
        return overwrite_budget_year(budget, year, backfill_year, outputs)


def load_exports(
    files: DataFrame,
    school_dim: DataFrame,
    year: str,
    backfill_year: str,
    outputs: Outputs,
    strict: bool = False,
) -> Row:
    """Load the budget like `load_workbook`, using the latest usable CSV export of each tab.

    Listed tabs with no usable export are written to the 'tabs_without_export' report. In `strict`
    mode, they fail the job before anything is written. Exports that produce no budget rows are
    written to the 'unusable_exports' report.
    """
    with cached(exports.parse_exports(files, school_dim)) as parsed:
        missing_tabs = exports.tabs_without_export(parsed, school_dim)
        report = outputs.report("tabs_without_export")
        report_problems(
            missing_tabs, "listed tabs have no usable export", strict, report
        )
        unusable, report = exports.unusable_exports(parsed), outputs.report(
            "unusable_exports"
        )
        report_problems(unusable, "exports are unusable", table=report)
        return overwrite_budget_year(
            exports.budget_from_exports(parsed, year), year, backfill_year, outputs
        )


def overwrite_budget_year(
    budget: DataFrame, year: str, backfill_year: str, outputs: Outputs
) -> Row:
    """Backfill missing years with `backfill_year`, then overwrite `year` with `budget`.

    Each step commits separately and is idempotent, so a rerun completes an interrupted load. An
    empty extract is rejected because it would delete the year's data.
    """
    table = outputs.budget
    with cached(budget):
        control_totals = log_totals(
            totals.compute_control_totals(budget, year), "extracted budget"
        )
        if control_totals.budget_rows == 0:
            raise InputError(f"no budget rows were extracted for {year}")
        if table.exists():
            table.add_column_if_missing("year", STRING)
            table.backfill_year(backfill_year)
        table.replace_year(year, budget)
    log_rows(
        totals.compute_totals_by_year(table.read()),
        "stored budget",
        outputs.report("budget_years"),
    )
    return control_totals
