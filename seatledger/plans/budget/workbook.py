"""Parse raw workbook rows into budget rows.

The input has one row per sheet row: `tab`, `row_idx`, and cells c0 to c4. The header may appear in
any of the five cells, but grades are always read from the first and seats from the second. All
tabs are parsed in one query plan, and no tab has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.cells import is_blank, is_header_row, to_whole_number
from seatledger.functions.grades import sheet_grade
from seatledger.functions.measures import coalesce_zero
from seatledger.operators.lookups import lookup
from seatledger.operators.sorting import sort_with_tiebreakers
from seatledger.plans.schools import build_school_lookup
from seatledger.schemas import BUDGET, SHEET_CELLS, conform_to_schema, require_columns

USABLE_KINDS = ("grade", "total")
REJECTED_KINDS = ("bad_seats", "bad_grade")


def get_listed_tabs(school_dim: DataFrame) -> DataFrame:
    """Return the `program_id` and `school` for each tab listed in the school dimension."""
    return build_school_lookup(school_dim, "tab", "program_id", "school")


def is_header() -> Column:
    """Return whether a sheet row looks like a header."""
    return is_header_row([F.col(name) for name in SHEET_CELLS.names])


def find_header_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the row index (`header_idx`) of the first header in each tab that has one."""
    require_columns(sheet_rows, "the workbook", ["tab", "row_idx", *SHEET_CELLS.names])
    return (
        sheet_rows.filter(is_header())
        .groupBy("tab")
        .agg(F.min("row_idx").alias("header_idx"))
    )


def get_rows_below_header(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return all rows below each tab's header, joined with the columns of `headers`."""
    joined = lookup(sheet_rows, headers, ["tab"], "inner")
    return joined.filter(F.col("row_idx") > F.col("header_idx"))


def parse_row(label: Column, seats: Column) -> Column:
    """Parse the label and seat cells into a struct of `kind`, `grade` and `budgeted_enrollment`.

    The kind is one of `USABLE_KINDS`, one of `REJECTED_KINDS`, or 'blank'. A school total is a
    number with no label; a row labelled 'Total' is rejected like any other unknown grade.
    """
    grade = sheet_grade(label)
    seat_count = to_whole_number(seats)
    kind = (
        F.when(is_blank(label) & is_blank(seats), "blank")
        .when(seat_count.isNull(), "bad_seats")
        .when(is_blank(label), "total")
        .when(grade.isNull(), "bad_grade")
        .otherwise("grade")
    )
    return F.struct(
        kind.alias("kind"),
        grade.alias("grade"),
        seat_count.alias("budgeted_enrollment"),
    )


def classify_rows(data_rows: DataFrame) -> DataFrame:
    """Add the fields returned by `parse_row` to each sheet row."""
    parsed = parse_row(F.col("c0"), F.col("c1"))
    return data_rows.withColumn("parsed", parsed).select(*data_rows.columns, "parsed.*")


def find_listed_headers(sheet_rows: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Return each listed tab's school and `header_idx` (null if the tab or header is missing)."""
    return get_listed_tabs(school_dim).join(find_header_rows(sheet_rows), "tab", "left")


def extract_usable_rows(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return parsed grade and total rows with their school, given `find_listed_headers` output."""
    return classify_rows(get_rows_below_header(sheet_rows, headers)).filter(
        F.col("kind").isin(*USABLE_KINDS)
    )


def to_budget_schema(usable_rows: DataFrame, year: str) -> DataFrame:
    """Add `year` to the usable rows and conform them to the budget table's schema."""
    return conform_to_schema(
        usable_rows.withColumn("year", F.lit(year)), BUDGET, "the extracted rows"
    )


def sort_by_program_and_grade(budget: DataFrame) -> DataFrame:
    """Sort by program and grade, with each program's total before its grade rows."""
    return sort_with_tiebreakers(
        budget, F.asc_nulls_first("program_id"), F.asc_nulls_first("grade")
    )


def extract_budget(
    sheet_rows: DataFrame, school_dim: DataFrame, year: str
) -> DataFrame:
    """Extract the workbook's budget rows for `year`. Duplicate grades within a tab are kept."""
    usable_rows = extract_usable_rows(
        sheet_rows, find_listed_headers(sheet_rows, school_dim)
    )
    return sort_by_program_and_grade(to_budget_schema(usable_rows, year))


def find_rejected_rows(sheet_rows: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Return the invalid, non-blank rows below each listed tab's header, with the reason."""
    classified = classify_rows(
        get_rows_below_header(sheet_rows, find_listed_headers(sheet_rows, school_dim))
    )
    rejected = classified.filter(F.col("kind").isin(*REJECTED_KINDS))
    return rejected.select(
        "tab", "row_idx", "program_id", "c0", "c1", F.col("kind").alias("reason")
    )


def check_tabs(sheet_rows: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Return the status of every tab in the workbook or the school dimension."""
    is_usable = (F.col("row_idx") > F.col("header_idx")) & F.col("kind").isin(
        *USABLE_KINDS
    )
    tab_counts = (
        classify_rows(lookup(sheet_rows, find_header_rows(sheet_rows), ["tab"]))
        .groupBy("tab", "header_idx")
        .agg(F.count_if(is_usable).alias("budget_rows"))
    )
    is_listed = F.col("program_id").isNotNull()
    status = (
        F.when(~is_listed, "unlisted")
        .when(F.col("budget_rows").isNull(), "missing")
        .when(F.col("header_idx").isNull(), "no_header")
        .when(F.col("budget_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    return tab_counts.join(get_listed_tabs(school_dim), "tab", "full").select(
        "tab",
        status.alias("status"),
        "program_id",
        F.when(is_listed, F.col("header_idx")).alias("header_idx"),
        coalesce_zero(F.when(is_listed, F.col("budget_rows"))).alias("budget_rows"),
    )


def unreadable_tabs(headers: DataFrame) -> DataFrame:
    """Filter `find_listed_headers` output to tabs that are missing or have no header."""
    return headers.filter(F.col("header_idx").isNull()).drop("header_idx")
