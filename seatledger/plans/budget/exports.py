"""Build budgets from CSV exports. A tab may have multiple exports.

Each export is stored as a single value, so parsing needs no shuffle. Only the few parsed budget
rows are shuffled, and only for the latest export of each tab within a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.cells import is_header_row
from seatledger.functions.measures import coalesce_zero
from seatledger.operators.lookups import lookup
from seatledger.operators.selection import filter_not_null, last_per_key
from seatledger.plans.budget import workbook
from seatledger.plans.capacity.report import SCHOOL_GRADE_KEYS, count_roster_rows
from seatledger.schemas import SHEET_CELLS, SHEET_FILES, require_columns
from seatledger.sources.sheet_exports import parse_csv_records

EXPORT_COLUMNS = ("file_id", "tab", "exported_at")

# Order exports by timestamp, using the file ID as a tiebreaker.
RECENCY_COLUMNS = ("exported_at", "file_id")


def parse_exports(files: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Parse each export into an array of budget `rows` and add its school and `status`.

    The status is the first of 'unlisted', 'empty', 'no_header' and 'no_rows' that applies, or 'ok'.
    """
    require_columns(files, "the exports", SHEET_FILES.names)
    header_flags = F.transform(
        "records",
        lambda record: is_header_row([record[name] for name in SHEET_CELLS.names]),
    )
    header_position = F.array_position(header_flags, True)
    data_rows = F.slice("records", F.col("header").cast("int") + 1, F.size("records"))
    parsed_rows = F.transform(
        data_rows, lambda record: workbook.parse_row(record["c0"], record["c1"])
    )
    usable_rows = F.filter(
        parsed_rows, lambda row: row["kind"].isin(*workbook.USABLE_KINDS)
    )
    # Explode a single-element array so Spark does not repeat the parse in every downstream filter.
    sheets = (
        files.select(
            *EXPORT_COLUMNS,
            F.explode(F.array(parse_csv_records(F.col("csv_text")))).alias("records"),
        )
        .withColumn("header", F.explode(F.array(header_position)))
        .withColumn("rows", F.explode(F.array(usable_rows)))
        .select(
            *EXPORT_COLUMNS,
            (F.size("records") == 0).alias("is_empty"),
            "header",
            "rows",
        )
    )
    status = (
        F.when(F.col("program_id").isNull(), "unlisted")
        .when(F.col("is_empty"), "empty")
        .when(F.col("header") == 0, "no_header")
        .when(F.size("rows") == 0, "no_rows")
        .otherwise("ok")
    )
    joined = lookup(sheets, workbook.get_listed_tabs(school_dim), ["tab"])
    return joined.select(
        *EXPORT_COLUMNS, "program_id", "school", "rows", status.alias("status")
    )


def check_exports(parsed: DataFrame) -> DataFrame:
    """Return each parsed export's status and the number of budget rows it would load."""
    row_count = (
        F.when(F.col("status") == "ok", F.size("rows")).otherwise(0).cast("bigint")
    )
    return parsed.select(*EXPORT_COLUMNS, "status", row_count.alias("budget_rows"))


def unusable_exports(parsed: DataFrame) -> DataFrame:
    """Return the parsed exports that produce no budget rows, with their status."""
    return parsed.filter(F.col("status") != "ok").select(*EXPORT_COLUMNS, "status")


def get_tab_status(parsed: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Return each listed tab's `status`, `exports` count, and the `chosen` export's ID and rows.

    The status is 'missing' if there are no exports, 'unusable' if none is usable, 'stale' if an
    unusable export is newer than the chosen one, and 'ok' otherwise.
    """
    recency = F.struct(*RECENCY_COLUMNS)
    usable_recency = F.when(F.col("status") == "ok", recency)
    export_summary = parsed.groupBy("tab").agg(
        F.count("*").alias("exports"),
        F.max(recency).alias("newest"),
        F.max_by(F.struct("file_id", "rows"), usable_recency).alias("chosen"),
    )
    status = (
        F.when(F.col("exports").isNull(), "missing")
        .when(F.col("chosen").isNull(), "unusable")
        .when(F.col("chosen.file_id") != F.col("newest.file_id"), "stale")
        .otherwise("ok")
    )
    tabs = workbook.get_listed_tabs(school_dim)
    return tabs.join(export_summary, "tab", "left").select(
        *tabs.columns,
        status.alias("status"),
        coalesce_zero("exports").alias("exports"),
        "chosen",
    )


def tabs_without_export(parsed: DataFrame, school_dim: DataFrame) -> DataFrame:
    """Return the listed tabs that have no usable export, with their status."""
    return (
        get_tab_status(parsed, school_dim)
        .filter(F.col("chosen").isNull())
        .drop("chosen")
    )


def check_rollover_readiness(
    tab_status: DataFrame, roster: DataFrame, year: str
) -> DataFrame:
    """Return each tab's status, its chosen export's seats, and its unbudgeted roster row count."""
    grade_rows = F.filter("chosen.rows", lambda row: row["grade"].isNotNull())
    seats = F.aggregate(
        grade_rows["budgeted_enrollment"],
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    grade_counts = (
        filter_not_null(count_roster_rows(roster, year), *SCHOOL_GRADE_KEYS)
        .groupBy(F.col("school_name").alias("school"))
        .agg(F.collect_list(F.struct("grade_level", "student_count")).alias("grades"))
    )

    def add_uncovered_count(acc: Column, grade: Column) -> Column:
        is_covered = F.array_contains(grade_rows["grade"], grade["grade_level"])
        return acc + F.when(is_covered, 0).otherwise(grade["student_count"])

    uncovered_count = F.aggregate(
        "grades", F.lit(0).cast("bigint"), add_uncovered_count
    )
    return lookup(tab_status, grade_counts, ["school"]).select(
        *tab_status.drop("chosen").columns,
        "chosen.file_id",
        coalesce_zero(seats).alias("seats"),
        coalesce_zero(uncovered_count).alias("uncovered_rows"),
    )


def get_latest_exports(parsed: DataFrame) -> DataFrame:
    """Return each program's latest usable export, ignoring newer empty or unusable ones."""
    return last_per_key(
        parsed.filter(F.col("status") == "ok"), ["program_id"], RECENCY_COLUMNS
    )


def budget_rows(parsed: DataFrame, year: str) -> DataFrame:
    """Flatten usable exports into rows with the budget table's schema."""
    return workbook.to_budget_schema(
        parsed.select("program_id", "school", F.inline("rows")), year
    )


def budget_from_exports(parsed: DataFrame, year: str) -> DataFrame:
    """Build the budget for `year` from each program's latest usable export."""
    return budget_rows(get_latest_exports(parsed), year)
