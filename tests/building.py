"""DataFrame builders for tests. All schools, names and contact details in the tests are made up."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger import schemas

YEAR = "26-27"
GRID_SCHEMA = (
    "tab string, row_idx bigint, c0 string, c1 string, c2 string, c3 string, c4 string"
)
HEADER = ("Grade", "Budgeted Enrollment")

EXPORT_SCHEMA = (
    "application_id bigint, student_id bigint, fname string, lname string, birth_date date, "
    "guardian_email string, guardian_phone string, program_id bigint, grade_level bigint, "
    "choice_rank bigint, lottery_number bigint, referral string, status string, "
    "submitted_at timestamp_ntz, offered_at timestamp_ntz, r_registration_id bigint, "
    "r_student_id bigint, r_school_name string, r_grade string, r_r_code string, "
    "r_completed_at timestamp_ntz"
)
FORECAST_SCHEMA = (
    "program_id bigint, school string, grade bigint, new_count bigint, returning_count bigint, "
    "total_enrollment bigint, budgeted_enrollment bigint"
)
PROFILES_SCHEMA = (
    "student_number bigint, guardian_email string, guardian_phone string, home_language string, "
    "meal_eligibility string, special_education boolean"
)


def make_arrow_table(schema: StructType | str, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted values are null."""
    schema = _parse_schema(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(schema: StructType | str, records) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), _parse_schema(schema)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that `df` has exactly the expected rows, counting duplicates and ignoring order."""
    actual_counts = Counter(collect_tuples(df))
    expected_counts = Counter(map(tuple, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)}\nmissing: {list(expected_counts - actual_counts)}"


def make_school_dim() -> DataFrame:
    return make_df(
        schemas.SCHOOL_DIM,
        [
            (10, "AE", "Alder Elementary", "Alder Elem.", None, 501, "Woods"),
            (9, "BM", "Birch Middle School", "Birch", "Birch Middle", 502, "Woods"),
        ],
    )


def make_workbook(tabs: dict[str, list[tuple]]) -> DataFrame:
    rows = [
        (tab, index, *cells)
        for tab, grid in tabs.items()
        for index, cells in enumerate(grid)
    ]
    return make_df(GRID_SCHEMA, reversed(rows))


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
