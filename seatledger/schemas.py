"""Declared schemas of the feeds and stored tables, and the checks that enforce them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from seatledger.errors import InputError

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHOOL_DIM = build_schema(
    program_id=BIGINT,
    school=STRING,
    full_name=STRING,
    tab=STRING,
    destination=STRING,
    school_code=BIGINT,
    network=STRING,
)

ROSTER = build_schema(
    student_number=BIGINT,
    school_name=STRING,
    grade_level=BIGINT,
    year=STRING,
    teacher_id=BIGINT,
    entry_date=DATE,
    exit_date=DATE,
    recorded_at=TIMESTAMP,
)

BUDGET = build_schema(
    grade=DOUBLE,
    budgeted_enrollment=BIGINT,
    school=STRING,
    program_id=BIGINT,
    year=STRING,
)

CAPACITY = build_schema(
    school_name=STRING,
    grade_level=BIGINT,
    student_count=BIGINT,
    budgeted_enrollment=BIGINT,
    seats_remaining=BIGINT,
    percent_of_seats_filled=DOUBLE,
    year=STRING,
    program_id=BIGINT,
)

FULL_GRADES = build_schema(
    school_name=STRING,
    grade_level=BIGINT,
    seats=BIGINT,
    student_count=BIGINT,
    filled_at=TIMESTAMP,
)

SHEET_CELLS = build_schema(c0=STRING, c1=STRING, c2=STRING, c3=STRING, c4=STRING)

SHEET_FILES = build_schema(
    file_id=BIGINT, tab=STRING, exported_at=TIMESTAMP, csv_text=STRING
)

INTENT = build_schema(
    response_id=BIGINT,
    student_id=BIGINT,
    student_name=STRING,
    grade=STRING,
    student_returning=STRING,
    school_attending=STRING,
    program_id=BIGINT,
    source=STRING,
    submitted_at=TIMESTAMP,
    remarks=STRING,
)

REGISTRATIONS = build_schema(
    registration_id=BIGINT,
    student_id=BIGINT,
    fname=STRING,
    lname=STRING,
    school_name=STRING,
    grade=STRING,
    school_code_registering=BIGINT,
    completed_at=TIMESTAMP,
)


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> None:
    """Raise an `InputError` with the input's name and its missing columns, if there are any."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise InputError(f"{name} lacks the required columns: {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that a dot in it is not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns raise instead of becoming null."""
    require_columns(df, name, schema.names)
    return df.select(
        [
            F.col(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema`."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns)
