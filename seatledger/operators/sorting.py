"""Global sorting of DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from seatledger.schemas import quoted


def sort_with_tiebreakers(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort by `order_by`, using the numeric and string columns as tiebreakers.

    This makes the order deterministic and lets a hot key span multiple partitions.
    """
    tiebreakers = [
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return df.orderBy(*order_by, *[quoted(field.name) for field in tiebreakers])


def sort_as_text(df: DataFrame, *columns: str) -> DataFrame:
    """Sort lexicographically by `columns` with nulls last, so '10' < '2' < 'total'."""
    return sort_with_tiebreakers(
        df, *[F.col(name).cast("string").asc_nulls_last() for name in columns]
    )
