"""Row filtering and deduplication. Both also run map-side, so hot keys shuffle few rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.schemas import quoted


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, supports predicate pushdown."""
    condition = " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    return df.filter(condition) if columns else df


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` value for each key. Supports streaming input."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows for each key, with a 1-based row number in `place`.

    Spark limits each task to `n` rows per key before the shuffle, as long as `n` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(F.col("place") <= n)
    return top_rows.withColumn("place", F.col("place").cast("bigint"))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        aggregate(values, F.struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(df.columns)
