"""Reshape DataFrames: union, unpivot, split by column prefix and append total rows."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.errors import InputError
from seatledger.functions.measures import sum_or_zero
from seatledger.operators.selection import filter_not_null
from seatledger.schemas import quoted, require_columns

TOTAL_MARKER = "total"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_prefix(
    df: DataFrame, prefix: str, link: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the columns that start with `prefix` and the remaining columns.

    Both outputs keep every row. The `link` columns are also copied to the first output as join
    keys. The prefix is case-sensitive and is stripped once from each matching column name.
    """
    other_cols = [name for name in df.columns if not name.startswith(prefix)]
    prefixed_cols = [name for name in df.columns if name.startswith(prefix)]
    stripped_cols = [name.removeprefix(prefix) for name in prefixed_cols]
    require_columns(df, "the table to split", link)
    _validate_column_names(df.columns)
    _validate_column_names([*link, *stripped_cols])
    prefixed_df = df.select([quoted(name) for name in (*link, *prefixed_cols)]).toDF(
        *link, *stripped_cols
    )
    return prefixed_df, df.select([quoted(name) for name in other_cols])


def group_totals(
    df: DataFrame,
    key: str,
    label: str,
    measures: Sequence[str],
    label_order: str | None = None,
) -> DataFrame:
    """Return the sum of each measure and the first non-null `label` for each non-null key.

    Stored rows are unordered, so the minimum label is used unless `label_order` names a column
    to order them by.
    """
    first_label = F.min(label)
    if label_order is not None:
        first_label = F.min_by(
            label, F.when(F.col(label).isNotNull(), F.col(label_order))
        )
    sums = [sum_or_zero(measure).alias(measure) for measure in measures]
    return filter_not_null(df, key).groupBy(key).agg(first_label.alias(label), *sums)


def with_total_rows(
    df: DataFrame,
    key: str,
    label: str,
    marker_col: str,
    measures: Sequence[str],
    label_order: str | None = None,
) -> DataFrame:
    """Cast `marker_col` to string and append the `group_totals` rows with it set to 'total'."""
    require_columns(df, "the table to total", [key, label, marker_col, *measures])
    totals = group_totals(df, key, label, measures, label_order)
    details = df.withColumn(marker_col, F.col(marker_col).cast("string"))
    return union_by_name(details, totals.withColumn(marker_col, F.lit(TOTAL_MARKER)))


def unpivot_labels(
    df: DataFrame, fields: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot the columns in `fields` into `field` and a string `label`, dropping null labels."""
    values = [F.col(name).cast("string").alias(field) for field, name in fields.items()]
    unpivoted = df.select(*id_cols, *values).unpivot(
        list(id_cols), None, "field", "label"
    )
    return filter_not_null(unpivoted, "label")


def _validate_column_names(names: Sequence[str]) -> None:
    # Spark resolves column names case-insensitively.
    name_counts = Counter(name.lower() for name in names)
    invalid_names = sorted(
        name for name, count in name_counts.items() if count > 1 or not name
    )
    if invalid_names:
        raise InputError(
            f"the split would give empty or clashing column names: {invalid_names}"
        )
