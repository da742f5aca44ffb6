"""Many-to-one joins between a possibly skewed DataFrame and a lookup table with unique keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.selection import filter_not_null


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `keys`, adding its non-key columns.

    Unmatched rows get nulls; `how` may also be 'inner', 'left_semi' or 'left_anti'. A null join
    key never matches unless its column is listed in `null_matches`.

    Spark broadcasts `lookup_df` if it is under the session's threshold and shuffles it otherwise.
    The join condition is always null-safe, because that forces a separate shuffle on each side.
    Adaptive query execution (AQE) only splits skewed partitions in such a join, and would not do
    so if `lookup_df` reused the partitioning of the aggregation that deduplicated it.
    """
    non_null_keys = [key for key in keys if key not in null_matches]
    lookup_df = filter_not_null(lookup_df, *non_null_keys)
    if how in ("inner", "left_semi"):
        df = filter_not_null(df, *non_null_keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_matches(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    null_matches: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether `other_df` has a match on `keys`."""
    distinct_keys = other_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    flagged = lookup(df, distinct_keys, keys, null_matches=null_matches)
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def lookup_strict(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Like `lookup`, but fail the query if an added column is evaluated for an unmatched row."""
    key_error = F.raise_error(
        F.format_string(f"unknown {key}: %s", F.col(key).cast("string"))
    )
    joined = lookup(df, lookup_df.withColumn("_found", F.lit(True)), [key])
    checked_cols = {
        name: F.when(F.col("_found"), F.col(name)).otherwise(key_error)
        for name in lookup_df.columns
        if name != key
    }
    return joined.withColumns(checked_cols).drop("_found")


def lookup_override(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Override same-named columns with non-null values from `lookup_df` where `key` matches."""
    columns = [name for name in lookup_df.columns if name != key]
    joined = lookup(
        df, lookup_df.select(key, F.struct(*columns).alias("_override")), [key]
    )
    overrides = {
        name: F.coalesce(F.col("_override")[name], F.col(name)) for name in columns
    }
    return joined.withColumns(overrides).drop("_override")
