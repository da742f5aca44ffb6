"""Operations on half-open date intervals [`start`, `end`).

Intervals with the same start day are aggregated before any window function runs. The rows sorted
per key are therefore bounded by the number of distinct days, however skewed the key is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.operators.fanout import salted_join
from seatledger.operators.lookups import lookup
from seatledger.operators.sizing import combine_by_key, estimate_num_partitions
from seatledger.scratch import materialize

# Sentinel epoch day for open-ended intervals. It is later than any date.
OPEN_END = 2**31 - 1


def as_intervals(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Convert two date columns to the epoch days `start` and `end`, dropping empty intervals.

    `end_col` is exclusive, and null means open-ended. Rows with a null `start_col` are dropped.
    """
    bounds = {
        "start": F.unix_date(start_col),
        "end": F.coalesce(F.unix_date(end_col), F.lit(OPEN_END)),
    }
    return (
        df.withColumns(bounds)
        .drop(start_col, end_col)
        .filter(F.col("start") < F.col("end"))
    )


def as_date(epoch_day: Column, shift: int = 0) -> Column:
    """Return the date `shift` days after `epoch_day`, or null for `OPEN_END`."""
    return F.when(epoch_day != OPEN_END, F.date_from_unix_date(epoch_day + shift))


def with_run_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `run_start`, the first day of each run of overlapping or adjacent intervals.

    The window does not handle skew, so `intervals` must be pre-aggregated to a few rows per key
    and day.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    marked = intervals.withColumn("run_start", run_start)
    return marked.withColumn("run_start", F.max("run_start").over(window))


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Merge overlapping or adjacent intervals for each key.

    If `num_partitions` is omitted, it is estimated by counting the intervals. Sorting is fastest
    when the highest-cardinality column comes first in `keys`.
    """
    longest = combine_by_key(
        intervals,
        keys,
        ["start"],
        num_partitions or estimate_num_partitions(intervals),
        end=F.max,
    )
    return (
        with_run_start(longest, keys)
        .groupBy(*keys, F.col("run_start").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def find_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return overlaps between pairs of owners per key: `owner_a` < `owner_b`, `start`, `end`.

    Two intervals overlap if and only if one contains the other's start day. Using that day as a
    join key produces only overlapping pairs and avoids a cross join within each key.
    """
    merged = materialize(merge_intervals(intervals, [*keys, owner_col], num_partitions))
    start_days = merged.groupBy(*keys).agg(F.collect_set("start").alias("days"))
    covered_starts = F.filter(
        "days", lambda day: (day >= F.col("start")) & (day < F.col("end"))
    )
    active_intervals = lookup(merged, start_days, keys, "inner").select(
        *keys,
        F.explode(covered_starts).alias("start"),
        F.col(owner_col).alias("other"),
        F.col("end").alias("other_end"),
    )
    return (
        salted_join(active_intervals, merged, [*keys, "start"])
        .filter(F.col(owner_col) != F.col("other"))
        .select(
            *keys,
            F.least(owner_col, "other").alias("owner_a"),
            F.greatest(owner_col, "other").alias("owner_b"),
            "start",
            F.least("end", "other_end").alias("end"),
        )
    )
