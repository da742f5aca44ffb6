"""Running totals, ranks, medians and next-event lookups that scale to groups of any size.

A standard window sorts an entire group in one task. These operators split each group into
consecutive buckets, sort them independently, and combine them using one summary row per bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seatledger.functions.measures import coalesce_zero
from seatledger.functions.times import minute_number
from seatledger.operators.lookups import lookup
from seatledger.operators.selection import filter_not_null
from seatledger.scratch import materialize

Order = Sequence[Column | str]


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    bucket: Column | None,
    **values: Column
) -> DataFrame:
    """Add a running sum of each of `values` per group, up to and including the current row.

    `bucket` must be non-decreasing along `order_by`, and each bucket should fit in one task. Pass
    None only if every group is known to fit in one task.
    """
    if bucket is None:
        window = _cumulative_window(keys, order_by)
        return rows.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )
    return _running_aggregate(
        rows,
        keys,
        order_by,
        bucket,
        values,
        F.sum,
        lambda local_sum, offset: local_sum + coalesce_zero(offset),
    )


def running_min(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    bucket: Column,
    **values: Column
) -> DataFrame:
    """Like `running_sum`, but compute the running minimum, ignoring nulls."""
    return _running_aggregate(rows, keys, order_by, bucket, values, F.min, F.least)


def with_row_number(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add `place`, the 1-based row number within each group, sorted by `order_by`."""
    return with_cumulative_sum(rows, keys, order_by, place=F.lit(1))


def with_cumulative_sum(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Like `running_sum`, but use Spark's sampled range partitions as the buckets."""
    partitioned = _range_partition(rows, keys, order_by)
    return running_sum(partitioned, keys, order_by, F.col("_range"), **values).drop(
        "_range"
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each group's exact `median`, ignoring nulls. Even counts average the middle two.

    `id_col` breaks ties, so even a very frequent value is distributed across tasks.
    """
    order_by = [value_col, id_col]
    partitioned = _range_partition(
        filter_not_null(rows, value_col).select(*keys, *order_by), keys, order_by
    )
    sizes = partitioned.groupBy(*keys).agg(F.count("*").alias("_size"))
    ranked = lookup(
        _number_rows(partitioned, keys, order_by), sizes, keys, null_matches=keys
    )
    middle_rows = ranked.filter((F.col("place") * 2 - F.col("_size")).between(0, 2))
    return middle_rows.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def find_next_event(
    rows: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Find the earliest event at or after each distinct `key` and `time_col` in `rows`.

    This is a forward as-of join, and both DataFrames must have these two columns. The result adds
    `next_event`, which is null if there is no such event.
    """
    timeline = (
        filter_not_null(
            rows.select(key, time_col, F.lit(False).alias("is_event")), key, time_col
        )
        .union(
            filter_not_null(events.select(key, time_col, F.lit(True)), key, time_col)
        )
        .distinct()
    )
    descending_order = [F.desc(time_col), F.desc("is_event")]
    event_time = F.when(F.col("is_event"), F.col(time_col))
    backfilled = running_min(
        timeline,
        [key],
        descending_order,
        -minute_number(F.col(time_col)),
        next_event=event_time,
    )
    return backfilled.filter(~F.col("is_event")).drop("is_event")


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    partitioned = rows.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def _number_rows(
    partitioned: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    return running_sum(
        partitioned, keys, order_by, F.col("_range"), place=F.lit(1)
    ).drop("_range")


def _cumulative_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    bucket: Column,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # A single struct key makes nulls compare equal and lets the join reuse the window's shuffle.
    bucket_key = F.struct(F.struct(*keys).alias("group"), bucket.alias("bucket"))
    rows = rows.withColumn("_piece", bucket_key)

    preceding_buckets = (
        Window.partitionBy("_piece.group")
        .orderBy("_piece.bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        aggregate(name).over(preceding_buckets).alias(name) for name in values
    ]
    prefix_aggregates = (
        rows.groupBy("_piece")
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select("_piece", F.struct(*prefix_cols).alias("_before"))
    )

    window = _cumulative_window(["_piece"], order_by)
    return (
        rows.withColumns(
            {name: aggregate(value).over(window) for name, value in values.items()}
        )
        .join(prefix_aggregates, "_piece", "left")
        .withColumns(
            {name: combine(F.col(name), F.col("_before")[name]) for name in values}
        )
        .drop("_piece", "_before")
    )
