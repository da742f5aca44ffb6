"""Partition sizing for operations that hold about as many rows in memory as they read.

Spark sizes partitions by compressed bytes, so a task can end up hashing or sorting millions of
narrow rows. These helpers size partitions by row count, so larger tables get more tasks instead.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def estimate_num_partitions(rows: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed for `rows` replicated `copies` times. Triggers a count."""
    num_partitions = math.ceil(rows.count() * copies / ROWS_PER_TASK)
    return max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)


def combine_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    secondary_keys: Sequence[str],
    num_partitions: int,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate by `keys` and `secondary_keys` into `num_partitions` partitions hashed on `keys`.

    `agg_funcs` maps each other column to keep to an aggregate that can be reapplied to its partial
    results, such as `F.max` or `F.sum`. A later window or grouping by `keys` needs no shuffle.

    Each input partition's rows are pre-aggregated separately, so a hot key is already reduced
    before the final shuffle. Spark's built-in partial aggregation would do this in the scan task,
    with a hash table as large as that task's entire input.
    """
    group_keys = [*keys, *secondary_keys]
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def aggregate_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*cols).agg(*aggregates)
            if aggregates
            else df.select(*cols).distinct()
        )

    partial_keys = [*group_keys, "_source"]
    with_partition_id = rows.select(
        *group_keys, *agg_funcs, F.spark_partition_id().alias("_source")
    )
    partial = aggregate_by(
        with_partition_id.repartition(num_partitions, *partial_keys), partial_keys
    )
    return aggregate_by(
        partial.drop("_source").repartition(num_partitions, *keys), group_keys
    )
