from pyspark.sql import functions as F

from seatledger.operators.fanout import salted_join, repeat_rows
from tests.building import assert_rows, make_df, collect_tuples


def get_max_task_share(df):
    partition_sizes = dict(
        collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_repeat_rows_distributes_copies_across_partitions():
    counts = {"once": 1, "a piece": 10, "just over": 11, "hot": 805}
    repeated_df = repeat_rows(
        make_df("name string, n bigint", counts.items()), "n", piece=10
    )
    assert_rows(repeated_df.groupBy("name").count(), counts.items())
    assert get_max_task_share(repeated_df) < 0.18


def test_salted_join_distributes_skewed_key_across_partitions():
    rows = [("hot", i // 2) for i in range(120)] + [("a", 1), ("a", 2), (None, 3)]
    left_df = make_df("key string, l int", rows)
    right_df = make_df("key string, r int", [*rows, ("b", 4)])
    joined_df = salted_join(left_df, right_df, ["key"], piece=10)
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    assert get_max_task_share(joined_df) < 0.5
