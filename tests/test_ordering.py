"""Test bucketed running aggregates against a plain Python reference on data with a skewed key."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from seatledger.operators import ordering
from tests.building import assert_rows, make_df

SCHEMA = "key string, value double, id bigint"


@pytest.fixture
def records(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "", None]
    return [
        (rng.choice(keys), float(rng.choice([5, 5, *range(9)])), n) for n in range(301)
    ]


def get_cumulative_window_rows(records, row):
    return [other for other in records if other[0] == row[0] and other[1:] <= row[1:]]


def test_row_numbers_are_consecutive_across_range_partitions(records):
    numbered_df = ordering.with_row_number(
        make_df(SCHEMA, records), ["key"], ["value", "id"]
    )
    assert_rows(
        numbered_df,
        [(*row, len(get_cumulative_window_rows(records, row))) for row in records],
    )


def test_running_sum_and_min_carry_across_buckets(records):
    df = make_df(SCHEMA, records)
    order_cols = ["value", "id"]
    bucket = F.floor(F.col("value") / 2)
    sum_df = ordering.running_sum(df, ["key"], order_cols, bucket, ids=F.col("id"))
    min_df = ordering.running_min(df, ["key"], order_cols, bucket, lowest=F.col("id"))
    window_ids = {
        row: [other[2] for other in get_cumulative_window_rows(records, row)]
        for row in records
    }
    assert_rows(sum_df, [(*row, sum(ids)) for row, ids in window_ids.items()])
    assert_rows(min_df, [(*row, min(ids)) for row, ids in window_ids.items()])


def test_median_of_odd_and_even_sized_groups(records):
    records += [("pair", 1.0, 1000), ("pair", 2.0, 1001)]
    records += [("pair", None, 1002), ("none", None, 1003)]
    values_by_key = {}
    for key, value, _ in records:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    median_df = ordering.exact_median(make_df(SCHEMA, records), ["key"], "value", "id")
    assert_rows(
        median_df,
        [(key, statistics.median(group)) for key, group in values_by_key.items()],
    )


def test_next_event_includes_equal_timestamps():
    rng = random.Random(5)

    def generate_events():
        times = [
            datetime(1970, 1, 1) + timedelta(seconds=20 * n) for n in range(-15, 15)
        ]
        return [
            (rng.choice([1, 1, 2, None]), rng.choice([*times, None])) for _ in range(40)
        ]

    lookups = generate_events()
    events = generate_events()
    schema = "key int, at timestamp_ntz"
    result_df = ordering.find_next_event(
        make_df(schema, lookups), make_df(schema, events), "key", "at"
    )
    expected = {
        (
            key,
            lookup_ts,
            min(
                (t for k, t in events if k == key and t and t >= lookup_ts),
                default=None,
            ),
        )
        for key, lookup_ts in lookups
        if key and lookup_ts
    }
    assert_rows(result_df, expected)
