"""Test that the task count scales with roster size while partition sizes stay bounded."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from seatledger.operators import sizing
from seatledger.plans.roster import staffing, stays
from seatledger.schemas import BUDGET, ROSTER
from tests.building import YEAR, assert_rows, make_df
from tests.test_plans import get_query_plan

ROWS_PER_TASK = 100
ENTRY, EXIT = date(2026, 9, 1), date(2026, 9, 11)


@pytest.fixture(params=[2, 4])
def tasks(request, spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    return request.param * spark.sparkContext.defaultParallelism


@pytest.fixture
def students(tasks):
    return tasks * ROWS_PER_TASK // 2


@pytest.fixture
def roster(students):
    """Return a roster for a single school and grade where every student has teachers 0 and 1."""
    rows = [(n // 2, "AE", 3, YEAR, n % 2, ENTRY, EXIT) for n in range(2 * students)]
    return make_df(ROSTER, rows)


def get_student_shuffle_partition_counts(df):
    """Return partition counts for shuffles keyed by student; None where AQE may coalesce by size."""
    shuffle_pattern = r"hashpartitioning\([^()]*student_number[^()]*, (\d+)\), (\w+)"
    matches = re.findall(shuffle_pattern, get_query_plan(df, "simple"))
    return {
        int(count) if origin == "REPARTITION_BY_NUM" else None
        for count, origin in matches
    }


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


def test_combine_by_key_aggregates_across_partitions(spark):
    df = spark.range(0, 900, 1, 7).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS key",
        "id % 4 AS day",
        "id AS high",
        "id AS total",
    )
    expected = df.groupBy("key", "day").agg(F.max("high"), F.sum("total")).collect()
    assert_rows(
        sizing.combine_by_key(df, ["key"], ["day"], 5, high=F.max, total=F.sum),
        expected,
    )
    assert_rows(
        sizing.combine_by_key(df, ["key"], ["day"], 5), [row[:2] for row in expected]
    )


def test_over_capacity_periods_repartition_skewed_grade(roster, students, tasks):
    result_df = stays.find_over_capacity_periods(
        roster, make_df(BUDGET, [(3.0, 5, "AE", 10, YEAR)]), YEAR
    )
    assert get_student_shuffle_partition_counts(result_df) == {tasks}
    assert_rows(
        result_df, [(YEAR, "AE", 3, ENTRY, date(2026, 9, 10), 5, students, ENTRY)]
    )


def test_daily_enrollment_sizes_partitions_by_exploded_row_count(tasks):
    days = [ENTRY + timedelta(offset) for offset in range(20)]
    schools = [f"S{n}" for n in range(tasks * ROWS_PER_TASK // len(days))]
    roster_df = make_df(
        ROSTER, [(1, school, 3, YEAR, 1, ENTRY, EXIT) for school in schools]
    )
    result_df = stays.compute_daily_enrollment(
        roster_df, make_df(BUDGET, []), YEAR, days[0], days[-1]
    )
    explode_child = re.search(
        r"Generate explode.*\n(.*)", get_query_plan(result_df, "simple")
    )[1]
    assert f", {tasks}), REPARTITION_BY_NUM" in explode_child
    assert get_max_partition_size(result_df) <= 3 * ROWS_PER_TASK
    assert_rows(
        result_df,
        [(s, day, int(day < EXIT), None, None) for s in schools for day in days],
    )


def test_enrollment_stays_repartition_skewed_school(roster, students, tasks):
    result_df = stays.build_enrollment_stays(roster)
    assert get_student_shuffle_partition_counts(result_df) == {tasks}
    assert get_max_partition_size(result_df) <= ROWS_PER_TASK
    assert_rows(
        result_df, [(n, "AE", YEAR, ENTRY, EXIT, 2, 2) for n in range(students)]
    )


def test_teacher_load_repartitions_skewed_school(roster, students, tasks):
    result_df = staffing.compute_teacher_load(roster)
    assert get_student_shuffle_partition_counts(result_df) == {tasks}
    assert_rows(
        result_df, [(YEAR, "AE", n, students, students, students / 2) for n in (0, 1)]
    )
