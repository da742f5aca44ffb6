"""Test the physical plan properties that scalability depends on."""

import re
import shutil
import threading
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from seatledger.operators.lookups import lookup
from seatledger.registry import REPORTS
from seatledger.scratch import materialize
from tests.comparing import data_folder

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
UNSCALABLE_OPERATOR_PATTERN = "Python|Pandas|Cartesian|Broadcast"


def get_query_plan(df, mode="formatted"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.fixture(scope="module")
def plans_of(spark):
    """Yield a function that runs a job in a session with automatic broadcast joins disabled.

    It returns the query plans of all Parquet writes, including scratch tables, and of the result.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    original_write = DataFrameWriter.parquet
    plans_by_thread = {}

    def record_plan_and_write(writer, *args, **kwargs):
        # Writes from background threads, such as streaming threads, are recorded for all active jobs.
        thread_id = threading.get_ident()
        for plans in (
            [plans_by_thread[thread_id]]
            if thread_id in plans_by_thread
            else list(plans_by_thread.values())
        ):
            plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def capture_plans(job):
        plans = plans_by_thread[threading.get_ident()] = []
        result_df = job(session)
        del plans_by_thread[threading.get_ident()]
        return "\n".join(
            [*plans, "" if result_df is None else get_query_plan(result_df)]
        )

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield capture_plans


@pytest.fixture
def report_plan(plans_of):
    return lambda name: plans_of(
        lambda session: REPORTS[name](session, data_folder("sf0.001"))
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_udf_cross_join_or_broadcast(report_plan, name):
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, report_plan(name))


def test_capacity_report_pushes_down_year_filter_and_prunes_roster_columns(report_plan):
    scan = re.search(r"roster\.parquet\]\n(.*)\n(.*)", report_plan("capacity_report"))
    assert "EqualTo(year,26-27)" in scan[1]
    assert (
        scan[2]
        == "ReadSchema: struct<school_name:string,grade_level:bigint,year:string>"
    )


@pytest.mark.parametrize("name", ["capacity_summary", "budget_control_totals"])
def test_totals_avoid_global_sort(report_plan, name):
    assert "rangepartitioning" not in report_plan(name)


@pytest.mark.parametrize(
    "name", ["incoming_students_unique", "survey_follow_up", "feeder_flows"]
)
def test_unused_remarks_column_is_pruned(report_plan, name):
    assert "remarks" not in report_plan(name)


@pytest.mark.parametrize("name", ["roster_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(report_plan, name):
    assert "row_number(), 5, Partial" in report_plan(name)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(spark, settings, how):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    settings({BROADCAST_THRESHOLD_KEY: "-1"} | skew_conf)
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"], how)
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_size_estimates_do_not_compound_in_a_loop(spark):
    df = spark.range(100)
    for _ in range(4):
        df = materialize(df.join(df.select(F.col("id")), "id"))
    assert re.search(r"sizeInBytes=[0-9.]+ (B|KiB)", get_query_plan(df, "cost"))
