"""Test reports and steps against their SQL definitions on sample, edge-case and empty tables."""

import pytest

from seatledger.definitions import load_sql_definition
from seatledger.plans.budget.exports import budget_from_exports, parse_exports
from seatledger.plans.capacity.report import capacity_of_all_years
from seatledger.registry import REPORTS, STEPS
from seatledger.sources.inputs import Inputs
from seatledger.sources.sheet_exports import export_grids
from tests.comparing import assert_matches_sql

QUERIES = REPORTS | STEPS
DATASET_NAMES = ["sample", "odd", "empty"]

# These queries are iterative, approximate or model-based. Their own test modules check them
# against a brute-force result or an error bound.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_students",
    "approx_frequent_destinations",
    "approx_year_overlap",
    "grade_enrollment_model",
    "offer_yield_model",
    "offers_to_make",
    "return_probability",
    "roster_audit_sample",
    "school_peer_groups",
    "seat_assignment",
    "survey_remark_topics",
}


@pytest.fixture(params=DATASET_NAMES)
def folder(request, folders):
    return folders[request.param]


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, odd_folder, empty_folder, name
):
    edge_case_df = QUERIES[name](spark, odd_folder)
    empty_df = QUERIES[name](spark, empty_folder)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.collect() and not empty_df.collect()


def test_explode_export_records_matches_sql(spark, folder):
    result_df = export_grids(Inputs(spark, folder).sheet_files)
    assert_matches_sql(result_df, load_sql_definition("export_grids"), folder)


def test_build_budget_from_exports_matches_sql(spark, folder):
    inputs = Inputs(spark, folder)
    result_df = budget_from_exports(
        parse_exports(inputs.sheet_files, inputs.school_dim), "27-28"
    )
    assert_matches_sql(result_df, load_sql_definition("budget_from_exports"), folder)


def test_compute_capacity_for_all_years_matches_sql(spark, folder):
    inputs = Inputs(spark, folder)
    sql = f"SELECT * EXCLUDE (was_tagged) FROM ({load_sql_definition('capacity_of_all_years')})"
    assert_matches_sql(
        capacity_of_all_years(inputs.roster, inputs.budget, "25-26"), sql, folder
    )
