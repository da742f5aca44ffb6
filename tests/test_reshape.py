import pytest

from seatledger.errors import InputError
from seatledger.operators.reshape import group_totals, split_by_prefix, with_total_rows
from seatledger.plans.admissions import queries
from seatledger.plans.cohort.forecast import with_program_totals
from seatledger.sources.inputs import Inputs
from seatledger.sources.tables import StoredTable
from tests.building import FORECAST_SCHEMA, assert_rows, make_df, collect_tuples


def make_wide_df(*names):
    schema = ", ".join(f"c{index} int" for index in range(len(names)))
    return make_df(schema, [range(len(names)), ()]).toDF(*names)


def test_prefix_is_case_sensitive_and_stripped_once():
    prefixed_df, unprefixed_df = split_by_prefix(
        make_wide_df("id", "r_id", "r_r_code", "R_flag", "a_r_", "r_a.b"), "r_"
    )
    assert (prefixed_df.columns, unprefixed_df.columns) == (
        ["id", "r_code", "a.b"],
        ["id", "R_flag", "a_r_"],
    )
    assert_rows(prefixed_df, [(1, 2, 5), (None, None, None)])
    assert_rows(unprefixed_df, [(0, 3, 4), (None, None, None)])


@pytest.mark.parametrize(
    "names", [["r_id"], ["r_ID"], ["r_x", "r_X"], ["r_x", "R_x"], ["r_"]]
)
def test_column_name_collisions_are_rejected(names):
    with pytest.raises(InputError, match="clashing"):
        split_by_prefix(make_wide_df("id", *names), "r_", link=["id"])


def test_joining_split_tables_reconstructs_export(spark, odd_folder, tmp_path):
    registrations_df = queries.split_by_prefix(spark, odd_folder, str(tmp_path))
    applications_df = StoredTable(spark, tmp_path / "applications").read()
    export_df = Inputs(spark, odd_folder).wide_export
    assert_rows(
        applications_df.join(registrations_df, "application_id"), export_df.collect()
    )


@pytest.fixture
def forecast():
    rows = [
        (9, "BM", 6, 1, 2, 3, None),
        (10, None, 2, 1, 1, 2, 5),
        (10, "AE", 10, 2, None, 2, 5),
        (None, "ZZ", 1, 4, 4, 8, 9),
    ]
    return make_df(FORECAST_SCHEMA, rows)


def test_total_rows_follow_grades_in_lexicographic_order(forecast):
    assert collect_tuples(with_program_totals(forecast)) == [
        (10, "AE", "10", 2, None, 2, 5),
        (10, None, "2", 1, 1, 2, 5),
        (10, "AE", "total", 3, 1, 4, 10),
        (9, "BM", "6", 1, 2, 3, None),
        (9, "BM", "total", 1, 2, 3, 0),
        (None, "ZZ", "1", 4, 4, 8, 9),
    ]


def test_total_rows_follow_grades_in_numeric_order(forecast):
    rows = collect_tuples(
        with_program_totals(forecast, numeric_order=True), "program_id", "grade"
    )
    assert rows == [
        (9, "6"),
        (9, "total"),
        (10, "2"),
        (10, "10"),
        (10, "total"),
        (None, "1"),
    ]


def test_totals_respect_label_order_and_leave_other_columns_null():
    rows = [(1, None, 1, 1), (1, "z", 2), (1, "a", 3)]
    df = make_df("key int, label string, line int, n int", rows)
    assert_rows(
        group_totals(df, "key", "label", ["n"], label_order="line"), [(1, "z", 1)]
    )
    result_df = with_total_rows(df, "key", "label", "line", [])
    assert_rows(result_df.filter("line = 'total'"), [(1, "a", "total", None)])
