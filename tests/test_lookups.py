import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seatledger.operators.lookups import (
    flag_matches,
    lookup,
    lookup_override,
    lookup_strict,
)
from seatledger.operators.selection import first_per_key, last_per_key, top_n_per_key
from tests.building import assert_rows, make_df


@pytest.fixture
def rows():
    return make_df("code string", [("a",), ("a",), ("b",), ("",), (None,)])


@pytest.fixture
def table():
    return make_df("code string, value bigint", [("a", 1), (None, 2), ("z", 3)])


def test_lookup_returns_null_for_unmatched_and_null_keys(rows, table):
    expected = [("a", 1), ("a", 1), ("b", None), ("", None), (None, None)]
    assert_rows(lookup(rows, table, ["code"]), expected)


def test_null_safe_matching_is_opt_in(rows, table):
    matched_df = lookup(rows, table, ["code"], "inner", null_matches=["code"])
    assert_rows(matched_df, [("a", 1), ("a", 1), (None, 2)])
    assert_rows(lookup(rows, table, ["code"], "left_anti"), [("b",), ("",), (None,)])


def test_flag_matches_does_not_duplicate_rows(rows):
    expected = [("a", True), ("a", True), ("b", True), ("", True), (None, False)]
    assert_rows(flag_matches(rows, rows, ["code"], "seen"), expected)


def test_strict_lookup_error_identifies_unknown_key(rows, table):
    assert_rows(
        lookup_strict(rows.filter("code = 'a'"), table, "code"), [("a", 1), ("a", 1)]
    )
    with pytest.raises(SparkRuntimeException, match="unknown code: b"):
        lookup_strict(rows.filter("code >= 'a'"), table, "code").collect()


def test_lookup_override_preserves_values_for_unmatched_keys(table):
    df = make_df("code string, value bigint", [("a", 7), ("b", 8), (None, 9)])
    assert_rows(lookup_override(df, table, "code"), [("a", 1), ("b", 8), (None, 9)])


def test_per_key_selection_returns_whole_rows_and_sorts_nulls_lowest():
    df = make_df(
        "note string, key int, at int", [("x", 1, 1), (None, 1, 2), ("y", 1, None)]
    )
    assert_rows(last_per_key(df, ["key"], ["at"]), [(None, 1, 2)])
    assert_rows(first_per_key(df, ["key"], ["at"]), [("y", 1, None)])
    top_df = top_n_per_key(df, ["key"], [F.desc("at")], 2)
    assert_rows(top_df, [(None, 1, 2, 1), ("x", 1, 1, 2)])
