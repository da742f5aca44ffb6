import csv
from pathlib import Path

import pytest

from seatledger.errors import InputError
from seatledger.plans.capacity import report
from seatledger.schemas import BUDGET, CAPACITY, ROSTER
from tests.building import YEAR, make_df, collect_tuples

ROSTER_ROWS = [
    (1, "AE", -1, YEAR),
    *[(2, "AE", 0, YEAR)] * 2,
    *[(student_id, "AE", 1, YEAR) for student_id in (3, 4, 5)],
    *[(6, "AE", 2, "25-26")] * 4,
    *[(student_id, "BM", 6, YEAR) for student_id in (7, 8)],
    (9, None, 7, YEAR),
    *[(10, "BM", 8, YEAR)] * 5,
]
BUDGET_ROWS = [
    (7.0, 4, None, None, YEAR),
    (6.0, 0, "BM", 9, YEAR),
    (None, 41, "AE", 10, YEAR),
    (2.0, 20, "AE", 10, YEAR),
    (1.9, 2, "AE", 10, YEAR),
    (0.0, 3, "AE", 10, YEAR),
    (-1.0, 16, "AE", 10, YEAR),
    (2.0, 8, "AE", 10, None),
]
EXPECTED_REPORT_ROWS = [
    ("AE", -1, 1, 16, 15, 0.062, YEAR, 10),
    ("AE", 0, 2, 3, 1, 0.667, YEAR, 10),
    ("AE", 1, 3, 2, -1, 1.5, YEAR, 10),
    ("AE", 2, 0, 20, 20, 0.0, YEAR, 10),
    ("BM", 6, 2, 0, -2, None, YEAR, 9),
    (None, 7, 1, 4, 3, 0.25, YEAR, None),
]
STALE_REPORT_ROWS = [("old", 1, 1, 1, 0, 1.0, "25-26", 1)]


@pytest.fixture
def roster():
    return make_df(ROSTER, ROSTER_ROWS)


@pytest.fixture
def budget():
    return make_df(BUDGET, BUDGET_ROWS)


@pytest.fixture
def published(outputs):
    outputs.capacity.replace(make_df(CAPACITY, STALE_REPORT_ROWS))
    outputs.capacity_csv.replace(make_df(CAPACITY, STALE_REPORT_ROWS))
    return outputs


def test_report_rows_and_order(roster, budget):
    assert (
        collect_tuples(report.capacity_report(roster, budget, YEAR))
        == EXPECTED_REPORT_ROWS
    )


def test_report_error_identifies_missing_column(roster, budget):
    with pytest.raises(
        InputError, match="roster lacks the required columns: grade_level"
    ):
        report.capacity_report(roster.drop("grade_level"), budget, YEAR)
