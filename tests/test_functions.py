from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seatledger.errors import InputError
from seatledger.functions import cells, grades, measures, text, times
from seatledger.school_calendar import next_year, previous_year, years_through
from tests.building import make_df, collect_tuples


def assert_function_results(function, schema, expected):
    """Check a column function against `expected`, which maps an argument or argument tuple to its result."""
    input_df = make_df(
        schema, [key if isinstance(key, tuple) else (key,) for key in expected]
    )
    results = collect_tuples(input_df.select(function(*map(F.col, input_df.columns))))
    assert dict(zip(expected, [value for (value,) in results])) == expected


def test_clean_cell_trims_only_unicode_whitespace():
    expected = {
        None: "",
        "\t\xa0 a b\u3000\r\n": "a b",
        "\u200ba": "\u200ba",
        "\x85": "",
    }
    assert_function_results(cells.clean_cell, "cell string", expected)


def test_to_number_parses_only_plain_decimals():
    valid = {
        "24.9": 24.9,
        " +26\xa0": 26,
        "2.4e1": 24,
        ".5": 0.5,
        "5.": 5,
        "9.9e14": 9.9e14,
    }
    invalid = [
        "1,200",
        "6d",
        "6f",
        "nan",
        "inf",
        "1e15",
        "-1e999",
        "1_0",
        "\u0663",
        "1 2",
        ".",
        "",
    ]
    assert_function_results(
        cells.to_number, "cell string", valid | dict.fromkeys([*invalid, None])
    )


def test_header_row_requires_both_column_names():
    expected = {
        (" Grade\t", "26-27 Budgeted Enrollment"): True,
        ("Budgeted Enrollment", "Grade"): True,
        ("Grade span", "Budgeted Enrollment"): False,
        ("Grade", "budgeted enrollment"): False,
        (None, None): False,
    }
    assert_function_results(
        lambda *row: cells.is_header_row(row), "a string, b string", expected
    )


def test_sheet_grades():
    valid = {
        "TK": -1,
        "\tKinder.": 0,
        "K": 0,
        "3rd Grade": 3,
        "6.9": 6,
        "-0.5": 0,
        "2026": 2026,
    }
    invalid = ["Total", "k", "6d", "TRUE", "13th Grade", "", None]
    assert_function_results(
        grades.sheet_grade, "cell string", valid | dict.fromkeys(invalid)
    )


def test_survey_grade_requires_exact_match_and_accepts_custom_mapping():
    expected = {
        "TK": -1,
        "Kindergarten": 0,
        "K": 1,
        "12th Grade": 12,
        " K": None,
        "5": None,
    }
    assert_function_results(grades.survey_grade, "label string", expected)
    custom_mapping = grades.SURVEY_GRADES | {"K": 0}
    assert_function_results(
        lambda label: grades.survey_grade(label, custom_mapping),
        "label string",
        {"K": 0},
    )


def test_registration_grades():
    valid = {
        "TK": -1,
        "K": 0,
        " 7": 7,
        "07": 7,
        "\t-3\n": -3,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = ["k", " K", "Kindergarten", "9.0", "\xa07", "\x017", str(2**63), "", None]
    assert_function_results(
        grades.registration_grade, "label string", valid | dict.fromkeys(invalid)
    )


def test_fill_ratio_rounds_scaled_double_half_to_even():
    pairs = [
        (students, seats) for students in range(120) for seats in (-8, 16, 80, 240, 400)
    ]
    expected = {(n, seats): round(n / seats * 1000) / 1000 for n, seats in pairs}
    assert expected[1, 16] == 0.062
    assert_function_results(
        measures.fill_ratio, "students bigint, seats bigint", expected | {(2, 0): None}
    )


def test_is_finite():
    expected = {
        1e308: True,
        float("inf"): False,
        float("-inf"): False,
        float("nan"): False,
    }
    assert_function_results(measures.is_finite, "value double", expected | {None: None})


@pytest.mark.parametrize("unusable", [None, float("nan"), 1e30])
def test_to_whole_number_strict_truncates_or_raises(unusable):
    def cast_seats(value):
        return measures.to_whole_number_strict(value, "seats")

    assert_function_results(cast_seats, "value double", {6.9: 6, -0.5: 0})
    with pytest.raises(SparkRuntimeException, match="seats is missing"):
        assert_function_results(cast_seats, "value double", {unusable: 0})


def test_names_and_contacts():
    names = {("Ari", "Vale"): "Vale, Ari", ("Bo", None): None, (" Cy", ""): ",  Cy"}
    assert_function_results(text.display_name, "first string, last string", names)
    assert_function_results(
        text.digits, "phone string", {"+999 (0) 12-3": "9990123", "\u0663 none": ""}
    )
    assert_function_results(
        text.words, "remark string", {"El Autobús, a 7\nok!": ["el", "autobús", "ok"]}
    )


def test_time_arithmetic_ignores_daylight_saving(settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    expected_days = {(datetime(2026, 3, 7, 14, 30), dst_gap_time): 0.5}
    assert_function_results(
        times.days_between, "a timestamp_ntz, b timestamp_ntz", expected_days
    )
    epoch_minutes = (dst_gap_time - datetime(1970, 1, 1)).total_seconds() / 60
    assert_function_results(
        times.minute_number, "time timestamp_ntz", {dst_gap_time: epoch_minutes}
    )


def test_year_labels():
    assert (previous_year("00-01"), next_year("98-99")) == ("99-00", "99-00")
    assert years_through("26-27", 3) == ["24-25", "25-26", "26-27"]
    for label in ("2026-2027", "26-28", ""):
        with pytest.raises(InputError):
            next_year(label)
