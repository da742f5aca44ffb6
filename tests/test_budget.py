from datetime import datetime

import pytest

from seatledger.errors import InputError
from seatledger.jobs.budget import import_budget, load_exports, load_workbook
from seatledger.jobs.rollover import roll_over_year
from seatledger.plans.budget import totals
from seatledger.plans.budget import workbook as extraction
from seatledger.schemas import BUDGET, ROSTER, SCHOOL_DIM, SHEET_FILES
from seatledger.sources.outputs import Outputs
from tests.building import (
    HEADER,
    YEAR,
    assert_rows,
    make_df,
    collect_tuples,
    make_workbook,
)
from tests.stopping import Stopped, stop_at_commit

MESSY_TAB = [
    ("3", "99"),
    ("  Grade ", "26-27 Budgeted Enrollment"),
    ("TK", "16"),
    ("\tKinder.", "24.9"),
    ("1st Grade", "n/a"),
    ("6.9", "30"),
    (None, "70"),
    ("Total", "70"),
    HEADER,
    ("2026", "5"),
    ("2", "1,200"),
    ("6d", "8"),
    (" ", None),
]
BOTH_TABS = {
    "Alder Elem.": [HEADER, ("K", "20")],
    "Birch": [HEADER, ("6", "30"), ("", "30")],
}
EXPECTED_LOADED_ROWS = [
    (0.0, 20, "AE", 10, YEAR),
    (6.0, 30, "BM", 9, YEAR),
    (None, 30, "BM", 9, YEAR),
]
EXISTING_ROWS = [
    (1.0, 5, "AE", 10, None),
    (2.0, 6, "AE", 10, "25-26"),
    (3.0, 7, "ZZ", 77, YEAR),
]
EXPECTED_RETAINED_ROWS = [(1.0, 5, "AE", 10, "25-26"), EXISTING_ROWS[1]]


def make_sheet_exports(*files):
    """Build an exports DataFrame from (tab, export day, data lines) tuples, with sequential file IDs."""
    return make_df(
        SHEET_FILES,
        [
            (
                file_id,
                tab,
                datetime(2026, 10, day),
                "\n".join([",".join(HEADER), *lines]),
            )
            for file_id, (tab, day, lines) in enumerate(files)
        ],
    )


def test_extracts_sorted_rows_from_messy_tab(schools):
    grid_df = make_workbook(
        {"Alder Elem.": MESSY_TAB, "Birch": [HEADER, ("6", "1")], "Copy": MESSY_TAB}
    )
    budget_df = extraction.extract_budget(grid_df, schools, YEAR)
    expected_seats = [(None, 70), (-1, 16), (0, 24), (6, 30), (2026, 5)]
    assert collect_tuples(budget_df) == [
        (6, 1, "BM", 9, YEAR),
        *[(*row, "AE", 10, YEAR) for row in expected_seats],
    ]
    assert_rows(totals.compute_control_totals(budget_df, YEAR), [(YEAR, 6, 76, 70)])


def test_rejected_rows_include_reason(schools):
    rejected_df = extraction.find_rejected_rows(
        make_workbook({"Alder Elem.": MESSY_TAB}), schools
    )
    reasons = {
        4: "bad_seats",
        7: "bad_grade",
        8: "bad_seats",
        10: "bad_seats",
        11: "bad_grade",
    }
    assert_rows(rejected_df.select("row_idx", "reason"), reasons.items())


def test_header_offset_does_not_shift_data_columns(schools):
    grid_df = make_workbook(
        {"Birch": [(None, None, None, *HEADER), ("6", "30", None, "7", "40")]}
    )
    assert_rows(
        extraction.extract_budget(grid_df, schools, YEAR), [(6, 30, "BM", 9, YEAR)]
    )


def test_totals_by_year_sorts_null_year_first():
    budget_df = make_df(
        BUDGET,
        [*EXPECTED_LOADED_ROWS, (1.0, None, "AE", 10, "24-25"), EXISTING_ROWS[0]],
    )
    expected = [(None, 1, 5), ("24-25", 1, None), (YEAR, 3, 50)]
    assert collect_tuples(totals.compute_totals_by_year(budget_df)) == expected


def test_initial_load_creates_table_and_import_does_not_overwrite_it(outputs, schools):
    assert load_workbook(make_workbook(BOTH_TABS), schools, YEAR, "25-26", outputs) == (
        YEAR,
        3,
        50,
        30,
    )
    with pytest.raises(InputError, match="already"):
        import_budget(make_df(BUDGET, EXISTING_ROWS), outputs)
    assert_rows(outputs.budget.read(), EXPECTED_LOADED_ROWS)


def test_missing_tab_is_logged_and_fails_only_in_strict_mode(outputs, schools, caplog):
    import_budget(make_df(BUDGET, EXISTING_ROWS), outputs)
    grid_df = make_workbook({"Birch": BOTH_TABS["Birch"]})
    with pytest.raises(InputError, match="Alder Elem."):
        load_workbook(grid_df, schools, YEAR, "25-26", outputs, strict=True)
    assert_rows(outputs.budget.read(), EXISTING_ROWS)
    load_workbook(grid_df, schools, YEAR, "25-26", outputs)
    assert "Alder Elem." in caplog.text
    assert_rows(
        outputs.budget.read(), EXPECTED_RETAINED_ROWS + EXPECTED_LOADED_ROWS[1:]
    )


def test_empty_extract_leaves_data_and_schema_unchanged(outputs, schools):
    import_budget(make_df(BUDGET, EXISTING_ROWS).drop("year"), outputs)
    with pytest.raises(InputError, match="no budget rows"):
        load_workbook(
            make_workbook({"Birch": [HEADER]}), schools, YEAR, "25-26", outputs
        )
    with pytest.raises(InputError, match="no budget rows"):
        load_exports(
            make_sheet_exports(("Birch", 1, [])), schools, YEAR, "25-26", outputs
        )
    assert_rows(outputs.budget.read(), [row[:4] for row in EXISTING_ROWS])


@pytest.mark.side_by_side
@pytest.mark.parametrize("commit", range(4))
def test_interrupted_migration_recovers_without_data_loss(
    spark, tmp_path, schools, commit
):
    outputs = Outputs(spark, tmp_path / str(commit))
    legacy_rows = [row[:4] for row in EXISTING_ROWS * 2]
    import_budget(make_df(BUDGET[:4], legacy_rows), outputs)
    with stop_at_commit(outputs.folder, commit), pytest.raises(Stopped):
        load_workbook(make_workbook(BOTH_TABS), schools, YEAR, "25-26", outputs)
    assert_rows(outputs.budget.read().drop("year"), legacy_rows)
    for _ in range(2):
        load_workbook(
            make_workbook(BOTH_TABS), schools, YEAR, "25-26", outputs, strict=True
        )
    assert_rows(
        outputs.budget.read(),
        [(*row, "25-26") for row in legacy_rows] + EXPECTED_LOADED_ROWS,
    )


def test_loads_latest_usable_export_per_tab(outputs, schools, caplog):
    import_budget(make_df(BUDGET, EXISTING_ROWS), outputs)
    exports_df = make_sheet_exports(
        ("Birch", 2, ["6,1"]),
        ("Birch", 2, ["6,2"]),
        ("Birch", 1, ["6,3", "7,3"]),
        ("Birch", 3, ["6,pending"]),
        ("Birch copy", 4, ["6,5"]),
    )
    load_exports(exports_df, schools, "27-28", "25-26", outputs)
    assert_rows(
        outputs.budget.read(),
        [*EXPECTED_RETAINED_ROWS, EXISTING_ROWS[2], (6.0, 2, "BM", 9, "27-28")],
    )
    assert "no_rows" in caplog.text and "unlisted" in caplog.text


def test_reports_list_all_invalid_tabs_and_exports(outputs, schools, caplog):
    extra_schools_df = make_df(
        SCHOOL_DIM, [(100 + n, f"S{n}", f"School {n}", f"Tab {n}") for n in range(50)]
    )
    all_schools_df = schools.union(extra_schools_df)
    invalid_tabs = [(f"Tab {n}",) for n in range(50)]
    load_workbook(make_workbook(BOTH_TABS), all_schools_df, YEAR, "25-26", outputs)
    assert_rows(outputs.report("unreadable_tabs").read().select("tab"), invalid_tabs)

    exports_df = make_sheet_exports(
        ("Birch", 1, ["6,2"]), *[(tab, 1, []) for (tab,) in invalid_tabs]
    )
    load_exports(exports_df, all_schools_df, "27-28", "25-26", outputs)
    assert_rows(outputs.report("unusable_exports").read().select("tab"), invalid_tabs)
    assert_rows(
        outputs.report("tabs_without_export").read().select("tab", "status"),
        [("Alder Elem.", "missing"), *[(tab, "unusable") for (tab,) in invalid_tabs]],
    )
    assert outputs.report("unusable_exports").current_folders()[0] in caplog.text
