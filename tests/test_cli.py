"""End-to-end tests for the CLI's report, job and stream commands."""

import shutil
from pathlib import Path

import pytest

from seatledger.cli import GROUPS, build_parser, main
from seatledger.definitions import load_sql_definition
from seatledger.schemas import CAPACITY
from seatledger.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from tests.building import assert_rows
from tests.comparing import assert_matches_sql, data_folder


@pytest.fixture
def data():
    return data_folder("sf0.001")


@pytest.fixture
def run(data, outputs, tmp_path):
    paths = {"DATA": data, "OUT": outputs.folder, "TMP": str(tmp_path / "files")}
    return lambda command: main([paths.get(arg, arg) for arg in command.split()])


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for group, (_, commands) in GROUPS.items():
        for args in ([group], *([group, name] for name in commands)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*args, "--help"])
            assert args[-1] in capsys.readouterr().out


def test_report_is_printed_or_saved(spark, run, data, tmp_path, capsys):
    assert run("report capacity_summary --data DATA --year 24-25") == 0
    assert "24-25" in capsys.readouterr().out
    assert run("report capacity_report --data DATA --save TMP --format csv") == 0
    saved_df = read_csv(spark, [str(tmp_path / "files")], CAPACITY).drop(
        CORRUPT_RECORD_COLUMN
    )
    assert_matches_sql(saved_df, load_sql_definition("capacity_report"), data)


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(run, capsys):
    assert run("job publish_capacity --data DATA --outputs OUT --year 26-27") == 1
    assert "no stored table" in capsys.readouterr().err
    assert run("report capacity_report --data TMP") == 1
    assert "roster.parquet (PATH_NOT_FOUND)" in capsys.readouterr().err


def test_invalid_year_is_rejected_before_overwriting_live_table(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("job publish_capacity --data DATA --outputs OUT --year 2026")
    assert "invalid school_year" in capsys.readouterr().err


def test_loads_budget_from_downloaded_csv_files(spark, run, data, outputs, tmp_path):
    school = spark.read.parquet(f"{data}/school_dim.parquet").first()
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / f"{school.tab}.csv").write_text(
        "Grade,Budgeted Enrollment\r\nK,20\r\n"
    )
    options = (
        "--data DATA --outputs OUT --year 27-28 --untagged-year 25-26 --folder TMP"
    )
    assert run(f"job load_budget_from_csv {options}") == 0
    assert_rows(
        outputs.budget.read(), [(0, 20, school.school, school.program_id, "27-28")]
    )


def test_all_streams_share_one_output_folder(run, data, outputs, tmp_path):
    for table in ("roster", "intent", "registrations", "sheet_files"):
        (tmp_path / "files" / table).mkdir(parents=True)
        shutil.copy(Path(data, f"{table}.parquet"), tmp_path / "files" / table)
    run("job import_budget --data DATA --outputs OUT")
    for stream in (
        "capacity --year 26-27",
        "full_grade_alerts --year 26-27",
        "latest_intent --files-per-batch 1",
        "new_students --data DATA",
        "registration_pace --data DATA",
        "registration_to_roster --year 26-27",
        "budget_upsert --data DATA --year 27-28",
    ):
        assert run(f"stream {stream} --feeds TMP --outputs OUT") == 0
    assert_matches_sql(
        outputs.capacity.read(), load_sql_definition("capacity_report"), data
    )
    next_budget_df = outputs.budget.read_year("27-28")
    assert_matches_sql(next_budget_df, load_sql_definition("budget_from_exports"), data)
