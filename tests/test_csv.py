"""Test sheet exports and audit CSVs against Python's csv reader, using synthetic edge-case text."""

import csv
import io
import os
import random
from datetime import datetime
from unittest import mock

import pytest

from seatledger.errors import InputError
from seatledger.schemas import BIGINT, SHEET_FILES, STRING, build_schema
from seatledger.sources import sheet_exports
from seatledger.sources.csv_files import CsvExport
from seatledger.sources.folders import Folder
from tests.building import assert_rows, make_df

TEXT_FRAGMENTS = [
    "a",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "é",
    "\U0001f642",
    "\0",
]
NAME_ID_SCHEMA = build_schema(name=STRING, id=BIGINT)
FIXED_TIMESTAMP = datetime(2026, 10, 1)


def generate_edge_case_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))


def generate_edge_case_csv(rng):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    for _ in range(rng.randrange(8)):
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(
            [
                generate_edge_case_text(rng)
                for _ in range(rng.choice([0, 1, 1, 2, 5, 7]))
            ]
        )
    return (
        rng.choice(["", "\ufeff"]) + buffer.getvalue() + rng.choice(["", "no,line end"])
    )


def parse_csv_records(text):
    records = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    padded = [(record + [""] * 5)[:5] for record in records if record]
    return [
        (index, *[cell or None for cell in record])
        for index, record in enumerate(padded)
    ]


def test_exports_parse_as_standard_csv_and_round_trip_exactly(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "",
        "\ufeff",
        "\n\r\n",
        '""',
        " ",
        ",",
        *[generate_edge_case_csv(rng) for _ in range(150)],
    ]
    files = [
        (file_id, "Arts+Tech é", FIXED_TIMESTAMP, text)
        for file_id, text in enumerate(texts)
    ]
    expected = [
        (*file[:3], *record) for file in files for record in parse_csv_records(file[3])
    ]

    exports_df = make_df(SHEET_FILES, files)
    assert_rows(sheet_exports.export_grids(exports_df), expected)

    folder = str(tmp_path / "unpacked exports")
    sheet_exports.write_export_folder(exports_df, folder)
    assert_rows(sheet_exports.read_export_folder(spark, folder), files)
    with pytest.raises(InputError, match="not empty"):
        sheet_exports.write_export_folder(exports_df, folder)


def test_long_cell_is_not_truncated():
    note = 'a "long",\nnote ' * 50_000
    text = '1,"' + note.replace('"', '""') + '"\n2,x'
    grid_df = sheet_exports.export_grids(make_df("csv_text string", [(text,)]))
    assert_rows(grid_df.select("row_idx", "c0", "c1"), [(0, "1", note), (1, "2", "x")])


def test_malformed_quoting_does_not_affect_other_records():
    grid_df = sheet_exports.export_grids(
        make_df("csv_text string", [('1,5" wide\n2,x\n3,"open',)])
    )
    assert_rows(grid_df.select("c0"), [("1",), ("2",), ("3",)])


def test_tab_name_is_derived_from_downloaded_file_name(spark, tmp_path):
    tab = "Arts+Tech & Miller's 100% Elem."
    for age, folder in enumerate(["", "older"]):
        path = tmp_path / folder / f"{tab}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"é{age}", encoding="utf-8")
        os.utime(path, (0, 86_400 * (2 - age)))
    (tmp_path / "notes.txt").write_text("not an export")
    exports_df = sheet_exports.read_downloaded_tabs(spark, str(tmp_path))
    expected = [(tab, datetime(1970, 1, 3), "é0"), (tab, datetime(1970, 1, 2), "é1")]
    assert_rows(exports_df.drop("file_id"), expected)


def test_audit_export_round_trips_and_parses_as_standard_csv(spark, tmp_path):
    rng = random.Random(4)
    names = [
        None,
        "name",
        "null",
        *TEXT_FRAGMENTS,
        *[generate_edge_case_text(rng) for _ in range(400)],
    ]
    export = CsvExport(spark, tmp_path, NAME_ID_SCHEMA)
    export.replace(
        make_df(NAME_ID_SCHEMA, [(name, row_id) for row_id, name in enumerate(names)])
    )
    assert_rows(
        export.read(), [(name or None, row_id) for row_id, name in enumerate(names)]
    )

    actual = {}
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            actual |= {int(row["id"]): row["name"] for row in csv.DictReader(csv_file)}
    assert actual == {row_id: name or "" for row_id, name in enumerate(names)}


def test_empty_result_does_not_overwrite_audit_export(spark, tmp_path):
    export = CsvExport(spark, tmp_path, NAME_ID_SCHEMA)
    export.replace(make_df(NAME_ID_SCHEMA, [("kept", 1)]))
    export.replace(make_df(NAME_ID_SCHEMA, []))
    assert_rows(export.read(), [("kept", 1)])


def test_smaller_export_removes_stale_records_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "part-time staff.csv").write_text("not ours")
    export = CsvExport(spark, tmp_path, NAME_ID_SCHEMA)
    export.replace(
        make_df(NAME_ID_SCHEMA, [("old", row_id) for row_id in range(9)]).repartition(3)
    )
    export.replace(make_df(NAME_ID_SCHEMA, [("new", 1)]))
    file_contents = [path.read_text() for path in sorted(tmp_path.rglob("*"))]
    assert file_contents == [
        "complete",
        "name,id\nnew,1\n",
        "name,id\n",
        "name,id\n",
        "not ours",
    ]


def test_partially_replaced_export_is_unreadable_until_rerun(spark, tmp_path):
    export = CsvExport(spark, tmp_path, NAME_ID_SCHEMA)
    export.replace(make_df(NAME_ID_SCHEMA, [("old", 1)]))
    original_move = Folder.move_into_place

    def fail_on_second_part(folder, staged_file, name):
        if name == "part-00001.csv":
            raise OSError("lost")
        original_move(folder, staged_file, name)

    new_df = make_df(
        NAME_ID_SCHEMA, [("new", row_id) for row_id in range(9)]
    ).repartition(2)
    with mock.patch.object(
        Folder, "move_into_place", fail_on_second_part
    ), pytest.raises(OSError):
        export.replace(new_df)
    with pytest.raises(InputError, match="no complete CSV"):
        export.read()
    export.replace(new_df)
    assert_rows(export.read(), new_df.collect())


def test_replace_file_succeeds_when_rename_cannot_overwrite(spark, tmp_path):
    with mock.patch.object(Folder, "_plain_files", lambda folder: folder._files):
        for content in (b"first", b"second"):
            Folder(spark, str(tmp_path)).replace_file("report.csv", content)
    assert (tmp_path / "report.csv").read_bytes() == b"second"
