import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seatledger.errors import ConcurrentWriteError, InputError
from seatledger.schemas import BIGINT, STRING, build_schema
from seatledger.sources import stream_state, tables
from seatledger.sources.inputs import Inputs
from seatledger.sources.stream_state import HistoryTable, KeyedTable
from seatledger.sources.tables import Batch, StoredTable, YearPartitionedTable
from tests.building import assert_rows, make_df
from tests.stopping import Stopped, stop_at_commit

SCHEMA = build_schema(seats=BIGINT, year=STRING)
EDGE_CASE_YEAR_ROWS = [
    *[(1, "25-26")] * 2,
    (2, "26-27"),
    (3, None),
    (4, ""),
    (5, "1997"),
    (6, "a/=é%"),
]


def rows(*records):
    return make_df(SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", SCHEMA)


@pytest.fixture
def years(spark, tmp_path):
    partitioned_table = YearPartitionedTable(spark, tmp_path / "years", SCHEMA)
    partitioned_table.replace(rows(*EDGE_CASE_YEAR_ROWS))
    return partitioned_table


def test_read_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(InputError, match="no stored table"):
        table.read()


def test_write_casts_to_schema_and_rejects_missing_columns(table):
    table.replace(make_df("year int, extra int, seats int", [(1997, 0, 5)]))
    assert table.read().schema == SCHEMA
    with pytest.raises(InputError, match="lacks the required columns: year"):
        table.append(make_df("seats int", [(1,)]))
    assert_rows(table.read(), [(5, "1997")])


def test_self_overwrite_preserves_reader_snapshot(table):
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("seats", F.col("seats") + 1))
    assert_rows(table.read(), [(2, "a")])
    assert_rows(snapshot_df, [(1, "a")])


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    table.replace(rows((1, "a")))
    seats_expr = "IF(id < 8, id, raise_error('lost')) AS seats"
    failing_df = spark.range(9).selectExpr(seats_expr, "'a' AS year")
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    with stop_at_commit(table.path, 0), pytest.raises(Stopped):
        table.replace(rows((2, "b")))
    assert_rows(table.read(), [(1, "a")])
    assert table.unused_paths() and not set(table.unused_paths()) & set(
        table.current_folders()
    )


def test_batch_append_is_idempotent_after_compaction(table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for batch_id in (0, 0, 1, 2, 1, 2):
        table.append(rows((batch_id, "a")), Batch("feed", batch_id))
        table.compact()
    assert len(table.current_folders()) == 1
    table.append(rows((0, "b")), Batch("other feed"))
    assert_rows(table.read(), [(0, "a"), (1, "a"), (2, "a"), (0, "b")])


def test_append_raises_on_concurrent_write(spark, table, monkeypatch):
    original_save = table._save

    def save_after_concurrent_write(*args):
        StoredTable(spark, table.path).replace(rows((1, "first")))
        return original_save(*args)

    monkeypatch.setattr(table, "_save", save_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows((2, "second")))
    assert_rows(table.read(), [(1, "first")])


def test_replace_preserves_unrelated_files(table):
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    table.replace(rows((1, "a")))
    table.replace(rows())
    assert unrelated_file.read_text() == "keep me"
    assert_rows(table.read(), [])


def test_year_partition_values_round_trip(years):
    assert_rows(years.read(), EDGE_CASE_YEAR_ROWS)
    assert_rows(years.read_year(None), [(3, None)])
    assert_rows(years.read_year("absent"), [])


def test_replace_year_does_not_rewrite_other_partitions(years):
    other_year_files = set(years.read().inputFiles()) - set(
        years.read_year("26-27").inputFiles()
    )
    years.replace_year("26-27", rows((7,), (8,)))
    assert other_year_files < set(years.read().inputFiles())
    assert_rows(years.read_year("26-27"), [(7, "26-27"), (8, "26-27")])
    years.replace_year("26-27", rows())
    assert set(years.read().inputFiles()) == other_year_files


def test_unused_paths_are_safe_to_remove(spark, years, tmp_path):
    for seats in (7, 8):
        years.replace_year("26-27", rows((seats,)))
    ignore_unused = shutil.ignore_patterns(
        *[Path(path).name for path in years.unused_paths()]
    )
    table_copy = YearPartitionedTable(
        spark, shutil.copytree(years.path, tmp_path / "copy", ignore=ignore_unused)
    )
    assert years.unused_paths() and not table_copy.unused_paths()
    table_copy.replace_year("26-27", rows((2,)))
    assert_rows(table_copy.read(), EDGE_CASE_YEAR_ROWS)


def test_delete_year_is_idempotent_and_keeps_null_year_rows(years):
    for year in ("25-26", "25-26", "absent"):
        years.delete_year(year)
    assert_rows(years.read(), EDGE_CASE_YEAR_ROWS[2:])


def test_backfill_merges_null_year_rows_into_existing_partition(years):
    for _ in range(2):
        years.backfill_year("25-26")
    expected = [
        (seats, "25-26" if year is None else year)
        for seats, year in EDGE_CASE_YEAR_ROWS
    ]
    assert_rows(years.read(), expected)


def test_add_column_if_missing_is_idempotent(spark, tmp_path):
    legacy_table = YearPartitionedTable(spark, tmp_path)
    legacy_table.replace(make_df("seats bigint", [(1,)]))
    with pytest.raises(InputError, match="year"):
        legacy_table.replace_year("26-27", rows((2,)))
    assert legacy_table.add_column_if_missing("year", STRING)
    assert not legacy_table.add_column_if_missing("Year", STRING)
    assert_rows(legacy_table.read(), [(1, None)])


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    keyed_table = KeyedTable(spark, tmp_path, ["year"])
    expected = {}
    for seats, year in enumerate(["a", None, "a", "b", None, "a"]):
        keyed_table.upsert(rows((-seats, year)))
        expected[year] = (-seats, year)
        assert_rows(keyed_table.read(), expected.values())
    assert len(keyed_table.changes.current_folders()) <= 2


def test_summed_upsert_accumulates_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    totals_table = KeyedTable(spark, tmp_path, ["year"], summed=True)
    for batch_id in (0, 1, 1, 2, 3, 4):
        totals_table.upsert(rows((batch_id, "a"), (1, None)), Batch("feed", batch_id))
    assert_rows(totals_table.read(), [("a", 10), (None, 5)])


def test_compacting_small_appends_does_not_rewrite_large_folder(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table.replace(
        spark.range(50_000).selectExpr("xxhash64(id) AS seats", "'a' AS year")
    )
    (large_folder,) = table.current_folders()
    for seats in range(7):
        table.append(rows((seats, "b")))
        table.compact()
    assert (
        table.current_folders()[0] == large_folder and len(table.current_folders()) <= 3
    )
    assert table.read().count() == 50_007


def test_history_lookup_prunes_buckets_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_state, "ROWS_PER_BUCKET", 100)
    history_table = HistoryTable(spark, tmp_path, ["seats"])
    for batch_df in (
        spark.range(5000).selectExpr("id AS seats", "'old' AS year"),
        rows((7, "new")),
    ):
        history_table.append(batch_df)
        history_table.append(rows())
    matched_df = history_table.read_for(
        rows((7, None), (8, None), (-1, None), (None, None))
    )
    assert_rows(matched_df, [(7, "old"), (7, "new"), (8, "old")])
    assert (
        len(matched_df.inputFiles()) <= 5
        and len(history_table.read().inputFiles()) == 65
    )


def test_retention_removes_only_superseded_files_from_current_run(spark, tmp_path):
    StoredTable(spark, tmp_path / "earlier run").replace(rows((0, "found")))
    path = shutil.copytree(tmp_path / "earlier run", tmp_path / "table")
    preexisting_paths = set(path.rglob("*"))
    table = StoredTable(spark, path, kept_versions=2)
    for seats in range(5):
        table.replace(rows((seats, "a")))
    assert preexisting_paths < set(path.rglob("*"))
    assert (
        len(list(path.glob("data/*")))
        == len(list(path.glob("versions/*.json")))
        == 1 + 2
    )
    assert_rows(table.read(), [(4, "a")])


def test_retention_keeps_folder_with_active_partition(spark, tmp_path):
    table = YearPartitionedTable(spark, tmp_path, SCHEMA, kept_versions=1)
    table.replace(rows((1, "a"), (2, "b")))
    for seats in (3, 4):
        table.replace_year("a", rows((seats,)))
    assert_rows(table.read(), [(4, "a"), (2, "b")])


def test_view_reflects_schema_and_data_changes_from_any_writer(spark, tmp_path):
    YearPartitionedTable(spark, tmp_path).replace(make_df("seats bigint", [(1,)]))
    YearPartitionedTable(spark, tmp_path).serve_as("served")
    writer = YearPartitionedTable(spark, tmp_path)
    writer.add_column_if_missing("year", STRING)
    writer.replace_year("a", rows((2,)))
    assert_rows(spark.sql("SELECT * FROM served"), [(1, None), (2, "a")])
    writer.replace(rows())
    assert (
        spark.table("served").dtypes == rows().dtypes
        and spark.table("served").isEmpty()
    )


def test_inputs_can_be_catalog_views(spark):
    rows((1, "a")).createOrReplaceGlobalTempView("budget")
    assert_rows(Inputs(spark, "catalog:global_temp").budget, [(1, "a")])
