import pytest

from seatledger.cli import main
from seatledger.definitions import load_sql_definition
from seatledger.errors import InputError
from seatledger.llm import exact_dedup, queries
from seatledger.llm.__main__ import GROUPS
from seatledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.building import assert_rows
from tests.comparing import assert_matches_sql, data_folder
from tests.llm.corpus import make_documents, make_edge_case_rows


def test_sample_corpus_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, data_dir),
        load_sql_definition("exact_copies"),
        data_dir,
    )


def test_saved_cli_output_matches_reference_sql(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    output_dir = str(tmp_path / "saved")
    assert (
        main(
            ["report", "exact_copies", "--data", data_dir, "--save", output_dir], GROUPS
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), load_sql_definition("exact_copies"), data_dir
    )


def test_matching_is_case_insensitive_for_ascii_only():
    rows = [
        (1, "Été ICI"),
        (2, "Été ici"),
        (3, "été ici"),
        (4, "K"),
        (5, "k"),
        (6, "K "),
    ]
    result = find_exact_duplicates(make_documents(rows)).select("doc_id", "keep_id")
    assert_rows(result, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6)])


@pytest.mark.parametrize("bits_per_round", [1, 3])
def test_deduplicates_hot_key_across_all_merge_rounds(bits_per_round):
    rows = [
        (doc_id, "hot" if doc_id % 3 else f"text {doc_id}")
        for doc_id in range(-50, 250)
    ]
    result = find_exact_duplicates(make_documents(rows, 19), True, bits_per_round).drop(
        "digest"
    )
    assert_rows(
        result, [(n, 248, 200, n == 248) if n % 3 else (n, n, 1, True) for n, _ in rows]
    )


def test_edge_case_rows():
    assert_rows(
        find_exact_duplicates(
            make_documents(make_edge_case_rows()), keep_largest=True
        ).drop("digest"),
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (None, 2, 3, False),
            (5, 5, 2, True),
            (5, 5, 2, False),
        ]
        + [(doc_id, doc_id, 1, True) for doc_id in (3, None, 6, 6, 7, 8, -9)],
    )


def test_drop_duplicates_keeps_all_columns_and_one_row_per_group():
    docs = make_documents(make_edge_case_rows())
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(doc_id, "extra") for doc_id in (1, 3, None, 5, 6, 6, 7, 8, -9)]
    assert_rows(deduped.select("doc_id", "row"), expected)


def test_empty_input():
    assert find_exact_duplicates(make_documents([])).count() == 0


def test_hash_collision_does_not_merge_distinct_texts(monkeypatch):
    docs = make_documents([(1, "ab"), (2, "ac"), (3, "ab")])
    result = find_exact_duplicates(docs, digest=lambda text: text.substr(1, 1))
    assert_rows(result.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])
    monkeypatch.setattr(exact_dedup, "_IDENTITY", ["digest"])
    with pytest.raises(InputError, match="share a digest"):
        find_exact_duplicates(docs, digest=lambda text: text.substr(1, 1))


def test_merge_rounds_use_sort_aggregate_without_python_udfs(spark, capsys):
    entries = spark.range(64).selectExpr(
        "id % 50 digest",
        "1 length",
        "2 witness",
        "id run",
        "struct(id) keeper",
        "1 group_size",
    )
    merge_runs(entries, runs=64, bits_per_round=2).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == 3
        and plan.count("SortAggregate") == 6
    )
    assert "Python" not in plan and "Arrow" not in plan
