import corpus_pipeline
from seatledger.scratch import materialize
from tests.building import assert_rows, make_df, collect_tuples
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.llm.tokenizing import BYTE_LEVEL, get_reference_token_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus(rows):
    """Build a documents DataFrame, leaving the language null for non-ASCII texts."""
    full_rows = [
        (n, t, "xx" if str(t).isascii() else None, None, len(t or "")) for n, t in rows
    ]
    return make_documents(full_rows, schema=DOCUMENTS_SCHEMA)


def test_each_stage_removes_expected_documents(spark):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)} | {
        20: generate_text(20, 4000)
    }
    passage = generate_text(99, 90)
    dirty = {
        -1: None,
        -2: generate_text(1, 50, "語言文字"),
        -3: clean[3].upper(),
        30: clean[20] + " postscript",
        31: f"{generate_text(31, 300)}({passage})",
        32: f"{generate_text(32, 300)}[{passage}]",
    }
    docs = make_corpus((clean | dirty).items())
    remaining_ids = set(clean | dirty)
    input_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{-1, -2}, {-3}, {30}, set()]
    ):
        docs = materialize(stage(spark, docs, ""))
        remaining_ids = remaining_ids - removed_ids
        assert docs.dtypes == input_dtypes
        assert_rows(docs.select("doc_id"), zip(remaining_ids))

    texts = clean | {
        31: f"{generate_text(31, 300)}()",
        32: f"{generate_text(32, 300)}[]",
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert_rows(docs.select("doc_id", "text", "n_chars"), expected)
    token_counts = (
        corpus_pipeline.packing(spark, docs, "").groupBy("doc_id").sum("length")
    )
    assert_rows(
        token_counts,
        [
            (n, len(get_reference_token_ids(BYTE_LEVEL, text, 0)))
            for n, text in texts.items()
        ],
    )


def test_passage_dedup_applies_word_and_byte_thresholds(spark):
    at_limit = generate_text(1, 50)
    over_limit = generate_text(2, 51)
    long_word = generate_text(3, 90).replace(" ", "")
    assert len(over_limit) < 390 and len(long_word) >= 400
    rows = [(n, f"{n} {at_limit} {n} {over_limit} {n}{long_word}{n}") for n in range(2)]
    expected = [(n, f"{n} {at_limit} {n}  {n}{n}") for n in range(2)]
    deduped = corpus_pipeline.passage_dedup(spark, make_corpus(rows), "")
    assert_rows(
        deduped.select("doc_id", "text", "n_chars"),
        [(n, t, len(t)) for n, t in expected],
    )


def test_edge_case_rows(spark, tmp_path):
    make_corpus(make_edge_case_rows()[:-1]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_chunks = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert sorted(collect_tuples(first_chunks, "doc_id"), key=str) == [
        (5,),
        (6,),
        (6,),
        (7,),
        (None,),
    ]


def test_empty_input(spark, tmp_path):
    make_df(DOCUMENTS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
