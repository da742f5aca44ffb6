import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from seatledger.llm import queries, recipes
from seatledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from seatledger.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.building import assert_rows
from tests.comparing import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXT,
    make_documents,
    make_edge_case_rows,
    generate_text,
    sample,
)


def make_codecs(ranks):
    pattern = SPLIT_PATTERN.pattern
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(ranks), reference.encode_ordinary


@pytest.fixture(scope="module")
def codecs():
    return make_codecs(read_ranks(resolve_tokenizer_path(recipes.MULTILINGUAL_RANKS)))


def assert_same_ids(codecs, texts):
    bpe, reference_encode = codecs
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_sample_corpus_matches_tiktoken(spark, codecs):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (n, text, codecs[1](text)) for n, text in sample("documents", "doc_id", "text")
    ]
    assert_rows(
        queries.bpe_round_trip(spark, data_folder("sf0.01")),
        [
            (n, len(ids), digest(",".join(map(str, ids))), digest(text))
            for n, text, ids in rows
        ],
    )


@settings(deadline=None, database=None)
@given(strategies.lists(EDGE_CASE_TEXT))
def test_edge_case_texts_match_tiktoken(codecs, texts):
    assert_same_ids(codecs, texts)


def test_long_pretokens_match_tiktoken_individually_and_batched(codecs):
    long_words = [generate_text(seed, 12).replace(" ", "") for seed in range(200)]
    assert_same_ids(
        codecs, [*long_words, "".join(long_words), "a" * 20_001, " " * 999, "語" * 3000]
    )


@pytest.mark.parametrize("copies", [1, 40])
def test_merges_leftmost_pair_on_ties_and_prefers_whole_tokens(copies):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"aaa": 257,
        b"xyz": 258,
    }
    texts = [
        f"{chr(0x100 + n)}{'a' * size}" for n in range(copies) for size in range(12)
    ]
    assert_same_ids(make_codecs(ranks), [*texts, "xyz", "xyzz"])


def test_edge_case_rows_round_trip():
    bpe = ByteBpe(read_ranks(resolve_tokenizer_path(recipes.MULTILINGUAL_RANKS)))
    decoded = decode_documents(
        encode_documents(make_documents(make_edge_case_rows()), bpe), bpe
    )
    assert_rows(
        decoded,
        [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()],
    )
    assert encode_documents(make_documents([]), bpe).count() == 0


@pytest.mark.parametrize("wrong", [-1, 50_256, None])
def test_decode_rejects_unknown_token_id(codecs, wrong):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codecs[0].decode(pa.array([[1, wrong]]))


def test_null_list_decodes_to_empty_bytes(codecs):
    assert codecs[0].decode(pa.array([None, [0]])).to_pylist() == [b"", b"!"]
