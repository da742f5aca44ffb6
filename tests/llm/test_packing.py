from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from seatledger.errors import InputError
from seatledger.llm import queries
from seatledger.llm.packing import (
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from seatledger.llm.packing_plan import (
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from seatledger.llm.tokens import TextEncoder, unpack_ids
from seatledger.llm.vocabularies import resolve_tokenizer_path
from tests.building import assert_rows, make_df
from tests.comparing import data_folder
from tests.llm.corpus import make_documents, make_edge_case_rows, sample
from tests.llm.tokenizing import (
    BYTE_LEVEL,
    checksum,
    get_reference_token_ids,
    pack_token_ids,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(BYTE_LEVEL), wordwise=True)


def build_reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = get_reference_token_ids(BYTE_LEVEL, text, 0)
        boundaries = [0, *sorted(range(len(ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, ids[start:end]


def count_gapless_sequences(assignments, capacity):
    sequence_lengths = defaultdict(int)
    for row in (
        assignments.select("sequence_id", "offset", "length")
        .orderBy("offset")
        .collect()
    ):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark):
    expected = list(build_reference_chunks(sample("documents", "doc_id", "text"), 2048))
    assignments = queries.packed_pieces(spark, data_folder("sf0.01"))
    chunks = assignments.drop("sequence_id", "offset")
    assert_rows(chunks, [(*row, checksum(ids)) for *row, ids in expected])
    assert count_gapless_sequences(assignments, 2048) == -(
        -sum(row[3] for row in expected) // 2048
    )


def test_edge_case_rows(encoder):
    assignments = assign_chunks_to_sequences(
        chunk_documents(make_documents(make_edge_case_rows()), encoder, 0, 512), 512
    )
    expected = [
        (*row, pack_token_ids(ids))
        for *row, ids in build_reference_chunks(make_edge_case_rows(), 512)
    ]
    assert_rows(assignments.drop("sequence_id", "offset"), expected)
    count_gapless_sequences(assignments, 512)


def test_sequences_contain_every_chunk_at_correct_offset(encoder):
    rows = sample("documents", "doc_id", "text", scale="sf0.001")
    chunk_counts = Counter()
    for sequence in unpack_ids(
        pack_documents(make_documents(rows), encoder, 0, 300)
    ).collect():
        chunks = np.split(sequence.input_ids, np.cumsum(sequence.lengths))
        chunk_counts.update(
            (doc_id, tuple(ids)) for doc_id, ids in zip(sequence.doc_ids, chunks)
        )
    assert chunk_counts == Counter(
        (row[0], tuple(row[4])) for row in build_reference_chunks(rows, 300)
    )


def test_handles_skewed_lengths_and_column_name_collisions(spark):
    chunks = spark.range(30_000).selectExpr(
        "id doc_id",
        "0 piece",
        "if(id % 3 = 0, 10, 3) length",
        "'x' rank",
        "'x' row",
        "'x' offset",
    )
    assignments = assign_chunks_to_sequences(chunks, 16)
    assert count_gapless_sequences(assignments, 16) == 10_000
    assert_rows(assignments.select("rank", "row").distinct(), [("x", "x")])


def test_empty_input(encoder):
    assert pack_documents(make_documents([]), encoder, 0, 64).count() == 0


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(InputError, match="1 to 64"):
        assign_chunks_to_sequences(
            make_df("doc_id long, piece int, length long", [(1, 0, length)]), 64
        )


def test_least_squares_finds_a_packing_that_best_fit_misses():
    # Best fit would pair the length-4 chunks and need a sixth more sequences.
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert fit_repeat_counts(
        enumerate_full_patterns(histogram), histogram
    ) == pytest.approx([600])
    assert plan_patterns(histogram) == [((4, 3, 3), 600)]


@settings(deadline=None, database=None, max_examples=60)
@given(
    strategies.lists(
        strategies.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=30
    )
)
def test_plan_has_exactly_one_slot_per_chunk(counts):
    slot_counts = [0] * (len(counts) + 1)
    for lengths, repeats in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            slot_counts[length] += repeats
    assert slot_counts == [0, *counts]
