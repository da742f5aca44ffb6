from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from seatledger.errors import InputError
from seatledger.llm import queries
from seatledger.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from seatledger.llm.tokens import TextEncoder
from seatledger.llm.vocabularies import resolve_tokenizer_path
from tests.building import assert_rows
from tests.comparing import data_folder
from tests.llm.corpus import make_documents, make_edge_case_rows, sample
from tests.llm.tokenizing import (
    WORD_LEVEL,
    checksum,
    get_reference_token_ids,
    pack_token_ids,
)


@pytest.fixture
def write(tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})

    def write_rows(rows, end_id=2):
        encoder = TextEncoder(resolve_tokenizer_path(WORD_LEVEL), True)
        output_dir = str(tmp_path / "my tokens")
        write_token_files(
            make_documents(rows), encoder, output_dir, end_id, sequence_length=64
        )
        return output_dir

    return write_rows


def test_sample_corpus_round_trips(spark):
    rows = sorted(sample("documents", "doc_id", "text"))
    token_ids = [get_reference_token_ids(WORD_LEVEL, text, 2) for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert_rows(
        queries.token_file_contents(spark, data_folder("sf0.01")),
        [
            (n, start, len(ids), checksum(ids))
            for (n, _), start, ids in zip(rows, offsets, token_ids)
        ],
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows(spark, write, end_id):
    result = read_token_files(spark, write(make_edge_case_rows(), end_id))
    expected = [
        (n, pack_token_ids(get_reference_token_ids(WORD_LEVEL, text, end_id)))
        for n, text in make_edge_case_rows()
    ]
    assert_rows(result.drop("start"), expected)
    rows = result.orderBy("start").collect()
    assert [row.doc_id for row in rows] == [-9, 1, 2, 3, 5, 5, 6, 6, 7, 8, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]


def test_sequences_support_zero_copy_random_access(write, tmp_path):
    rows = sorted(sample("documents", "doc_id", "text", scale="sf0.001"))
    sequences = TokenSequences(write(rows))
    shards = sorted(tmp_path.glob("*/*.arrows"))
    assert len(shards) > 1
    assert pa.ipc.open_stream(shards[0]).schema[0].type == pa.list_(pa.uint16(), 64)

    allocated_before = pa.total_allocated_bytes()
    reversed_seqs = [sequences[i] for i in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 64 and not ids.flags.owndata
        for ids, mask in reversed_seqs
    )
    stream = np.concatenate(
        [ids[np.array(mask)] for ids, mask in reversed(reversed_seqs)]
    )
    assert stream.tolist() == [
        id for _, text in rows for id in get_reference_token_ids(WORD_LEVEL, text, 2)
    ]


def test_ignores_orphaned_shard_and_rejects_non_empty_directory(spark, write, tmp_path):
    output_dir = write([(1, "a")])
    # Simulate the partially written file that a task leaves when its executor is lost.
    (tmp_path / "my tokens" / "shard-000000-lost.arrows").write_bytes(b"\xff\xff")
    assert (
        read_token_files(spark, output_dir).count()
        == len(TokenSequences(output_dir))
        == 1
    )
    with pytest.raises(InputError, match="not empty"):
        write([(2, "b")])


def test_empty_input(spark, write):
    output_dir = write([])
    assert (
        read_token_files(spark, output_dir).count()
        == len(TokenSequences(output_dir))
        == 0
    )
