"""Store token ids as Arrow stream files of fixed-length sequences for zero-copy random access.

Documents are concatenated in ascending `doc_id` order. Each task writes one shard with this schema:

    input_ids        fixed_size_list<uint16 or uint32>[sequence_length]
    attention_mask   fixed_size_list<bool>[sequence_length], false for the shard's trailing padding
    doc_ids          list<int64>, the documents that end in this sequence
    doc_ends         list<int32>, the end offset of each of those documents

A Parquet table named `index` in the same folder lists the shards in order. Spark commits it last,
and each task attempt writes to a unique file name, so a lost executor leaves at most an orphan file
that the index does not reference. Shard I/O uses Arrow file systems (local, HDFS, S3, GCS or Azure).
"""

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.batches import (
    Batches,
    Columns,
    binary_array,
    list_array,
    map_partitions,
)
from seatledger.llm.documents import document_id, text_bytes
from seatledger.llm.tokens import PACKED_ID_DTYPE, TextEncoder
from seatledger.operators.ordering import running_sum
from seatledger.scratch import materialize, release
from seatledger.sources.folders import Folder

INDEX = "index"

_SHARD_SUM_BATCH_SIZE = 4096


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    folder: str,
    end_id: int,
    sequence_length: int = 2048,
) -> None:
    """Tokenize `docs` and write the shards to `folder`, which must be new or empty.

    `end_id` is appended to every document, so null or empty text produces only that token. Long
    documents span multiple sequences. Rows with duplicate ids are all written, ordered by text
    hash, and null ids sort last. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    uri = Folder(spark, folder).create()
    id_dtype = (
        np.dtype("<u2")
        if max(encoder.largest_id(), end_id) < 2**16
        else PACKED_ID_DTYPE
    )
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Batches) -> Iterator[Columns]:
        encoded = (
            (b["doc_id"], *encoder_bc.value.encode(b["text"], end_id)) for b in batches
        )
        sequences = _split_into_sequences(encoded, sequence_length, id_dtype)
        if (first_batch := next(sequences, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        n_sequences = 0
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.arrows"
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
            with pa.ipc.new_stream(sink, first_batch.schema) as writer:
                for batch in chain([first_batch], sequences):
                    writer.write_batch(batch)
                    n_sequences += batch.num_rows
        n_tokens = (n_sequences - 1) * sequence_length + batch["doc_ends"].values[
            -1
        ].as_py()
        yield [shard_id], [file_name], [n_sequences], [n_tokens]

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(document_id(), text_bytes())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "shard int, file string, n_sequences long, n_tokens long"
    shards = materialize(map_partitions(sorted_texts, write_shard, schema))

    bucket = F.floor(F.col("shard") / _SHARD_SUM_BATCH_SIZE)
    totals = {"end_sequence": F.col("n_sequences"), "end_token": F.col("n_tokens")}
    running_sum(shards, [], ["shard"], bucket, **totals).write.parquet(
        f"{folder}/{INDEX}"
    )
    release(shards)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in `folder` as `doc_id`, global token offset `start` and packed `ids`."""
    uri = Folder(spark, folder).uri()

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(uri, shard["file"]) as source:
                token_offset = shard["end_token"] - shard["n_tokens"]
                yield from _iter_documents(pa.ipc.open_stream(source), token_offset)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = spark.read.parquet(f"{folder}/{INDEX}").repartitionById(
        n_partitions, "shard"
    )
    return map_partitions(shards, read_shards, "doc_id long, start long, ids binary")


class TokenSequences:
    """Random access to the sequences under `folder` (a path or URI), for training data loaders.

    Local shards are memory-mapped, and their sequences are zero-copy views of the file.
    """

    def __init__(self, folder: str, max_open_shards: int = 16) -> None:
        filesystem, path = fs.FileSystem.from_uri(folder)
        index = pq.read_table(f"{path}/{INDEX}", filesystem=filesystem).sort_by("shard")
        self._folder = folder
        self._names = index["file"].to_pylist()
        self._starts = np.r_[0, index["end_sequence"].to_numpy()]
        self._shard = lru_cache(max_open_shards)(self._map_shard)

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at index `number`."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        shard_index = int(np.searchsorted(self._starts, number, "right")) - 1
        table = self._shard(shard_index)
        row = number - int(self._starts[shard_index])
        return (
            table["input_ids"][row].values.to_numpy(),
            table["attention_mask"][row].values,
        )

    def _map_shard(self, shard_index: int) -> pa.Table:
        with _open(self._folder, self._names[shard_index]) as source:
            return pa.ipc.open_stream(source).read_all()


def _open(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(folder)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_stream
    )
    return opener(f"{path}/{file_name}")


def _split_into_sequences(
    encoded: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    length: int,
    id_dtype: np.dtype,
) -> Batches:
    """Yield batches of full sequences as tokens arrive, then any remainder as a padded sequence."""
    ids = np.zeros(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    ends = np.zeros(0, np.int64)
    for batch_doc_ids, batch_ids, offsets in encoded:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        ends = np.concatenate([ends, offsets[1:] + len(ids)])
        ids = np.concatenate([ids, batch_ids.astype(id_dtype)])
        if cutoff := len(ids) // length * length:
            n_docs = int(np.searchsorted(ends, cutoff, "right"))
            yield _build_sequence_batch(
                ids[:cutoff], doc_ids[:n_docs], ends[:n_docs], length
            )
            ids = ids[cutoff:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - cutoff
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    ids, mask = np.pad(ids, padding), np.pad(np.ones(len(ids), bool), padding)
    list_offsets = np.searchsorted(ends, np.arange(0, len(ids) + 1, length), "right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": list_array(doc_ids, list_offsets),
            "doc_ends": list_array(
                ((ends - 1) % length + 1).astype(np.int32), list_offsets
            ),
        }
    )


def _iter_documents(sequences: Batches, start: int) -> Iterator[Columns]:
    remainder = np.zeros(0, PACKED_ID_DTYPE)
    for batch in sequences:
        rows = batch["doc_ends"].value_parent_indices().to_numpy()
        ends = (
            rows * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.r_[0, len(remainder) + ends]
        ids = np.concatenate([remainder, batch["input_ids"].flatten().to_numpy()])
        yield batch["doc_ids"].flatten(), start + offsets[:-1], binary_array(
            ids, offsets
        )
        remainder = ids[offsets[-1] :]
        start = start + offsets[-1]
