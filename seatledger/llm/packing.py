"""Pack tokenized documents into as few training sequences as possible.

Spark computes a histogram of chunk lengths, packing patterns are fitted to it, and each chunk is
assigned a slot by its rank among chunks of the same length. Only the histogram is collected and
only the plan is broadcast; the sequence capacity bounds the size of both.
"""

import json
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.errors import InputError
from seatledger.llm.batches import (
    Columns,
    binary_array,
    map_batches,
    lengths_to_offsets,
)
from seatledger.llm.documents import document_id, text_bytes
from seatledger.llm.packing_plan import PackingPattern, plan_patterns
from seatledger.llm.tokens import TextEncoder
from seatledger.operators.ordering import running_sum
from seatledger.scratch import materialize_with_metrics

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize `docs` into chunks: `doc_id`, `piece`, `start`, `length` and the packed `ids`.

    `end_id` is appended to each document, so null and empty texts produce one chunk of length 1.
    Only documents longer than `capacity` are split, and only their first chunk may be shorter than
    `capacity`. Rows with null or duplicate ids are chunked independently.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_bc.value.encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        num_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(num_chunks)), num_chunks)
        chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(num_chunks)[doc_idx]
        ends = doc_lengths[doc_idx] - (num_chunks[doc_idx] - 1 - chunk_idx) * capacity
        lengths = np.minimum(ends, capacity)
        packed_ids = binary_array(ids, lengths_to_offsets(lengths))
        return (
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            ends - lengths,
            lengths,
            packed_ids,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select(document_id(), text_bytes()), chunk_batch, schema)


def assign_chunks_to_sequences(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both from 0 and without gaps.

    Reads `doc_id`, `piece` and `length`, and passes all other columns through. Every row gets its
    own slot, including duplicates, and empty input gives empty output. Raises InputError if a length
    is null or outside the range 1 to `capacity`.
    """
    df = chunks_df.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    df, metrics = materialize_with_metrics(df, unfit=F.count_if(~is_valid_length))
    if metrics["unfit"]:
        raise InputError(
            f"{metrics['unfit']} pieces are not 1 to {capacity} tokens long"
        )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.groupBy("length").count().collect():
        histogram[length] = count
    slots_df = df.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram))
    )

    # Rank each length in independent hash buckets to avoid skew. Bucket count and size both grow
    # with the square root of the row count, so even full-length chunks never overload a task.
    bucket_counts_json = json.dumps((np.sqrt(histogram) // 4 + 1).astype(int).tolist())
    num_buckets = F.from_json(F.lit(bucket_counts_json), "array<long>")[
        F.col("length").cast("int")
    ]
    df = df.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), num_buckets))
    bucket = F.col("bucket")
    ranked_df = running_sum(
        df, ["length"], [bucket, "doc_id", "piece"], bucket, rank=F.lit(1)
    )

    in_slot = (F.col("rank") > F.col("first_rank")) & (
        F.col("rank") <= F.col("end_rank")
    )
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").filter(in_slot)
    sequence_id = F.expr("first_sequence + (rank - first_rank - 1) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank - 1) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, capacity: int
) -> DataFrame:
    """Return a row per sequence: `sequence_id`, packed `ids`, and per-chunk `doc_ids` and `lengths`.

    See `chunk_documents` and `assign_chunks_to_sequences` for how edge cases are handled.
    """
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(docs, encoder, end_id, capacity), capacity
    )
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table from rank ranges to sequence positions, per pattern and chunk length."""
    slots, last_ranks, sequence_id = [], {}, 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank = last_ranks.get(length, 0)
            last_ranks[length] = first_rank + per_sequence * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    last_ranks[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
