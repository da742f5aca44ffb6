"""Near-duplicate detection using SimHash fingerprints joined on Golay-code fuzzy keys.

Only distinct fingerprints are shuffled. Fingerprints that share a key go to the same task, which
verifies their Hamming distance. Each task emits a spanning forest of its matches, so a group of
near duplicates is never expanded into all of its pairs.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seatledger.llm.batches import Columns, map_batches, map_groups
from seatledger.llm.documents import (
    ROW_KEY,
    document_id,
    select_rows_by_key,
    row_key,
    text_bytes,
)
from seatledger.llm.golay import MAX_DISTANCE, fuzzy_keys
from seatledger.llm.groups import find_component_minimum, union_roots
from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize_with_count, materialize, release

SHINGLE_SEED = 42
MAX_BUCKET_ROWS = 4096


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of `text` as a signed 64-bit integer, or zero if it has no words.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts
    as one shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return (
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2)
        .view(np.int64)
        .item()
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `kept` for each row of `docs`.

    Fingerprints match if they differ in at most `max_distance` bits (0 to 3), and `component_id` is
    the smallest id in the connected component. Texts are never truncated. Null and blank texts have
    fingerprint zero, which is matched like any other. A null id is `kept` only if its component has
    no non-null id. Rows with the same id and text get the same result. Empty input returns no rows.
    """
    return _mark_duplicates(docs, shingle_words, max_distance).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns."""
    return select_rows_by_key(
        docs, _mark_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each component of the distinct fingerprints in `node`.

    Keys with more than `bucket_rows` fingerprints are split until their buckets fit. No match is
    lost, no task holds an entire hot key, and most of a hot key's pairs are never compared.
    """

    def generate_keys(batch: pa.RecordBatch) -> Columns:
        fingerprints = batch["node"].to_numpy()
        row_indices, keys = fuzzy_keys(fingerprints)
        return keys, fingerprints[row_indices]

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        return _verify_candidates(
            batch["key"].to_numpy(), batch["node"].to_numpy(), max_distance
        )

    keyed = map_batches(nodes.select("node"), generate_keys, "key long, node long")
    bucket_dfs, materialized_dfs = [], []
    while True:
        hot_keys, n_hot_keys = materialize_with_count(
            _find_hot_keys(keyed, max_distance, bucket_rows)
        )
        materialized_dfs.append(hot_keys)
        if not n_hot_keys:
            break
        bucket_dfs.append(lookup(keyed, hot_keys, ["key"], "left_anti"))
        keyed = materialize(
            _split_hot_keys(lookup(keyed, hot_keys, ["key"], "inner"), max_distance + 1)
        )
        materialized_dfs.append(keyed)

    buckets = reduce(DataFrame.unionByName, bucket_dfs, keyed)
    edges = materialize(
        map_groups(buckets, "key", verify_batch, "a long, b long").distinct()
    )
    release(*materialized_dfs)
    return edges


def _find_hot_keys(keyed: DataFrame, max_distance: int, bucket_rows: int) -> DataFrame:
    """Return each `key` that needs splitting, with a mask of its fingerprints' `varying` bits."""
    varying = F.bit_or("node").bitwiseXOR(F.bit_and("node"))
    key_stats = keyed.groupBy("key").agg(
        F.count("*").alias("rows"), varying.alias("varying")
    )
    is_hot = (F.col("rows") > bucket_rows) & (F.bit_count("varying") > max_distance)
    return key_stats.filter(is_hot).drop("rows")


def _split_hot_keys(hot_rows: DataFrame, n_bands: int) -> DataFrame:
    """Assign the `varying` bits round-robin to `n_bands` bands and key each `node` by every band.

    Fingerprints that differ in fewer than `n_bands` bits agree on at least one band. A new key
    depends only on the bits it fixes, so buckets from different parent keys can merge, and fewer
    bits vary after each split.
    """

    def build_band_masks(batch: pa.RecordBatch) -> Columns:
        remaining_bits = batch["varying"].to_numpy()
        masks = np.tile(~remaining_bits, (n_bands, 1))
        for i in range(64):
            lowest_bit = remaining_bits & -remaining_bits
            masks[i % n_bands] |= lowest_bit
            remaining_bits = remaining_bits ^ lowest_bit
        return masks.ravel(), np.tile(batch["node"].to_numpy(), n_bands)

    banded = map_batches(
        hot_rows.select("node", "varying"), build_band_masks, "fixed long, node long"
    )
    key = F.xxhash64("fixed", F.col("node").bitwiseAND(F.col("fixed")))
    return banded.select(key.alias("key"), "node").distinct()


def _mark_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive and max_distance 0 to {MAX_DISTANCE}"
        )

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return *batch.drop_columns("text").columns, fingerprints

    texts = docs.select(document_id(), *row_key(), text_bytes())
    schema = "doc_id long, id_hash long, text_hash long, node long"
    hashed_docs = materialize(map_batches(texts, compute_fingerprints, schema))
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = materialize(hashed_docs.groupBy("node").agg(F.min(member).alias("member")))
    edges = link_fingerprints(nodes, max_distance)
    components = find_component_minimum(nodes, edges)
    release(nodes, edges)
    return lookup(hashed_docs, components, ["node"]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("smallest.doc_id").alias("component_id"),
        (member == F.col("smallest")).alias("kept"),
        *ROW_KEY,
    )


def _verify_candidates(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Compare all pairs in each bucket and return edges from each component root to its members."""
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    n_candidates = (
        np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
    )
    rows = np.flatnonzero(n_candidates)
    for offset in range(1, n_candidates.max() + 1):
        rows = rows[n_candidates[rows] >= offset]
        diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        matches = rows[np.bitwise_count(diff_bits) <= max_distance]
        roots = union_roots(roots, node_ids[matches], node_ids[matches + offset])
    is_non_root = roots != np.arange(len(roots))
    return distinct[roots[is_non_root]], distinct[is_non_root]
