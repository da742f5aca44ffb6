"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition starts as one run of digests. Each round shuffles and merges the runs whose ids
differ only in their lowest bits, as in a binomial reduction, until one run remains. A merge keeps
one entry per text, holding its smallest id and its row count. Runs are partitioned across all tasks
by digest, so the root of the tree is as parallel as its leaves. However many duplicates a text has,
a merge receives at most one entry for it from each upstream task.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.errors import InputError
from seatledger.llm.documents import (
    ROW_KEY,
    document_id,
    select_rows_by_key,
    row_key,
    text_or_empty,
)
from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize_with_metrics, release

# Entries merge only if the digest, the length and a second, independent hash all match.
_IDENTITY = ["digest", "length", "witness"]

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded `text`."""
    return F.unhex(F.sha2(text, 256))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z in `text`, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    bits_per_round: int = 3,
    digest: Digest = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row of `docs`.

    Texts are duplicates if they are identical after `lower_ascii`, however long they are; null is
    treated as empty. Each group keeps its smallest id, or its largest with `keep_largest`. A null id
    is kept only if the group has no other, and exactly one row per group is `kept` even when rows
    are identical. Empty input produces empty output. Each round merges 2 ** `bits_per_round` runs
    at a time.

    As a final check, the texts of all merged rows are compared byte for byte. If different texts
    collide on both hashes and their length, this raises InputError rather than dropping one.
    """
    return _mark_duplicates(docs, keep_largest, bits_per_round, digest).drop(*ROW_KEY)


def drop_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, bits_per_round: int = 3
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns."""
    return select_rows_by_key(
        docs,
        _mark_duplicates(docs, keep_largest, bits_per_round, sha256).filter("kept"),
    )


def merge_runs(entries: DataFrame, runs: int, bits_per_round: int) -> DataFrame:
    """Merge the `entries` of runs 0 to `runs` - 1 into a single run."""
    if bits_per_round < 1:
        raise ValueError("bits_per_round must be at least 1")
    for _ in range(0, max(1, (runs - 1).bit_length()), bits_per_round):
        # Taking the min of a struct makes Spark use sort-based aggregation instead of hash
        # aggregation on both sides of the shuffle.
        entries = entries.groupBy(
            *_IDENTITY, F.shiftright("run", bits_per_round).alias("run")
        ).agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
    return entries.drop("run")


def _mark_duplicates(
    docs: DataFrame, keep_largest: bool, bits_per_round: int, digest: Digest
) -> DataFrame:
    texts = docs.select(document_id(), *row_key(), text_or_empty().alias("text"))
    digests = texts.withColumn("text", lower_ascii(F.col("text"))).select(
        "doc_id",
        *ROW_KEY,
        digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("length"),
        F.xxhash64("text").alias("witness"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed_docs, run_metrics = materialize_with_metrics(digests, last_run=F.max("run"))

    # Bitwise NOT reverses the order of ids, so the smallest sort key is the largest id.
    sort_key = F.bitwise_not("doc_id") if keep_largest else F.col("doc_id")
    priority = F.struct(
        sort_key.isNull().alias("unnamed"), sort_key.alias("id"), "row", "doc_id"
    )
    entries = hashed_docs.select(
        *_IDENTITY, "run", priority.alias("keeper"), F.lit(1).alias("group_size")
    )
    merged = merge_runs(entries, (run_metrics["last_run"] or 0) + 1, bits_per_round)

    marked = lookup(hashed_docs, merged, _IDENTITY).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "digest",
        *ROW_KEY,
    )
    has_duplicates = F.col("group_size") > 1
    marked, group_metrics = materialize_with_metrics(
        marked, groups=F.count_if(has_duplicates & F.col("kept"))
    )
    release(hashed_docs)
    _check_hash_collisions(
        texts, marked.filter(has_duplicates), group_metrics["groups"]
    )
    return marked


def _check_hash_collisions(texts: DataFrame, copies: DataFrame, groups: int) -> None:
    """Check for one distinct text per group. Equal texts share a group, so extras imply a collision."""
    duplicate_texts = texts.join(copies.select(*ROW_KEY), ROW_KEY, "left_semi")
    if duplicate_texts.select(lower_ascii(F.col("text"))).distinct().count() != groups:
        raise InputError(
            "different texts share a digest, or the documents changed meanwhile"
        )
