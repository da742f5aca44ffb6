"""Exact substring deduplication using suffix arrays over a prefix-free parse of the corpus.

1. Each text is parsed into phrases. A phrase occurrence is identified by two hashes: one of its
   closing trigger (its `block`), and one of its `context`, which is the phrase plus as much of the
   following parse as is needed to compare any suffix that starts in it.
2. Suffixes can share `min_length` bytes only within a block. Occurrences with the same context are
   equal to that depth and are sorted as one, and a block with a single context needs no sorting.
   The more repetitive the corpus, the less there is to sort.
3. Context bytes are fetched for the remaining blocks. The suffix arrays of the dictionary and the
   parse are combined into corpus suffix order, in which duplicates are adjacent. Blocks too large
   for one task are split first.

Word-level duplicates are found the same way, after encoding each word as a fixed-length hash
code.
"""

import re
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from seatledger.llm.batches import (
    Columns,
    add_columns,
    list_array,
    map_batches,
    map_groups,
    lengths_to_offsets,
)
from seatledger.llm.documents import ROW_KEY, document_id, row_key, text_bytes
from seatledger.llm.prefix_free import (
    HASHED_BYTES,
    SuffixBlocks,
    find_triggers,
    merge_spans,
    trigger_width,
)
from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize, materialize_with_metrics, release

BLOCK_ROWS = 20_000

_KEY_SCHEMA = "id_hash long, text_hash long"
_SPAN_COLUMNS = [*ROW_KEY, "begin", "end"]
_SPANS_TYPE = "array<struct<begin int, end int>>"
_CODE_BYTES = 8
_WORD_PATTERN = re.compile(rb"\S+")

_Spans = list[dict[str, int]]
_TextTransform = Callable[[bytes], bytes]


def remove_duplicate_spans(
    docs: DataFrame,
    min_length: int = 400,
    block_rows: int = BLOCK_ROWS,
    report_words: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row of `docs`.

    A byte is removed if it is part of a UTF-8 substring of `min_length` bytes (8 or more) that also
    occurs at another position, in the same row or another. All occurrences are removed, so duplicate
    rows of at least that length lose all their text. `spans` are the maximal removed ranges as
    half-open byte offsets. Null text is treated as empty, null ids are treated like any other id,
    and empty input returns no rows. Texts are never truncated. `block_rows` limits how much one
    task sorts at once and does not affect the result.

    If `report_words` is set, an extra `word_spans` column holds the byte offsets of duplicate runs
    of that many words, as defined by `deduplicate_substrings`. They do not affect `spans` or `kept`.
    """
    texts = docs.select(*row_key(), document_id(), text_bytes())
    annotated = _with_spans(texts, min_length, block_rows, report_words)
    deduped = _with_deduplicated_text(
        annotated, whole_characters=False, cut_words=False
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        "kept",
        "word_spans",
    )
    return deduped.drop("word_spans") if report_words is None else deduped


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    block_rows: int = BLOCK_ROWS,
    min_words: int | None = None,
) -> DataFrame:
    """Return `docs` with all its columns and `text` deduplicated as in `remove_duplicate_spans`.

    If `min_words` is set, duplicate runs of that many words are also removed, regardless of byte
    length. Words are split on ASCII whitespace, which is removed with them unless it is adjacent to
    a word outside such runs. Byte-level and word-level duplicates are both detected on the input.

    Partially removed characters are dropped entirely. Rows left empty by the removal are dropped;
    rows with no duplicate spans are unchanged.
    """
    # Carry the original row with its text emptied, which still distinguishes null from empty text.
    row = F.struct("*").withField("text", F.substring("text", 1, 0))
    texts = docs.select(*row_key(), text_bytes(), row.alias("row"))
    annotated = _with_spans(texts, min_length, block_rows, min_words)
    deduped = _with_deduplicated_text(annotated, whole_characters=True, cut_words=True)
    retained = deduped.filter(
        (F.size("spans") + F.size("word_spans") == 0) | (F.length("kept") > 0)
    )
    updated_row = F.col("row").withField(
        "text", F.concat("row.text", F.col("kept").cast("string"))
    )
    return retained.select(updated_row.alias("row")).select("row.*")


def _with_spans(
    texts: DataFrame, min_length: int, block_rows: int, min_words: int | None
) -> DataFrame:
    """Add the duplicate `spans` of each text and the duplicate `code_spans` of its word hashes."""
    if min_length < HASHED_BYTES or block_rows < 1:
        raise ValueError(
            f"min_length must be at least {HASHED_BYTES}, and block_rows positive"
        )
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    keyed = texts.select(*ROW_KEY, "text")
    empty_spans = F.array().cast(_SPANS_TYPE)
    annotated = lookup(
        texts, _find_duplicate_spans(keyed, bytes, min_length, block_rows), ROW_KEY
    )
    annotated = annotated.withColumn("spans", F.coalesce("spans", empty_spans))
    if min_words is None:
        return annotated.withColumn("code_spans", empty_spans)
    code_spans = _find_duplicate_spans(
        keyed, _hash_words, min_words * _CODE_BYTES, block_rows
    )
    annotated = lookup(
        annotated, code_spans.withColumnRenamed("spans", "code_spans"), ROW_KEY
    )
    return annotated.withColumn("code_spans", F.coalesce("code_spans", empty_spans))


def _hash_words(text: bytes) -> bytes:
    return b"".join(map(xxh3_64_digest, text.split()))


def _code_spans_to_text_spans(text: bytes, code_spans: _Spans) -> _Spans:
    """Return the maximal spans of `text` whose word hashes lie entirely within `code_spans`."""
    if not code_spans:
        return []
    word_offsets = np.fromiter(
        map(re.Match.span, _WORD_PATTERN.finditer(text)), (np.int32, 2)
    )
    word_offsets[0, 0], word_offsets[-1, 1] = 0, len(text)
    first_words = [-(-span["begin"] // _CODE_BYTES) for span in code_spans]
    last_words = [span["end"] // _CODE_BYTES - 1 for span in code_spans]
    bounds = zip(
        word_offsets[first_words, 0].tolist(), word_offsets[last_words, 1].tolist()
    )
    return [{"begin": begin, "end": end} for begin, end in bounds]


def _find_duplicate_spans(
    texts: DataFrame, transform: _TextTransform, min_length: int, block_rows: int
) -> DataFrame:
    width = trigger_width(min_length)
    depth = min_length - width
    needs_sort = F.col("stands_in") & (F.col("contexts") > 1)
    fits_in_task = F.col("contexts") <= block_rows

    candidates, max_contexts = _filter_candidate_occurrences(
        _parse_contexts(texts, transform, min_length)
    )
    unsorted = materialize(
        _with_context_bytes(candidates.filter(needs_sort), texts, transform, width)
    )
    span_dfs, materialized_dfs = [], [unsorted]
    while True:
        materialized_dfs.append(candidates)
        span_dfs.append(candidates.filter("tied").select(*_SPAN_COLUMNS))
        span_dfs.append(_sort_blocks(unsorted.filter(fits_in_task), depth, min_length))
        if max_contexts <= block_rows:
            break
        candidates, max_contexts = _filter_candidate_occurrences(
            _split_oversized_blocks(unsorted.filter(~fits_in_task), depth, min_length)
        )
        unsorted = candidates.filter(needs_sort)
        depth = depth // 2

    spans_by_doc = (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    )
    spans = materialize(
        map_batches(
            spans_by_doc, _merge_listed_spans, f"{_KEY_SCHEMA}, spans {_SPANS_TYPE}"
        )
    )
    release(*materialized_dfs)
    return spans


def _parse_contexts(
    texts: DataFrame, transform: _TextTransform, min_length: int
) -> DataFrame:
    def parse_batch(batch: pa.RecordBatch) -> Columns:
        parses = [
            _parse_text(transform(text), min_length)
            for text in batch["text"].to_pylist()
        ]
        doc_indices = np.repeat(
            np.arange(len(parses)), [parse.shape[1] for parse in parses]
        )
        return *batch.select(ROW_KEY).take(doc_indices).columns, *np.concatenate(
            parses, axis=1
        )

    schema = f"{_KEY_SCHEMA}, begin int, anchor int, end int, block long, context long"
    return map_batches(texts, parse_batch, schema)


def _parse_text(text: bytes, min_length: int) -> np.ndarray:
    """Return each context's begin, trigger (anchor) and end offsets, block hash and context hash.

    Contexts that repeat within the text, as in a long run of one word, are listed once. The ranges
    they cover are appended as plain spans with anchor -1.
    """
    if len(text) < min_length:
        return np.zeros((5, 0), np.int64)
    width = trigger_width(min_length)
    anchors = find_triggers(text, width)
    begins, ends = np.r_[0, anchors[:-1] + 1], np.minimum(
        anchors + min_length, len(text)
    )
    begins, anchors, ends = np.stack([begins, anchors, ends])[
        :, ends - begins >= min_length
    ]
    hashes = [
        (
            xxh3_64_intdigest(text[anchor : anchor + width]),
            xxh3_64_intdigest(text[begin:end], 1),
        )
        for begin, anchor, end in zip(begins.tolist(), anchors.tolist(), ends.tolist())
    ]
    parse = np.vstack(
        [begins, anchors, ends, np.array(hashes, np.uint64).view(np.int64).T]
    )
    if len(set(hashes)) == len(hashes):
        return parse
    _, first_indices, inverse, counts = np.unique(parse[3:], True, True, True, axis=1)
    is_duplicate = counts[inverse] > 1
    begins, ends = merge_spans(begins[is_duplicate], ends[is_duplicate])
    unset = np.full(len(begins), -1)
    return np.hstack(
        [parse[:, first_indices], np.stack([begins, unset, ends, unset, unset])]
    )


def _filter_candidate_occurrences(occurrences: DataFrame) -> tuple[DataFrame, int]:
    """Return the occurrences that may contain a duplicate, and the maximum contexts per block.

    Adds `tied` (another occurrence has the same context), `stands_in` (this occurrence is the
    context's representative) and `contexts` (the number of distinct contexts in its block).
    """
    occurrences = materialize(occurrences)
    occurrence_id = F.xxhash64(*ROW_KEY, "anchor")
    anchored = occurrences.filter(F.col("anchor") >= 0)
    shared_blocks = (
        anchored.groupBy("block").count().filter(F.col("count") > 1).select("block")
    )
    anchored = materialize(lookup(anchored, shared_blocks, ["block"], "left_semi"))

    contexts = anchored.groupBy("block", "context").agg(
        (F.count("*") > 1).alias("tied"), F.min(occurrence_id).alias("first_place")
    )
    block_sizes = contexts.groupBy("block").agg(F.count("*").alias("contexts"))
    candidates = lookup(
        anchored, lookup(contexts, block_sizes, ["block"]), ["block", "context"]
    )
    candidates = candidates.withColumn(
        "stands_in", occurrence_id == F.col("first_place")
    ).unionByName(
        occurrences.filter(F.col("anchor") < 0).withColumn("tied", F.lit(True)),
        allowMissingColumns=True,
    )
    candidates, metrics = materialize_with_metrics(
        candidates.drop("first_place", "context"), largest=F.max("contexts")
    )
    release(occurrences, anchored)
    return candidates, metrics["largest"] or 0


def _with_context_bytes(
    occurrences: DataFrame, texts: DataFrame, transform: _TextTransform, width: int
) -> DataFrame:
    """Add the bytes before and after each trigger, and the trigger's 128-bit digest as `core`."""
    occurrences_by_doc = occurrences.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("begin", "anchor", "end", "block", "contexts")).alias(
            "wanted"
        )
    )

    def extract_contexts(batch: pa.RecordBatch) -> Columns:
        doc_indices = batch["wanted"].value_parent_indices()
        begins, anchors, ends, blocks, context_counts = (
            batch["wanted"].flatten().flatten()
        )
        documents = list(map(transform, batch["text"].to_pylist()))
        heads, cores, tails = [], [], []
        positions = (
            column.to_numpy().tolist()
            for column in (doc_indices, begins, anchors, ends)
        )
        for doc_index, begin, anchor, end in zip(*positions):
            text = documents[doc_index]
            heads.append(text[begin:anchor])
            cores.append(xxh3_128_digest(text[anchor : anchor + width]))
            tails.append(text[anchor + width : end])
        keys = batch.select(ROW_KEY).take(doc_indices).columns
        return *keys, anchors, blocks, context_counts, heads, cores, tails

    return map_batches(
        texts.dropDuplicates(ROW_KEY).join(occurrences_by_doc, ROW_KEY),
        extract_contexts,
        f"{_KEY_SCHEMA}, anchor int, block long, contexts long, head binary, core binary, tail binary",
    )


def _split_oversized_blocks(
    occurrences: DataFrame, depth: int, min_length: int
) -> DataFrame:
    """Split blocks by replacing each occurrence with up to two that have longer cores.

    A suffix that starts near the core covers the bytes after it, and one that starts far from it
    covers the bytes before it. At depth zero a block has a single context, so splitting terminates.
    """
    next_depth = depth // 2
    n_added = depth - next_depth
    head = F.col("head")
    tail = F.col("tail")
    anchor = F.col("anchor")

    def extend_core(
        side: bytes, added: Column, anchor: Column, head: Column, tail: Column
    ) -> Column:
        core = F.unhex(F.sha2(F.concat("core", F.lit(side), added), 256))
        extended = F.struct(
            anchor.alias("anchor"),
            head.alias("head"),
            core.alias("core"),
            tail.alias("tail"),
        )
        return F.when(
            (F.length(added) == n_added)
            & (F.length(head) + F.length(tail) >= next_depth),
            extended,
        )

    def head_suffix(length: int) -> Column:
        return F.substring(
            head, F.greatest(F.length(head) - length, F.lit(0)) + 1, length
        )

    right = extend_core(
        b">",
        tail.substr(1, n_added),
        anchor,
        head_suffix(next_depth),
        tail.substr(n_added + 1, next_depth),
    )
    head_prefix = F.substring(head, 1, F.length(head) - n_added)
    left = extend_core(
        b"<",
        head_suffix(n_added),
        anchor - n_added,
        head_prefix,
        tail.substr(1, next_depth),
    )
    return occurrences.select(
        *ROW_KEY, F.inline(F.array_compact(F.array(right, left)))
    ).withColumns(
        {
            "begin": anchor - F.length(head),
            "end": anchor + (min_length - next_depth) + F.length(tail),
            "block": F.xxhash64("core"),
            "context": F.xxhash64("head", "core", "tail"),
        }
    )


def _sort_blocks(occurrences: DataFrame, depth: int, min_length: int) -> DataFrame:
    def find_duplicates(batch: pa.RecordBatch) -> Columns:
        core_ids = batch["core"].dictionary_encode().indices.to_numpy()
        nearest, farthest = SuffixBlocks(
            core_ids, batch["head"], batch["tail"], depth
        ).repeated()
        rows = np.flatnonzero(farthest >= 0)
        anchors = batch["anchor"].to_numpy()[rows]
        keys = batch.select(ROW_KEY).take(rows).columns
        return *keys, anchors - farthest[rows], anchors - nearest[rows] + min_length

    projected = occurrences.select(*ROW_KEY, "anchor", "block", "head", "core", "tail")
    return map_groups(
        projected, "block", find_duplicates, f"{_KEY_SCHEMA}, begin int, end int"
    )


def _merge_listed_spans(batch: pa.RecordBatch) -> Columns:
    # Shift each document's offsets into a disjoint range so the whole batch merges in one pass.
    shift = batch["spans"].value_parent_indices().to_numpy().astype(np.int64) << 32
    bounds = batch["spans"].flatten().flatten()
    begins, ends = merge_spans(*(bound.to_numpy() + shift for bound in bounds))
    spans = pa.StructArray.from_arrays(
        [begins.astype(np.int32), ends.astype(np.int32)], ["begin", "end"]
    )
    counts = np.bincount(begins >> 32, minlength=batch.num_rows)
    return *batch.select(ROW_KEY).columns, list_array(spans, lengths_to_offsets(counts))


def _with_deduplicated_text(
    texts: DataFrame, whole_characters: bool, cut_words: bool
) -> DataFrame:
    def remove_spans(text: bytes, spans: _Spans, word_spans: _Spans) -> bytes:
        spans = spans + word_spans if cut_words else spans
        # Sorting begins and ends independently makes the slice between overlapping spans empty.
        begins, ends = (
            sorted(span[field] for span in spans) for field in ("begin", "end")
        )
        segments = [
            text[begin:end] for begin, end in zip([0, *ends], [*begins, len(text)])
        ]
        if spans and whole_characters:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        return b"".join(segments)

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        documents = batch["text"].to_pylist()
        word_spans = list(
            map(_code_spans_to_text_spans, documents, batch["code_spans"].to_pylist())
        )
        return (
            list(map(remove_spans, documents, batch["spans"].to_pylist(), word_spans)),
            word_spans,
        )

    schema = f"kept binary, word_spans {_SPANS_TYPE}"
    return add_columns(
        texts, ["text", "spans", "code_spans"], deduplicate_batch, schema
    )
