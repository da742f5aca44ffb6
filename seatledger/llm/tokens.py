"""Tokenization with the `tokenizers` library.

In DataFrames, long sequences of token ids are packed into a binary column as little-endian unsigned
32-bit integers, so Spark copies them as one block instead of element by element.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from seatledger.llm.batches import (
    Columns,
    add_columns,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from seatledger.llm.words import WorkerCacheMixin, WordCache, join_words, split_words

PACKED_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256


class TextEncoder(WorkerCacheMixin):
    """Encodes batches of text using the tokenizer file at `path`. Designed to be broadcast.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    With `wordwise`, each distinct word is encoded once, which is several times faster. The ids are
    the same only if the tokenizer always splits where `split_words` does and adds no prefix.
    """

    def __init__(self, path: str | Path, wordwise: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._wordwise = wordwise

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of `texts`, with `end_id` after each text, and the offsets."""
        if self._wordwise:
            words, bounds = split_words(texts)
            packed = join_words(self._memo(words), bounds)
        else:
            packed = self._encode_each(texts, per_call=1)
        data, offsets = flatten_bytes(packed)
        offsets //= PACKED_ID_DTYPE.itemsize
        ids = np.insert(data.view(PACKED_ID_DTYPE), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda words: self._encode_each(words, _WORDS_PER_CALL))

    def _encode_each(self, texts: pa.Array, per_call: int) -> pa.BinaryArray:
        chunks = [pa.array([], pa.binary())]
        strings = texts.cast(pa.string())
        for start in range(0, len(strings), per_call):
            batch = (
                strings[start : start + per_call]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                binary_array(
                    np.array(encoded.ids, PACKED_ID_DTYPE), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(chunks)


def unpack_ids(df: DataFrame) -> DataFrame:
    """Replace the packed `ids` column of `df` with `input_ids`, an array of integers."""

    def unpack_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["ids"])
        return [
            list_array(
                data.view(PACKED_ID_DTYPE).astype(np.int64),
                offsets // PACKED_ID_DTYPE.itemsize,
            )
        ]

    return add_columns(df, ["ids"], unpack_batch, "input_ids array<long>").drop("ids")
