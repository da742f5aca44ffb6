"""Word splitting for text batches, and caching of per-word results."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatledger.llm.batches import binary_array, flatten_bytes

MEMO_WORDS = 1_000_000
MAX_CACHE_BYTES = 64 << 20

_BYTES = np.arange(256)
ASCII_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
# Leading bytes of UTF-8 characters that cannot be whitespace.
_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split `texts` losslessly into words, and return the words and each text's word offsets.

    Splits occur before a space followed by a visible character, and before a period or comma that
    follows an ASCII letter. Common BPE pre-tokenization patterns never match across either.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return split_words_at(
        data,
        offsets,
        spaces[_VISIBLE[data[spaces + 1]]],
        punct[ASCII_LETTER[data[punct]]] + 1,
    )


def split_words_at(
    data: np.ndarray, offsets: np.ndarray, *split_points: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at the given byte positions, returning the same format as `split_words`."""
    is_start = np.zeros(len(data) + 1, bool)
    for positions in (offsets, *split_points):
        is_start[positions] = True
    starts = np.flatnonzero(is_start)
    return binary_array(data, starts), np.searchsorted(starts, offsets)


def join_words(words: pa.Array, word_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the `words` between consecutive `word_offsets`."""
    data, byte_offsets = flatten_bytes(words)
    return binary_array(data, byte_offsets[word_offsets])


class WorkerCacheMixin:
    """Excludes cached properties from pickling, so each worker rebuilds them after a broadcast."""

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(getattr(type(self), name, None), cached_property)
        }


class WordCache:
    """Applies `compute` to arrays of words, caching results for the most frequently used words.

    Between calls the cache holds at most `MEMO_WORDS` words and `MAX_CACHE_BYTES` bytes. Evicted
    words are recomputed on demand.
    """

    def __init__(self, compute: Callable[[pa.BinaryArray], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        batch = words.dictionary_encode()
        # Probing the batch with the cached words keeps the hash table small.
        batch_indices = (
            pc.index_in(self._words, value_set=batch.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        slots = np.full(len(batch.dictionary), -1)
        slots[batch_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))

        uncached_words = batch.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[slots] += 1
        results = self._values.take(slots).take(batch.indices)
        self._forget_rare_words()
        return results

    def _forget_rare_words(self) -> None:
        while (
            len(self._uses) > MEMO_WORDS
            or self._words.nbytes + self._values.nbytes > MAX_CACHE_BYTES
        ):
            top_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._values = self._words.take(
                top_indices
            ), self._values.take(top_indices)
            self._uses = (self._uses[top_indices] + 1) // 2
