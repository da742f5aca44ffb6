"""Prefix-free parsing of a single text, and suffix sorting for blocks of parsed text.

Based on Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-free parsing for building big
BWTs" (2019). A phrase spans from one trigger to the end of the next. Phrase suffixes that end in
their only trigger form a prefix-free set, so corpus suffixes are ordered by their phrase suffixes,
with ties broken by the parse suffixes that follow.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatledger.llm.batches import sliding_uint64, flatten_bytes

HASHED_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def trigger_width(min_length: int) -> int:
    """Return the largest width that guarantees a trigger in every string of `min_length` bytes."""
    return (min_length + HASHED_BYTES) // 2


def find_triggers(text: bytes, width: int) -> np.ndarray:
    """Return the start offsets of the triggers in `text`.

    A window of `width` bytes is a trigger if its minimum rolling hash is at its start or its end
    (Edgar's closed syncmers). Like the usual hash-modulo-p test, this depends only on the window.
    It also bounds the phrase length for any input, including periodic text.
    """
    if len(text) < width:
        return np.zeros(0, np.int64)
    ngrams = sliding_uint64(np.frombuffer(text, np.uint8))[
        : len(text) - HASHED_BYTES + 1
    ]
    hashes = (ngrams * _MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    span = width - HASHED_BYTES + 1
    window_min, covered = hashes, 1
    while covered < span:
        step = min(covered, span - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered = covered + step
    return np.flatnonzero(
        (window_min == hashes[: len(window_min)]) | (window_min == hashes[span - 1 :])
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.r_[True, gaps]], ends[np.r_[gaps, True]]


class SuffixBlocks:
    """Suffixes that start in a set of phrases, grouped into blocks by the closing trigger.

    Row i is one occurrence of a phrase: `heads[i]` holds its bytes before the closing trigger, and
    `tails[i]` holds the text of the parse that follows it. Both are at most `depth` bytes long.
    """

    def __init__(
        self, blocks: np.ndarray, heads: pa.Array, tails: pa.Array, depth: int
    ) -> None:
        self.depth = depth
        # Phrases are prefix-free, so parse suffixes sort in the same order as the text they encode.
        table = pa.table({"block": blocks, "tail": tails})
        order = pc.sort_indices(table, [("block", "ascending"), ("tail", "ascending")])
        self.parse_array = order.to_numpy().astype(np.int64)
        self.parse_lcp = _compute_lcp_array(tails.take(order), depth)

        encoded_heads = heads.take(order).dictionary_encode()
        block_idx = np.unique(blocks[self.parse_array], return_inverse=True)[1]
        phrase_keys = block_idx * len(blocks) + encoded_heads.indices.to_numpy()
        phrase_keys, self._phrase = np.unique(phrase_keys, return_inverse=True)
        self._block = phrase_keys // len(blocks)
        self._dictionary = encoded_heads.dictionary.take(phrase_keys % len(blocks))

    def dictionary_ranks(self) -> Iterator[np.ndarray]:
        """Yield the dictionary's inverse suffix array at each distance from the trigger, from 0 up.

        Equal suffixes share a rank, and phrases that are too short get -1. Each level is induced
        from the previous level and the preceding byte.
        """
        data, offsets = flatten_bytes(self._dictionary)
        lengths, ranks = np.diff(offsets), self._block
        yield ranks
        for distance in range(1, lengths.max() + 1):
            active = np.flatnonzero(lengths >= distance)
            keys = (
                data[offsets[active + 1] - distance].astype(np.int64) * len(ranks)
                + ranks[active]
            )
            ranks = np.full(len(lengths), -1)
            ranks[active] = np.unique(keys, return_inverse=True)[1]
            yield ranks

    def corpus_order(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `parse_array` positions in corpus suffix order, with ranks, per trigger distance."""
        for phrase_ranks in self.dictionary_ranks():
            ranks = phrase_ranks[self._phrase]
            positions = np.flatnonzero(ranks >= 0)
            positions = positions[np.argsort(ranks[positions], kind="stable")]
            yield positions, ranks[positions]

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's min and max distance from the trigger at which a repeat starts, or -1.

        A repeat is the trigger plus `depth` more bytes, shared with a neighbour in corpus suffix
        order.
        """
        min_distance, max_distance = np.full((2, len(self.parse_array)), -1)
        for distance, (positions, ranks) in enumerate(self.corpus_order()):
            lcp_interval = np.cumsum(self.parse_lcp < self.depth - distance)[positions]
            matches = np.flatnonzero(
                (ranks[1:] == ranks[:-1]) & (lcp_interval[1:] == lcp_interval[:-1])
            )
            rows = self.parse_array[positions[np.r_[matches, matches + 1]]]
            min_distance[rows[max_distance[rows] < 0]] = distance
            max_distance[rows] = distance
        return min_distance, max_distance


def _compute_lcp_array(strings: pa.Array, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each string and its predecessor."""
    data, offsets = flatten_bytes(strings)
    mask = np.arange(depth + 1) < np.diff(offsets)[:, None]
    padded = np.zeros(mask.shape, np.uint8)
    padded[mask] = data
    matches = (padded[1:] == padded[:-1]) & mask[1:] & mask[:-1]
    return np.r_[0, matches.argmin(axis=1)]
