"""Byte-level BPE encoding and decoding using a table of merge ranks.

Text is split into pre-tokens by `SPLIT_PATTERN`. Within each pre-token, the adjacent pair whose
concatenated bytes have the lowest rank is merged until no ranked pair remains. Ties go to the
leftmost pair. A segment tree over byte positions stores `rank << 32 | position` for the pair
starting at each active position, so the root is always the next merge. Each merge updates three
leaves in logarithmic time, so an n-byte pre-token takes O(n log n) even on repetitive input.
"""

from array import array
from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    list_array,
    map_batches,
    lengths_to_offsets,
)
from seatledger.llm.documents import document_id, text_bytes
from seatledger.llm.words import WorkerCacheMixin, WordCache, join_words, split_words

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_RANK = 2**31 - 1
_NO_PAIR = _NO_RANK << 32
_POSITION_MASK = 2**32 - 1
# Vectorize across same-size trees only when there are enough to amortize the NumPy call overhead.
_MIN_VECTORIZED_WORDS = 24
_MAX_VECTORIZED_LEAVES = 1 << 17


class ByteBpe(WorkerCacheMixin):
    """Batch BPE tokenizer, designed to be broadcast. The `ranks` also serve as token ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(pairs, dtype=np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_RANK])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_offsets = split_words(texts)
        data, offsets = flatten_bytes(join_words(self._memo(words), word_offsets))
        return list_array(data.view(np.int32), offsets // 4)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Raise ValueError for out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        return join_words(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        matches = list(map(SPLIT_PATTERN.findall, strings))
        pretokens = pa.array(list(chain.from_iterable(matches)), pa.string()).cast(
            pa.binary()
        )
        data, offsets = flatten_bytes(pretokens)
        starts, lengths = offsets[:-1], np.diff(offsets)

        # `ids` stores each token's id at its first byte and -1 elsewhere. Pre-tokens that are
        # already in the vocabulary skip merging.
        vocab_ids = (
            pc.index_in(pretokens, value_set=self._tokens).fill_null(-1).to_numpy()
        )
        ids = np.where(np.repeat(vocab_ids >= 0, lengths), -1, self._byte_ids[data])
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        heights = np.where(vocab_ids >= 0, 0, np.frexp(lengths - 1)[1])
        for height in np.unique(heights[heights > 0]).tolist():
            indices = np.flatnonzero(heights == height)
            for chunk in np.array_split(
                indices, -(-(len(indices) << height) // _MAX_VECTORIZED_LEAVES)
            ):
                if len(chunk) >= _MIN_VECTORIZED_WORDS:
                    self._merge_in_step(ids, starts[chunk], lengths[chunk], height)
                else:
                    for index in chunk:
                        self._merge_one(
                            ids[offsets[index] : offsets[index + 1]], height
                        )
        token_starts = np.flatnonzero(ids >= 0)
        word_starts = offsets[lengths_to_offsets(list(map(len, matches)))]
        return binary_array(
            ids[token_starts].astype(np.int32),
            np.searchsorted(token_starts, word_starts),
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pair_indices = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return self._pair_ranks[pair_indices] << 32 | positions

    def _plant(self, ids: np.ndarray) -> np.ndarray:
        """Build a segment tree per row of `ids`. Node 1 is the root; k has children 2k, 2k + 1."""
        levels = [self._leaves(ids[:, :-1], ids[:, 1:], np.arange(ids.shape[1] - 1))]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        return np.hstack([levels[0], *levels])

    def _merge_one(self, pretoken_ids: np.ndarray, height: int) -> None:
        size = 1 << height
        get_rank = self._rank_of_pair.get
        padded = np.pad(
            pretoken_ids, (0, size + 1 - len(pretoken_ids)), constant_values=-1
        )
        ids = array("q", padded.tobytes())
        tree = array("q", self._plant(padded[None]).tobytes())
        next_pos = array("q", range(1, size + 2))
        prev_pos = array("q", range(-1, size))

        def update_leaf(position: int, value: int) -> None:
            node = size + position
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> 32, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_leaf(right, _NO_PAIR)
            for pos in (left, max(prev_pos[left], 0)):
                update_leaf(
                    pos,
                    get_rank(ids[pos] << 32 | ids[next_pos[pos]], _NO_RANK) << 32 | pos,
                )
        pretoken_ids[:] = ids[: len(pretoken_ids)]

    def _merge_in_step(
        self, all_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, height: int
    ) -> None:
        """Run a vectorized `_merge_one`: each pass applies one merge to every unfinished tree."""
        size, rows = 1 << height, np.arange(len(starts))
        valid_mask = np.arange(size + 1) < lengths[:, None]
        source_indices = (starts[:, None] + np.arange(size + 1))[valid_mask]
        padded = np.full(valid_mask.shape, -1)
        padded[valid_mask] = all_ids[source_indices]
        ids = padded.ravel()
        tree = self._plant(padded).ravel()
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1

        while len(rows := rows[tree[rows * 2 * size + 1] < _NO_PAIR]):
            tree_start = rows * 2 * size
            row_start = rows * (size + 1)
            root = tree[tree_start + 1]
            left = row_start + (root & _POSITION_MASK)
            right = next_pos[left]
            ids[left], ids[right] = root >> 32, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

            changed = np.stack([right, left, np.maximum(prev_pos[left], row_start)])
            node = size + changed - row_start
            tree[tree_start + node] = self._leaves(
                ids[changed], ids[next_pos[changed]], node - size
            )
            for _ in range(height):
                min_value = np.minimum(
                    tree[tree_start + node], tree[tree_start + (node ^ 1)]
                )
                node >>= 1
                tree[tree_start + node] = min_value
        all_ids[source_indices] = padded[valid_mask]


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full text of each row without a shuffle, returning `doc_id` and token `ids`.

    Special tokens are not recognized. Null and empty texts produce no tokens, null document ids and
    duplicate rows are preserved, and empty input produces empty output. With `round_trip`, the ids
    are also decoded in the same pass into the binary column `decoded`.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_bpe.value.encode(batch["text"])
        return (
            batch["doc_id"],
            ids,
            *([broadcast_bpe.value.decode(ids)] if round_trip else []),
        )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return map_batches(docs.select(document_id(), text_bytes()), encode_batch, schema)


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded`. A null list yields no bytes.

    The output is binary because a token boundary can fall inside a multibyte character. A null or
    out-of-vocabulary token id fails the job.
    """
    broadcast_bpe = encoded.sparkSession.sparkContext.broadcast(bpe)
    return map_batches(
        encoded.select(document_id(), F.col("ids").cast("array<int>")),
        lambda batch: (batch["doc_id"], broadcast_bpe.value.decode(batch["ids"])),
        "doc_id long, decoded binary",
    )
