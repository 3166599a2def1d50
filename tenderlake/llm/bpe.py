"""Byte-level BPE tokenization using speculative greedy matching and verification.

A token sequence is a word's BPE encoding if and only if every token and every adjacent pair encodes to itself
(Berglund and van der Merwe, 2023). The encoder therefore proposes longest-match tokens for all distinct words in a
batch, verifies all pairs with vectorised operations, and falls back to standard BPE only for the words that fail.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which training jobs can memory-map.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tenderlake.llm.batches import (
    Columns,
    map_values,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    unpack_binary,
)
from tenderlake.llm.columns import sanitise_text
from tenderlake.llm.pretokenizer import find_word_bounds
from tenderlake.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")
_NO_MERGE_RANK = np.iinfo(np.int32).max
# A task resets its encoding cache once the cached words exceed this many bytes.
_CACHE_BYTES = 8 * 1024 * 1024
# Vectorised merging is quadratic in word length, so longer words are merged individually.
_SHORT_WORD_BYTES = 64


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    return pack_binary(ids.astype(ID_TYPE, copy=False), offsets)


def _pack_lists(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array(
        [np.array(ids, ID_TYPE).tobytes() for ids in id_lists], pa.large_binary()
    )


class MergeTable:
    """A vocabulary's merge rules, used to validate token pairs in bulk and to encode words."""

    def __init__(self, vocabulary: Vocabulary):
        self._size = len(vocabulary.spellings)
        self._left, self._right, self._results = np.ascontiguousarray(
            vocabulary.merges.T, np.int64
        )
        self._byte_ids, ranks = vocabulary.byte_ids, np.arange(len(self._results))
        self._pairs = pd.Index(self._left * self._size + self._right)
        self._rank_of = dict(zip(self._pairs.tolist(), ranks.tolist(), strict=True))
        self._born = np.full(self._size, -1)
        self._born[self._results] = ranks

        # A token encodes to itself if both of its parts do and no earlier merge crosses the boundary between them.
        self.is_sound = np.ones(self._size, bool)
        invalid_tokens = self._results[~self.compatible(self._left, self._right, ranks)]
        while self.is_sound[invalid_tokens].any():
            self.is_sound[invalid_tokens] = False
            invalid_tokens = self._results[
                ~(self.is_sound[self._left] & self.is_sound[self._right])
            ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        Repeatedly splits whichever token was merged last. The two tokens then adjacent at the boundary must not have
        a merge that precedes the one just undone. On equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            last_rank = np.maximum(self._born[left], self._born[right])
            is_active = ~crosses_boundary & (last_rank >= 0)
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            last_rank = last_rank[is_active]
            on_right = self._born[right] == last_rank
            left = np.where(on_right, left, self._right[last_rank])
            right = np.where(on_right, self._left[last_rank], right)
            rank_limit = last_rank + on_right
        return is_compatible

    def apply_to_many(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply exact BPE to short words, one merge per word per iteration. Return the tokens and per-word offsets."""
        merged = self._byte_ids[data]
        is_token = np.ones(len(data), bool)
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        ranks = np.where(
            is_last, _NO_MERGE_RANK, self._ranks(merged, np.roll(merged, -1))
        )
        while len(lengths):
            next_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths_to_offsets(lengths)[:-1]
            )
            is_active = next_merges >> 32 < _NO_MERGE_RANK
            left_indices = next_merges[is_active] & 0xFFFFFFFF
            merge_positions = positions[left_indices]
            keep_mask = np.repeat(is_active, lengths)
            merged[merge_positions] = self._results[ranks[left_indices]]
            is_last[merge_positions] = is_last[positions[left_indices + 1]]
            is_token[positions[left_indices + 1]] = keep_mask[left_indices + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[is_active] - 1
            left_indices = np.searchsorted(positions, merge_positions)
            for indices in (left_indices - 1, left_indices):
                left = positions[indices]
                right = positions.take(indices + 1, mode="wrap")
                ranks[indices] = np.where(
                    is_last[left],
                    _NO_MERGE_RANK,
                    self._ranks(merged[left], merged[right]),
                )
        return merged[is_token], lengths_to_offsets(is_token)[offsets]

    def apply_to_one(self, word: bytes) -> list[int]:
        """Apply exact BPE to a word of any length in O(n log n), using a heap over a linked list."""
        vocab_size = self._size
        get_rank = self._rank_of.get
        tokens: list[int | None] = self._byte_ids[
            np.frombuffer(word, np.uint8)
        ].tolist()
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        ranks = [
            get_rank(left * vocab_size + right) for left, right in pairwise(tokens)
        ] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._results[rank]), None
            ranks[pos] = ranks[right_pos] = None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = rank = get_rank(
                        tokens[left] * vocab_size + tokens[next_pos[left]]
                    )
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]


class Encoder:
    """Encodes batches of texts within one task. Lookup tables are built lazily, so it is cheap to serialise."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array(self._vocabulary.added, pa.large_binary())
        self._encodings = _pack_lists(
            [token] for token in self._vocabulary.added.values()
        )

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(self._vocabulary)

    @cached_property
    def _trie(self) -> pd.Index:
        return pd.Index(self._vocabulary.trie_edges)

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens of all words and the per-word token offsets."""
        longest = np.zeros(len(data), np.int64)
        match_ends = np.zeros(len(data), np.int64)
        starts = np.arange(len(data))
        cursors = starts
        ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            edges = self._trie.get_indexer(256 * nodes + data[cursors])
            cursors = cursors + 1
            tokens = self._vocabulary.trie_tokens[edges]
            is_match = (edges >= 0) & (tokens >= 0)
            longest[starts[is_match]], match_ends[starts[is_match]] = (
                tokens[is_match],
                cursors[is_match],
            )
            active = np.flatnonzero((edges >= 0) & (cursors < ends))
            starts = starts[active]
            cursors = cursors[active]
            ends = ends[active]
            nodes = edges[active] + 1

        # Each token points to the next, so pointer jumping finds all token starts in a logarithmic number of steps.
        is_token_start = np.zeros(len(data) + 1, bool)
        jumps = np.append(match_ends, len(data))
        is_token_start[offsets] = True
        while not is_token_start[reached := jumps[is_token_start]].all():
            is_token_start[reached], jumps = True, jumps[jumps]
        return longest[is_token_start[:-1]], lengths_to_offsets(is_token_start)[offsets]

    def verify(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose tokens match their BPE encoding."""
        word_indices = offsets_to_parent_indices(offsets)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_valid = self._merges.is_sound[tokens]
        is_valid[pair_starts] &= self._merges.compatible(
            tokens[pair_starts], tokens[pair_starts + 1]
        )
        return np.logical_and.reduceat(is_valid, offsets[:-1])

    def _learn(self, words: pa.Array) -> None:
        """Encode the words and add them to the cache."""
        tokens, offsets = self.propose(*unpack_binary(words))
        is_valid = self.verify(tokens, offsets)
        is_short = pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES
        short_words = words.filter(~is_valid & is_short)
        long_words = words.filter(~is_valid & ~is_short)
        encodings = [
            pack_ids(tokens, offsets).filter(is_valid),
            pack_ids(*self._merges.apply_to_many(*unpack_binary(short_words))),
            _pack_lists(map(self._merges.apply_to_one, long_words.to_pylist())),
        ]
        self._words = pa.concat_arrays(
            [self._words, words.filter(is_valid), short_words, long_words]
        )
        self._encodings = pa.concat_arrays([self._encodings, *encodings])

    def _encodings_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(distinct_words), -1)

        def fill_cache_indices(start: int) -> None:
            matches = (
                pc.index_in(self._words[start:], distinct_words)
                .fill_null(-1)
                .to_numpy()
            )
            cache_indices[matches[matches >= 0]] = start + np.flatnonzero(matches >= 0)

        fill_cache_indices(0)
        num_cached = len(self._words)
        self._learn(distinct_words.filter(cache_indices < 0))
        fill_cache_indices(num_cached)
        return self._encodings.take(cache_indices)

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find word boundaries. Each added token is one word, and the text on either side is split separately."""
        added_tokens = sorted(self._vocabulary.added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, added_tokens)) or b"(?!)")
        matches = [
            match.span()
            for span in pairwise(offsets.tolist())
            for match in pattern.finditer(data.data, *span)
        ]
        added_bounds = np.array(matches, np.int64).ravel()
        bounds = find_word_bounds(
            data, np.concatenate([offsets, added_bounds]), self._vocabulary.classes
        )
        if matches:
            bounds = np.union1d(
                bounds[np.searchsorted(added_bounds, bounds) % 2 == 0], added_bounds
            )
        return bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts and the per-text offsets. Texts must not be null."""
        data, offsets = unpack_binary(texts)
        bounds = self._word_bounds(data, offsets)
        words = pack_binary(data, bounds).dictionary_encode()
        ids, word_offsets = unpack_binary(
            self._encodings_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(bounds, offsets)] // ID_TYPE.itemsize,
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each full ``text`` into ``ids`` and ``n_tokens``, without a shuffle.

    No special tokens are inserted, but one that appears literally in a text is encoded as that token. Null text
    produces no ids.
    """
    encoder = Encoder(vocabulary)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = encoder.encode(texts)
        return pack_ids(ids, offsets), np.diff(offsets)

    return map_values(
        docs, sanitise_text("text"), encode, "ids binary, n_tokens long", keep
    )


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = pa.concat_arrays(
        [vocabulary.spellings, pa.array([b""], pa.large_binary())]
    )

    def decode(values: pa.Array) -> Columns:
        data, offsets = unpack_binary(values)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("ids must hold whole 32-bit integers")
        text_bytes, token_offsets = unpack_binary(
            token_bytes.take(np.minimum(data.view(ID_TYPE), len(token_bytes) - 1))
        )
        bounds = token_offsets[offsets // ID_TYPE.itemsize].tolist()
        return (
            [
                str(text_bytes.data[start:end], "utf-8", "replace")
                for start, end in pairwise(bounds)
            ],
        )

    return map_values(
        encoded, coalesce("ids", lit(b"")), decode, "decoded string", keep
    )
