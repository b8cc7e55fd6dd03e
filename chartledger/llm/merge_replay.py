"""Vectorized byte-pair encoding of a batch of words, by replaying the merges in rank order.

A standard encoder rescans each word for its best pair after every merge. Here all words share one
doubly linked list of tokens, and an inverted index maps each merge to the positions of its pair.
Each merge is applied at all of its positions in one step, and only adjacent pairs are reindexed.
The ids are the same as when encoding each word separately, lowest rank and leftmost pair first.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np

from chartledger.llm.batches import offsets

NONE = -1

# Build the initial index in chunks of this many positions to bound the size of temporary arrays.
INDEX_CHUNK_SIZE = 2**17


class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the merge table derived from them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        # A sentinel that sorts after every pair keeps binary search results in bounds.
        left_ids, right_ids, merged_ids = np.array(
            [*sorted(merges), (self.size, 0, self.size)], np.int64
        ).T
        self._pairs = left_ids << 32 | right_ids
        self._merged = merged_ids.astype(np.int32)
        # Flag tokens that are part of a lower-rank token: creating one can enable an earlier merge.
        self.out_of_order = np.zeros(self.size, bool)
        self.out_of_order[
            np.concatenate(
                [left_ids[left_ids > merged_ids], right_ids[right_ids > merged_ids]]
            )
        ] = True

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken rank file, with a base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `NONE` if the pair has no merge."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NONE)


def encode_words(
    words: Sequence[bytes], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty `words`, returning their concatenated token ids and per-word `offsets`."""
    return _MergeReplay(words, vocabulary).run()


class _MergeReplay:
    """Linked list of tokens indexed by first byte position. A shared sentinel ends every word."""

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._bounds = offsets(lengths)
        starts = self._bounds[:-1]
        self._end = int(self._bounds[-1])

        # A word already in the vocabulary maps to that token, whatever its merges would produce.
        word_ids = np.fromiter(
            (vocabulary.ranks.get(word, NONE) for word in words), np.int32
        )
        self._tokens = np.full(self._end + 1, NONE, np.int32)
        self._tokens[:-1] = vocabulary.byte_ids[
            np.frombuffer(b"".join(words), np.uint8)
        ]
        self._tokens[:-1][np.repeat(word_ids != NONE, lengths)] = NONE
        self._tokens[starts[word_ids != NONE]] = word_ids[word_ids != NONE]

        self._after = np.arange(1, self._end + 2, dtype=np.int32)
        self._before = np.arange(-1, self._end, dtype=np.int32)
        self._after[self._bounds[1:] - 1] = self._before[starts] = self._end

        self._pair_ranks = np.full(self._end + 1, NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for chunk_start in range(0, self._end, INDEX_CHUNK_SIZE):
            self._note_pairs(
                np.arange(chunk_start, min(chunk_start + INDEX_CHUNK_SIZE, self._end))
            )

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._index.pop(rank))
            positions = np.sort(candidates[self._pair_ranks[candidates] == rank])
            if len(positions):
                self._merge(self._ready(positions, rank), rank)
        has_token = self._tokens != NONE
        return self._tokens[has_token], offsets(has_token)[self._bounds]

    def _ready(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the subset of `positions` that can be merged together in this step."""
        if self._vocabulary.out_of_order[rank]:
            word_indices = np.searchsorted(self._bounds, positions, side="right")
            is_deferred = np.concatenate(
                [[False], word_indices[1:] == word_indices[:-1]]
            )
            if is_deferred.any():
                self._list(rank, positions[is_deferred])
            return positions[~is_deferred]
        # Pairs overlap in a run such as "aaaa", so merge only every other one.
        overlaps = np.concatenate(
            [[False], self._after[positions[:-1]] == positions[1:]]
        )
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._pair_ranks[right_positions] = NONE
        self._after[positions] = self._after[right_positions]
        self._before[self._after[positions]] = positions
        prev_positions = self._before[positions]
        needs_reindex = prev_positions != self._end
        needs_reindex[1:] &= prev_positions[1:] != positions[:-1]
        self._note_pairs(np.concatenate([positions, prev_positions[needs_reindex]]))

    def _note_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Their older entries go stale and are skipped."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pair_ranks[positions] = ranks
        entries = np.sort(
            ranks[ranks != NONE].astype(np.int64) << 32 | positions[ranks != NONE]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        group_starts = np.flatnonzero(np.diff(ranks, prepend=NONE))
        for rank, span in zip(
            ranks[group_starts].tolist(), pairwise([*group_starts.tolist(), len(ranks)])
        ):
            self._list(rank, positions[slice(*span)])

    def _list(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._index:
            self._index[rank] = []
            heapq.heappush(self._due, rank)
        self._index[rank].append(positions)
