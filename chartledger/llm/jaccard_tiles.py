"""Executor side of the Jaccard join: candidate filtering and verification in one bounded tile."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from chartledger.llm.batches import from_lists

LINK_COLUMNS = "a long, b long, shared long, combined long"

# Parity sketch width, in bits per shingle of the tile's average set.
PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, stored as a fraction to avoid rounding errors."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_shared(self, size: int) -> int:
        """Return the minimum overlap required to match a set of `size` shingles."""
        return -(-size * self.numerator // self.denominator)

    def prefix_size(self, size: int) -> int:
        """Return the prefix length that guarantees an overlap with every similar set."""
        return size - self.least_shared(size) + 1

    def prefix_size_sql(self, size_col: str) -> str:
        """Return the SQL expression for `prefix_size` applied to a column."""
        return f"({size_col} * {self.denominator - self.numerator} DIV {self.denominator} + 1)"


class Tile:
    """Sets that share rare shingles, to be compared within one block or across two blocks.

    `rows` contains `set_id`, the sorted `shingles`, the rarest-first `prefix`, the source `block`,
    and a `component` label shared by sets already known to be connected.
    """

    def __init__(self, rows: pa.Table, threshold: JaccardThreshold):
        shingles, set_offsets = from_lists(rows["shingles"])
        order = np.argsort(np.diff(set_offsets))
        prefixes, prefix_offsets = from_lists(rows["prefix"])
        self._threshold = threshold
        self._sizes = np.diff(set_offsets)[order]
        self._sets = [
            shingles[set_offsets[row] : set_offsets[row + 1]] for row in order
        ]
        self._rarest = [
            prefixes[prefix_offsets[row] : prefix_offsets[row + 1]] for row in order
        ]
        self._ids, self._blocks, self._components = (
            rows[name].to_numpy()[order] for name in ("set_id", "block", "component")
        )

    def all_links(self) -> pa.Table:
        """Return all pairs of similar sets."""
        results = (
            self._link(i, j) for i, candidates in self._candidates() for j in candidates
        )
        return _link_table([link for link in results if link])

    def spanning_links(self) -> pa.Table:
        """Return a spanning forest of `all_links`, treating known components as single nodes."""
        links, components = [], self._components.copy()
        for i, candidates in self._candidates():
            while len(
                candidates := candidates[components[candidates] != components[i]]
            ):
                if link := self._link(i, candidates[0]):
                    links.append(link)
                    components[components == components[i]] = components[candidates[0]]
                candidates = candidates[1:]
        return _link_table(links)

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with the earlier sets that share a prefix shingle under every ordering.

        Each inverted index maps a shingle to an integer bitmask of the sets containing it, so the
        filters intersect with a bitwise AND. Candidates must also pass a Hamming distance check
        on their parity sketches.
        """
        indexes = [defaultdict(int) for _ in self._prefixes(0)]
        parities = self._parities()
        is_single_block = self._blocks.min() == self._blocks.max()
        for i, size in enumerate(self._sizes.tolist()):
            bit = 1 << i
            num_too_small = int(
                np.searchsorted(self._sizes, self._threshold.least_shared(size))
            )
            candidate_mask = bit - (1 << num_too_small)
            for index, prefix in zip(indexes, self._prefixes(i)):
                overlap_mask = 0
                for shingle in prefix.tolist():
                    overlap_mask |= index[shingle]
                    index[shingle] |= bit
                candidate_mask &= overlap_mask
            if candidate_mask:
                candidates = _set_bit_indices(candidate_mask)
                candidates = candidates[
                    is_single_block | (self._blocks[candidates] != self._blocks[i])
                ]
                distances = np.bitwise_count(parities[candidates] ^ parities[i]).sum(
                    1, dtype=np.int64
                )
                size_sums = self._sizes[candidates] + size
                yield i, candidates[
                    size_sums - distances
                    >= self._threshold.least_shared(size_sums + distances)
                ]

    def _prefixes(self, i: int) -> tuple[np.ndarray, ...]:
        """Return a set's prefix per global ordering: rarest first, ascending and descending hash."""
        shingles = self._sets[i]
        prefix_size = self._threshold.prefix_size(len(shingles))
        return self._rarest[i], shingles[:prefix_size], shingles[-prefix_size:]

    def _parities(self) -> np.ndarray:
        """Build a parity sketch for each set.

        Each shingle flips one bit, so the Hamming distance between two sketches is a lower bound
        on the size of the sets' symmetric difference.
        """
        width = 64 * (int(self._sizes.mean()) * PARITY_BITS_PER_SHINGLE // 64 + 1)
        flip_counts = (
            np.bincount(shingles % width, minlength=width) for shingles in self._sets
        )
        return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(
            np.uint64
        )

    def _link(self, i: int, j: int) -> tuple[int, int, int, int] | None:
        """Compare two full sets and return a `LINK_COLUMNS` row, or None if below the threshold."""
        intersection_size = len(
            np.intersect1d(self._sets[i], self._sets[j], assume_unique=True)
        )
        union_size = int(self._sizes[i] + self._sizes[j]) - intersection_size
        if intersection_size < self._threshold.least_shared(union_size):
            return None
        return self._ids[j], self._ids[i], intersection_size, union_size


def _set_bit_indices(mask: int) -> np.ndarray:
    mask_bytes = np.frombuffer(
        mask.to_bytes(mask.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(mask_bytes, bitorder="little"))


def _link_table(links: list[tuple[int, int, int, int]]) -> pa.Table:
    columns = np.array(links, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["a", "b", "shared", "combined"])
