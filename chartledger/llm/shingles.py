"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chartledger.llm.batches import byte_strings, offsets

# 2**64 divided by the golden ratio: the usual odd multiplier for mixing bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words, and the texts' `offsets` into that array.

    Words are split on ASCII whitespace. Each distinct word in the batch is hashed once.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings(encoded.dictionary)), np.uint64
    )
    return (
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of `window_size` hashes."""
    window_hashes = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for shift in range(window_size):
        window_hashes += hashes[shift : shift + len(window_hashes)]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted, signed hashes.

    A shorter text yields a single shingle of all its words; a text without words yields none.
    """
    hashes, text_offsets = word_hashes(texts)
    # Padding keeps shingles from spanning two texts and completes the shingle of a short text.
    shingles = rolling_hashes(
        np.insert(hashes, np.repeat(text_offsets[1:], shingle_size - 1), 0),
        shingle_size,
    )
    starts = text_offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    word_counts = np.diff(text_offsets)
    stops = starts + np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return [
        _distinct(shingles[start:stop].view(np.int64))
        for start, stop in zip(starts, stops)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than `np.unique`, which builds a hash table."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
