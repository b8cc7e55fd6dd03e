"""Term features for the quality classifier.

There are three feature groups: hashed words, byte-class trigrams, and distances between repeated
word bigrams. All are counted over the full text, need no vocabulary and are language-independent.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from chartledger.llm.batches import byte_strings
from chartledger.llm.shingles import rolling_hashes, word_hashes

# ASCII byte classes. Two more classes cover the remaining ASCII (such as symbols) and non-ASCII.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
)
NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 2

NUM_WORD_TERMS = 480
NUM_SHAPE_TERMS = NUM_BYTE_CLASSES**3
NUM_RECURRENCE_TERMS = 32
NUM_TERMS = NUM_WORD_TERMS + NUM_SHAPE_TERMS + NUM_RECURRENCE_TERMS


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency in its group.

    The square root dampens common terms and gives each feature group unit norm regardless of
    text length. A text without words gets a row of zeros.
    """
    hashes, text_offsets = word_hashes(texts)
    word_counts = np.diff(text_offsets)
    feature_groups = [
        _relative_frequencies(
            (hashes % NUM_WORD_TERMS).astype(np.int64), word_counts, NUM_WORD_TERMS
        ),
        _relative_frequencies(*_byte_class_trigrams(texts), NUM_SHAPE_TERMS),
        _relative_frequencies(
            _bigram_repeat_distances(hashes, text_offsets),
            word_counts,
            NUM_RECURRENCE_TERMS,
        ),
    ]
    return np.sqrt(np.hstack(feature_groups)) * (word_counts > 0)[:, None]


def _relative_frequencies(
    terms: np.ndarray, lengths: np.ndarray, num_terms: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(lengths)) * num_terms, lengths) + terms
    counts = np.bincount(flat_indices, minlength=len(lengths) * num_terms).reshape(
        -1, num_terms
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _byte_class_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte-class trigram ending at each byte, and the padded length of each text."""
    class_table = bytearray([NUM_BYTE_CLASSES - 2] * 128 + [NUM_BYTE_CLASSES - 1] * 128)
    for class_id, chars in enumerate(BYTE_CLASSES):
        for byte in chars.encode():
            class_table[byte] = class_id
    padded = [text + b"\n\n" for text in byte_strings(texts.fill_null(""))]
    classes = np.frombuffer(
        b"".join([b"\n\n", *padded]).translate(class_table), np.uint8
    ).astype(np.int16)
    trigrams = (
        classes[:-2] * NUM_BYTE_CLASSES + classes[1:-1]
    ) * NUM_BYTE_CLASSES + classes[2:]
    return trigrams, np.array([len(text) for text in padded], np.int64)


def _bigram_repeat_distances(
    hashes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return each word's log-bucketed distance to the previous same bigram in its text, or 0."""
    word_counts = np.diff(text_offsets)
    salted_hashes = hashes + np.repeat(
        np.arange(len(word_counts), dtype=np.uint64), word_counts
    )
    bigrams = rolling_hashes(salted_hashes, 2)
    order = np.argsort(bigrams, kind="stable")
    is_repeat = bigrams[order[1:]] == bigrams[order[:-1]]
    terms = np.zeros(len(hashes), np.int64)
    terms[order[1:][is_repeat] + 1] = np.log2(np.diff(order)[is_repeat]) // 2 + 1
    return terms
