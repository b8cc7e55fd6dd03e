"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

Each task processes its partition one shard at a time: it deduplicates the words, applies the BPE
merges to the distinct words (see `merge_replay`), and encodes each text by lookup. A word is merged
only once per shard regardless of its frequency, and neither words nor ids are ever shuffled.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    SLICE_BYTES,
    limit_batch_size,
    byte_strings,
    from_lists,
    offsets,
    expand_ranges,
    release_memory,
    slices_by_size,
    slices_by_text_bytes,
    rebatch_texts,
    to_list_array,
)
from chartledger.llm.columns import pack_row, unpack_row
from chartledger.llm.merge_replay import Vocabulary, encode_words

# GPT-2 pre-tokenization pattern. Splits a text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
WHITE_SPACE_STARTS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Limit on the text whose words are deduplicated and merged together. Shards never span batches.
SHARD_BYTES = 6 * 2**20

# Packed ids are little-endian uint32, the format that training data loaders memory-map.
PACKED_ID = np.dtype("<u4")


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary and split pattern. `reserved` special tokens get the ids after the vocabulary.

    Encoding never emits a reserved id: special tokens in the input are treated as ordinary text.
    """

    vocabulary: Vocabulary
    pattern: str = SPLIT_PATTERN
    reserved: Sequence[str] = ()

    @classmethod
    def load(cls, rank_file: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a tokenizer from a tiktoken rank file. Executors do not need access to the file."""
        return cls(Vocabulary.load(rank_file), pattern)

    def reserved_id(self, special_token: str) -> int:
        """Return the id of a special token in `reserved`."""
        return self.vocabulary.size + self.reserved.index(special_token)

    def encode(self, shard: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in order, in small batches. Texts must be non-null."""
        phrases, text_offsets = _split_phrases(shard, cut=self.pattern == SPLIT_PATTERN)
        dict_array = phrases.dictionary_encode()
        encoded_phrases = self._encode_pool(dict_array.dictionary)
        codes = dict_array.indices.to_numpy()
        for row_slice in slices_by_text_bytes(shard):
            yield to_list_array(
                *_expand_codes(
                    *encoded_phrases,
                    codes,
                    text_offsets[row_slice.start : row_slice.stop + 1],
                )
            )

    def decoder(self) -> Decoder:
        """Build a decoder that maps this tokenizer's ids back to bytes."""
        tokens_by_id = {rank: token for token, rank in self.vocabulary.ranks.items()}
        tokens = [
            *map(tokens_by_id.get, range(self.vocabulary.size)),
            *map(str.encode, self.reserved),
        ]
        return Decoder(pa.array(tokens, pa.binary()))

    def _encode_pool(self, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets for `phrases`, encoding each distinct word once."""
        pretokenize, unique_words = _make_pretokenizer(
            self.pattern, phrases
        ), defaultdict(count().__next__)
        codes, code_offsets = array("i"), array("i", [0])
        for phrase in byte_strings(phrases):
            codes.extend(
                map(
                    unique_words.__getitem__,
                    pretokenize(phrase.decode(errors="surrogateescape")),
                )
            )
            code_offsets.append(len(codes))
        unique_words = [word.encode(errors="surrogateescape") for word in unique_words]
        return _expand_codes(
            *encode_words(unique_words, self.vocabulary),
            np.asarray(codes),
            np.asarray(code_offsets),
        )


@dataclass(frozen=True)
class Decoder:
    """Lookup table from token id to token bytes."""

    tokens: pa.BinaryArray

    def __call__(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        values, row_offsets = from_lists(ids)
        is_valid = (values >= 0) & (values < len(self.tokens))
        token_bytes = self.tokens.take(
            pa.array(np.where(is_valid, values, 0), pa.int32(), mask=~is_valid)
        )
        return pc.binary_join(to_list_array(token_bytes, row_offsets), b"")


def encode_texts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    output: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Add or replace the `output` column with the token ids of each row's full text.

    The column is an array, or a binary of `PACKED_ID` values if `packed` is set. Null and empty
    texts produce no tokens.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, tokenizer, packed)

    limit_batch_size(documents.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    encode_udf = F.arrow_udf(encode, _id_type(packed)).asNondeterministic()
    return documents.withColumn(output, encode_udf(text))


def decode_ids(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add or replace the `output` column with the bytes decoded from packed or unpacked ids.

    The result is binary because a partial token sequence can end mid-character. A null sequence
    decodes to empty bytes; a sequence containing a null or unknown id decodes to null.
    """
    decoder = tokenizer.decoder()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if pa.types.is_nested(batch.type):
                sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
                yield from (
                    decoder(batch[row_slice])
                    for row_slice in slices_by_size(sizes, SLICE_BYTES)
                )
            else:
                yield from (
                    decoder(_unpack(packed)) for packed in rebatch_texts([batch])
                )

    limit_batch_size(df.sparkSession)
    return df.withColumn(
        output, F.arrow_udf(decode, "binary").asNondeterministic()(ids)
    )


def round_trip(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add `token_ids` and `decoded` as `encode_texts` and `decode_ids` do, in a single UDF."""
    decoder = tokenizer.decoder()

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, tokenizer, packed):
            decoded = decoder(_unpack(ids) if packed else ids)
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    limit_batch_size(documents.sparkSession)
    round_trip_udf = F.arrow_udf(
        encode_and_decode, f"token_ids {_id_type(packed)}, decoded binary"
    )
    result_df = pack_row(documents, coded=round_trip_udf.asNondeterministic()(text))
    return unpack_row(
        result_df, token_ids=F.col("coded.token_ids"), decoded=F.col("coded.decoded")
    )


def _encode_batches(
    batches: Iterator[pa.Array], tokenizer: Tokenizer, packed: bool
) -> Iterator[pa.Array]:
    for shard in rebatch_texts(batches, SHARD_BYTES):
        yield from (
            map(_pack, tokenizer.encode(shard)) if packed else tokenizer.encode(shard)
        )
    release_memory()


def _id_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _split_phrases(texts: pa.Array, cut: bool) -> tuple[pa.Array, np.ndarray]:
    """Return phrases that can be pre-tokenized independently, and each text's offset into them.

    `SPLIT_PATTERN` always starts a word at a space that is not followed by whitespace. Splitting
    there means the slow regex only has to run on the distinct phrases.
    """
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join(byte_strings(texts)), np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[spaces[~np.isin(data[spaces + 1], list(WHITE_SPACE_STARTS))]] = cut
    is_start[byte_offsets] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    phrases = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return phrases, np.searchsorted(starts, byte_offsets)


def _make_pretokenizer(pattern: str, phrases: pa.Array) -> Callable[[str], list[str]]:
    """Build a function that returns the matches of `pattern` in any one of `phrases`.

    The regex package adopts new Unicode versions sooner than tiktoken and Arrow do. To match
    tiktoken, letters and digits that Arrow does not recognize yet are split as symbols.
    """
    word_regex = regex.compile(pattern)
    unique_chars = "".join(set(str(phrases.buffers()[-1] or b"", errors="ignore")))
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", unique_chars), pa.string())
    unknown_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_printable(alnum_chars))
    ).to_pylist()
    if not unknown_chars:
        return word_regex.findall
    replacements = dict.fromkeys(map(ord, unknown_chars), "\N{REPLACEMENT CHARACTER}")
    return lambda text: [
        text[slice(*match.span())]
        for match in word_regex.finditer(text.translate(replacements))
    ]


def _expand_codes(
    ids: np.ndarray, id_offsets: np.ndarray, codes: np.ndarray, code_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand sequences of dictionary `codes` into flat token ids and per-sequence offsets."""
    selected_codes = codes[code_offsets[0] : code_offsets[-1]]
    sizes = id_offsets[selected_codes + 1] - id_offsets[selected_codes]
    return (
        ids[expand_ranges(id_offsets[selected_codes], sizes)],
        offsets(sizes)[code_offsets - code_offsets[0]],
    )


def _pack(ids: pa.ListArray) -> pa.BinaryArray:
    values, row_offsets = from_lists(ids)
    rows = np.split(values.astype(PACKED_ID), row_offsets[1:-1])
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack(packed: pa.BinaryArray) -> pa.ListArray:
    rows = [np.frombuffer(row, PACKED_ID) for row in byte_strings(packed)]
    return to_list_array(np.concatenate(rows), offsets([len(row) for row in rows]))
