import hashlib
import random
import struct
import sys
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from chartledger.functions.text import WHITE_SPACE
from chartledger.llm import queries
from chartledger.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_ids,
    encode_texts,
    round_trip,
)
from chartledger.llm.merge_replay import Vocabulary
from chartledger.sources.tables import create_small_df
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    "",
    " ",
    "I'll say it's   2024\t\n\n  ,  ",
    "<|endoftext|>",
    "𠮷野家 naïve Ελλάδα مرحبا 👩‍👩‍👧 \x00\x1c\x85\xa0\ufeff\ufffd",
    "a" * 50_001,
    "!?" * 5000 + " " * 999,
]


def build_reference_encoder(tokenizer):
    pattern = tokenizer.pattern
    ranks = tokenizer.vocabulary.ranks
    encoding = tiktoken.Encoding(
        "t", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode(tokenizer, texts):
    return [
        ids for batch in tokenizer.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]


@pytest.mark.parametrize("seed", range(20))
def test_merge_replay_matches_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, 3 * seed
    )
    tokenizer = Tokenizer(
        Vocabulary({token: rank for rank, token in enumerate(tokens)})
    )
    texts = [
        "".join(rng.choices("ab ", [9, 5, 1], k=rng.randrange(60))) for _ in range(300)
    ]
    assert encode(tokenizer, texts) == list(
        map(build_reference_encoder(tokenizer), texts)
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+ ?|\s"])
def test_encoding_matches_tiktoken_for_random_text(tokenizer, pattern):
    tokenizer = Tokenizer(tokenizer.vocabulary, pattern)
    rng = random.Random(0)
    alphabet = "".join(EDGE_CASE_TEXTS[:5]) + WHITE_SPACE + " " * 30
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(3000)]
    assert encode(tokenizer, texts) == list(
        map(build_reference_encoder(tokenizer), texts)
    )


def test_splitting_matches_tiktoken_for_recent_unicode_letters(tokenizer):
    letters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{letter}'s a{letter}1" for letter in letters if not letter.isprintable()]
    assert encode(tokenizer, ["", *texts]) == [
        [],
        *map(build_reference_encoder(tokenizer), texts),
    ]


def in_two_steps(rows, tokenizer):
    return decode_ids(encode_texts(rows, tokenizer), tokenizer)


@pytest.mark.parametrize("there_and_back", [in_two_steps, round_trip])
def test_edge_case_rows_round_trip(spark, tokenizer, there_and_back):
    rows = [(None, "twice")] * 2 + list(
        enumerate([None, *EDGE_CASE_TEXTS, prose("long", 300_000)])
    )
    decoded_df = there_and_back(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    reference_encoder = build_reference_encoder(tokenizer)
    assert collect_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, reference_encoder(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_invalid_utf8_bytes_round_trip(spark, tokenizer):
    invalid_df = spark.sql("SELECT string(X'61FF20C3') AS text")
    decoded_df = decode_ids(encode_texts(invalid_df, tokenizer, packed=True), tokenizer)
    assert collect_sorted_tuples(decoded_df, "decoded") == [(b"a\xff \xc3",)]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    rows = enumerate([None, [], [64], [64, None], [-1], [64, 10**6]])
    decoded_df = decode_ids(
        create_small_df(spark, rows, "n int, token_ids array<int>"), tokenizer
    )
    assert [
        value for _, value in collect_sorted_tuples(decoded_df, "n", "decoded")
    ] == [b"", b"", b"a", None, None, None]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        collect_sorted_tuples(
            decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer)
        )
        == []
    )


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, tokenizer):
    expected = []
    reference_encoder = build_reference_encoder(tokenizer)
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_encoder(text or "")
        payloads = [struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()]
        digests = [hashlib.sha256(data).hexdigest() for data in payloads]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(queries.token_digests(spark, sample_dir)) == sorted(
        expected
    )
