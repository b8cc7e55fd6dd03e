import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from chartledger.llm import exact_dedup, queries, queries_sql
from chartledger.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from chartledger.llm.radix_trie import NODE_BYTES, RadixTrie
from tests.llm.corpus import with_conflicting_columns, documents, prose, run_sql
from tests.support import assert_same_rows, collect_sorted_tuples


def test_trie_matches_dict_and_pops_largest_keys():
    rng = random.Random(1)
    trie, expected = RadixTrie(), {}
    for i in range(3000):
        key = b"stem" * (i > 9) + bytes(rng.choices(b"\0a\xff", k=rng.randrange(7)))
        assert trie.setdefault(key, i) == expected.setdefault(key, i)
        if i % 50 == 49:
            prefix, items = trie.pop_last_subtree()
            assert dict(items) == {
                key: expected.pop(key) for key in [*expected] if key >= prefix
            }
            assert all(key.startswith(prefix) for key, _ in items)
        assert trie.keys == len(expected)
    assert dict(trie.items()) == expected


def test_deep_trie_stores_shared_prefix_once():
    trie = RadixTrie()
    for length in range(1500):
        trie.setdefault(b"a" * (10_000 + length), length)
    assert trie.size_bytes == 11_499 + 1500 * NODE_BYTES
    assert len(list(trie.items())) == 1500


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("trie_bytes", "keep"), [(2**26, min), (5000, max)])
def test_groups_match_brute_force_with_and_without_spilling(spark, trie_bytes, keep):
    long_text = prose("long", 200_000)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "ab",
        "a\0",
        long_text,
        long_text,
        long_text + ".",
    ]
    texts += ["hot"] * 300 + [prose(i % 400, 9) for i in range(600)]
    rows = [
        *enumerate(texts, start=-5),
        (-5, None),
        (7, "hot"),
        (7, "other"),
        (-(2**63), "a"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode()].append(doc_id)
    expected = [
        (
            doc_id,
            keep(ids),
            len(ids),
            doc_id == keep(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    input_df = with_conflicting_columns(documents(spark, [*rows, (None, "hot")]))
    result_df = find_duplicate_groups(
        input_df, keep_largest=keep is max, trie_bytes=trie_bytes
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_hot_key_is_combined_map_side_and_full_trie_spills():
    texts = [b"hot"] * 5000 + [prose(seed, 20).encode() for seed in range(100)]
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    partial_groups = [
        row
        for row in exact_dedup._build_partial_groups([batch], 2**26)
        if row[0] == exact_dedup.CLAIM
    ]
    assert len(partial_groups) == 101
    batch = pa.record_batch(
        [list(column) for column in zip(*partial_groups)],
        schema=exact_dedup.DEDUP_SCHEMA,
    )
    record_types = [
        row[0] for row in exact_dedup._merge_partial_groups([batch], 10_000)
    ]
    assert len(record_types) == 101 and 0 < record_types.count(exact_dedup.VERDICT) < 25


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    input_df = with_conflicting_columns(
        documents(spark, [(2, "a"), (1, "a"), (1, "a"), (4, ""), (3, None)])
    )
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept") == [
        (1, "a", "extra"),
        (3, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(find_duplicate_groups(documents(spark, []))) == []


def test_sample_corpus_duplicates_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", queries_sql.EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)
