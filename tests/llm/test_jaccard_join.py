from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chartledger.llm import jaccard_join, queries
from chartledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from chartledger.llm.jaccard_tiles import JaccardThreshold, Tile
from chartledger.llm.shingles import shingle_sets
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    tokenize,
)
from tests.support import collect_sorted_tuples


def build_shingles(text, width):
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingles_by_id, threshold_pct):
    return [
        (left_id, right_id, overlap / (len(left) + len(right) - overlap))
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingles_by_id.items()), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]


def brute_force_components(rows, width, threshold_pct):
    shingles_by_id = {
        doc_id: build_shingles(text, width)
        for doc_id, text in rows
        if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for left_id, right_id, _ in brute_force_similar_pairs(
        shingles_by_id, threshold_pct
    ):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), min(components[doc_id]))
        for doc_id, _ in rows
        if doc_id is not None
    )


@pytest.fixture(scope="module")
def rough_rows():
    base_text = prose("crowd", 160)
    passage = prose("passage", 60)
    long_text = prose("long", 60_000)
    chain_words = prose("chain", 300).split()
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "two words",
        "TWO\x0bWORDS",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [
        "spam " * 500,
        "spam " * 9,
        long_text,
        replace_random_words(long_text, 0, 900),
        replace_random_words(long_text, 1, 4000),
    ]
    texts += [replace_random_words(base_text, seed, seed % 5) for seed in range(150)]
    texts += [f"{passage} {prose(seed, seed % 12)}" for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 97]) for start in range(0, 200, 5)]
    texts += [prose(seed, 40) for seed in range(100, 130)]
    rows = [((index * 7919) % 1009 - 500, text) for index, text in enumerate(texts)]
    return [*rows, rows[-1], rows[20], (None, base_text)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_components_match_brute_force_when_near_duplicates_span_blocks(
    spark, rough_rows
):
    input_df = with_conflicting_columns(documents(spark, rough_rows))
    components_df = similarity_components(input_df, 3, 0.9, block_shingles=8192)
    assert collect_sorted_tuples(components_df) == brute_force_components(
        rough_rows, 3, 90
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, rough_rows):
    rows = sorted(row for row in rough_rows if row[0] is not None)
    set_ids = {build_shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    members_df, pairs_df = find_similar_pairs(
        documents(spark, rough_rows), block_shingles=8192
    )
    assert collect_sorted_tuples(pairs_df) == brute_force_similar_pairs(
        {set_id: shingles for shingles, set_id in set_ids.items()}, 80
    )
    doc_shingles = [(doc_id, build_shingles(text, 5)) for doc_id, text in rows]
    assert collect_sorted_tuples(members_df) == [
        (doc_id, len(shingles), set_ids[shingles] if shingles else doc_id)
        for doc_id, shingles in doc_shingles
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    actual = collect_sorted_tuples(queries.jaccard_components(spark, sample_dir))
    assert actual == brute_force_components(rows, 3, 90)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose("kept", 200)
    input_df = with_conflicting_columns(
        documents(
            spark, [(2, text), (1, replace_random_words(text, 0, 1)), *[(3, None)] * 2]
        )
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "id") == [
        (1, "extra"),
        (3, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(similarity_components(documents(spark, []))) == []


def test_shingles_respect_document_boundaries_and_word_order():
    doc_shingles = shingle_sets(pa.array(["a b", "c a b c", None, "b a", "a b c"]), 3)
    assert [len(shingles) for shingles in doc_shingles] == [1, 2, 0, 1, 1]
    assert len(set(np.concatenate(doc_shingles))) == 4


def create_tile(sets, prefixes):
    set_ids = list(range(len(sets)))
    columns = {"set_id": set_ids, "component": set_ids, "block": [0] * len(sets)}
    return Tile(
        pa.table(columns | {"shingles": sets, "prefix": prefixes}),
        JaccardThreshold.of(0.9),
    )


def test_links_pair_exactly_at_threshold():
    tile = create_tile([list(range(90)), list(range(100)), list(range(101))], [[0]] * 3)
    assert [(link["a"], link["b"]) for link in tile.all_links().to_pylist()] == [
        (0, 1),
        (1, 2),
    ]


def test_verifies_only_pairs_passing_prefix_filter_under_every_ordering(monkeypatch):
    verified_pairs, middle = [], list(range(100, 118))
    monkeypatch.setattr(
        Tile, "_link", lambda _, left, right: verified_pairs.append((right, left))
    )
    monkeypatch.setattr(Tile, "_parities", lambda _: np.zeros((5, 1), np.uint64))
    low, high = [1, 2, 3], [201, 202, 203]
    sets = [low + middle + high] * 3 + [
        [4, 5, 6] + middle + high,
        low + middle + [204, 205, 206],
    ]
    create_tile(sets, [[100], [100], [101], [100], [100]]).all_links()
    assert verified_pairs == [(0, 1)]


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    tile_row_counts = []
    original_links = jaccard_join._JaccardJoin._links

    def spy_on_links(join, tiles_df, find_links):
        tile_row_counts.append(tiles_df.count())
        return original_links(join, tiles_df, find_links)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "_links", spy_on_links)
    text = prose("crowd", 200)
    near_duplicates_df = documents(
        spark,
        [(doc_id, replace_random_words(text, doc_id, 1)) for doc_id in range(4000)],
    )
    assert collect_sorted_tuples(
        similarity_components(near_duplicates_df).groupBy("component_id").count()
    ) == [(0, 4000)]
    assert sum(tile_row_counts) < 20 * 4000
