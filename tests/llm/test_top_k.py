import random

import pytest

from chartledger.llm import queries, queries_sql
from chartledger.llm.top_k import quantize, top_inner_products
from chartledger.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns, run_sql
from tests.support import assert_same_rows, collect_sorted_tuples


def create_vectors_df(spark, rows, element_type="long"):
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(query_rows, candidate_rows, k):
    expected = []
    for query_id, query_vector in sorted(query_rows):
        candidates = [
            (vec_id, vector) for vec_id, vector in candidate_rows if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidates
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("slices", "tile_rows"), [(2, 40), (3, 1000), (9, 15)])
def test_top_k_matches_brute_force_with_ties_and_edge_case_vectors(
    spark, slices, tile_rows
):
    rng = random.Random(slices)
    vectors = [[rng.randint(0, 9) for _ in range(6)] for _ in range(150)]
    vectors += [[9, 9, 9, 1, 9, 9]] * 80 + [
        [-3, -1, -4, -1, -5, -9],
        [0] * 6,
        [],
        [7, 7],
    ]
    vectors += [[2**30 + offset, -(2**30), 1, 0, 0, 1] for offset in range(3)]
    candidate_rows = list(enumerate(rng.sample(vectors, len(vectors)), start=-20))
    query_rows = [
        row for row in candidate_rows if row[0] % 5 == 0 or row[1] in vectors[-7:]
    ]
    ignored_rows = [
        (None, [9] * 6),
        (900, None),
        (901, [99, None]),
        (902, [2**62] * 6),
        candidate_rows[0],
    ]
    input_dfs = [
        with_conflicting_columns(create_vectors_df(spark, rows + ignored_rows))
        for rows in (query_rows, candidate_rows)
    ]
    result_df = top_inner_products(*input_dfs, k=5, slices=slices, tile_rows=tile_rows)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        query_rows, candidate_rows, 5
    )


def test_handles_negative_cutoffs_and_fewer_than_k_candidates(spark):
    candidate_rows = [(vec_id, [vec_id, 20 - 2 * vec_id]) for vec_id in range(1, 9)]
    query_rows = [(0, [-3, -1])]
    for k in (3, 20):
        result_df = top_inner_products(
            create_vectors_df(spark, query_rows),
            create_vectors_df(spark, candidate_rows),
            k,
        )
        assert collect_sorted_tuples(result_df) == brute_force_top_k(
            query_rows, candidate_rows, k
        )


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert collect_sorted_tuples(top_inner_products(non_empty_df, empty_df, 1)) == []
    assert collect_sorted_tuples(top_inner_products(empty_df, non_empty_df, 1)) == []


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range(spark):
    components = [0.5, -0.001, float("nan"), float("-inf"), None, 1e30]
    input_df = create_vectors_df(spark, [(1, components)], "float")
    assert input_df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError):
        top_inner_products(input_df, input_df, 1)


def test_sample_embeddings_match_sql(spark, large_dir):
    expected = run_sql(large_dir, "embeddings", queries_sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, large_dir), expected)
