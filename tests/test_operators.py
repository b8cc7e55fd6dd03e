"""Test generic operators against brute-force results on inputs with skewed keys and nulls."""

import random
import string
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from chartledger.operators import edit_distance, skew
from chartledger.operators.graphs import connected_components, find_nearest_targets
from chartledger.operators.ordering import (
    CHUNK,
    ChunkBoundaries,
    assign_global_row_numbers,
    with_lead,
    with_lag,
    with_row_number,
    with_partition_positions,
)
from chartledger.operators.sketches import frequent_values
from chartledger.operators.skew import two_sided_salted_join, salted_join
from chartledger.sources.folders import ScratchFolder
from chartledger.sources.tables import (
    CheckpointManager,
    materialize,
    scratch_steps,
    create_small_df,
)
from tests.support import assert_same_rows, settings, collect_sorted_tuples


@pytest.fixture(scope="module")
def grouped_rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 40 + [None] * 20 + ["", "𠮷", "ｚ"] * 5 + [f"k{n}" for n in range(45)]
    )
    return [
        (rng.choice(keys), rng.choice('a"ｚ𠮷'), serial)
        for serial in range(-3000, 3000)
    ]


def test_row_number_lag_and_lead_match_per_group_sort(spark, grouped_rows):
    df = materialize(
        create_small_df(spark, grouped_rows, "key string, mark string, serial long")
    )
    expected_numbers = []
    expected_lag = []
    expected_lead = []
    sorted_rows = sorted(grouped_rows, key=lambda row: (repr(row[0]), row[1:]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        serials = [serial for _, _, serial in group]
        expected_numbers += zip(serials, range(1, len(serials) + 1))
        expected_lag += zip(serials, [None, *serials])
        expected_lead += zip(serials, [*serials[1:], None])

    keys, order_by = ["key"], ["mark", "serial"]
    assert collect_sorted_tuples(
        with_row_number(df, "x", order_by, keys), "serial", "x"
    ) == sorted(expected_numbers)
    assert collect_sorted_tuples(
        with_lag(df, "x", "serial", keys, order_by), "serial", "x"
    ) == sorted(expected_lag)
    assert collect_sorted_tuples(
        with_lead(df, "x", "serial", keys, order_by), "serial", "x"
    ) == sorted(expected_lead)


def test_row_numbers_are_correct_with_unrepresentative_sample(spark):
    df = spark.range(0, 9000, 3)
    numbered_df = with_row_number(
        df, "number", ["id"], skew_of=spark.range(4000, 40_000)
    )
    assert collect_sorted_tuples(numbered_df) == [
        (3 * index, index + 1) for index in range(3000)
    ]


def test_flagged_rows_are_numbered_consecutively_across_range_partitions(spark):
    df = spark.range(9000).withColumn(
        "counted", F.expr("id % 3 = 0 AND id DIV 3000 != 1")
    )
    positions_df = materialize(
        with_partition_positions(df.repartitionByRange(9, "id"), "counted", ["id"])
    )
    numbered_df = assign_global_row_numbers(
        positions_df.filter("counted"), "number", first=10
    )
    expected_ids = [*range(0, 3000, 3), *range(6000, 9000, 3)]
    assert collect_sorted_tuples(numbered_df, "number", "id") == list(
        enumerate(expected_ids, start=10)
    )


def test_skewed_group_is_split_into_small_chunks(spark):
    df = spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id DIV 4)"))
    chunked_df = ChunkBoundaries(df, ["key"], ["id"]).assign(df)
    assert (
        chunked_df.groupBy("key", CHUNK).count().agg(F.max("count")).first()[0] < 1_500
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, grouped_rows, how):
    left_df = create_small_df(
        spark, grouped_rows, "key string, mark string, serial long"
    )
    right_df = create_small_df(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("k7", 4)], "key string, v int"
    )
    joined_df = salted_join(left_df, right_df, ["key"], how, spread_by="serial")
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_two_sided_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(300).selectExpr(
        "id AS l", "if(id % 3 = 2, id, id % 3) AS key"
    )
    right_df = spark.range(300).selectExpr(
        "id AS r", "if(id % 3 = 1, id + 1, id % 3) AS key"
    )
    joined_df = two_sided_salted_join(left_df, right_df, ["key"], spread_by=("l", "r"))
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(60_000).withColumn("key", F.expr("if(id % 2 = 0, -1, id)"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            left_df, left_df.groupBy("key").count(), ["key"], spread_by="id"
        )
        partition_sizes = dict(
            joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(partition_sizes.values()) < 0.3 * 60_000


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    case_prefix = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 60 = 1 THEN -1 WHEN id % 300 = 2 THEN -2"
    df = spark.range(0, 300_000, numPartitions=3).selectExpr(
        f"{case_prefix} ELSE id END AS v"
    )
    (heavy_hitter,) = frequent_values(df, ["v"], share=0.01).collect()
    assert (heavy_hitter.value, heavy_hitter.total_rows) == (-1, 300_000)
    assert abs(heavy_hitter.approx_rows - 5_000) <= 0.0025 * 300_000


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(201, 500))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    edges_df = create_small_df(
        spark, [*edges, *edges[:9], (900, 900), (None, 1)], "a int, b int"
    )
    components = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )


def test_nearest_targets_match_breadth_first_search(spark):
    rng = random.Random(3)
    chain = [(node + 1, node) for node in range(700)]
    cycle = [(1000 + node, 1000 + (node + 1) % 7) for node in range(7)] + [(1010, 1000)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(330)
    ]
    edges = chain + cycle + random_edges + [(350, 2005), (350, 1000)]
    targets = [
        (0, "z"),
        (0, "y"),
        *((2000 + 20 * index, f"g{index}") for index in range(10)),
    ]

    expected, frontier, hops = {}, targets, 0
    while frontier:
        reached = dict(
            sorted((pair for pair in frontier if pair[0] not in expected), reverse=True)
        )
        expected |= {node: (hops, target) for node, target in reached.items()}
        frontier, hops = [
            (node, reached[via]) for node, via in edges if via in reached
        ], hops + 1

    nearest_df = find_nearest_targets(
        create_small_df(spark, edges, "node int, via int"),
        create_small_df(spark, targets, "node int, goal string"),
    )
    assert collect_sorted_tuples(nearest_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def edits_between(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(costs[-1] + 1, previous_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("segments", edit_distance.SEGMENTS_BY_BLOCK_SIZE.values())
def test_edit_distance_join_finds_all_pairs(spark, monkeypatch, segments):
    monkeypatch.setattr(edit_distance, "SEGMENTS_BY_BLOCK_SIZE", {2: segments})
    rng = random.Random(segments)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "q", "𠮷"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_names = ["ab", "oskar", "maren isolde", "wilhelmina van der quist"]
    rows = [
        (key, rng.randrange(2), add_typos(rng.choice(base_names))) for key in range(500)
    ]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and (distance := edits_between(left[2], right[2])) <= 2
    ]
    input_df = create_small_df(
        spark, [*rows, (-1, 0, None), (-2, None, "ab")], "k int, b int, t string"
    )
    assert Counter(distance for *_, distance in expected).keys() == {0, 1, 2}
    assert (
        collect_sorted_tuples(
            edit_distance.find_pairs_within_two_edits(input_df, "k", "b", "t")
        )
        == expected
    )


def test_shared_surname_within_block_yields_few_candidate_pairs(spark):
    rng = random.Random(6)
    names = {"".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(8000)}
    rows = [(1, f"{name} van der quist") for name in sorted(names)]
    names_df = materialize(create_small_df(spark, rows, "block int, text string"))
    with scratch_steps(spark) as checkpoints:
        assert edit_distance._candidates(
            checkpoints, names_df, names_df
        ).count() < 5 * len(names)


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames checkpointed during a test."""
    checkpoint_dfs = []
    original_checkpoint = CheckpointManager.keep_observing

    def record_checkpoint(self, df, **aggregates):
        checkpoint_df, metrics = original_checkpoint(self, df, **aggregates)
        checkpoint_dfs.append(checkpoint_df)
        return checkpoint_df, metrics

    monkeypatch.setattr(CheckpointManager, "keep_observing", record_checkpoint)
    return checkpoint_dfs


def test_nearest_targets_checkpoints_each_node_of_branching_chain_once(spark, written):
    edges = [
        (node, node // 2 * 2 - offset) for node in range(2, 82) for offset in (1, 2)
    ]
    targets_df = create_small_df(spark, [(0, "b"), (1, "a")], "node int, goal string")
    nearest_df = find_nearest_targets(
        create_small_df(spark, edges, "node int, via int"), targets_df
    )
    assert collect_sorted_tuples(nearest_df) == [
        (0, 0, "b"),
        *((node, node // 2, "a") for node in range(1, 82)),
    ]
    files = [file for df in written if "goal" in df.columns for file in df.inputFiles()]
    assert spark.read.parquet(*files).count() == 82


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_skips_sketch_and_removes_intermediate_checkpoints(
    spark, monkeypatch, written
):
    removed_folders = []
    monkeypatch.delattr(skew, "frequent_values")
    monkeypatch.setattr(
        ScratchFolder, "remove", lambda folder: removed_folders.append(folder)
    )
    components_df = connected_components(
        create_small_df(spark, [(1, 2), (2, 3), (3, 4)], "a int, b int")
    )
    assert len(set(collect_sorted_tuples(components_df, "component"))) == 1
    assert len(removed_folders) == len(written) - 1
