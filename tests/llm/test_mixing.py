import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartledger.llm import queries
from chartledger.llm.mixing import cycling_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    assert_native_plan,
    with_conflicting_columns,
    read_sample_rows,
    create_source_docs_df,
    tokenize,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while weights:
        budget_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 3 * source_sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }
    return capped_targets


def assert_valid_mixing_plan(plan_df, input_rows):
    source_sizes = Counter()
    for _, source, text in input_rows:
        source_sizes[source] += len(tokenize(text))
    expected_targets = compute_expected_targets(source_sizes)
    plan_rows = plan_df.collect()
    expected_doc_sizes = Counter(
        (doc_id, len(tokenize(text))) for doc_id, _, text in input_rows
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_doc_sizes
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(expected_targets[row.source])
        sampling_rate = row.target / max(row.source_size, 1)
        assert (
            row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
            and row.copies <= 3
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_caps_targets_and_redistributes_excess_for_edge_case_sources(spark):
    source_sizes = {
        "Z": 1,
        "a": 9000,
        "": 0,
        "é": 700,
        "ｚ": 2000,
        "𠮷": 60_000,
        None: 4000,
    }
    rows = [
        (doc_id, source, "w\t" * size)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    rows += [
        (10, "a", None),
        (11, "a", "x\xa0y"),
        (11, "a", "x\xa0y"),
        (None, None, "w"),
    ]
    assert_valid_mixing_plan(
        plan_mix(
            with_conflicting_columns(create_source_docs_df(spark, rows)),
            cycling_weights([5, 2, 1]),
        ),
        rows,
    )


def test_sample_corpus_plan_matches_expected_targets(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    assert_native_plan(plan_df)
    assert_valid_mixing_plan(
        plan_df, read_sample_rows(sample_dir, "documents", "doc_id", "source", "text")
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_mix_approximates_weights_regardless_of_partitioning(spark):
    source_expr = (
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN NULL ELSE 'unnamed' END"
    )
    input_df = with_conflicting_columns(
        spark.range(60_000).selectExpr("id AS doc_id", f"{source_expr} AS source")
    )
    weights = named_weights({"hot": 1, None: 3})
    mixed_df, repartitioned_mix_df = (
        mix_sources(input_df.repartition(n), weights, size=F.lit(1)) for n in (1, 5)
    )
    assert mixed_df.columns == input_df.columns
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert counts == pytest.approx({"hot": 15_000, None: 45_000}, rel=0.02)
    assert_same_rows(
        mixed_df.select("doc_id", "copies"),
        repartitioned_mix_df.select("doc_id", "copies"),
    )


def test_budget_above_total_capacity_caps_every_source_at_max_repeats(spark):
    input_df = create_source_docs_df(spark, [(1, "a", "w w"), (2, "b", "w")])
    plan_df = plan_mix(input_df, cycling_weights([1, 9]), share=10, max_repeats=2)
    assert collect_sorted_tuples(plan_df, "target", "copies") == [(2, 2), (4, 2)]


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert (
        collect_sorted_tuples(
            mix_sources(create_source_docs_df(spark, rows), cycling_weights([1]))
        )
        == []
    )
