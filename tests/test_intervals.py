"""Tests comparing interval operators with brute-force results on long or inconsistent histories."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chartledger.operators.intervals import (
    prune_superseded_versions,
    point_in_time_join,
    merge_adjacent_versions,
    get_effective_versions,
)
from chartledger.sources.tables import materialize, create_small_df
from tests.support import day, collect_sorted_tuples

INTERVAL_SCHEMA = "id int, key string, state string, valid_from date, valid_to date"


def date_from_offset(offset: int | None):
    return None if offset is None else day("1969-01-01") + timedelta(offset)


def test_adjacent_versions_are_merged_across_chunks(spark):
    rng, versions, expected = random.Random(6), [], []
    for run_index, length in enumerate(
        rng.choices([1, 2, 3, 50, 700], [9, 5, 3, 2, 1], k=120)
    ):
        start, state = len(versions), [None, "a"][run_index % 2]
        versions += [
            (n, "hot", state, date_from_offset(n), date_from_offset(n + 1))
            for n in range(start, start + length)
        ]
        expected.append((start, date_from_offset(start + length), length))

    merged_df = merge_adjacent_versions(
        materialize(create_small_df(spark, versions, INTERVAL_SCHEMA)), "key", ["state"]
    )
    assert (
        collect_sorted_tuples(merged_df, "id", "valid_to", "versions_merged")
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_point_in_time_lookups_match_brute_force(spark):
    rng, versions = random.Random(7), []
    for version_id in range(900):
        start, length = 20 * rng.randrange(50), rng.choice(
            [-5, 0, 1, 127, 128, 129, 256, 600]
        )
        end = None if rng.random() < 0.01 else start + length
        versions.append(
            (
                version_id,
                rng.choice("aaab"),
                None,
                date_from_offset(start),
                date_from_offset(end),
            )
        )
    lookups = [
        (key, date_from_offset(offset))
        for key in "abc"
        for offset in range(-3, 1700, 7)
    ]
    expected = sorted(
        (key, as_of_date, start, version_id)
        for key, as_of_date in lookups
        for version_id, version_key, _, start, end in versions
        if version_key == key and start <= as_of_date <= (end or as_of_date)
    )

    versions_df = create_small_df(spark, versions, INTERVAL_SCHEMA)
    lookups_df = create_small_df(spark, lookups, "key string, day date")
    joined_df = point_in_time_join(
        lookups_df, versions_df, "key", "day", spread_by="day"
    )
    effective_df = get_effective_versions(
        lookups_df,
        prune_superseded_versions(versions_df, "key"),
        "key",
        "day",
        F.lit(True),
    )
    columns = ("key", "day", "valid_from", "id")
    assert collect_sorted_tuples(joined_df, *columns) == expected
    assert collect_sorted_tuples(effective_df, *columns) == list(
        {row[:2]: row for row in expected}.values()
    )
    assert prune_superseded_versions(versions_df, "key").count() < len(versions) / 3
