"""Tests that loading late-arriving snapshot rows matches a full load and avoids needless shuffles.

All patient data is synthetic.
"""

import pytest
from pyspark.sql import functions as F

from chartledger.jobs import catch_up, snapshots, transform
from chartledger.jobs.control import set_up
from chartledger.jobs.writes import replace_table
from chartledger.model import FEED, HISTORY, MARTS, RAW
from chartledger.operators.keyed_loads import count_changed_keys
from chartledger.operators.ordering import insert_and_renumber
from chartledger.operators.skew import gathered
from chartledger.plans import marts
from chartledger.plans.feed import accepted, rejected, validate
from chartledger.sources.store import Store
from chartledger.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    build_feed_rows,
    create_df,
    create_raw_df,
    record,
    collect_sorted_tuples,
)

VISITS = [
    record("K1", "2024-02-05", address="late, but outranked"),
    record("K1", "2024-02-05"),
    record("K1", "2024-03-05"),
    record("K2"),
    record(email=None),
    record("K1", "2024-04-05"),
    record(None),
    record("K3", address=None),
]
ROWS = build_feed_rows({"2025-06-30": VISITS})
EARLY, LATE = ROWS[1::2], ROWS[::2]


def load(store: Store, rows: list[dict]) -> None:
    catch_up.refresh_snapshots(store, create_df(store.spark, FEED, rows))


@pytest.fixture
def begun(spark, store) -> Store:
    set_up(store)
    load(store, EARLY)
    return Store(spark, store.root)


def assert_store_matches(store: Store, rows: list[dict]) -> None:
    validated_df = validate(create_df(store.spark, FEED, rows)).drop("received_at")
    accepted_rows = collect_sorted_tuples(accepted(validated_df))
    expected_raw_rows = [
        (raw_id, *row[2:]) for raw_id, row in enumerate(accepted_rows, start=1)
    ]
    assert (
        collect_sorted_tuples(store.read(RAW).drop("created_at", "updated_at"))
        == expected_raw_rows
    )
    assert_same_rows(store.read(snapshots.FEED_REJECTS), rejected(validated_df))
    for mart, expected_df in transform.build_mart_sources(store.read(RAW)).items():
        assert_same_rows(store.read(mart), expected_df)


def spy_on_row_counts(monkeypatch, module, function_name: str) -> list[int]:
    counts = []
    original_fn = getattr(module, function_name)

    def spy(df, *args, **kwargs):
        counts.append(df.count())
        return original_fn(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return counts


def test_incremental_load_processes_only_late_rows_and_affected_patients(
    begun, monkeypatch
):
    with monkeypatch.context() as patcher:
        validate_counts = spy_on_row_counts(patcher, snapshots, "validate")
        dedup_counts = spy_on_row_counts(patcher, marts, "latest_per_key")
        load(begun, ROWS)
    assert_store_matches(begun, ROWS)
    assert (validate_counts, dedup_counts) == ([len(LATE)], [4, 4])


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([*EARLY, ROWS[4]], id="only a reject is late"),
        pytest.param([*ROWS, EARLY[0], LATE[0]], id="rows come twice"),
        pytest.param([*EARLY, LATE[0] | {"row_id": None}], id="a row has no id"),
        pytest.param(
            [row | {"last_name": "Wren"} for row in ROWS], id="loaded rows have changed"
        ),
    ],
)
def test_late_row_edge_cases_match_full_load(begun, rows):
    load(begun, rows)
    assert_store_matches(begun, rows)


def test_falls_back_to_full_load_when_late_rows_exceed_broadcast_limit(
    begun, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_LATE_ROWS", len(LATE) - 1)
    validate_counts = spy_on_row_counts(monkeypatch, snapshots, "validate")
    load(begun, ROWS)
    assert validate_counts == [len(ROWS)]
    assert_store_matches(begun, ROWS)


@pytest.mark.parametrize("table", [RAW, HISTORY], ids=lambda table: table.name)
def test_table_overwritten_by_another_job_is_not_reused(spark, begun, table):
    other_raw_df = create_raw_df(spark, record("K9"))
    replace_table(
        begun, table, other_raw_df if table is RAW else marts.versions(other_raw_df)
    )
    load(begun, ROWS)
    assert_store_matches(begun, ROWS)


def test_insert_renumbers_subsequent_rows(spark):
    new_ids = sorted({*range(0, 900, 7), *range(400, 440), 899})
    existing_ids = sorted(set(range(900)) - set(new_ids))
    existing_df = create_small_df(
        spark, enumerate(existing_ids, start=1), "number long, place long"
    )
    new_df = create_small_df(spark, zip(new_ids), "place long")
    renumbered_df = insert_and_renumber(existing_df, new_df, "number", "place")
    assert collect_sorted_tuples(renumbered_df) == list(enumerate(range(900), start=1))


def test_hot_key_is_excluded_from_colocation(spark, as_on_a_cluster):
    skewed_df = spark.range(600).withColumn("key", F.least("id", F.lit(400)))
    with gathered(skewed_df, "key") as (colocated_df, hot_key_df):
        assert collect_sorted_tuples(colocated_df, "key") == list(zip(range(400)))
        assert collect_sorted_tuples(hot_key_df, "key") == [(400,)] * 200


def test_shared_sources_match_separately_built_sources(spark, as_on_a_cluster):
    visit_dates = ["2024-01-05", "2024-01-05", "2024-02-05", None]
    insurance_numbers = [*(f"K{i}" for i in range(40)), *["hot"] * 20, None]
    visits = [
        (number, visit_date)
        for number in insurance_numbers
        for visit_date in visit_dates
    ]
    raw_df = create_raw_df(
        spark, *[record(*visit, address=str(i)) for i, visit in enumerate(visits)]
    )
    with transform.shared_sources(raw_df) as sources:
        for mart, expected_df in transform.build_mart_sources(raw_df).items():
            assert_same_rows(sources[mart], expected_df)


def test_count_changed_keys_detects_subtle_differences(spark):
    before = [
        (1, "a", None),
        (2, "a", None),
        (3, "ab", "c"),
        (4, None, "a"),
        (5, "a", "a"),
    ]
    after = [
        (1, "a", None),
        (2, None, "a"),
        (3, "a", "bc"),
        (4, "", "a"),
        (6, "a", "a"),
    ]
    dfs = (
        create_small_df(spark, rows, "id long, x string, y string")
        for rows in (before, after)
    )
    assert collect_sorted_tuples(count_changed_keys(*dfs, "id")) == [(5,)]
