"""Tests for snapshot backlogs: ingestion, replay, resuming after interruption, and purging."""

from itertools import islice

import pytest

from chartledger.jobs import catch_up, quality_runs, schedule, snapshots, transform
from chartledger.jobs.control import set_strategies
from chartledger.jobs.upkeep import PURGE_LOG, purge_absent_patients
from chartledger.model import CURRENT, FEED, HISTORY, MARTS, MERGE, RAW, TRUNCATE_INSERT
from chartledger.quality.spec import load_bundled_rules
from chartledger.sources.store import Store
from tests.support import (
    day,
    build_feed_rows,
    create_df,
    create_raw_df,
    record,
    collect_sorted_tuples,
)

SPRING, SUMMER = "2025-03-31", "2025-06-30"

SNAPSHOTS = {
    SUMMER: [
        record("K1", "2024-02-05", address="2 Quay", gender="male"),
        record("K1", "2024-01-05", address="corrected"),
        record("K3", address=None),
    ],
    SPRING: [
        record("K1", "2024-01-05"),
        record("K1", "2024-03-05"),
        record("K2"),
        record(email=""),
    ],
}


@pytest.fixture
def feed(spark):
    return create_df(spark, FEED, build_feed_rows(SNAPSHOTS))


def create_store(spark, folder, strategy) -> Store:
    store = Store(spark, str(folder))
    set_strategies(store, dict.fromkeys(MARTS, strategy))
    return store


def read_store_contents(store: Store) -> dict:
    tables = (
        RAW,
        *MARTS,
        snapshots.RAW_ARCHIVE,
        snapshots.FEED_REJECTS,
        catch_up.LOAD_LOG,
    )
    tables += tuple(transform.CHANGES.values())
    return {
        table: collect_sorted_tuples(store.read(table).drop("created_at", "updated_at"))
        for table in tables
    }


def test_quarantine_splits_feed_and_reports_rejected_records(store, feed):
    snapshots.quarantine(store, feed)
    assert collect_sorted_tuples(store.read(snapshots.FEED_ACCEPTED), "row_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_tuples(
        store.read(snapshots.REJECT_REPORT).drop("snapshot_date")
    ) == [
        (3, "Ira", "Vole", "missing_address"),
        (7, "Ira", "Vole", "invalid_email"),
    ]


def test_raw_table_contains_latest_snapshot(spark, store, feed):
    snapshots.ingest_snapshots(store, feed)
    assert collect_sorted_tuples(store.read(RAW), "id", "address") == [
        (1, "2 Quay"),
        (2, "corrected"),
    ]
    assert (
        len(
            {
                *sum(
                    collect_sorted_tuples(store.read(RAW), "created_at", "updated_at"),
                    (),
                )
            }
        )
        == 1
    )

    with_rejected_snapshot = SNAPSHOTS | {"2025-09-30": [record(email=None)]}
    snapshots.ingest_snapshots(
        store, create_df(spark, FEED, build_feed_rows(with_rejected_snapshot))
    )
    counts = [
        store.count(table)
        for table in (RAW, snapshots.RAW_ARCHIVE, snapshots.FEED_REJECTS)
    ]
    assert counts == [0, 5, 3]


@pytest.mark.parametrize(("strategy", "writes"), [(MERGE, 6), (TRUNCATE_INSERT, 4)])
def test_restarting_after_each_write_matches_uninterrupted_run(
    spark, tmp_path, feed, strategy, writes
):
    baseline_store = create_store(spark, tmp_path / "steady", strategy)
    interrupted_store = create_store(spark, tmp_path / "stopped", strategy)
    catch_up.refresh_snapshots(baseline_store, feed)

    steps = []
    while step := list(
        islice(catch_up.refresh_steps(Store(spark, interrupted_store.root), feed), 1)
    ):
        steps += step
        reader = Store(spark, interrupted_store.root)
        parent_ids = collect_sorted_tuples(reader.read(CURRENT), "id")
        referenced_ids = collect_sorted_tuples(reader.read(HISTORY), "patient_id")
        assert set(referenced_ids) <= set(parent_ids)
        assert referenced_ids or (day(SPRING), HISTORY) not in steps

    assert len(steps) == len(set(steps)) == writes
    assert read_store_contents(
        Store(spark, interrupted_store.root)
    ) == read_store_contents(baseline_store)


def test_replay_matches_sequential_snapshot_merges(spark, tmp_path, feed):
    merged_store, replayed_store = (
        create_store(spark, tmp_path / name, MERGE) for name in ("merged", "replayed")
    )
    catch_up.refresh_snapshots(merged_store, feed)
    catch_up.replay_current(replayed_store, feed)
    catch_up.replay_history(replayed_store, feed)
    for mart in MARTS:
        assert collect_sorted_tuples(
            replayed_store.read(mart)
        ) == collect_sorted_tuples(merged_store.read(mart))


def test_purge_retains_rejected_patients_and_is_idempotent(spark, store, feed):
    raw_df = create_raw_df(
        spark, record("K1"), record("K2"), record("K2", "2020-01-01"), record("K3")
    )
    transform.rebuild_current(store, raw_df)
    transform.rebuild_history(store, raw_df)
    assert purge_absent_patients(store, feed.limit(0)).isEmpty()

    assert collect_sorted_tuples(purge_absent_patients(store, feed).drop("id")) == [
        ("K2", 2, day(SPRING))
    ]
    assert collect_sorted_tuples(store.read(CURRENT), "insurance_number") == [
        ("K1",),
        ("K3",),
    ]
    assert collect_sorted_tuples(
        store.read(HISTORY), "patient_id"
    ) == collect_sorted_tuples(store.read(CURRENT), "id")

    assert purge_absent_patients(store, feed).isEmpty()
    assert store.count(PURGE_LOG) == 1


@pytest.fixture
def growing_feed(spark):
    """Return a feed ending in three late rows: a reject, a new patient and a same-day correction."""
    late_records = [
        record(email=None),
        record("K4"),
        record("K1", "2024-02-05", address="3 Quay"),
    ]
    return create_df(
        spark,
        FEED,
        build_feed_rows(
            {SPRING: [record("K2")], SUMMER: SNAPSHOTS[SUMMER] + late_records}
        ),
    )


@pytest.mark.parametrize("strategy", [MERGE, TRUNCATE_INSERT])
def test_loading_late_rows_incrementally_matches_single_load(
    spark, tmp_path, growing_feed, strategy
):
    baseline_store, incremental_store = (
        create_store(spark, tmp_path / name, strategy) for name in ("once", "twice")
    )
    catch_up.refresh_snapshots(baseline_store, growing_feed)
    for feed_df in (growing_feed.filter("row_id <= 4"), growing_feed):
        catch_up.refresh_snapshots(incremental_store, feed_df)
    assert read_store_contents(incremental_store) == read_store_contents(baseline_store)

    version = incremental_store.version
    catch_up.refresh_snapshots(incremental_store, growing_feed)
    assert incremental_store.version == version


def test_quality_checks_rerun_when_snapshot_receives_late_rows(store, growing_feed):
    rules = [rule for rule in load_bundled_rules() if rule.test_name == "unique"]
    for feed_df in (growing_feed.filter("row_id <= 2"), growing_feed):
        quality_runs.track_snapshot_quality(store, feed_df, rules)
    trend_df = store.read(quality_runs.QUALITY_TREND)
    assert trend_df.count() == 2 * len(rules)
    failed_df = trend_df.filter("NOT passed")
    assert collect_sorted_tuples(failed_df, "snapshot_date", "violations_change") == [
        (day(SUMMER), 1)
    ]


def test_late_rows_for_superseded_snapshot_are_reported(store, feed):
    for received_df in (feed.filter("row_id < 6"), feed):
        snapshots.ingest_snapshots(store, received_df)
    assert collect_sorted_tuples(store.read(snapshots.SUPERSEDED)) == [(day(SPRING), 2)]


def test_weekly_refresh_runs_once_per_completed_week(store, feed):
    schedule.refresh_weekly(store, feed, today=day("2025-07-06"))
    assert store.count(schedule.WEEKLY_RUNS) == 0
    for _ in range(2):
        schedule.refresh_weekly(store, feed, today=day("2025-07-07"))
    expected = (day("2025-06-30"), day(SUMMER), 7, 4, 2, 1, 1, 2, 1, 2)
    assert collect_sorted_tuples(store.read(schedule.WEEKLY_RUNS)) == [expected]


def test_merge_skips_write_when_unchanged_and_appends_inserts(spark, store):
    transform.merge_current(store, create_raw_df(spark, record("K1")))
    (initial_part,) = store.parts(CURRENT)
    transform.merge_current(store, create_raw_df(spark, record("K1", gender="male")))
    assert store.parts(CURRENT) == [initial_part]
    transform.merge_current(store, create_raw_df(spark, record("K1"), record("K2")))
    assert store.parts(CURRENT)[0] == initial_part and store.count(CURRENT) == 2
