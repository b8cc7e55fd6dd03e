import pytest

from chartledger.jobs import schedule
from chartledger.jobs.catch_up import refresh_snapshots
from chartledger.model import FEED
from chartledger.sources.store import Store
from tests.support import build_feed_rows, create_df, record, collect_sorted_tuples


def test_run_interrupted_after_loading_logs_changes_on_restart(
    spark, store, monkeypatch
):
    def refresh_then_interrupt(*args, **kwargs):
        refresh_snapshots(*args, **kwargs)
        raise InterruptedError

    visits = [record("K1"), record("K2"), record("K2", "2024-02-06")]
    feed_df = create_df(spark, FEED, build_feed_rows({"2025-06-30": visits}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(schedule, "refresh_snapshots", refresh_then_interrupt)
        schedule.refresh_weekly(store, feed_df)

    reopened_store = Store(spark, store.root)
    schedule.refresh_weekly(reopened_store, feed_df)
    run_log_df = reopened_store.read(schedule.WEEKLY_RUNS)
    assert collect_sorted_tuples(run_log_df, "current_changed", "history_changed") == [
        (2, 3)
    ]
