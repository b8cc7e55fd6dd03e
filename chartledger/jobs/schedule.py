"""Weekly refresh job, with a run log that reconciles row counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import utc_day
from chartledger.jobs.catch_up import refresh_snapshots
from chartledger.jobs.control import set_up
from chartledger.jobs.snapshots import loaded
from chartledger.model import CURRENT, DATE, HISTORY, LONG, MARTS, RAW, Table
from chartledger.operators.keyed_loads import count_changed_keys
from chartledger.sources.store import EMPTY_PART, TableState, Store

WEEK = timedelta(days=7)

WEEKLY_RUNS = Table(
    "weekly_runs",
    {
        **dict.fromkeys(("week_start", "snapshot_date"), DATE),
        **dict.fromkeys(
            ("rows_arrived", "rows_superseded", "raw_rows", "rejected_rows"), LONG
        ),
        **dict.fromkeys(("current_rows", "history_rows"), LONG),
        **dict.fromkeys(("current_changed", "history_changed"), LONG),
    },
)

# Pre-run state of each mart, retained until the run is logged. These share the marts' files.
BEFORE_RUN = {mart: mart.extended(f"{mart.name}_before_run") for mart in MARTS}
STARTED_PROGRESS_KEY = f"{WEEKLY_RUNS.name}/started"


def refresh_weekly(store: Store, feed_df: DataFrame, today: date = date.max) -> None:
    """Run a refresh for each unprocessed UTC week that received rows and has ended by `today`.

    Each run reads the rows received through its Sunday and loads the latest snapshot among them,
    or that snapshot's late-arriving rows. It appends a row to `weekly_runs`, which also counts rows
    received for older snapshots. If no week is due, an initialized store is left unchanged. A run
    that is interrupted and restarted logs the same result as an uninterrupted one.
    """
    set_up(store)
    last_completed_week = date.fromisoformat(
        store.progress(WEEKLY_RUNS.name, date.min.isoformat())
    )
    weekly_df = feed_df.withColumn(
        "week_start", F.trunc(utc_day("received_at"), "week")
    )
    for (week_start,) in sorted(
        weekly_df.select("week_start").dropna().distinct().collect()
    ):
        if last_completed_week < week_start <= today - WEEK:
            _refresh_week(
                store, weekly_df.filter(F.col("week_start") <= week_start), week_start
            )


def _refresh_week(store: Store, received_df: DataFrame, week_start: date) -> None:
    if store.progress(STARTED_PROGRESS_KEY) != week_start.isoformat():
        initial_states = {
            BEFORE_RUN[mart]: TableState(store.settled_parts(mart)) for mart in MARTS
        }
        store.publish(
            replace=initial_states,
            progress={STARTED_PROGRESS_KEY: week_start.isoformat()},
        )
    before_dfs = {mart: store.read(BEFORE_RUN[mart]) for mart in MARTS}
    refresh_snapshots(store, received_df, newest_only=True)
    snapshot = loaded(store, RAW)

    def count_changes(mart: Table) -> Column:
        return count_changed_keys(before_dfs[mart], store.read(mart), mart.key).scalar()

    counts = {
        "rows_arrived": F.count("*"),
        "rows_superseded": F.count_if(F.col("snapshot_date") < snapshot.day),
        "raw_rows": store.count(RAW),
        "rejected_rows": snapshot.rows - store.count(RAW),
        "current_rows": store.count(CURRENT),
        "history_rows": store.count(HISTORY),
        "current_changed": count_changes(CURRENT),
        "history_changed": count_changes(HISTORY),
    }
    run_log_df = (
        received_df.filter(F.col("week_start") == week_start)
        .agg(*[F.lit(count).cast("long").alias(name) for name, count in counts.items()])
        .withColumns(
            {"week_start": F.lit(week_start), "snapshot_date": F.lit(snapshot.day)}
        )
    )
    store.publish(
        replace=dict.fromkeys(BEFORE_RUN.values(), EMPTY_PART),
        append={WEEKLY_RUNS: store.stage(WEEKLY_RUNS, run_log_df)},
        progress={WEEKLY_RUNS.name: week_start.isoformat()},
    )
