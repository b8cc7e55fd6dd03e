"""Run data quality checks on a store's tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.jobs import snapshots
from chartledger.model import CURRENT, DATE, BOOLEAN, HISTORY, LONG, RAW, STRING, Table
from chartledger.plans.marts import current_rows, versions
from chartledger.quality.spec import Rule
from chartledger.quality.suite import run_rules, verdict
from chartledger.session import run_concurrently
from chartledger.sources.store import TableState, Store
from chartledger.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Marts built from each snapshot in isolation.
CURRENT_BY_SNAPSHOT = Table(
    "current_by_snapshot", {**CURRENT.types, "snapshot_date": DATE}
)
HISTORY_BY_SNAPSHOT = Table(
    "history_by_snapshot", {**HISTORY.types, "snapshot_date": DATE}
)

QUALITY_RESULTS = Table(
    "quality_results",
    {
        "rule_id": LONG,
        "asset": STRING,
        "column_name": STRING,
        "test_name": STRING,
        "violations": LONG,
        "passed": BOOLEAN,
    },
)

QUALITY_TREND = Table(
    "quality_trend",
    {"snapshot_date": DATE, **QUALITY_RESULTS.types, "violations_change": LONG},
)

FAILURE_MESSAGE = (
    "%(asset)s.%(column_name)s fails %(test_name)s: %(violations)d violations"
)


def read_assets(store: Store, rules: Sequence[Rule]) -> dict[str, DataFrame]:
    """Read the published tables referenced by `rules`."""
    table_names = {rule.asset for rule in rules}.intersection(store.table_names())
    return {name: store.read(store.table(name)) for name in table_names}


def run_quality_gate(store: Store, rules: Sequence[Rule]) -> DataFrame:
    """Check the published tables, save the results, log each failure and return the `verdict`.

    Rules may reference any table in the store. Rules that reference a missing table fail.
    """
    staged = store.stage(
        QUALITY_RESULTS, run_rules(store.spark, rules, read_assets(store, rules))
    )
    store.publish(replace={QUALITY_RESULTS: staged})
    results_df = store.read(QUALITY_RESULTS)
    for failure in sorted(results_df.filter("NOT passed").collect()):
        log.warning(FAILURE_MESSAGE, failure.asDict())
    return verdict(results_df)


def track_snapshot_quality(
    store: Store, feed_df: DataFrame, rules: Sequence[Rule]
) -> None:
    """Rebuild and check the raw table and both marts for each snapshot that is new or has late rows.

    All pending snapshots are processed as one batch. Results are appended to `quality_trend`.
    """
    snapshots.ingest_snapshots(store, feed_df)
    last_checked = snapshots.loaded(store, QUALITY_TREND)
    archive_df = store.read(snapshots.RAW_ARCHIVE)
    rejects_df = store.read(snapshots.FEED_REJECTS).select("snapshot_date")
    ingested = snapshots.list_snapshots(
        archive_df.select("snapshot_date").union(rejects_df)
    )
    pending_dates = [snapshot.day for snapshot in ingested if snapshot > last_checked]
    if not pending_dates:
        return

    is_pending = F.col("snapshot_date") >= pending_dates[0]
    raw_df = archive_df.filter(is_pending).drop("row_id")
    current_part, history_part = run_concurrently(
        store.spark,
        lambda: store.stage(
            CURRENT_BY_SNAPSHOT, current_rows(raw_df, per=["snapshot_date"])
        ),
        lambda: store.stage(
            HISTORY_BY_SNAPSHOT, versions(raw_df, per=["snapshot_date"])
        ),
    )
    assets = {
        RAW.name: raw_df,
        CURRENT.name: store.read_parts(CURRENT_BY_SNAPSHOT, current_part),
        HISTORY.name: store.read_parts(HISTORY_BY_SNAPSHOT, history_part),
    }
    snapshot_dates_df = create_small_df(
        store.spark, zip(pending_dates), "snapshot_date date"
    )
    results_df = run_rules(store.spark, rules, assets, snapshot_dates_df)
    trend_df = _with_violations_change(
        results_df, store.read(QUALITY_TREND).filter(~is_pending)
    ).filter(is_pending)
    new_parts = {
        CURRENT_BY_SNAPSHOT: current_part,
        HISTORY_BY_SNAPSHOT: history_part,
        QUALITY_TREND: store.stage(QUALITY_TREND, trend_df),
    }
    reload_date = last_checked.day if last_checked.day == pending_dates[0] else None
    table_states = {
        table: TableState(
            [*snapshots.parts_excluding_snapshot(store, table, reload_date), part]
        )
        for table, part in new_parts.items()
    }
    store.publish(
        replace=table_states,
        progress=snapshots.snapshot_progress(ingested[-1], QUALITY_TREND),
    )


def _with_violations_change(results_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    previous_violations = F.lag("violations").over(
        Window.partitionBy("rule_id").orderBy("snapshot_date")
    )
    combined_df = results_df.unionByName(previous_df.drop("violations_change"))
    return combined_df.withColumn(
        "violations_change", F.col("violations") - previous_violations
    )
