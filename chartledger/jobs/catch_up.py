"""Backfill the marts from pending snapshots, either incrementally or in a single rewrite."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.jobs.control import read_strategies
from chartledger.jobs.snapshots import (
    FEED_REJECTS,
    LATE_PATIENTS,
    extended,
    ingest_steps,
    loaded,
    snapshot_progress,
)
from chartledger.jobs.transform import (
    CHANGES,
    get_marts_to_merge,
    update_mart_sources,
    shared_sources,
    stage_mart,
)
from chartledger.jobs.writes import stage_and_validate
from chartledger.model import CURRENT, DATE, HISTORY, LONG, MARTS, RAW, Table
from chartledger.operators.keyed_loads import collapse_batches, merge
from chartledger.plans.feed import accepted, validate
from chartledger.plans.marts import MERGED_COLUMNS, current_rows, versions
from chartledger.sources.store import TableState, Part, Store

log = logging.getLogger(__name__)

# Row counts recorded after each completed load.
LOAD_LOG = Table(
    "load_log",
    {
        "snapshot_date": DATE,
        "raw_rows": LONG,
        "rejected_rows": LONG,
        "current_rows": LONG,
        "history_rows": LONG,
        "open_versions": LONG,
    },
)

# The replayed marts with a lineage column for each row's snapshot. They share the marts' files.
REPLAYED_CURRENT = CURRENT.extended("replayed_current", last_snapshot=DATE)
REPLAYED_HISTORY = HISTORY.extended("replayed_history", inserted_by=DATE)

# Tracks the file paths of the raw table and both marts as of the last mart rebuild.
REBUILT_PROGRESS_KEY = "snapshots/rebuilt"

Step = tuple[date, Table]


def refresh_snapshots(
    store: Store, feed_df: DataFrame, newest_only: bool = False
) -> None:
    """Run all pending steps of `refresh_steps`."""
    for snapshot_date, table in refresh_steps(store, feed_df, newest_only):
        log.info("snapshot %s: %s written", snapshot_date, table.name)


def refresh_steps(
    store: Store, feed_df: DataFrame, newest_only: bool = False
) -> Iterator[Step]:
    """Load new snapshots into the raw table and both marts, yielding after each commit.

    Each write is committed together with its snapshot checkpoint. If the job stops or crashes
    at any point, a new run resumes from the store alone without repeating a write.
    The changes from each merge are appended to the mart's change log in `CHANGES`.
    """
    if loaded(store, RAW) != loaded(store, HISTORY):
        yield from _mart_steps(store)
    for snapshot_date in ingest_steps(store, feed_df, newest_only):
        yield snapshot_date, RAW
        yield from _mart_steps(store)


def replay_current(store: Store, feed_df: DataFrame) -> None:
    """Apply all snapshots to the current mart in one rewrite, as if merged sequentially."""
    snapshots_df = current_rows(
        accepted(validate(feed_df)), ["row_id"], per=["snapshot_date"]
    )
    _replay(store, CURRENT, snapshots_df, REPLAYED_CURRENT)


def replay_history(store: Store, feed_df: DataFrame) -> None:
    """Apply all snapshots to the history mart in one rewrite, as if merged sequentially."""
    snapshots_df = versions(
        accepted(validate(feed_df)), ["row_id"], per=["snapshot_date"]
    )
    _replay(store, HISTORY, snapshots_df, REPLAYED_HISTORY)


def _mart_steps(store: Store) -> Iterator[Step]:
    """Load the marts from the snapshot in the raw table.

    If the marts exactly reflect the raw table before its late-arriving rows, only the patients
    affected by those rows are recomputed.
    """
    marts_to_merge = get_marts_to_merge(read_strategies(store))
    raw_df = store.read(RAW)
    previous_parts = store.parts_before(RAW)
    if previous_parts is not None and store.progress(
        REBUILT_PROGRESS_KEY
    ) == _non_empty_paths(previous_parts, *map(store.parts, MARTS)):
        existing_marts = {mart: store.read(mart) for mart in MARTS}
        sources = update_mart_sources(existing_marts, raw_df, store.read(LATE_PATIENTS))
        yield from _write_marts(store, sources, marts_to_merge)
    else:
        with shared_sources(raw_df) as sources:
            yield from _write_marts(store, sources, marts_to_merge)


def _write_marts(
    store: Store, sources: Mapping[Table, DataFrame], marts_to_merge: Sequence[Table]
) -> Iterator[Step]:
    """Validate and publish both marts along with a load log entry.

    A merge never deletes patients, so a merged current mart is published immediately. A rebuild
    could orphan existing history rows, so publishing is deferred until the new history is ready.
    """
    snapshot = loaded(store, RAW)

    def get_reload_date(mart: Table) -> date | None:
        return snapshot.day if loaded(store, mart).day == snapshot.day else None

    def stage_load(
        mart: Table, source_df: DataFrame, parent_df: DataFrame | None
    ) -> dict[Table, TableState]:
        if mart not in marts_to_merge:
            return {
                mart: TableState(
                    stage_mart(store, mart, source_df, None, parent_df).parts
                )
            }
        # Some values are fixed once merged, so reload a snapshot with late-arriving rows from the
        # state before its first load, unless another job has since modified the mart.
        previous_parts = store.parts_before(mart) if get_reload_date(mart) else None
        base_parts, rollback_date = (
            (store.settled_parts(mart), None)
            if previous_parts is None
            else (previous_parts, snapshot.day)
        )
        staged = stage_mart(
            store, mart, source_df, base_parts, parent_df, day=snapshot.day
        )
        changes = extended(store, CHANGES[mart], staged.changes, rollback_date)
        return {
            mart: TableState(staged.parts, before=base_parts),
            CHANGES[mart]: changes,
        }

    deferred, current_df = {}, store.read(CURRENT)
    if loaded(store, CURRENT) != snapshot or CURRENT not in marts_to_merge:
        deferred = stage_load(CURRENT, sources[CURRENT], None)
        current_df = store.read_parts(CURRENT, *deferred[CURRENT].parts)
        if CURRENT in marts_to_merge:
            store.publish(
                replace=deferred, progress=snapshot_progress(snapshot, CURRENT)
            )
            deferred = {}
            yield snapshot.day, CURRENT

    staged = stage_load(HISTORY, sources[HISTORY], current_df)
    history_df = store.read_parts(HISTORY, *staged[HISTORY].parts)
    log_part = store.stage(
        LOAD_LOG, _build_log_entry(store, snapshot.day, current_df, history_df)
    )
    staged[LOAD_LOG] = extended(store, LOAD_LOG, log_part, get_reload_date(HISTORY))
    progress = snapshot_progress(snapshot, CURRENT, HISTORY)
    if not marts_to_merge:
        paths = _non_empty_paths(
            store.parts(RAW), deferred[CURRENT].parts, staged[HISTORY].parts
        )
        progress = {**progress, REBUILT_PROGRESS_KEY: paths}
    store.publish(replace=deferred | staged, progress=progress)
    yield snapshot.day, HISTORY


def _non_empty_paths(*table_parts: Sequence[Part]) -> list[list[str]]:
    return [[part.path for part in parts if part.rows != 0] for parts in table_parts]


def _build_log_entry(
    store: Store, snapshot_date: date, current_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    rejects_df = store.read(FEED_REJECTS).filter(
        F.col("snapshot_date") == snapshot_date
    )
    return history_df.agg(
        F.lit(snapshot_date).alias("snapshot_date"),
        F.lit(store.count(RAW)).cast("long").alias("raw_rows"),
        rejects_df.select(F.count("*")).scalar().alias("rejected_rows"),
        current_df.select(F.count("*")).scalar().alias("current_rows"),
        F.count("*").alias("history_rows"),
        F.count_if(F.isnull("valid_to")).alias("open_versions"),
    )


def _replay(
    store: Store, mart: Table, snapshots_df: DataFrame, lineage_table: Table
) -> None:
    update_columns = MERGED_COLUMNS[mart]
    renames = {"first_batch": "inserted_by", "last_batch": "last_snapshot"}
    source_df = collapse_batches(
        snapshots_df, "id", "snapshot_date", update_columns
    ).withColumnsRenamed(renames)
    target_df = store.read(mart).withColumns(
        dict.fromkeys(renames.values(), F.lit(None).cast("date"))
    )
    part = stage_and_validate(
        store,
        lineage_table,
        merge(target_df, source_df, "id", [*update_columns, "last_snapshot"]),
    )
    store.publish(replace={mart: part, lineage_table: part})
