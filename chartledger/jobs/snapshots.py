"""Ingestion of a full-snapshot feed, with one load per snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import patient_key
from chartledger.jobs.ingest import with_load_timestamp
from chartledger.model import (
    DATE,
    DATE_FIELDS,
    FEED_POSITION_FIELDS,
    BOOLEAN,
    LONG,
    RAW,
    STRING,
    STRING_FIELDS,
    TYPED_FIELDS,
    Table,
)
from chartledger.operators.keyed_loads import find_new_rows
from chartledger.operators.ordering import insert_and_renumber, with_row_number
from chartledger.operators.skew import spread
from chartledger.plans.feed import (
    VALIDATION_FLAGS,
    accepted,
    rejected,
    cast_date_fields,
    validate,
)
from chartledger.session import cached
from chartledger.sources.store import EMPTY_PART, TableState, Part, Store
from chartledger.sources.tables import scratch_steps, create_small_df

log = logging.getLogger(__name__)

FEED_ACCEPTED = Table("feed_accepted", FEED_POSITION_FIELDS | TYPED_FIELDS)
FEED_REJECTS = Table(
    "feed_rejects", FEED_POSITION_FIELDS | STRING_FIELDS | {"reject_reason": STRING}
)

# Staging table for accepted and rejected rows. The accepted files are reused as `feed_accepted`.
DATE_TEXT_COLUMNS = {name: f"{name}_text" for name in DATE_FIELDS}
FEED_VALIDATED = FEED_ACCEPTED.extended(
    "feed_validated",
    **dict.fromkeys((*DATE_TEXT_COLUMNS.values(), "outcome"), STRING),
    **dict.fromkeys((*VALIDATION_FLAGS, "accepted"), BOOLEAN),
)

# Patient names and reject reasons for the clinics, as a projection of the quarantine files.
REJECT_REPORT = Table(
    "reject_report",
    FEED_POSITION_FIELDS
    | dict.fromkeys(("first_name", "last_name", "reject_reason"), STRING),
)

# Raw rows from every load. The raw table references the latest part rather than copying it.
RAW_ARCHIVE = Table("raw_archive", {**FEED_POSITION_FIELDS, **RAW.types})

# Counts of rows skipped because a newer snapshot superseded theirs.
SUPERSEDED = Table("superseded_rows", {"snapshot_date": DATE, "rows_superseded": LONG})

# Patients affected by the most recent insert of late-arriving rows into the raw table.
LATE_PATIENTS = Table("late_patients", {"patient_id": STRING})

# Late-arriving row keys are broadcast. Above this limit, the snapshot is fully reloaded instead.
MAX_LATE_ROWS = 500_000

# Sum of the feed row hashes for the loaded snapshot, including rejected rows.
CHECKSUM_PROGRESS_KEY = "snapshots/checksum"


class Snapshot(NamedTuple):
    """A snapshot's date and number of rows received so far. Ordered by date, then row count."""

    day: date
    rows: int


NO_SNAPSHOT = Snapshot(date.min, 0)


def quarantine(store: Store, feed_df: DataFrame) -> None:
    """Split a feed into `feed_accepted` and `feed_rejects`, overwriting both.

    All rows are validated and written in one pass. Only rejects are reread, to restore raw strings.
    """
    text_cols = {
        text_col: F.when(~F.col("accepted"), F.col(name))
        for name, text_col in DATE_TEXT_COLUMNS.items()
    }
    outcome = F.when(F.col("accepted"), "accepted").otherwise("rejected")
    validated_df = cast_date_fields(
        validate(spread(feed_df)).withColumns({**text_cols, "outcome": outcome})
    )
    parts = store.stage_split(FEED_VALIDATED, validated_df, "outcome")
    invalid_df = store.read_parts(FEED_VALIDATED, parts.get("rejected", EMPTY_PART))
    untyped_df = invalid_df.withColumns(
        {name: F.col(text_col) for name, text_col in DATE_TEXT_COLUMNS.items()}
    )
    accepted_part = parts.get("accepted", EMPTY_PART)
    rejected_part = store.stage(FEED_REJECTS, rejected(untyped_df))
    store.publish(
        replace={
            FEED_ACCEPTED: accepted_part,
            FEED_REJECTS: rejected_part,
            REJECT_REPORT: rejected_part,
        }
    )
    log.info(
        "%d rows accepted, %d rejected; see %s",
        accepted_part.rows,
        rejected_part.rows,
        REJECT_REPORT.name,
    )


def ingest_snapshots(store: Store, feed_df: DataFrame) -> None:
    """Run `ingest_steps` to completion, leaving the latest snapshot in the raw table."""
    for day in ingest_steps(store, feed_df):
        log.info("snapshot %s: %d rows inserted", day, store.count(RAW))


def ingest_steps(
    store: Store, feed_df: DataFrame, newest_only: bool = False
) -> Iterator[date]:
    """Overwrite the raw table with each pending snapshot, oldest first, then yield its date.

    Late-arriving rows for the loaded snapshot give the same result as a single full load. Older
    snapshots are superseded, as are all but the latest with `newest_only`; their skipped rows are
    counted in `superseded_rows`. Pending snapshots are validated once and numbered together, so
    the number of passes does not grow with the backlog.
    """
    available = list_snapshots(feed_df)
    stored = loaded(store, RAW)
    pending = [
        snapshot
        for snapshot in available[-1 if newest_only else 0 :]
        if snapshot > stored
    ]
    _report_superseded(
        store, [snapshot for snapshot in available if snapshot not in pending]
    )
    if not pending:
        return
    if pending[-1].day == stored.day and _add_late_rows(store, feed_df, pending[-1]):
        yield stored.day
        return
    with cached(
        validate(
            _with_row_hash(feed_df.filter(F.col("snapshot_date") >= pending[0].day))
        )
    ) as validated_df:
        rejected_parts = store.stage_split(
            FEED_REJECTS, rejected(validated_df), "snapshot_date"
        )
        numbered_df = with_row_number(
            accepted(validated_df), "id", ["row_id"], ["snapshot_date"]
        )
        raw_parts = store.stage_split(
            RAW_ARCHIVE, with_load_timestamp(numbered_df), "snapshot_date"
        )
        checksums = _collect_checksums(validated_df)
    for snapshot in pending:
        raw_part, rejected_part = (
            parts.get(snapshot.day, EMPTY_PART) for parts in (raw_parts, rejected_parts)
        )
        _publish_load(store, snapshot, checksums[snapshot.day], raw_part, rejected_part)
        yield snapshot.day


def list_snapshots(rows: DataFrame) -> list[Snapshot]:
    """Return the snapshots in `rows`, oldest first, with at most one per calendar day."""
    return sorted(
        Snapshot(*row) for row in rows.groupBy("snapshot_date").count().collect()
    )


def snapshot_progress(snapshot: Snapshot, *tables: Table) -> dict[str, str]:
    """Build the progress entries that mark `snapshot` as loaded into `tables`."""
    return {
        f"snapshots/{table.name}": f"{snapshot.day} {snapshot.rows}" for table in tables
    }


def loaded(store: Store, table: Table) -> Snapshot:
    """Return the latest snapshot loaded into `table`, or `NO_SNAPSHOT`."""
    day, _, row_count = store.progress(f"snapshots/{table.name}", "").partition(" ")
    return (
        Snapshot(date.fromisoformat(day), int(row_count or 0)) if day else NO_SNAPSHOT
    )


def extended(
    store: Store, table: Table, part: Part, reload_date: date | None
) -> TableState:
    """Return the table state with `part` appended, replacing the load for `reload_date` if set."""
    previous_parts = store.parts_before(table) if reload_date else store.parts(table)
    if previous_parts is None:
        previous_parts = parts_excluding_snapshot(store, table, reload_date)
    return TableState([*previous_parts, part], before=previous_parts)


def parts_excluding_snapshot(
    store: Store, table: Table, day: date | None
) -> list[Part]:
    """Return the table's parts, restaged without the snapshot for `day` if one is given."""
    if day is None:
        return store.parts(table)
    return [store.stage(table, store.read(table).filter(F.col("snapshot_date") != day))]


def _add_late_rows(store: Store, feed_df: DataFrame, snapshot: Snapshot) -> bool:
    """Validate only the late-arriving rows and insert them into the loaded snapshot in order.

    Returns False without changing anything if a full reload is required: there are too many late
    rows, `row_id` does not uniquely identify them, previously loaded rows have changed in the
    feed, or another job has overwritten the raw table.
    """
    expected_count = snapshot.rows - loaded(store, RAW).rows
    raw_parts = store.parts(RAW)
    if expected_count > MAX_LATE_ROWS or not set(raw_parts) <= set(
        store.parts(RAW_ARCHIVE)
    ):
        return False
    in_snapshot = F.col("snapshot_date") == snapshot.day
    snapshot_df = _with_row_hash(feed_df.filter(in_snapshot))
    rejects_df = store.read(FEED_REJECTS).filter(in_snapshot)
    raw_df = store.read_parts(RAW_ARCHIVE, *raw_parts).select(
        "id", *FEED_ACCEPTED.columns
    )
    existing_ids_df = raw_df.select("row_id").union(rejects_df.select("row_id"))
    new_ids_df = find_new_rows(
        existing_ids_df, snapshot_df.select("row_id").dropna(), "row_id"
    ).distinct()
    with scratch_steps(store.spark) as steps:
        late_ids_df, late_count = steps.keep_counting(new_ids_df)
        if late_count != expected_count:
            return False
        late_df = steps.keep(
            validate(snapshot_df.join(F.broadcast(late_ids_df), "row_id", "left_semi"))
        )
        checksum = _collect_checksums(snapshot_df)[snapshot.day]
        if checksum - _collect_checksums(late_df)[snapshot.day] != store.progress(
            CHECKSUM_PROGRESS_KEY
        ):
            return False
        accepted_df = accepted(late_df)
        raw_part = store.stage(
            RAW_ARCHIVE,
            with_load_timestamp(
                insert_and_renumber(raw_df, accepted_df, "id", "row_id")
            ),
        )
        late_rejects_df = rejected(late_df).select(FEED_REJECTS.columns)
        rejected_part = store.stage(FEED_REJECTS, rejects_df.union(late_rejects_df))
        patient_ids_df = accepted_df.select(
            patient_key("insurance_number").alias("patient_id")
        )
        late_patients_part = store.stage(
            LATE_PATIENTS, patient_ids_df.dropna().distinct()
        )
    _publish_load(
        store, snapshot, checksum, raw_part, rejected_part, late_patients_part
    )
    return True


def _with_row_hash(feed_df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include null flags to capture their positions.
    columns = FEED_ACCEPTED.columns
    return feed_df.withColumn("_hash", F.xxhash64(*columns, *map(F.isnull, columns)))


def _collect_checksums(hashed_df: DataFrame) -> dict[date, int]:
    checksums_df = hashed_df.groupBy("snapshot_date").agg(
        F.sum(F.col("_hash").cast("decimal(38, 0)"))
    )
    return {day: int(total) for day, total in checksums_df.collect()}


def _publish_load(
    store: Store,
    snapshot: Snapshot,
    checksum: int,
    raw_part: Part,
    rejected_part: Part,
    late_patients_part: Part | None = None,
) -> None:
    """Publish a snapshot load. With `late_patients_part`, also record the previous raw parts."""
    reload_date = snapshot.day if snapshot.day == loaded(store, RAW).day else None
    row_counts = store.progress("snapshots/sizes", {}) | {
        str(snapshot.day): snapshot.rows
    }
    tables = {
        RAW: raw_part,
        RAW_ARCHIVE: extended(store, RAW_ARCHIVE, raw_part, reload_date),
        FEED_REJECTS: extended(store, FEED_REJECTS, rejected_part, reload_date),
    }
    if late_patients_part is not None:
        tables |= {
            RAW: TableState([raw_part], before=store.parts(RAW)),
            LATE_PATIENTS: late_patients_part,
        }
    progress = {
        **snapshot_progress(snapshot, RAW),
        "snapshots/sizes": row_counts,
        CHECKSUM_PROGRESS_KEY: checksum,
    }
    store.publish(replace=tables, progress=progress)


def _report_superseded(store: Store, skipped_snapshots: Sequence[Snapshot]) -> None:
    loaded_counts = store.progress("snapshots/sizes", {})
    reported_counts = store.progress("snapshots/superseded", {})
    skipped_counts = {
        str(day): count - loaded_counts.get(str(day), 0)
        for day, count in skipped_snapshots
    }
    if increased_counts := {
        day: count
        for day, count in skipped_counts.items()
        if count > reported_counts.get(day, 0)
    }:
        log.warning(
            "rows of superseded snapshots were not loaded: %s", increased_counts
        )
        entries = [
            (date.fromisoformat(day), count)
            for day, count in (reported_counts | increased_counts).items()
        ]
        report_part = store.stage(
            SUPERSEDED, create_small_df(store.spark, entries, SUPERSEDED.schema)
        )
        store.publish(
            {SUPERSEDED: report_part},
            progress={"snapshots/superseded": reported_counts | increased_counts},
        )
