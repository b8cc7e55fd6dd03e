"""Ingest a CSV batch into a raw table with sequential ids, a quarantine table and a file log."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.model import (
    DATE,
    FIELDS,
    BOOLEAN,
    LONG,
    RAW,
    STRING,
    STRING_FIELDS,
    Table,
)
from chartledger.operators.ordering import (
    assign_global_row_numbers,
    with_partition_positions,
)
from chartledger.plans.feed import (
    accepted,
    clean_fields,
    add_validation_flags,
    rejected,
    cast_date_fields,
)
from chartledger.session import cached, run_concurrently
from chartledger.sources.csv import RECORD_ORDER, parse_record_fields
from chartledger.sources.csv_folder import read_records
from chartledger.sources.store import Part, Store
from chartledger.sources.tables import materialized

log = logging.getLogger(__name__)

FILE_REJECTS = Table(
    "file_rejects",
    {
        "file_id": LONG,
        "file_name": STRING,
        "record_no": LONG,
        **STRING_FIELDS,
        "reject_reason": STRING,
    },
)

FILE_LOG = Table(
    "file_log",
    {
        "file_id": LONG,
        "file_name": STRING,
        "readable": BOOLEAN,
        "rows_inserted": LONG,
        "rows_rejected": LONG,
        "newest_visit": DATE,
    },
)


@dataclass(frozen=True)
class IngestReport:
    """Summary counts for an ingested batch. See `file_log` and `file_rejects` for details."""

    rows_read: int
    rows_inserted: int
    rows_rejected: int
    files_refused: int

    @property
    def exit_code(self) -> int:
        """Return 1 if any file was rejected (the others are still loaded), otherwise 0."""
        return int(self.files_refused > 0)


def ingest(store: Store, records_df: DataFrame) -> IngestReport:
    """Overwrite the raw table, quarantine and file log from a batch's `split_records` output.

    Each batch is a full snapshot, so the raw table ends up empty if no records are accepted.
    """
    parts = stage_ingest(store, records_df)
    store.publish(replace=parts)
    rows_inserted = parts[RAW].rows
    rows_rejected = parts[FILE_REJECTS].rows
    files_rejected = store.read(FILE_LOG).filter("NOT readable").count()
    report = IngestReport(
        rows_inserted + rows_rejected, rows_inserted, rows_rejected, files_rejected
    )
    log.info("%s", report)
    if files_rejected:
        log.warning(
            "%d files were refused for their header; see %s",
            files_rejected,
            FILE_LOG.name,
        )
    return report


def ingest_folder(store: Store, folder: str) -> IngestReport:
    """Run `ingest` on a folder of CSV files, in file name order."""
    return ingest(store, read_records(store.spark, folder, FIELDS))


def stage_ingest(
    store: Store, records_df: DataFrame, id_offset: int = 0
) -> dict[Table, Part]:
    """Parse the files once and stage all three outputs. Raw ids start at `id_offset + 1`.

    A single range shuffle both distributes large files and orders the records for numbering.
    Range partitioning samples its input first, so the records are cached to avoid splitting
    every file twice.
    """
    flagged_df = add_validation_flags(
        parse_record_fields(records_df.repartitionByRange(*RECORD_ORDER), FIELDS)
    )
    indexed_df = clean_fields(
        with_partition_positions(flagged_df, "accepted", RECORD_ORDER)
    )
    with cached(records_df), materialized(indexed_df) as validated_df:

        def stage_raw() -> Part:
            numbered_df = assign_global_row_numbers(
                accepted(validated_df), "id", first=id_offset + 1
            )
            return store.stage(RAW, with_load_timestamp(numbered_df))

        parts = run_concurrently(
            store.spark,
            stage_raw,
            lambda: store.stage(
                FILE_REJECTS, rejected(validated_df.filter("record_no > 0"))
            ),
            lambda: store.stage(FILE_LOG, _build_file_log(validated_df)),
        )
    return dict(zip((RAW, FILE_REJECTS, FILE_LOG), parts, strict=True))


def with_load_timestamp(df: DataFrame) -> DataFrame:
    """Add one load timestamp to all rows. It is a literal, so task retries write the same value."""
    return df.withColumns(
        dict.fromkeys(("created_at", "updated_at"), F.lit(datetime.now(UTC)))
    )


def _build_file_log(validated_df: DataFrame) -> DataFrame:
    return (
        cast_date_fields(validated_df)
        .groupBy("file_id", "file_name", "readable")
        .agg(
            F.expr("count_if(accepted) AS rows_inserted"),
            F.expr("count_if(record_no > 0 AND NOT accepted) AS rows_rejected"),
            F.expr("max(if(accepted, last_visit_date, NULL)) AS newest_visit"),
        )
    )
