"""End-to-end pipeline from CSV files to both marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartledger.jobs.control import set_up
from chartledger.jobs.ingest import IngestReport, ingest
from chartledger.jobs.transform import MartReport, transform
from chartledger.model import FIELDS, Table
from chartledger.sources.csv_folder import read_records
from chartledger.sources.store import Store


@dataclass(frozen=True)
class RefreshReport:
    """Counts of rows read, inserted and rejected, and each mart's net change."""

    ingestion: IngestReport
    marts: dict[Table, MartReport]


def refresh(store: Store, records_df: DataFrame) -> RefreshReport:
    """Set up the store, ingest a batch's `split_records` output and load both marts.

    The mart loads are idempotent: rerunning on the same files changes neither mart.
    """
    set_up(store)
    ingest_report = ingest(store, records_df)
    return RefreshReport(ingest_report, transform(store))


def refresh_from_folder(store: Store, folder: str) -> RefreshReport:
    """Run `refresh` on a folder of CSV files."""
    return refresh(store, read_records(store.spark, folder, FIELDS))
