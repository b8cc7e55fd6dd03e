"""Lookup and export queries over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.jobs import exports
from chartledger.model import CONTROL, CURRENT, HISTORY, LOOKUP_REQUESTS, MARTS, RAW
from chartledger.plans import lookups
from chartledger.plans.documents import build_document_index
from chartledger.sources.store import create_scratch_store
from chartledger.sources.tables import read_table, read_tables

TODAY = date(2026, 7, 1)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the raw table and both marts."""
    return lookups.table_counts(read_tables(spark, data_dir, RAW, *MARTS))


def table_preview(
    spark: SparkSession, data_dir: str, rows_per_table: int = 5
) -> DataFrame:
    """Return sample rows from the raw table and marts, plus the full control table, as JSON."""
    tables = read_tables(spark, data_dir, RAW, *MARTS)
    previews = {name: df.limit(rows_per_table) for name, df in tables.items()}
    return lookups.union_as_json(previews | read_tables(spark, data_dir, CONTROL))


def current_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each lookup request."""
    requests = read_table(spark, data_dir, LOOKUP_REQUESTS)
    return lookups.lookup_current_records(
        requests, read_table(spark, data_dir, CURRENT)
    )


def patient_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered versions of each requested patient."""
    requests = read_table(spark, data_dir, LOOKUP_REQUESTS)
    return lookups.histories(requests, read_table(spark, data_dir, HISTORY))


def state_as_of_lookup(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the versions valid on each request's as-of date, using inclusive interval bounds."""
    requests = read_table(spark, data_dir, LOOKUP_REQUESTS)
    return lookups.lookup_versions_as_of(
        requests, read_table(spark, data_dir, HISTORY), today
    )


def population_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2023, 6, 15)
) -> DataFrame:
    """Return a point-in-time view of all patients as of `day`."""
    current = read_table(spark, data_dir, CURRENT)
    history = read_table(spark, data_dir, HISTORY)
    return lookups.get_population_as_of(current, history, day)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open versions, numbered from oldest to newest."""
    return lookups.open_versions(read_table(spark, data_dir, HISTORY))


def export_patient_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both marts as nested JSON documents and read back one index row per document."""
    store = create_scratch_store(spark, data_dir, *MARTS)
    output_dir = f"{store.root}/documents"
    exports.export_documents(store, output_dir)
    return build_document_index(exports.read_documents(spark, output_dir))


def standard_resource_export(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Export standard resources and return each patient's resource or validation errors."""
    store = create_scratch_store(spark, data_dir, CURRENT)
    output_dir = f"{store.root}/resources"
    exports.export_resources(store, output_dir, today)
    return exports.read_resources(spark, output_dir)
