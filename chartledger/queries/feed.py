"""Inspect and profile the source files and the snapshot feed without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.model import CATEGORICAL_FIELDS, FEED, FEED_FILES, FIELDS
from chartledger.plans import estimates, feed_reports
from chartledger.plans.feed import VALIDATION_FLAGS, validate
from chartledger.sources import csv
from chartledger.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from readable CSV files as raw strings, with columns mapped by header."""
    return csv.scan_records(read_table(spark, data_dir, FEED_FILES), FIELDS).drop(
        "file_name"
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing, extra and reordered columns, and whether it can be loaded."""
    return csv.audit_headers(read_table(spark, data_dir, FEED_FILES), FIELDS)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed rows with cleaned fields and email, date and address validation flags."""
    return validate(read_table(spark, data_dir, FEED)).select(
        "row_id", *FIELDS, *VALIDATION_FLAGS
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read, inserted, rejected (by reason) and unusable for the marts, per snapshot."""
    return feed_reports.summarize_ingestion(read_table(spark, data_dir, FEED))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding, cardinality, length and mode per snapshot and column."""
    return feed_reports.profile_columns(read_table(spark, data_dir, FEED))


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in each categorical field between consecutive snapshots."""
    return feed_reports.compute_value_drift(
        read_table(spark, data_dir, FEED), CATEGORICAL_FIELDS
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits added, removed or changed in each snapshot."""
    return feed_reports.diff_snapshots(read_table(spark, data_dir, FEED))


def reject_rates_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate and most common reject reason per snapshot and insurance provider."""
    return feed_reports.compute_reject_rates_by_provider(
        read_table(spark, data_dir, FEED)
    )


def patients_lost_to_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose mart records are missing or stale because rows failed validation."""
    return feed_reports.find_patients_lost_to_rejects(read_table(spark, data_dir, FEED))


def reject_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each quarantined visit as resolved, open or withdrawn."""
    return feed_reports.track_reject_resolution(read_table(spark, data_dir, FEED))


def audit_sample(spark: SparkSession, data_dir: str, one_in: int = 50) -> DataFrame:
    """Draw a deterministic feed sample, stratified by snapshot, provider and validation outcome."""
    return feed_reports.draw_audit_sample(read_table(spark, data_dir, FEED), one_in)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per provider and visit year, with deduplicated rollup totals."""
    return estimates.estimate_distinct_patients(read_table(spark, data_dir, FEED))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find identifiers that occur far too often to belong to one person."""
    return estimates.find_frequent_identifiers(
        read_table(spark, data_dir, FEED), min_share
    )
