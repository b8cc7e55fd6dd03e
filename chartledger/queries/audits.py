"""Data quality audits of the raw table and the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.model import CURRENT, HISTORY, RAW
from chartledger.plans import audits
from chartledger.sources.tables import read_table, read_tables


def duplicate_insurance_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the raw table and the current mart."""
    return audits.find_duplicate_insurance_numbers(
        read_tables(spark, data_dir, RAW, CURRENT)
    )


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records superseded by a later same-day record with different values."""
    return audits.find_same_day_conflicts(read_table(spark, data_dir, RAW))


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's outcome in a full rebuild, to trace mart values to their source."""
    return audits.build_record_lineage(read_table(spark, data_dir, RAW))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insurance numbers with conflicting birth dates, genders or blood types."""
    return audits.find_identity_conflicts(read_table(spark, data_dir, RAW))


def length_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would be truncated or rejected if history column widths were enforced."""
    return audits.find_length_overflows(read_table(spark, data_dir, RAW))


def history_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored validity intervals that are empty, overlap, or are incorrectly open or closed."""
    return audits.find_invalid_intervals(read_table(spark, data_dir, HISTORY))


def reconcile_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose current row does not reconcile with exactly one open history version."""
    current_df = read_table(spark, data_dir, CURRENT)
    history_df = read_table(spark, data_dir, HISTORY)
    return audits.find_unreconciled_patients(current_df, history_df)
