"""Merge dry runs and change tracking for the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.jobs import upkeep
from chartledger.model import CURRENT, HISTORY, RAW
from chartledger.plans import changes
from chartledger.sources.store import create_scratch_store
from chartledger.sources.tables import read_table


def detect_current_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the raw table, returning the change type and columns per patient."""
    current_df = read_table(spark, data_dir, CURRENT)
    raw_df = read_table(spark, data_dir, RAW)
    return changes.current_changes(current_df, raw_df)


def detect_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which versions a raw table merge would insert, update (`valid_to`) or leave as is."""
    history_df = read_table(spark, data_dir, HISTORY)
    raw_df = read_table(spark, data_dir, RAW)
    return changes.history_changes(history_df, raw_df)


def late_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving visits and the validity interval that each one splits."""
    history_df = read_table(spark, data_dir, HISTORY)
    raw_df = read_table(spark, data_dir, RAW)
    return changes.find_late_arriving_visits(history_df, raw_df)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source corrections that only a full rebuild would apply to the marts."""
    current_df = read_table(spark, data_dir, CURRENT)
    history_df = read_table(spark, data_dir, HISTORY)
    return changes.find_ignored_corrections(
        current_df, history_df, read_table(spark, data_dir, RAW)
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's attribute changes with the change date and old and new values."""
    return changes.detect_attribute_changes(read_table(spark, data_dir, HISTORY))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history from one row per visit to one row per change in tracked columns."""
    store = create_scratch_store(spark, data_dir, HISTORY)
    upkeep.compact_history(store)
    return store.read(upkeep.COMPACT_HISTORY)


def repair_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with each `valid_to` reset to the patient's next `valid_from`."""
    store = create_scratch_store(spark, data_dir, HISTORY)
    upkeep.repair_intervals(store)
    return store.read(HISTORY)
