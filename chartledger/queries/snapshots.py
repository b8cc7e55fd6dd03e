"""Queries that process a backlog of full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.jobs import catch_up, schedule, snapshots
from chartledger.jobs.control import set_strategies
from chartledger.jobs.transform import CHANGES
from chartledger.jobs.upkeep import purge_absent_patients
from chartledger.model import CURRENT, FEED, FIELDS, HISTORY, MARTS, MERGE
from chartledger.plans.feed import rejected, validate
from chartledger.sources.store import Store, create_scratch_store
from chartledger.sources.tables import read_table


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and rejected feed rows separately and return the rejects with all reasons."""
    store = create_scratch_store(spark)
    snapshots.quarantine(store, read_table(spark, data_dir, FEED))
    return store.read(snapshots.FEED_REJECTS)


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row's patient name and reasons so clinics can fix the source data."""
    rejected_rows = rejected(validate(read_table(spark, data_dir, FEED)))
    return rejected_rows.select(snapshots.REJECT_REPORT.columns)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows each snapshot overwrote the raw table with, with IDs restarting at 1."""
    store = create_scratch_store(spark)
    snapshots.ingest_snapshots(store, read_table(spark, data_dir, FEED))
    return store.read(snapshots.RAW_ARCHIVE).select(
        "snapshot_date", "id", "row_id", *FIELDS
    )


def replay_snapshots_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current mart by merging the snapshots in date order."""
    store = create_scratch_store(spark, data_dir, CURRENT)
    catch_up.replay_current(store, read_table(spark, data_dir, FEED))
    return store.read(catch_up.REPLAYED_CURRENT)


def replay_snapshots_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history mart by merging the snapshots in date order."""
    store = create_scratch_store(spark, data_dir, HISTORY)
    catch_up.replay_history(store, read_table(spark, data_dir, FEED))
    return store.read(catch_up.REPLAYED_HISTORY)


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill between its last two mart writes, resume it and return the load log."""
    feed = read_table(spark, data_dir, FEED)
    store = create_scratch_store(spark)
    set_strategies(store, dict.fromkeys(MARTS, MERGE))
    (latest_snapshot_date,) = feed.select(F.max("snapshot_date")).first()
    for step in catch_up.refresh_steps(store, feed):
        if step == (latest_snapshot_date, CURRENT):
            break

    reopened_store = Store(spark, store.root)
    catch_up.refresh_snapshots(reopened_store, feed)
    return reopened_store.read(catch_up.LOAD_LOG)


def mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates produced by merging each snapshot into the marts."""
    store = create_scratch_store(spark, data_dir, *MARTS)
    set_strategies(store, dict.fromkeys(MARTS, MERGE))
    catch_up.refresh_snapshots(store, read_table(spark, data_dir, FEED))
    current, history = (
        store.read(CHANGES[m]).withColumn("mart", F.lit(m.name)) for m in MARTS
    )
    keys = ["snapshot_date", "mart", "id", "change_type", "patient_id"]
    changes = current.unionByName(history, allowMissingColumns=True)
    return changes.select(*keys, *CURRENT.columns[1:], "valid_from", "valid_to")


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an initially empty store after each week with new feed rows and return the log."""
    store = create_scratch_store(spark)
    schedule.refresh_weekly(store, read_table(spark, data_dir, FEED))
    return store.read(schedule.WEEKLY_RUNS)


def purge_departed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge both marts of patients missing from the latest snapshot and return those patients."""
    store = create_scratch_store(spark, data_dir, *MARTS)
    return purge_absent_patients(store, read_table(spark, data_dir, FEED))
