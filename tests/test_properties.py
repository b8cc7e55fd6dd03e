"""Tests for invariants that must hold for any input, using the dirty dataset."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chartledger.jobs import transform, upkeep
from chartledger.jobs.ingest import ingest
from chartledger.model import CURRENT, FEED, FEED_FILES, FIELDS, HISTORY, MARTS, RAW
from chartledger.plans import audits, marts
from chartledger.plans.feed import accepted, clean_fields, rejected, validate
from chartledger.queries import loads_sql
from chartledger.sources.csv import split_records
from chartledger.sources.store import create_scratch_store
from chartledger.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, settings, collect_sorted_tuples


@pytest.fixture
def rough(spark, rough_files):
    return lambda table: read_table(spark, rough_files, table)


def test_union_of_accepted_and_rejected_rows_equals_input(rough):
    validated_df = validate(rough(FEED))
    combined_df = (
        accepted(validated_df)
        .select("row_id")
        .union(rejected(validated_df).select("row_id"))
    )
    assert_same_rows(combined_df, rough(FEED).select("row_id"))


def test_clean_fields_is_idempotent(rough):
    assert_same_rows(clean_fields(clean_fields(rough(FEED))), clean_fields(rough(FEED)))


def test_rebuilt_marts_pass_integrity_and_reconciliation_checks(rough):
    current_df = marts.current_rows(rough(RAW))
    history_df = marts.versions(rough(RAW))
    assert audits.find_invalid_intervals(history_df).isEmpty()
    assert audits.find_orphaned_versions(current_df, history_df, rough(RAW)).isEmpty()
    assert (
        audits.find_unreconciled_patients(current_df, history_df)
        .filter("versions > 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("load", "mart"),
    [
        (transform.merge_current, CURRENT),
        (transform.upsert_current, CURRENT),
        (transform.merge_history, HISTORY),
        (transform.merge_delta_history, HISTORY),
        (transform.append_new_versions, HISTORY),
    ],
)
def test_incremental_load_is_idempotent(spark, rough_files, rough, load, mart):
    store = create_scratch_store(spark, rough_files, *MARTS)
    load(store, rough(RAW))
    first_load_df = store.read(mart)
    load(store, rough(RAW))
    assert_same_rows(store.read(mart), first_load_df)


def test_compaction_accounts_for_every_version(spark, rough_files):
    store = create_scratch_store(spark, rough_files, HISTORY)
    upkeep.compact_history(store)
    merged_counts = [
        count
        for (count,) in collect_sorted_tuples(
            store.read(upkeep.COMPACT_HISTORY), "versions_merged"
        )
    ]
    assert sum(merged_counts) == store.count(HISTORY) > len(merged_counts)


def test_task_retries_do_not_affect_rows_or_counts(spark, store, rough_files, rough):
    @F.udf("boolean")
    def fail_first_attempt(should_fail):
        if should_fail and TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the executor is lost")
        return True

    records_df = split_records(rough(FEED_FILES), FIELDS).filter(
        fail_first_attempt(F.col("record_no") == 200)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report = ingest(store, records_df)
    raw_df = store.read(RAW)
    expected = run_sql(rough_files, loads_sql.INGESTED_RECORDS)
    assert_same_rows(raw_df.select(expected.column_names), expected)
    assert (
        store.stage(RAW, raw_df.filter(fail_first_attempt(F.col("id") % 20 == 0))).rows
        == report.rows_inserted
    )
