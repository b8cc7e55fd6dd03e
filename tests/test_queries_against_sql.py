"""Compare every deterministic query with its DuckDB SQL reference implementation."""

import pytest

from chartledger.queries import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    feed,
    feed_sql,
    identity,
    identity_sql,
    loads,
    loads_sql,
    lookups,
    lookups_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    loads.full_refresh: loads_sql.REFRESHED_MARTS,
    loads.initial_load: loads_sql.INITIAL_CURRENT_MART,
    loads.query_loaded_store: loads_sql.STORE_QUERY_RESULTS,
    loads.transform_marts: loads_sql.TRANSFORM_REPORT,
    loads.switch_strategy_load: loads_sql.STRATEGY_OUTCOMES,
    loads.rebuild_current_mart: loads_sql.REBUILT_CURRENT_MART,
    loads.rebuild_history_mart: loads_sql.REBUILT_HISTORY_MART,
    loads.merge_current_mart: loads_sql.MERGED_CURRENT_MART,
    loads.merge_history_mart: loads_sql.MERGED_HISTORY_MART,
    loads.upsert_current_mart: loads_sql.UPSERTED_CURRENT_MART,
    loads.merge_delta_history: loads_sql.DELTA_MERGED_HISTORY,
    loads.append_new_versions: loads_sql.APPENDED_HISTORY,
    snapshots.quarantine_rejects: snapshots_sql.REJECTED_ROWS,
    snapshots.reject_report: snapshots_sql.REJECT_REPORT,
    snapshots.ingest_snapshots: snapshots_sql.INGESTED_SNAPSHOTS,
    snapshots.replay_snapshots_current: snapshots_sql.REPLAYED_CURRENT_MART,
    snapshots.replay_snapshots_history: snapshots_sql.REPLAYED_HISTORY_MART,
    snapshots.refresh_after_stop: snapshots_sql.LOAD_LOG,
    snapshots.mart_change_feed: snapshots_sql.MART_CHANGES,
    snapshots.scheduled_refresh: snapshots_sql.WEEKLY_RUNS,
    snapshots.purge_departed_patients: snapshots_sql.DEPARTED_PATIENTS,
    feed.csv_scan: feed_sql.SCANNED_RECORDS,
    feed.csv_header_audit: feed_sql.HEADER_AUDIT,
    feed.clean_feed: feed_sql.CLEANED_FEED,
    feed.ingest_summary: feed_sql.INGEST_SUMMARY,
    feed.feed_column_profile: feed_sql.COLUMN_PROFILE,
    feed.feed_value_drift: feed_sql.VALUE_DRIFT,
    feed.snapshot_diff: feed_sql.SNAPSHOT_DIFFERENCES,
    feed.reject_rates_by_provider: feed_sql.PROVIDER_REJECT_RATES,
    feed.patients_lost_to_rejects: feed_sql.PATIENTS_LOST,
    feed.reject_resolution: feed_sql.REJECT_OUTCOMES,
    quality.quality_suite: quality_sql.SUITE_RESULTS,
    quality.quality_gate: quality_sql.QUALITY_GATE_RESULT,
    quality.quality_failing_rows: quality_sql.FAILING_ROWS,
    quality.feed_quality_preflight: quality_sql.PREFLIGHT_RESULTS,
    quality.refresh_and_test: quality_sql.QUALITY_TREND,
    quality.primary_key_violations: quality_sql.KEY_VIOLATIONS,
    quality.foreign_key_orphans: quality_sql.ORPHANS,
    quality.row_constraint_check: quality_sql.ROW_RULE_VIOLATIONS,
    audits.duplicate_insurance_numbers: audits_sql.DUPLICATE_NUMBERS,
    audits.same_day_conflicts: audits_sql.SAME_DAY_CONFLICTS,
    audits.record_lineage: audits_sql.RECORD_LINEAGE,
    audits.identity_conflicts: audits_sql.IDENTITY_CONFLICTS,
    audits.length_overflow_audit: audits_sql.LENGTH_OVERFLOWS,
    audits.history_interval_audit: audits_sql.INTERVAL_FAULTS,
    audits.reconcile_current_history: audits_sql.UNRECONCILED_PATIENTS,
    changes.detect_current_changes: changes_sql.CURRENT_CHANGES,
    changes.detect_history_changes: changes_sql.HISTORY_CHANGES,
    changes.late_visit_report: changes_sql.LATE_VISITS,
    changes.ignored_corrections: changes_sql.IGNORED_CORRECTIONS,
    changes.attribute_change_log: changes_sql.ATTRIBUTE_CHANGES,
    changes.compact_history: changes_sql.COMPACT_HISTORY,
    changes.repair_history_intervals: changes_sql.REPAIRED_HISTORY,
    lookups.table_counts: lookups_sql.TABLE_COUNTS,
    lookups.current_lookup: lookups_sql.CURRENT_RECORDS,
    lookups.patient_history_lookup: lookups_sql.REQUESTED_HISTORIES,
    lookups.state_as_of_lookup: lookups_sql.VERSIONS_AS_OF,
    lookups.population_as_of: lookups_sql.POPULATION_AS_OF,
    lookups.open_versions: lookups_sql.OPEN_VERSIONS,
    lookups.export_patient_documents: lookups_sql.DOCUMENT_INDEX,
    reports.month_end_census: reports_sql.MONTH_END_CENSUS,
    reports.marital_status_transitions: reports_sql.STATUS_TRANSITIONS,
    reports.visit_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.overdue_recall_list: reports_sql.OVERDUE_PATIENTS,
    reports.demographic_rollup: reports_sql.DEMOGRAPHIC_ROLLUP,
    reports.allergy_prevalence: reports_sql.ALLERGY_PREVALENCE,
    identity.near_duplicate_patients: identity_sql.NEAR_DUPLICATES,
    identity.identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    identity.golden_patient_record: identity_sql.GOLDEN_RECORDS,
    identity.emergency_contact_reach: identity_sql.NEAREST_ACTIVE_CONTACTS,
    streams.stream_ingest_files: streams_sql.FILE_LOG,
    streams.stream_current_mart: streams_sql.LIVE_CURRENT_MART,
    streams.stream_history_mart: streams_sql.LIVE_HISTORY_MART,
    streams.stream_distinct_records: streams_sql.DISTINCT_RECORDS,
    streams.stream_reject_windows: streams_sql.HOURLY_REJECTS,
    streams.stream_as_of_lookup: streams_sql.LOOKUP_RESULTS,
}

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "rough_dir", "empty_dir"]
)


@parametrize_datasets
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL[query]))


@parametrize_datasets
def test_ingested_records_match_reference_sql_and_share_load_timestamp(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    raw_df = loads.ingest_csv_files(spark, data_dir)
    expected = run_sql(data_dir, loads_sql.INGESTED_RECORDS)
    assert_same_rows(raw_df.drop("created_at", "updated_at"), expected)
    timestamps = {
        ts for row in raw_df.select("created_at", "updated_at").collect() for ts in row
    }
    assert len(timestamps) <= 1 and None not in timestamps
