"""Tests comparing approximate aggregates, samples and previews with exact results."""

import json
import math
from collections import Counter

import pytest

from chartledger.model import FEED
from chartledger.plans import feed_reports
from chartledger.queries import feed, feed_sql, lookups, reports, reports_sql
from chartledger.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["large_dir", "rough_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_distinct_patients_is_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:4]: row[4]
        for row in query_exact_rows(data_dir, feed_sql.EXACT_DISTINCT_PATIENTS)
    }
    estimates = feed.approx_distinct_patients(spark, data_dir).collect()
    assert Counter(row[:4] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        assert row.approx_patients == pytest.approx(
            exact_counts[row[:4]], rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    durations_by_year = dict(query_exact_rows(data_dir, reports_sql.VERSION_DURATIONS))
    estimates = reports.approx_version_duration_quantiles(spark, data_dir).collect()
    assert sorted(row.start_year for row in estimates) == sorted(durations_by_year)
    for year, count, max_duration, *quantiles in estimates:
        durations = durations_by_year[year]
        assert (count, max_duration, quantiles) == (
            len(durations),
            max(durations),
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in durations
            assert (
                sum(days < estimate for days in durations)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(days <= estimate for days in durations)
                >= (probability - 0.01) * count - 1
            )


def test_all_frequent_values_are_found_with_counts_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in query_exact_rows(data_dir, feed_sql.EXACT_IDENTIFIER_COUNTS)
    }
    tolerance = 0.001 * read_table(spark, data_dir, FEED).count()
    estimates = {
        row[:2]: row[2]
        for row in feed.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count >= 2 * tolerance
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            exact_counts[value] >= tolerance
            and abs(estimate - exact_counts[value]) <= tolerance
        )


def test_audit_sample_has_exact_size_per_stratum_and_no_position_bias(spark, data_dir):
    strata = {row[0]: row[1:] for row in query_exact_rows(data_dir, feed_sql.STRATA)}
    sample = feed.audit_sample(spark, data_dir).collect()
    assert len({row.row_id for row in sample}) == len(sample)
    assert all(row[1:] == strata[row.row_id][:4] for row in sample)
    expected_sizes = {row[:4]: math.ceil(row[3] / 50) for row in strata.values()}
    assert Counter(row[1:] for row in sample) == expected_sizes
    if len(sample) >= 1000:
        in_lower_half = [
            strata[row.row_id][4] <= row.stratum_rows / 2 for row in sample
        ]
        assert 0.45 <= sum(in_lower_half) / len(sample) <= 0.55


def test_audit_sample_is_independent_of_row_order(spark, sample_dir):
    feed_df = read_table(spark, sample_dir, FEED)
    shuffled_df = feed_df.repartition(5, "email").sortWithinPartitions("address")
    assert_same_rows(
        feed_reports.draw_audit_sample(shuffled_df, 50),
        feed_reports.draw_audit_sample(feed_df, 50),
    )


def test_table_preview_returns_complete_source_rows(spark, sample_dir):
    preview_rows = lookups.table_preview(spark, sample_dir).distinct().collect()
    expected_sizes = {
        "patient_raw": 5,
        "patient_current": 5,
        "patient_history": 5,
        "load_control": 2,
    }
    assert Counter(row.table_name for row in preview_rows) == expected_sizes
    for table, key, row_json in preview_rows:
        (source_row,) = run_sql(
            sample_dir, f"FROM {table} WHERE #1::VARCHAR = '{key}'"
        ).to_pylist()
        fields = json.loads(row_json)
        assert list(fields) == list(source_row)
        assert all(
            fields[name] == value
            for name, value in source_row.items()
            if type(value) is str
        )
