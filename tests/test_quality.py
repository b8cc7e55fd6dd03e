"""Tests for parsing data quality specs and running quality checks against a store."""

import pytest

from chartledger.jobs.control import set_up
from chartledger.jobs.quality_runs import (
    QUALITY_RESULTS,
    QUALITY_TREND,
    run_quality_gate,
    track_snapshot_quality,
)
from chartledger.jobs.writes import replace_table
from chartledger.model import FEED, RAW
from chartledger.quality.spec import Rule, load_bundled_rules, load_rules_from_yaml
from tests.support import (
    build_feed_rows,
    create_df,
    create_raw_df,
    record,
    collect_sorted_tuples,
)

SPEC = """
assets:
  - name: patient_raw
    columns:
      - name: city
      - name: insurance_number
        tests: [unique, not_null, looks_fine]
      - name: zip_code
        tests:
          - accepted_values: [007, no, "it's"]
"""

UNIQUE_INSURANCE_NUMBER_RULE = Rule(1, "patient_raw", "insurance_number", "unique")


def test_yaml_spec_yields_numbered_rules_without_type_coercion():
    assert load_rules_from_yaml(SPEC) == [
        UNIQUE_INSURANCE_NUMBER_RULE,
        Rule(2, "patient_raw", "insurance_number", "not_null"),
        Rule(3, "patient_raw", "insurance_number", "looks_fine"),
        Rule(4, "patient_raw", "zip_code", "accepted_values", ("007", "no", "it's")),
    ]
    assert load_rules_from_yaml("") == []


@pytest.mark.parametrize("test", ["[unique]", "[[unique, a]]", "{}"])
def test_malformed_test_definition_raises(test):
    with pytest.raises(ValueError, match="a test must be"):
        load_rules_from_yaml(
            f"assets: [{{name: t, columns: [{{name: c, tests: [{test}]}}]}}]"
        )


def test_quality_gate_reports_all_failures_without_aborting(spark, store, caplog):
    insurance_numbers = ["a", "a", "a", "b", None, None]
    replace_table(
        store,
        RAW,
        create_raw_df(spark, *[record(n, zip_code="007") for n in insurance_numbers]),
    )
    summary = run_quality_gate(store, load_rules_from_yaml(SPEC)).first()
    assert (summary.rules_passed, summary.rules_failed, summary.exit_code) == (1, 3, 1)
    violations = collect_sorted_tuples(
        store.read(QUALITY_RESULTS), "rule_id", "violations"
    )
    assert violations == [(1, 1), (2, 2), (3, -1), (4, 0)]
    assert "patient_raw.insurance_number fails not_null: 2 violations" in caplog.text


def test_empty_specs_and_empty_tables_pass_but_missing_tables_fail(store):
    assert collect_sorted_tuples(run_quality_gate(store, [])) == [(0, 0, None, 0)]
    assert run_quality_gate(store, load_bundled_rules()).first().rules_failed == 31
    set_up(store)
    assert collect_sorted_tuples(run_quality_gate(store, load_bundled_rules())) == [
        (31, 0, None, 0)
    ]


def test_quality_trend_tracks_change_since_previous_run(spark, store):
    for snapshot_date, insurance_numbers in {
        "2025-03-31": "aab",
        "2025-06-30": "aabbcc",
    }.items():
        feed_df = create_df(
            spark,
            FEED,
            build_feed_rows({snapshot_date: map(record, insurance_numbers)}),
        )
        track_snapshot_quality(store, feed_df, [UNIQUE_INSURANCE_NUMBER_RULE])
    trend = collect_sorted_tuples(
        store.read(QUALITY_TREND), "violations", "violations_change"
    )
    assert trend == [(1, None), (3, 2)]
