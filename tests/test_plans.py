"""Tests for physical plan properties that query results on small tables cannot reveal."""

import re

import pytest

from chartledger.model import CURRENT, HISTORY, RAW
from chartledger.plans import lookups, marts
from chartledger.queries import audits, changes, feed, identity, quality, reports
from chartledger.queries import lookups as lookup_queries
from chartledger.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        feed.csv_scan,
        feed.snapshot_diff,
        feed.audit_sample,
        feed.reject_resolution,
        quality.feed_quality_preflight,
        quality.quality_failing_rows,
        audits.same_day_conflicts,
        audits.history_interval_audit,
        changes.late_visit_report,
        lookup_queries.state_as_of_lookup,
        lookup_queries.open_versions,
        reports.month_end_census,
        reports.allergy_prevalence,
        identity.near_duplicate_patients,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert not re.findall(
        r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


@pytest.mark.parametrize(
    ("mart", "shuffles"), [(marts.current_rows, 1), (marts.versions, 2)]
)
def test_marts_apply_window_group_limit_before_first_shuffle(
    spark, sample_dir, plan_of, mart, shuffles
):
    plan = plan_of(mart(read_table(spark, sample_dir, RAW)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert operators.count("Exchange") == shuffles
    assert "allergies" not in plan


def test_current_mart_change_detection_shuffles_each_side_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(changes.detect_current_changes(spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_global_row_numbering_avoids_single_partition(spark, sample_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        lookup_queries.open_versions(spark, sample_dir)
    )


def test_patient_lookup_filters_are_pushed_down(spark, sample_dir, plan_of):
    current_df, history_df = (
        read_table(spark, sample_dir, mart) for mart in (CURRENT, HISTORY)
    )
    assert "EqualTo(id,a1bba970" in plan_of(
        lookups.get_patient_record(current_df, "K1")
    )
    assert "EqualTo(patient_id,a1bba970" in plan_of(
        lookups.get_patient_history(history_df, "K1")
    )


def test_validation_prunes_unused_columns(spark, sample_dir, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(feed.ingest_summary(spark, sample_dir))
    )
    assert read_schema.count(":") == 6
