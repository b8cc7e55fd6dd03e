"""Test lineage, value drift and interval repair against hand-computed results."""

from chartledger.jobs.upkeep import repair_intervals
from chartledger.jobs.writes import replace_table
from chartledger.model import FEED, HISTORY
from chartledger.plans.audits import find_invalid_intervals, build_record_lineage
from chartledger.plans.feed_reports import compute_value_drift
from tests.support import (
    day,
    build_feed_rows,
    create_df,
    create_raw_df,
    record,
    collect_sorted_tuples,
)


def test_lineage_covers_every_raw_row_outcome(spark):
    visits = [
        ("K1", "2024-01-05"),
        ("K1", "2024-03-05"),
        ("K1", "2024-03-05"),
        ("K1", None),
    ]
    visits += [(None, "2024-01-05"), ("K2", None)]
    lineage_df = build_record_lineage(
        create_raw_df(spark, *(record(*visit) for visit in visits))
    )
    assert collect_sorted_tuples(
        lineage_df, "raw_id", "fate", "superseded_by", "in_current"
    ) == [
        (1, "version", None, False),
        (2, "superseded", 3, False),
        (3, "version", None, True),
        (4, "undated", None, False),
        (5, "keyless", None, False),
        (6, "undated", None, True),
    ]


def test_drift_is_one_half_when_half_the_rows_have_a_new_code(spark):
    genders_by_date = {
        "2025-03-31": ["male", "female"] * 2,
        "2025-06-30": ["male", " female ", "X", "X"],
    }
    snapshots = {
        date: [record(gender=code) for code in codes]
        for date, codes in genders_by_date.items()
    }
    drift_df = compute_value_drift(
        create_df(spark, FEED, build_feed_rows(snapshots)), ["gender"]
    )
    actual = collect_sorted_tuples(
        drift_df, "snapshot_date", "drift", "top_mover", "share_change"
    )
    assert actual == [(day("2025-06-30"), 0.5, "X", 0.5)]


def test_repair_fixes_all_invalid_intervals(spark, store):
    def get_month_start(month):
        return month and day(f"2024-{month:02d}-01")

    overlap = (1, 4)
    gap = (3, 4)
    open_non_latest = (6, None)
    closed_latest = (8, 9)
    versions = [
        dict(
            id=f"v{start}",
            patient_id="p",
            valid_from=get_month_start(start),
            valid_to=get_month_start(end),
        )
        for start, end in (overlap, gap, open_non_latest, closed_latest)
    ]
    replace_table(store, HISTORY, create_df(spark, HISTORY, versions))
    assert find_invalid_intervals(store.read(HISTORY)).count() == 4

    repair_intervals(store)
    months_df = store.read(HISTORY).selectExpr("month(valid_from)", "month(valid_to)")
    assert collect_sorted_tuples(months_df) == [(1, 3), (3, 6), (6, 8), (8, None)]
    assert find_invalid_intervals(store.read(HISTORY)).isEmpty()
