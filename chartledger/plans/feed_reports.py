"""Reports on the snapshot feed: ingestion counts, validation results and changes over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.arrays import literal_array
from chartledger.functions.text import cleaned, changed_columns
from chartledger.model import FIELDS, HISTORY
from chartledger.operators.grouping import latest_per_key
from chartledger.operators.sampling import stratified_sample
from chartledger.plans.feed import (
    REJECT_REASONS,
    accepted,
    clean_fields,
    get_latest_snapshot_date,
    list_snapshot_dates,
    cast_date_fields,
    validate,
    build_validation_aggregates,
)
from chartledger.plans.marts import MART_FILTERS

VISIT_KEY = ("insurance_number", "last_visit_date")


def summarize_ingestion(feed: DataFrame) -> DataFrame:
    """Count rows read, inserted, rejected by reason, and unusable for the marts, per snapshot."""
    counts = (
        cast_date_fields(validate(feed))
        .groupBy("snapshot_date")
        .agg(
            *build_validation_aggregates(),
            F.expr("count_if(accepted) AS rows_inserted"),
            F.expr("count_if(accepted AND insurance_number IS NULL) AS keyless_rows"),
            F.expr("count_if(accepted AND last_visit_date IS NULL) AS undated_rows"),
        )
    )
    total_cols = ["rows_read", "rows_inserted", "rows_rejected"]
    return counts.select(
        "snapshot_date", *total_cols, *REJECT_REASONS, "keyless_rows", "undated_rows"
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile each field per snapshot: null, blank and padded counts, and cleaned value statistics.

    Raw values are aggregated first, so each distinct value is cleaned only once.
    """
    group_cols = ["snapshot_date", "column_name"]
    unpivoted = feed.unpivot("snapshot_date", list(FIELDS), "column_name", "given")
    value_counts = (
        unpivoted.groupBy(*group_cols, "given")
        .count()
        .withColumn("value", cleaned("given"))
        .groupBy(*group_cols, "value")
        .agg(
            F.expr("sum(count) AS all_rows"),
            F.expr("sum(if(given <=> value, 0, count)) AS altered_rows"),
        )
    )
    profiles = value_counts.groupBy(*group_cols).agg(
        F.expr("sum(if(value IS NULL, all_rows - altered_rows, 0)) AS null_rows"),
        F.expr("sum(if(value IS NULL, altered_rows, 0)) AS blank_rows"),
        F.expr("sum(if(value IS NULL, 0, altered_rows)) AS padded_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
        F.expr(
            "min(struct(-all_rows AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    top_value_cols = {
        "top_value": F.col("top.value"),
        "top_rows": F.expr("coalesce(-top.rank, 0)"),
    }
    return profiles.withColumns(top_value_cols).drop("top")


def compute_value_drift(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure drift in each field's distribution of cleaned values between consecutive snapshots.

    `drift` is the total variation distance, from 0 to 1: the share of rows that would have to
    change to restore the previous distribution. `top_mover` is the value whose share changed
    most, by `share_change`. Null counts as a value. This detects a site changing how it encodes
    a field, even when every row passes validation.
    """
    snapshot_sizes = sorted(feed.groupBy("snapshot_date").count().collect())
    snapshot_dates = literal_array([day for day, _ in snapshot_sizes], "date")
    totals = literal_array([row_count for _, row_count in snapshot_sizes], "double")

    # Use each snapshot's counts twice: for its own comparison and as the baseline for the next.
    counts = (
        clean_fields(feed)
        .unpivot("snapshot_date", list(columns), "column_name", "value")
        .groupBy("snapshot_date", "column_name", "value")
        .count()
        .withColumn(
            "own_turn",
            F.array_position(snapshot_dates, F.col("snapshot_date")).cast("int"),
        )
        .withColumn("share", F.col("count") / F.element_at(totals, F.col("own_turn")))
        .withColumn("turn", F.expr("explode(array(own_turn, own_turn + 1))"))
        .filter(F.col("turn").between(2, len(snapshot_sizes)))
    )
    snapshot_date = F.element_at(snapshot_dates, F.col("turn")).alias("snapshot_date")
    return (
        counts.groupBy(snapshot_date, "column_name", "value")
        .agg(F.expr("sum(if(turn = own_turn, share, -share)) AS change"))
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.expr("sum(abs(change)) / 2 AS drift"),
            F.expr("min(struct(-abs(change), value, change)) AS top"),
        )
        .withColumns(
            {"top_mover": F.col("top.value"), "share_change": F.col("top.change")}
        )
        .drop("top")
    )


def diff_snapshots(feed: DataFrame) -> DataFrame:
    """Return the visits added, removed or changed between consecutive snapshots.

    Uses a window partitioned by visit, with at most one row per snapshot in each partition, so
    the feed is validated once and no self-join is needed.
    """
    snapshot_dates = literal_array(list_snapshot_dates(feed), "date")
    compare_cols = [name for name in FIELDS if name not in VISIT_KEY]
    eligible = accepted(validate(feed)).filter(MART_FILTERS[HISTORY])
    snapshot_visits = latest_per_key(
        eligible, [*VISIT_KEY, "snapshot_date"], ["row_id"]
    ).select(
        *VISIT_KEY,
        F.array_position(snapshot_dates, F.col("snapshot_date"))
        .cast("int")
        .alias("turn"),
        F.struct(*compare_cols).alias("new"),
    )

    snapshot_index = F.col("turn")
    visit_window = Window.partitionBy(*VISIT_KEY).orderBy("turn")
    compared = snapshot_visits.withColumns(
        {
            "old": F.lag("new").over(visit_window),
            "stayed": F.lag(snapshot_index)
            .over(visit_window)
            .eqNullSafe(snapshot_index - 1),
            "stays": F.lead(snapshot_index)
            .over(visit_window)
            .eqNullSafe(snapshot_index + 1),
        }
    ).withColumn(
        "changes",
        F.when(F.col("stayed"), changed_columns(compare_cols, "old.", "new.")),
    )

    upsert_event = F.when(~F.col("stayed"), "added").when(
        F.isnotnull("changes"), "changed"
    )
    delete_event = F.when(~F.col("stays"), "removed")
    events = F.posexplode(F.array(upsert_event, delete_event)).alias(
        "delay", "change_type"
    )
    event_snapshot_index = snapshot_index + F.col("delay")
    return (
        compared.select(*VISIT_KEY, snapshot_index, "changes", events)
        .filter(
            F.isnotnull("change_type")
            & event_snapshot_index.between(2, F.size(snapshot_dates))
        )
        .select(
            F.element_at(snapshot_dates, event_snapshot_index).alias("snapshot_date"),
            *VISIT_KEY,
            "change_type",
            F.expr("if(change_type = 'changed', changes, NULL) AS changed_columns"),
        )
    )


def compute_reject_rates_by_provider(feed: DataFrame) -> DataFrame:
    """Compute the reject rate and most common reject reason per snapshot and insurer."""
    counts = (
        validate(feed)
        .groupBy("snapshot_date", "insurance_provider")
        .agg(*build_validation_aggregates())
    )
    max_count = F.greatest(*REJECT_REASONS)
    top_reason = F.coalesce(
        *[F.when(F.col(reason) == max_count, reason) for reason in REJECT_REASONS]
    )
    return counts.withColumns(
        {
            "reject_rate": F.expr("rows_rejected / rows_read"),
            "top_reason": F.when(max_count > 0, top_reason),
        }
    ).drop(*REJECT_REASONS)


def find_patients_lost_to_rejects(feed: DataFrame) -> DataFrame:
    """Find insurance numbers `missing` or `outdated` in the marts due to rejects, per snapshot."""
    effect = F.expr("""CASE WHEN accepted_rows = 0 THEN 'missing'
                WHEN coalesce(last_rejected_visit > last_accepted_visit,
                              last_rejected_visit IS NOT NULL) THEN 'outdated' END""")
    return (
        cast_date_fields(validate(feed))
        .groupBy("snapshot_date", "insurance_number")
        .agg(
            F.expr("count_if(accepted) AS accepted_rows"),
            F.expr("count_if(NOT accepted) AS rejected_rows"),
            F.expr("max(if(accepted, last_visit_date, NULL)) AS last_accepted_visit"),
            F.expr("max(if(accepted, NULL, last_visit_date)) AS last_rejected_visit"),
        )
        .withColumn("effect", effect)
        .filter("insurance_number IS NOT NULL AND effect IS NOT NULL")
    )


def track_reject_resolution(feed: DataFrame) -> DataFrame:
    """Report the resolution status of visits that had only rejected rows in some snapshot."""
    blocked_visits = (
        cast_date_fields(validate(feed))
        .filter(MART_FILTERS[HISTORY])
        .groupBy(*VISIT_KEY)
        .agg(
            F.expr("collect_set(snapshot_date) AS seen"),
            F.expr("collect_set(if(accepted, snapshot_date, NULL)) AS passed"),
        )
        .withColumn("blocked", F.array_except("seen", "passed"))
        .filter("size(blocked) > 0")
    )
    status = (
        F.when(F.isnotnull("resolved_on"), "resolved")
        .when(F.array_max("blocked") == get_latest_snapshot_date(feed), "open")
        .otherwise("withdrawn")
    )
    outcomes = blocked_visits.selectExpr(
        *VISIT_KEY,
        "blocked",
        "array_min(blocked) AS first_blocked",
        "bigint(size(blocked)) AS snapshots_blocked",
        "array_min(filter(passed, day -> day > array_min(blocked))) AS resolved_on",
    )
    return outcomes.withColumn("status", status).drop("blocked")


def draw_audit_sample(feed: DataFrame, one_in_n: int, seed: int = 0) -> DataFrame:
    """Sample rows for manual review, stratified by snapshot, insurer and validation outcome."""
    strata = ["snapshot_date", "insurance_provider", "accepted"]
    outcomes = validate(feed).select("row_id", *strata)
    return stratified_sample(outcomes, strata, "row_id", one_in_n, seed)
