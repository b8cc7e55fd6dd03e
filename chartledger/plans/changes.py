"""Change reports: load previews, changes a load would miss, and historical attribute changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import patient_key, parse_telecom
from chartledger.functions.text import cleaned
from chartledger.model import (
    CURRENT,
    IMMUTABLE_COLUMNS,
    HISTORY,
    TRACKED_COLUMNS,
    Table,
)
from chartledger.operators.intervals import (
    VERSION_ORDER,
    prune_superseded_versions,
    get_effective_versions,
)
from chartledger.operators.keyed_loads import (
    find_new_rows,
    detect_changes,
    join_target_and_source,
)
from chartledger.operators.ordering import with_lag
from chartledger.operators.skew import salted_join
from chartledger.plans.feed import get_latest_snapshot_date
from chartledger.plans.marts import MERGED_COLUMNS, current_rows, versions
from chartledger.sources.tables import materialize

LOGGED_ATTRIBUTES = (
    "full_name",
    "address",
    "phone",
    "email",
    "marital_status",
    "nationality",
)


def current_changes(current: DataFrame, raw: DataFrame) -> DataFrame:
    """Preview the change to each patient from merging `raw` into the current mart."""
    changes = detect_changes(current, current_rows(raw), "id", MERGED_COLUMNS[CURRENT])
    return changes.select("id", "change_type", "changed_columns")


def history_changes(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Preview the change to each version from merging `raw` into the history mart."""
    return detect_changes(
        history, versions(raw), "id", MERGED_COLUMNS[HISTORY]
    ).selectExpr(
        "id",
        "if(stored_id IS NULL, source_patient_id, stored_patient_id) AS patient_id",
        "if(stored_id IS NULL, source_valid_from, stored_valid_from) AS valid_from",
        "stored_valid_to",
        "if(source_id IS NULL, stored_valid_to, source_valid_to) AS new_valid_to",
        "change_type",
    )


def find_late_arriving_visits(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Find new versions that predate the patient's latest stored one, and any version they split."""
    latest_starts = history.groupBy("patient_id").agg(
        F.max("valid_from").alias("newest_stored")
    )
    late_visits = materialize(
        find_new_rows(history, versions(raw), "id")
        .join(latest_starts, "patient_id")
        .filter("valid_from < newest_stored")
        .selectExpr(
            "id AS late_id",
            "patient_id",
            "valid_from AS day",
            "date_diff(newest_stored, valid_from) AS days_behind",
        )
    )
    affected_patients = late_visits.select("patient_id").distinct()
    intervals = salted_join(
        history.drop(*TRACKED_COLUMNS),
        affected_patients,
        ["patient_id"],
        spread_by="id",
    )
    candidates = prune_superseded_versions(intervals, "patient_id")
    strictly_inside = F.expr("valid_from < day AND valid_to IS DISTINCT FROM day")
    split_versions = get_effective_versions(
        late_visits, candidates, "patient_id", "day", strictly_inside
    )
    return late_visits.join(
        split_versions.select("late_id", "id"), "late_id", "left"
    ).selectExpr(
        "late_id AS id",
        "patient_id",
        "day AS valid_from",
        "days_behind",
        "id AS split_version_id",
    )


def find_ignored_corrections(
    current: DataFrame, history: DataFrame, raw: DataFrame
) -> DataFrame:
    """Find stored values that differ from the source in columns that merges never update."""

    def find_mismatches(
        mart: Table, joined: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return (
            joined.select(
                F.lit(mart.name),
                "id",
                _unpivot_value_pairs(columns, "stored_", "source_"),
            )
            .toDF("mart", "id", "column_name", "stored_value", "source_value")
            .filter("stored_value IS DISTINCT FROM source_value")
        )

    current_mismatches = find_mismatches(
        CURRENT,
        join_target_and_source(current, current_rows(raw), "id", "inner"),
        IMMUTABLE_COLUMNS,
    )
    history_mismatches = find_mismatches(
        HISTORY,
        join_target_and_source(history, versions(raw), "id", "inner"),
        TRACKED_COLUMNS,
    )
    return current_mismatches.unionByName(history_mismatches)


def detect_attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per version and attribute that differs from the patient's previous version."""
    keyed = history.filter("patient_id IS NOT NULL")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    with_previous = with_lag(
        keyed, "old", tracked_values, ["patient_id"], VERSION_ORDER
    )
    old_values = {
        name: F.col(f"old.{name}") for name in TRACKED_COLUMNS
    } | parse_telecom("old.telecom")
    # Most visits change nothing, so filter those out first to avoid parsing their JSON.
    return (
        with_previous.filter(F.col("old") != tracked_values)
        .withColumns(parse_telecom("telecom"))
        .withColumns({f"old_{name}": value for name, value in old_values.items()})
        .select(
            "patient_id",
            "id",
            "valid_from",
            _unpivot_value_pairs(LOGGED_ATTRIBUTES, "old_", ""),
        )
        .toDF(
            "patient_id",
            "version_id",
            "changed_on",
            "attribute_name",
            "old_value",
            "new_value",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def find_departed_patients(
    current: DataFrame, history: DataFrame, feed: DataFrame
) -> DataFrame:
    """Find patients with no accepted or rejected row in the latest snapshot.

    The result is empty if there is no snapshot.
    """
    last_exports = (
        feed.groupBy(cleaned("insurance_number").alias("number"))
        .agg(F.max("snapshot_date").alias("last_exported"))
        .select(patient_key("number").alias("id"), "last_exported")
    )
    latest_snapshot_date = get_latest_snapshot_date(feed)
    version_counts = history.groupBy(F.col("patient_id").alias("id")).count()
    return (
        current.join(last_exports, "id", "left")
        .filter(
            latest_snapshot_date.isNotNull()
            & ~F.col("last_exported").eqNullSafe(latest_snapshot_date)
        )
        .join(version_counts, "id", "left")
        .withColumn("versions_deleted", F.expr("coalesce(count, 0)"))
        .select("id", "insurance_number", "versions_deleted", "last_exported")
    )


def _unpivot_value_pairs(
    columns: Sequence[str], left_prefix: str, right_prefix: str
) -> Column:
    """Unpivot to one row per column, with its name and both prefixed values cast to strings."""
    stack_args = [
        f"'{name}', string({left_prefix}{name}), string({right_prefix}{name})"
        for name in columns
    ]
    return F.expr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
