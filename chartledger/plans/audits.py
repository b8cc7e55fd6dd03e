"""Data quality audits for raw table and mart issues that validation and constraints miss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.patients import full_name, patient_key, version_key
from chartledger.functions.text import changed_columns
from chartledger.model import CURRENT, MAX_COLUMN_LENGTHS, HISTORY, TRACKED_COLUMNS
from chartledger.operators.constraints import find_orphans, find_duplicate_keys
from chartledger.operators.grouping import union_all
from chartledger.operators.intervals import VERSION_ORDER
from chartledger.operators.keyed_loads import find_new_rows
from chartledger.operators.ordering import with_lead
from chartledger.operators.skew import salted_join
from chartledger.plans.marts import MART_FILTERS, VERSIONED_FIELDS, versions


def find_duplicate_insurance_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find insurance numbers, including null, that are duplicated within any of the tables."""
    return union_all(
        find_duplicate_keys(df, ["insurance_number"]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def find_same_day_conflicts(raw: DataFrame) -> DataFrame:
    """Find records that differ from the latest one for the same insurance number and visit date."""
    visit_keys = ["insurance_number", "last_visit_date"]
    records = raw.filter(MART_FILTERS[HISTORY])
    latest_record = F.max_by(F.struct("id", *VERSIONED_FIELDS), "id").alias("kept")
    duplicate_visits = (
        records.groupBy(*visit_keys)
        .agg(latest_record, F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    return (
        salted_join(records, duplicate_visits, visit_keys, spread_by="id")
        .select(
            F.col("id").alias("dropped_id"),
            F.col("kept.id").alias("kept_id"),
            *visit_keys,
            changed_columns(VERSIONED_FIELDS, "", "kept.").alias("differing_columns"),
        )
        .filter("differing_columns IS NOT NULL")
    )


def build_record_lineage(raw: DataFrame) -> DataFrame:
    """Map each raw row to its mart rows and report whether it supplies their values.

    `fate` is `version` if the row supplies the version for its date, `superseded` if the later row
    `superseded_by` does, and `keyless` or `undated` if the insurance number or visit date is null.
    """
    visit_keys = ["insurance_number", "last_visit_date"]
    visits = (
        raw.filter(MART_FILTERS[CURRENT])
        .groupBy(*visit_keys)
        .agg(F.max("id").alias("winner"))
    )
    # After deduplication, each window partition is bounded by the number of distinct visit dates.
    latest_visit_date = F.max("last_visit_date").over(
        Window.partitionBy("insurance_number")
    )
    latest_per_visit = visits.select(
        F.struct(*visit_keys).alias("visit"),
        "winner",
        F.col("last_visit_date").eqNullSafe(latest_visit_date).alias("is_latest"),
    )
    records = raw.select("id", *visit_keys, F.struct(*visit_keys).alias("visit"))
    status_sql = """CASE WHEN insurance_number IS NULL THEN 'keyless'
                   WHEN last_visit_date IS NULL THEN 'undated'
                   WHEN id = winner THEN 'version' ELSE 'superseded' END"""
    return salted_join(
        records, latest_per_visit, ["visit"], "left", spread_by="id"
    ).select(
        F.col("id").alias("raw_id"),
        patient_key("insurance_number").alias("patient_id"),
        version_key(*map(F.col, visit_keys)).alias("version_id"),
        F.expr(f"{status_sql} AS fate"),
        F.expr(
            "if(id != winner AND last_visit_date IS NOT NULL, winner, NULL) AS superseded_by"
        ),
        F.expr("id <=> winner AND is_latest AS in_current"),
    )


def find_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Find insurance numbers with more than one birth date, gender or blood type."""
    attributes = ["birth_date", "gender", "blood_type"]
    grouping_sets = [["insurance_number", name] for name in attributes]
    # Each row of `value_counts` counts one value of one attribute, with nulls for the other two.
    value_counts = (
        raw.filter(MART_FILTERS[CURRENT])
        .groupingSets(grouping_sets, "insurance_number", *attributes)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("grouping(birth_date) = 0 AS by_birth_date"),
        )
    )
    frequency_sort_key = F.when(
        F.isnotnull("birth_date"), F.struct(-F.col("records"), "birth_date")
    )
    return (
        value_counts.groupBy("insurance_number")
        .agg(
            F.expr("sum(if(by_birth_date, records, 0)) AS row_count"),
            *[F.count(name).alias(f"{name}s") for name in attributes],
            F.min(frequency_sort_key)["birth_date"].alias("usual_birth_date"),
        )
        .filter("greatest(birth_dates, genders, blood_types) > 1")
    )


def find_length_overflows(raw: DataFrame) -> DataFrame:
    """Find values that exceed the maximum length declared for their history column."""
    length_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(max_length).alias("declared_width"),
            F.length(name).alias("value_length"),
            F.lit(name == "nationality").alias("cut_in_marts"),
        )
        for name, max_length in MAX_COLUMN_LENGTHS.items()
    ]
    return (
        raw.withColumn("full_name", full_name("first_name", "last_name"))
        .select("id", F.inline(F.array(*length_checks)))
        .filter("value_length > declared_width")
    )


def find_invalid_intervals(history: DataFrame) -> DataFrame:
    """Find versions whose interval is empty or does not end where the patient's next one starts."""
    keyed = history.filter("patient_id IS NOT NULL").drop(*TRACKED_COLUMNS)
    problem = F.expr("""CASE WHEN valid_to <= valid_from THEN 'empty_interval'
                WHEN valid_to IS NULL AND next_valid_from IS NOT NULL THEN 'extra_open'
                WHEN valid_to IS NOT NULL AND next_valid_from IS NULL THEN 'closed_last'
                WHEN valid_to > next_valid_from THEN 'overlap'
                WHEN valid_to < next_valid_from THEN 'gap' END""")
    with_next_start = with_lead(
        keyed, "next_valid_from", "valid_from", ["patient_id"], VERSION_ORDER
    )
    return with_next_start.withColumn("problem", problem).filter("problem IS NOT NULL")


def find_unreconciled_patients(current: DataFrame, history: DataFrame) -> DataFrame:
    """Find current rows that do not have exactly one open version, or that differ from it."""
    is_open = F.isnull("valid_to")
    history_summary = history.groupBy(F.col("patient_id").alias("id")).agg(
        F.count("*").alias("versions"),
        F.count_if(is_open).alias("open_versions"),
        F.max(F.when(is_open, F.struct(*TRACKED_COLUMNS))).alias("open"),
    )
    problem = F.expr("""CASE WHEN versions = 0 THEN 'no_history'
                WHEN open_versions = 0 THEN 'no_open_version'
                WHEN open_versions > 1 THEN 'several_open'
                WHEN differing_columns IS NOT NULL THEN 'values_differ' END""")
    differences = F.when(
        F.col("open_versions") == 1, changed_columns(TRACKED_COLUMNS, "", "open.")
    )
    return (
        current.join(history_summary, "id", "left")
        .fillna(0, ["versions", "open_versions"])
        .withColumn("differing_columns", differences)
        .select(
            "id",
            "versions",
            "open_versions",
            problem.alias("problem"),
            "differing_columns",
        )
        .filter("problem IS NOT NULL")
    )


def find_orphaned_versions(
    current: DataFrame, history: DataFrame, raw: DataFrame
) -> DataFrame:
    """Find stored versions and new versions from `raw` whose patient is not in `current`."""
    versions_by_origin = {
        "stored": history,
        "new": find_new_rows(history, versions(raw), "id"),
    }
    all_versions = union_all(
        df.select("id", "patient_id", "valid_from", F.lit(origin).alias("origin"))
        for origin, df in versions_by_origin.items()
    )
    return find_orphans(all_versions, "patient_id", current, "id")
