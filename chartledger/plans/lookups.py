"""Patient, point-in-time and full-table queries on the marts.

Requests have a `request_id`, an `insurance_number` that is matched exactly, and an `as_of_date`.
Repeated requests are deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import utc_day
from chartledger.functions.patients import patient_key
from chartledger.model import CURRENT, IMMUTABLE_COLUMNS, HISTORY, TRACKED_COLUMNS
from chartledger.operators.grouping import latest_per_key, union_all
from chartledger.operators.intervals import (
    VERSION_ORDER,
    point_in_time_join,
    get_effective_versions,
)
from chartledger.operators.ordering import with_row_number
from chartledger.operators.skew import salted_join


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def union_as_json(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with different schemas as JSON rows, using the first column as `record_id`."""
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).cast("string").alias("record_id"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"),
        )
        for name, df in tables.items()
    )


def get_patient_record(current: DataFrame, insurance_number: str) -> DataFrame:
    """Return a patient's current row. Filters on `id` because loads sort the files by it."""
    return current.filter(F.col("id") == patient_key(F.lit(insurance_number)))


def get_patient_history(history: DataFrame, insurance_number: str) -> DataFrame:
    """Return a patient's versions, oldest first."""
    return history.filter(
        F.col("patient_id") == patient_key(F.lit(insurance_number))
    ).orderBy(*VERSION_ORDER)


def get_patient_versions_as_of(
    history: DataFrame, insurance_number: str, as_of_date: date, today: date
) -> DataFrame:
    """Return a patient's versions effective on a date, as defined by `lookup_versions_as_of`."""
    is_effective = F.lit(as_of_date).between(
        F.col("valid_from"), F.coalesce("valid_to", F.lit(today))
    )
    return get_patient_history(history.filter(is_effective), insurance_number)


def lookup_current_records(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current row for each request, omitting unmatched requests."""
    request_keys = requests.select("request_id", "insurance_number").dropna()
    matched = salted_join(
        request_keys.distinct(),
        current,
        ["insurance_number"],
        spread_by="request_id",
        skew_of=request_keys,
    )
    return matched.select("request_id", *CURRENT.columns)


def histories(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return all versions of each requested insurance number, numbered from the oldest."""
    requested_numbers = requests.select("insurance_number").distinct()
    request_keys = requested_numbers.withColumn(
        "patient_id", patient_key("insurance_number")
    )
    keyed_history = history.filter("patient_id IS NOT NULL")
    matched = salted_join(keyed_history, request_keys, ["patient_id"], spread_by="id")
    numbered = with_row_number(
        matched, "version_no", VERSION_ORDER, ["patient_id"], skew_of=keyed_history
    )
    return numbered.select("insurance_number", "version_no", *HISTORY.columns)


def lookup_versions_as_of(
    requests: DataFrame, history: DataFrame, today: date
) -> DataFrame:
    """Return all versions effective on each request's `as_of_date`.

    Both interval bounds are inclusive, so a boundary date matches two versions. Open versions
    are treated as ending `today`.
    """
    request_keys = (
        requests.select("request_id", "insurance_number", "as_of_date")
        .dropna()
        .distinct()
        .select(
            "request_id",
            "as_of_date",
            patient_key("insurance_number").alias("patient_id"),
        )
    )
    return (
        point_in_time_join(
            request_keys, history, "patient_id", "as_of_date", spread_by="request_id"
        )
        .filter(F.col("as_of_date") <= F.coalesce("valid_to", F.lit(today)))
        .select("request_id", "as_of_date", *HISTORY.columns)
    )


def resolve_lookup_requests(requests: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return exactly one row per request, with a `status` and the effective version.

    `requests` must be distinct, and `timeline` is the history after `prune_superseded_versions`.
    Open versions end on the UTC date of the request. Each distinct lookup key is resolved once,
    regardless of how many requests share it.
    """
    join_keys = ["patient_id", "as_of_date", "not_future"]
    request_keys = requests.select(
        "request_id",
        patient_key("insurance_number").alias("patient_id"),
        "as_of_date",
        (F.col("as_of_date") <= utc_day("requested_at")).alias("not_future"),
    )
    distinct_keys = request_keys.select(join_keys).dropna().distinct()
    is_effective = F.expr("valid_to IS NOT NULL OR not_future")
    matched = get_effective_versions(
        distinct_keys, timeline, "patient_id", "as_of_date", is_effective
    )
    known_patients = (
        timeline.select("patient_id").distinct().withColumn("known", F.lit(True))
    )
    results = distinct_keys.join(known_patients, "patient_id").join(
        matched, join_keys, "left"
    )
    return salted_join(
        request_keys, results, join_keys, "left", spread_by="request_id"
    ).selectExpr(
        "request_id",
        """CASE WHEN patient_id IS NULL OR as_of_date IS NULL THEN 'bad_request'
                WHEN known IS NULL THEN 'unknown_patient'
                WHEN id IS NULL THEN 'no_version'
                ELSE 'found' END AS status""",
        "id AS version_id",
        *TRACKED_COLUMNS,
    )


def get_population_as_of(
    current: DataFrame, history: DataFrame, as_of_date: date
) -> DataFrame:
    """Reconstruct the patient table as of a date, using the newer version on a boundary date."""
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    effective_versions = history.filter(
        F.isnotnull("patient_id") & (F.col("valid_from") <= as_of_date) & not_expired
    )
    immutable_attrs = current.select(
        F.col("id").alias("patient_id"), "insurance_number", *IMMUTABLE_COLUMNS
    )
    return (
        latest_per_key(effective_versions, ["patient_id"], VERSION_ORDER)
        .join(immutable_attrs, "patient_id", "left")
        .select(
            "patient_id",
            F.col("id").alias("version_id"),
            *CURRENT.columns[1:],
            "valid_from",
        )
    )


def open_versions(history: DataFrame) -> DataFrame:
    """Return the open versions, with `row_no` ranking them from oldest to newest."""
    ranked = with_row_number(
        history.filter("valid_to IS NULL"), "row_no", VERSION_ORDER
    )
    return ranked.select("row_no", *HISTORY.columns)
