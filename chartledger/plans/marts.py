"""Build the current and history marts from typed visit records and merge them into stored marts.

`later` lists the columns that define arrival order. Records with the same insurance number and
visit date are deduplicated to the latest arrival. `per` optionally lists grouping columns, with a
separate mart built for each group. `keep` lists source columns to pass through to the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import (
    full_name,
    has_valid_insurance_number,
    patient_key,
    telecom,
    version_key,
)
from chartledger.model import (
    CURRENT,
    MAX_COLUMN_LENGTHS,
    IMMUTABLE_COLUMNS,
    HISTORY,
    TRACKED_COLUMNS,
)
from chartledger.operators.grouping import latest_per_key
from chartledger.operators.intervals import recompute_valid_to, with_valid_to
from chartledger.operators.keyed_loads import find_new_rows

RAW_ORDER = ("id",)
FEED_ORDER = ("snapshot_date", "row_id")

# Source fields tracked in each version, followed by all fields required by either mart.
VERSIONED_FIELDS = (
    "first_name",
    "last_name",
    "address",
    "phone_number",
    "email",
    "marital_status",
    "nationality",
)
MART_FIELDS = (
    "insurance_number",
    "last_visit_date",
    *IMMUTABLE_COLUMNS,
    *VERSIONED_FIELDS,
)

# Predicates that select the records eligible for each mart.
MART_FILTERS = {
    CURRENT: "insurance_number IS NOT NULL",
    HISTORY: "insurance_number IS NOT NULL AND last_visit_date IS NOT NULL",
}

# Columns that a merge updates on matched rows.
MERGED_COLUMNS = {CURRENT: TRACKED_COLUMNS, HISTORY: ("valid_to",)}


def patients(raw: DataFrame) -> DataFrame:
    """Return the latest record for each valid insurance number."""
    valid_records = raw.filter(has_valid_insurance_number())
    return latest_per_key(
        valid_records, ["insurance_number"], ["last_visit_date", *RAW_ORDER]
    )


def current_rows(
    records: DataFrame,
    later: Sequence[str] = RAW_ORDER,
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the current mart from the latest record for each insurance number.

    Records with a visit date take precedence over those without. Grouping by the mart's id lets
    a subsequent merge on that key avoid a second shuffle or sort.
    """
    keyed = records.filter(MART_FILTERS[CURRENT]).withColumn(
        "patient_id", patient_key("insurance_number")
    )
    latest = latest_per_key(keyed, ["patient_id", *per], ["last_visit_date", *later])
    derived_cols = {"id": F.col("patient_id"), **_derive_tracked_columns()}
    return latest.withColumns(derived_cols).select(*CURRENT.columns, *per, *keep)


def versions(
    records: DataFrame,
    later: Sequence[str] = RAW_ORDER,
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the history mart: one version per insurance number and visit date, even if unchanged.

    Records are first deduplicated on a key that includes the visit date. This limits a hot key
    to one row per calendar day in the window that computes `valid_to`.
    """
    visits = to_open_versions(_deduplicate_visits(records, later, per), [*per, *keep])
    history = with_valid_to(visits, ["patient_id", *per])
    return history.select(*HISTORY.columns, *per, *keep)


def to_open_versions(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert every record to an open history row, without filtering or deduplicating."""
    derived_cols = {
        "id": version_key(F.col("insurance_number"), F.col("last_visit_date")),
        "patient_id": patient_key("insurance_number"),
        **_derive_tracked_columns(),
        "valid_from": F.col("last_visit_date"),
        "valid_to": F.lit(None).cast("date"),
    }
    return records.withColumns(derived_cols).select(*HISTORY.columns, *keep)


def merge_delta(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Insert new versions from an incremental export and recompute its patients' intervals.

    A regular merge derives `valid_to` from the export alone, so it requires a full snapshot. This
    one uses both stored and new versions, so the export may omit older visits.
    """
    source = to_open_versions(_deduplicate_visits(raw, RAW_ORDER))
    combined = history.unionByName(find_new_rows(history, source, "id"))
    insurance_numbers = (
        raw.filter(MART_FILTERS[HISTORY]).select("insurance_number").distinct()
    )
    affected_patients = insurance_numbers.select(
        patient_key("insurance_number").alias("patient_id")
    )
    return recompute_valid_to(
        combined, "patient_id", affected_patients, skew_of=history
    )


def _deduplicate_visits(
    records: DataFrame, later: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    visit_key = ["insurance_number", "last_visit_date", *per]
    return latest_per_key(records.filter(MART_FILTERS[HISTORY]), visit_key, later)


def _derive_tracked_columns() -> dict[str, Column]:
    """Return expressions for the tracked columns that are not direct copies of a source field."""
    return {
        "full_name": full_name("first_name", "last_name"),
        "telecom": telecom(F.col("phone_number"), F.col("email")),
        "nationality": F.substring("nationality", 1, MAX_COLUMN_LENGTHS["nationality"]),
    }
