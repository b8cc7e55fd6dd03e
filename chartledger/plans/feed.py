"""Cleaning, validation and type casting for visit records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import parse_date
from chartledger.functions.text import (
    cleaned,
    has_content,
    is_email,
    join_matching_names,
    trimmed,
)
from chartledger.model import DATE_FIELDS, FIELDS

# Maps each reject reason to the validation flag that triggers it when false, in reporting order.
REJECT_REASONS = {
    "invalid_email": "email_valid",
    "missing_birth_date": "birth_date_valid",
    "missing_address": "address_present",
}
VALIDATION_FLAGS = (
    "email_valid",
    "birth_date_valid",
    "visit_date_valid",
    "address_present",
)


def clean_fields(records: DataFrame) -> DataFrame:
    """Trim whitespace from every field and convert empty strings to null."""
    return records.withColumns({name: cleaned(name) for name in FIELDS})


def add_validation_flags(records: DataFrame) -> DataFrame:
    """Add the non-null `VALIDATION_FLAGS` and `accepted` columns, evaluated on cleaned values.

    An invalid visit date is flagged but not rejected, since a patient may have no recorded visit.
    """
    flagged = records.withColumns(
        {
            "email_valid": is_email(trimmed("email")),
            "birth_date_valid": parse_date(trimmed("birth_date")).isNotNull(),
            "visit_date_valid": parse_date(trimmed("last_visit_date")).isNotNull(),
            "address_present": has_content(F.col("address")),
        }
    )
    return flagged.withColumn("accepted", F.expr(" AND ".join(REJECT_REASONS.values())))


def validate(records: DataFrame) -> DataFrame:
    """Add validation flags and clean the fields without dropping any records."""
    return clean_fields(add_validation_flags(records))


def cast_date_fields(validated: DataFrame) -> DataFrame:
    """Cast the cleaned date fields to dates. Invalid values become null."""
    return validated.withColumns(
        {name: parse_date(F.col(name)) for name in DATE_FIELDS}
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the records that pass validation, with date fields cast to dates."""
    return cast_date_fields(validated.filter("accepted")).drop(
        "accepted", *VALIDATION_FLAGS
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records that fail validation, with all reasons listed in `reject_reason`.

    Fields remain strings so that invalid values can be inspected.
    """
    reasons = join_matching_names(
        (reason, ~F.col(flag)) for reason, flag in REJECT_REASONS.items()
    )
    rejects = validated.filter("NOT accepted").withColumn("reject_reason", reasons)
    return rejects.drop("accepted", *VALIDATION_FLAGS)


def build_validation_aggregates() -> list[Column]:
    """Build counts over validated records: `rows_read`, `rows_rejected` and one per reason."""
    return [
        F.count("*").alias("rows_read"),
        F.count_if(~F.col("accepted")).alias("rows_rejected"),
        *[
            F.count_if(~F.col(flag)).alias(reason)
            for reason, flag in REJECT_REASONS.items()
        ],
    ]


def list_snapshot_dates(feed: DataFrame) -> list[date]:
    """Collect the feed's snapshot dates, oldest first. There is at most one per calendar day."""
    return sorted(day for (day,) in feed.select("snapshot_date").distinct().collect())


def get_latest_snapshot_date(feed: DataFrame) -> Column:
    """Return the feed's latest snapshot date as a scalar subquery."""
    return feed.select(F.max("snapshot_date")).scalar()
