"""Approximate statistics from mergeable sketches: a single scan that shuffles only sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.operators.grouping import rollup_with_depth
from chartledger.operators.sketches import frequent_values
from chartledger.plans.feed import accepted, clean_fields, validate

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
REGISTER_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

IDENTIFIER_COLUMNS = ("insurance_number", "email", "phone_number", "birth_date")


def estimate_distinct_patients(feed: DataFrame) -> DataFrame:
    """Estimate distinct patients per insurer and visit year.

    Rollup totals merge the sketches to avoid double-counting patients.
    """
    sketches = (
        accepted(validate(feed))
        .filter("insurance_number IS NOT NULL")
        .groupBy("insurance_provider", F.year("last_visit_date").alias("visit_year"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("insurance_number", REGISTER_BITS).alias("sketch"),
        )
    )
    return rollup_with_depth(
        sketches,
        ["insurance_provider", "visit_year"],
        F.expr("coalesce(sum(records), 0) AS row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
    )


def estimate_version_duration_quantiles(history: DataFrame) -> DataFrame:
    """Estimate duration quantiles, in days, of closed versions per start year."""
    duration_days = F.date_diff("valid_to", "valid_from")
    quantiles = F.percentile_approx(
        duration_days, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        history.filter("valid_to IS NOT NULL")
        .groupBy(F.year("valid_from").alias("start_year"))
        .agg(
            F.count("*").alias("closed_versions"),
            F.max(duration_days).alias("max_days"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_identifiers(feed: DataFrame, min_share: float) -> DataFrame:
    """Find identifiers that occur in at least `min_share` of all rows.

    The result may include false positives with a frequency as low as `min_share / 2`.
    """
    frequent = frequent_values(clean_fields(feed), IDENTIFIER_COLUMNS, min_share)
    return frequent.selectExpr("column_name", "value AS frequent_value", "approx_rows")
