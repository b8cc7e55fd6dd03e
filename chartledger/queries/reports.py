"""Reports on the patient population."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.model import CURRENT, HISTORY, RAW
from chartledger.plans import estimates, reports
from chartledger.sources.tables import read_table

REPORT_DATE = date(2025, 3, 31)


def month_end_census(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2020, 1, 1),
    last_month: date = date(2026, 6, 1),
) -> DataFrame:
    """Count registered patients by marital status at each month end."""
    return reports.compute_month_end_census(
        read_table(spark, data_dir, HISTORY), first_month, last_month
    )


def marital_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marital status transitions between consecutive visits."""
    return reports.count_marital_status_transitions(
        read_table(spark, data_dir, HISTORY)
    )


def visit_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly patient retention, with cohorts defined by quarter of first visit."""
    return reports.compute_cohort_retention(read_table(spark, data_dir, RAW))


def overdue_recall_list(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE, max_days: int = 365
) -> DataFrame:
    """Return contact details for patients with no visit in the last `max_days` days as of `day`."""
    current = read_table(spark, data_dir, CURRENT)
    history = read_table(spark, data_dir, HISTORY)
    return reports.find_overdue_patients(current, history, day, max_days)


def demographic_rollup(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Count current patients by nationality, gender and age band, with subtotals and a total."""
    return reports.build_demographic_rollup(read_table(spark, data_dir, CURRENT), day)


def allergy_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per allergen, using the allergy text from their latest visit."""
    return reports.compute_allergy_prevalence(read_table(spark, data_dir, RAW))


def approx_version_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the time between visits, grouped by start year."""
    return estimates.estimate_version_duration_quantiles(
        read_table(spark, data_dir, HISTORY)
    )
