"""Reports on the patient population."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import age_in_years, month_number
from chartledger.functions.patients import has_valid_insurance_number, parse_telecom
from chartledger.functions.text import ascii_lower, trimmed
from chartledger.operators.grouping import rollup_with_depth
from chartledger.operators.intervals import VERSION_ORDER, count_at_month_ends
from chartledger.operators.ordering import with_lag
from chartledger.plans.marts import patients

OLDEST_AGE_BAND = 90

# Placeholder values to exclude from allergy lists.
NO_ALLERGEN_VALUES = ["", "none", "na", "null"]


def compute_month_end_census(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count patients by marital status at each month end, with each status's share."""
    counts = count_at_month_ends(
        history, "patient_id", "marital_status", first_month, last_month
    )
    share = F.col("patients") / F.sum("patients").over(Window.partitionBy("month_end"))
    return counts.withColumnRenamed("count", "patients").withColumn("share", share)


def count_marital_status_transitions(history: DataFrame) -> DataFrame:
    """Count marital status transitions between consecutive visits, with the mean gap in days."""
    keyed_history = history.filter("patient_id IS NOT NULL")
    version_state = F.struct("marital_status", "valid_from")
    lagged = with_lag(
        keyed_history, "before", version_state, ["patient_id"], VERSION_ORDER
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return (
        lagged.filter("before IS NOT NULL")
        .withColumn("from_status", F.col("before.marital_status"))
        .groupBy("from_status", F.col("marital_status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("patient_id").alias("patients"),
            F.avg(F.date_diff("valid_from", "before.valid_from")).alias("mean_days"),
        )
        .withColumn("share", share)
        .select(
            "from_status", "to_status", "transitions", "patients", "share", "mean_days"
        )
    )


def compute_cohort_retention(raw: DataFrame) -> DataFrame:
    """Compute quarterly patient retention, with cohorts defined by the quarter of first visit."""
    # The collected set holds at most one entry per calendar quarter, regardless of record count.
    patient_quarters = (
        raw.filter(has_valid_insurance_number() & F.isnotnull("last_visit_date"))
        .groupBy("insurance_number")
        .agg(F.collect_set(F.trunc("last_visit_date", "quarter")).alias("quarters"))
    )
    # Every patient is active in their first quarter, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_quarter"))
    return (
        patient_quarters.withColumn("cohort_quarter", F.array_min("quarters"))
        .withColumn("quarter", F.explode("quarters"))
        .withColumn("months", month_number("quarter") - month_number("cohort_quarter"))
        .groupBy("cohort_quarter", F.expr("int(months DIV 3) AS quarters_since"))
        .agg(F.count("*").alias("active_patients"))
        .withColumn("cohort_patients", cohort_size)
        .withColumn("retention", F.expr("active_patients / cohort_patients"))
    )


def find_overdue_patients(
    current: DataFrame, history: DataFrame, as_of_date: date, max_days: int
) -> DataFrame:
    """Find patients who, on `as_of_date`, had no visits or last visited over `max_days` earlier."""
    last_visits = (
        history.filter(F.col("valid_from") <= as_of_date)
        .groupBy(F.col("patient_id").alias("id"))
        .agg(F.max("valid_from").alias("last_visit"))
    )
    return (
        current.join(last_visits, "id", "left")
        .withColumn("days_since_visit", F.date_diff(F.lit(as_of_date), "last_visit"))
        .filter(F.isnull("last_visit") | (F.col("days_since_visit") > max_days))
        .withColumns(parse_telecom("telecom"))
        .select("id", "full_name", "phone", "email", "last_visit", "days_since_visit")
    )


def build_demographic_rollup(current: DataFrame, as_of_date: date) -> DataFrame:
    """Count patients by nationality, gender and ten-year age band on a date, with subtotals."""
    age = age_in_years(F.col("birth_date"), F.lit(as_of_date))
    age_band = F.expr(f"if(age > {OLDEST_AGE_BAND}, {OLDEST_AGE_BAND}, age - age % 10)")
    with_age_band = current.withColumn("age", age).withColumn("age_band", age_band)
    dimensions = ["nationality", "gender", "age_band"]
    return rollup_with_depth(with_age_band, dimensions, F.count("*").alias("patients"))


def compute_allergy_prevalence(raw: DataFrame) -> DataFrame:
    """Compute the count and share of patients who list each allergen at their latest visit."""
    entries = F.transform(F.transform(F.split("allergies", ","), trimmed), ascii_lower)
    allergens = F.array_except(entries, F.lit(NO_ALLERGEN_VALUES))
    total_patients = (
        raw.filter(has_valid_insurance_number())
        .select(F.count_distinct("insurance_number"))
        .scalar()
    )
    return (
        patients(raw)
        .select(F.explode(allergens).alias("allergen"))
        .groupBy("allergen")
        .agg(F.count("*").alias("patients"))
        .withColumn("prevalence", F.col("patients") / total_patients)
    )
