"""Predict patient return visits from visit history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import has_valid_insurance_number
from chartledger.learning.logistic import fit_probability
from chartledger.session import cached
from chartledger.sources.tables import materialize

# `ago` holds the days from each past visit to the prediction date. `absence` is its minimum
# and `tenure` is its maximum.
FEATURES = {
    "log_visits": "ln(size(ago))",
    "log_absence": "ln(30 + absence)",
    "log_tenure": "ln(180 + tenure)",
    "log_visits_last_year": "ln(1 + size(filter(ago, days -> days < 365)))",
    "log_visits_missed": "ln(1 + size(ago) / (180 + tenure - absence) * absence)",
}
PENALTY = 0.001


def predict_returns(
    raw_df: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Return each patient's probability of a visit within the horizon, and the actual outcome.

    Only patients seen by `cutoff_date` are scored. The model is trained on a snapshot from one
    horizon earlier, whose labels are known by `cutoff_date`. Later visits are used only for the
    `returned` column.
    """
    # collect_set is bounded by the number of distinct dates, however many records a patient has.
    visits_df = materialize(
        raw_df.filter(has_valid_insurance_number())
        .groupBy("insurance_number")
        .agg(F.collect_set("last_visit_date").alias("visits"))
    )
    snapshot_df = _build_features_as_of(
        visits_df, cutoff_date - timedelta(horizon_days), horizon_days
    )
    with cached(snapshot_df.select("returned", *FEATURES)) as train_df:
        probability = fit_probability(train_df, list(FEATURES), "returned", PENALTY)
    return _build_features_as_of(visits_df, cutoff_date, horizon_days).select(
        "insurance_number",
        F.size("ago").cast("long").alias("visit_days"),
        F.date_sub(F.lit(cutoff_date), "absence").alias("last_visit"),
        "returned",
        probability.alias("return_probability"),
    )


def _build_features_as_of(
    visits_df: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    offsets = F.transform("visits", lambda visit: F.date_diff(F.lit(as_of_date), visit))
    return (
        visits_df.filter(F.array_min("visits") <= as_of_date)
        .withColumn("offsets", offsets)
        .withColumn("ago", F.filter("offsets", lambda days: days >= 0))
        .withColumn(
            "returned",
            F.exists("offsets", lambda days: days.between(-horizon_days, -1)),
        )
        .withColumns({"absence": F.array_min("ago"), "tenure": F.array_max("ago")})
        .withColumns({name: F.expr(formula) for name, formula in FEATURES.items()})
    )
