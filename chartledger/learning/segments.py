"""Cluster patients by age, visit frequency and recency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import has_valid_insurance_number
from chartledger.sources.tables import materialize

FEATURES = ("age_days", "ln(visit_days)", "days_since_visit")

# A standard deviation below this is floating-point noise on a constant feature.
MIN_SPREAD = 1e-9


def segment_patients(
    raw_df: DataFrame, as_of_date: date, num_segments: int, seed: int = 0
) -> DataFrame:
    """Return patient metrics and a zero-based k-means `segment` over standardized `FEATURES`."""
    metrics_df = materialize(_compute_patient_metrics(raw_df, as_of_date))
    stat_exprs = [
        F.struct(F.avg(F.expr(feature)), F.stddev_pop(F.expr(feature)))
        for feature in FEATURES
    ]
    feature_stats = metrics_df.agg(*stat_exprs).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if stddev is not None and stddev > MIN_SPREAD
    ]
    if not scaled_features:
        return metrics_df.withColumn("segment", F.lit(0))
    features_df = metrics_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _compute_patient_metrics(raw_df: DataFrame, as_of_date: date) -> DataFrame:
    is_eligible = (
        has_valid_insurance_number()
        & F.isnotnull("birth_date")
        & (F.col("last_visit_date") <= as_of_date)
    )
    latest_record = F.max(F.struct("last_visit_date", "id", "birth_date"))
    return (
        raw_df.filter(is_eligible)
        .groupBy("insurance_number")
        .agg(
            F.date_diff(F.lit(as_of_date), latest_record["birth_date"]).alias(
                "age_days"
            ),
            F.size(F.collect_set("last_visit_date")).cast("long").alias("visit_days"),
            F.date_diff(F.lit(as_of_date), latest_record["last_visit_date"]).alias(
                "days_since_visit"
            ),
        )
    )
