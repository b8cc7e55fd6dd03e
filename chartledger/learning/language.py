"""Predict each patient's preferred language with leave-one-out naive Bayes.

The model consists only of counts, so subtracting a patient's own contribution is exactly
equivalent to training without that patient. A mismatch between the recorded and suggested
language is therefore real evidence of a questionable entry.

Counts stay in DataFrames, so the number of languages is unbounded. Only candidate languages are
scored: for each of a patient's features, the most frequent among other patients who share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartledger.operators.skew import salted_join
from chartledger.plans.marts import patients
from chartledger.sources.tables import materialize, scratch_steps

# Feature columns and their pseudocounts. Each value's counts are smoothed toward the prior, so
# features with many rare values need more evidence to affect the prediction.
SMOOTHING = {"nationality": 1.0, "city": 100.0, "address": 10.0}

CANDIDATES_PER_FEATURE = 3


def suggest_languages(raw_df: DataFrame) -> DataFrame:
    """Return each patient's `recorded_language`, `suggested_language` and its `confidence`."""
    # The first feature is constant across patients, so its counts give the prior.
    features = F.array(
        F.lit(""), *[F.concat(F.lit(f"{name}:"), name) for name in SMOOTHING]
    )
    features_df = patients(raw_df).select(
        "insurance_number", "preferred_language", features
    )
    with scratch_steps(raw_df.sparkSession) as steps:
        patients_df, metrics = steps.keep_observing(
            features_df.toDF("insurance_number", "own", "traits"), taught=F.count("own")
        )
        labeled_df = patients_df.selectExpr(
            "explode(traits) AS trait", "own AS language"
        ).dropna()
        counts_df = steps.keep(labeled_df.groupBy("trait", "language").count())
        scores_df = _score_candidates(
            steps.keep(_generate_candidates(patients_df, counts_df)),
            counts_df,
            metrics["taught"],
        )
        predictions_df = scores_df.groupBy("insurance_number").agg(
            F.expr("min_by(language, struct(-weight, language)) AS suggested_language"),
            F.expr("max(weight) / sum(weight) AS confidence"),
        )
        recorded_df = patients_df.selectExpr(
            "insurance_number", "own AS recorded_language"
        )
        return materialize(recorded_df.join(predictions_df, "insurance_number", "left"))


def _generate_candidates(patients_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return one row per patient and candidate `language`, based on leave-one-out counts."""
    frequency_window = Window.partitionBy("trait").orderBy(F.desc("count"), "language")
    # Keep one extra candidate in case leave-one-out drops the patient's own language from the top.
    top_languages_df = (
        counts_df.withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= CANDIDATES_PER_FEATURE + 1)
        .groupBy("trait")
        .agg(F.collect_list(F.struct("count", "language")).alias("leaders"))
    )
    leave_one_out_expr = "struct(int(entry.language <=> own) - entry.count AS negated, entry.language AS name)"
    ranked_expr = f"sort_array(filter(transform(leaders, entry -> {leave_one_out_expr}), it -> it.negated < 0))"
    features_df = patients_df.withColumn("trait", F.explode("traits")).dropna(
        subset="trait"
    )
    return (
        salted_join(
            features_df, top_languages_df, ["trait"], spread_by="insurance_number"
        )
        .withColumn(
            "language",
            F.expr(f"explode(slice({ranked_expr}, 1, {CANDIDATES_PER_FEATURE}).name)"),
        )
        .select(*patients_df.columns, "language")
        .distinct()
    )


def _score_candidates(
    candidates_df: DataFrame, counts_df: DataFrame, labeled_count: int
) -> DataFrame:
    """Compute the unnormalized posterior probability for each patient and candidate language."""

    def leave_one_out_count(position: int) -> Column:
        return F.expr(
            f"max(if(place = {position}, coalesce(count - int(language <=> own), 0), 0))"
        )

    weight = prior = leave_one_out_count(0) / (
        labeled_count - F.isnotnull("own").cast("long")
    )
    for position, smoothing in enumerate(SMOOTHING.values(), start=1):
        weight *= 1 + leave_one_out_count(position) / (smoothing * prior)
    features_df = candidates_df.select(
        "insurance_number",
        "own",
        "language",
        F.posexplode("traits").alias("place", "trait"),
    )
    return (
        salted_join(
            features_df, counts_df, ["trait", "language"], spread_by="insurance_number"
        )
        .groupBy("insurance_number", "own", "language")
        .agg(weight.alias("weight"))
    )
