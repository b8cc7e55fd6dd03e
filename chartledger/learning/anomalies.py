"""Detect records that pass validation but are logically impossible or statistical outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import age_in_years, utc_day
from chartledger.operators.ordering import with_row_number
from chartledger.operators.skew import salted_join
from chartledger.sources.tables import materialize

# Logical contradictions, flagged regardless of how often they occur.
CONTRADICTION_RULES = {
    "visit_before_birth": "last_visit_date < birth_date",
    "visit_after_load": "last_visit_date > loaded_on",
    "birth_after_load": "birth_date > loaded_on",
    "older_than_115": "age > 115",
}
CONTRADICTION_BITS = 20.0

# Features as (value, context) expressions. Value frequencies are learned within each context.
RARITY_FEATURES = {
    "rare_age": ("age DIV 10", "''"),
    "rare_visit_year": ("year(last_visit_date)", "''"),
    "rare_gender": ("gender", "''"),
    "rare_blood_type": ("blood_type", "''"),
    "rare_address_length": ("int(log2(length(address)))", "''"),
    "rare_phone_format": ("regexp_replace(phone_number, '[0-9]+', '9')", "''"),
    "rare_status_for_age": ("marital_status", "age < 16"),
    "rare_state_for_city": ("state", "city"),
    "rare_number_for_insurer": (
        "split_part(insurance_number, '-', 1)",
        "insurance_provider",
    ),
}

# A value is rare if the most common value in its context is at least 2**6 times as frequent.
RARITY_THRESHOLD_BITS = 6.0


def rank_anomalies(raw_df: DataFrame) -> DataFrame:
    """Return `review_rank` (1-based), `id`, `anomaly_score` and `reasons` for each flagged record.

    The score sums all findings in bits, so one contradiction outweighs a few rare values.
    """
    records_df = raw_df.withColumn("loaded_on", utc_day("created_at")).withColumn(
        "age",
        age_in_years(F.col("birth_date"), F.least("last_visit_date", "loaded_on")),
    )
    scores_df = materialize(
        _find_contradictions(records_df)
        .unionByName(_find_rare_values(records_df))
        .groupBy("id")
        .agg(
            F.sum(F.round(F.col("bits") * -1000).cast("long")).alias("priority"),
            F.array_join(F.sort_array(F.collect_list("reason")), ",").alias("reasons"),
        )
    )
    ranked_df = with_row_number(scores_df, "review_rank", ["priority", "id"])
    return ranked_df.selectExpr(
        "review_rank", "id", "priority / -1000 AS anomaly_score", "reasons"
    )


def _find_contradictions(records_df: DataFrame) -> DataFrame:
    violated_rules = F.array(
        *[
            F.when(F.expr(predicate), reason)
            for reason, predicate in CONTRADICTION_RULES.items()
        ]
    )
    reasons_df = records_df.select(
        "id", F.explode(violated_rules).alias("reason")
    ).dropna()
    return reasons_df.withColumn("bits", F.lit(CONTRADICTION_BITS))


def _find_rare_values(records_df: DataFrame) -> DataFrame:
    stack_rows = [
        f"'{name}', string({context}), string({value})"
        for name, (value, context) in RARITY_FEATURES.items()
    ]
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (reason, context, value)"
    )
    features_df = records_df.selectExpr("id", stack_expr).dropna()

    context_keys = ["reason", "context"]
    value_keys = ["reason", "context", "value"]
    counts_df = materialize(features_df.groupBy(*value_keys).count())
    max_counts_df = counts_df.groupBy(*context_keys).agg(
        F.max("count").alias("commonest")
    )
    rare_values_df = materialize(
        salted_join(counts_df, max_counts_df, context_keys, spread_by="value")
        .withColumn("bits", F.log2(F.col("commonest") / F.col("count")))
        .filter(F.col("bits") >= RARITY_THRESHOLD_BITS)
    )
    return salted_join(features_df, rare_values_df, value_keys, spread_by="id").select(
        "id", "reason", "bits"
    )
