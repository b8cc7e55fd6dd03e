"""Unsupervised record linkage of visits without a usable insurance number to known patients.

Uses the Fellegi-Sunter (1969) model: each record pair is described by its agreement pattern (the
set of matching fields), and expectation-maximisation learns which patterns indicate a match.

Every visit is scored against every known record without generating pairs. For each of the 63
field sets, known records are grouped by their values in that set. Each visit does one lookup per
set, which finds its exact best match, and the group sizes give the exact pair count for each
set. A common name or shared phone number therefore costs no more than a rare one, and there is
no blocking rule that could miss a match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.arrays import literal_array
from chartledger.functions.patients import normalized_match_fields
from chartledger.functions.text import join_matching_names
from chartledger.operators.grouping import latest_per_key
from chartledger.operators.skew import salted_join
from chartledger.sources.tables import materialize

COMPARISON_FIELDS = (
    "first_name",
    "last_name",
    "birth_date",
    "email",
    "phone_number",
    "address",
)
NUM_FIELD_SETS = 2 ** len(COMPARISON_FIELDS)

# Initial per-field agreement rates for three classes: same person, same household and
# unrelated. Without the household class, relatives would be matched as the same person.
INITIAL_AGREEMENT = (
    (0.9, 0.9, 0.9, 0.8, 0.8, 0.7),
    (0.01, 0.7, 0.01, 0.1, 0.1, 0.7),
    (1e-3, 1e-3, 1e-4, 1e-6, 1e-6, 1e-5),
)
EM_STEPS = 200


@dataclass(frozen=True)
class MatchModel:
    """Match weights (in bits) and match probabilities, indexed by agreement pattern bitmask."""

    weights: list[float]
    probabilities: list[float]


def link_visits(raw_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find the best known match for each record with a null or placeholder insurance number.

    `status` is `linked` if `match_probability` is at least `threshold`, and `unmatched` otherwise.
    It is `ambiguous` if several numbers match equally well; `linked_number` is then one of them.
    """
    records_df = _fingerprint_records(raw_df)
    profiles_df = materialize(
        records_df.groupBy("owner", "profile").agg(F.min("id").alias("id"))
    )
    candidates_df = materialize(
        _match_profiles(
            profiles_df.filter("owner IS NULL"), profiles_df.filter("owner IS NOT NULL")
        )
    )
    model = fit_match_model(
        count_exact_agreements(
            _count_pairs_agreeing_at_least(profiles_df, candidates_df)
        )
    )

    scored_df = candidates_df.withColumns(
        {
            "match_weight": F.get(literal_array(model.weights, "double"), "fields"),
            "match_probability": F.get(
                literal_array(model.probabilities, "double"), "fields"
            ),
        }
    )
    best_matches_df = latest_per_key(
        scored_df, ["id"], ["match_weight", "fields"]
    ).drop("id")
    numbers_df = raw_df.selectExpr("id AS matched_id", "insurance_number AS candidate")
    visits_df = records_df.filter("owner IS NULL").select("id", "profile")
    matches_df = salted_join(
        best_matches_df,
        numbers_df,
        ["matched_id"],
        spread_by="profile",
        skew_of=candidates_df,
    )
    return _classify_matches(
        salted_join(visits_df, matches_df, ["profile"], "left", spread_by="id"),
        threshold,
    )


def count_exact_agreements(at_least_counts: list[float]) -> np.ndarray:
    """Convert counts of pairs agreeing on at least each field set into exact pattern counts."""
    counts = np.array(at_least_counts, dtype=float)
    masks = np.arange(NUM_FIELD_SETS)
    for bit in 2 ** np.arange(len(COMPARISON_FIELDS)):
        masks_without_bit = masks[masks & bit == 0]
        counts[masks_without_bit] -= counts[masks_without_bit + bit]
    return counts.clip(min=0)


def fit_match_model(pair_counts: np.ndarray) -> MatchModel:
    """Fit a three-class mixture model to the pair counts per agreement pattern using EM."""
    patterns = (
        np.arange(NUM_FIELD_SETS)[:, None] >> np.arange(len(COMPARISON_FIELDS))
    ) & 1
    initial_rates = rates = np.array(INITIAL_AGREEMENT)
    related_count = pair_counts[patterns.sum(axis=1) >= 2].sum() / 2
    class_sizes = np.array([related_count, related_count, pair_counts.sum()]) + 1
    for _ in range(EM_STEPS):
        joint = class_sizes * np.where(patterns[:, None, :], rates, 1 - rates).prod(
            axis=2
        )
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        expected_counts = posteriors * pair_counts[:, None]
        # One pseudocount per class keeps every rate away from 0 and 1 on small datasets.
        class_sizes = expected_counts.sum(axis=0) + 1
        rates = (expected_counts.T @ patterns + initial_rates) / class_sizes[:, None]
    m_probs = rates[0]
    u_probs = np.average(rates[1:], axis=0, weights=class_sizes[1:])
    weights = np.log2(
        np.where(patterns, m_probs / u_probs, (1 - m_probs) / (1 - u_probs))
    ).sum(axis=1)
    return MatchModel(weights.tolist(), posteriors[:, 0].tolist())


def _fingerprint_records(raw_df: DataFrame) -> DataFrame:
    """Compute 64-bit hashes of the insurance number (`owner`) and comparison fields (`profile`)."""

    def hash_field(name: str) -> Column:
        return F.when(F.isnotnull(name), F.xxhash64(F.lit(name), name)).alias(name)

    return raw_df.withColumns(normalized_match_fields()).select(
        "id",
        hash_field("insurance_number").alias("owner"),
        F.struct(*map(hash_field, COMPARISON_FIELDS)).alias("profile"),
    )


def _match_profiles(unlinked_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Count the matching known profiles and pick one, for each unlinked profile and field set."""
    known_groups_df = (
        _explode_field_sets(_mask_unshared_values(known_df, unlinked_df))
        .groupBy("values", "fields")
        .agg(
            F.count("*").alias("holders"),
            F.min("id").alias("matched_id"),
            (F.min("owner") != F.max("owner")).alias("tied"),
        )
    )
    # Prevent a broadcast join: Spark's size estimates ignore the 63 exploded rows per profile.
    unlinked_sets_df = _explode_field_sets(unlinked_df).hint("merge")
    return salted_join(
        unlinked_sets_df, known_groups_df, ["values", "fields"], spread_by="id"
    )


def _mask_unshared_values(known_df: DataFrame, unlinked_df: DataFrame) -> DataFrame:
    """Null out values not in `unlinked_df`. They cannot match, and each doubles the field sets."""
    exploded_values = F.posexplode(
        F.array(*[f"profile.{name}" for name in COMPARISON_FIELDS])
    ).alias("bit", "value")
    unlinked_values_df = unlinked_df.select(exploded_values).distinct()
    known_values_df = known_df.select("id", "owner", exploded_values)
    pivot_exprs = [
        f"max(if(bit = {bit}, value, NULL)) AS {name}"
        for bit, name in enumerate(COMPARISON_FIELDS)
    ]
    return (
        salted_join(
            known_values_df,
            unlinked_values_df,
            ["value", "bit"],
            "left_semi",
            spread_by="id",
        )
        .groupBy("id", "owner")
        .agg(F.struct(*map(F.expr, pivot_exprs)).alias("profile"))
    )


def _explode_field_sets(profiles_df: DataFrame) -> DataFrame:
    """Return one row per profile and set of non-null `fields`, with a combined hash in `values`."""
    field_cols = [f"profile.{name}" for name in COMPARISON_FIELDS]
    hash_expr = " ^ ".join(
        f"if(getbit(fields, {bit}) = 1, {col}, 0)" for bit, col in enumerate(field_cols)
    )
    return (
        profiles_df.withColumn(
            "fields", F.explode(literal_array(range(1, NUM_FIELD_SETS), "int"))
        )
        .withColumn("values", F.expr(hash_expr))
        .filter(F.isnotnull("values"))
    )


def _count_pairs_agreeing_at_least(
    profiles_df: DataFrame, candidates_df: DataFrame
) -> list[float]:
    """Count pairs agreeing on at least each field set, using floats to avoid 64-bit overflow."""
    pair_counts = dict(
        candidates_df.groupBy("fields")
        .agg(F.sum(F.col("holders").cast("double")))
        .collect()
    )
    pair_counts[0] = profiles_df.selectExpr(
        "double(count(owner)) * count_if(owner IS NULL)"
    ).first()[0]
    return [pair_counts.get(mask, 0.0) for mask in range(NUM_FIELD_SETS)]


def _classify_matches(visits_df: DataFrame, threshold: float) -> DataFrame:
    probability = F.coalesce("match_probability", F.lit(0.0))
    is_linked = probability >= threshold
    status = (
        F.when(~is_linked, "unmatched")
        .when(F.col("tied"), "ambiguous")
        .otherwise("linked")
    )
    agreement_flags = [
        (name, F.expr(f"getbit(fields, {bit}) = 1"))
        for bit, name in enumerate(COMPARISON_FIELDS)
    ]
    return visits_df.select(
        "id",
        status.alias("status"),
        F.when(is_linked, F.col("candidate")).alias("linked_number"),
        "matched_id",
        join_matching_names(agreement_flags).alias("agreeing_fields"),
        "match_weight",
        probability.alias("match_probability"),
    )
