"""Record linkage model trained on clerical review labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import normalized_match_fields
from chartledger.learning.logistic import fit_probability
from chartledger.model import FIELDS
from chartledger.operators.skew import salted_join
from chartledger.sources.tables import materialize

# Typo-prone fields, where an edit distance of up to 2 counts as a fuzzy match.
MANUAL_ENTRY_FIELDS = ("first_name", "last_name", "birth_date")

# Some review labels are wrong; regularization keeps the model from overfitting to them.
PENALTY = 0.02


def score_reviews(
    reviews_df: DataFrame, raw_df: DataFrame, train_before: date
) -> DataFrame:
    """Train on labeled reviews raised before `train_before` and score later or unlabeled pairs."""
    features_df = materialize(compare_pairs(reviews_df, raw_df))
    feature_cols = [
        name for name in features_df.columns if name not in reviews_df.columns
    ]
    is_train = (F.col("raised_on") < train_before) & F.isnotnull("same_person")
    probability = fit_probability(
        features_df.filter(is_train), feature_cols, "same_person", PENALTY
    )
    return (
        features_df.filter(~is_train)
        .withColumn("match_probability", probability)
        .select("review_id", "left_id", "right_id", "same_person", "match_probability")
        .withColumn("predicted_same", F.col("match_probability") >= 0.5)
    )


def compare_pairs(reviews_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add a feature per comparison: 1 for a match, -1 for a mismatch, 0 if either side is null."""
    exploded_df = reviews_df.withColumn("id", F.explode(F.array("left_id", "right_id")))
    records_df = raw_df.withColumns(normalized_match_fields()).select(
        "id", F.struct(*FIELDS).alias("record")
    )
    pairs_df = (
        salted_join(exploded_df, records_df, ["id"], "left", spread_by="review_id")
        .groupBy(*reviews_df.columns)
        .agg(F.collect_list("record").alias("sides"))
        .selectExpr(*reviews_df.columns, "get(sides, 0) AS a", "get(sides, 1) AS b")
    )
    comparisons = {f"same_{name}": f"a.{name} = b.{name}" for name in FIELDS}
    for name in MANUAL_ENTRY_FIELDS:
        comparisons[f"near_{name}"] = (
            f"levenshtein(string(a.{name}), string(b.{name}), 2) >= 0"
        )
    feature_exprs = [
        f"coalesce(2 * double({expr}) - 1, 0) AS {name}"
        for name, expr in comparisons.items()
    ]
    return pairs_df.selectExpr(*reviews_df.columns, *feature_exprs)
