"""Logistic regression that returns the fitted model as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_probability(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float
) -> Column:
    """Fit a model and return an expression for the probability that `label_col` is true.

    `feature_cols` must be numeric and non-null. If either class is missing from the training
    data, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    positive_count, total_count = df.agg(F.count_if(label_col), F.count("*")).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    train_df = df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(train_df)
    weights = dict(
        zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    terms = [F.col(name) * weight for name, weight in weights.items()]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
