"""Queries that train and apply machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.learning.anomalies import rank_anomalies
from chartledger.learning.language import suggest_languages
from chartledger.learning.linkage import link_visits
from chartledger.learning.record_match import score_reviews
from chartledger.learning.return_visits import predict_returns
from chartledger.learning.segments import segment_patients
from chartledger.model import MATCH_REVIEWS, RAW
from chartledger.sources.tables import read_table


def learned_patient_match(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 4, 1)
) -> DataFrame:
    """Train on earlier labeled reviews and predict match probability for newer or unlabeled pairs."""
    reviews_df = read_table(spark, data_dir, MATCH_REVIEWS)
    return score_reviews(reviews_df, read_table(spark, data_dir, RAW), train_before)


def learned_return_visit(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 12, 31),
    horizon_days: int = 180,
) -> DataFrame:
    """Predict each patient's return probability within the horizon, alongside the actual outcome."""
    return predict_returns(read_table(spark, data_dir, RAW), cut_off, horizon_days)


def learned_language_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's preferred language with a model trained on other patients."""
    return suggest_languages(read_table(spark, data_dir, RAW))


def patient_segments(
    spark: SparkSession, data_dir: str, day: date = date(2025, 6, 30), segments: int = 5
) -> DataFrame:
    """Segment patients by age, visit frequency and recency."""
    return segment_patients(read_table(spark, data_dir, RAW), day, segments)


def unsupervised_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link visits with a null or placeholder insurance number to known patients where possible."""
    return link_visits(read_table(spark, data_dir, RAW))


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anomalous accepted records for manual review, with the reasons they were flagged."""
    return rank_anomalies(read_table(spark, data_dir, RAW))
