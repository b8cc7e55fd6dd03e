"""Tests for model quality on held-out data and for target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartledger.functions.patients import has_valid_insurance_number
from chartledger.learning import linkage
from chartledger.learning.anomalies import rank_anomalies
from chartledger.learning.language import suggest_languages
from chartledger.learning.record_match import score_reviews
from chartledger.learning.return_visits import predict_returns
from chartledger.learning.segments import segment_patients
from chartledger.model import MATCH_REVIEWS, PLACEHOLDER_NUMBER, RAW
from chartledger.queries import identity_sql, learned, learned_sql
from chartledger.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    create_raw_df,
    record,
    run_sql,
    collect_sorted_tuples,
)

# Maps each query to reference SQL for its non-model columns and a predicate on its predictions.
EXPECTED = {
    learned.learned_patient_match: (
        learned_sql.REVIEWS_TO_SCORE,
        "match_probability BETWEEN 0 AND 1 AND predicted_same = (match_probability >= 0.5)",
    ),
    learned.learned_return_visit: (
        learned_sql.RETURN_OUTCOMES,
        "return_probability BETWEEN 0 AND 1",
    ),
    learned.learned_language_fill: (
        learned_sql.RECORDED_LANGUAGES,
        "suggested_language IS NOT NULL AND confidence BETWEEN 0 AND 1",
    ),
    learned.patient_segments: (learned_sql.PATIENT_MEASURES, "segment BETWEEN 0 AND 4"),
    learned.unsupervised_record_linkage: (
        learned_sql.VISITS_TO_LINK,
        "match_probability BETWEEN 0 AND 1 AND (status = 'unmatched') = (linked_number IS NULL)",
    ),
}


@pytest.fixture
def raw(spark, sample_dir):
    return read_table(spark, sample_dir, RAW)


@pytest.mark.parametrize("tables", ["rough_dir", "empty_dir"])
@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_every_row_has_valid_prediction(spark, request, tables, query):
    data_dir, (reference_sql, predicate) = (
        request.getfixturevalue(tables),
        EXPECTED[query],
    )
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, reference_sql)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert result_df.where(f"({predicate}) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.9), ("large_dir", 0.95)]
)
def test_patient_match_meets_accuracy_threshold_on_held_out_labels(
    spark, request, tables, least
):
    scored_df = learned.learned_patient_match(spark, request.getfixturevalue(tables))
    assert (
        scored_df.selectExpr("avg(int(predicted_same = same_person))").first()[0]
        >= least
    )


def test_match_scores_are_symmetric_and_ignore_held_out_labels(spark, sample_dir, raw):
    reviews_df = read_table(spark, sample_dir, MATCH_REVIEWS)
    split_date = day("2026-04-01")
    flipped_label = F.col("same_person") != (F.col("raised_on") >= split_date)
    altered_df = reviews_df.withColumns(
        {
            "left_id": F.col("right_id"),
            "right_id": F.col("left_id"),
            "same_person": flipped_label,
        }
    )
    scores, altered_scores = (
        dict(
            collect_sorted_tuples(
                score_reviews(df, raw, split_date), "review_id", "match_probability"
            )
        )
        for df in (reviews_df, altered_df)
    )
    assert altered_scores == pytest.approx(scores, abs=1e-9)


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.65), ("large_dir", 0.72)]
)
def test_return_predictions_are_calibrated_and_meet_auc_threshold(
    spark, request, tables, least
):
    result_pdf = learned.learned_return_visit(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    probabilities = result_pdf.return_probability.to_numpy()
    returned = result_pdf.returned.to_numpy()
    pair_concordance = np.sign(probabilities[returned, None] - probabilities[~returned])
    assert (pair_concordance.mean() + 1) / 2 >= least
    assert probabilities.mean() == pytest.approx(returned.mean(), abs=0.08)


def test_visits_after_cutoff_do_not_leak_into_predictions(raw):
    cutoff_date = day("2024-12-31")
    columns = ("insurance_number", "return_probability")
    with_future, without_future = (
        dict(collect_sorted_tuples(predict_returns(df, cutoff_date, 180), *columns))
        for df in (raw, raw.where(F.col("last_visit_date") <= cutoff_date))
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.65), ("large_dir", 0.75)]
)
def test_language_suggestions_meet_accuracy_threshold(spark, request, tables, least):
    result_df = learned.learned_language_fill(spark, request.getfixturevalue(tables))
    assert (
        result_df.selectExpr(
            "avg(int(suggested_language = recorded_language))"
        ).first()[0]
        >= least
    )


@pytest.mark.parametrize("dale_speakers", [2, 3], ids=["tie", "majority"])
def test_own_language_does_not_leak_into_suggestion(spark, dale_speakers):
    languages = {"F1": "Fen", "F2": "Fen"} | {
        f"D{i}": "Dale" for i in range(dale_speakers)
    }
    other_records = [
        record(key, nationality="Isle", preferred_language=languages[key])
        for key in languages
    ]
    predictions = set()
    for own_language in ("Fen", "Unheard", None):
        raw_df = create_raw_df(
            spark,
            *other_records,
            record("K1", nationality="Isle", preferred_language=own_language),
        )
        prediction = suggest_languages(raw_df).where("insurance_number = 'K1'").first()
        predictions.add(
            (prediction.suggested_language, round(prediction.confidence, 9))
        )
    assert [language for language, _ in predictions] == ["Dale"]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, tables):
    result_pdf = learned.patient_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = np.column_stack(
        [
            result_pdf.age_days,
            np.log(result_pdf.visit_days),
            result_pdf.days_since_visit,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result_pdf.segment == label].mean(axis=0) for label in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == result_pdf.segment).mean() >= 0.95
    assert ((features - centroids[result_pdf.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_fewer_patients_than_segments(spark):
    raw_df = create_raw_df(
        spark, record("K1"), record("K2"), record("K3", "2021-01-01")
    )
    segmented_df = segment_patients(raw_df, day("2025-06-30"), 5)
    labels = dict(collect_sorted_tuples(segmented_df, "insurance_number", "segment"))
    assert labels["K1"] == labels["K2"] != labels["K3"]


def test_linkage_recovers_masked_numbers_with_high_precision_and_recall(
    spark, large_dir
):
    """Mask insurance numbers per visit and per patient, leaving some patients with no true match."""
    raw_df = read_table(spark, large_dir, RAW).where(has_valid_insurance_number())
    is_masked = (F.hash("id") % 15 == 0) | (F.hash("insurance_number") % 15 == 0)
    masked_df = raw_df.withColumn(
        "insurance_number", F.when(~is_masked, F.col("insurance_number"))
    )
    links = linkage.link_visits(masked_df).collect()

    number_by_id = dict(collect_sorted_tuples(raw_df, "id", "insurance_number"))
    clusters = run_sql(large_dir, identity_sql.IDENTITY_CLUSTERS).to_pylist()
    cluster_by_number = {
        row["insurance_number"]: row["cluster_key"] for row in clusters
    }
    linkable_clusters = {
        cluster_by_number.get(number)
        for (number,) in collect_sorted_tuples(masked_df, "insurance_number")
    }
    true_positives = sum(
        cluster_by_number.get(link.linked_number)
        == cluster_by_number[number_by_id[link.id]]
        for link in links
    )
    assert true_positives >= 0.97 * sum(link.status != "unmatched" for link in links)
    assert true_positives >= 0.95 * sum(
        cluster_by_number[number_by_id[link.id]] in linkable_clusters for link in links
    )


def test_linkage_distinguishes_patient_from_relative(spark):
    def build_patient_record(index, insurance_number, **overrides):
        identity = {"first_name": f"F{index}", "birth_date": f"19{index + 10}-01-01"}
        contact = {"email": f"p{index}@clinic.example", "phone_number": f"+1-{index}"}
        household = {"last_name": f"L{index // 2}", "address": f"{index // 2} Quay"}
        return record(insurance_number, **(identity | contact | household | overrides))

    unidentified_records = [
        build_patient_record(0, None, first_name="typo"),
        build_patient_record(2, PLACEHOLDER_NUMBER),
        build_patient_record(5, None),
    ]
    identified_records = [
        build_patient_record(index, f"N{index}") for index in range(0, 60, 2)
    ] + [build_patient_record(2, "second")]
    links_df = linkage.link_visits(
        create_raw_df(spark, *unidentified_records, *identified_records)
    )
    assert collect_sorted_tuples(links_df, "id", "status", "linked_number") == [
        (1, "linked", "N0"),
        (2, "ambiguous", "N2"),
        (3, "unmatched", None),
    ]


def test_agreement_counts_match_brute_force():
    left, right = np.random.default_rng(5).integers(
        0, 3, (2, 40, len(linkage.COMPARISON_FIELDS))
    )
    patterns = (
        (left[:, None] == right) @ (2 ** np.arange(len(linkage.COMPARISON_FIELDS)))
    ).ravel()
    superset_counts = [
        (patterns & field_mask == field_mask).sum()
        for field_mask in range(linkage.NUM_FIELD_SETS)
    ]
    expected = np.bincount(patterns, minlength=linkage.NUM_FIELD_SETS)
    assert linkage.count_exact_agreements(superset_counts).tolist() == expected.tolist()


def test_injected_anomalies_are_ranked_with_reasons(spark):
    normal_records = [
        record(city=city, state=city[0]) for city in ("Aby", "Bexwick") * 100
    ]
    injected_records = [
        record(city="Aby", state="B"),
        record(visit="2093-01-01"),
        record(visit="2024-01-05", birth_date="2024-06-01"),
        record(None, None, birth_date=None, gender=None, address=None),
    ]
    ranked_df = rank_anomalies(create_raw_df(spark, *injected_records, *normal_records))
    assert collect_sorted_tuples(ranked_df, "review_rank", "id", "reasons") == [
        (1, 2, "rare_visit_year,visit_after_load"),
        (2, 3, "visit_before_birth"),
        (3, 1, "rare_state_for_city"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir", "empty_dir"])
def test_anomalies_are_ranked_by_descending_score(spark, request, tables):
    ranked_rows = sorted(
        learned.record_anomaly_scores(spark, request.getfixturevalue(tables)).collect()
    )
    assert [row.review_rank for row in ranked_rows] == list(
        range(1, len(ranked_rows) + 1)
    )
    assert ranked_rows == sorted(
        ranked_rows, key=lambda row: (-row.anomaly_score, row.id)
    )


def test_language_model_learns_high_cardinality_labels_without_leakage(spark):
    other_records = [
        record(
            f"P{n}",
            nationality=f"Isle {n % 300}",
            preferred_language=f"Tongue {n % 300}",
        )
        for n in range(6000)
    ]
    predictions = set()
    for own_language in ("Tongue 0", "Tongue 299", None):
        target_record = record(
            "K1", nationality="Isle 299", preferred_language=own_language
        )
        result_df = suggest_languages(
            create_raw_df(spark, *other_records, target_record)
        )
        assert result_df.where("suggested_language = recorded_language").count() >= 6000
        prediction = result_df.where("insurance_number = 'K1'").first()
        predictions.add(
            (prediction.suggested_language, round(prediction.confidence, 9))
        )
    assert [language for language, _ in predictions] == ["Tongue 299"]
