import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartledger.llm import queries
from chartledger.llm.quality_classifier import (
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from chartledger.llm.quality_terms import term_frequencies
from chartledger.sources.tables import create_small_df
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def shouting(seed, words):
    return prose(seed, words).upper().replace(" ", "!! ")


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (prose if doc_id % 2 else shouting)(doc_id, 50))
        for doc_id in range(80)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(100)] + [
        (None, 1),
        (3, None),
        (5, 1),
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (80, None), (None, "no id")])
    )
    return fit_quality_model(
        train_df,
        with_conflicting_columns(create_labels_df(spark, label_rows)),
        neighbours=7,
    )


def test_held_out_recall_is_high_for_both_classes(spark, large_dir):
    true_labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in held_out_rows) > 0.9 * len(
            held_out_rows
        )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    label_rows = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        quality ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, quality in label_rows
    ]
    columns = {
        "doc_id": [doc_id for doc_id, _ in label_rows],
        "quality": pa.array(flipped_labels, pa.int32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "labels.parquet")
    scored_dfs = [
        queries.quality_scores(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert_same_rows(*scored_dfs)


def test_scores_match_brute_force_weighted_knn(spark, model):
    texts = [
        f"{prose(seed, seed % 60)} {shouting(seed, 30)}" for seed in range(1000, 1300)
    ]
    expected = []
    for text in texts:
        (vector,) = model.embed(term_frequencies(pa.array([text])))
        neighbours = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[:7]
        expected.append(
            sum(cosine * label for cosine, label in neighbours)
            / sum(cosine for cosine, _ in neighbours)
        )
    scored_rows = collect_sorted_tuples(
        score_quality(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scored_rows] == pytest.approx(expected)
    assert len(model.labels) == 80 and any(0 < score < 1 for score in expected)


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    mostly_low_quality_text = f"{prose('start', 20_000)} {shouting('rest', 300_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, mostly_low_quality_text),
        *[(None, prose("good", 60))] * 2,
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    expected = [(None, 1), (None, 1), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert (
        collect_sorted_tuples(score_quality(input_df, model), "doc_id", "score")
        == expected
    )
    assert (
        collect_sorted_tuples(keep_good_documents(input_df, model), "doc_id", "score")
        == [(None, "extra")] * 2
    )


def test_vote_includes_all_examples_tied_with_kth_neighbour(spark):
    input_df = documents(spark, [(doc_id, "the same words") for doc_id in range(4)])
    model_with_ties = fit_quality_model(
        input_df, create_labels_df(spark, enumerate([1, 0, 0, 0])), neighbours=1
    )
    assert (
        collect_sorted_tuples(score_quality(input_df, model_with_ties), "score")
        == [(0.25,)] * 4
    )


def test_training_sample_is_capped_at_max_examples(spark):
    train_df = documents(spark, [(doc_id, prose(doc_id, 9)) for doc_id in range(50)])
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(500)])
    assert len(fit_quality_model(train_df, labels_df, max_examples=20).labels) == 20


def test_untrained_model_accepts_any_text_with_words(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert (
        collect_sorted_tuples(score_quality(documents(spark, []), untrained_model))
        == []
    )
    scored_df = score_quality(documents(spark, [(1, "a"), (2, None)]), untrained_model)
    assert collect_sorted_tuples(scored_df, "doc_id", "score") == [(1, 0.5), (2, 0)]
