from collections import Counter

import pytest

import corpus_pipeline
from chartledger.llm.tables import DOCUMENTS
from chartledger.sources.store import Store
from chartledger.sources.tables import materialize, read_table, create_small_df
from tests.llm.corpus import with_conflicting_columns, prose, read_sample_rows
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_jaccard_join import brute_force_components
from tests.support import assert_same_rows, collect_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tokenizer):
    docs = read_table(spark, sample_dir, DOCUMENTS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == read_table(spark, sample_dir, DOCUMENTS).dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(collect_sorted_tuples(docs, "doc_id", "text"))
    filtered, stripped, deduplicated, mixed = stage_outputs

    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    filtered_by_id = dict(filtered)
    assert sum(
        (doc_id in filtered_by_id) == quality for doc_id, quality in labels
    ) > 0.95 * len(labels)
    assert stripped != filtered and len(stripped) > 0.99 * len(filtered)
    assert all(
        set(text.split("\n")) <= set(filtered_by_id[doc_id].split("\n"))
        for doc_id, text in stripped
    )
    canonical_ids = {min_id for *_, min_id in brute_force_components(stripped, 5, 80)}
    assert (
        deduplicated == [row for row in stripped if row[0] in canonical_ids] != stripped
    )
    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2, 3}

    encoded_df = corpus_pipeline.run(spark, sample_dir)
    encode = build_reference_encoder(tokenizer)
    expected = [(doc_id, encode(text), True) for doc_id, text in mixed]
    assert (
        collect_sorted_tuples(encoded_df, "doc_id", "token_ids", "round_trips")
        == expected
    )
    assert_same_rows(
        encoded_df.select("doc_id", "source"), docs.select("doc_id", "source")
    )


def test_keeps_one_intact_copy_of_heavily_duplicated_text(spark, tmp_path):
    bodies = [prose("copied", 80)] * 10 + [prose(seed, 80) for seed in range(20)]
    rows = [
        (doc_id, f"menu\n{body}", None, "site", None)
        for doc_id, body in enumerate(bodies)
    ]
    docs = create_small_df(spark, rows, DOCUMENTS.schema)
    for name in ("line_dedup", "jaccard_join"):
        docs = materialize(STAGES[name](spark, docs, str(tmp_path)))
    assert collect_sorted_tuples(docs, "doc_id", "text") == [
        (doc_id, bodies[doc_id]) for doc_id in (0, *range(10, 30))
    ]


def test_interrupted_run_resumes_after_last_published_stage(
    spark, store, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    def patch_stages(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "last"], stages))
        )

    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(["kept", None])
    ]
    create_small_df(spark, rows, DOCUMENTS.schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    patch_stages(lambda _, docs, __: docs.dropna(subset="text"), interrupt)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_store(store, str(tmp_path))

    patch_stages(interrupt, STAGES["byte_level_bpe"])
    corpus_pipeline.main([store.root, f"{tmp_path}/"])
    assert capsys.readouterr().out == "first: 1 rows\nlast: 1 rows\n"
    encoded_df = corpus_pipeline.run_with_store(Store(spark, store.root), str(tmp_path))
    assert collect_sorted_tuples(encoded_df, "doc_id", "round_trips") == [(0, True)]
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run_with_store(store, str(tmp_path / "another"))


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_classifier", [None, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("jaccard_join", [1, 2, 3]),
        ("source_mixing", [None, 1, 2, 3, 3]),
        ("byte_level_bpe", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, survivors
):
    labels_df = create_small_df(spark, [(3, 1)], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    texts = [(None, "no id"), (1, None), (2, ""), *[(3, prose("long", 100_000))] * 2]
    rows = [(*row, None, None, None) for row in texts]
    input_df = with_conflicting_columns(create_small_df(spark, rows, DOCUMENTS.schema))
    assert collect_sorted_tuples(
        STAGES[name](spark, input_df, str(tmp_path)), "doc_id"
    ) == [(doc_id,) for doc_id in survivors]
    assert STAGES[name](spark, input_df.limit(0), str(tmp_path)).isEmpty()
