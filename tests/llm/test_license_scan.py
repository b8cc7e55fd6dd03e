import re

import pytest

from chartledger.llm import license_scan, queries
from chartledger.llm.license_scan import find_license_spans
from chartledger.llm.license_templates import NAMES, LicenseTemplate
from tests.llm.corpus import (
    assert_native_plan,
    with_conflicting_columns,
    documents,
    fold,
    prose,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples

# A synthetic 20-word license notice.
NOTICE = [f"w{index}" for index in range(20)]


def brute_force_license_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
    phrases = [(template.label, template.text.lower().split()) for template in NAMES]
    return len(words), [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_grams", [0, 1000])
def test_finds_all_license_name_occurrences_by_exact_phrase_match(
    spark, monkeypatch, broadcast_grams
):
    monkeypatch.setattr(license_scan, "BROADCAST_GRAMS", broadcast_grams)
    texts = [
        None,
        "",
        "...",
        "cc",
        "CC-BY cc_by\ncc cc by by",
        "the MIT License",
        "émit license",
    ]
    texts += [
        "gnu general public x license",
        "gnu general public general public license",
    ]
    texts += [
        "MİT license",
        f"Apache License {prose('long', 200_000)} GNU General Public License",
    ]
    rows = [
        (None, "cc by"),
        (None, "mit license"),
        (-1, "cc by"),
        (-1, "cc by"),
        *enumerate(texts),
    ]
    actual = collect_sorted_tuples(
        find_license_spans(with_conflicting_columns(documents(spark, rows)), NAMES)
    )
    assert [
        (doc_id, word_count, [(span.first_word, span.label) for span in spans])
        for doc_id, word_count, spans in actual
    ] == [(doc_id, *brute_force_license_matches(text)) for doc_id, text in rows]


def test_merges_adjacent_diagonals_and_drops_low_coverage_spans(spark):
    notice_variants = [
        ["before", *NOTICE],
        [*NOTICE[:7], "added", "words", *NOTICE[7:13], *NOTICE[14:]],
        NOTICE + NOTICE,
        NOTICE[:13],
        [*NOTICE[:10], *["filler"] * 50, *NOTICE[10:]],
    ]
    input_df = documents(spark, enumerate(map(" ".join, notice_variants)))
    actual = collect_sorted_tuples(
        find_license_spans(
            input_df, [LicenseTemplate("made-up", " ".join(NOTICE), 0.7)]
        )
    )
    assert [
        [(span.first_word, span.last_word, span.coverage) for span in spans]
        for *_, spans in actual
    ] == [
        [(1, 20, 1.0)],
        [(0, 20, 0.95)],
        [(0, 19, 1.0), (20, 39, 1.0)],
        [],
        [],
    ]


def test_detects_reworded_standard_notice(spark):
    text = """Permission is granted, free of charge, to any person or company obtaining a copy
    of this software and associated documentation files, to deal in the Software
    without restriction"""
    assert collect_sorted_tuples(
        find_license_spans(documents(spark, [(1, text)])), "spans.label"
    ) == [(["mit"],)]


def test_returns_no_spans_without_documents_or_templates(spark):
    assert collect_sorted_tuples(find_license_spans(documents(spark, []))) == []
    assert collect_sorted_tuples(
        find_license_spans(documents(spark, [(1, "cc by")]), [])
    ) == [(1, 2, [])]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts_by_id = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    mentions_df = queries.license_mentions(spark, sample_dir)
    assert_native_plan(mentions_df)
    rows = mentions_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        word_count, matches = brute_force_license_matches(texts_by_id[row.doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = (min(starts, default=None), max(starts, default=None))
        assert row[1:6] == (word_count, len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
    assert any(row.labels == "apache,apache-2.0" for row in rows)
