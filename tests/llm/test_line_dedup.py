import pytest

from chartledger.llm import queries, queries_sql
from chartledger.llm.columns import host_of
from chartledger.llm.line_dedup import drop_boilerplate_lines
from chartledger.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_native_plan,
    with_conflicting_columns,
    run_sql,
    create_source_docs_df,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def test_line_frequency_thresholds_apply_per_site(spark):
    small_site_rows = [(doc_id, "small", f"menu\nown {doc_id}") for doc_id in range(3)]
    at_threshold_rows = [
        (doc_id, "large", f"menu\nown {doc_id}" if doc_id < 14 else None)
        for doc_id in range(10, 18)
    ]
    single_page_rows = [(20, "tiny", "again\nagain\nagain")]
    input_df = create_source_docs_df(
        spark, small_site_rows + at_threshold_rows + single_page_rows
    )
    cleaned_df = drop_boilerplate_lines(input_df, "source", 0.5, 3)
    expected = (
        [(doc_id, "small", f"own {doc_id}") for doc_id in range(3)]
        + at_threshold_rows
        + single_page_rows
    )
    assert collect_sorted_tuples(cleaned_df.drop("lines_dropped")) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_removes_only_boilerplate_from_edge_case_pages(spark):
    long_text = "\n".join(f"menu\nline {index}" for index in range(100_000))
    rows = [
        (1, None, " menu\r\n\n a \n\nmenu"),
        (2, None, "menu"),
        (3, None, ""),
        (4, None, None),
    ]
    rows += [(5, None, long_text), (6, "", "menu"), *[(None, None, "b\nmenu\n")] * 2]
    input_df = with_conflicting_columns(create_source_docs_df(spark, rows))
    cleaned_df = drop_boilerplate_lines(input_df, "source", 0.5, 3)
    assert cleaned_df.columns == [*input_df.columns, "lines_dropped"]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "lines_dropped") == [
        *[(None, "b\n", 1)] * 2,
        (1, "\n a \n", 2),
        (2, "", 1),
        (3, "", 0),
        (4, None, 0),
        (5, long_text.replace("menu\n", ""), 100_000),
        (6, "menu", 0),
    ]


@pytest.mark.parametrize(("copies_once", "left"), [(False, ""), (True, "much copied")])
def test_preserves_duplicated_text_when_duplicates_count_once(spark, copies_once, left):
    duplicate_rows = [(doc_id, "site", "menu\nmuch copied") for doc_id in range(30)]
    unique_rows = [
        (doc_id, "site", f"menu\nown {doc_id}") for doc_id in range(30, 33)
    ] + [(33, "site", None)]
    input_df = with_conflicting_columns(
        create_source_docs_df(spark, duplicate_rows + unique_rows)
    )
    cleaned_df = drop_boilerplate_lines(
        input_df, "source", 0.5, 3, copies_once=copies_once
    )
    texts = [text for _, text in collect_sorted_tuples(cleaned_df, "doc_id", "text")]
    assert texts == [left] * 30 + ["own 30", "own 31", "own 32", None]


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://User:pw@News.Example.org:8080/a?b=//c": "news.example.org",
        "http://example.org?to=a@b": "example.org",
        "//[::1]:80/": "[::1]",
        "no url": None,
        None: None,
    }
    urls_df = create_small_df(spark, [(url,) for url in expected_hosts], "url string")
    assert dict(urls_df.select("url", host_of("url")).collect()) == expected_hosts


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            drop_boilerplate_lines(create_source_docs_df(spark, []), host_of("source"))
        )
        == []
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sample_corpus_matches_sql(spark, large_dir):
    cleaned_df = queries.boilerplate_free_documents(spark, large_dir)
    assert_native_plan(cleaned_df)
    expected = run_sql(large_dir, "documents", queries_sql.BOILERPLATE_FREE_DOCUMENTS)
    assert_same_rows(cleaned_df, expected)
