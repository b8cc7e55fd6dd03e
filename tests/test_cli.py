"""End-to-end CLI tests, from input files to reports and exit codes."""

import os
from pathlib import Path

import pytest

from chartledger.cli import main
from chartledger.model import CURRENT, FEED, FIELDS, HISTORY, RAW
from chartledger.queries.catalog import discover_queries
from chartledger.sources.store import Store
from tests.support import (
    to_csv_text,
    build_feed_rows,
    create_df,
    record,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> tuple[int, str]:
        return main([str(arg) for arg in args], spark), capsys.readouterr().out

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "a.csv").write_text(
        to_csv_text([record("K1"), record("K2"), record(email="none")])
    )
    return inbox_dir


def test_quality_checks_pass_until_insurance_number_is_duplicated(run, store, inbox):
    assert run("refresh", store.root, inbox)[0] == 0
    assert run("test", store.root) == (0, "31 rules passed, 0 failed\n")

    (inbox / "b.csv").write_text(
        to_csv_text([record("K1", "2024-03-05", address="2 Quay")])
    )
    for step in (
        ("set-strategy", "patient_current", "merge"),
        ("ingest", inbox),
        ("transform",),
    ):
        assert run(step[0], store.root, *step[1:])[0] == 0
    assert run("test", store.root) == (1, "30 rules passed, 1 failed\n")

    assert "patient_history\t3\n" in run("show", store.root)[1]
    assert run("patient", store.root, "K1")[1].count("2 Quay") == 2
    assert (
        run("patient", store.root, "K1", "--as-of", "2024-03-05")[1].count("Quay") == 2
    )
    assert (
        run("patient", store.root, "K1", "--as-of", "2999-01-01")[1].count("Quay") == 0
    )
    assert "tables/patient_raw/" in run("unused", store.root)[1]


def test_rejected_commands_exit_with_code_2(run, store, caplog):
    assert run("transform", store.root)[0] == 2
    assert run("show", store.root, "nothing")[0] == 2
    assert "has no table nothing" in caplog.text


def test_check_headers_reports_missing_columns(run, inbox):
    assert run("check-headers", inbox)[0] == 0
    (inbox / "b.csv").write_text(to_csv_text([record()], FIELDS[1:]))
    exit_code, output = run("check-headers", inbox)
    assert exit_code == 1 and "b.csv|first_name " in output


def test_stream_ingest_loads_each_file_once_regardless_of_age(run, store, inbox):
    run("stream-ingest", store.root, inbox)
    (inbox / "b.csv").write_text(to_csv_text([record("K3")]))
    os.utime(inbox / "b.csv", (0, 0))
    run("stream-ingest", store.root, inbox)
    run("compact", store.root, "patient_raw")
    assert (
        run("show", store.root)[1] == "file_log\t2\nfile_rejects\t1\npatient_raw\t3\n"
    )


def test_snapshots_are_loaded_purged_and_exported(spark, run, store, tmp_path):
    snapshots = {
        "2025-03-31": [record("K1"), record("K2")],
        "2025-06-30": [record("K2")],
    }
    run(
        "load-snapshots",
        store.root,
        write_tables(tmp_path, {FEED: build_feed_rows(snapshots)[:2]}),
    )
    run("purge", store.root, write_tables(tmp_path, {FEED: build_feed_rows(snapshots)}))
    run("export", store.root, tmp_path / "out")
    assert collect_sorted_tuples(
        spark.read.json(str(tmp_path / "out")), "insurance_number"
    ) == [("K2",)]


def test_purge_rejects_feed_without_insurance_number_column(
    spark, run, store, tmp_path, caplog
):
    feed_df = create_df(spark, FEED, build_feed_rows({"2025-03-31": [record()]})).drop(
        "insurance_number"
    )
    feed_df.write.parquet(str(tmp_path / "patient_feed.parquet"))
    assert run("purge", store.root, tmp_path)[0] == 2
    assert "lacks insurance_number" in caplog.text


def test_adopted_tables_support_loads_compaction_and_streaming(
    spark, run, store, data_root
):
    data_dir = data_root / "sf0.001"
    assert run("load", store.root, "upsert-current")[0] == 2
    assert (
        run("adopt", store.root, data_dir / "patient_feed.parquet", "patient_raw")[0]
        == 2
    )
    for table in (RAW, HISTORY):
        assert (
            run("adopt", store.root, data_dir / f"{table.name}.parquet", table.name)[0]
            == 0
        )

    assert run("load", store.root, "append-versions")[0] == 2
    for command in (
        ("load", "upsert-current"),
        ("load", "rebuild-history"),
        ("load", "append-versions"),
        ("upkeep", "compact-history"),
        ("stream-feed", data_dir, "hourly-rejects"),
        ("stream-lookups", data_dir),
    ):
        assert run(command[0], store.root, *command[1:])[0] == 0
    reopened_store = Store(spark, store.root)
    for name in (
        "patient_current",
        "compact_history",
        "hourly_rejects",
        "lookup_answers",
    ):
        assert reopened_store.count(reopened_store.table(name)) > 0


def test_query_prints_or_writes_results(spark, run, sample_dir, tmp_path):
    assert "patient_history" in run("query", "table_counts", sample_dir)[1]
    run("query", "table_counts", sample_dir, "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 3


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_rejected_file_fails_run_but_loaded_data_is_queryable(spark, run, store, inbox):
    (inbox / "b.csv").write_text(to_csv_text([record("K3")], FIELDS[1:]))
    (inbox / "c.csv").write_text(to_csv_text([record("K1", "2024-03-05")]))
    assert [
        run(command, store.root, inbox)[0] for command in ("ingest", "refresh")
    ] == [1, 1]

    version = Store(spark, store.root).version
    assert "b.csv" in run("ask", store.root, "refused_file")[1]
    assert run("ask", store.root, "open_version")[1].count("Quay") == 2
    assert run("ask", store.root, "failed_test")[1].count("K1") == 2
    assert run("ask", store.root, "as_of")[0] == 2
    assert Store(spark, store.root).version == version


def test_history_loads_reject_orphan_versions(spark, run, store, inbox):
    run("ingest", store.root, inbox)
    for strategy in ("rebuild-history", "merge-history", "merge-delta-history"):
        assert run("load", store.root, strategy)[0] == 2
    assert Store(spark, store.root).version == 1


def test_commands_include_rows_from_small_final_micro_batch(
    spark, run, store, tmp_path
):
    final_records = [
        record("K0", "2024-02-05"),
        *(record(f"K{n}") for n in range(100, 120)),
    ]
    for snapshot in (
        {"2025-03-31": [record(f"K{n}") for n in range(100)]},
        {"2025-06-30": final_records},
    ):
        batch_df = create_df(spark, FEED, build_feed_rows(snapshot))
        batch_df.write.parquet(str(tmp_path / "patient_feed.parquet"), mode="append")
        for mart in ("current", "history"):
            run("stream-feed", store.root, tmp_path, mart)

    assert run("show", store.root)[1] == "patient_current\t120\npatient_history\t121\n"
    assert "2024-01-05|2024-02-05" in run("patient", store.root, "K0")[1]
    run("setup", store.root)
    assert run("test", store.root) == (0, "31 rules passed, 0 failed\n")
    run("export", store.root, tmp_path / "out")
    assert spark.read.json(str(tmp_path / "out")).count() == 120
    run("compact", store.root, "patient_current")
    assert [part.rows for part in Store(spark, store.root).parts(CURRENT)] == [120]
