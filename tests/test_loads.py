"""Tests for setup, ingestion and each mart load step, using small datasets."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from chartledger.jobs import control, transform
from chartledger.jobs.ingest import (
    FILE_LOG,
    FILE_REJECTS,
    IngestReport,
    ingest,
    ingest_folder,
)
from chartledger.jobs.refresh import refresh_from_folder
from chartledger.jobs.writes import ConstraintError
from chartledger.model import (
    CONTROL,
    CURRENT,
    FEED_FILES,
    FIELDS,
    HISTORY,
    MARTS,
    MERGE,
    RAW,
    STRATEGIES,
    TRUNCATE_INSERT,
)
from chartledger.plans import marts
from chartledger.queries import loads, loads_sql
from chartledger.sources.csv_folder import read_records
from chartledger.sources.store import Store
from tests.support import (
    assert_same_rows,
    to_csv_text,
    day,
    create_raw_df,
    raw_rows,
    record,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

JANUARY = "2024-01-05"
FEBRUARY = "2024-02-05"
MARCH = "2024-03-05"


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    north_records = [
        record("K1", JANUARY),
        record("K2", email="x", birth_date="soon", address=" "),
    ]
    south_records = [
        record(" K1 ", "2024-3-5", zip_code="007"),
        record(None),
        record("K3", "soon"),
    ]
    (folder / "2-south.csv").write_text(
        to_csv_text(south_records, ["ward", *reversed(FIELDS)])
    )
    (folder / "1-north.csv").write_text(to_csv_text(north_records))
    (folder / "3-no-email.csv").write_text(
        to_csv_text(north_records, [f for f in FIELDS if f != "email"])
    )
    return str(folder)


def read_intervals(store: Store) -> list[tuple]:
    intervals = collect_sorted_tuples(store.read(HISTORY), "valid_from", "valid_to")
    return [(str(start), end and str(end)) for start, end in intervals]


def test_setup_is_idempotent_and_preserves_strategies(store):
    control.set_up(store)
    assert store.table_names() == sorted(table.name for table in (RAW, *MARTS, CONTROL))
    assert store.table(RAW.name).schema == RAW.schema
    assert control.read_strategies(store) == dict.fromkeys(MARTS, TRUNCATE_INSERT)

    control.set_strategies(store, {HISTORY: MERGE})
    version = store.version
    control.set_up(store)
    assert store.version == version
    assert control.read_strategies(store) == {CURRENT: TRUNCATE_INSERT, HISTORY: MERGE}


def test_unknown_or_missing_strategy_raises(store):
    with pytest.raises(control.StrategyError, match="'Merge'"):
        control.set_strategies(store, {CURRENT: "Merge"})
    with pytest.raises(control.StrategyError, match="None"):
        transform.transform(store)
    assert store.version == 0


def test_ingestion_accounts_for_every_record_and_file(store, delivery):
    assert ingest_folder(store, delivery) == IngestReport(5, 4, 1, files_refused=1)
    assert collect_sorted_tuples(
        store.read(RAW), "id", "insurance_number", "last_visit_date", "zip_code"
    ) == [
        (1, "K1", day(JANUARY), None),
        (2, "K1", day(MARCH), "007"),
        (3, None, day(JANUARY), None),
        (4, "K3", None, None),
    ]
    assert collect_sorted_tuples(
        store.read(FILE_REJECTS), "record_no", "birth_date", "reject_reason"
    ) == [(2, "soon", "invalid_email,missing_birth_date,missing_address")]
    (rejected_file,) = store.read(FILE_LOG).filter("NOT readable").collect()
    assert rejected_file.file_name.endswith("3-no-email.csv")


def test_failed_load_preserves_raw_table_and_empty_load_truncates_it(
    spark, store, delivery
):
    records_df = read_records(spark, delivery, FIELDS)
    ingest(store, records_df)
    with pytest.raises(Exception, match="lost"):
        ingest(
            store, records_df.withColumn("record", F.raise_error("lost").cast("string"))
        )
    assert Store(spark, store.root).read(RAW).count() == 4
    ingest(store, records_df.filter("record_no = 0"))
    assert Store(spark, store.root).read(RAW).count() == 0


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_refresh_is_idempotent(store, delivery, strategy):
    control.set_strategies(store, dict.fromkeys(MARTS, strategy))
    first_run = refresh_from_folder(store, delivery)
    initial_rows = [collect_sorted_tuples(store.read(mart)) for mart in MARTS]
    second_run = refresh_from_folder(store, delivery)
    assert [report.net_change for report in first_run.marts.values()] == [2, 2]
    assert [report.net_change for report in second_run.marts.values()] == [0, 0]
    assert [collect_sorted_tuples(store.read(mart)) for mart in MARTS] == initial_rows


@pytest.mark.parametrize("strategies", list(product(STRATEGIES, repeat=2)))
def test_absent_patient_history_is_retained_only_if_both_marts_merge(
    spark, store, strategies
):
    previous_df = create_raw_df(spark, record("gone"))
    transform.rebuild_current(store, previous_df)
    transform.rebuild_history(store, previous_df)
    control.set_strategies(store, dict(zip(MARTS, strategies, strict=True)))
    transform.load_marts(
        store, transform.build_mart_sources(create_raw_df(spark, record("new")))
    )
    assert store.count(CURRENT) == (2 if strategies[0] == MERGE else 1)
    assert store.count(HISTORY) == (2 if strategies == (MERGE, MERGE) else 1)


def test_load_rejects_new_orphans_but_tolerates_existing_ones(spark, store):
    control.set_strategies(store, dict.fromkeys(MARTS, MERGE))
    transform.rebuild_history(store, create_raw_df(spark, record("stored orphan")))
    sources = transform.build_mart_sources(create_raw_df(spark, record("K1")))
    transform.load_marts(store, sources)

    version = store.version
    orphan_df = create_raw_df(spark, record("stored orphan", MARCH))
    with pytest.raises(ConstraintError, match="parent_link"):
        transform.load_marts(store, sources | {HISTORY: marts.versions(orphan_df)})
    assert Store(spark, store.root).version == version


def test_rebuilding_current_mart_truncates_history(spark, store):
    transform.rebuild_history(store, create_raw_df(spark, record()))
    transform.rebuild_current(store, create_raw_df(spark, record()))
    assert (store.count(CURRENT), store.count(HISTORY)) == (1, 0)


@pytest.mark.parametrize(
    ("load", "gender"),
    [(transform.merge_current, "other"), (transform.upsert_current, "male")],
)
def test_nulls_overwrite_values_and_only_upsert_updates_fixed_columns(
    spark, store, load, gender
):
    load(store, create_raw_df(spark, record(marital_status="single")))
    load(store, create_raw_df(spark, record(marital_status=None, gender="male")))
    assert collect_sorted_tuples(store.read(CURRENT), "marital_status", "gender") == [
        (None, gender)
    ]


def test_history_merge_splits_interval_for_late_visit_and_ignores_corrections(
    spark, store
):
    transform.merge_history(
        store, create_raw_df(spark, record(visit=JANUARY), record(visit=MARCH))
    )
    resent_records = [
        record(visit=visit, address="2 Quay") for visit in (MARCH, JANUARY, FEBRUARY)
    ]
    transform.merge_history(store, create_raw_df(spark, *resent_records))
    assert read_intervals(store) == [
        (JANUARY, FEBRUARY),
        (FEBRUARY, MARCH),
        (MARCH, None),
    ]
    addresses = [
        address
        for _, address in collect_sorted_tuples(
            store.read(HISTORY), "valid_from", "address"
        )
    ]
    assert addresses == ["1 Quay", "2 Quay", "1 Quay"]


@pytest.mark.parametrize(
    ("load", "first_end"),
    [
        (transform.merge_history, None),
        (transform.append_new_versions, None),
        (transform.merge_delta_history, MARCH),
    ],
)
def test_only_delta_merge_closes_versions_missing_from_source(
    spark, store, load, first_end
):
    for visit in (JANUARY, MARCH, MARCH):
        load(store, create_raw_df(spark, record(visit=visit)))
    assert read_intervals(store) == [(JANUARY, first_end), (MARCH, None)]


@pytest.mark.parametrize(
    "entries",
    [
        {CURRENT: MERGE},
        {CURRENT: MERGE, HISTORY: None},
        {CURRENT: "Merge", HISTORY: MERGE},
    ],
    ids=["missing", "null", "unknown"],
)
def test_load_queries_match_sql_with_incomplete_control_table(spark, tmp_path, entries):
    tables = {
        CONTROL: [
            {"table_name": mart.name, "strategy": strategy}
            for mart, strategy in entries.items()
        ],
        FEED_FILES: [
            {"file_id": 1, "file_name": "a.csv", "content": to_csv_text([record()])}
        ],
        RAW: raw_rows([record(), record(None)]),
        CURRENT: [{"id": "stored"}],
        HISTORY: [{"id": "stored", "patient_id": "stored", "valid_from": day(JANUARY)}],
    }
    data_dir = write_tables(tmp_path, tables)
    for query, reference_sql in (
        (loads.full_refresh, loads_sql.REFRESHED_MARTS),
        (loads.transform_marts, loads_sql.TRANSFORM_REPORT),
    ):
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, reference_sql))
