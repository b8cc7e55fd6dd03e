"""Streaming queries produce the same tables regardless of batching, restarts and crashes."""

import random
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartledger.jobs.ingest import FILE_LOG, FILE_REJECTS
from chartledger.model import FEED, FEED_FILES, HISTORY, LOOKUP_REQUESTS, RAW, Table
from chartledger.queries import streams_sql
from chartledger.sources.csv_folder import records_of_files, stream_files
from chartledger.sources.store import Store
from chartledger.sources.tables import read_table, stream_table
from chartledger.streaming import arrivals
from chartledger.streaming.marts import STREAMING_CURRENT, STREAMING_HISTORY
from chartledger.streaming.sink import ROCKSDB_STATE_CONF
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    to_csv_text,
    build_feed_rows,
    record,
    run_sql,
    collect_sorted_tuples,
)


@dataclass
class StreamingCase:
    source: Table
    start: Callable
    read: Callable
    statement: str
    static: tuple[Table, ...] = ()


def stored(table: Table) -> Callable:
    return lambda store: store.read(table)


CASES = {
    "files": StreamingCase(
        FEED_FILES, arrivals.ingest_files, stored(FILE_LOG), streams_sql.FILE_LOG
    ),
    "current": StreamingCase(
        FEED,
        STREAMING_CURRENT.follow,
        STREAMING_CURRENT.read,
        streams_sql.LIVE_CURRENT_MART,
    ),
    "history": StreamingCase(
        FEED,
        STREAMING_HISTORY.follow,
        STREAMING_HISTORY.read,
        streams_sql.LIVE_HISTORY_MART,
    ),
    "distinct": StreamingCase(
        FEED,
        arrivals.keep_distinct_records,
        stored(arrivals.DISTINCT_RECORDS),
        streams_sql.DISTINCT_RECORDS,
    ),
    "hours": StreamingCase(
        FEED,
        arrivals.watch_rejects,
        stored(arrivals.HOURLY_REJECTS),
        streams_sql.HOURLY_REJECTS,
    ),
    "answers": StreamingCase(
        LOOKUP_REQUESTS,
        arrivals.answer_requests,
        stored(arrivals.LOOKUP_ANSWERS),
        streams_sql.LOOKUP_RESULTS,
        static=(HISTORY,),
    ),
}


class CrashBeforePublishStore(Store):
    def publish(self, *changes):
        raise RuntimeError("power cut")


class CrashAfterPublishStore(Store):
    def publish(self, *changes):
        super().publish(*changes)
        raise RuntimeError("power cut")


def write_input_file(input_dir, table: Table, rows) -> None:
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_shuffled_batches_with_crashes_give_the_same_result(
    spark, rough_files, tmp_path, case
):
    rows = pq.read_table(f"{rough_files}/{case.source.name}.parquet")
    shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))
    static_dfs = [read_table(spark, rough_files, table) for table in case.static]

    def run_stream(store_class) -> Store:
        store = store_class(spark, str(tmp_path / "store"))
        one_file_per_batch_df = stream_table(
            spark, str(tmp_path), case.source, batch_bytes=1
        )
        case.start(store, one_file_per_batch_df, *static_dfs).awaitTermination()
        return store

    for batch_index, crashing_store_class in enumerate(
        (CrashAfterPublishStore, CrashBeforePublishStore)
    ):
        write_input_file(
            tmp_path, case.source, rows.take(shuffled_indices[batch_index::3])
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream(crashing_store_class)
        assert not case.read(Store(spark, str(tmp_path / "store"))).isEmpty()
    write_input_file(tmp_path, case.source, rows.take(shuffled_indices[2::3]))
    store = run_stream(Store)

    expected = run_sql(rough_files, case.statement)
    assert store.version == 3
    assert_same_rows(case.read(store).select(expected.column_names), expected)
    if case.source is FEED_FILES:
        inserted_count = sum(expected["rows_inserted"].to_pylist())
        assert collect_sorted_tuples(store.read(RAW), "id") == [
            (i + 1,) for i in range(inserted_count)
        ]
        assert store.read(FILE_REJECTS).count() == sum(
            expected["rows_rejected"].to_pylist()
        )


def test_small_batch_is_appended_and_merged_on_read(spark, store, tmp_path):
    def ingest_snapshot(snapshot_date, records):
        write_input_file(
            tmp_path,
            FEED,
            create_arrow_table(FEED, build_feed_rows({snapshot_date: records})),
        )
        feed_df = stream_table(spark, str(tmp_path), FEED)
        for query in [
            mart.follow(store, feed_df)
            for mart in (STREAMING_CURRENT, STREAMING_HISTORY)
        ]:
            query.awaitTermination()

    other_records = [record(f"N{i}", address="elsewhere") for i in range(20)]
    ingest_snapshot(
        "2025-03-31",
        [*other_records, record(visit="2024-01-05"), record(visit="2024-03-05")],
    )
    late_records = [
        record(visit=visit, address="2 Quay") for visit in ("2024-01-05", "2024-02-05")
    ]
    ingest_snapshot("2025-06-30", late_records)

    assert [part.rows for part in store.parts(HISTORY)] == [22, 2]
    assert store.count(HISTORY) == 23
    current_df, history_df = (
        mart.read(store).filter("address != 'elsewhere'")
        for mart in (STREAMING_CURRENT, STREAMING_HISTORY)
    )
    assert collect_sorted_tuples(current_df, "address") == [("1 Quay",)]
    assert collect_sorted_tuples(
        history_df.selectExpr("month(valid_from)", "month(valid_to)", "address")
    ) == [
        (1, 2, "2 Quay"),
        (2, 3, "2 Quay"),
        (3, None, "1 Quay"),
    ]


def test_deduplication_uses_rocksdb_without_changing_session_conf(
    spark, store, rough_files
):
    query = arrivals.keep_distinct_records(
        store, stream_table(spark, rough_files, FEED)
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_CONF] == [None] * len(
        ROCKSDB_STATE_CONF
    )


def test_large_files_are_streamed_in_blocks(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(to_csv_text([record("K0")]))
    (input_dir / "b [large].csv").write_text(
        to_csv_text(record(f"K{i}") for i in range(1, 50))
    )
    files_df = stream_files(spark, str(input_dir), whole_file_bytes=1000)
    arrivals.ingest_files(store, files_df, split=records_of_files).awaitTermination()
    expected = [(i + 1, f"K{i}") for i in range(50)]
    assert collect_sorted_tuples(store.read(RAW), "id", "insurance_number") == expected
