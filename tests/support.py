"""Helpers for building small test tables and comparing results. All personal data is synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chartledger import model
from chartledger.model import FIELDS, Table

INPUT_TABLES = (
    model.FEED,
    model.FEED_FILES,
    model.RAW,
    model.CURRENT,
    model.HISTORY,
    model.CONTROL,
    model.QUALITY_RULES,
    model.LOOKUP_REQUESTS,
    model.MATCH_REVIEWS,
)

LOAD_TIME = datetime(2025, 7, 1, tzinfo=UTC)

day = date.fromisoformat


def record(
    number: str | None = "K1", visit: str | None = "2024-01-05", **fields
) -> dict:
    """Build a string-valued visit record with valid defaults that `fields` can override."""
    return (
        dict.fromkeys(FIELDS)
        | {"first_name": "Ira", "last_name": "Vole", "birth_date": "1980-02-03"}
        | {"gender": "other", "address": "1 Quay", "email": "ira@clinic.example"}
        | {"insurance_number": number, "last_visit_date": visit}
        | fields
    )


def raw_rows(records: Iterable[dict]) -> list[dict]:
    """Convert records to raw table rows with sequential IDs."""
    return [
        {"id": row_id, "created_at": LOAD_TIME, "updated_at": LOAD_TIME}
        | fields
        | {name: fields[name] and day(fields[name]) for name in model.DATE_FIELDS}
        for row_id, fields in enumerate(records, start=1)
    ]


def build_feed_rows(snapshots: Mapping[str, Iterable[dict]]) -> list[dict]:
    """Convert records grouped by snapshot date to feed rows with sequential IDs."""
    dated_records = [
        (day(date_str), fields)
        for date_str, records in snapshots.items()
        for fields in records
    ]
    return [
        {"row_id": row_id, "snapshot_date": snapshot_date, "received_at": LOAD_TIME}
        | fields
        for row_id, (snapshot_date, fields) in enumerate(dated_records, start=1)
    ]


def to_csv_text(
    records: Iterable[dict], columns: Sequence[str] = FIELDS, **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **({"lineterminator": "\n"} | dialect))
    writer.writerows(
        [columns, *([fields.get(name) for name in columns] for fields in records)]
    )
    return buffer.getvalue()


def create_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, model.RAW, raw_rows(records))


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) of a small DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names and rows match, counting duplicates and ignoring row order."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_df.columns == expected.column_names
    actual_rows = _to_multiset(actual_df.toArrow())
    expected_rows = _to_multiset(expected)
    assert (
        list(expected_rows - actual_rows)[:3],
        list(actual_rows - expected_rows)[:3],
    ) == ([], []), "missing, surplus"


def _to_multiset(table: pa.Table) -> Counter:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
