"""Parquet I/O with declared schemas, and checkpointing of intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from chartledger.model import Table
from chartledger.session import defaults
from chartledger.sources.folders import ScratchFolder

# Approximate micro-batch size limit, so that a large backlog is processed incrementally.
BATCH_BYTES = 256 * 2**30

# Without this, shuffle files remain until the JVM garbage-collects their query plan.
EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SchemaError(ValueError):
    """Raised when input files are missing required columns."""


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's `<name>.parquet` path, which may be a single file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def require_columns(spark: SparkSession, path: str, table: Table) -> None:
    """Raise `SchemaError` if external files lack columns, which would otherwise read as nulls."""
    actual_columns = spark.read.parquet(path).columns
    if missing := [name for name in table.columns if name not in actual_columns]:
        raise SchemaError(
            f"{path} is not a {table.name} table: it lacks {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    """Read tables from `data_dir` into a dict keyed by table name."""
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table's existing and newly arriving files as a streaming DataFrame."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    pattern = f"{data_dir}/{{{table.name}}}.parquet"
    return create_stream_reader(spark, table.ddl, batch_bytes).parquet(pattern)


def create_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those over a week old."""
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small local data, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_with_metrics(
    rows: DataFrame, path: str, **aggregates: Column
) -> dict[str, Any]:
    """Write a new Parquet directory and return the aggregates observed during the write."""
    observation = Observation()
    exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    (rows.observe(observation, *exprs) if exprs else rows).write.parquet(path)
    return observation.get if exprs else {}


def write_with_row_count(rows: DataFrame, path: str) -> int:
    """Write a new Parquet directory and return the row count observed during the write."""
    return write_with_metrics(rows, path, count=F.count("*"))["count"]


class CheckpointManager:
    """Manages Parquet checkpoints in shared scratch storage, where they survive executor loss.

    Checkpointing truncates lineage and lets Spark plan later joins using the actual table size.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Compute `rows` once and return a DataFrame that reads from the checkpoint."""
        return self.keep_observing(rows)[0]

    def keep_counting(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Checkpoint `rows` and return the result with its row count."""
        checkpoint_df, metrics = self.keep_observing(rows, count=F.count("*"))
        return checkpoint_df, metrics["count"]

    def keep_observing(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint `rows` and return the result with the observed aggregates."""
        folder = ScratchFolder(rows.sparkSession, "step")
        metrics = write_with_metrics(rows, f"{folder.uri}/rows", **aggregates)
        checkpoint_df = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{folder.uri}/rows"
        )
        self._folders[checkpoint_df] = folder
        return checkpoint_df, metrics

    def drop(self, *checkpoints: DataFrame) -> None:
        """Delete the given checkpoints. They must not be read afterwards."""
        for checkpoint_df in checkpoints:
            self._folders.pop(checkpoint_df).remove()

    def drop_all(self) -> None:
        """Delete all checkpoints created by this manager."""
        self.drop(*self._folders)


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[CheckpointManager]:
    """Yield a `CheckpointManager` cleaned up on exit. Shuffle files are deleted after each step."""
    checkpoints = CheckpointManager()
    try:
        with defaults(spark, EAGER_SHUFFLE_CLEANUP_CONF):
            yield checkpoints
    finally:
        checkpoints.drop_all()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` until the application ends, so that lazy results can depend on it."""
    return CheckpointManager().keep(rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` for the duration of a `with` block and delete the files on exit."""
    with scratch_steps(rows.sparkSession) as checkpoints:
        yield checkpoints.keep(rows)
