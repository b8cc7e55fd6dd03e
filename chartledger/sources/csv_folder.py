"""Batch and streaming readers for folders of UTF-8 `*.csv` files.

These files have no `file_id`; their full path is used as the `file_name` and sort key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chartledger.sources.csv import split_records
from chartledger.sources.csv_blocks import (
    extract_headers_from_lines,
    assemble_records_from_lines,
)
from chartledger.sources.tables import BATCH_BYTES, create_stream_reader

FILE_PATTERN = "*.{csv,CSV}"

# Files up to this size are read as a single value by one task.
WHOLE_FILE_BYTES = 64 * 2**20


def read_headers(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder as a delivery for `audit_headers`, keeping only the header of large files."""
    small_files, large_file_lines = _read_files_by_size(spark, folder, whole_file_bytes)
    return (
        small_files
        if large_file_lines is None
        else small_files.unionByName(extract_headers_from_lines(large_file_lines))
    )


def read_records(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read files of any size in `split_records` format, splitting large files across tasks."""
    return _parse_records(*_read_files_by_size(spark, folder, whole_file_bytes), fields)


def stream_files(
    spark: SparkSession,
    folder: str,
    batch_bytes: int = BATCH_BYTES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream the files arriving in a folder for `records_of_files`. Zero-byte files are skipped.

    Small files include their `content`; large files include only their `path`.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = _files(create_stream_reader(spark, schema, batch_bytes), folder)
    is_small = F.col("length") <= whole_file_bytes
    large_files = files.filter(~is_small).select("path")
    return _as_delivery(files.filter(is_small)).unionByName(
        large_files, allowMissingColumns=True
    )


def records_of_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse a `stream_files` micro-batch into `split_records` format.

    The batch size bounds the number of large file paths collected to the driver.
    """
    # If a file name contains a glob character, Spark lists the other files in its batch twice.
    duplicate_check = F.count("file_name") > F.count_distinct("file_name")
    paths, has_duplicates = files.agg(F.collect_set("path"), duplicate_check).first()
    small_files = files.filter("path IS NULL")
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    large_file_lines = (
        files.sparkSession.read.text(escaped_paths, lineSep="\n") if paths else None
    )
    return _parse_records(
        small_files.dropDuplicates(["file_name"]) if has_duplicates else small_files,
        large_file_lines,
        fields,
    )


def _parse_records(
    small_files: DataFrame, large_file_lines: DataFrame | None, fields: Sequence[str]
) -> DataFrame:
    records = split_records(small_files, fields)
    return (
        records
        if large_file_lines is None
        else records.unionByName(assemble_records_from_lines(large_file_lines, fields))
    )


def _read_files_by_size(
    spark: SparkSession, folder: str, whole_file_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return small files as a delivery and large files as lines (None if no file is large)."""
    files = _files(spark.read, folder)
    is_small = F.col("length") <= whole_file_bytes
    small_files = _as_delivery(files.filter(is_small)).union(_find_empty_files(files))
    if files.filter(~is_small).select("length").isEmpty():
        return small_files, None
    text_df = spark.read.text(folder, lineSep="\n", pathGlobFilter=FILE_PATTERN)
    return small_files, text_df.filter(F.col("_metadata.file_size") > whole_file_bytes)


def _files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return (
        reader.format("binaryFile").option("pathGlobFilter", FILE_PATTERN).load(folder)
    )


def _as_delivery(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "bigint(NULL) AS file_id",
        "_metadata.file_path AS file_name",
        "string(content) AS content",
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files so failed uploads are reported. Spark lists them but returns no rows."""
    # Build the DataFrame inside the JVM, which already holds the file listing.
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toSeq()
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # For paths without a host, the listing uses `file:///` but the rows use `file:/`.
    listed_files = DataFrame(paths_dataset.toDF(), spark).selectExpr(
        "replace(value, ':///', ':/') AS file_name"
    )
    empty_files = listed_files.join(_as_delivery(files), "file_name", "left_anti")
    return empty_files.selectExpr(
        "bigint(NULL) AS file_id", "file_name", "'' AS content"
    )
