"""Parse CSV files from text, mapping each file's columns by its own header.

Spark's CSV source maps all files in a folder to one header by position and provides no record
numbers, so a site that reorders its columns would silently load wrong values. This module instead
parses records and fields with regular expressions inside the JVM.

A *delivery* is a DataFrame with one row per file: `file_id`, `file_name` and `content`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.arrays import literal_array
from chartledger.functions.text import null_if_empty

BYTE_ORDER_MARK = "\ufeff"

RECORD_ORDER = ("file_id", "file_name", "record_no")

# Matches the text between a field's enclosing quotes.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'

# A record ends at an unquoted LF or CRLF. Quoting can only begin at the start of a field.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{QUOTED_TEXT_PATTERN}"|"|\r(?!\n))++'

# Matches one field and its trailing comma; the capture group excludes the enclosing quotes.
FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'

# Shuffle consecutive records in chunks of this size to distribute large files yet compress well.
RECORDS_PER_RUN = 256


def audit_headers(delivery: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compare each file's header with `fields` and report missing, extra or reordered columns."""
    expected = literal_array(fields, "string")
    header = F.col("header")
    known_columns = F.filter(header, lambda name: F.array_contains(expected, name))
    extra_columns = F.filter(
        header, lambda name: (name != "") & ~F.array_contains(expected, name)
    )
    is_readable = get_field_positions(header, fields).isNotNull()
    return _with_header(delivery).select(
        "file_id",
        "file_name",
        F.size(header).alias("header_columns"),
        null_if_empty(F.array_join(F.array_except(expected, header), ",")).alias(
            "missing_columns"
        ),
        null_if_empty(F.array_join(extra_columns, ",")).alias("extra_columns"),
        is_readable.alias("readable"),
        (is_readable & (known_columns != expected)).alias("reordered"),
    )


def split_records(delivery: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per record: `file_id`, `file_name`, `positions`, `record_no` and `record`.

    Every file has a header row with `record_no` 0. A file is readable if its header contains
    each of `fields` exactly once; unreadable files produce only the header row, with null
    `positions`.
    """
    records = F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 0)
    readable_records = F.when(F.isnotnull("positions"), records).otherwise(
        F.array(F.lit(""))
    )
    files = _with_header(delivery).withColumn(
        "positions", get_field_positions(F.col("header"), fields)
    )
    return files.select(
        "file_id",
        "file_name",
        "positions",
        F.posexplode(readable_records).alias("record_no", "record"),
    ).withColumn("record_no", F.col("record_no").cast("long"))


def parse_record_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the output of `split_records` into a `readable` flag and one column per field.

    Empty and missing fields are null.
    """
    field_exprs = [
        f"""nullif(replace(get(cells, get(positions, {index})), '""', '"'), '') AS `{name}`"""
        for index, name in enumerate(fields)
    ]
    cells_df = records.withColumn("cells", _split_fields(F.col("record")))
    return cells_df.selectExpr(
        *RECORD_ORDER, "positions IS NOT NULL AS readable", *field_exprs
    )


def scan_records(delivery: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the data records of all readable files, numbered from 1 within each file.

    Records are repartitioned before their fields are parsed, so a very large file is not
    processed entirely by the task that read it.
    """
    records = split_records(delivery, fields).filter("record_no > 0")
    repartitioned_df = records.repartition(
        "file_id", "file_name", F.expr(f"record_no DIV {RECORDS_PER_RUN}")
    )
    return parse_record_fields(repartitioned_df, fields).drop("readable")


def parse_header_names(record: Column) -> Column:
    """Parse a header record into an array of column names. Empty text gives an empty array."""
    names = F.transform(
        _split_fields(record), lambda cell: F.replace(cell, F.lit('""'), F.lit('"'))
    )
    return F.when(record != "", names).otherwise(F.array())


def get_field_positions(header: Column, fields: Sequence[str]) -> Column:
    """Return each field's index in the header, or null unless every field occurs exactly once."""
    expected = literal_array(fields, "string")
    known_columns = F.filter(header, lambda name: F.array_contains(expected, name))
    positions = F.transform(
        expected, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    return F.when(F.sort_array(known_columns) == F.sort_array(expected), positions)


def _with_header(delivery: DataFrame) -> DataFrame:
    content = F.col("content")
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return (
        delivery.withColumn("content", without_bom.otherwise(content))
        .withColumn("header", F.regexp_extract(content, RECORD_PATTERN, 0))
        .withColumn("header", parse_header_names(F.col("header")))
    )


def _split_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )
