"""Write pages as WARC files, read WARC records, and assemble them into captures.

Each fetch produces request, response and metadata records, which reference each other through
WARC-Concurrent-To and may be in different files. `assemble_captures` joins only on those IDs.
All I/O uses Spark's built-in readers and writers, so any file system is supported and task
retries leave no partial or duplicate files.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartledger.llm import warc_format
from chartledger.llm.batches import limit_batch_size, byte_strings, to_batches
from chartledger.llm.columns import host_of, or_empty
from chartledger.llm.warc_format import (
    DOUBLE_CRLF,
    LINE_END,
    WARC_RECORD_SCHEMA,
    sha1_hex_to_base32,
    format_header_fields,
    record,
)
from chartledger.operators.grouping import latest_per_key
from chartledger.operators.skew import materialize_with_hot_keys, salted_join
from chartledger.sources.folders import Folder
from chartledger.sources.tables import materialize, scratch_steps

# Record types that can be the primary record of a capture.
CONTENT_TYPES = ("response", "revisit", "resource")

PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    revisit_from_bytes: int = 0,
    pages_per_file: int = 50_000,
) -> None:
    """Write a request, a response and a metadata record per page into a new folder.

    The files are named `*.warc.gz` and gzipped per record, as indexers and replay tools
    require. They are ready to read when the call returns.

    Payloads of at least `revisit_from_bytes` are deduplicated: the page with the smallest ID
    stores the payload, and the others get a revisit record that references it. The metadata
    record stores the page ID as `page-id`.

    Payloads may be text (written as UTF-8) or binary; null is written as empty. Spaces, tabs and
    line breaks in URLs are percent-encoded, and a missing URL becomes `about:blank`. A page with
    a null ID is always written as a response. Duplicate rows produce duplicate records with the
    same IDs. Other columns are ignored.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    fetched = pages.select(key, _target_uri(url), body).toDF("id", "uri", "payload")
    fetched = fetched.withColumns(
        {"sha1": F.sha1("payload"), "size": F.length("payload")}
    )
    with scratch_steps(pages.sparkSession) as checkpoints:
        duplicates = (
            fetched.where(f"id IS NOT NULL AND size >= {revisit_from_bytes}")
            .groupBy("sha1", "size")
            .agg(
                F.min(F.struct("id", "uri")).alias("original"),
                F.count("*").alias("count"),
            )
            .where("count > 1")
        )
        duplicates, hot_keys = materialize_with_hot_keys(
            checkpoints, duplicates, ["sha1", "size"], pages.count()
        )
        captures = salted_join(
            fetched, duplicates, ["sha1", "size"], "left", spread_by="id", hot=hot_keys
        )
        _write_gzipped(
            captures, _build_capture_records(captured_at), folder, pages_per_file
        )


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read the WARC files at `path` into one `WARC_RECORD_SCHEMA` row per record.

    Files named `*.gz`, gzipped as a whole or per record, are streamed and may be any size.
    Other files are loaded in full, which Spark limits to 2 GB. Records that are truncated or have
    an incorrect length are flagged as `damaged`. If `payloads` is false, only the size and digest
    of each payload are kept.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            pair for batch in batches for pair in zip(*map(byte_strings, batch.columns))
        )
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            for parsed_record in warc_format.parse_warc_records(
                chunk for _, chunk in file_chunks
            ):
                row = warc_format.build_record_row(file_path.decode(), *parsed_record)
                yield row if payloads else (*row[:-1], None)

    # Gzip files are not splittable, so a single task receives all chunks of a file in order.
    file_path = F.col("_metadata.file_path")
    streamed = spark.read.text(
        path, lineSep=DOUBLE_CRLF.decode(), recursiveFileLookup=True
    )
    binary_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    chunks = (
        streamed.where(file_path.endswith(".gz"))
        .select(
            file_path,
            F.concat(F.col("value").cast("binary"), F.lit(DOUBLE_CRLF)).alias(
                "content"
            ),
        )
        .union(
            binary_files.where(~file_path.endswith(".gz")).select(file_path, "content")
        )
    )
    schema = from_arrow_schema(WARC_RECORD_SCHEMA)
    return chunks.mapInArrow(
        lambda batches: to_batches(parse_batches(batches), WARC_RECORD_SCHEMA), schema
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: `capture_id`, `response`, `requests` and `metadata`.

    Each response, revisit or resource record defines a capture. A request or metadata record is
    attached to it if either references the other in WARC-Concurrent-To. Metadata is also attached
    if it references the capture's request. A record matching several captures goes to the smallest
    capture ID; an unmatched record becomes its own capture with a null response. Records are
    deduplicated by ID, preferring undamaged ones. Null IDs and other record types are dropped.
    """
    record_type = F.col("record_type")
    is_eligible = record_type.isin(*CONTENT_TYPES, "request", "metadata") & F.isnotnull(
        "record_id"
    )
    eligible = records.where(is_eligible).select(
        *WARC_RECORD_SCHEMA.names, F.expr("NOT damaged AS whole")
    )
    deduped = materialize(
        latest_per_key(eligible, ["record_id"], ["whole", "file"]).drop("whole")
    )
    content_records = deduped.where(record_type.isin(*CONTENT_TYPES))
    requests = deduped.where(record_type == "request")
    metadata = deduped.where(record_type == "metadata")

    content_links = content_records.selectExpr("record_id", "record_id AS capture_id")
    reverse_links = content_records.selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS capture_id"
    )
    request_links = materialize(
        _resolve_capture_ids(requests, content_links, reverse_links)
    )
    metadata_links = _resolve_capture_ids(
        metadata, content_links.union(request_links), reverse_links
    )

    record_struct = F.struct(*WARC_RECORD_SCHEMA.names)
    related_records = (
        requests.join(request_links, "record_id", "left")
        .unionByName(metadata.join(metadata_links, "record_id", "left"))
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.sort_array(
                F.collect_list(F.when(record_type == "request", record_struct))
            ).alias("requests"),
            F.sort_array(
                F.collect_list(F.when(record_type == "metadata", record_struct))
            ).alias("metadata"),
        )
    )
    responses = content_records.select(
        F.col("record_id").alias("capture_id"), record_struct.alias("response")
    )
    return responses.join(related_records, "capture_id", "full").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its original capture, whose metadata becomes `original`.

    If the original is not in `captures`, the revisit's payload, size and digest are null.
    """
    captures = materialize(captures)
    is_revisit = F.col("response.record_type").eqNullSafe("revisit")
    originals = captures.where(~is_revisit).selectExpr(
        "capture_id AS refers_to", "metadata AS original", "response AS source"
    )
    revisits = captures.where(is_revisit).select("*", "response.refers_to")
    response = F.col("response")
    for name in PAYLOAD_COLUMNS:
        response = response.withField(name, F.col("source")[name])
    joined = salted_join(
        revisits, originals, ["refers_to"], "left", spread_by="capture_id"
    )
    resolved = joined.withColumn("response", response).drop("refers_to", "source")
    return captures.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def metadata_field(metadata: Column | str, name: str) -> Column:
    """Return the first value of field `name` in a capture's metadata records, or null if absent."""
    lines = F.split(
        F.array_join(F.transform(metadata, lambda entry: entry.fields), "\n"), r"\r?\n"
    )
    matching_lines = F.filter(
        lines, lambda line: F.lower(line).startswith(f"{name.lower()}:")
    )
    return F.trim(F.regexp_replace(F.get(matching_lines, 0), "^[^:]*:", ""))


def _resolve_capture_ids(
    records: DataFrame, known_links: DataFrame, reverse_links: DataFrame
) -> DataFrame:
    """Map each record ID to the smallest matching capture ID.

    A record matches if it references a record in `known_links`, or if a capture references it
    in `reverse_links`.
    """
    references = records.selectExpr("record_id", "explode(concurrent_to) AS named")
    capture_lookup = known_links.toDF("named", "capture_id")
    forward_links = salted_join(
        references, capture_lookup, ["named"], spread_by="record_id"
    )
    all_links = forward_links.drop("named").unionByName(reverse_links)
    return all_links.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))


def _write_gzipped(
    df: DataFrame, records: list[Column], folder: str, rows_per_file: int
) -> None:
    """Write each row's records as gzip members to `*.warc.gz` files.

    The text writer passes bytes through unchanged but appends a line separator, so the last byte
    of each row is stripped and written as the separator instead.
    """

    def compress_records(*columns: pa.Array) -> pa.Array:
        compressed = map(warc_format.gzip_members, zip(*map(byte_strings, columns)))
        return pa.array([members[:-1] for members in compressed], pa.binary())

    limit_batch_size(df.sparkSession)
    (
        df.select(F.arrow_udf(compress_records, "binary")(*records).cast("string"))
        .write.option("maxRecordsPerFile", rows_per_file)
        .text(folder, compression="none", lineSep=warc_format.MEMBER_END.decode())
    )
    output_folder = Folder(df.sparkSession, folder)
    for name in output_folder.names("part-*.txt"):
        output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _target_uri(url: str) -> Column:
    uri = or_empty(url)
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(uri, F.lit("")), F.lit("about:blank"))


def _build_capture_records(captured_at: datetime) -> list[Column]:
    """Build the request, response and metadata record expressions for a page.

    Expects the columns `id`, `uri`, `payload`, `sha1`, `size` and `original`.
    """
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = F.coalesce(F.col("id") != F.col("original.id"), F.lit(False))

    def build_record_id(record_type: str, prefix: str = "") -> Column:
        name_parts = [
            F.lit(record_type),
            F.col(f"{prefix}id").cast("string"),
            f"{prefix}uri",
            "sha1",
        ]
        return warc_format.record_id(F.concat_ws(" ", *name_parts))

    def build_warc_header(
        record_type: str, content_type: str
    ) -> dict[str, Column | str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(record_type),
            "WARC-Date": warc_date,
            "WARC-Target-URI": F.col("uri"),
            "Content-Type": content_type,
        }

    def build_http_header(
        start_line: Column, fields: dict[str, Column | str]
    ) -> Column:
        return F.concat(
            start_line, F.lit(LINE_END), format_header_fields(fields), F.lit(LINE_END)
        )

    revisit_fields = {
        "WARC-Profile": F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": build_record_id("response", "original."),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.lit(warc_date),
    }
    response = record(
        build_warc_header("response", "application/http; msgtype=response")
        | {"WARC-Type": F.when(is_revisit, "revisit").otherwise("response")}
        | {
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), sha1_hex_to_base32(F.col("sha1"))
            )
        }
        | {name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        build_http_header(
            F.lit("HTTP/1.1 200 OK"),
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": F.col("size"),
            },
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    concurrent_to = {"WARC-Concurrent-To": build_record_id("response")}
    request = record(
        build_warc_header("request", "application/http; msgtype=request")
        | concurrent_to,
        build_http_header(
            F.concat(F.lit("GET "), "uri", F.lit(" HTTP/1.1")), {"Host": host_of("uri")}
        ),
    )
    metadata = record(
        build_warc_header("metadata", "application/warc-fields") | concurrent_to,
        format_header_fields({"page-id": F.col("id")}),
    )
    return [request, response, metadata]
