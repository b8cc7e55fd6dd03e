"""Column expressions for writing WARC 1.1 (ISO 28500) records, and a streaming parser."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = "\r\n"

# Terminates a WARC or HTTP header, and also follows each record's content block.
DOUBLE_CRLF = b"\r\n\r\n"

# A gzip member ends with its little-endian uncompressed size, so below 16 MiB its last byte is 0.
MEMBER_END = b"\0"

VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
STATUS_LINE = re.compile(rb"HTTP/\S+ (\d{3})\b")

# The base-32 alphabets of Spark's `conv` and RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

WARC_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_status": pa.int32(),
        "http_header": pa.string(),
        "fields": pa.string(),
        "damaged": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def sha1_hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to WARC's base-32 form. Every ten hex digits map to eight characters."""
    groups = [
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    digits = F.concat(*[F.lpad(group, 8, "0") for group in groups])
    return F.translate(digits, CONV_DIGITS, BASE32_DIGITS)


def record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    digest = F.md5(name)
    groups = [
        F.substring(digest, *span)
        for span in [(1, 8), (9, 4), (14, 3), (18, 3), (21, 12)]
    ]
    prefixes = ["<urn:uuid:", "-", "-3", "-8", "-"]
    parts = [F.concat(F.lit(prefix), group) for prefix, group in zip(prefixes, groups)]
    return F.concat(*parts, F.lit(">"))


def format_header_fields(fields: Mapping[str, Column | str]) -> Column:
    """Format non-null fields as `Name: value` lines. Plain strings are treated as literals."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit(LINE_END))
        for name, value in fields.items()
    ]
    return F.concat_ws("", *lines)


def record(fields: Mapping[str, Column | str], *block: Column) -> Column:
    """Serialize a WARC record from its header fields and the parts of its content block."""
    parts = [part.cast("binary") for part in block]
    length = sum(F.length(part).cast("long") for part in parts)
    field_lines = format_header_fields({**fields, "Content-Length": length})
    header = F.concat(F.lit(f"WARC/1.1{LINE_END}"), field_lines, F.lit(LINE_END))
    return F.concat(header.cast("binary"), *parts, F.lit(DOUBLE_CRLF))


def gzip_members(records: Iterable[bytes]) -> bytes:
    """Gzip each record separately for random access. The result always ends in `MEMBER_END`."""
    members = b"".join(map(_gzip_compress, records))
    return members if members.endswith(MEMBER_END) else members + _gzip_compress(b"")


def parse_warc_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, list[str]], bytes, bool]]:
    """Yield `(fields, block, is_intact)` for each record of a file read in arbitrary chunks.

    Blocks are delimited by Content-Length, so they may contain anything, including other records.
    Bytes between records are skipped. A record is not intact if its length is missing or invalid,
    or if it does not end at the declared length.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while not (version := VERSION_LINE.search(buffer)):
            del buffer[: -len("WARC/1.1\r")]
            if not read_next_chunk():
                return
        while (
            header_end := buffer.find(DOUBLE_CRLF, version.start())
        ) < 0 and read_next_chunk():
            pass
        fields = _parse_header_fields(
            buffer[version.end() : header_end if header_end >= 0 else None]
        )
        del buffer[: header_end + len(DOUBLE_CRLF) if header_end >= 0 else None]
        raw_length = fields.get("content-length", [""])[0]
        length = int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else 0
        while len(buffer) < length + len(DOUBLE_CRLF) and read_next_chunk():
            pass
        yield fields, bytes(
            buffer[:length]
        ), raw_length.isdecimal() and buffer.startswith(DOUBLE_CRLF, length)
        del buffer[:length]


def build_record_row(
    file_path: str, fields: dict[str, list[str]], block: bytes, is_intact: bool
) -> tuple:
    """Build a `WARC_RECORD_SCHEMA` row.

    The payload size and digest are computed from the data rather than trusted from the headers.
    """

    def get_first_value(name: str) -> str | None:
        return fields[name][0] if name in fields else None

    content_type = (get_first_value("content-type") or "").lower()
    status = None
    header = None
    payload = block
    if content_type.startswith("application/http"):
        raw_header, _, payload = block.partition(DOUBLE_CRLF)
        status = STATUS_LINE.match(raw_header)
        header = raw_header.decode(errors="replace")
    return (
        file_path,
        *map(
            get_first_value,
            ["warc-record-id", "warc-type", "warc-target-uri", "warc-date"],
        ),
        fields.get("warc-concurrent-to", []),
        get_first_value("warc-refers-to"),
        status and int(status[1]),
        header,
        (
            block.decode(errors="replace")
            if content_type == "application/warc-fields"
            else None
        ),
        not is_intact,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        payload,
    )


def _gzip_compress(content: bytes) -> bytes:
    return zlib.compress(content, zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)


def _parse_header_fields(header: bytes) -> dict[str, list[str]]:
    """Map each lowercase field name to all its values, unfolding indented continuation lines."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        LINE_END
    ):
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip(" \t"))
    return fields
