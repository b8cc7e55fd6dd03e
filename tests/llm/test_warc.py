import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from chartledger.llm import queries, warc
from chartledger.llm.warc_format import MEMBER_END, gzip_members, parse_warc_records
from chartledger.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns, prose, read_sample_rows
from tests.support import settings, collect_sorted_tuples

CAPTURE_TIME = datetime(2025, 7, 1, 12, tzinfo=UTC)


def build_warc_record(record_type, record_id, *concurrent_ids, block=b"", extra=""):
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nwarc-record-id: <{record_id}>\r\n{extra}"
    header += "".join(
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_test_archives(spark, folder, rows, payload_type="string", **options):
    pages_df = create_small_df(
        spark, rows, f"page_id long, url string, html {payload_type}"
    )
    warc.write_archives(
        with_conflicting_columns(pages_df), str(folder), CAPTURE_TIME, **options
    )


def read_captures(spark, folder):
    return warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, str(folder)))
    )


def round_trip(spark, folder, *write_args, **options):
    write_test_archives(spark, folder, *write_args, **options)
    page_id, original_page_id = (
        warc.metadata_field(column, "Page-Id") for column in ("metadata", "original")
    )
    captures_df = read_captures(spark, folder)
    return captures_df.select(
        page_id.alias("id"), original_page_id.alias("of"), "response.*"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_pages_round_trip_and_duplicates_become_revisits_of_min_id(
    spark, tmp_path
):
    long_text = prose("long", 300_000)
    nested_warc = build_warc_record("response", "inner").decode() * 2
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: z", nested_warc),
        (3, None, None),
        (2, "", ""),
    ]
    rows += [
        (5, "u", long_text),
        (4, "u", long_text),
        (4, "u", long_text),
        (None, "u", long_text),
        (6, "u", "\r\n\r"),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        result_df = round_trip(spark, tmp_path / "out", rows, pages_per_file=1)
    assert collect_sorted_tuples(
        result_df, "id", "record_type", "of", "target_uri", "payload"
    ) == [
        (None, "response", None, "u", long_text.encode()),
        (
            "1",
            "response",
            None,
            "http://a.example/x%20y%0D%0AWARC-Type:%20z",
            nested_warc.encode(),
        ),
        ("2", "response", None, "about:blank", b""),
        ("3", "revisit", "2", "about:blank", b""),
        ("4", "response", None, "u", long_text.encode()),
        ("5", "revisit", "4", "u", long_text.encode()),
        ("6", "response", None, "u", b"\r\n\r"),
    ]


def test_binary_payloads_round_trip_and_small_duplicates_remain_responses(
    spark, tmp_path
):
    rows = [
        (page_id, "u", payload)
        for page_id, payload in enumerate([b"\xff"] * 2 + [bytes(range(256))] * 2)
    ]
    result_df = round_trip(
        spark, tmp_path / "out", rows, "binary", revisit_from_bytes=2
    )
    record_types = ["response", "response", "response", "revisit"]
    expected = [
        (str(page_id), record_type, 200, payload)
        for (page_id, _, payload), record_type in zip(rows, record_types)
    ]
    assert (
        collect_sorted_tuples(result_df, "id", "record_type", "http_status", "payload")
        == expected
    )

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    assert archive_bytes.count(b"WARC/1.1\r\nWARC-Type: ") == 12
    assert archive_bytes.count(b"WARC-Date: 2025-07-01T12:00:00Z\r\n") == 12
    assert archive_bytes.count(bytes(range(256)) + b"\r\n\r\nWARC/1.1") == 1


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    write_test_archives(
        spark,
        tmp_path / "out",
        [(page_id, "u", prose(page_id % 7, 50)) for page_id in range(40)],
    )
    record_types = []
    for file in tmp_path.glob("out/part-*"):
        assert file.name.endswith(".warc.gz")
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            [(fields, _, is_intact)] = parse_warc_records(
                [decompressor.decompress(remaining)]
            )
            assert is_intact and decompressor.eof
            record_types += fields["warc-type"]
            remaining = decompressor.unused_data
    assert Counter(record_types) == {
        "request": 40,
        "response": 7,
        "revisit": 33,
        "metadata": 40,
    }


@pytest.mark.parametrize("size", [0, 2**24 - 1, 2**24])
def test_gzip_output_ends_with_same_suffix_for_any_record_size(size):
    compressed = gzip_members([b"first", b"x" * size])
    assert (
        compressed.endswith(MEMBER_END)
        and gzip.decompress(compressed) == b"first" + b"x" * size
    )


def test_joins_records_across_files_by_record_id(spark, tmp_path):
    gzip_file_records = [
        build_warc_record("warcinfo", "info"),
        build_warc_record("response", "a", "asked-a"),
        build_warc_record("response", "b"),
        build_warc_record("revisit", "c", extra="WARC-Refers-To: <elsewhere>\r\n"),
    ]
    plain_file_records = [
        build_warc_record("metadata", "note-a", "asked-a"),
        build_warc_record("request", "asked-a"),
        build_warc_record("request", "asked-b", "b"),
        build_warc_record("metadata", "note-b", "b", "asked-b"),
        build_warc_record("metadata", "note-both", "c", "b"),
        build_warc_record("request", "unanswered", "lost"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_file_records))
    )
    (tmp_path / "two.warc").write_bytes(b"".join(plain_file_records))
    captures_df = read_captures(spark, tmp_path)
    columns = [
        "capture_id",
        "response.payload_bytes",
        "requests.record_id",
        "metadata.record_id",
    ]
    assert collect_sorted_tuples(captures_df, *columns) == [
        ("<a>", 0, ["<asked-a>"], ["<note-a>"]),
        ("<b>", 0, ["<asked-b>"], ["<note-b>", "<note-both>"]),
        ("<c>", None, [], []),
        ("<unanswered>", None, ["<unanswered>"], []),
    ]


@pytest.mark.parametrize("chunk", [1, 7, 10_000])
def test_parser_flags_corrupt_records_and_continues(chunk):
    # Deliberately corrupt input: leading garbage, a Content-Length that is too small,
    # a non-numeric Content-Length, and a truncated final record.
    valid_record = build_warc_record("resource", "good", block=b"12345")
    corrupt_records = [
        valid_record.replace(b": 5", b": 3"),
        valid_record.replace(b": 5", b": five"),
    ]
    data = b"".join(
        [b"noise", valid_record, *corrupt_records, valid_record, valid_record[:-5]]
    )
    records = parse_warc_records(
        data[start : start + chunk] for start in range(0, len(data), chunk)
    )
    actual = [(block, is_intact) for _, block, is_intact in records]
    assert actual == [(b"12345", 1), (b"123", 0), (b"", 0), (b"12345", 1), (b"1234", 0)]


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert collect_sorted_tuples(round_trip(spark, tmp_path / "out", [])) == []


def test_archived_sample_pages_have_expected_sizes_and_digests(spark, sample_dir):
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            1,
        )
        for page_id, html in sorted(
            read_sample_rows(sample_dir, "pages", "page_id", "html")
        )
        for payload in [(html or "").encode()]
    ]
    result_df = queries.archived_pages(spark, sample_dir)
    assert (
        collect_sorted_tuples(
            result_df, "page_id", "payload_bytes", "payload_digest", "n_requests"
        )
        == expected
    )


def test_digest_headers_match_payloads(spark, tmp_path):
    write_test_archives(
        spark, tmp_path / "out", [(page_id, "u", str(page_id)) for page_id in range(99)]
    )
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    ]
    headers = [fields for fields, *_ in parse_warc_records(file_contents)]
    header_digests = [
        value for fields in headers for value in fields.get("warc-payload-digest", [])
    ]
    expected_digests = [
        base64.b32encode(hashlib.sha1(b"%d" % page_id).digest()).decode()
        for page_id in range(99)
    ]
    assert sorted(header_digests) == sorted(
        f"sha1:{digest}" for digest in expected_digests
    )
