"""Tests for CSV parsing. The edge-case and malformed files are synthetic."""

import csv
import random

import pytest

from chartledger.model import FEED_FILES
from chartledger.session import defaults
from chartledger.sources.csv import audit_headers, parse_record_fields, scan_records
from chartledger.sources.csv_folder import read_headers, read_records
from tests.support import to_csv_text, create_df, settings, collect_sorted_tuples

COLUMNS = ("a", "b", "c")


def scan_csv_content(spark, content: str) -> list[tuple]:
    files_df = create_df(spark, FEED_FILES, [{"file_id": 1, "content": content}])
    return [
        row[1:]
        for row in collect_sorted_tuples(
            scan_records(files_df, COLUMNS), "record_no", *COLUMNS
        )
    ]


def generate_edge_case_records(count: int) -> list[dict]:
    rng = random.Random(count)
    tokens = ['"', ",", "\n", "\r\n", "\\", " ", "x", "𠮷", "NA", " ", "\x85"]
    return [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(6))) or None
            for name in COLUMNS
        }
        for _ in range(count)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_writer_output_round_trips(spark, quoting, line_end):
    records = generate_edge_case_records(600)
    content = to_csv_text(
        records, ("c", "extra", "a", "b"), quoting=quoting, lineterminator=line_end
    )
    assert scan_csv_content(spark, content) == [
        tuple(fields.values()) for fields in records
    ]


IRREGULAR_FILES = [
    ('\ufeff"a",b,c\r\n\r\n1,"",3', [("1", None, "3")]),
    (
        "a,b,c\n1\n,,\n1,2,3,4\n",
        [("1", None, None), (None, None, None), ("1", "2", "3")],
    ),
    ("a,b,c\n1\r2,007, NA \n", [("1\r2", "007", " NA ")]),
    ('a,b,c\n5" tall,2,3\n4,5,"6\n', [('5" tall', "2", "3"), ("4", "5", '"6')]),
    ("a,b\n1,2\n", []),
    ("a,b,c,a\n1,2,3,4\n", []),
    ("", []),
]


@pytest.mark.parametrize(("content", "expected"), IRREGULAR_FILES)
def test_irregular_files(spark, content, expected):
    assert scan_csv_content(spark, content) == expected


def test_long_field_is_not_truncated(spark):
    value = 'a "b",\n' * 100_000
    assert scan_csv_content(spark, to_csv_text([{"b": value}], COLUMNS)) == [
        (None, value, None)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_block_reads_match_whole_file_reads(spark, tmp_path):
    multi_block_records = [{"a": '"\n\n' * 2_000}]
    contents = {
        "north.csv": "\ufeff"
        + to_csv_text(
            generate_edge_case_records(500) + multi_block_records, ("b", "a", "c")
        ),
        "so uth.CSV": "\n"
        + to_csv_text(generate_edge_case_records(400), COLUMNS, lineterminator="\r\n")
        + "\n",
        "refused.csv": to_csv_text(generate_edge_case_records(300), ("a", "b")),
        "small.csv": to_csv_text(generate_edge_case_records(2), COLUMNS),
        "empty.csv": "",
        "notes.txt": to_csv_text(generate_edge_case_records(2), COLUMNS),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    def read_parsed_records(whole_file_bytes):
        records_df = read_records(spark, str(tmp_path), COLUMNS, whole_file_bytes)
        return collect_sorted_tuples(
            parse_record_fields(records_df, COLUMNS).filter(
                "record_no > 0 OR NOT readable"
            )
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        block_records = read_parsed_records(whole_file_bytes=500)
    assert len(block_records) == 501 + 400 + 2 + 1 + 1
    assert block_records == read_parsed_records(whole_file_bytes=10**6)


def test_malformed_quotes_parse_identically_in_block_and_whole_file_reads(
    spark, tmp_path
):
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r", "\r\n", "x" * 9]
    stray_quote_lines = "".join(
        f'{n},5{'"' * (n == 10)} Quay\n' for n in range(1, 1001)
    )
    contents = [
        f"a,b,c\n{stray_quote_lines}",
        'a,b,c\n"open\n' + '1,"",3\n' * 99,
        "\n\r\n",
        "a,b,c\n1\r",
    ]
    contents += [content for content, _ in IRREGULAR_FILES] + [
        'a,b,c,"' + "x\n" * 99 + '"\n1'
    ]
    contents += ["a,b,c\n" + "".join(rng.choices(tokens, k=90)) for _ in range(40)]
    for index, content in enumerate(contents):
        (tmp_path / f"{index:02d}.csv").write_bytes(content.encode())

    def read_records_and_audit(whole_file_bytes):
        records_df = read_records(spark, str(tmp_path), COLUMNS, whole_file_bytes)
        audit_df = audit_headers(
            read_headers(spark, str(tmp_path), whole_file_bytes), COLUMNS
        )
        return collect_sorted_tuples(
            parse_record_fields(records_df, COLUMNS)
        ), collect_sorted_tuples(audit_df)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "60"}):
        with defaults(spark, {"spark.sql.files.maxPartitionNum": "8"}):
            records, audit = read_records_and_audit(whole_file_bytes=0)
    assert sum(name.endswith("00.csv") for _, name, *_ in records) == 1 + 1000
    assert (records, audit) == read_records_and_audit(whole_file_bytes=10**6)
