"""Edge-case tests for column expressions. The malformed values are synthetic."""

import sys
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from chartledger.functions import dates, patients, text
from chartledger.sources.tables import create_small_df
from tests.support import day, settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `expected` to its value."""

    def assert_mapping(column_fn, expected, data_type="string"):
        input_df = create_small_df(spark, zip(expected), f"given {data_type}")
        results = [
            row[0] for row in input_df.select(column_fn(F.col("given"))).collect()
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_mapping


def test_whitespace_characters_match_python_isspace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_cleaning_trims_only_leading_and_trailing_whitespace(check):
    padded = {f"{space}a{space}b{space}": f"a{space}b" for space in text.WHITE_SPACE}
    right_padded = {f"a{space}": "a" for space in text.WHITE_SPACE}
    unchanged = {
        value: value for value in ("NA", "007", "x", "\u200ba\u200b", "à", "\x00a")
    }
    blank = dict.fromkeys([None, "", text.WHITE_SPACE])
    check(text.cleaned, padded | right_padded | unchanged | blank)
    check(lambda _: text.cleaned("given"), padded | right_padded | unchanged | blank)
    check(
        text.has_content, dict.fromkeys(unchanged, True) | dict.fromkeys(blank, False)
    )


def test_email_validation(check):
    valid = ["a+b@x.co", "a..b@x..co", "A_9%-@X-1.example"]
    invalid = [
        "a@x.c",
        "a b@x.co",
        "é@x.co",
        "a@x.co\n",
        " a@x.co",
        "a@x.c0",
        "a,b@x.co",
        "",
        None,
    ]
    check(text.is_email, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_date_parsing(check):
    valid = {
        date_str: day(date_str)
        for date_str in ("2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31")
    }
    invalid = [
        *(
            "2023-02-29",
            "1500-02-29",
            "2020-13-01",
            "2020-0-1",
            "0000-01-01",
            "+2020-01-05",
        ),
        *(
            "2020",
            "2020/01/05",
            "2020-01-05T01:00",
            "2020-01-05\n",
            "２０２０-01-05",
            None,
        ),
    ]
    check(
        dates.parse_date,
        valid | {"2020-1-5": day("2020-01-05")} | dict.fromkeys(invalid),
    )


def test_utc_day_ignores_session_time_zone(spark, check):
    expected = {
        datetime(2026, 6, 30, 23, 59, 59, tzinfo=UTC): day("2026-06-30"),
        datetime(1969, 12, 31, 12, tzinfo=UTC): day("1969-12-31"),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        check(dates.utc_day, expected, "timestamp")


def test_age_counts_completed_years(check):
    ages = {"2000-02-28": 25, "2000-02-29": 24, "2025-02-28": 0, "2025-03-01": None}
    expected = {day(birth_date): age for birth_date, age in ages.items()} | {None: None}
    check(
        lambda birth_date: dates.age_in_years(birth_date, F.lit(day("2025-02-28"))),
        expected,
        "date",
    )


def test_lowercasing_and_digit_extraction_are_ascii_only(check):
    check(text.ascii_lower, {"ABC": "abc", "ÄBİ": "Äbİ", None: None})
    check(text.digits, {"+1 (02)": "102", "٣": None, "": None})


def test_surrogate_keys_are_stable_hashes(check):
    visit_date = F.lit(day("2024-01-05"))
    check(patients.patient_key, {"K1": "a1bba9704da78d22c74f1c2b0acf4213", None: None})
    check(
        lambda insurance_number: patients.version_key(insurance_number, visit_date),
        {"K1": "9419711da5232450a64ed3805f5279ef", None: None},
    )


def test_telecom_uses_minimal_json_escaping(check):
    check(
        lambda phone: patients.telecom(phone, F.lit("a@x.co")),
        {
            None: '{"phone":null,"email":"a@x.co"}',
            '"ü/𠮷\\\n': '{"phone":"\\"ü/𠮷\\\\\\n","email":"a@x.co"}',
        },
    )


def test_parse_telecom_requires_string_fields_in_valid_json_object(check):
    valid = {
        '{"phone":"1"}': "1",
        ' {"a":{}, "phone":"\\u00fc"}\n': "ü",
        '{"phone":""}': "",
    }
    canonical = {
        f'{{"phone":"{phone}","email":null}}': phone
        for phone in ("1", "null", "", " é ")
    }
    valid |= canonical | {'{"phone":null,"email":"a"}': None}
    invalid = [
        '{"phone":1}',
        '{"phone":["1"]}',
        '[{"phone":"1"}]',
        '{"phone":"1"} x',
        "{",
        "",
        None,
    ]
    check(
        lambda column: patients.parse_telecom(column)["phone"],
        valid | dict.fromkeys(invalid),
    )
