"""Generate small, dirty tables that satisfy their primary keys but few other constraints.

All data is synthetic, and much of it is deliberately corrupted. A third of the rows share one
hot key, dates are skewed towards a few days, and stored validity intervals overlap at random.
"""

from __future__ import annotations

import csv
import hashlib
import random
from datetime import UTC, datetime, timedelta

from chartledger import model
from tests.support import to_csv_text, day, build_feed_rows, raw_rows

INSURANCE_NUMBERS = [f"N-{index:02}" for index in range(60)] + [
    "n-01",
    "Ñ-01",
    "𠮷-1",
    "ｚ-1",
    "",
]
NAMES = ["Ana", "Anna", "ANNA", "Nana", "Ána", "𠮷a", "Bo", "Null", ""]
BIRTH_DATES = [
    "1980-02-03",
    "2000-02-29",
    "2015-03-31",
    "2015-04-01",
    "1900-01-01",
    "0001-01-01",
]
DATES = [
    *(
        "0001-01-01",
        "1582-10-10",
        "2019-12-31",
        "2020-01-31",
        "2020-02-01",
        "2021-07-04",
    ),
    *(
        "2023-06-14",
        "2023-06-15",
        "2023-06-16",
        "2024-03-30",
        "2024-03-31",
        "2024-06-30",
    ),
]
LATE_DATES = [
    "2024-07-01",
    "2024-12-31",
    "2025-01-01",
    "2026-06-30",
    "2026-07-02",
    "9999-12-31",
]
EMAILS = ["a@b.example", "A@B.example", "a..b@c..example", model.PLACEHOLDER_EMAIL]
TELECOMS = [
    *('{"phone":null,"email":"a@b.example"}', '{"email":"a@b.example", "phone":null}'),
    *('{"phone":12,"email":["a"]}', '{"phone":"\\"1\\" \\\\ \\u00fc","email":"null"}'),
    *(
        '{"Phone":"1"}',
        '[{"phone":"1"}]',
        '"1"',
        "{'phone':'1'}",
        '{"phone":"1"',
        "null",
        "",
    ),
    *('{"phone":"1"} x', '{"phone":"1"}{"phone":"2"}', ' {"phone":"","email":"é"}\n'),
]
MALFORMED_VALUES = [
    "",
    " ",
    "\u3000\t",
    "2020",
    "2020-1-5",
    "2023-02-29",
    "0000-01-01",
    "a@b.c",
    "\u200b",
]
PADDING = [" ", "\xa0", "\x1f", "\n", "\x85 "]


def generate_dirty_tables(seed: int) -> dict[model.Table, list[dict]]:
    rng = RandomDataGenerator(seed)
    feed_rows = build_feed_rows(
        {
            snapshot_date: [rng.spoiled_record() for _ in range(150)]
            for snapshot_date in LATE_DATES[:4]
        }
    )
    feed_rows += [
        feed_rows[0] | {"row_id": -5, "snapshot_date": day("2025-06-01"), "email": None}
    ]
    return {
        model.FEED: [row | {"received_at": rng.instant()} for row in feed_rows],
        model.FEED_FILES: _files(rng),
        model.RAW: raw_rows(rng.record() for _ in range(300)),
        model.CURRENT: [
            rng.current_row(insurance_number)
            for insurance_number in [*INSURANCE_NUMBERS[10:], "HOT", "gone"]
        ],
        model.HISTORY: list(
            {row["id"]: row for row in map(rng.version, range(400))}.values()
        ),
        model.CONTROL: [
            {"table_name": "patient_current", "strategy": "merge"},
            {"table_name": "patient_history", "strategy": "merge"},
            {"table_name": "other", "strategy": "Merge"},
            {"table_name": "unset", "strategy": None},
        ],
        model.QUALITY_RULES: _build_quality_rules(),
        model.LOOKUP_REQUESTS: rng.choices(
            [rng.request(request_id) for request_id in range(200)], k=300
        ),
        model.MATCH_REVIEWS: [rng.review(review_id) for review_id in range(60)],
    }


class RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def number(self):
        hot_keys = ["HOT", "HOT", "HOT", model.PLACEHOLDER_NUMBER]
        return self.maybe(hot_keys if self.random() < 0.45 else INSURANCE_NUMBERS)

    def day_text(self):
        return self.choice(DATES * 3 + LATE_DATES)

    def instant(self):
        return datetime(2026, 6, 29, 22, tzinfo=UTC) + timedelta(
            minutes=15 * self.randrange(16)
        )

    def phone(self):
        subscriber_number = self.randrange(45)
        format_variants = [
            f"+1-{subscriber_number}",
            f"1 {subscriber_number}",
            f'1{subscriber_number} \\ "ü"\t',
        ]
        return self.maybe([*format_variants, "none", "+999-000-000-0000"])

    def record(self) -> dict:
        return {name: self.maybe(["x", "x", "x", "007"]) for name in model.FIELDS} | {
            "first_name": self.maybe(NAMES),
            "last_name": self.maybe(["Vole", "V" * 197]),
            "birth_date": self.maybe(BIRTH_DATES),
            "gender": self.maybe(["male", "Male", "F", "?"]),
            "address": self.maybe(
                ["1 Quay", '"The Ark", 2\\3\r\n\nQuay', "𠮷" * 255, "é" * 256]
            ),
            "phone_number": self.phone(),
            "email": self.maybe(
                [*EMAILS, *(f"p{index}@b.example" for index in range(200))]
            ),
            "emergency_contact_phone": self.phone(),
            "insurance_number": self.number(),
            "marital_status": self.maybe(["single", "married"]),
            "nationality": self.maybe(["𠮷" * 19 + " a", "𠮷" * 19 + " b", "Lowland"]),
            "allergies": self.maybe(["Egg,\xa0egg , ÄPFEL,,NA", "none", "äpfel", ","]),
            "last_visit_date": self.maybe([self.day_text()]),
        }

    def spoiled_record(self) -> dict:
        def maybe_corrupt(value):
            padded = f"{self.choice(PADDING)}{value}{self.choice(PADDING)}"
            return self.choices(
                [value, padded, self.choice(MALFORMED_VALUES)], [16, 3, 1]
            )[0]

        return {name: maybe_corrupt(value) for name, value in self.record().items()}

    def tracked(self) -> dict:
        default_fields = {
            "full_name": "Ana Vole",
            "address": "1 Quay",
            "telecom": TELECOMS[0],
        }
        changed_fields = {
            "full_name": self.maybe(NAMES),
            "address": self.maybe(['"a"\r\n \\', "bell\x07"]),
            "telecom": self.maybe(TELECOMS),
            "marital_status": self.maybe(["single", "married"]),
        }
        return self.choice([default_fields, changed_fields])

    def current_row(self, insurance_number: str) -> dict:
        return self.tracked() | {
            "id": _md5(insurance_number),
            "birth_date": self.maybe(
                [day(date_str) for date_str in [*BIRTH_DATES, "2030-01-01"]]
            ),
            "gender": self.maybe(["male", "?"]),
            "insurance_number": self.maybe(
                [insurance_number, insurance_number, insurance_number, "HOT"]
            ),
        }

    def version(self, index: int) -> dict:
        insurance_number = self.number()
        valid_from = self.day_text()
        next_date = min(
            [date_str for date_str in DATES + LATE_DATES if date_str > valid_from],
            default=valid_from,
        )
        return self.tracked() | {
            "id": self.choice(
                [_md5(f"{insurance_number}{valid_from}"), f"𠮷{index}", f"ｚ{index}"]
            ),
            "patient_id": None if insurance_number is None else _md5(insurance_number),
            "valid_from": day(valid_from),
            "valid_to": self.choice(
                [None, day(next_date), day(next_date), day(self.day_text())]
            ),
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": self.instant(),
            "insurance_number": self.choice(
                [self.number(), self.number(), " HOT", "unknown"]
            ),
            "as_of_date": self.maybe(
                [day(date_str) for date_str in DATES + LATE_DATES * 2]
            ),
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "left_id": self.choice([1, self.randrange(330)]),
            "right_id": self.randrange(330),
            "raised_on": day(self.choice(["2026-03-31", "2026-04-01"])),
            "same_person": self.maybe([True, False]),
        }


def _files(rng: RandomDataGenerator) -> list[dict]:
    def generate_csv(columns=model.FIELDS, count=25, **dialect):
        return to_csv_text(
            [rng.spoiled_record() for _ in range(count)], columns, **dialect
        )

    contents = [
        generate_csv(count=300),
        generate_csv(["ward", *reversed(model.FIELDS), "", 'a "b", c', "ward"]),
        "\ufeff"
        + generate_csv(quoting=csv.QUOTE_ALL, lineterminator="\r\n").removesuffix(
            "\r\n"
        ),
        "\n\r\n" + generate_csv() + '\n,,,\nAna,Vole\n""\n \n' + "x," * 30,
        generate_csv(model.FIELDS[1:]),
        generate_csv([*model.FIELDS, "email"]),
        generate_csv([f" {name}" for name in model.FIELDS]),
        generate_csv(count=0),
        "\ufeff",
        "",
    ]
    return [
        {"file_id": 50 - 7 * index, "file_name": f"{index % 4}.csv", "content": content}
        | {"received_at": rng.instant()}
        for index, content in enumerate(contents)
    ]


def _build_quality_rules() -> list[dict]:
    rules = [
        ("patient_raw", "id", "unique", None),
        ("patient_raw", "id", "accepted_values", ["1", "2", "03"]),
        ("patient_raw", "created_at", "unique", None),
        ("patient_raw", "email", "valid_email", None),
        ("patient_raw", "email", "valid_email", None),
        ("patient_raw", "birth_date", "valid_email", None),
        ("patient_raw", "birth_date", "accepted_values", ["0001-01-01", "1980-2-3"]),
        ("patient_raw", "gender", "accepted_values", ["male", None, "it's"]),
        ("patient_raw", "gender", "accepted_values", []),
        ("patient_raw", "gender", "accepted_values", None),
        ("patient_raw", "insurance_number", "unique", None),
        ("patient_raw", "address", "not_null", None),
        ("patient_raw", "EMAIL", "not_null", None),
        ("patient_raw", "snapshot_date", "not_null", None),
        ("patient_raw", "row_id", "not_null", None),
        ("patient_raw", "email", "NOT_NULL", None),
        ("patient_feed", "email", "not_null", None),
        ("patient_current", "birth_date", "unique", None),
        ("patient_history", "valid_to", "not_null", None),
        ("patient_history", "patient_id", "unique", None),
    ]
    columns = model.QUALITY_RULES.columns
    return [
        dict(zip(columns, (5 - index, *rule), strict=True))
        for index, rule in enumerate(rules)
    ]


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()
