"""Table schemas, constraints and sentinel values for the patient registry."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# The fields of a visit record, in canonical order.
FIELDS = (
    "first_name",
    "last_name",
    "birth_date",
    "gender",
    "address",
    "city",
    "state",
    "zip_code",
    "phone_number",
    "email",
    "emergency_contact_name",
    "emergency_contact_phone",
    "blood_type",
    "insurance_provider",
    "insurance_number",
    "marital_status",
    "preferred_language",
    "nationality",
    "allergies",
    "last_visit_date",
)
DATE_FIELDS = ("birth_date", "last_visit_date")

# Low-cardinality fields with a fixed set of values.
CATEGORICAL_FIELDS = (
    "gender",
    "state",
    "blood_type",
    "insurance_provider",
    "marital_status",
    "preferred_language",
    "nationality",
)

# Mart columns tracked for changes across visits, and those a merge never updates.
TRACKED_COLUMNS = ("full_name", "address", "telecom", "marital_status", "nationality")
IMMUTABLE_COLUMNS = ("birth_date", "gender")

# Length limits a stricter store would declare for the history. Loads truncate only nationality.
MAX_COLUMN_LENGTHS = {
    "full_name": 200,
    "address": 255,
    "marital_status": 20,
    "nationality": 20,
}

# Placeholders that front desks enter for unknown values; unrelated patients share these.
PLACEHOLDER_NUMBER = "ZZ-000000000"
PLACEHOLDER_EMAIL = "no.mail@frontdesk.example"
PLACEHOLDER_PHONE_DIGITS = "9990000000000"
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Mart load strategies.
MERGE = "merge"
TRUNCATE_INSERT = "truncate_insert"
STRATEGIES = (MERGE, TRUNCATE_INSERT)


def build_struct_type(types: Mapping[str, DataType]) -> StructType:
    """Build a `StructType` in which every field is nullable."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types, primary key and named check constraints (SQL predicates).

    Files are sorted by the `sorted_by` columns to enable data skipping for lookups on them.
    """

    name: str
    types: Mapping[str, DataType]
    key: str | None = None
    rules: Mapping[str, str] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return build_struct_type(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {dtype.simpleString()}" for name, dtype in self.types.items()
        )

    def extended(self, name: str, **types: DataType) -> Table:
        """Return a copy with a new name, additional columns and the same constraints."""
        return replace(self, name=name, types={**self.types, **types})


STRING_FIELDS = dict.fromkeys(FIELDS, STRING)
TYPED_FIELDS = STRING_FIELDS | dict.fromkeys(DATE_FIELDS, DATE)
FEED_POSITION_FIELDS = {"row_id": LONG, "snapshot_date": DATE}

FEED = Table(
    "patient_feed", {**FEED_POSITION_FIELDS, "received_at": TIMESTAMP, **STRING_FIELDS}
)

FEED_FILES = Table(
    "feed_files",
    {"file_id": LONG, "file_name": STRING, "received_at": TIMESTAMP, "content": STRING},
)

RAW = Table(
    "patient_raw",
    {"id": LONG, **TYPED_FIELDS, "created_at": TIMESTAMP, "updated_at": TIMESTAMP},
    key="id",
)

CURRENT = Table(
    "patient_current",
    {
        "id": STRING,
        "full_name": STRING,
        "birth_date": DATE,
        "gender": STRING,
        "address": STRING,
        "telecom": STRING,
        "marital_status": STRING,
        "insurance_number": STRING,
        "nationality": STRING,
    },
    key="id",
)

HISTORY = Table(
    "patient_history",
    {
        "id": STRING,
        "patient_id": STRING,
        **dict.fromkeys(TRACKED_COLUMNS, STRING),
        "valid_from": DATE,
        "valid_to": DATE,
    },
    key="id",
    rules={"valid_from_not_null": "valid_from IS NOT NULL"},
    sorted_by=("patient_id", "valid_from"),
)

CONTROL = Table(
    "load_control",
    {"table_name": STRING, "strategy": STRING, "updated_at": TIMESTAMP},
    key="table_name",
    rules={"strategy_known": f"strategy IN ('{MERGE}', '{TRUNCATE_INSERT}')"},
)

QUALITY_RULES = Table(
    "quality_rules",
    {
        "rule_id": LONG,
        "asset": STRING,
        "column_name": STRING,
        "test_name": STRING,
        "accepted_values": ArrayType(STRING),
    },
    key="rule_id",
)

LOOKUP_REQUESTS = Table(
    "lookup_requests",
    {
        "request_id": LONG,
        "requested_at": TIMESTAMP,
        "insurance_number": STRING,
        "as_of_date": DATE,
    },
)

MATCH_REVIEWS = Table(
    "match_reviews",
    {
        "review_id": LONG,
        "left_id": LONG,
        "right_id": LONG,
        "raised_on": DATE,
        "same_person": BOOLEAN,
    },
    key="review_id",
)

MARTS = (CURRENT, HISTORY)
REGISTRY_TABLES = (RAW, *MARTS, CONTROL)
