"""Patient keys and derived attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartledger.functions.text import ascii_lower, digits, null_if_empty
from chartledger.model import (
    PLACEHOLDER_BIRTH_DATE,
    PLACEHOLDER_EMAIL,
    PLACEHOLDER_NUMBER,
    PLACEHOLDER_PHONE_DIGITS,
)

# Fast path: `telecom` output with no escape sequences can be read without a JSON parser.
_PLAIN_JSON_VALUE = r'(null|"[^"\\\x00-\x1f]*+")'
PLAIN_TELECOM_PATTERN = (
    rf'\A\{{"phone":{_PLAIN_JSON_VALUE},"email":{_PLAIN_JSON_VALUE}\}}\z'
)


def patient_key(number: Column | str) -> Column:
    """Return a patient's stable surrogate key. The hash is unsalted, so it does not anonymise."""
    return F.md5(number)


def version_key(number: Column, visit_date: Column) -> Column:
    """Return the version key for a patient and visit date, or null if either input is null."""
    return F.md5(F.concat(number, visit_date.cast("string")))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the non-null names with a space; return an empty string if both are null."""
    return F.concat_ws(" ", first_name, last_name)


def telecom(phone: Column, email: Column) -> Column:
    """Serialise to compact JSON, always including both fields so equal contacts compare equal."""
    contact = F.struct(phone.alias("phone"), email.alias("email"))
    return F.to_json(contact, {"ignoreNullFields": "false"})


def parse_telecom(text: Column | str) -> dict[str, Column]:
    """Extract `phone` and `email`; each is null unless it is a string field of a JSON object."""
    is_plain = F.rlike(text, F.lit(PLAIN_TELECOM_PATTERN))

    def extract_field(name: str, group: int) -> Column:
        quoted = F.nullif(
            F.regexp_extract(text, PLAIN_TELECOM_PATTERN, group), F.lit("null")
        )
        return F.when(is_plain, F.btrim(quoted, F.lit('"'))).otherwise(
            _json_string_field(text, name)
        )

    return {"phone": extract_field("phone", 1), "email": extract_field("email", 2)}


def has_valid_insurance_number() -> Column:
    """Check that `insurance_number` identifies a person: neither null nor the placeholder."""
    return F.col("insurance_number") != PLACEHOLDER_NUMBER


def normalize_email(email: Column | str) -> Column:
    """Normalize an email for record matching; empty and placeholder values become null."""
    return F.nullif(null_if_empty(ascii_lower(email)), F.lit(PLACEHOLDER_EMAIL))


def normalize_phone(phone: Column | str) -> Column:
    """Normalize a phone number to digits for matching; null if it has none or is the placeholder."""
    return F.nullif(digits(phone), F.lit(PLACEHOLDER_PHONE_DIGITS))


def normalized_match_fields() -> dict[str, Column]:
    """Return a typed record's match fields, lowercased and without formatting or placeholders."""
    return {
        "first_name": ascii_lower("first_name"),
        "last_name": ascii_lower("last_name"),
        "birth_date": F.nullif("birth_date", F.lit(PLACEHOLDER_BIRTH_DATE)),
        "email": normalize_email("email"),
        "phone_number": normalize_phone("phone_number"),
        "emergency_contact_phone": normalize_phone("emergency_contact_phone"),
        "insurance_number": F.when(
            has_valid_insurance_number(), ascii_lower("insurance_number")
        ),
    }


def _json_string_field(text: Column | str, name: str) -> Column:
    # Spark ignores trailing content after a JSON value, so append a sentinel to detect it.
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    is_fully_parsed = F.try_variant_get(parsed, "$[1]", "string") == "end"
    value = F.try_variant_get(parsed, f"$[0].{name}", "variant")
    return F.when(
        is_fully_parsed & (F.schema_of_variant(value) == "STRING"), value.cast("string")
    )
