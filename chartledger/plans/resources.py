"""Export the current mart as HL7 FHIR R4 Patient resources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import (
    normalize_email,
    normalize_phone,
    parse_telecom,
)
from chartledger.functions.text import ascii_lower, cleaned, join_matching_names
from chartledger.model import PLACEHOLDER_BIRTH_DATE, PLACEHOLDER_NUMBER

# Maps source values to FHIR administrative gender codes.
GENDER_CODES = {
    "male": "male",
    "m": "male",
    "female": "female",
    "f": "female",
    "other": "other",
    "unknown": "unknown",
    "undisclosed": "unknown",
}

# FHIR marital status codes. Unmapped statuses may be sent as text only.
MARITAL_CODES = {
    "single": "S",
    "married": "M",
    "divorced": "D",
    "widowed": "W",
    "separated": "L",
    "registered civil partnership": "T",
}

# FHIR canonical URLs. They are identifiers and are never fetched.
MARITAL_SYSTEM = "http://terminology.hl7.org/CodeSystem/v3-MaritalStatus"
IDENTIFIER_TYPE_SYSTEM = "http://terminology.hl7.org/CodeSystem/v2-0203"
NATIONALITY_EXTENSION = "http://hl7.org/fhir/StructureDefinition/patient-nationality"
MEMBER_NUMBER_CODE = "MB"

# FHIR constraints on ids and strings.
ID_PATTERN = r"\A[A-Za-z0-9.-]{1,64}\z"
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
MAX_STRING_LENGTH = 2**20

STRING_COLUMNS = (
    "insurance_number",
    "full_name",
    "address",
    "phone",
    "email",
    "marital_status",
    "nationality",
)


def build_patient_resources(current: DataFrame, today: date) -> DataFrame:
    """Return each current row's `id` with either a JSON `resource` or its validation `problems`.

    FHIR does not allow null or empty elements, so unknown and placeholder values are omitted.
    """
    validated = (
        current.withColumns(parse_telecom("telecom"))
        .withColumns({name: cleaned(name) for name in (*STRING_COLUMNS, "gender")})
        .withColumn(
            "phone", F.when(normalize_phone("phone").isNotNull(), F.col("phone"))
        )
        .withColumn(
            "email", F.when(normalize_email("email").isNotNull(), F.col("email"))
        )
        .withColumn("gender_code", _lookup_code("gender", GENDER_CODES))
        .withColumn("marital_code", _lookup_code("marital_status", MARITAL_CODES))
        .withColumn("problems", _build_validation_errors(today))
    )
    resource = F.to_json(_build_resource(), {"ignoreNullFields": "true"})
    return validated.select(
        "id", F.when(F.isnull("problems"), resource).alias("resource"), "problems"
    )


def _build_validation_errors(today: date) -> Column:
    return join_matching_names(
        [
            ("malformed_id", ~F.col("id").rlike(ID_PATTERN)),
            ("not_one_person", F.col("insurance_number") == PLACEHOLDER_NUMBER),
            ("unidentifiable", F.isnull("insurance_number") & F.isnull("full_name")),
            ("uncoded_gender", F.isnotnull("gender") & F.isnull("gender_code")),
            (
                "impossible_birth_date",
                ~F.col("birth_date").between(F.lit("0001-01-01"), today),
            ),
            (
                "control_characters",
                F.concat_ws("", *STRING_COLUMNS).rlike(FORBIDDEN_CHARACTERS),
            ),
            (
                "text_too_long",
                F.greatest(*map(F.length, STRING_COLUMNS)) > MAX_STRING_LENGTH,
            ),
        ]
    )


def _build_resource() -> Column:
    identifier_type = _build_codeable_concept(
        IDENTIFIER_TYPE_SYSTEM, F.lit(MEMBER_NUMBER_CODE), F.lit("Insurance")
    )
    country = _build_struct(
        url=F.lit("code"), valueCodeableConcept=_build_struct(text=F.col("nationality"))
    )
    nationality = {"url": F.lit(NATIONALITY_EXTENSION), "extension": F.array(country)}
    phone, email = (
        _build_array_if_present(system, system=F.lit(system), value=F.col(system))
        for system in ("phone", "email")
    )
    marital_status = _build_codeable_concept(
        MARITAL_SYSTEM, F.col("marital_code"), F.col("marital_status")
    )
    return _build_struct(
        resourceType=F.lit("Patient"),
        id=F.col("id"),
        extension=_build_array_if_present("nationality", **nationality),
        identifier=_build_array_if_present(
            "insurance_number", type=identifier_type, value=F.col("insurance_number")
        ),
        name=_build_array_if_present("full_name", text=F.col("full_name")),
        telecom=F.coalesce(F.concat(phone, email), phone, email),
        gender=F.col("gender_code"),
        birthDate=F.nullif("birth_date", F.lit(PLACEHOLDER_BIRTH_DATE)),
        address=_build_array_if_present("address", text=F.col("address")),
        maritalStatus=F.when(F.isnotnull("marital_status"), marital_status),
    )


def _lookup_code(column: str, codes: Mapping[str, str]) -> Column:
    code_map = F.create_map(*map(F.lit, chain.from_iterable(codes.items())))
    return F.try_element_at(code_map, ascii_lower(column))


def _build_codeable_concept(system: str, code: Column, text: Column) -> Column:
    return _build_struct(
        coding=_build_array_if_present(code, system=F.lit(system), code=code), text=text
    )


def _build_array_if_present(required_col: Column | str, **fields: Column) -> Column:
    return F.when(F.isnotnull(required_col), F.array(_build_struct(**fields)))


def _build_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
