"""Denormalize the current and history marts into one nested document per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chartledger.functions.patients import parse_telecom
from chartledger.model import CURRENT, DATE, STRING, TRACKED_COLUMNS, build_struct_type

TELECOM_SCHEMA = build_struct_type({"phone": STRING, "email": STRING})

# The first two fields determine the sort order of a patient's versions.
VERSION_SCHEMA = build_struct_type(
    {"valid_from": DATE, "id": STRING, "valid_to": DATE}
    | dict.fromkeys(TRACKED_COLUMNS, STRING)
    | {"telecom": TELECOM_SCHEMA}
)

DOCUMENT_SCHEMA = build_struct_type(
    {**CURRENT.types, "telecom": TELECOM_SCHEMA, "versions": ArrayType(VERSION_SCHEMA)}
)


def build_patient_documents(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return each current row with a `versions` array, oldest first, and `telecom` as a struct.

    A document must contain all of a patient's versions. Version ids are derived from the insurance
    number and visit date, so loads create at most one version per patient per day.
    """
    patient_versions = (
        _nest_telecom(history.filter("patient_id IS NOT NULL"))
        .groupBy(F.col("patient_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list(F.struct(*VERSION_SCHEMA.names))).alias(
                "versions"
            )
        )
    )
    documents = _nest_telecom(current).join(patient_versions, "id", "left")
    return documents.withColumn("versions", F.coalesce("versions", F.array()))


def build_document_index(documents: DataFrame) -> DataFrame:
    """Flatten each document to one row for reconciling an export against the marts."""
    return documents.selectExpr(
        "id",
        "full_name",
        "birth_date",
        "address",
        "telecom.phone",
        "telecom.email",
        "bigint(size(versions)) AS version_count",
        "array_join(versions.id, ',') AS version_ids",
    )


def _nest_telecom(df: DataFrame) -> DataFrame:
    fields = [value.alias(name) for name, value in parse_telecom("telecom").items()]
    return df.withColumn("telecom", F.when(F.isnotnull("telecom"), F.struct(*fields)))
