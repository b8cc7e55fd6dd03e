"""Patient identity resolution and emergency contact graph search."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.patients import (
    normalize_email,
    normalize_phone,
    has_valid_insurance_number,
)
from chartledger.functions.text import ascii_lower
from chartledger.model import PLACEHOLDER_BIRTH_DATE
from chartledger.operators.edit_distance import find_pairs_within_two_edits
from chartledger.operators.graphs import connected_components, find_nearest_targets
from chartledger.operators.skew import salted_join
from chartledger.plans.marts import patients
from chartledger.sources.tables import materialize

GOLDEN_RECORD_FIELDS = (
    "insurance_number",
    "first_name",
    "last_name",
    "birth_date",
    "gender",
    "address",
    "phone_number",
    "email",
    "blood_type",
)


def find_near_duplicates(current: DataFrame) -> DataFrame:
    """Find patient pairs with the same non-placeholder birth date and names within two edits."""
    candidates = current.filter("full_name != ''").filter(
        F.col("birth_date") != PLACEHOLDER_BIRTH_DATE
    )
    normalized = candidates.withColumn("full_name", ascii_lower("full_name"))
    pairs = find_pairs_within_two_edits(normalized, "id", "birth_date", "full_name")
    return pairs.toDF("left_id", "right_id", "birth_date", "name_distance")


def build_identity_clusters(raw: DataFrame) -> DataFrame:
    """Return the identity cluster key and cluster size for each insurance number.

    Numbers are linked, directly or transitively, when their records share a birth date and
    either an email or a phone. The cluster key is the smallest insurance number in the cluster.
    """
    valid_records = raw.filter(has_valid_insurance_number())
    components = connected_components(_build_shared_contact_edges(valid_records))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    cluster_members = salted_join(components, clusters, ["component"], spread_by="node")
    all_nodes = valid_records.select(F.col("insurance_number").alias("node")).distinct()
    return all_nodes.join(cluster_members, "node", "left").selectExpr(
        "node AS insurance_number",
        "coalesce(cluster_key, node) AS cluster_key",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _build_shared_contact_edges(records: DataFrame) -> DataFrame:
    """Link each insurance number to the smallest one with the same contact and birth date.

    The star topology avoids generating an edge for every pair.
    """
    contacts = F.array(
        F.concat(F.lit("email:"), normalize_email("email")),
        F.concat(F.lit("phone:"), normalize_phone("phone_number")),
    )
    join_keys = ["contact", "birth_date"]
    patient_contacts = materialize(
        records.selectExpr(
            "insurance_number AS a", "birth_date", "email", "phone_number"
        )
        .distinct()
        .select(F.explode(contacts).alias("contact"), "birth_date", "a")
        .dropna()
    )
    hubs = (
        patient_contacts.groupBy(*join_keys)
        .agg(F.min("a").alias("b"), F.max("a").alias("greatest"))
        .filter("b != greatest")
    )
    return salted_join(patient_contacts, hubs, join_keys, spread_by="a").select(
        "a", "b"
    )


def golden_records(raw: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one golden record per cluster from the latest non-null value of each field."""
    valid_records = raw.filter(has_valid_insurance_number())
    linked_numbers = clusters.filter("cluster_size > 1")
    records = salted_join(
        valid_records, linked_numbers, ["insurance_number"], "left", spread_by="id"
    )
    recency = F.struct("last_visit_date", "id")
    return records.groupBy(
        F.coalesce("cluster_key", "insurance_number").alias("cluster_key")
    ).agg(
        F.expr("coalesce(max(cluster_size), 1) AS numbers"),
        *[
            F.max_by(name, F.when(F.isnotnull(name), recency)).alias(name)
            for name in GOLDEN_RECORD_FIELDS
        ],
        F.expr("bigint(size(collect_set(last_visit_date))) AS visit_days"),
        F.max("last_visit_date").alias("last_visit"),
    )


def find_nearest_active_contacts(raw: DataFrame, active_since: date) -> DataFrame:
    """Find the nearest active patient for each inactive one by following emergency contacts.

    Active patients have a visit on or after `active_since`. Graph nodes are phone numbers, and
    each inactive patient contributes one edge from their own phone to their contact's. This
    avoids many-to-many fan-out when many patients list a phone that many others share.
    """
    patient_contacts = materialize(
        patients(raw).select(
            "insurance_number",
            normalize_phone("phone_number").alias("phone"),
            normalize_phone("emergency_contact_phone").alias("contact"),
            F.coalesce(F.col("last_visit_date") >= active_since, F.lit(False)).alias(
                "active"
            ),
        )
    )
    inactive = patient_contacts.filter("NOT active")
    contact_phones = inactive.select(F.col("contact").alias("phone")).distinct()
    edges = inactive.select("phone", "contact").distinct().join(contact_phones, "phone")
    active_phones = (
        patient_contacts.filter("active")
        .groupBy("phone")
        .agg(F.min("insurance_number"))
    )
    targets = active_phones.join(contact_phones, "phone")
    nearest = find_nearest_targets(
        edges.toDF("node", "via"), targets.toDF("node", "goal")
    )
    nearest_by_contact = nearest.withColumnRenamed("node", "contact")
    joined = salted_join(
        inactive, nearest_by_contact, ["contact"], "left", spread_by="insurance_number"
    )
    return joined.selectExpr(
        "insurance_number", "int(hops + 1) AS hops", "goal AS reached_number"
    )
