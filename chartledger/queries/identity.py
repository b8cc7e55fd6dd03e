"""Patient identity resolution and contact graph queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.jobs.upkeep import GOLDEN_RECORDS, build_golden_records
from chartledger.model import CURRENT, RAW
from chartledger.plans import identity
from chartledger.sources.store import create_scratch_store
from chartledger.sources.tables import read_table


def near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current patients with the same birth date and a fuzzy name match."""
    return identity.find_near_duplicates(read_table(spark, data_dir, CURRENT))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each person's insurance numbers, linked transitively by shared contact details."""
    return identity.build_identity_clusters(read_table(spark, data_dir, RAW))


def golden_patient_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per identity cluster, filling nulls from earlier visits."""
    store = create_scratch_store(spark, data_dir, RAW)
    build_golden_records(store)
    return store.read(GOLDEN_RECORDS)


def emergency_contact_reach(
    spark: SparkSession, data_dir: str, active_since: date = date(2024, 7, 1)
) -> DataFrame:
    """Find the nearest active patient via emergency contacts for each patient lost to follow-up."""
    return identity.find_nearest_active_contacts(
        read_table(spark, data_dir, RAW), active_since
    )
