"""Jobs that maintain the marts or build derived tables from the registry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.jobs.writes import replace_table
from chartledger.model import (
    CURRENT,
    DATE,
    HISTORY,
    LONG,
    MARTS,
    RAW,
    STRING,
    TRACKED_COLUMNS,
    Table,
)
from chartledger.operators.intervals import merge_adjacent_versions, recompute_valid_to
from chartledger.operators.skew import salted_join
from chartledger.plans.changes import find_departed_patients
from chartledger.plans.identity import (
    GOLDEN_RECORD_FIELDS,
    golden_records,
    build_identity_clusters,
)
from chartledger.session import run_concurrently
from chartledger.sources.store import Store

log = logging.getLogger(__name__)

COMPACT_HISTORY = HISTORY.extended("compact_history", versions_merged=LONG)

PURGE_LOG = Table(
    "purge_log",
    {
        "id": STRING,
        "insurance_number": STRING,
        "versions_deleted": LONG,
        "last_exported": DATE,
    },
)

NUMBER_CLUSTERS = Table(
    "number_clusters",
    {"insurance_number": STRING, "cluster_key": STRING, "cluster_size": LONG},
)

GOLDEN_RECORDS = Table(
    "golden_records",
    {
        "cluster_key": STRING,
        "numbers": LONG,
        **{name: RAW.types[name] for name in GOLDEN_RECORD_FIELDS},
        "visit_days": LONG,
        "last_visit": DATE,
    },
)


def compact_history(store: Store) -> None:
    """Write `compact_history` with one row per tracked change. The history mart is not modified."""
    compacted_df = merge_adjacent_versions(
        store.read(HISTORY), "patient_id", TRACKED_COLUMNS
    )
    store.publish(replace={COMPACT_HISTORY: store.stage(COMPACT_HISTORY, compacted_df)})


def repair_intervals(store: Store) -> None:
    """Repair intervals after merges by ending each version where the patient's next one starts."""
    replace_table(store, HISTORY, recompute_valid_to(store.read(HISTORY), "patient_id"))


def purge_absent_patients(store: Store, feed_df: DataFrame) -> DataFrame:
    """Delete and return the patients missing from the feed's latest snapshot.

    Both marts and `purge_log` are published atomically, so readers never see orphaned versions.
    The old files remain until the store's unused directories are removed.
    """
    current_df = store.read(CURRENT)
    history_df = store.read(HISTORY)
    purge_log_part = store.stage(
        PURGE_LOG, find_departed_patients(current_df, history_df, feed_df)
    )
    absent_df = store.read_parts(PURGE_LOG, purge_log_part)
    log.info("%d patients are no longer exported", purge_log_part.rows)
    if purge_log_part.rows:
        absent_ids_df = absent_df.select(F.col("id").alias("patient_id"))
        retained_history_df = salted_join(
            history_df, absent_ids_df, ["patient_id"], "left_anti", spread_by="id"
        )
        retained_parts = run_concurrently(
            store.spark,
            lambda: store.stage(CURRENT, current_df.join(absent_df, "id", "left_anti")),
            lambda: store.stage(HISTORY, retained_history_df),
        )
        store.publish(
            replace=dict(zip(MARTS, retained_parts, strict=True)),
            append={PURGE_LOG: purge_log_part},
        )
    return absent_df


def build_golden_records(store: Store) -> None:
    """Write one golden record per person and the mapping from insurance number to person."""
    raw_df = store.read(RAW)
    clusters_part = store.stage(NUMBER_CLUSTERS, build_identity_clusters(raw_df))
    golden_df = golden_records(raw_df, store.read_parts(NUMBER_CLUSTERS, clusters_part))
    golden_part = store.stage(GOLDEN_RECORDS, golden_df)
    store.publish(replace={NUMBER_CLUSTERS: clusters_part, GOLDEN_RECORDS: golden_part})
