"""Data quality checks and write-time constraint validation."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.jobs import quality_runs
from chartledger.jobs.transform import append_linked_versions
from chartledger.jobs.writes import ConstraintError, enforce_constraints, insert_rows
from chartledger.model import CONTROL, FEED, FIELDS, HISTORY, MARTS, QUALITY_RULES, RAW
from chartledger.operators import constraints
from chartledger.operators.grouping import union_all
from chartledger.plans.marts import to_open_versions
from chartledger.quality import suite
from chartledger.quality.spec import Rule, load_rules_from_table
from chartledger.sources.store import create_scratch_store
from chartledger.sources.tables import (
    materialize,
    read_table,
    read_tables,
    create_small_df,
)

log = logging.getLogger(__name__)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each quality rule on the raw table and both marts."""
    assets = read_tables(spark, data_dir, RAW, *MARTS)
    return suite.run_rules(spark, _load_rules(spark, data_dir), assets)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality rules and return a single summary row with an exit code."""
    store = create_scratch_store(spark, data_dir, RAW, *MARTS)
    return quality_runs.run_quality_gate(store, _load_rules(spark, data_dir))


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that violate each quality rule."""
    assets = read_tables(spark, data_dir, RAW, *MARTS)
    return suite.find_failing_rows(spark, _load_rules(spark, data_dir), assets)


def feed_quality_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw table's rules on each feed snapshot before cleaning can mask any issues."""
    feed = read_table(spark, data_dir, FEED)
    all_rules = _load_rules(spark, data_dir)
    rules = [
        rule
        for rule in all_rules
        if rule.asset == RAW.name and rule.column_name in FIELDS
    ]
    snapshot_dates = feed.select("snapshot_date").distinct()
    return suite.run_rules(spark, rules, {RAW.name: feed}, snapshot_dates).drop("asset")


def refresh_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality results for each snapshot's tables, with the change from the previous load."""
    store = create_scratch_store(spark)
    feed = read_table(spark, data_dir, FEED)
    quality_runs.track_snapshot_quality(store, feed, _load_rules(spark, data_dir))
    return store.read(quality_runs.QUALITY_TREND)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate IDs that block inserting all raw rows into the history mart."""
    raw = read_table(spark, data_dir, RAW)
    batch = to_open_versions(raw.withColumn("raw_id", F.col("id")), keep=["raw_id"])
    first_raw_id = F.min("raw_id").alias("first_raw_id")
    violations = materialize(
        constraints.key_violations(batch, HISTORY.key, first_raw_id)
    )
    with _log_rejected_write():
        enforce_constraints(HISTORY, {"primary_key": violations})
        insert_rows(create_scratch_store(spark), HISTORY, batch)
    return violations


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing and new versions with no parent patient, which block a history-only load."""
    store = create_scratch_store(spark, data_dir, *MARTS)
    try:
        append_linked_versions(store, read_table(spark, data_dir, RAW))
    except ConstraintError as error:
        log.warning("%s", error)
        return error.faults["parent_link"]
    return create_small_df(
        spark, [], "id string, patient_id string, valid_from date, origin string"
    )


def row_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row constraints on the control table and on a history batch built from all raw rows."""
    store = create_scratch_store(spark)
    batches = {
        HISTORY: to_open_versions(read_table(spark, data_dir, RAW)),
        CONTROL: read_table(spark, data_dir, CONTROL),
    }
    for table, batch in batches.items():
        with _log_rejected_write():
            insert_rows(store, table, batch)
    counts = [
        constraints.count_rule_violations(batch, table.rules)
        for table, batch in batches.items()
    ]
    return union_all(counts).withColumn("write_allowed", F.col("violations") == 0)


def _load_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    return load_rules_from_table(read_table(spark, data_dir, QUALITY_RULES))


@contextmanager
def _log_rejected_write() -> Iterator[None]:
    """Log and suppress `ConstraintError` so queries can report violations instead of failing."""
    try:
        yield
    except ConstraintError as error:
        log.warning("%s", error)
