"""Queries that load the raw table and the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.jobs import control, transform
from chartledger.jobs.ingest import ingest
from chartledger.jobs.questions import ReportContext
from chartledger.jobs.refresh import refresh
from chartledger.model import (
    CONTROL,
    CURRENT,
    FEED_FILES,
    FIELDS,
    HISTORY,
    LOOKUP_REQUESTS,
    MARTS,
    QUALITY_RULES,
    RAW,
    STRATEGIES,
    Table,
)
from chartledger.operators.grouping import union_all
from chartledger.plans.marts import MART_FILTERS
from chartledger.quality.spec import load_rules_from_table
from chartledger.queries.lookups import TODAY
from chartledger.session import run_concurrently
from chartledger.sources.csv import split_records
from chartledger.sources.store import Store, create_scratch_store
from chartledger.sources.tables import materialize, read_table

log = logging.getLogger(__name__)

# Maps each query name to the SQL expressions for its subject, record ID and row count.
RESULT_COLUMNS = {
    "refused_file": ("file_id", "NULL", "NULL"),
    "table_rows": ("table_name", "NULL", "row_count"),
    "repeated_number": ("insurance_number", "NULL", "row_count"),
    "open_version": ("patient_id", "id", "NULL"),
    "failed_test": ("rule_id", "record_id", "NULL"),
    "current": ("request_id", "id", "NULL"),
    "history": ("insurance_number", "id", "NULL"),
    "as_of": ("request_id", "id", "NULL"),
}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup, CSV ingestion and the configured mart loads, then return both marts."""
    store = create_scratch_store(spark, data_dir, *MARTS, CONTROL)
    _try_load(lambda: refresh(store, _read_feed_file_records(spark, data_dir)))
    current, history = (
        store.read(mart).withColumn("mart", F.lit(mart.name)) for mart in MARTS
    )
    combined = current.unionByName(history, allowMissingColumns=True)
    return combined.select(
        "mart", "id", "patient_id", *CURRENT.columns[1:], "valid_from", "valid_to"
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty store and return the current mart with per-patient row counts."""
    store = create_scratch_store(spark)
    refresh(store, _read_feed_file_records(spark, data_dir))
    raw_counts = (
        store.read(RAW).groupBy("insurance_number").agg(F.count("*").alias("raw_rows"))
    )
    history_stats = (
        store.read(HISTORY)
        .groupBy(F.col("patient_id").alias("id"))
        .agg(
            F.count("*").alias("versions"),
            F.min("valid_from").alias("first_valid_from"),
        )
    )
    return (
        store.read(CURRENT)
        .join(raw_counts, "insurance_number")
        .join(history_stats, "id", "left")
        .fillna(0, ["versions"])
        .select(*CURRENT.columns, "raw_rows", "versions", "first_valid_from")
    )


def query_loaded_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, reopen the store and union the results of every read query."""
    store = create_scratch_store(spark)
    if refresh(store, _read_feed_file_records(spark, data_dir)).ingestion.exit_code:
        log.warning(
            "the load is incomplete; only the readable files can be asked about"
        )
    rules = load_rules_from_table(read_table(spark, data_dir, QUALITY_RULES))
    requests = read_table(spark, data_dir, LOOKUP_REQUESTS)
    context = ReportContext(Store(spark, store.root), rules, TODAY, requests)
    return union_all(
        context.ask(query_name).selectExpr(
            f"'{query_name}' AS question",
            f"string({subject}) AS subject",
            f"string({record_id}) AS record_id",
            f"bigint({row_count}) AS row_count",
        )
        for query_name, (subject, record_id, row_count) in RESULT_COLUMNS.items()
    )


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files and return the cleaned, typed raw table with sequential IDs."""
    store = create_scratch_store(spark)
    ingest(store, _read_feed_file_records(spark, data_dir))
    return store.read(RAW)


def transform_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each mart using its control table strategy and report row counts before and after."""
    store = create_scratch_store(spark, data_dir, RAW, *MARTS, CONTROL)
    strategies = control.stored_strategies(store)
    rows_before = {mart: store.count(mart) for mart in MARTS}
    loaded = _try_load(lambda: transform.transform(store))
    return union_all(
        store.read(RAW).agg(
            F.lit(mart.name).alias("table_name"),
            F.lit(strategies.get(mart)).cast("string").alias("strategy"),
            F.lit(loaded).alias("loaded"),
            _count_literal(rows_before[mart]).alias("rows_before"),
            _count_literal(store.count(mart)).alias("rows_after"),
            _count_literal(store.count(mart) - rows_before[mart]).alias("net_change"),
            F.count_if(~F.expr(MART_FILTERS[mart])).alias("unusable_rows"),
        )
        for mart in MARTS
    )


def switch_strategy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resulting mart row counts for each of the four load strategy combinations."""
    sources = transform.build_mart_sources(read_table(spark, data_dir, RAW))
    materialized = run_concurrently(
        spark, *[partial(materialize, sources[mart]) for mart in MARTS]
    )

    def run_load(current_strategy: str, history_strategy: str) -> DataFrame:
        store = create_scratch_store(spark, data_dir, *MARTS, CONTROL)
        control.set_strategies(
            store, {CURRENT: current_strategy, HISTORY: history_strategy}
        )
        control.add_default_strategies(store)
        reports = transform.load_marts(
            store, dict(zip(MARTS, materialized, strict=True))
        )
        return store.read(HISTORY).agg(
            F.lit(reports[CURRENT].strategy).alias("current_strategy"),
            F.lit(reports[HISTORY].strategy).alias("history_strategy"),
            _count_literal(reports[CURRENT].rows_after).alias("current_rows"),
            F.count("*").alias("history_rows"),
            F.count_if(F.isnull("valid_to")).alias("open_versions"),
            _count_literal(reports[CURRENT].net_change).alias("current_net_change"),
            _count_literal(reports[HISTORY].net_change).alias("history_net_change"),
        )

    tasks = [
        partial(run_load, *strategies) for strategies in product(STRATEGIES, repeat=2)
    ]
    return union_all(run_concurrently(spark, *tasks))


def rebuild_current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current mart from each patient's latest raw record."""
    store = create_scratch_store(spark)
    transform.rebuild_current(store, read_table(spark, data_dir, RAW))
    return store.read(CURRENT)


def rebuild_history_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history mart from the raw table, with one version per patient and visit date."""
    store = create_scratch_store(spark)
    transform.rebuild_history(store, read_table(spark, data_dir, RAW))
    return store.read(HISTORY)


def merge_current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw table into the current mart, preserving immutable columns."""
    return _after(transform.merge_current, CURRENT, spark, data_dir)


def merge_history_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw table into the history mart, updating only `valid_to` on existing rows."""
    return _after(transform.merge_history, HISTORY, spark, data_dir)


def upsert_current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw table into the current mart, including birth date and gender."""
    return _after(transform.upsert_current, CURRENT, spark, data_dir)


def merge_delta_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw table into the history mart, treating it as a possibly partial export."""
    return _after(transform.merge_delta_history, HISTORY, spark, data_dir)


def append_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new versions and return them, flagged as `inserted`, with the unchanged history."""
    store = create_scratch_store(spark, data_dir, HISTORY)
    existing = store.read(HISTORY).withColumn("inserted", F.lit(False))
    inserted = transform.append_new_versions(store, read_table(spark, data_dir, RAW))
    return existing.unionByName(inserted.withColumn("inserted", F.lit(True)))


def _read_feed_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_records(read_table(spark, data_dir, FEED_FILES), FIELDS)


def _after(
    load_fn: Callable[[Store, DataFrame], None],
    mart: Table,
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, mart)
    load_fn(store, read_table(spark, data_dir, RAW))
    return store.read(mart)


def _try_load(load_fn: Callable[[], object]) -> bool:
    """Run a load and return True, or log an error and return False if a strategy is invalid."""
    try:
        load_fn()
    except control.StrategyError as error:
        log.error("the marts stay as stored: %s", error)
        return False
    return True


def _count_literal(row_count: int) -> Column:
    return F.lit(row_count).cast("long")
