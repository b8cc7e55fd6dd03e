"""Queries that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.jobs.ingest import FILE_LOG
from chartledger.model import FEED, FEED_FILES, HISTORY, LOOKUP_REQUESTS
from chartledger.sources.store import create_scratch_store
from chartledger.sources.tables import read_table, stream_table
from chartledger.streaming import arrivals
from chartledger.streaming.marts import STREAMING_CURRENT, STREAMING_HISTORY


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file counts of records inserted into the raw table and records quarantined."""
    store = create_scratch_store(spark)
    arrivals.ingest_files(
        store, stream_table(spark, data_dir, FEED_FILES)
    ).awaitTermination()
    return store.read(FILE_LOG)


def stream_current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current mart from a stream. Late-arriving visits never overwrite newer ones."""
    store = create_scratch_store(spark)
    STREAMING_CURRENT.follow(
        store, stream_table(spark, data_dir, FEED)
    ).awaitTermination()
    return STREAMING_CURRENT.read(store).drop("snapshot_date")


def stream_history_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history mart from a stream, applying corrections. Late visits split intervals."""
    store = create_scratch_store(spark)
    STREAMING_HISTORY.follow(
        store, stream_table(spark, data_dir, FEED)
    ).awaitTermination()
    return STREAMING_HISTORY.read(store).select(HISTORY.columns)


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the accepted records in a stream of repeated snapshots."""
    store = create_scratch_store(spark)
    arrivals.keep_distinct_records(
        store, stream_table(spark, data_dir, FEED)
    ).awaitTermination()
    return store.read(arrivals.DISTINCT_RECORDS)


def stream_reject_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly row counts and validation failure counts for the incoming feed."""
    store = create_scratch_store(spark)
    arrivals.watch_rejects(
        store, stream_table(spark, data_dir, FEED)
    ).awaitTermination()
    return store.read(arrivals.HOURLY_REJECTS)


def stream_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one as-of lookup result from the stored history per streamed request."""
    store = create_scratch_store(spark)
    history = read_table(spark, data_dir, HISTORY)
    requests = stream_table(spark, data_dir, LOOKUP_REQUESTS)
    arrivals.answer_requests(store, requests, history).awaitTermination()
    return store.read(arrivals.LOOKUP_ANSWERS)
