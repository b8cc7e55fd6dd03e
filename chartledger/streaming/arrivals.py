"""Streaming jobs for files, records and requests. None uses a watermark, so late data is kept."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from chartledger.jobs.ingest import stage_ingest
from chartledger.model import (
    FIELDS,
    TIMESTAMP,
    LONG,
    LOOKUP_REQUESTS,
    RAW,
    STRING,
    TRACKED_COLUMNS,
    TYPED_FIELDS,
    Table,
)
from chartledger.operators.intervals import prune_superseded_versions
from chartledger.plans.feed import (
    REJECT_REASONS,
    accepted,
    validate,
    build_validation_aggregates,
)
from chartledger.plans.lookups import resolve_lookup_requests
from chartledger.sources.csv import split_records
from chartledger.sources.store import Store
from chartledger.sources.tables import materialize
from chartledger.streaming.sink import StagedChanges, start_stream

DISTINCT_RECORDS = Table("distinct_records", TYPED_FIELDS)

HOURLY_REJECTS = Table(
    "hourly_rejects",
    {
        "window_start": TIMESTAMP,
        **dict.fromkeys(("rows_read", "rows_rejected", *REJECT_REASONS), LONG),
        "reject_rate": DoubleType(),
    },
)

LOOKUP_ANSWERS = Table(
    "lookup_answers",
    {
        "request_id": LONG,
        **dict.fromkeys(("status", "version_id", *TRACKED_COLUMNS), STRING),
    },
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle every duplicate to one task, whereas an aggregate combines
    them map-side. In a stream, `current_timestamp` is the logged batch timestamp and is stable
    across replays, so a row is new if and only if its first-seen and last-seen times are equal.
    """
    timestamped_df = stream_df.withColumn("_seen", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.expr("min(_seen) = max(_seen) AS _is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def ingest_files(
    store: Store,
    delivery: DataFrame,
    every: str | None = None,
    split: Callable[[DataFrame, Sequence[str]], DataFrame] = split_records,
) -> StreamingQuery:
    """Atomically append each incoming file to the raw table, the quarantine and the file log."""

    def stage_batch(batch_df: DataFrame) -> StagedChanges:
        return StagedChanges(
            append=stage_ingest(store, split(batch_df, FIELDS), store.count(RAW))
        )

    return start_stream(store, "ingest_files", delivery, stage_batch, every)


def keep_distinct_records(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each accepted, typed record to `distinct_records` when it is first seen."""

    def stage_batch(batch_df: DataFrame) -> StagedChanges:
        return StagedChanges(
            append={DISTINCT_RECORDS: store.stage(DISTINCT_RECORDS, batch_df)}
        )

    deduplicated_df = deduplicate_stream(accepted(validate(feed)).select(*FIELDS))
    return start_stream(
        store, DISTINCT_RECORDS.name, deduplicated_df, stage_batch, every, "update"
    )


def watch_rejects(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_rejects`: row counts and validation failures by UTC hour of arrival."""

    def stage_batch(batch_df: DataFrame) -> StagedChanges:
        return StagedChanges(
            replace={HOURLY_REJECTS: store.stage(HOURLY_REJECTS, batch_df)}
        )

    # The state is one row per hour, small enough to publish in full after every micro-batch.
    hourly_df = (
        validate(feed)
        .groupBy(F.window("received_at", "1 hour"))
        .agg(*build_validation_aggregates())
        .withColumn("window_start", F.col("window.start"))
        .withColumn("reject_rate", F.expr("rows_rejected / rows_read"))
    )
    return start_stream(
        store, HOURLY_REJECTS.name, hourly_df, stage_batch, every, "complete"
    )


def answer_requests(
    store: Store, requests: DataFrame, history: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct request and its result, using a `history` snapshot taken at startup."""
    timeline_df = materialize(prune_superseded_versions(history, "patient_id"))

    def stage_batch(batch_df: DataFrame) -> StagedChanges:
        requests_part = store.stage(LOOKUP_REQUESTS, batch_df)
        results_df = resolve_lookup_requests(
            store.read_parts(LOOKUP_REQUESTS, requests_part), timeline_df
        )
        results_part = store.stage(LOOKUP_ANSWERS, results_df)
        return StagedChanges(
            append={LOOKUP_REQUESTS: requests_part, LOOKUP_ANSWERS: results_part}
        )

    deduplicated_df = deduplicate_stream(requests)
    return start_stream(
        store, LOOKUP_ANSWERS.name, deduplicated_df, stage_batch, every, "update"
    )
