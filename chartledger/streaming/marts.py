"""Incremental maintenance of the current and history marts from out-of-order visit records.

Each mart row carries the feed position of its source record, so merging gives the same result
regardless of batching. A small micro-batch only appends its own rows, which the store merges on
read. The mart is compacted once pending rows exceed a fraction of its size, so the cost per batch
scales with the batch rather than the mart. The compaction threshold never affects query results.

Rows written by a batch load have no feed position and are superseded by any matching streamed row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartledger.model import CURRENT, DATE, FEED_POSITION_FIELDS, HISTORY, Table
from chartledger.plans.feed import accepted, validate
from chartledger.plans.marts import FEED_ORDER, MART_FIELDS, current_rows, versions
from chartledger.sources.store import TableState, MergeSpec, Store
from chartledger.streaming.sink import StagedChanges, start_stream

MAX_PENDING_RATIO = 0.25


@dataclass(frozen=True)
class StreamingMart:
    """A streaming mart: `derive` builds its rows from records, and `fold` merges them by key."""

    table: Table
    derive: Callable[[DataFrame], DataFrame]
    fold: MergeSpec

    def follow(
        self,
        store: Store,
        feed: DataFrame,
        every: str | None = None,
        max_pending_ratio: float = MAX_PENDING_RATIO,
    ) -> StreamingQuery:
        """Start maintaining the mart. A `max_pending_ratio` of 0 compacts it on every batch."""

        def stage_batch(batch_df: DataFrame) -> StagedChanges:
            parts = [
                *store.parts(self.table),
                store.stage(self.table, self.derive(batch_df)),
            ]
            base_count, *pending_counts = (part.rows or 0 for part in parts)
            if sum(pending_counts) > max_pending_ratio * base_count:
                parts = [
                    store.stage(
                        self.table, self.fold(store.read_parts(self.table, *parts))
                    )
                ]
            return StagedChanges(replace={self.table: TableState(parts, self.fold)})

        valid_df = accepted(validate(feed)).select(*FEED_ORDER, *MART_FIELDS)
        return start_stream(store, self.table.name, valid_df, stage_batch, every)

    def read(self, store: Store) -> DataFrame:
        """Read the mart as of the last published batch, including the feed position columns."""
        return store.read(self.table)


STREAMING_CURRENT = StreamingMart(
    CURRENT.extended(CURRENT.name, last_visit_date=DATE, **FEED_POSITION_FIELDS),
    derive=lambda df: current_rows(
        df, FEED_ORDER, keep=["last_visit_date", *FEED_ORDER]
    ),
    fold=MergeSpec("id", ["last_visit_date", *FEED_ORDER]),
)

STREAMING_HISTORY = StreamingMart(
    HISTORY.extended(HISTORY.name, **FEED_POSITION_FIELDS),
    derive=lambda df: versions(df, FEED_ORDER, keep=FEED_ORDER),
    fold=MergeSpec("id", FEED_ORDER, timeline="patient_id"),
)
