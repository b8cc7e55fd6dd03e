"""An exactly-once streaming sink backed by a `Store`."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartledger.model import Table
from chartledger.session import defaults
from chartledger.sources.store import TableState, Part, Store

# Use RocksDB to keep unbounded state off the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StagedChanges:
    """The staged outputs of one micro-batch."""

    replace: Mapping[Table, Part | TableState] = field(default_factory=dict)
    append: Mapping[Table, Part] = field(default_factory=dict)


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    stage_batch: Callable[[DataFrame], StagedChanges],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes each micro-batch's staged changes together with its batch ID.

    Spark may replay the last batch after a restart; the ID shows whether it was already published.
    The checkpoint is saved in the store, so reusing `name` resumes the query. `every` is the
    trigger interval, such as "5 minutes", or None to process all available data and then stop.
    """
    job = f"streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress(job, -1):
            changes = stage_batch(batch_df)
            store.publish(changes.replace, changes.append, {job: batch_id})
        else:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/{job}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # Only the update-mode queries hold large state. A query copies the session config on start.
    with defaults(
        stream_df.sparkSession, ROCKSDB_STATE_CONF if output_mode == "update" else {}
    ):
        return writer.start()
