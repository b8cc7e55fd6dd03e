"""Utilities for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Arrow batch size limit. The JVM and the Python worker each hold several off-heap copies.
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text processed at once. Intermediate arrays take tens of times as much memory.
SLICE_BYTES = 2**20

# Estimated per-row overhead, excluding binary fields.
ROW_BYTES = 256


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    The setting is not restored, because Spark reads it only when the lazy plan is executed.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS so that idle workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is less than `limit`."""
    bucket_ids = offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def slices_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Apply `slices_by_size` to the byte lengths of `texts`."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_texts(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in batches of about `limit` bytes, with nulls as empty strings."""
    for texts in batches:
        yield from (
            texts[row_slice].fill_null("")
            for row_slice in slices_by_text_bytes(texts, limit)
        )


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about `SLICE_BYTES`."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += ROW_BYTES + sum(
            len(field) for field in row if isinstance(field, bytes)
        )
        if buffer_bytes >= SLICE_BYTES:
            yield build_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text, even if it is not valid UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    range_offsets = offsets(sizes)
    return np.repeat(starts - range_offsets[:-1], sizes) + np.arange(range_offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, row_offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flattened values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and row offsets, inverting `to_list_array`. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), offsets(sizes)
