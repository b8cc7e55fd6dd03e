"""Order-dependent operators for groups of any size, up to the whole table.

A standard window sends each group to one task. These operators split large groups into chunks at
sampled boundaries, apply the window per chunk, and correct the results across the boundaries.
The output is identical to that of a standard window.

The order columns sort ascending and must uniquely identify rows within a group. Key and order
columns must be strings, integers or dates. The input is read more than once, so materialize it
if it is expensive to compute.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartledger.functions.arrays import literal_array
from chartledger.operators.skew import get_shuffle_partitions

CHUNKS_PER_TASK = 32
MAX_CHUNKS = 16_384
SAMPLES_PER_CHUNK = 8

CHUNK = "_chunk"

# `monotonically_increasing_id` stores the row position in this many bits, below the partition ID.
SLOT_BITS = 33

# Approximate number of runs each row is compared with in the `insert_and_renumber` range join.
RUNS_PER_BLOCK = 8


class ChunkBoundaries:
    """Sampled boundaries that split the large groups of `rows` into chunks.

    There are at most about `MAX_CHUNKS` boundaries, regardless of input size. They are embedded
    in the query plan as literals, so chunk assignment is deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_cols)
        self._group = F.struct(F.lit(0).alias("_all"), *keys)
        self._place = F.struct(self._group.alias("group"), *order_cols)
        sampled = self._sample_cuts(rows)
        boundaries_json = sampled.select(F.to_json("cuts")).first()[0]
        boundaries_type = sampled.schema["cuts"].dataType.toNullable()
        self._cuts = F.from_json(F.lit(boundaries_json), boundaries_type)
        self._place = self._place.cast(boundaries_type.elementType)
        self.cut_groups = [
            json.dumps(boundary["group"]) for boundary in json.loads(boundaries_json)
        ]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `CHUNK` column: the number of boundaries at or before the row.

        The binary search is unrolled into one projection per step so that it supports codegen.
        Do not filter on the column, or Spark inlines the steps into one huge predicate.
        """
        rows = rows.withColumns(
            {"_cuts": self._cuts, "_place": self._place, CHUNK: F.lit(0)}
        )
        for bit in reversed(range(len(self.cut_groups).bit_length())):
            boundary_reached = f"get(_cuts, {CHUNK} | {2**bit - 1}) <= _place"
            rows = rows.withColumn(
                CHUNK, F.expr(f"{CHUNK} | if({boundary_reached}, {2**bit}, 0)")
            )
        return rows.drop("_cuts", "_place")

    def is_cut(self) -> Column:
        """Return whether the row is the lower boundary of its chunk."""
        return self._cut_opening(F.col(CHUNK)).eqNullSafe(self._place)

    def group_comes_in(self) -> Column:
        """Return whether the lower boundary of the row's chunk falls within the row's group."""
        return self._cut_opening(F.col(CHUNK))["group"].eqNullSafe(self._group)

    def group_goes_on(self) -> Column:
        """Return whether the upper boundary of the row's chunk falls within the row's group."""
        return self._cut_opening(F.col(CHUNK) + 1)["group"].eqNullSafe(self._group)

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by the group keys and chunk."""
        return Window.partitionBy(*self._keys, CHUNK).orderBy(*self._order)

    def _cut_opening(self, chunk: Column) -> Column:
        return F.get(self._cuts, chunk - 1)

    def _sample_cuts(self, rows: DataFrame) -> DataFrame:
        row_count = rows.count()
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_chunks = min(
            num_partitions * CHUNKS_PER_TASK, math.isqrt(row_count) + 1, MAX_CHUNKS
        )
        stride = row_count // (num_chunks * SAMPLES_PER_CHUNK) + 1
        sampled = rows.filter(F.xxhash64(*self._keys, *self._order) % stride == 0)
        sorted_sample = sampled.agg(
            F.sort_array(F.collect_list(self._place)).alias("sample")
        )
        # Every nth sample becomes a boundary, but only if the previous n are in the same group.
        step = SAMPLES_PER_CHUNK
        is_boundary = (
            f"index % {step} = 0 AND place.group = get(sample, index - {step}).group"
        )
        return sorted_sample.selectExpr(
            f"filter(sample, (place, index) -> {is_boundary}) AS cuts"
        )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    keys: Sequence[str] = (),
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per group or across the whole input.

    Boundaries are sampled from `rows`, or from `skew_of` if given: a cheaper DataFrame with a
    similar distribution.
    """
    boundaries = ChunkBoundaries(rows if skew_of is None else skew_of, keys, order_cols)
    chunked = boundaries.assign(rows)
    row_number = F.row_number().over(boundaries.window()).cast("long")
    if boundaries.cut_groups:
        offsets = literal_array(
            _count_rows_before_boundaries(chunked, boundaries), "bigint"
        )
        row_number += F.when(
            boundaries.group_comes_in(), F.get(offsets, F.col(CHUNK) - 1)
        ).otherwise(0)
    return chunked.withColumn(output_col, row_number).drop(CHUNK)


def insert_and_renumber(
    existing: DataFrame, new_rows: DataFrame, number_col: str, order_col: str
) -> DataFrame:
    """Insert rows into a numbered DataFrame, equivalent to `with_row_number` over their union.

    Only `order_col` and the row numbers are shuffled. Existing rows between two inserts form a run
    that shifts by the same offset. These runs are broadcast, so the caller must limit the size of
    `new_rows`. Its `order_col` values must be new, distinct and non-null.
    """
    old_numbers = existing.select(order_col, F.col(number_col).alias("_old"))
    combined = old_numbers.unionByName(
        new_rows.select(order_col), allowMissingColumns=True
    )
    renumbered = with_row_number(combined, number_col, [order_col, "_old"])
    block_size = RUNS_PER_BLOCK * (existing.count() // (new_rows.count() + 1) + 1)
    runs = (
        renumbered.filter("_old IS NOT NULL")
        .groupBy(
            F.expr(f"{number_col} - _old AS _shift"),
            F.expr(f"_old div {block_size} AS _block"),
        )
        .agg(F.min("_old").alias("_first"), F.max("_old").alias("_last"))
    )
    in_run = F.expr(
        f"{number_col} div {block_size} = _block AND {number_col} >= _first AND {number_col} <= _last"
    )
    shifted = existing.join(F.broadcast(runs), in_run).withColumn(
        number_col, F.expr(f"{number_col} + _shift")
    )
    inserted = new_rows.join(F.broadcast(renumbered.filter("_old IS NULL")), order_col)
    return shifted.select(existing.columns).union(inserted.select(existing.columns))


def with_partition_positions(
    df: DataFrame, flag_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Prepare a DataFrame range-partitioned by `order_cols` for `assign_global_row_numbers`.

    Each partition sorts rows where `flag_col` is true first and records row positions in `_slot`.
    """
    sorted_df = df.sortWithinPartitions(F.desc(flag_col), *order_cols)
    return sorted_df.withColumn("_slot", F.monotonically_increasing_id())


def assign_global_row_numbers(
    df: DataFrame, output_col: str, first: int = 1
) -> DataFrame:
    """Number the flagged rows from `with_partition_positions` consecutively, without reshuffling.

    Materialize the rows between the two calls, because each execution resamples the range bounds.
    """
    partition_id = F.shiftright("_slot", SLOT_BITS).cast("int")
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = literal_array(list(accumulate(ordered_sizes, initial=first)), "bigint")
    row_number = F.get(offsets, partition_id) + F.col("_slot") % 2**SLOT_BITS
    return df.withColumn(output_col, row_number).drop("_slot")


def with_lag(
    rows: DataFrame,
    output_col: str,
    value: Column | str,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `value` from the previous row in the group, or null for the first row."""
    return _with_adjacent_value(
        rows, output_col, value, ChunkBoundaries(rows, keys, order_cols), ahead=False
    )


def with_lead(
    rows: DataFrame,
    output_col: str,
    value: Column | str,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `value` from the next row in the group, or null for the last row."""
    return _with_adjacent_value(
        rows, output_col, value, ChunkBoundaries(rows, keys, order_cols), ahead=True
    )


def _count_rows_before_boundaries(
    chunked: DataFrame, boundaries: ChunkBoundaries
) -> list[int]:
    """Count the rows that precede each boundary within its group."""
    # Without the alias, the generated column name would include the entire boundary literal.
    rows_before_boundary = F.count_if(boundaries.group_goes_on()).alias("size")
    chunk_sizes = dict(chunked.groupBy(CHUNK).agg(rows_before_boundary).collect())
    running_totals, offsets = Counter(), []
    for chunk, group in enumerate(boundaries.cut_groups):
        running_totals[group] += chunk_sizes.get(chunk, 0)
        offsets.append(running_totals[group])
    return offsets


def _with_adjacent_value(
    rows: DataFrame,
    output_col: str,
    value: Column | str,
    boundaries: ChunkBoundaries,
    ahead: bool,
) -> DataFrame:
    """Compute lead or lag per chunk, replicating each boundary row into both adjacent chunks.

    Only the copy in the same chunk as the row it reads from is kept.
    """
    chunk = F.col(CHUNK)
    boundary_chunks = F.array(chunk, chunk - 1) if ahead else F.array(chunk - 1, chunk)
    target_chunks = F.when(boundaries.is_cut(), boundary_chunks).otherwise(
        F.array(chunk)
    )
    adjacent_value = F.lead(value) if ahead else F.lag(value)
    return (
        boundaries.assign(rows)
        .select(*rows.columns, F.posexplode(target_chunks).alias("_copy", CHUNK))
        .withColumn(output_col, adjacent_value.over(boundaries.window()))
        .filter("_copy = 0")
        .drop("_copy", CHUNK)
    )
