"""Approximate frequent-item detection in a single pass, without shuffling the input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Per-partition sketches are merged in this many groups, so no single task receives them all.
MERGE_GROUPS = 256

# A sketch with `c` counters miscounts or misses at most `ERROR_FACTOR / c` of its rows.
ERROR_FACTOR = 5.25


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find non-null values that occur in at least `share` of rows, in columns of the same type.

    Returns `column_name`, `value`, `approx_rows` and `total_rows`. The count error is at most
    `share / 4` of all rows, so values with a frequency as low as `share / 2` may also be returned.
    """
    num_counters = math.ceil(4 * ERROR_FACTOR / share)
    sketches = df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("_rows"),
        *[
            F.expr(f"approx_top_k({name}, {num_counters}, {num_counters}) AS {name}")
            for name in columns
        ],
    )
    # Rarer entries are within the error bound, so each group emits at most `4 / share` entries.
    is_candidate = f"entry.item IS NOT NULL AND entry.count >= {share / 4} * _rows"
    # Store the row count in a null sentinel entry to avoid a second pass for the total.
    total_entry = "array(struct(NULL AS item, _rows AS count))"
    entries = f"concat(filter(top, entry -> {is_candidate}), {total_entry})"
    return (
        sketches.unpivot("_rows", list(columns), "column_name", "top")
        .selectExpr("column_name", f"inline({entries}) AS (value, count)")
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("approx_rows"))
        .withColumn(
            "total_rows", F.max("approx_rows").over(Window.partitionBy("column_name"))
        )
        .filter(f"value IS NOT NULL AND approx_rows >= {0.75 * share} * total_rows")
    )
