"""Deduplication, rollup and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by `order_by` descending with nulls last.

    Spark plans this as a partial `WindowGroupLimit` before the shuffle: each input task emits one
    row per key, so hot keys are reduced map-side. Unlike `max_by` over a struct, it also allows
    unused columns to be pruned from the scan.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(name) for name in order_by]
    )
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def rollup_with_depth(
    df: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by every prefix of `columns`, with the prefix length as `depth`.

    Unlike a plain rollup, this returns the grand total (depth 0) even for empty input.
    """
    depth = (len(columns) - F.bit_count(F.grouping_id())).alias("depth")
    levels = df.rollup(*columns).agg(depth, *aggs).withColumn("_has_rows", F.lit(True))
    fallback_total = df.limit(0).agg(F.lit(0).alias("depth"), *aggs)
    combined = levels.unionByName(fallback_total, allowMissingColumns=True)
    deduped = latest_per_key(combined, ["depth", *columns], ["_has_rows"])
    return deduped.select("depth", *columns, *fallback_total.columns[1:])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
