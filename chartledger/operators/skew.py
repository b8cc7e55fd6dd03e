"""Data skew mitigation: salting hot join keys and repartitioning small tables."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions.arrays import literal_array
from chartledger.operators.sketches import frequent_values
from chartledger.session import cached
from chartledger.sources.tables import CheckpointManager

# Keys below this share of rows are left to adaptive query execution (AQE), capping the hot key count.
MIN_HOT_KEY_SHARE = 0.0005

# Roughly ten thousand rows of Parquet, enough to justify a separate task.
SALT_BUCKET_BYTES = 2**19

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small table so that expensive work is not limited to one or two tasks.

    Large tables already have many input splits and are not shuffled.
    """
    num_partitions = min(
        get_shuffle_partitions(rows.sparkSession),
        _estimate_size_bytes(rows) // SALT_BUCKET_BYTES,
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and _is_broadcastable(rows)
        else rows
    )


@contextmanager
def gathered(rows: DataFrame, key: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield rows partitioned by `key` and cached for the context, along with the remaining rows.

    All windows over that key then share one shuffle. The remainder is not repartitioned: it holds
    hot keys, which would overload a task, or all rows of a small table. No key appears in both.
    """
    if _is_broadcastable(rows):
        yield rows.limit(0), rows
        return
    is_hot = F.array_contains(
        literal_array(list(detect_hot_keys(rows, [key])), "bigint"), F.xxhash64(key)
    )
    with cached(rows.filter(~is_hot).repartition(key)) as partitioned:
        # Spark only knows a cache's output partitioning once it is materialized.
        partitioned.count()
        yield partitioned, rows.filter(is_hot)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    skew_of: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, left semi or left anti equi-join, salting hot keys in `left`.

    A hot key's rows are salted by a hash of `spread_by`, and only that key's `right` rows are
    replicated to each salt bucket. AQE cannot handle this skew when `right` is aggregated on the
    join key, which is the usual case here. Unless `hot` is provided, hot keys are detected in
    `left`, or in `skew_of` if given: a cheaper DataFrame with a similar key distribution.
    """
    if _is_broadcastable(right):
        return left.join(right, list(on), how)
    if hot is None:
        hot = detect_hot_keys(left if skew_of is None else skew_of, on)
    left, right, salt_cols = _add_salt(left, right, on, hot, spread_by)
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, spread_by: tuple[str, str]
) -> DataFrame:
    """Perform an inner equi-join, salting hot keys on both sides as in `salted_join`."""
    if _is_broadcastable(right):
        return left.join(right, list(on))
    left_hot_keys = detect_hot_keys(left, on)
    right_hot_keys = detect_hot_keys(right, on)
    left, right, left_salt_cols = _add_salt(
        left, right, on, left_hot_keys, spread_by[0]
    )
    right, left, right_salt_cols = _add_salt(
        right, left, on, right_hot_keys, spread_by[1]
    )
    return left.join(right, [*on, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect keys that would fill half a shuffle partition, using a single-pass sketch."""
    spark = rows.sparkSession
    hashed = rows.select(F.xxhash64(*keys).alias("key_hash"))
    hot_keys = frequent_values(
        hashed, ["key_hash"], _get_hot_key_threshold(spark)
    ).collect()
    return _compute_salt_buckets(
        spark, {row.value: row.approx_rows / row.total_rows for row in hot_keys}
    )


def materialize_with_hot_keys(
    checkpoints: CheckpointManager,
    counts: DataFrame,
    keys: Sequence[str],
    total_rows: int,
) -> tuple[DataFrame, HotKeys]:
    """Materialize per-key `counts` and identify hot keys by their share of `total_rows`."""
    spark = counts.sparkSession
    is_hot = F.col("count") > max(total_rows * _get_hot_key_threshold(spark), 1)
    hot_key_counts = F.collect_list(F.when(is_hot, F.array(F.xxhash64(*keys), "count")))
    materialized, metrics = checkpoints.keep_observing(
        counts, hot=F.to_json(hot_key_counts)
    )
    return materialized, _compute_salt_buckets(
        spark, {key: count / total_rows for key, count in json.loads(metrics["hot"])}
    )


def _get_hot_key_threshold(spark: SparkSession) -> float:
    return max(0.5 / get_shuffle_partitions(spark), MIN_HOT_KEY_SHARE)


def _compute_salt_buckets(spark: SparkSession, shares: Mapping[int, float]) -> HotKeys:
    """Convert per-key row shares to salt bucket counts, at a quarter of a partition per bucket."""
    total_buckets = 4 * get_shuffle_partitions(spark)
    return {key: math.ceil(total_buckets * share) for key, share in shares.items()}


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    on: Sequence[str],
    hot: HotKeys,
    spread_by: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides, salted if there are hot keys, and the names of any added columns."""
    if not hot:
        return skewed, replicated, []
    salt_col = f"_salt_of_{spread_by}"
    hot_key_index = F.array_position(
        literal_array(list(hot), "bigint"), F.xxhash64(*on)
    )
    num_buckets = F.get(
        literal_array([1, *hot.values()], "int"), hot_key_index.cast("int")
    )
    return (
        skewed.withColumn(salt_col, F.pmod(F.hash(spread_by), num_buckets)),
        replicated.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
        [salt_col],
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether `rows` fits Spark's auto-broadcast threshold, so a join needs no shuffle."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
