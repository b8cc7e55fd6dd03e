"""Upserts and change detection on immutable tables, used to compute the target's next state.

The key must be unique and non-null on both sides, so none of these joins can be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.text import changed_columns

IS_INSERT_OR_UPDATE = "change_type IN ('insert', 'update')"

DIGEST_BYTES = 16


def join_target_and_source(
    target: DataFrame, source: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Join target and source, returning `key`, `stored_<column>` and `source_<column>`."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            key, *[f"{name} AS {prefix}_{name}" for name in df.columns]
        )

    return prefix_columns(target, "stored").join(
        prefix_columns(source, "source"), key, how
    )


def merge(
    target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Upsert `source` into `target`: insert new keys and overwrite `update_cols` on matches.

    No rows are deleted. Source nulls overwrite target values like any other value.
    """
    return join_target_and_source(target, source, key).selectExpr(
        *_merged(target.columns, key, update_cols)
    )


def get_upsert_changes(
    target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Return only the rows that `merge` would insert or update, with their `change_type`."""
    changes = detect_changes(target, source, key, update_cols).filter(
        IS_INSERT_OR_UPDATE
    )
    return changes.selectExpr(*_merged(target.columns, key, update_cols), "change_type")


def detect_changes(
    target: DataFrame, source: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Preview a `merge` by adding `change_type` and `changed_columns` to the joined rows."""
    in_target = F.isnotnull(f"stored_{key}")
    in_source = F.isnotnull(f"source_{key}")
    changed_cols = F.when(
        in_target & in_source, changed_columns(compare_cols, "stored_", "source_")
    )
    change_type = (
        F.when(~in_target, "insert")
        .when(~in_source, "retained")
        .when(F.isnotnull("changed_columns"), "update")
        .otherwise("unchanged")
    )
    joined = join_target_and_source(target, source, key).withColumn(
        "changed_columns", changed_cols
    )
    return joined.withColumn("change_type", change_type)


def count_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return a single row with the number of keys added, removed or modified in any column.

    Keys and rows are shuffled as SHA-256 digests truncated to 128 bits, regardless of their width.
    """
    digests = _hash_columns([key]).alias(key), _hash_columns(before.columns).alias(
        "_row"
    )
    changes = detect_changes(
        before.select(*digests), after.select(*digests), key, ["_row"]
    )
    return changes.select(
        F.count_if(F.col("change_type") != "unchanged").alias("changed")
    )


def find_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source.join(target.select(key), key, "left_anti")


def collapse_batches(
    batches: DataFrame, key: str, batch_col: str, update_cols: Sequence[str]
) -> DataFrame:
    """Combine batches into one `merge` source, equivalent to merging them in `batch_col` order.

    `update_cols` come from a key's last batch and the other columns from its first, recorded in
    `last_batch` and `first_batch`. A backlog then requires only one rewrite of the target.
    """
    insert_only_cols = [
        name for name in batches.columns if name not in (key, batch_col, *update_cols)
    ]
    return (
        batches.groupBy(key)
        .agg(
            F.min_by(
                F.struct(F.col(batch_col).alias("first_batch"), *insert_only_cols),
                batch_col,
            ).alias("first"),
            F.max_by(
                F.struct(F.col(batch_col).alias("last_batch"), *update_cols), batch_col
            ).alias("last"),
        )
        .select(key, "first.*", "last.*")
    )


def _hash_columns(columns: Sequence[str]) -> Column:
    # JSON distinguishes nulls from empty strings and keeps column boundaries unambiguous.
    return F.substring(
        F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, DIGEST_BYTES
    )


def _merged(columns: Sequence[str], key: str, update_cols: Sequence[str]) -> list[str]:
    def build_merge_expr(name: str) -> str:
        use_source = (
            f"source_{key} IS NOT NULL"
            if name in update_cols
            else f"stored_{key} IS NULL"
        )
        return f"if({use_source}, source_{name}, stored_{name}) AS {name}"

    return [build_merge_expr(name) for name in columns]
