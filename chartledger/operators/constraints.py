"""Database-style constraint checks, implemented as queries because Parquet enforces none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.operators.skew import salted_join


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count`. Null is treated as a regular value."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def key_violations(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return null and duplicate primary keys, with `problem`, `row_count` and any `extra_aggs`."""
    problem = F.when(F.isnull(key), "null_key").when(F.count("*") > 1, "repeated_key")
    aggs = [problem.alias("problem"), F.count("*").alias("row_count"), *extra_aggs]
    return df.groupBy(key).agg(*aggs).filter("problem IS NOT NULL")


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return `rows_checked` and `violations` per named SQL predicate. Null passes, as in SQL."""
    counts = [
        F.struct(
            F.lit(name).alias("constraint_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(~F.expr(predicate)).alias("violations"),
        )
        for name, predicate in rules.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return children whose non-null `foreign_key` has no parent. Both tables are keyed by `key`."""
    non_null_children = children.filter(F.isnotnull(foreign_key))
    parent_keys = parents.select(F.col(key).alias(foreign_key))
    return salted_join(
        non_null_children, parent_keys, [foreign_key], "left_anti", spread_by=key
    ).select(children.columns)


def find_new_orphans(
    before: DataFrame, after: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return missing parent keys whose child count grew in a load, with the increase as `added`.

    Existing orphans are ignored, so old violations do not block new loads. This takes a single
    pre-aggregated shuffle on the foreign key, regardless of how many children a parent has.
    """
    deltas = (
        after.selectExpr(foreign_key, "1 AS added", "false AS has_parent")
        .union(before.selectExpr(foreign_key, "-1", "false"))
        .union(parents.selectExpr(key, "0", "true"))
    )
    totals = deltas.groupBy(foreign_key).agg(
        F.sum("added").alias("added"), F.bool_or("has_parent").alias("has_parent")
    )
    return totals.filter(
        f"{foreign_key} IS NOT NULL AND added > 0 AND NOT has_parent"
    ).drop("has_parent")
