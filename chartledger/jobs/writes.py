"""Writes that enforce table constraints. Nothing is published if validation fails."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.model import Table
from chartledger.operators.constraints import find_new_orphans, key_violations
from chartledger.operators.grouping import union_all
from chartledger.sources.store import Part, Store
from chartledger.sources.tables import require_columns

# Maps each constraint name to a DataFrame with one row per violation.
Violations = Mapping[str, DataFrame]


class ConstraintError(ValueError):
    """A write violated constraints. Holds rows (`faults`) and counts (`violations`) for each."""

    def __init__(
        self, table: Table, violation_dfs: Violations, violations: Mapping[str, int]
    ):
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(violations.items())
        )
        super().__init__(f"write to {table.name} refused: {summary}")
        self.faults = violation_dfs
        self.violations = violations


def enforce_constraints(table: Table, violation_dfs: Violations) -> None:
    """Count all violations in one Spark action and raise `ConstraintError` if there are any."""
    if violation_dfs:
        names_df = union_all(
            df.select(F.lit(name).alias("name")) for name, df in violation_dfs.items()
        )
        if violations := dict(names_df.groupBy("name").count().collect()):
            raise ConstraintError(table, violation_dfs, violations)


def find_key_violations(table: Table, rows: DataFrame) -> Violations:
    """Return null and duplicate values of the table's primary key, if it has one."""
    return {"primary_key": key_violations(rows, table.key)} if table.key else {}


def find_rule_violations(table: Table, rows: DataFrame) -> Violations:
    """Return the rows that violate each of the table's check constraints."""
    return {
        name: rows.filter(f"NOT ({predicate})")
        for name, predicate in table.rules.items()
    }


def find_table_violations(table: Table, rows: DataFrame) -> Violations:
    """Return the primary key and check constraint violations in `rows`."""
    return {**find_key_violations(table, rows), **find_rule_violations(table, rows)}


def find_foreign_key_violations(
    before_df: DataFrame, after_df: DataFrame, current_df: DataFrame
) -> Violations:
    """Return patients who gain versions between history states but are not in `current_df`."""
    return {
        "parent_link": find_new_orphans(
            before_df, after_df, "patient_id", current_df, "id"
        )
    }


def stage_and_validate(store: Store, table: Table, rows: DataFrame) -> Part:
    """Stage `rows`, then validate the written files to avoid recomputing the DataFrame."""
    part = store.stage(table, rows)
    enforce_constraints(
        table, find_table_violations(table, store.read_parts(table, part))
    )
    return part


def replace_table(store: Store, table: Table, rows: DataFrame) -> None:
    """Overwrite the table with `rows`, creating it if it does not exist."""
    store.publish(replace={table: stage_and_validate(store, table, rows)})


def register_external_table(store: Store, table: Table, path: str) -> None:
    """Register existing Parquet files in place as the table's full contents."""
    require_columns(store.spark, path, table)
    part = store.adopt(path)
    enforce_constraints(
        table, find_table_violations(table, store.read_parts(table, part))
    )
    store.publish(replace={table: part})


def insert_rows(store: Store, table: Table, batch: DataFrame) -> None:
    """Append an untrusted batch, validating it first so an invalid batch is never written."""
    enforce_constraints(table, find_rule_violations(table, batch))
    enforce_constraints(
        table,
        find_key_violations(
            table, store.read(table).unionByName(batch.select(table.columns))
        ),
    )
    store.publish(append={table: store.stage(table, batch)})


def compact_table(store: Store, table: Table) -> None:
    """Compact the parts accumulated by appends into a single part."""
    if len(store.parts(table)) > 1:
        store.publish(replace={table: store.stage(table, store.read(table))})
