"""Load the marts from typed visit records."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartledger.functions.patients import patient_key
from chartledger.jobs.control import Strategies, read_strategies
from chartledger.jobs.writes import (
    enforce_constraints,
    find_table_violations,
    find_foreign_key_violations,
    stage_and_validate,
)
from chartledger.model import (
    CURRENT,
    DATE,
    IMMUTABLE_COLUMNS,
    HISTORY,
    MARTS,
    MERGE,
    RAW,
    STRING,
    TRACKED_COLUMNS,
    Table,
)
from chartledger.operators.keyed_loads import find_new_rows, get_upsert_changes
from chartledger.operators.skew import gathered
from chartledger.plans import marts
from chartledger.plans.audits import find_orphaned_versions
from chartledger.session import run_concurrently
from chartledger.sources.store import EMPTY_PART, TableState, Part, Store
from chartledger.sources.tables import materialize

log = logging.getLogger(__name__)

# Post-images of the rows inserted or updated by merges. Their files are shared with the mart.
CHANGES = {
    mart: mart.extended(f"{mart.name}_changes", change_type=STRING, snapshot_date=DATE)
    for mart in MARTS
}


@dataclass(frozen=True)
class StagedMart:
    """The `parts` of a mart's next state and, for a merge, the part containing its `changes`."""

    parts: Sequence[Part]
    changes: Part | None = None


@dataclass(frozen=True)
class MartReport:
    """Summary of a mart load. The net change excludes updates and can be negative."""

    table_name: str
    strategy: str
    rows_before: int
    rows_after: int

    @property
    def net_change(self) -> int:
        return self.rows_after - self.rows_before


def transform(store: Store) -> dict[Table, MartReport]:
    """Load both marts from the raw table using the strategies in the control table."""
    return load_marts(store, build_mart_sources(store.read(RAW)))


def build_mart_sources(
    raw: DataFrame, per: Sequence[str] = ()
) -> dict[Table, DataFrame]:
    """Build each mart's source DataFrame from `raw`, separately for each `per` group if given."""
    return {
        CURRENT: marts.current_rows(raw, per=per),
        HISTORY: marts.versions(raw, per=per),
    }


@contextmanager
def shared_sources(raw: DataFrame) -> Iterator[dict[Table, DataFrame]]:
    """Yield mart sources, valid within the context, that share one shuffle except for hot keys."""
    records_df = raw.filter(marts.MART_FILTERS[CURRENT]).select(
        *marts.RAW_ORDER, *marts.MART_FIELDS
    )
    with gathered(records_df, "insurance_number") as (partitioned_df, skewed_df):
        # Including the insurance number in every window's partition keys avoids further shuffles.
        keyed_df = partitioned_df.withColumn("_number", F.col("insurance_number"))
        partitioned_sources = build_mart_sources(keyed_df, per=["_number"])
        skewed_sources = build_mart_sources(skewed_df)
        yield {
            mart: partitioned_sources[mart]
            .drop("_number")
            .unionByName(skewed_sources[mart])
            for mart in MARTS
        }


def update_mart_sources(
    previous_sources: Mapping[Table, DataFrame],
    raw: DataFrame,
    changed_patients_df: DataFrame,
) -> dict[Table, DataFrame]:
    """Update `previous_sources` from a raw table that changed only for `changed_patients_df`.

    Other patients' rows are reused without a shuffle. The `patient_id` column of
    `changed_patients_df` is broadcast, so the caller must bound its size.
    """
    changed_ids_df = F.broadcast(
        changed_patients_df.select(F.col("patient_id").alias("_touched"))
    )
    records_df = raw.join(
        changed_ids_df,
        patient_key("insurance_number") == F.col("_touched"),
        "left_semi",
    )
    rebuilt_sources = build_mart_sources(records_df)
    join_keys = {CURRENT: "id", HISTORY: "patient_id"}

    def get_unchanged_rows(mart: Table) -> DataFrame:
        return previous_sources[mart].join(
            changed_ids_df, F.col(join_keys[mart]) == F.col("_touched"), "left_anti"
        )

    return {
        mart: get_unchanged_rows(mart).unionByName(rebuilt_sources[mart])
        for mart in MARTS
    }


def load_marts(
    store: Store, sources: Mapping[Table, DataFrame]
) -> dict[Table, MartReport]:
    """Stage the current mart, then the history, and publish both atomically.

    If `StrategyError` or `ConstraintError` is raised, neither mart changes.
    """
    strategies = read_strategies(store)
    counts_before = {mart: store.count(mart) for mart in MARTS}
    target_parts = {
        mart: store.settled_parts(mart) for mart in get_marts_to_merge(strategies)
    }
    staged_current = stage_mart(
        store, CURRENT, sources[CURRENT], target_parts.get(CURRENT)
    )
    parents = store.read_parts(CURRENT, *staged_current.parts)
    staged_history = stage_mart(
        store, HISTORY, sources[HISTORY], target_parts.get(HISTORY), parents
    )
    store.publish(
        replace={
            CURRENT: TableState(staged_current.parts),
            HISTORY: TableState(staged_history.parts),
        }
    )

    reports = {
        mart: MartReport(
            mart.name, strategies[mart], counts_before[mart], store.count(mart)
        )
        for mart in MARTS
    }
    for report in reports.values():
        log.info("%s, net change %+d", report, report.net_change)
    return reports


def get_marts_to_merge(strategies: Strategies) -> list[Table]:
    """Return the marts to merge into; the others are overwritten.

    Rebuilding the current mart can drop patients, so it also discards the stored history,
    regardless of the history's own strategy.
    """
    return [mart for mart in MARTS if strategies[CURRENT] == strategies[mart] == MERGE]


def stage_mart(
    store: Store,
    mart: Table,
    source_df: DataFrame,
    target_parts: Sequence[Part] | None,
    parents: DataFrame | None = None,
    *,
    update: Sequence[str] | None = None,
    day: date | None = None,
) -> StagedMart:
    """Stage and validate a merge of `source_df` into `target_parts`, or an overwrite if None.

    A merge writes the changed rows with `day` as their snapshot date. Unchanged rows are rewritten
    only if there are updates, so an insert-only merge is an append and a no-op merge keeps the
    existing files. If `parents` is given, each new version must reference a patient in it.
    """
    target_df = store.read_parts(mart, *(target_parts or []))

    def check_constraints(df: DataFrame) -> None:
        fk_violations = (
            {}
            if parents is None
            else find_foreign_key_violations(target_df, df, parents)
        )
        enforce_constraints(mart, {**find_table_violations(mart, df), **fk_violations})

    if target_parts is None:
        part = store.stage(mart, source_df)
        check_constraints(store.read_parts(mart, part))
        return StagedMart([part])

    observation = Observation()
    update_count = F.expr("count_if(change_type = 'update') AS updates")
    changes_df = get_upsert_changes(
        target_df, source_df, mart.key, update or marts.MERGED_COLUMNS[mart]
    )
    dated_changes_df = changes_df.withColumn("snapshot_date", F.lit(day).cast("date"))
    changes_part = store.stage(
        CHANGES[mart], dated_changes_df.observe(observation, update_count)
    )
    if not changes_part.rows:
        return StagedMart(target_parts, changes_part)

    def read_changes(change_type: str) -> DataFrame:
        df = store.read_parts(CHANGES[mart], changes_part)
        return df.filter(F.col("change_type") == change_type).select(mart.columns)

    def stage_unchanged() -> Sequence[Part]:
        if not observation.get["updates"]:
            return target_parts
        return [
            store.stage(
                mart, find_new_rows(read_changes("update"), target_df, mart.key)
            )
        ]

    # Updates preserve primary keys, foreign keys and start dates, so validate during the rewrite.
    unchanged_parts, _ = run_concurrently(
        store.spark,
        stage_unchanged,
        lambda: check_constraints(target_df.union(read_changes("insert"))),
    )
    return StagedMart([*unchanged_parts, changes_part], changes_part)


def rebuild_current(store: Store, raw: DataFrame) -> None:
    """Overwrite the current mart and truncate the dependent history."""
    current_part = stage_and_validate(store, CURRENT, marts.current_rows(raw))
    store.publish(replace={CURRENT: current_part, HISTORY: EMPTY_PART})


def rebuild_history(
    store: Store, raw: DataFrame, parents: DataFrame | None = None
) -> None:
    """Overwrite the history. Every version must reference a patient in `parents`, if given."""
    _publish(
        store, HISTORY, stage_mart(store, HISTORY, marts.versions(raw), None, parents)
    )


def merge_current(
    store: Store, raw: DataFrame, update: Sequence[str] = TRACKED_COLUMNS
) -> None:
    """Insert new patients and update the tracked columns of existing ones."""
    source_df = marts.current_rows(raw)
    target_parts = store.settled_parts(CURRENT)
    _publish(
        store,
        CURRENT,
        stage_mart(store, CURRENT, source_df, target_parts, update=update),
    )


def merge_history(
    store: Store, raw: DataFrame, parents: DataFrame | None = None
) -> None:
    """Insert new versions and update existing end dates. `raw` should be a full snapshot."""
    source_df = marts.versions(raw)
    target_parts = store.settled_parts(HISTORY)
    _publish(
        store, HISTORY, stage_mart(store, HISTORY, source_df, target_parts, parents)
    )


def upsert_current(store: Store, raw: DataFrame) -> None:
    """Upsert into the current mart, also overwriting birth date and gender."""
    merge_current(store, raw, TRACKED_COLUMNS + IMMUTABLE_COLUMNS)


def merge_delta_history(
    store: Store, raw: DataFrame, parents: DataFrame | None = None
) -> None:
    """Merge a possibly partial export, keeping its patients' validity intervals consistent."""
    history_df = store.read(HISTORY)
    part = stage_and_validate(store, HISTORY, marts.merge_delta(history_df, raw))
    if parents is not None:
        enforce_constraints(
            HISTORY,
            find_foreign_key_violations(
                history_df, store.read_parts(HISTORY, part), parents
            ),
        )
    store.publish(replace={HISTORY: part})


def append_new_versions(store: Store, raw: DataFrame) -> DataFrame:
    """Append and return the versions missing from the history, without rewriting existing rows."""
    new_versions_df = find_new_rows(store.read(HISTORY), marts.versions(raw), "id")
    part = stage_and_validate(store, HISTORY, new_versions_df)
    store.publish(append={HISTORY: part})
    return store.read_parts(HISTORY, part)


def append_linked_versions(store: Store, raw: DataFrame) -> DataFrame:
    """Run `append_new_versions`, or raise `ConstraintError` if any version would be orphaned."""
    orphans_df = find_orphaned_versions(store.read(CURRENT), store.read(HISTORY), raw)
    enforce_constraints(HISTORY, {"parent_link": materialize(orphans_df)})
    return append_new_versions(store, raw)


def _publish(store: Store, mart: Table, staged: StagedMart) -> None:
    store.publish(replace={mart: TableState(staged.parts)})
