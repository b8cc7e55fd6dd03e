"""Store setup and the control table that holds each mart's load strategy."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.model import (
    CONTROL,
    MARTS,
    REGISTRY_TABLES,
    STRATEGIES,
    TRUNCATE_INSERT,
    Table,
)
from chartledger.sources.store import EMPTY_PART, Store
from chartledger.sources.tables import create_small_df

DEFAULT_STRATEGY = TRUNCATE_INSERT

Strategies = Mapping[Table, str]


class StrategyError(ValueError):
    """Raised when a mart's load strategy is missing or unknown."""


def set_up(store: Store) -> None:
    """Create missing tables and add default strategies. Idempotent."""
    existing_names = store.table_names()
    if missing_tables := [
        table for table in REGISTRY_TABLES if table.name not in existing_names
    ]:
        store.publish(replace=dict.fromkeys(missing_tables, EMPTY_PART))
    add_default_strategies(store)


def add_default_strategies(store: Store) -> None:
    """Insert the default strategy for each mart without an entry, preserving existing entries."""
    strategies = stored_strategies(store)
    if defaults := {mart: DEFAULT_STRATEGY for mart in MARTS if mart not in strategies}:
        store.publish(
            append={CONTROL: store.stage(CONTROL, _build_control_rows(store, defaults))}
        )


def set_strategies(store: Store, strategies: Strategies) -> None:
    """Validate the given load strategies and upsert them into the control table."""
    for mart, strategy in strategies.items():
        _validate_strategy(mart, strategy)
    is_changed = F.col("table_name").isin([mart.name for mart in strategies])
    control_df = (
        store.read(CONTROL)
        .filter(~is_changed)
        .union(_build_control_rows(store, strategies))
    )
    store.publish(replace={CONTROL: store.stage(CONTROL, control_df)})


def stored_strategies(store: Store) -> dict[Table, str | None]:
    """Return the stored strategy for each mart that has an entry, without validating it."""
    marts_by_name = {mart.name: mart for mart in MARTS}
    rows = (
        store.read(CONTROL)
        .filter(F.col("table_name").isin(list(marts_by_name)))
        .collect()
    )
    return {marts_by_name[row.table_name]: row.strategy for row in rows}


def read_strategies(store: Store) -> Strategies:
    """Return both marts' strategies. Raises `StrategyError` if either is missing or unknown."""
    strategies = stored_strategies(store)
    for mart in MARTS:
        _validate_strategy(mart, strategies.get(mart))
    return strategies


def _validate_strategy(mart: Table, strategy: str | None) -> None:
    if strategy not in STRATEGIES:
        raise StrategyError(
            f"the strategy of {mart.name} is {strategy!r}, not one of {STRATEGIES}"
        )


def _build_control_rows(store: Store, strategies: Strategies) -> DataFrame:
    now = datetime.now(UTC)
    rows = [(mart.name, strategy, now) for mart, strategy in strategies.items()]
    return create_small_df(store.spark, rows, CONTROL.schema)
