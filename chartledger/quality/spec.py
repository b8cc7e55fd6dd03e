"""Load a data quality spec from a table or YAML as a list of rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from typing import Any

import yaml
from pyspark.sql import DataFrame

# Specs are handwritten and compiled into the query plan, so exceeding this suggests a bad input.
MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """A single test on one column of a table (an asset, in spec terminology)."""

    rule_id: int
    asset: str
    column_name: str
    test_name: str
    accepted_values: tuple[str, ...] = ()


def load_rules_from_table(spec: DataFrame) -> list[Rule]:
    """Load rules from a `quality_rules` table, ordered by `rule_id`."""
    rows = spec.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"a quality spec may have at most {MAX_RULES} rules")
    return [
        Rule(
            row.rule_id,
            row.asset,
            row.column_name,
            row.test_name,
            _parse_values(row.accepted_values),
        )
        for row in sorted(rows, key=lambda row: row.rule_id)
    ]


def load_rules_from_yaml(text: str) -> list[Rule]:
    """Load rules from a YAML document of assets, columns and tests, numbered in declaration order.

    A test is either a name or a mapping from a name to a list of values. Values are loaded as
    strings, so `no` and `007` are not coerced to a boolean or an integer.
    """
    document = yaml.load(text, Loader=yaml.BaseLoader) or {}
    return [
        Rule(rule_id, *test)
        for rule_id, test in enumerate(_iter_declared_tests(document), start=1)
    ]


def load_bundled_rules() -> list[Rule]:
    """Load the library's bundled rules for the raw table and both marts."""
    return load_rules_from_yaml(
        files(__package__).joinpath("registry.yaml").read_text("utf-8")
    )


def _iter_declared_tests(document: dict) -> Iterator[tuple]:
    for asset in document.get("assets") or []:
        for column in asset.get("columns") or []:
            for test in column.get("tests") or []:
                yield asset["name"], column["name"], *_parse_test(test)


def _parse_test(test: Any) -> tuple[str, tuple[str, ...]]:
    match list(test.items()) if isinstance(test, dict) else test:
        case str(name):
            return name, ()
        case [tuple((name, values)), *_]:
            return name, _parse_values(values)
    raise ValueError(
        f"a test must be a name or a mapping from a name to values, not {test!r}"
    )


def _parse_values(values: Any) -> tuple[str, ...]:
    value_list = values if isinstance(values, list) else [values or None]
    return tuple(value for value in value_list if isinstance(value, str))
