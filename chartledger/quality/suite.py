"""Run data quality rules.

All row-level checks on a table share one scan, and all uniqueness checks share one pre-aggregated
shuffle, so the cost scales with the number of tables rather than the number of rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions.arrays import literal_array
from chartledger.functions.dates import to_utc_ntz
from chartledger.functions.text import is_email, null_if_empty
from chartledger.operators.constraints import find_duplicate_keys
from chartledger.operators.grouping import union_all
from chartledger.operators.skew import salted_join
from chartledger.quality.spec import Rule
from chartledger.sources.tables import create_small_df

Assets = Mapping[str, DataFrame]

# Maps each row-level test to its failure predicate. Register new tests here.
ROW_TESTS: dict[str, Callable[[Column, Rule], Column]] = {
    "not_null": lambda value, rule: value.isNull(),
    "accepted_values": lambda value, rule: (
        value.isNotNull() & ~value.cast("string").isin(list(rule.accepted_values))
    ),
    "valid_email": lambda value, rule: value.isNotNull()
    & ~is_email(value.cast("string")),
}
UNIQUE = "unique"

# Violation count reported for a rule whose test, table or column does not exist.
NOT_RUNNABLE_SENTINEL = -1

RULE_COLUMNS = ("rule_id", "asset", "column_name", "test_name")


def run_rules(
    spark: SparkSession,
    rules: Sequence[Rule],
    assets: Assets,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per rule with its `violations` count and `passed` flag.

    If `groups_df` is given, evaluate the rules separately for each group it lists. Its columns
    are the grouping keys and must exist in every asset.
    """
    assets = {name: _normalize_timestamps_to_utc(df) for name, df in assets.items()}
    group_cols = [] if groups_df is None else groups_df.columns
    runnable_rules = [
        rule
        for rule in rules
        if _can_run(rule, assets) and rule.column_name not in group_cols
    ]
    rules_df = _build_rules_df(spark, rules, runnable_rules)
    if groups_df is None:
        result_keys_df = rules_df.select("rule_id")
    else:
        result_keys_df = groups_df.withColumn("rule_id", F.explode(_ids(rules)))

    count_dfs = [
        result_keys_df.withColumn("violations", F.lit(0)),
        *_count_violations(runnable_rules, assets, group_cols),
    ]
    return (
        union_all(count_dfs)
        .groupBy(*group_cols, "rule_id")
        .agg(F.sum("violations").alias("found"))
        .join(F.broadcast(rules_df), "rule_id")
        .selectExpr(
            *group_cols,
            *RULE_COLUMNS,
            f"if(runnable, found, {NOT_RUNNABLE_SENTINEL}) AS violations",
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def find_failing_rows(
    spark: SparkSession, rules: Sequence[Rule], assets: Assets
) -> DataFrame:
    """Return one row per rule and failing record, with the record's `id` and value as strings."""
    assets = {name: _normalize_timestamps_to_utc(df) for name, df in assets.items()}
    runnable_rules = [rule for rule in rules if _can_run(rule, assets)]
    rules_df = _build_rules_df(spark, rules, runnable_rules)
    record_id = F.col("id").cast("string").alias("record_id")

    schema = "record_id string, rule_id long, value string"
    failure_dfs = [create_small_df(spark, [], schema)]
    for df, row_rules in _group_row_rules_by_asset(runnable_rules, assets):
        failure_flags = F.array(*map(_violates_rule, row_rules))
        values = F.array(*map(_text, row_rules))
        rule_results = F.inline(F.arrays_zip(_ids(row_rules), failure_flags, values))
        results_df = df.select(
            record_id, rule_results.alias("rule_id", "fails", "value")
        )
        failure_dfs.append(results_df.filter("fails").drop("fails"))
    if value_dfs := _select_uniqueness_values(runnable_rules, assets, record_id):
        values_df = union_all(value_dfs)
        join_keys = ["rule_id", "value"]
        duplicates_df = find_duplicate_keys(values_df, join_keys)
        failure_dfs.append(
            salted_join(
                values_df, duplicates_df, join_keys, "left_semi", spread_by="record_id"
            )
        )

    report_df = union_all(failure_dfs).join(F.broadcast(rules_df), "rule_id")
    return report_df.selectExpr(*RULE_COLUMNS, "record_id", "value AS failing_value")


def verdict(results_df: DataFrame) -> DataFrame:
    """Summarize `run_rules` results in one row, with an `exit_code` for a scheduler or build."""
    label = F.format_string("%s.%s:%s", "asset", "column_name", "test_name").alias(
        "label"
    )
    failed_rules = F.sort_array(
        F.collect_list(F.when(~F.col("passed"), F.struct("rule_id", label)))
    )
    return results_df.agg(
        F.expr("count_if(passed) AS rules_passed"),
        F.expr("count_if(NOT passed) AS rules_failed"),
        null_if_empty(F.array_join(failed_rules["label"], ",")).alias("failed_rules"),
    ).withColumn("exit_code", F.expr("int(rules_failed > 0)"))


def _can_run(rule: Rule, assets: Assets) -> bool:
    is_known_test = rule.test_name == UNIQUE or rule.test_name in ROW_TESTS
    return (
        is_known_test
        and rule.asset in assets
        and rule.column_name in assets[rule.asset].columns
    )


def _build_rules_df(
    spark: SparkSession, rules: Sequence[Rule], runnable_rules: Sequence[Rule]
) -> DataFrame:
    runnable_set = set(runnable_rules)
    return create_small_df(
        spark,
        [
            (r.rule_id, r.asset, r.column_name, r.test_name, r in runnable_set)
            for r in rules
        ],
        "rule_id long, asset string, column_name string, test_name string, runnable boolean",
    )


def _count_violations(
    rules: Sequence[Rule], assets: Assets, group_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield DataFrames of partial `violations` counts, to be summed by group and `rule_id`."""
    for df, row_rules in _group_row_rules_by_asset(rules, assets):
        counts = F.array(*[F.count_if(_violates_rule(rule)) for rule in row_rules])
        totals_df = df.groupBy(*group_cols).agg(
            F.arrays_zip(_ids(row_rules), counts).alias("per_rule")
        )
        yield totals_df.select(
            *group_cols, F.inline("per_rule").alias("rule_id", "violations")
        )
    if value_dfs := _select_uniqueness_values(rules, assets, *group_cols):
        duplicates_df = find_duplicate_keys(
            union_all(value_dfs), [*group_cols, "rule_id", "value"]
        )
        yield duplicates_df.select(*group_cols, "rule_id", F.lit(1).alias("violations"))


def _group_row_rules_by_asset(
    rules: Sequence[Rule], assets: Assets
) -> Iterator[tuple[DataFrame, list[Rule]]]:
    for name, df in assets.items():
        if row_rules := [
            rule for rule in rules if rule.asset == name and rule.test_name in ROW_TESTS
        ]:
            yield df, row_rules


def _select_uniqueness_values(
    rules: Sequence[Rule], assets: Assets, *passthrough_cols: Column | str
) -> list[DataFrame]:
    return [
        assets[rule.asset]
        .select(
            *passthrough_cols,
            F.expr(f"{rule.rule_id:d}L AS rule_id"),
            _text(rule).alias("value"),
        )
        .filter("value IS NOT NULL")
        for rule in rules
        if rule.test_name == UNIQUE
    ]


def _normalize_timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert timestamps to UTC so string casts do not depend on the session time zone."""
    utc_cols = {
        name: to_utc_ntz(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    return df.withColumns(utc_cols)


def _violates_rule(rule: Rule) -> Column:
    return ROW_TESTS[rule.test_name](F.col(rule.column_name), rule)


def _text(rule: Rule) -> Column:
    return F.expr(f"string(`{rule.column_name}`)")


def _ids(rules: Sequence[Rule]) -> Column:
    return literal_array([rule.rule_id for rule in rules], "bigint")
