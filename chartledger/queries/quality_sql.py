"""DuckDB SQL equivalents of the queries in `quality`."""

from collections.abc import Iterable

from chartledger.model import CURRENT, FIELDS, HISTORY, MARTS, RAW
from chartledger.queries.snapshots_sql import INGESTED_SNAPSHOTS
from chartledger.queries.terms_sql import (
    RAW_VERSIONS,
    SNAPSHOT_CURRENT,
    SNAPSHOT_VERSIONS,
    SNAPSHOTS,
    expand_template,
    valid_email,
)


def _unpivot_sql(
    asset: str, source: str, columns: Iterable[str], date_expr: str, key: str = "id"
) -> str:
    """Build SQL that unpivots a table to one row per record and column, with values as text."""
    return f"""
        SELECT {date_expr} AS snapshot_date, '{asset}' AS asset, {key}::VARCHAR AS record_id,
            unnest([{expand_template("'#'", columns)}]) AS column_name,
            unnest([{expand_template("#::VARCHAR", columns)}]) AS value
        FROM {source}"""


def _rule_failures_sql(unpivot_queries: Iterable[str]) -> str:
    """Build SQL that pairs each rule with the values that violate it."""
    return f"""(
        FROM quality_rules JOIN ({" UNION ALL ".join(unpivot_queries)}) USING (asset, column_name)
        QUALIFY CASE test_name
            WHEN 'not_null' THEN value IS NULL
            WHEN 'unique' THEN count(value) OVER (PARTITION BY snapshot_date, rule_id, value) > 1
            WHEN 'accepted_values'
                THEN value IS NOT NULL AND list_contains(accepted_values, value) IS NOT TRUE
            WHEN 'valid_email' THEN value IS NOT NULL AND NOT {valid_email("value")} END)"""


def _rule_results_sql(snapshot_dates: str, unpivot_queries: Iterable[str]) -> str:
    """Build SQL that counts violations per snapshot date and rule."""
    known_columns = [
        f"{table.name}.{name}" for table in (RAW, *MARTS) for name in table.columns
    ]
    return f"""(
        SELECT d.snapshot_date, r.rule_id, r.asset, r.column_name, r.test_name,
            CASE WHEN r.asset || '.' || r.column_name NOT IN ({expand_template("'#'", known_columns)}) THEN -1
                WHEN r.test_name = 'unique' THEN count(DISTINCT f.value)
                WHEN r.test_name IN ('not_null', 'accepted_values', 'valid_email')
                    THEN count(f.rule_id)
                ELSE -1 END AS violations,
            violations = 0 AS passed
        FROM {snapshot_dates} d CROSS JOIN quality_rules r LEFT JOIN {_rule_failures_sql(unpivot_queries)} f
            ON f.rule_id = r.rule_id AND f.snapshot_date = d.snapshot_date
        GROUP BY 1, 2, 3, 4, 5)"""


_UTC_TIMESTAMP_COLUMNS = expand_template(
    "make_timestamp(epoch_us(#)) AS #", ["created_at", "updated_at"]
)
_STORED_CELLS = [
    _unpivot_sql(
        RAW.name,
        f"(SELECT * REPLACE ({_UTC_TIMESTAMP_COLUMNS}) FROM patient_raw)",
        RAW.columns,
        "0",
    ),
    *(_unpivot_sql(mart.name, mart.name, mart.columns, "0") for mart in MARTS),
]

_SNAPSHOTS_WITH_TIMESTAMPS = (
    f"(SELECT *, now() AS created_at, now() AS updated_at FROM ({INGESTED_SNAPSHOTS}))"
)
_SNAPSHOT_CELLS = [
    _unpivot_sql(table.name, source, table.columns, "snapshot_date")
    for table, source in (
        (RAW, _SNAPSHOTS_WITH_TIMESTAMPS),
        (CURRENT, SNAPSHOT_CURRENT),
        (HISTORY, SNAPSHOT_VERSIONS),
    )
]
_FEED_CELLS = [
    _unpivot_sql(RAW.name, "patient_feed", FIELDS, "snapshot_date", "row_id")
]

SUITE_RESULTS = f"""
    SELECT * EXCLUDE (snapshot_date)
    FROM {_rule_results_sql("(SELECT 0 AS snapshot_date)", _STORED_CELLS)}"""

QUALITY_GATE_RESULT = f"""
    SELECT count(*) FILTER (passed) AS rules_passed, count(*) FILTER (NOT passed) AS rules_failed,
        string_agg(asset || '.' || column_name || ':' || test_name, ',' ORDER BY rule_id)
            FILTER (NOT passed) AS failed_rules,
        (rules_failed > 0)::INT AS exit_code
    FROM ({SUITE_RESULTS})"""

FAILING_ROWS = f"""
    SELECT rule_id, asset, column_name, test_name, record_id, value AS failing_value
    FROM {_rule_failures_sql(_STORED_CELLS)}"""

PREFLIGHT_RESULTS = f"""
    SELECT * EXCLUDE (asset) FROM {_rule_results_sql(SNAPSHOTS, _FEED_CELLS)}
    WHERE asset = 'patient_raw' AND column_name IN ({expand_template("'#'", FIELDS)})"""

QUALITY_TREND = f"""
    SELECT *, violations - lag(violations) OVER (PARTITION BY rule_id ORDER BY snapshot_date)
        AS violations_change
    FROM {_rule_results_sql(SNAPSHOTS, _SNAPSHOT_CELLS)}"""

KEY_VIOLATIONS = """
    SELECT md5(insurance_number || strftime(last_visit_date, '%Y-%m-%d')) AS id,
        if(min(insurance_number || last_visit_date) IS NULL, 'null_key', 'repeated_key') AS problem,
        count(*) AS row_count, min(r.id) AS first_raw_id
    FROM patient_raw r GROUP BY 1 HAVING row_count > 1 OR problem = 'null_key'"""

ORPHANS = f"""
    SELECT * FROM (
        SELECT id, patient_id, valid_from, 'stored' AS origin FROM patient_history
        UNION ALL SELECT id, patient_id, valid_from, 'new' FROM {RAW_VERSIONS}
        WHERE id NOT IN (SELECT id FROM patient_history))
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient_current)"""

ROW_RULE_VIOLATIONS = """
    SELECT *, violations = 0 AS write_allowed FROM (
        SELECT 'valid_from_not_null' AS constraint_name, count(*) AS rows_checked,
            count(*) - count(last_visit_date) AS violations
        FROM patient_raw
        UNION ALL SELECT 'strategy_known', count(*),
            count(*) FILTER (strategy NOT IN ('merge', 'truncate_insert'))
        FROM load_control)"""
