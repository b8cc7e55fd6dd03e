"""DuckDB reference SQL for the `feed` queries."""

from chartledger.model import CATEGORICAL_FIELDS, FIELDS
from chartledger.queries.terms_sql import (
    ACCEPTED_FEED,
    CSV_HEADERS,
    CSV_RECORDS,
    REJECT_REASON_COUNTS,
    SNAPSHOTS,
    TYPED_FEED,
    clean_string_sql,
    changed_columns_sql,
    expand_template,
    validated_records_sql,
)

SCANNED_RECORDS = f"SELECT * FROM {CSV_RECORDS}"

HEADER_AUDIT = f"""
    SELECT file_id, file_name, len(header)::INT AS header_columns,
        nullif(array_to_string([name FOR name IN fields IF name NOT IN header], ','), '')
            AS missing_columns,
        nullif(array_to_string([name FOR name IN header IF name NOT IN fields AND name <> ''], ','),
            '') AS extra_columns,
        readable, readable AND [name FOR name IN header IF name IN fields] <> fields AS reordered
    FROM (SELECT *, [{expand_template("'#'", FIELDS)}] AS fields FROM {CSV_HEADERS})"""

CLEANED_FEED = f"""
    SELECT * EXCLUDE (snapshot_date, received_at, accepted) FROM {validated_records_sql("patient_feed")}"""

INGEST_SUMMARY = f"""
    SELECT snapshot_date, count(*) AS rows_read, count(*) FILTER (accepted) AS rows_inserted,
        count(*) FILTER (NOT accepted) AS rows_rejected, {REJECT_REASON_COUNTS},
        count(*) FILTER (accepted AND insurance_number IS NULL) AS keyless_rows,
        count(*) FILTER (accepted AND NOT visit_date_valid) AS undated_rows
    FROM {TYPED_FEED} GROUP BY 1"""

_UNPIVOT_TEMPLATE = (
    "SELECT snapshot_date, '#' AS column_name, # AS given FROM patient_feed"
)

COLUMN_PROFILE = f"""
    WITH cells AS (
        SELECT *, {clean_string_sql("given")} AS value FROM ({expand_template(_UNPIVOT_TEMPLATE, FIELDS, " UNION ALL ")})),
    commonest AS (
        SELECT snapshot_date, column_name, value AS top_value, count(*) AS top_rows
        FROM cells WHERE value IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY 1 = row_number() OVER (
            PARTITION BY snapshot_date, column_name ORDER BY count(*) DESC, value))
    SELECT * REPLACE (coalesce(top_rows, 0) AS top_rows)
    FROM (
        SELECT snapshot_date, column_name, count(*) FILTER (given IS NULL) AS null_rows,
            count(given) - count(value) AS blank_rows,
            count(*) FILTER (given <> value) AS padded_rows,
            count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
        FROM cells GROUP BY 1, 2)
    LEFT JOIN commonest USING (snapshot_date, column_name)"""

_SNAPSHOT_PAIRS = f"""(
    SELECT snapshot_date AS newer, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS older
    FROM {SNAPSHOTS} QUALIFY older IS NOT NULL)"""

VALUE_DRIFT = f"""
    WITH shares AS (
        SELECT snapshot_date, column_name, {clean_string_sql("given")} AS value,
            count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS share
        FROM ({expand_template(_UNPIVOT_TEMPLATE, CATEGORICAL_FIELDS, " UNION ALL ")}) GROUP BY 1, 2, 3),
    changes AS (
        SELECT newer, column_name, value, sum(share) AS change FROM (
            FROM shares JOIN {_SNAPSHOT_PAIRS} ON snapshot_date = newer
            UNION ALL SELECT * REPLACE (-share AS share)
            FROM shares JOIN {_SNAPSHOT_PAIRS} ON snapshot_date = older)
        GROUP BY 1, 2, 3)
    SELECT newer AS snapshot_date, column_name, sum(abs(change)) OVER field / 2 AS drift,
        value AS top_mover, change AS share_change
    FROM changes WINDOW field AS (PARTITION BY newer, column_name)
    QUALIFY 1 = row_number() OVER (field ORDER BY abs(change) DESC, value NULLS FIRST)"""

SNAPSHOT_DIFFERENCES = f"""
    WITH steps AS {_SNAPSHOT_PAIRS},
    visits AS MATERIALIZED (
        FROM {ACCEPTED_FEED} WHERE insurance_number IS NOT NULL AND last_visit_date IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (
            PARTITION BY snapshot_date, insurance_number, last_visit_date)),
    n AS (FROM visits JOIN steps ON snapshot_date = newer),
    o AS (FROM visits JOIN steps ON snapshot_date = older)
    SELECT * FROM (
        SELECT newer AS snapshot_date, insurance_number, last_visit_date,
            CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
            if(change_type = 'changed', {changed_columns_sql(FIELDS, "o", "n")}, NULL) AS changed_columns
        FROM n FULL JOIN o USING (newer, insurance_number, last_visit_date))
    WHERE change_type <> 'changed' OR changed_columns IS NOT NULL"""

PROVIDER_REJECT_RATES = f"""
    SELECT snapshot_date, insurance_provider, rows_read, rows_rejected,
        rows_rejected / rows_read AS reject_rate,
        CASE greatest(invalid_email, missing_birth_date, missing_address)
            WHEN 0 THEN NULL WHEN invalid_email THEN 'invalid_email'
            WHEN missing_birth_date THEN 'missing_birth_date' ELSE 'missing_address'
        END AS top_reason
    FROM (
        SELECT snapshot_date, insurance_provider, count(*) AS rows_read,
            count(*) FILTER (NOT accepted) AS rows_rejected, {REJECT_REASON_COUNTS}
        FROM {TYPED_FEED} GROUP BY 1, 2)"""

PATIENTS_LOST = f"""
    SELECT *, if(accepted_rows = 0, 'missing', 'outdated') AS effect
    FROM (
        SELECT snapshot_date, insurance_number, count(*) FILTER (accepted) AS accepted_rows,
            count(*) FILTER (NOT accepted) AS rejected_rows,
            max(last_visit_date) FILTER (accepted) AS last_accepted_visit,
            max(last_visit_date) FILTER (NOT accepted) AS last_rejected_visit
        FROM {TYPED_FEED} WHERE insurance_number IS NOT NULL GROUP BY 1, 2)
    WHERE accepted_rows = 0 OR last_rejected_visit > coalesce(last_accepted_visit, '-infinity')"""

REJECT_OUTCOMES = f"""
    WITH states AS MATERIALIZED (
        SELECT insurance_number, last_visit_date, snapshot_date, bool_or(accepted) AS passed
        FROM {TYPED_FEED} WHERE insurance_number IS NOT NULL AND last_visit_date IS NOT NULL
        GROUP BY 1, 2, 3),
    blocked AS (
        SELECT insurance_number, last_visit_date, min(snapshot_date) AS first_blocked,
            count(*) AS snapshots_blocked, max(snapshot_date) AS last_blocked
        FROM states WHERE NOT passed GROUP BY 1, 2)
    SELECT * EXCLUDE (last_blocked),
        CASE WHEN resolved_on IS NOT NULL THEN 'resolved'
            WHEN last_blocked = (SELECT max(snapshot_date) FROM patient_feed) THEN 'open'
            ELSE 'withdrawn' END AS status
    FROM (
        SELECT b.*, min(snapshot_date) FILTER (passed AND snapshot_date > first_blocked)
            AS resolved_on
        FROM blocked b JOIN states USING (insurance_number, last_visit_date) GROUP BY ALL)"""

# Exact baselines for testing the audit sample and the approximate queries.
STRATA = f"""
    SELECT row_id, snapshot_date, insurance_provider, accepted,
        count(*) OVER stratum AS stratum_rows,
        row_number() OVER (stratum ORDER BY row_id) AS position
    FROM {TYPED_FEED}
    WINDOW stratum AS (PARTITION BY snapshot_date, insurance_provider, accepted)"""

EXACT_DISTINCT_PATIENTS = f"""
    SELECT 2 - bit_count(grouping(insurance_provider, visit_year)) AS depth, insurance_provider,
        visit_year, count(*) AS row_count, count(DISTINCT insurance_number) AS patients
    FROM (SELECT *, year(last_visit_date) AS visit_year FROM {ACCEPTED_FEED})
    WHERE insurance_number IS NOT NULL GROUP BY ROLLUP (insurance_provider, visit_year)"""

EXACT_IDENTIFIER_COUNTS = f"""
    SELECT column_name, value, count(*) AS row_count
    FROM (SELECT insurance_number, email, phone_number, birth_date FROM {validated_records_sql("patient_feed")})
    UNPIVOT (value FOR column_name IN (insurance_number, email, phone_number, birth_date))
    GROUP BY 1, 2"""
