"""DuckDB SQL equivalents of the queries in `loads`."""

from chartledger.model import FIELDS, IMMUTABLE_COLUMNS, TRACKED_COLUMNS
from chartledger.queries.quality_sql import FAILING_ROWS
from chartledger.queries.terms_sql import (
    ACCEPTED_RECORDS,
    CSV_HEADERS,
    MERGED_CURRENT,
    MERGED_HISTORY,
    RAW_CURRENT,
    RAW_VERSIONS,
    current_rows,
    expand_template,
    merged,
    versions,
)

_DELIVERY_CTES = f"""
    records AS MATERIALIZED {ACCEPTED_RECORDS},
    new_current AS {current_rows("records", "file_id DESC, record_no DESC")},
    new_history AS {versions("records", "file_id DESC, record_no DESC")}"""

_STRATEGY_LOAD_CTES = f"""
    settings AS (
        SELECT max(strategy) FILTER (table_name = 'patient_current') AS for_current,
            max(strategy) FILTER (table_name = 'patient_history') AS for_history,
            coalesce(for_current IN ('merge', 'truncate_insert')
                AND for_history IN ('merge', 'truncate_insert'), false) AS loaded
        FROM entries),
    next_current AS (
        SELECT m.* FROM patient_current m, settings WHERE NOT loaded
        UNION ALL SELECT m.* FROM new_current m, settings WHERE loaded AND for_current <> 'merge'
        UNION ALL SELECT m.* FROM {merged("patient_current", "new_current", TRACKED_COLUMNS)} m, settings
        WHERE loaded AND for_current = 'merge'),
    next_history AS (
        SELECT m.* FROM patient_history m, settings WHERE NOT loaded
        UNION ALL SELECT m.* FROM new_history m, settings
        WHERE loaded AND 'truncate_insert' IN (for_current, for_history)
        UNION ALL SELECT m.*
        FROM {merged("patient_history", "new_history", ["valid_to"])} m, settings
        WHERE for_current = 'merge' AND for_history = 'merge')"""

REFRESHED_MARTS = f"""
    WITH entries AS (
        SELECT table_name, strategy FROM load_control
        UNION ALL SELECT mart, 'truncate_insert'
        FROM (VALUES ('patient_current'), ('patient_history')) marts(mart)
        WHERE mart NOT IN (SELECT table_name FROM load_control)),
    {_DELIVERY_CTES}, {_STRATEGY_LOAD_CTES}
    SELECT mart, id, patient_id, full_name, birth_date, gender, address, telecom, marital_status,
        insurance_number, nationality, valid_from, valid_to
    FROM (SELECT 'patient_current' AS mart, * FROM next_current
        UNION ALL BY NAME SELECT 'patient_history' AS mart, * FROM next_history)"""

INITIAL_CURRENT_MART = f"""
    WITH {_DELIVERY_CTES}
    SELECT *,
        (SELECT count(*) FROM records r WHERE r.insurance_number = c.insurance_number) AS raw_rows,
        (SELECT count(*) FROM new_history h WHERE h.patient_id = c.id) AS versions,
        (SELECT min(valid_from) FROM new_history h WHERE h.patient_id = c.id) AS first_valid_from
    FROM new_current c"""

# Excludes the load timestamp, which differs between runs.
INGESTED_RECORDS = f"""
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS id, {expand_template("#", FIELDS)}
    FROM {ACCEPTED_RECORDS}"""

TRANSFORM_REPORT = f"""
    WITH entries AS (FROM load_control),
    new_current AS {RAW_CURRENT}, new_history AS {RAW_VERSIONS}, {_STRATEGY_LOAD_CTES}
    SELECT table_name, strategy, loaded, rows_before, rows_after,
        rows_after - rows_before AS net_change, unusable_rows
    FROM (
        SELECT 'patient_current' AS table_name, for_current AS strategy, loaded,
            (SELECT count(*) FROM patient_current) AS rows_before,
            (SELECT count(*) FROM next_current) AS rows_after,
            (SELECT count(*) FROM patient_raw WHERE insurance_number IS NULL) AS unusable_rows
        FROM settings
        UNION ALL
        SELECT 'patient_history', for_history, loaded,
            (SELECT count(*) FROM patient_history), (SELECT count(*) FROM next_history),
            (SELECT count(*) FROM patient_raw
             WHERE insurance_number IS NULL OR last_visit_date IS NULL)
        FROM settings)"""

STRATEGY_OUTCOMES = f"""
    WITH currents AS (
        SELECT 'merge' AS current_strategy, count(*) AS current_rows FROM {MERGED_CURRENT}
        UNION ALL SELECT 'truncate_insert', count(*) FROM {RAW_CURRENT}),
    histories AS (
        SELECT true AS kept, count(*) AS history_rows, count(*) - count(valid_to) AS open_versions
        FROM {MERGED_HISTORY}
        UNION ALL SELECT false, count(*), count(*) - count(valid_to) FROM {RAW_VERSIONS})
    SELECT current_strategy, history_strategy, current_rows, history_rows, open_versions,
        current_rows - (SELECT count(*) FROM patient_current) AS current_net_change,
        history_rows - (SELECT count(*) FROM patient_history) AS history_net_change
    FROM currents, (VALUES ('merge'), ('truncate_insert')) s(history_strategy), histories
    WHERE kept = (current_strategy = 'merge' AND history_strategy = 'merge')"""

REBUILT_CURRENT_MART = f"SELECT * FROM {RAW_CURRENT}"
REBUILT_HISTORY_MART = f"SELECT * FROM {RAW_VERSIONS}"
MERGED_CURRENT_MART = f"SELECT * FROM {MERGED_CURRENT}"
MERGED_HISTORY_MART = f"SELECT * FROM {MERGED_HISTORY}"
UPSERTED_CURRENT_MART = f"SELECT * FROM {merged('patient_current', RAW_CURRENT, TRACKED_COLUMNS + IMMUTABLE_COLUMNS)}"

APPENDED_HISTORY = f"""
    SELECT *, false AS inserted FROM patient_history
    UNION ALL SELECT *, true FROM {RAW_VERSIONS} WHERE id NOT IN (SELECT id FROM patient_history)"""

DELTA_MERGED_HISTORY = f"""
    WITH combined AS (SELECT * EXCLUDE (inserted) FROM ({APPENDED_HISTORY}))
    SELECT * REPLACE (
        CASE WHEN patient_id IN (SELECT patient_id FROM {RAW_VERSIONS})
        THEN (SELECT min(later.valid_from) FROM combined later
              WHERE later.patient_id = v.patient_id AND later.valid_from > v.valid_from)
        ELSE valid_to END AS valid_to)
    FROM combined v"""

STORE_QUERY_RESULTS = f"""
    WITH patient_raw AS MATERIALIZED (
        SELECT *, now() AS created_at, now() AS updated_at FROM ({INGESTED_RECORDS})),
    patient_current AS MATERIALIZED {RAW_CURRENT}, patient_history AS MATERIALIZED {RAW_VERSIONS},
    asked AS (FROM lookup_requests JOIN patient_history ON patient_id = md5(insurance_number))
    SELECT 'refused_file' AS question, file_id::VARCHAR AS subject, NULL::VARCHAR AS record_id,
        NULL::BIGINT AS row_count FROM {CSV_HEADERS} WHERE NOT readable
    UNION SELECT 'table_rows', 'patient_raw', NULL, count(*) FROM patient_raw
    UNION SELECT 'table_rows', 'patient_current', NULL, count(*) FROM patient_current
    UNION SELECT 'table_rows', 'patient_history', NULL, count(*) FROM patient_history
    UNION SELECT 'repeated_number', insurance_number, NULL, count(*) FROM patient_raw
        GROUP BY insurance_number HAVING count(*) > 1
    UNION SELECT 'open_version', patient_id, id, NULL FROM patient_history WHERE valid_to IS NULL
    UNION SELECT 'failed_test', rule_id::VARCHAR, record_id, NULL FROM ({FAILING_ROWS})
    UNION SELECT 'current', request_id::VARCHAR, id, NULL
        FROM lookup_requests JOIN patient_current USING (insurance_number)
    UNION SELECT 'history', insurance_number, id, NULL FROM asked
    UNION SELECT 'as_of', request_id::VARCHAR, id, NULL FROM asked
        WHERE as_of_date BETWEEN valid_from AND coalesce(valid_to, DATE '2026-07-01')"""
