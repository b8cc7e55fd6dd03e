"""DuckDB SQL equivalents of the final results of the `streams` queries."""

from chartledger.model import FIELDS, TRACKED_COLUMNS
from chartledger.queries.terms_sql import (
    ACCEPTED_FEED,
    CSV_HEADERS,
    CSV_RECORDS,
    REJECT_REASON_COUNTS,
    TYPED_FEED,
    current_rows,
    expand_template,
    typed_records_sql,
    versions,
)

_LATEST_FIRST_ORDER = "snapshot_date DESC, row_id DESC"

FILE_LOG = f"""
    SELECT file_id, file_name, readable, count(*) FILTER (accepted) AS rows_inserted,
        count(*) FILTER (NOT accepted) AS rows_rejected,
        max(last_visit_date) FILTER (accepted) AS newest_visit
    FROM {CSV_HEADERS} LEFT JOIN {typed_records_sql(CSV_RECORDS)} USING (file_id) GROUP BY 1, 2, 3"""

LIVE_CURRENT_MART = f"""
    SELECT * FROM {current_rows(ACCEPTED_FEED, _LATEST_FIRST_ORDER, keep=", last_visit_date, row_id")}"""

LIVE_HISTORY_MART = f"SELECT * FROM {versions(ACCEPTED_FEED, _LATEST_FIRST_ORDER)}"

DISTINCT_RECORDS = (
    f"SELECT DISTINCT {expand_template('#', FIELDS)} FROM {ACCEPTED_FEED}"
)

HOURLY_REJECTS = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS window_start,
        count(*) AS rows_read, count(*) FILTER (NOT accepted) AS rows_rejected, {REJECT_REASON_COUNTS},
        rows_rejected / rows_read AS reject_rate
    FROM {TYPED_FEED} GROUP BY 1"""

LOOKUP_RESULTS = f"""
    SELECT request_id,
        CASE WHEN insurance_number IS NULL OR as_of_date IS NULL THEN 'bad_request'
            WHEN id IS NOT NULL THEN 'found'
            WHEN md5(insurance_number) IN (SELECT patient_id FROM patient_history) THEN 'no_version'
            ELSE 'unknown_patient' END AS status,
        id AS version_id, {expand_template("#", TRACKED_COLUMNS)}
    FROM lookup_requests LEFT JOIN patient_history
        ON patient_id = md5(insurance_number) AND as_of_date >= valid_from
        AND as_of_date <= coalesce(valid_to, make_timestamp(epoch_us(requested_at))::DATE)
    QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY valid_from DESC, id DESC)"""
