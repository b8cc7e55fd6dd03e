"""DuckDB SQL equivalents of the queries in `lookups`."""

from chartledger.queries.terms_sql import PATIENT_HISTORY_WINDOW, member

TABLE_COUNTS = """
    SELECT 'patient_raw' AS table_name, count(*) AS row_count FROM patient_raw
    UNION ALL SELECT 'patient_current', count(*) FROM patient_current
    UNION ALL SELECT 'patient_history', count(*) FROM patient_history"""

CURRENT_RECORDS = """
    SELECT DISTINCT request_id, c.*
    FROM lookup_requests r JOIN patient_current c ON c.insurance_number = r.insurance_number"""

REQUESTED_HISTORIES = f"""
    SELECT insurance_number, row_number() OVER {PATIENT_HISTORY_WINDOW} AS version_no, h.*
    FROM (SELECT DISTINCT insurance_number FROM lookup_requests)
    JOIN patient_history h ON patient_id = md5(insurance_number)"""

VERSIONS_AS_OF = """
    SELECT DISTINCT request_id, as_of_date, h.*
    FROM lookup_requests JOIN patient_history h ON patient_id = md5(insurance_number)
    WHERE as_of_date >= valid_from AND as_of_date <= coalesce(valid_to, DATE '2026-07-01')"""

POPULATION_AS_OF = """
    SELECT patient_id, h.id AS version_id, h.full_name, c.birth_date, c.gender, h.address,
        h.telecom, h.marital_status, c.insurance_number, h.nationality, valid_from
    FROM patient_history h LEFT JOIN patient_current c ON c.id = h.patient_id
    WHERE patient_id IS NOT NULL AND valid_from <= '2023-06-15'
        AND (valid_to IS NULL OR valid_to > '2023-06-15')
    QUALIFY 1 = row_number() OVER (PARTITION BY patient_id ORDER BY valid_from DESC, h.id DESC)"""

OPEN_VERSIONS = """
    SELECT row_number() OVER (ORDER BY valid_from, id) AS row_no, *
    FROM patient_history WHERE valid_to IS NULL"""

DOCUMENT_INDEX = f"""
    SELECT c.id, c.full_name, c.birth_date, c.address,
        {member("c.telecom", "phone")} AS phone, {member("c.telecom", "email")} AS email,
        count(h.id) AS version_count,
        coalesce(string_agg(h.id, ',' ORDER BY valid_from, h.id), '') AS version_ids
    FROM patient_current c LEFT JOIN patient_history h ON h.patient_id = c.id GROUP BY ALL"""
