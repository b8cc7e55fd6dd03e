"""DuckDB reference SQL for the `audits` queries."""

from chartledger.model import TRACKED_COLUMNS
from chartledger.plans.marts import VERSIONED_FIELDS
from chartledger.queries.terms_sql import PATIENT_HISTORY_WINDOW, changed_columns_sql

DUPLICATE_NUMBERS = """
    SELECT *, count(*) AS row_count FROM (
        SELECT 'patient_raw' AS table_name, insurance_number FROM patient_raw
        UNION ALL SELECT 'patient_current', insurance_number FROM patient_current)
    GROUP BY ALL HAVING row_count > 1"""

SAME_DAY_CONFLICTS = f"""
    WITH kept AS (
        FROM patient_raw QUALIFY id = max(id) OVER (PARTITION BY insurance_number, last_visit_date))
    SELECT r.id AS dropped_id, kept.id AS kept_id, insurance_number, last_visit_date,
        {changed_columns_sql(VERSIONED_FIELDS, "r", "kept")} AS differing_columns
    FROM patient_raw r JOIN kept USING (insurance_number, last_visit_date)
    WHERE differing_columns IS NOT NULL"""

RECORD_LINEAGE = """
    SELECT id AS raw_id, md5(insurance_number) AS patient_id,
        md5(insurance_number || strftime(last_visit_date, '%Y-%m-%d')) AS version_id,
        CASE WHEN patient_id IS NULL THEN 'keyless' WHEN version_id IS NULL THEN 'undated'
            WHEN id = winner THEN 'version' ELSE 'superseded' END AS fate,
        if(fate = 'superseded', winner, NULL) AS superseded_by,
        patient_id IS NOT NULL AND recency = 1 AS in_current
    FROM (
        SELECT *, max(id) OVER (PARTITION BY insurance_number, last_visit_date) AS winner,
            row_number() OVER (
                PARTITION BY insurance_number ORDER BY last_visit_date DESC NULLS LAST, id DESC
            ) AS recency
        FROM patient_raw)"""

IDENTITY_CONFLICTS = """
    SELECT insurance_number, count(*) AS row_count, count(DISTINCT birth_date) AS birth_dates,
        count(DISTINCT gender) AS genders, count(DISTINCT blood_type) AS blood_types,
        first(birth_date ORDER BY alike DESC, birth_date) AS usual_birth_date
    FROM (
        SELECT *, count(birth_date) OVER (PARTITION BY insurance_number, birth_date) AS alike
        FROM patient_raw WHERE insurance_number IS NOT NULL)
    GROUP BY 1 HAVING birth_dates > 1 OR genders > 1 OR blood_types > 1"""

LENGTH_OVERFLOWS = """
    SELECT *, column_name = 'nationality' AS cut_in_marts FROM (
        SELECT id, unnest(['full_name', 'address', 'marital_status', 'nationality']) AS column_name,
            unnest([200, 255, 20, 20]) AS declared_width,
            length(unnest([concat_ws(' ', first_name, last_name), address, marital_status,
                nationality]))::INT AS value_length
        FROM patient_raw)
    WHERE value_length > declared_width"""

INTERVAL_FAULTS = f"""
    SELECT *,
        CASE WHEN valid_to <= valid_from THEN 'empty_interval'
            WHEN valid_to IS NULL THEN 'extra_open' WHEN next_valid_from IS NULL THEN 'closed_last'
            WHEN valid_to > next_valid_from THEN 'overlap' ELSE 'gap' END AS problem
    FROM (
        SELECT id, patient_id, valid_from, valid_to,
            lead(valid_from) OVER {PATIENT_HISTORY_WINDOW} AS next_valid_from
        FROM patient_history WHERE patient_id IS NOT NULL)
    WHERE valid_to <= valid_from OR valid_to IS DISTINCT FROM next_valid_from"""

UNRECONCILED_PATIENTS = f"""
    SELECT id, versions, open_versions,
        CASE WHEN versions = 0 THEN 'no_history' WHEN open_versions = 0 THEN 'no_open_version'
            WHEN open_versions > 1 THEN 'several_open' ELSE 'values_differ' END AS problem,
        if(open_versions = 1, differences, NULL) AS differing_columns
    FROM (
        SELECT c.id, count(h.id) AS versions, count(h.id) - count(valid_to) AS open_versions,
            max({changed_columns_sql(TRACKED_COLUMNS, "c", "h")}) FILTER (valid_to IS NULL) AS differences
        FROM patient_current c LEFT JOIN patient_history h ON h.patient_id = c.id GROUP BY 1)
    WHERE open_versions <> 1 OR differences IS NOT NULL"""
