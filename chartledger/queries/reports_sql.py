"""DuckDB SQL equivalents of the queries in `reports`."""

from chartledger.queries.terms_sql import (
    NON_PLACEHOLDER_RECORDS,
    PATIENTS,
    PATIENT_HISTORY_WINDOW,
    ascii_lower_sql,
    clean_string_sql,
    member,
)

MONTH_END_CENSUS = """
    WITH counted AS (
        SELECT last_day(month) AS month_end, marital_status
        FROM generate_series(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) m(month)
        JOIN patient_history ON valid_from <= last_day(month)
            AND (valid_to IS NULL OR valid_to > last_day(month))
        WHERE patient_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY month, patient_id ORDER BY valid_from DESC, id DESC))
    SELECT month_end, marital_status, count(*) AS patients,
        count(*) / sum(count(*)) OVER (PARTITION BY month_end) AS share
    FROM counted GROUP BY 1, 2"""

STATUS_TRANSITIONS = f"""
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT patient_id) AS patients,
        count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(gap) AS mean_days
    FROM (
        SELECT patient_id, lag(marital_status) OVER {PATIENT_HISTORY_WINDOW} AS from_status,
            marital_status AS to_status, valid_from - lag(valid_from) OVER {PATIENT_HISTORY_WINDOW} AS gap
        FROM patient_history WHERE patient_id IS NOT NULL)
    WHERE gap IS NOT NULL GROUP BY 1, 2"""

COHORT_RETENTION = f"""
    WITH visits AS (
        SELECT insurance_number, last_visit_date,
            date_trunc('quarter', min(last_visit_date) OVER (PARTITION BY insurance_number))::DATE
                AS cohort_quarter
        FROM {NON_PLACEHOLDER_RECORDS} WHERE last_visit_date IS NOT NULL)
    SELECT *, active_patients / cohort_patients AS retention
    FROM (
        SELECT cohort_quarter,
            date_diff('quarter', cohort_quarter, last_visit_date)::INT AS quarters_since,
            count(DISTINCT insurance_number) AS active_patients
        FROM visits GROUP BY 1, 2)
    JOIN (SELECT cohort_quarter, count(DISTINCT insurance_number) AS cohort_patients
          FROM visits GROUP BY 1) USING (cohort_quarter)"""

OVERDUE_PATIENTS = f"""
    SELECT c.id, c.full_name,
        {member("c.telecom", "phone")} AS phone, {member("c.telecom", "email")} AS email,
        max(valid_from) AS last_visit,
        (DATE '2025-03-31' - max(valid_from))::INT AS days_since_visit
    FROM patient_current c
    LEFT JOIN patient_history h ON h.patient_id = c.id AND valid_from <= '2025-03-31'
    GROUP BY 1, 2, 3, 4 HAVING last_visit IS NULL OR days_since_visit > 365"""

DEMOGRAPHIC_ROLLUP = """
    SELECT (3 - bit_count(grouping(nationality, gender, age_band)))::INT AS depth,
        nationality, gender, age_band, count(*) AS patients
    FROM (
        SELECT *, CASE WHEN birth_date <= '2025-03-31'
            THEN least(date_sub('year', birth_date, DATE '2025-03-31') // 10 * 10, 90)::INT
        END AS age_band
        FROM patient_current)
    GROUP BY ROLLUP (nationality, gender, age_band)"""

ALLERGY_PREVALENCE = f"""
    WITH people AS {PATIENTS}
    SELECT {ascii_lower_sql(clean_string_sql("piece"))} AS allergen,
        count(DISTINCT insurance_number) AS patients,
        count(DISTINCT insurance_number) / (SELECT count(*) FROM people) AS prevalence
    FROM (SELECT insurance_number, unnest(string_split(allergies, ',')) AS piece FROM people)
    WHERE allergen NOT IN ('none', 'na', 'null') GROUP BY 1"""

# Exact durations that the approximate quantiles are tested against.
VERSION_DURATIONS = """
    SELECT year(valid_from) AS start_year, list(valid_to - valid_from) AS durations
    FROM patient_history WHERE valid_to IS NOT NULL GROUP BY 1"""
