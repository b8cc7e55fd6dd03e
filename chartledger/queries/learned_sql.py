"""DuckDB reference SQL for the model-independent columns of the `learned` queries."""

from chartledger.queries.terms_sql import NON_PLACEHOLDER_RECORDS, PATIENTS

REVIEWS_TO_SCORE = """
    SELECT review_id, left_id, right_id, same_person FROM match_reviews
    WHERE raised_on >= '2026-04-01' OR same_person IS NULL"""

RETURN_OUTCOMES = f"""
    SELECT insurance_number, count(DISTINCT last_visit_date) FILTER (ahead <= 0) AS visit_days,
        max(last_visit_date) FILTER (ahead <= 0) AS last_visit,
        bool_or(ahead BETWEEN 1 AND 180) AS returned
    FROM (SELECT *, last_visit_date - DATE '2024-12-31' AS ahead FROM {NON_PLACEHOLDER_RECORDS})
    GROUP BY 1 HAVING visit_days > 0"""

RECORDED_LANGUAGES = f"""
    SELECT insurance_number, preferred_language AS recorded_language FROM {PATIENTS}"""

PATIENT_MEASURES = f"""
    SELECT insurance_number,
        (DATE '2025-06-30' - last(birth_date ORDER BY last_visit_date, id))::INT AS age_days,
        count(DISTINCT last_visit_date) AS visit_days,
        (DATE '2025-06-30' - max(last_visit_date))::INT AS days_since_visit
    FROM {NON_PLACEHOLDER_RECORDS} WHERE last_visit_date <= '2025-06-30' AND birth_date IS NOT NULL
    GROUP BY 1"""

VISITS_TO_LINK = (
    f"SELECT id FROM patient_raw EXCEPT SELECT id FROM {NON_PLACEHOLDER_RECORDS}"
)
