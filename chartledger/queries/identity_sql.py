"""Brute-force DuckDB reference SQL for the `identity` queries."""

from chartledger.plans.identity import GOLDEN_RECORD_FIELDS
from chartledger.queries.terms_sql import (
    NON_PLACEHOLDER_RECORDS,
    PATIENTS,
    ascii_lower_sql,
    expand_template,
)


def _normalize_phone_sql(phone_expr: str) -> str:
    return f"nullif(nullif(regexp_replace({phone_expr}, '[^0-9]', '', 'g'), ''), '9990000000000')"


# DuckDB computes edit distance on bytes, so first map each pair's code points to single bytes.
NEAR_DUPLICATES = f"""
    WITH named AS (
        SELECT id, birth_date, regexp_extract_all({ascii_lower_sql("full_name")}, '(?s).') AS letters
        FROM patient_current WHERE full_name <> '' AND birth_date <> '1900-01-01'),
    pairs AS (
        SELECT a.id AS left_id, b.id AS right_id, a.birth_date, a.letters AS one,
            b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
        FROM named a JOIN named b ON a.birth_date = b.birth_date AND a.id < b.id)
    SELECT left_id, right_id, birth_date,
        levenshtein(
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
        )::INT AS name_distance
    FROM pairs WHERE name_distance <= 2"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE contacts AS (
        SELECT DISTINCT insurance_number, birth_date, {_normalize_phone_sql("phone_number")} AS phone,
            nullif(nullif({ascii_lower_sql("email")}, ''), 'no.mail@frontdesk.example') AS mail
        FROM {NON_PLACEHOLDER_RECORDS}),
    links AS (
        SELECT DISTINCT a.insurance_number AS one, b.insurance_number AS other
        FROM contacts a JOIN contacts b ON a.birth_date = b.birth_date
        WHERE a.phone = b.phone OR a.mail = b.mail),
    reached AS (
        SELECT insurance_number, insurance_number AS member FROM contacts
        UNION SELECT insurance_number, other FROM reached JOIN links ON one = member)
    SELECT insurance_number, min(member) AS cluster_key, count(*) AS cluster_size
    FROM reached GROUP BY 1"""

_LATEST_NON_NULL_TEMPLATE = (
    "any_value(# ORDER BY last_visit_date DESC NULLS LAST, id DESC) AS #"
)

GOLDEN_RECORDS = f"""
    SELECT cluster_key, count(DISTINCT insurance_number) AS numbers,
        {expand_template(_LATEST_NON_NULL_TEMPLATE, GOLDEN_RECORD_FIELDS)},
        count(DISTINCT last_visit_date) AS visit_days, max(last_visit_date) AS last_visit
    FROM patient_raw JOIN ({IDENTITY_CLUSTERS}) USING (insurance_number) GROUP BY 1"""

NEAREST_ACTIVE_CONTACTS = f"""
    WITH RECURSIVE people AS (
        SELECT insurance_number, coalesce(last_visit_date >= '2024-07-01', false) AS active,
            {_normalize_phone_sql("phone_number")} AS phone,
            {_normalize_phone_sql("emergency_contact_phone")} AS contact
        FROM {PATIENTS}),
    reach(insurance_number, hops, reached_number) USING KEY (insurance_number) AS (
        SELECT insurance_number, 0, insurance_number FROM people WHERE active
        UNION ALL
        SELECT a.insurance_number, min(r.hops) + 1, min(r.reached_number)
        FROM reach r JOIN people b USING (insurance_number) JOIN people a ON a.contact = b.phone
        WHERE a.insurance_number NOT IN (SELECT insurance_number FROM recurring.reach)
        GROUP BY 1)
    SELECT insurance_number, hops, reached_number
    FROM people LEFT JOIN reach USING (insurance_number) WHERE NOT active"""
