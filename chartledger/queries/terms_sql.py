"""DuckDB SQL fragments for the registry's core definitions, shared by the `*_sql` modules."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from chartledger.model import DATE_FIELDS, FIELDS, TRACKED_COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `#` in the template and join the results with `separator`."""
    return separator.join(template.replace("#", name) for name in names)


def clean_string_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def valid_email(expr: str) -> str:
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
    return f"coalesce(regexp_full_match({expr}, '{pattern}'), false)"


def parse_date_sql(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')"
    return f"CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"


def member(document: str, key: str) -> str:
    return f"""CASE WHEN NOT json_valid({document}) THEN NULL
        WHEN json_type({document}, '$.{key}') = 'VARCHAR'
        THEN json_extract_string({document}, '$.{key}') END"""


def changed_columns_sql(columns: Iterable[str], left: str, right: str) -> str:
    cases = expand_template(
        f"CASE WHEN {left}.# IS DISTINCT FROM {right}.# THEN '#' END", columns
    )
    return f"nullif(concat_ws(',', {cases}), '')"


def validated_records_sql(records: str) -> str:
    """Build a subquery that cleans records and adds the four validation flags and `accepted`."""
    return f"""(
        SELECT *, {valid_email("email")} AS email_valid,
            {parse_date_sql("birth_date")} IS NOT NULL AS birth_date_valid,
            {parse_date_sql("last_visit_date")} IS NOT NULL AS visit_date_valid,
            address IS NOT NULL AS address_present,
            email_valid AND birth_date_valid AND address_present AS accepted
        FROM (SELECT * REPLACE ({expand_template(clean_string_sql("#") + " AS #", FIELDS)}) FROM {records}))"""


def typed_records_sql(records: str) -> str:
    """Wrap `validated_records_sql` in a subquery that casts the date fields to DATE."""
    date_exprs = expand_template(parse_date_sql("#") + " AS #", DATE_FIELDS)
    return f"(SELECT * REPLACE ({date_exprs}) FROM {validated_records_sql(records)})"


def current_rows(
    records: str, tiebreak_order: str, per: str = "", keep: str = ""
) -> str:
    """Build a subquery that selects the latest record for each patient.

    `tiebreak_order` is a descending sort order. `per` adds partition columns and `keep` adds
    output columns; each column in either list must be preceded by a comma.
    """
    return f"""(
        SELECT md5(insurance_number) AS id, concat_ws(' ', first_name, last_name) AS full_name,
            birth_date, gender, address,
            json_object('phone', phone_number, 'email', email)::VARCHAR AS telecom,
            marital_status, insurance_number, nationality[:20] AS nationality {per} {keep}
        FROM (
            SELECT * FROM {records} WHERE insurance_number IS NOT NULL
            QUALIFY 1 = row_number() OVER (
                PARTITION BY insurance_number {per}
                ORDER BY last_visit_date DESC NULLS LAST, {tiebreak_order})))"""


def versions(records: str, tiebreak_order: str, per: str = "") -> str:
    """Build a subquery of SCD Type 2 patient versions. See `current_rows` for the arguments."""
    return f"""(
        SELECT md5(insurance_number || strftime(last_visit_date, '%Y-%m-%d')) AS id,
            md5(insurance_number) AS patient_id,
            concat_ws(' ', first_name, last_name) AS full_name, address,
            json_object('phone', phone_number, 'email', email)::VARCHAR AS telecom,
            marital_status, nationality[:20] AS nationality, last_visit_date AS valid_from,
            min(last_visit_date) OVER (
                PARTITION BY insurance_number {per} ORDER BY last_visit_date
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to {per}
        FROM (
            SELECT * FROM {records}
            WHERE insurance_number IS NOT NULL AND last_visit_date IS NOT NULL
            QUALIFY 1 = row_number() OVER (
                PARTITION BY insurance_number, last_visit_date {per} ORDER BY {tiebreak_order})))"""


def merged(target: str, source: str, update_columns: Iterable[str]) -> str:
    """Build an upsert subquery: updated matching rows plus the unmatched rows from both sides."""
    return f"""(
        WITH t AS (FROM {target}), s AS (FROM {source})
        SELECT t.* REPLACE ({expand_template("s.# AS #", update_columns)}) FROM t JOIN s ON t.id = s.id
        UNION ALL SELECT * FROM t ANTI JOIN s USING (id)
        UNION ALL SELECT * FROM s ANTI JOIN t USING (id))"""


CSV_CELLS = r"""(
    SELECT file_id, position - 1 AS record_no,
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS cells
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS position
        FROM (
            SELECT file_id, regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''),
                '(?:"[^"]*"|[^"\r\n]|\r[^\n])+') AS records
            FROM feed_files)))"""

_HEADER_HAS_EACH_FIELD_ONCE = expand_template(
    "len([name FOR name IN cells IF name = '#']) = 1", FIELDS, " AND "
)

CSV_HEADERS = f"""(
    SELECT file_id, file_name, coalesce(cells, []) AS header,
        coalesce({_HEADER_HAS_EACH_FIELD_ONCE}, false) AS readable
    FROM feed_files LEFT JOIN (FROM {CSV_CELLS} WHERE record_no = 0) USING (file_id))"""

CSV_RECORDS = f"""(
    SELECT file_id, record_no, {expand_template("nullif(cells[list_position(header, '#')], '') AS #", FIELDS)}
    FROM {CSV_CELLS} JOIN {CSV_HEADERS} USING (file_id) WHERE readable AND record_no > 0)"""

TYPED_FEED = typed_records_sql("patient_feed")
ACCEPTED_FEED = f"(FROM {TYPED_FEED} WHERE accepted)"
ACCEPTED_RECORDS = f"(FROM {typed_records_sql(CSV_RECORDS)} WHERE accepted)"
SNAPSHOTS = "(SELECT DISTINCT snapshot_date FROM patient_feed)"

RAW_CURRENT = current_rows("patient_raw", "id DESC")
RAW_VERSIONS = versions("patient_raw", "id DESC")
MERGED_CURRENT = merged("patient_current", RAW_CURRENT, TRACKED_COLUMNS)
MERGED_HISTORY = merged("patient_history", RAW_VERSIONS, ["valid_to"])
SNAPSHOT_CURRENT = current_rows(ACCEPTED_FEED, "row_id DESC", ", snapshot_date")
SNAPSHOT_VERSIONS = versions(ACCEPTED_FEED, "row_id DESC", ", snapshot_date")

NON_PLACEHOLDER_RECORDS = "(FROM patient_raw WHERE insurance_number <> 'ZZ-000000000')"
PATIENTS = f"""(
    FROM {NON_PLACEHOLDER_RECORDS} QUALIFY 1 = row_number() OVER (
        PARTITION BY insurance_number ORDER BY last_visit_date DESC NULLS LAST, id DESC))"""

PATIENT_HISTORY_WINDOW = "(PARTITION BY patient_id ORDER BY valid_from, id)"

REJECT_REASON_COUNTS = """
    count(*) FILTER (NOT email_valid) AS invalid_email,
    count(*) FILTER (NOT birth_date_valid) AS missing_birth_date,
    count(*) FILTER (NOT address_present) AS missing_address"""
