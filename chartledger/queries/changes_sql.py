"""DuckDB reference SQL for the `changes` queries."""

from chartledger.model import IMMUTABLE_COLUMNS, TRACKED_COLUMNS
from chartledger.plans.changes import LOGGED_ATTRIBUTES
from chartledger.queries.terms_sql import (
    RAW_CURRENT,
    RAW_VERSIONS,
    PATIENT_HISTORY_WINDOW,
    changed_columns_sql,
    expand_template,
    member,
)

CURRENT_CHANGES = f"""
    SELECT coalesce(t.id, s.id) AS id,
        CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'retained'
            WHEN {changed_columns_sql(TRACKED_COLUMNS, "t", "s")} IS NULL THEN 'unchanged' ELSE 'update'
        END AS change_type,
        if(change_type = 'update', {changed_columns_sql(TRACKED_COLUMNS, "t", "s")}, NULL) AS changed_columns
    FROM patient_current t FULL JOIN {RAW_CURRENT} s ON s.id = t.id"""

HISTORY_CHANGES = f"""
    WITH s AS {RAW_VERSIONS}
    SELECT t.id, t.patient_id, t.valid_from, t.valid_to AS stored_valid_to,
        if(s.id IS NULL, t.valid_to, s.valid_to) AS new_valid_to,
        CASE WHEN s.id IS NULL THEN 'retained'
            WHEN s.valid_to IS DISTINCT FROM t.valid_to THEN 'update' ELSE 'unchanged'
        END AS change_type
    FROM patient_history t LEFT JOIN s ON s.id = t.id
    UNION ALL SELECT id, patient_id, valid_from, NULL, valid_to, 'insert'
    FROM s ANTI JOIN patient_history USING (id)"""

LATE_VISITS = f"""
    SELECT v.id, v.patient_id, v.valid_from, (max(h.valid_from) - v.valid_from)::INT AS days_behind,
        first(h.id ORDER BY h.valid_from DESC, h.id DESC) FILTER (
            h.valid_from < v.valid_from AND (h.valid_to IS NULL OR h.valid_to > v.valid_from)
        ) AS split_version_id
    FROM {RAW_VERSIONS} v JOIN patient_history h ON h.patient_id = v.patient_id
    WHERE v.id NOT IN (SELECT id FROM patient_history)
    GROUP BY 1, 2, 3 HAVING days_behind > 0"""

IGNORED_CORRECTIONS = f"""
    SELECT * FROM (
        SELECT 'patient_current' AS mart, id, unnest([{expand_template("'#'", IMMUTABLE_COLUMNS)}]) AS column_name,
            unnest([{expand_template("t.#::VARCHAR", IMMUTABLE_COLUMNS)}]) AS stored_value,
            unnest([{expand_template("s.#::VARCHAR", IMMUTABLE_COLUMNS)}]) AS source_value
        FROM patient_current t JOIN {RAW_CURRENT} s USING (id)
        UNION ALL
        SELECT 'patient_history', id, unnest([{expand_template("'#'", TRACKED_COLUMNS)}]),
            unnest([{expand_template("t.#", TRACKED_COLUMNS)}]), unnest([{expand_template("s.#", TRACKED_COLUMNS)}])
        FROM patient_history t JOIN {RAW_VERSIONS} s USING (id))
    WHERE stored_value IS DISTINCT FROM source_value"""

ATTRIBUTE_CHANGES = f"""
    WITH decoded AS (
        SELECT *, {member("telecom", "phone")} AS phone, {member("telecom", "email")} AS email,
            row_number() OVER {PATIENT_HISTORY_WINDOW} AS position
        FROM patient_history)
    SELECT * FROM (
        SELECT n.patient_id, n.id AS version_id, n.valid_from AS changed_on,
            unnest([{expand_template("'#'", LOGGED_ATTRIBUTES)}]) AS attribute_name,
            unnest([{expand_template("o.#", LOGGED_ATTRIBUTES)}]) AS old_value,
            unnest([{expand_template("n.#", LOGGED_ATTRIBUTES)}]) AS new_value
        FROM decoded n
        JOIN decoded o ON o.patient_id = n.patient_id AND o.position = n.position - 1)
    WHERE old_value IS DISTINCT FROM new_value"""

COMPACT_HISTORY = f"""
    WITH marked AS (
        SELECT *, patient_id IS NOT NULL AND lag(valid_to) OVER timeline = valid_from
            AND {expand_template("(# IS NOT DISTINCT FROM lag(#) OVER timeline)", TRACKED_COLUMNS, " AND ")}
            AS continues
        FROM patient_history WINDOW timeline AS {PATIENT_HISTORY_WINDOW}),
    runs AS (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER {PATIENT_HISTORY_WINDOW} AS run FROM marked)
    SELECT * EXCLUDE (continues, run) REPLACE (last(valid_to) OVER whole_run AS valid_to),
        count(*) OVER whole_run AS versions_merged
    FROM runs
    WINDOW whole_run AS (PARTITION BY patient_id, run ORDER BY valid_from, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY continues IS NOT TRUE"""

REPAIRED_HISTORY = """
    SELECT * REPLACE (
        if(patient_id IS NULL, valid_to,
            (SELECT min(later.valid_from) FROM patient_history later
             WHERE later.patient_id = v.patient_id AND later.valid_from > v.valid_from))
        AS valid_to)
    FROM patient_history v"""
