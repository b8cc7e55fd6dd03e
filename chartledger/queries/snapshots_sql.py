"""DuckDB SQL equivalents of the queries in `snapshots`."""

from chartledger.model import CURRENT, FIELDS, IMMUTABLE_COLUMNS, TRACKED_COLUMNS
from chartledger.queries.terms_sql import (
    SNAPSHOT_CURRENT,
    SNAPSHOT_VERSIONS,
    TYPED_FEED,
    clean_string_sql,
    current_rows,
    expand_template,
    validated_records_sql,
    versions,
)

REJECTED_ROWS = f"""
    SELECT row_id, snapshot_date, {expand_template("#", FIELDS)},
        concat_ws(',', CASE WHEN NOT email_valid THEN 'invalid_email' END,
            CASE WHEN NOT birth_date_valid THEN 'missing_birth_date' END,
            CASE WHEN NOT address_present THEN 'missing_address' END) AS reject_reason
    FROM {validated_records_sql("patient_feed")} WHERE NOT accepted"""

REJECT_REPORT = f"""
    SELECT row_id, snapshot_date, first_name, last_name, reject_reason FROM ({REJECTED_ROWS})"""

INGESTED_SNAPSHOTS = f"""
    SELECT snapshot_date, row_number() OVER (PARTITION BY snapshot_date ORDER BY row_id) AS id,
        row_id, {expand_template("#", FIELDS)}
    FROM {TYPED_FEED} WHERE accepted"""

_FIRST_AND_LATEST_LOAD_CTES = """
    oldest AS (FROM loads QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY id)),
    newest AS (FROM loads QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id))"""

REPLAYED_CURRENT_MART = f"""
    WITH loads AS MATERIALIZED {SNAPSHOT_CURRENT}, {_FIRST_AND_LATEST_LOAD_CTES},
    base AS (
        FROM patient_current UNION ALL
        SELECT * EXCLUDE (snapshot_date) FROM oldest ANTI JOIN patient_current USING (id))
    SELECT b.* REPLACE ({expand_template("if(n.id IS NULL, b.#, n.#) AS #", TRACKED_COLUMNS)}),
        n.snapshot_date AS last_snapshot
    FROM base b LEFT JOIN newest n ON n.id = b.id"""

REPLAYED_HISTORY_MART = f"""
    WITH loads AS MATERIALIZED {SNAPSHOT_VERSIONS}, {_FIRST_AND_LATEST_LOAD_CTES},
    base AS (
        SELECT *, NULL::DATE AS inserted_by FROM patient_history
        UNION ALL SELECT * FROM oldest ANTI JOIN patient_history USING (id))
    SELECT b.* REPLACE (if(n.id IS NULL, b.valid_to, n.valid_to) AS valid_to)
    FROM base b LEFT JOIN newest n ON n.id = b.id"""

LOAD_LOG = f"""
    WITH currents AS MATERIALIZED {SNAPSHOT_CURRENT}, histories AS MATERIALIZED {SNAPSHOT_VERSIONS},
    runs AS (
        SELECT snapshot_date, count(*) FILTER (accepted) AS raw_rows,
            count(*) FILTER (NOT accepted) AS rejected_rows
        FROM {TYPED_FEED} GROUP BY 1),
    states AS (
        SELECT r.snapshot_date, h.valid_to
        FROM runs r JOIN histories h ON h.snapshot_date <= r.snapshot_date
        QUALIFY h.snapshot_date = max(h.snapshot_date) OVER (PARTITION BY r.snapshot_date, h.id))
    SELECT *,
        (SELECT count(DISTINCT id) FROM currents c WHERE c.snapshot_date <= r.snapshot_date)
            AS current_rows,
        (SELECT count(*) FROM states s WHERE s.snapshot_date = r.snapshot_date) AS history_rows,
        (SELECT count(*) FROM states s WHERE s.snapshot_date = r.snapshot_date AND valid_to IS NULL)
            AS open_versions
    FROM runs r"""

DEPARTED_PATIENTS = f"""
    WITH exported AS (
        SELECT md5({clean_string_sql("insurance_number")}) AS id, snapshot_date FROM patient_feed)
    SELECT * FROM (
        SELECT id, insurance_number,
            (SELECT count(*) FROM patient_history WHERE patient_id = c.id) AS versions_deleted,
            (SELECT max(snapshot_date) FROM exported e WHERE e.id = c.id) AS last_exported
        FROM patient_current c)
    WHERE last_exported IS DISTINCT FROM (SELECT max(snapshot_date) FROM patient_feed)"""


def _changes(
    mart: str,
    source: str,
    tracked_columns: tuple[str, ...],
    immutable_columns: tuple[str, ...],
) -> str:
    """Build SQL that compares each row with its previous state, starting from the stored row."""
    return f"""
        SELECT '{mart}' AS mart, * REPLACE ({expand_template("first_value(#) OVER states AS #", immutable_columns)}),
            if(row_number() OVER states = 1, 'insert', 'update') AS change_type
        FROM (FROM {mart} UNION ALL BY NAME FROM {source}) state
        WINDOW states AS (PARTITION BY id ORDER BY snapshot_date NULLS FIRST)
        QUALIFY snapshot_date IS NOT NULL AND (change_type = 'insert'
            OR {expand_template("state.# IS DISTINCT FROM lag(state.#) OVER states", tracked_columns, " OR ")})"""


_IMMUTABLE_VERSION_COLUMNS = ("patient_id", *TRACKED_COLUMNS, "valid_from")

MART_CHANGES = f"""
    SELECT snapshot_date, mart, id, change_type, patient_id, {expand_template("#", CURRENT.columns[1:])},
        valid_from, valid_to
    FROM ({_changes("patient_current", SNAPSHOT_CURRENT, TRACKED_COLUMNS, (*IMMUTABLE_COLUMNS, "insurance_number"))}
        UNION ALL BY NAME
        {_changes("patient_history", SNAPSHOT_VERSIONS, ("valid_to",), _IMMUTABLE_VERSION_COLUMNS)})"""


def _weekly_changes_sql(mart: str) -> str:
    """Build SQL that counts the IDs inserted, updated or deleted since the previous run."""
    return f"""(
        SELECT count(DISTINCT id) FROM (
            SELECT * EXCLUDE (run), count(*) AS times FROM {mart} m
            WHERE m.run IN (r.run, r.run - 1) GROUP BY ALL) WHERE times = 1)"""


WEEKLY_RUNS = f"""
    WITH arrivals AS MATERIALIZED (
        SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start
        FROM {TYPED_FEED}),
    runs AS MATERIALIZED (
        SELECT week_start, max(max(snapshot_date)) OVER so_far AS snapshot_date,
            count(*) AS rows_arrived, row_number() OVER so_far AS run
        FROM arrivals GROUP BY 1 WINDOW so_far AS (ORDER BY week_start)),
    seen AS MATERIALIZED (
        SELECT a.*, run FROM runs r JOIN arrivals a
        ON a.snapshot_date = r.snapshot_date AND a.week_start <= r.week_start),
    currents AS MATERIALIZED {current_rows("(FROM seen WHERE accepted)", "row_id DESC", ", run")},
    histories AS MATERIALIZED {versions("(FROM seen WHERE accepted)", "row_id DESC", ", run")}
    SELECT week_start, snapshot_date, rows_arrived,
        (SELECT count(*) FROM arrivals a WHERE a.week_start = r.week_start
            AND a.snapshot_date < r.snapshot_date) AS rows_superseded,
        (SELECT count(*) FROM seen s WHERE s.run = r.run AND accepted) AS raw_rows,
        (SELECT count(*) FROM seen s WHERE s.run = r.run AND NOT accepted) AS rejected_rows,
        (SELECT count(*) FROM currents c WHERE c.run = r.run) AS current_rows,
        (SELECT count(*) FROM histories h WHERE h.run = r.run) AS history_rows,
        {_weekly_changes_sql("currents")} AS current_changed,
        {_weekly_changes_sql("histories")} AS history_changed
    FROM runs r"""
