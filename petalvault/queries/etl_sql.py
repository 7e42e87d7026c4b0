"""DuckDB reference SQL for the expected sink contents after the end-to-end jobs."""

from petalvault.queries.terms_sql import COLUMNS_SQL, LABEL_SQL, LANDING_CTES

OUTPUT_ROWS_BY_FILE = f"""
    WITH {LANDING_CTES} SELECT 'transformed_' || file_name AS output_name, {COLUMNS_SQL} FROM reloaded"""

LATEST_VERSION_ROWS = f"""
    WITH {LANDING_CTES}
    SELECT file_name, file_id, line_no, {COLUMNS_SQL}
    FROM by_position JOIN last_versions USING (file_id) WHERE species = {LABEL_SQL}"""

SINKS_AFTER_BATCH_LOAD = f"""
    SELECT unnest(['csv', 'table', 'topic']) AS sink, {COLUMNS_SQL}
    FROM measurements WHERE species = {LABEL_SQL}"""

SINKS_AFTER_STREAMING = f"""
    WITH {LANDING_CTES}
    SELECT 'topic' AS sink, {COLUMNS_SQL} FROM watched
    UNION ALL
    SELECT unnest(['csv', 'table']), {COLUMNS_SQL} FROM watched
    WHERE arrival_no = (SELECT max(arrival_no) FROM watched)"""

FILE_LOG = f"""
    WITH {LANDING_CTES},
    counted AS (
        SELECT v.file_id, arrival_no, previous_file_id, count(line_no) AS n_rows,
            count(*) FILTER (species = {LABEL_SQL}) AS n_kept
        FROM versions v
        LEFT JOIN by_position r ON r.file_id = v.file_id AND previous_file_id IS NULL
        GROUP BY ALL)
    SELECT file_id,
        CASE WHEN previous_file_id IS NOT NULL THEN 'ignored' WHEN n_rows = 0 THEN 'empty'
            WHEN n_kept = 0 THEN 'no_match' ELSE 'loaded' END AS outcome,
        n_rows, n_kept, (sum(n_kept) OVER (ORDER BY arrival_no))::BIGINT AS published_so_far
    FROM counted"""
