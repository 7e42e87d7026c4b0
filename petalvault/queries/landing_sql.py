"""DuckDB SQL for the landing folder queries."""

from petalvault.layout import FLOWERS
from petalvault.queries.terms_sql import (
    LABEL_SQL,
    LANDING_CTES,
    MEASURES_SQL,
    number,
    histogram_sql,
)

ROWS_BY_HEADER = f"WITH {LANDING_CTES} SELECT * FROM by_header"

COLUMN_TYPES = f"""
    WITH {LANDING_CTES},
    names AS (
        SELECT file_id, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS column_name
        FROM headers),
    cells AS (SELECT names.*, f[column_no] AS cell FROM names LEFT JOIN data_lines USING (file_id))
    SELECT file_id, column_no, column_name,
        CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and({number("cell")} IS NOT NULL OR cell IN ('NaN', 'Inf', '-Inf'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(cell) AS n_values
    FROM cells GROUP BY file_id, column_no, column_name"""

HEADER_KINDS = f"""
    WITH {LANDING_CTES}
    SELECT file_id,
        CASE WHEN f IS NULL THEN 'none' WHEN f = {list(FLOWERS.columns)} THEN 'standard'
            WHEN list_contains(f, 'species') THEN 'by_name'
            WHEN {number("f[1]")} IS NOT NULL THEN 'data'
            WHEN len(f) = 5 THEN 'foreign' ELSE 'unusable' END AS header_kind,
        coalesce(len(f), 0)::INT AS n_fields,
        (SELECT count(*) FROM data_lines d
            WHERE d.file_id = h.file_id AND d.line_text = h.line_text) AS n_repeats
    FROM landing_files LEFT JOIN headers h USING (file_id)"""

QUARANTINED_LINES = f"""
    WITH {LANDING_CTES}
    SELECT file_id, line_no,
        CASE WHEN len(f) < 5 THEN 'short' WHEN len(f) > 5 THEN 'long'
            WHEN list_count(f[1:4]) > list_count([{MEASURES_SQL}]) THEN 'bad_number'
            WHEN species IS NULL THEN 'no_species' END AS reason,
        line_text
    FROM data_lines JOIN by_position USING (file_id, line_no) WHERE reason IS NOT NULL"""

VERSION_CHANGES = f"""
    WITH {LANDING_CTES},
    texts AS (SELECT file_id, line_text, count(*) AS n FROM data_lines GROUP BY ALL),
    compared AS (
        SELECT *,
            (SELECT coalesce(sum(least(a.n, b.n)), 0)::BIGINT
                FROM texts a JOIN texts b USING (line_text)
                WHERE a.file_id = v.file_id AND b.file_id = v.previous_file_id) AS n_same,
            (SELECT count(*) FROM data_lines d WHERE d.file_id = v.file_id) AS n_new,
            (SELECT count(*) FROM data_lines d WHERE d.file_id = v.previous_file_id) AS n_old
        FROM versions v WHERE previous_file_id IS NOT NULL)
    SELECT file_id, file_name, previous_file_id, n_same,
        n_new - n_same AS n_added, n_old - n_same AS n_removed
    FROM compared"""

DUPLICATE_FILES = f"""
    WITH {LANDING_CTES},
    contents AS (
        SELECT file_id, list(line_text ORDER BY line_text) AS texts FROM data_lines GROUP BY ALL)
    SELECT file_id, first_value(file_id) OVER alike AS first_file_id,
        file_name = first_value(file_name) OVER alike AS same_name, len(texts) AS n_lines
    FROM contents JOIN versions USING (file_id)
    WINDOW alike AS (PARTITION BY texts ORDER BY arrival_no)
    QUALIFY file_id <> first_file_id"""

DIVERGING_NAMES = f"""
    WITH {LANDING_CTES},
    sides AS (
        SELECT file_name, 'batch' AS side FROM reloaded
        UNION ALL SELECT file_name, 'stream' FROM watched
        UNION ALL SELECT file_name, 'both' FROM (
            SELECT file_name, {MEASURES_SQL} FROM reloaded
            INTERSECT ALL SELECT file_name, {MEASURES_SQL} FROM watched))
    SELECT file_name, count(*) FILTER (side = 'batch') AS n_batch,
        count(*) FILTER (side = 'stream') AS n_stream, count(*) FILTER (side = 'both') AS n_common
    FROM sides GROUP BY file_name HAVING n_batch <> n_common OR n_stream <> n_common"""

HISTOGRAM_OF_ALL_LINES = histogram_sql(
    f"WITH {LANDING_CTES} SELECT petal_width AS v FROM by_position WHERE species = {LABEL_SQL}"
)
