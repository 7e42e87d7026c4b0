"""DuckDB reference SQL for the expected results of the recovery drills."""

from petalvault.queries.terms_sql import COLUMNS_SQL, LABEL_SQL, LANDING_CTES

MESSAGES_BY_RUN = f"""
    WITH {LANDING_CTES}
    SELECT if(arrival_no <= (SELECT count(*) // 2 FROM landing_files), 1, 2) AS run_no, {COLUMNS_SQL}
    FROM watched"""

HISTORY_OF_ALL_VERSIONS = f"""
    WITH {LANDING_CTES}
    SELECT file_id, line_no, modified_at, {COLUMNS_SQL}
    FROM by_position JOIN landing_files USING (file_id) WHERE species = {LABEL_SQL}"""
