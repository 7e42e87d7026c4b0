"""DuckDB SQL for the encrypted store queries that need no encryption or decryption."""

from petalvault.queries.terms_sql import COLUMNS_SQL, LABEL_SQL

FIRST_FIVE_ROWS = (
    f"SELECT row_id, {COLUMNS_SQL} FROM encrypted_rows ORDER BY row_id LIMIT 5"
)

STORED_ROWS = "SELECT * FROM encrypted_rows"

ROWS_BY_SOURCE_OUTPUT = f"""
    SELECT 'transformed_' || source_name AS output_name, {COLUMNS_SQL} FROM measurements"""

TABLE_ROWS = (
    f"SELECT row_id, {COLUMNS_SQL} FROM measurements WHERE species = {LABEL_SQL}"
)

ROWS_BY_SPECIES_OUTPUT = f"""
    SELECT row_id,
        if(count(*) OVER (PARTITION BY species) * 100 >= count(*) OVER (), species, NULL)
            AS output_label,
        {COLUMNS_SQL}
    FROM measurements"""

REUSED_NONCES = rf"""
    WITH cells AS (
        SELECT row_id, regexp_replace(unnest([{COLUMNS_SQL}]), '[ \t\r\n]', '', 'g') AS cell
        FROM encrypted_rows),
    tokens AS (
        SELECT row_id, hex(from_base64(
            if(regexp_full_match(cell, '[A-Za-z0-9+/]+=?=?') AND length(cell) % 4 = 0, cell, NULL)
        )) AS digits
        FROM cells)
    SELECT lower(digits[1:24]) AS nonce_hex, count(*) AS n_cells,
        count(DISTINCT digits) AS n_tokens, min(row_id) AS first_row_id
    FROM tokens WHERE length(digits) >= 56 GROUP BY nonce_hex HAVING n_cells > 1"""

ROWS_BY_RUN = f"SELECT row_id, if(species = {LABEL_SQL}, 1, 2) AS run_no, {COLUMNS_SQL} FROM measurements"
