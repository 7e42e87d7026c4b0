"""DuckDB reference SQL for the download checks."""

_HTTPS_PATTERN = "'^[hH][tT][tT][pP][sS]://'"
_NAMED_DOWNLOADS = f"""
    SELECT *, coalesce(regexp_matches(url, {_HTTPS_PATTERN}), false) AS accepted,
        if(accepted, string_split(rtrim(url, '/'), '/')[-1], NULL) AS file_name
    FROM downloads"""

CHECKED_URLS = f"""
    SELECT download_id, accepted, file_name, 'transformed_' || file_name AS output_name
    FROM ({_NAMED_DOWNLOADS})"""

OUTCOMES = f"""
    WITH bodies AS (
        SELECT download_id, count(*) AS chunks, sum(octet_length(chunk_bytes))::BIGINT AS bytes
        FROM (SELECT DISTINCT * FROM download_chunks) GROUP BY ALL)
    SELECT download_id,
        CASE WHEN NOT accepted THEN 'refused' WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN content_length <> coalesce(bytes, 0) THEN 'wrong_length' ELSE 'ok' END AS outcome,
        coalesce(chunks, 0) AS n_chunks, coalesce(bytes, 0) AS body_bytes,
        coalesce(NOT regexp_matches(redirect_url, {_HTTPS_PATTERN}), false) AS insecure_redirect
    FROM ({_NAMED_DOWNLOADS}) LEFT JOIN bodies USING (download_id)"""

NAME_COLLISIONS = f"""
    SELECT file_name, count(DISTINCT url) AS n_urls, count(*) AS n_downloads,
        last(url ORDER BY requested_at, download_id) AS last_url
    FROM ({_NAMED_DOWNLOADS}) WHERE accepted GROUP BY file_name HAVING n_urls > 1"""

STALE_NAMES = f"""
    SELECT file_name, url, outcome, requested_at,
        max(requested_at) FILTER (outcome = 'ok') OVER (PARTITION BY file_name) AS landed_at
    FROM ({_NAMED_DOWNLOADS}) JOIN ({OUTCOMES}) USING (download_id) WHERE accepted
    QUALIFY outcome <> 'ok' AND 1 = row_number() OVER (
        PARTITION BY file_name ORDER BY requested_at DESC, download_id DESC)"""
