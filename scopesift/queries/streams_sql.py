"""DuckDB SQL for the expected results of the ``streams`` queries after all input has been processed."""

from scopesift.queries.collection_sql import PATHS, REPORTS, SUCCESSES
from scopesift.queries.corpus_sql import RECORDS
from scopesift.queries.evaluation_sql import LOG, macro_metrics_sql

STREAM_REPORT_LINKS = f"""
WITH {PATHS}
SELECT link AS url, min(complete_at) AS discovered_at FROM paths GROUP BY link"""

STREAM_PDF_STORE = f"""
WITH {SUCCESSES}
SELECT filename, download_id, url, fetched_at, octet_length(content) AS n_bytes,
    md5(content) AS content_md5
FROM successes
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY fetched_at DESC, download_id DESC) = 1"""

STREAM_ASSEMBLE_REPORTS = f"""
WITH {REPORTS},
arrivals AS (
    SELECT filename, max(first_at) AS completed_at, sum(n_records)::BIGINT AS n_records
    FROM (
        SELECT filename, page_no, min(extracted_at) AS first_at, count(DISTINCT record_id) AS n_records
        FROM report_pages
        GROUP BY ALL)
    GROUP BY filename)
SELECT filename, n_pages, text, completed_at, n_records - n_pages AS n_superseded
FROM reports JOIN arrivals USING (filename)
WHERE complete"""

STREAM_LABEL_REPORTS = f"""
WITH {RECORDS}
SELECT exchange, year, count(*) AS n_reports, count(*) FILTER (reason = 'scope3_current') AS n_scope3,
    count(*) FILTER (reason = 'scope12_only') AS n_scope12_only,
    count(*) FILTER (reason = 'scope3_ambiguous') AS n_ambiguous,
    count(*) FILTER (reason = 'no_scope') AS n_no_scope, max(modified_at) AS last_modified_at
FROM records JOIN text_files USING (filename)
GROUP BY exchange, year"""

STREAM_FETCH_HEALTH = """
SELECT source, site_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_attempts, count(*) FILTER (status < 400) AS n_ok,
    count(*) FILTER (status BETWEEN 400 AND 499) AS n_client_errors,
    count(*) FILTER (status >= 500) AS n_server_errors, count(*) FILTER (status IS NULL) AS n_no_response
FROM (
    SELECT 'page' AS source, fetch_id, site_id, fetched_at, status FROM page_fetches
    UNION SELECT 'download', download_id, site_id, fetched_at, status FROM pdf_downloads)
GROUP BY ALL"""

STREAM_MODEL_METRICS = f"""
WITH {LOG},
windowed AS (
    SELECT *, to_timestamp((floor(epoch(logged_at) / 86400) - unnest(range(7))) * 86400) AS window_start
    FROM finals)
SELECT model, window_start, n_rows, accuracy, f1
FROM ({macro_metrics_sql("windowed", "model, window_start")})"""
