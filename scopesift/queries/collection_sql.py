"""DuckDB SQL equivalents of the deterministic ``collection`` queries, except those that decompress PDFs."""

# '&amp;' is the only named HTML entity that is decoded.
HREFS = r"""
fetches AS (SELECT DISTINCT * FROM page_fetches),
tags AS (
    SELECT fetch_id, unnest(found) AS attributes, generate_subscripts(found, 1) AS place
    FROM (
        SELECT fetch_id, regexp_extract_all(html,
            '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script|$)|<style\b.*?(?:</style|$)'
            || '|<a(\s(?:"[^"]*"|''[^'']*''|[^>"''])*)>', 1) AS found
        FROM fetches)),
raw_hrefs AS (
    SELECT fetch_id, place, regexp_replace(
        list_filter(
            regexp_extract_all(attributes, '[^\s=/]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|\S*))?'),
            lambda attribute: regexp_matches(attribute, '(?i)^href(\s*=|$)'))[-1],
        '(?is)^href\s*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3') AS raw
    FROM tags),
hrefs AS (
    SELECT fetch_id, site_id, url, fetched_at, status,
        row_number() OVER (PARTITION BY fetch_id ORDER BY place)::INT AS link_no,
        array_to_string(list_transform(
            regexp_extract_all(raw, '(?s)&#x?[0-9a-fA-F]+;|&amp;|[^&]+|&|^$'),
            lambda piece: CASE
                WHEN piece = '&amp;' THEN '&'
                WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INT)
                ELSE piece END), '') AS href
    FROM raw_hrefs JOIN fetches USING (fetch_id)
    WHERE raw IS NOT NULL)"""

SEEDS = """
seeds AS (
    SELECT *, base_url || '/company-directory/industry/' || industry || '?page=' || page AS url
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS page
        FROM (
            SELECT *, unnest(['energy', 'technology', 'manufacturing', 'finance', 'automotive',
                'food', 'healthcare', 'retail']) AS industry
            FROM crawl_sites)))"""

_RESOLVED = "if(starts_with(href, '/'), base_url || href, href)"
_IS_REPORT = (
    "(ends_with(lower(link), '.pdf') OR contains(lower(link), 'annual-report'))"
)
_HAS_YEAR = "regexp_matches(link, '202[0-5]')"
_CAPTURED_PAGES = "(SELECT url FROM page_fetches WHERE status < 400)"

PATHS = f"""{HREFS}, {SEEDS},
listings AS (
    SELECT seeds.site_id, base_url, industry, page, fetch_id, fetched_at, base_url || href AS company_url
    FROM seeds JOIN hrefs USING (url)
    WHERE status < 400 AND contains(href, '/Company/')),
paths AS (
    SELECT listings.site_id, company_url, {_RESOLVED} AS link,
        greatest(listings.fetched_at, hrefs.fetched_at) AS complete_at
    FROM listings JOIN hrefs ON hrefs.url = company_url
    WHERE status < 400 AND {_IS_REPORT} AND {_HAS_YEAR})"""

FILENAME = r"""coalesce(
    nullif(regexp_extract(url, '/([^/]+\.pdf)$', 1), ''), 'report_' || md5(url) || '.pdf')"""

SUCCESSES = f"""
successes AS (
    SELECT DISTINCT download_id, site_id, url, fetched_at, coalesce(content, ''::BLOB) AS content,
        {FILENAME} AS filename
    FROM pdf_downloads
    WHERE status < 400)"""

REPORTS = """
kept_pages AS (
    SELECT *, max(page_count) OVER (PARTITION BY filename) AS expected
    FROM report_pages
    QUALIFY row_number() OVER (
        PARTITION BY filename, page_no ORDER BY extracted_at DESC, record_id DESC) = 1),
reports AS (
    SELECT filename, count(*)::INT AS n_pages,
        count(*) FILTER (page_no BETWEEN 1 AND expected) >= max(expected) AS complete,
        string_agg(coalesce(page_text, '') || chr(10), '' ORDER BY page_no) AS text
    FROM kept_pages
    GROUP BY filename)"""

MERGED_FILES = f"""{REPORTS},
merged_files AS (
    SELECT filename, coalesce(arrived.content, stored.content) AS content,
        CASE WHEN arrived.filename IS NULL THEN 'kept' WHEN stored.filename IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
    FROM text_files AS stored FULL JOIN (
        SELECT left(filename, -4) || '.txt' AS filename, encode(text) AS content
        FROM reports
        WHERE complete AND ends_with(reports.filename, '.pdf')) AS arrived USING (filename))"""

SEED_FETCH_OUTCOMES = f"""
WITH {SEEDS}
SELECT seeds.site_id, industry, page, url,
    count(DISTINCT fetch_id) AS attempts,
    count(DISTINCT fetch_id) FILTER (status < 400) AS successes,
    CASE WHEN successes > 0 THEN 'ok' WHEN attempts > 0 THEN 'failed' ELSE 'missing' END AS outcome,
    first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
FROM seeds LEFT JOIN page_fetches USING (url)
GROUP BY 1, 2, 3, 4"""

EXTRACT_LINKS = f"WITH {HREFS} SELECT fetch_id, link_no, href FROM hrefs"

DIRECTORY_COMPANIES = f"""
WITH {PATHS}
SELECT site_id, industry, company_url, min(page) AS first_page, count(DISTINCT fetch_id) AS n_listings,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    company_url IN {_CAPTURED_PAGES} AS captured
FROM listings
GROUP BY 1, 2, 3"""

SCREEN_REPORT_LINKS = f"""
WITH {HREFS}
SELECT site_id, link, {_IS_REPORT} AS is_report, {_HAS_YEAR} AS has_year,
    is_report AND has_year AS kept, n_pages
FROM (
    SELECT site_id, {_RESOLVED} AS link, count(DISTINCT url) AS n_pages
    FROM hrefs JOIN crawl_sites USING (site_id)
    WHERE status < 400 AND contains(url, '/Company/')
    GROUP BY ALL)"""

DISCOVER_REPORT_LINKS = f"""
WITH {PATHS}
SELECT link AS url, count(DISTINCT company_url) AS n_companies FROM paths GROUP BY link"""

CRAWL_FUNNEL = f"""
WITH {PATHS}
SELECT site_id, seeds_captured, coalesce(companies, 0) AS companies,
    coalesce(companies_captured, 0) AS companies_captured, coalesce(links, 0) AS links,
    coalesce(links_captured, 0) AS links_captured, coalesce(links, 0) >= 50 AS enough_links
FROM (
    SELECT site_id, count(*) FILTER (url IN {_CAPTURED_PAGES}) AS seeds_captured
    FROM seeds GROUP BY site_id)
LEFT JOIN (
    SELECT site_id, count(DISTINCT company_url) AS companies,
        count(DISTINCT company_url) FILTER (company_url IN {_CAPTURED_PAGES}) AS companies_captured
    FROM listings GROUP BY site_id) USING (site_id)
LEFT JOIN (
    SELECT site_id, count(DISTINCT link) AS links,
        count(DISTINCT link) FILTER (link IN (SELECT url FROM pdf_downloads WHERE status < 400))
            AS links_captured
    FROM paths GROUP BY site_id) USING (site_id)"""

CRAWL_REACHABILITY = f"""
WITH RECURSIVE {HREFS}, {SEEDS},
steps AS MATERIALIZED (
    SELECT DISTINCT url, href FROM hrefs
    WHERE status < 400 AND (starts_with(href, '/company-directory/') OR starts_with(href, '/Company/'))),
reached(site_id, url, base_url, depth) USING KEY (site_id, url) AS (
    SELECT site_id, url, base_url, 0 FROM seeds
    UNION ALL
    SELECT DISTINCT site_id, base_url || href, base_url, depth + 1
    FROM reached AS frontier JOIN steps USING (url)
    WHERE NOT EXISTS (
        FROM recurring.reached AS seen
        WHERE seen.site_id = frontier.site_id AND seen.url = frontier.base_url || href))
SELECT site_id, url, depth, url IN {_CAPTURED_PAGES} AS captured FROM reached"""

DOWNLOAD_REPORTS = f"""
WITH {PATHS}, {SUCCESSES},
links AS (SELECT DISTINCT link AS url FROM paths),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY fetched_at DESC, download_id DESC) AS place
    FROM successes SEMI JOIN links USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, download_id DESC) = 1)
SELECT url, {FILENAME} AS filename,
    CASE WHEN place = 1 THEN 'stored' WHEN place > 1 THEN 'overwritten'
        WHEN url IN (SELECT url FROM pdf_downloads) THEN 'failed' ELSE 'missing' END AS outcome,
    download_id, octet_length(content) AS n_bytes
FROM links LEFT JOIN latest USING (url)"""

FILENAME_COLLISIONS = f"""
WITH {SUCCESSES}
SELECT filename, count(DISTINCT url) AS n_urls, count(DISTINCT site_id) AS n_sites,
    count(DISTINCT content) AS n_contents,
    first(url ORDER BY fetched_at DESC, download_id DESC) AS kept_url
FROM successes
GROUP BY filename
HAVING n_urls > 1"""

CONCAT_PAGES = f"WITH {REPORTS} SELECT * FROM reports"

UPSERT_TEXT_STORE = f"""
WITH {MERGED_FILES}
SELECT filename, action, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM merged_files"""
