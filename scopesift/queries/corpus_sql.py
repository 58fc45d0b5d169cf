"""DuckDB SQL equivalents of the deterministic ``corpus`` queries."""

from scopesift.queries.collection_sql import MERGED_FILES, REPORTS
from scopesift.queries.text_sql import (
    PHRASES,
    excerpts_sql,
    lower,
    rule_labels_sql,
    scores_sql,
    strip,
)


def _decode_files_sql(table: str) -> str:
    return rf"""
    SELECT filename, regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS text,
        length(text) AS n_chars,
        CASE WHEN content IS NULL THEN 'unreadable' WHEN text IS NULL THEN 'invalid_utf8' END AS error
    FROM {table}
    WHERE ends_with(filename, '.txt')"""


SCAN_TEXT_CORPUS = _decode_files_sql("text_files")

PARSE_FILENAMES = r"""
SELECT filename,
    CASE pattern WHEN 1 THEN a.ticker WHEN 2 THEN 'UNK_' || b.number ELSE 'Unknown' END AS company_name,
    CASE pattern WHEN 1 THEN a.exchange WHEN 2 THEN b.exchange ELSE 'Unknown' END AS exchange,
    CASE pattern WHEN 1 THEN a.year WHEN 2 THEN b.year ELSE 'Unknown' END AS year,
    pattern, replace(filename, '.txt', '') AS original_filename
FROM (
    SELECT *, CASE WHEN a.year != '' THEN 1 WHEN b.year != '' THEN 2 ELSE 0 END AS pattern
    FROM (
        SELECT filename,
            regexp_extract(
                filename, '([A-Z]+)_([A-Z]+)_(\p{Nd}{4})\.txt', ['exchange', 'ticker', 'year']) AS a,
            regexp_extract(
                filename, 'report_(\p{Nd}+)_([A-Z]+)_(\p{Nd}{4})\.txt', ['number', 'exchange', 'year']) AS b
        FROM text_files))"""

RECORDS = f"""
files AS MATERIALIZED ({SCAN_TEXT_CORPUS}),
texts AS (SELECT filename, text FROM files WHERE error IS NULL),
names AS ({PARSE_FILENAMES}),
excerpts AS MATERIALIZED (SELECT * EXCLUDE (text) FROM ({excerpts_sql("texts")})),
records AS MATERIALIZED (SELECT * FROM ({rule_labels_sql("excerpts")}) JOIN names USING (filename))"""

EXTRACT_EXCERPTS = (
    f"WITH {RECORDS} SELECT filename, anchor, position, text_excerpt FROM excerpts"
)

LABEL_REPORTS = f"""
WITH {RECORDS}
SELECT filename, company_name, exchange, year, text_excerpt, rule_label AS label, reason,
    original_filename
FROM records"""

REFRESH_LABELS = f"""
WITH {RECORDS}, {MERGED_FILES},
merged_texts AS MATERIALIZED (SELECT * FROM ({_decode_files_sql("merged_files")}) WHERE error IS NULL),
merged_excerpts AS MATERIALIZED ({excerpts_sql("merged_texts")})
SELECT filename, fresh.rule_label AS label, fresh.reason, records.rule_label AS previous_label,
    CASE WHEN records.rule_label IS NULL THEN 'new'
        WHEN records.rule_label != fresh.rule_label THEN 'flipped' ELSE 'same' END AS change
FROM ({rule_labels_sql("merged_excerpts")}) AS fresh LEFT JOIN records USING (filename)"""

LABELING_OUTCOMES = f"""
WITH {RECORDS}
SELECT coalesce(error, reason) AS outcome, coalesce(anchor, 'none') AS anchor, count(*) AS n_files,
    count(*) FILTER (names.pattern = 0) AS n_unparsed_names,
    count(*) / (SELECT count(*) FROM files) AS share, (SELECT count(*) FROM files) >= 50 AS enough_files
FROM files JOIN names USING (filename) LEFT JOIN records USING (filename)
GROUP BY 1, 2"""

MISSED_DISCLOSURES = f"""
WITH {RECORDS},
lowered AS MATERIALIZED (SELECT *, {lower("text")} AS low FROM texts),
starts AS (
    SELECT filename, (sum(length(piece) + 5) OVER (PARTITION BY filename ORDER BY place) - 4)::BIGINT AS position
    FROM (
        SELECT filename, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT filename, array_pop_back(string_split(low, 'scope')) AS pieces FROM lowered))),
passages AS MATERIALIZED (
    SELECT filename, position,
        left({strip("substr(text, position, 500 + greatest(gap - 1, 0))")}, 1000) AS text_excerpt
    FROM (
        SELECT *, strpos(substr(low, position + 500), chr(10) || chr(10)) AS gap
        FROM starts JOIN lowered USING (filename)))
SELECT filename, count(*) AS n_passages, sum(rule_label)::BIGINT AS n_positive,
    arg_min(rule_label, position) AS first_label,
    min(position) FILTER (rule_label = 1) AS first_positive_position,
    first_label = 0 AND n_positive > 0 AS missed
FROM ({rule_labels_sql("passages")})
GROUP BY filename"""

_PHRASES = ", ".join(
    f"('{flag}', '{term}')" for flag, terms in PHRASES.items() for term in terms
)

LEXICON_TERM_HITS = rf"""
WITH {RECORDS},
phrases(flag, term) AS (VALUES {_PHRASES}),
hits AS MATERIALIZED (
    SELECT filename, rule_label, flag, term,
        NOT regexp_matches(low, '(^|[^\pL\pN_])' || term || '($|[^\pL\pN_])') AS inside_word
    FROM (SELECT *, {lower("text_excerpt")} AS low FROM records) JOIN phrases ON contains(low, term)),
judged AS (
    SELECT hit.flag, hit.term, hit.inside_word, hit.rule_label != coalesce(
        bool_or(other.flag = 'scope3') AND bool_or(other.flag IN ('reporting', 'environmental'))
            AND NOT bool_or(other.flag = 'future'), false)::INT AS decisive
    FROM hits AS hit LEFT JOIN hits AS other ON other.filename = hit.filename AND other.term != hit.term
    GROUP BY hit.filename, hit.flag, hit.term, hit.inside_word, hit.rule_label)
SELECT flag, term, count(decisive) AS n_excerpts, count(*) FILTER (inside_word) AS n_inside_word,
    count(*) FILTER (decisive) AS n_decisive
FROM phrases LEFT JOIN judged USING (flag, term)
GROUP BY ALL"""

EVIDENCE_PAGES = f"""
WITH {REPORTS},
excerpts AS MATERIALIZED (SELECT * EXCLUDE (text) FROM ({excerpts_sql("reports")})),
pages AS MATERIALIZED (SELECT filename, page_no, {lower("page_text")} AS page FROM kept_pages)
SELECT filename, anchor, min(page_no) FILTER (contains(page, anchor)) AS anchor_page,
    arg_min(strpos(page, anchor)::INT, page_no) FILTER (contains(page, anchor)) AS page_position,
    rule_label AS label,
    coalesce(list(page_no ORDER BY page_no) FILTER (regexp_matches(page, 'scope (3|iii)')), []) AS scope3_pages
FROM ({rule_labels_sql("excerpts")}) JOIN pages USING (filename)
GROUP BY filename, anchor, rule_label"""

DISCLOSURE_RATES = f"""
WITH {RECORDS}
SELECT coalesce(records.exchange, '(all)') AS exchange, coalesce(records.year, '(all)') AS year,
    count(*) AS n_reports,
    count(DISTINCT (records.exchange, company_name)) FILTER (company_name != 'Unknown') AS n_companies,
    count(*) FILTER (rule_label = 1) AS n_scope3,
    count(*) FILTER (reason = 'scope12_only') AS n_scope12_only, avg(rule_label) AS scope3_rate
FROM records
GROUP BY CUBE (records.exchange, records.year)
HAVING count(*) > 0"""

_COMPANY_YEARS = f"""{RECORDS},
company_years AS (
    SELECT exchange, company_name, try_cast(year AS INT) AS year, count(*) AS n,
        bool_or(rule_label = 1) AS discloses
    FROM records
    WHERE records.year != 'Unknown'
    GROUP BY ALL)"""

COMPANY_DISCLOSURE_HISTORY = f"""
WITH {_COMPANY_YEARS}
SELECT exchange, company_name, sum(n)::BIGINT AS n_reports, min(year) AS first_year,
    max(year) AS last_year, (last_year - first_year + 1 - count(*))::INT AS n_missing_years,
    min(year) FILTER (discloses) AS first_scope3_year,
    CASE WHEN first_scope3_year IS NULL THEN 'never' WHEN bool_and(discloses) THEN 'always'
        WHEN max(year) FILTER (discloses) = last_year THEN 'adopted' ELSE 'lapsed' END AS status
FROM company_years
GROUP BY exchange, company_name"""

DISCLOSURE_TRANSITIONS = f"""
WITH {_COMPANY_YEARS}
SELECT this.exchange, this.year, count(*) FILTER (prior.year IS NULL) AS n_no_prior,
    count(*) FILTER (this.discloses AND NOT prior.discloses) AS n_started,
    count(*) FILTER (this.discloses AND prior.discloses) AS n_kept,
    count(*) FILTER (NOT this.discloses AND prior.discloses) AS n_dropped,
    count(*) FILTER (NOT this.discloses AND NOT prior.discloses) AS n_neither
FROM company_years AS this LEFT JOIN company_years AS prior
    ON prior.exchange = this.exchange AND prior.company_name = this.company_name
        AND prior.year = this.year - 1
GROUP BY ALL"""

CLASSIFY_REPORTS = f"""
WITH {RECORDS}
SELECT filename, company_name, exchange, year, margin, probability, prediction
FROM ({scores_sql("records", "filename")})"""

RULE_MODEL_AGREEMENT = f"""
WITH {RECORDS}
SELECT exchange, reason, count(*) AS n_reports, sum(prediction)::BIGINT AS n_model_positive,
    count(*) FILTER (prediction != rule_label) AS n_disagree, 1 - n_disagree / n_reports AS agreement,
    avg(probability) AS mean_probability
FROM ({scores_sql("records", "filename")})
GROUP BY exchange, reason"""
