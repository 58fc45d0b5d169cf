"""DuckDB SQL equivalents of the ``features`` queries that do not require linear algebra."""

from scopesift.queries.text_sql import NORMALIZED, term_counts_sql

NORMALIZE_TEXT = f"SELECT excerpt_id, {NORMALIZED} AS normalized FROM labeled_excerpts"

EXCERPT_TERMS = f"""
SELECT excerpt_id, term, if(contains(term, ' '), 2, 1) AS n_words, occurrences
FROM ({term_counts_sql("labeled_excerpts", "excerpt_id")})"""

_VOCABULARY = f"""
terms AS MATERIALIZED ({EXCERPT_TERMS}),
training AS (SELECT excerpt_id FROM labeled_excerpts WHERE split = 'train' AND label IN (0, 1)),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count,
        ln((1 + (SELECT count(*) FROM training)) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT term, sum(occurrences)::BIGINT AS total_count, count(*) AS doc_count
        FROM terms JOIN training USING (excerpt_id)
        GROUP BY term
        ORDER BY total_count DESC, term
        LIMIT 600))"""

TFIDF_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

TFIDF_FEATURES = f"""
WITH {_VOCABULARY},
weights AS (
    SELECT excerpt_id, term_index, term,
        occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY excerpt_id)) AS weight
    FROM terms JOIN vocabulary USING (term))
SELECT excerpt_id, coalesce(term_index, -1) AS term_index, split, term, coalesce(weight, 0) AS weight
FROM labeled_excerpts LEFT JOIN weights USING (excerpt_id)
WHERE split IN ('train', 'validation') AND label IN (0, 1)"""

EMBED_EXCERPTS = f"""
WITH texts AS MATERIALIZED (
    SELECT excerpt_id, list_filter(string_split({NORMALIZED}, ' '), lambda piece: piece != '') AS tokens
    FROM labeled_excerpts),
fallback AS (SELECT weights FROM encoder_tokens WHERE token = '[UNK]'),
found AS (
    SELECT excerpt_id, weights IS NULL AS is_unknown, coalesce(weights, (FROM fallback))::DOUBLE[] AS vector
    FROM (SELECT excerpt_id, unnest(tokens[:128]) AS token FROM texts) LEFT JOIN encoder_tokens USING (token)),
means AS (
    SELECT excerpt_id, max(n_unknown) AS n_unknown, list(mean ORDER BY dimension) AS embedding
    FROM (
        SELECT excerpt_id, dimension, avg(value) AS mean, count(*) FILTER (is_unknown) AS n_unknown
        FROM (SELECT *, unnest(vector) AS value, generate_subscripts(vector, 1) AS dimension FROM found)
        GROUP BY ALL)
    GROUP BY excerpt_id)
SELECT excerpt_id, least(len(tokens), 128)::INT AS n_tokens, coalesce(n_unknown, 0)::INT AS n_unknown,
    len(tokens) > 128 AS truncated,
    coalesce(embedding, (SELECT list_transform(weights, lambda weight: 0::DOUBLE) FROM fallback)) AS embedding
FROM texts LEFT JOIN means USING (excerpt_id)"""
