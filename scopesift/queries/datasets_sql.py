"""DuckDB SQL equivalents of the deterministic ``datasets`` queries, excluding those that parse uploads."""

from scopesift.queries.evaluation_sql import macro_metrics_sql
from scopesift.queries.text_sql import rule_labels_sql

EXPORT_DATASET_CSV = """
SELECT nullif(company_name, '') AS company_name, nullif(exchange, '') AS exchange,
    nullif(year, '') AS year, nullif(text_excerpt, '') AS text_excerpt, label,
    nullif(original_filename, '') AS original_filename
FROM labeled_excerpts
WHERE split = 'train'"""

RULE_LABELS = f"""
SELECT excerpt_id, scope1, scope2, scope3, reporting, environmental, future, rule_label, reason
FROM ({rule_labels_sql("labeled_excerpts")})"""

RULE_ACCURACY = f"""
WITH predictions AS MATERIALIZED (
    SELECT split, label, rule_label AS prediction
    FROM ({rule_labels_sql("labeled_excerpts")})
    WHERE label IN (0, 1))
SELECT * EXCLUDE (n_rows)
FROM (
    SELECT split, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM predictions
    GROUP BY split)
JOIN ({macro_metrics_sql("predictions", "split")}) USING (split)"""

CLASS_WEIGHTS = """
SELECT split, label_class, n_rows, n_rows / n_all AS share,
    if(label_class = 'invalid', NULL, n_valid / (n_classes * n_rows)) AS weight
FROM (
    SELECT split, if(label IN (0, 1), label::VARCHAR, 'invalid') AS label_class, count(*) AS n_rows
    FROM labeled_excerpts
    GROUP BY ALL)
JOIN (
    SELECT split, count(*) AS n_all, count(*) FILTER (label IN (0, 1)) AS n_valid,
        count(DISTINCT label) FILTER (label IN (0, 1)) AS n_classes
    FROM labeled_excerpts
    GROUP BY split) USING (split)"""
