"""DuckDB SQL equivalent of the only ``training`` query that does not fit a model."""

from scopesift.queries.text_sql import scores_sql

SCORE_EXCERPTS = f"""
SELECT excerpt_id, margin, probability, prediction
FROM ({scores_sql("labeled_excerpts", "excerpt_id")})"""
