"""Shared DuckDB SQL fragments for text processing."""

# The labelling rule's phrases, deliberately duplicated so that an error in the settings causes a result mismatch.
PHRASES = {
    "scope1": ("scope 1", "scope i", "ghg scope 1"),
    "scope2": ("scope 2", "scope ii", "ghg scope 2"),
    "scope3": ("scope 3", "scope iii", "ghg scope 3"),
    "reporting": (
        "reported",
        "disclosed",
        "disclosure",
        "report",
        "emissions inventory",
        "calculated",
        "measured",
    ),
    "environmental": (
        "sustainability",
        "carbon footprint",
        "environmental impact",
        "climate strategy",
    ),
    "future": ("plan to", "intend to", "will", "future", "aim to"),
}
SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def lower(expr: str) -> str:
    """Build SQL for full Unicode lower-casing; DuckDB's built-in mishandles the dotted I and final sigma."""
    return rf"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def excerpts_sql(table: str) -> str:
    """Build SQL that adds anchor, position and text_excerpt to ``table``, derived from its ``text`` column."""
    return f"""
    SELECT * EXCLUDE (low, gap), CASE
        WHEN position IS NOT NULL
            THEN left({strip("substr(text, position, 500 + greatest(gap - 1, 0))")}, 1000)
        ELSE {strip("left(text, 1000)")} || if(length(text) > 1000, '...', '') END AS text_excerpt
    FROM (
        SELECT *, strpos(substr(low, position + 500), chr(10) || chr(10)) AS gap
        FROM (
            SELECT *, strpos(low, anchor) AS position
            FROM (
                SELECT *, CASE
                    WHEN contains(low, 'scope') THEN 'scope'
                    WHEN contains(low, 'emissions') THEN 'emissions'
                    WHEN contains(low, 'sustainability') THEN 'sustainability'
                    WHEN contains(low, 'environmental') THEN 'environmental'
                    WHEN contains(low, 'climate') THEN 'climate' END AS anchor
                FROM (SELECT *, {lower("text")} AS low FROM {table}))))"""


def rule_labels_sql(table: str) -> str:
    """Build SQL that adds the phrase flags, rule_label and reason to ``table``, derived from ``text_excerpt``."""
    flag_columns = ", ".join(
        " OR ".join(f"contains(low, '{phrase}')" for phrase in phrases) + f" AS {flag}"
        for flag, phrases in PHRASES.items()
    )
    return f"""
    SELECT * EXCLUDE (low), (scope3 AND (reporting OR environmental) AND NOT future)::INT AS rule_label,
        CASE WHEN rule_label = 1 THEN 'scope3_current' WHEN scope3 THEN 'scope3_ambiguous'
            WHEN scope1 OR scope2 THEN 'scope12_only' ELSE 'no_scope' END AS reason
    FROM (SELECT *, {flag_columns} FROM (SELECT *, {lower("coalesce(text_excerpt, '')")} AS low FROM {table}))"""


NORMALIZED = rf"""regexp_replace(
    regexp_replace({strip(lower("coalesce(text_excerpt, 'nan')"))}, '{SPACE}+', ' ', 'g'),
    '[^\pL\pN_ ]', '', 'g')"""


def term_counts_sql(table: str, key: str) -> str:
    """Build SQL that counts the unigrams and bigrams in each ``text_excerpt`` as (key, term, occurrences)."""
    return f"""
    SELECT {key}, term, count(*) AS occurrences
    FROM (
        SELECT {key}, unnest([token, pair]) AS term
        FROM (
            SELECT {key}, token, token || ' ' || lead(token) OVER (PARTITION BY {key} ORDER BY place) AS pair
            FROM (
                SELECT {key}, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
                FROM (SELECT {key}, string_split({NORMALIZED}, ' ') AS pieces FROM {table}))
            WHERE length(token) >= 2 AND token NOT IN (SELECT word FROM stop_words)))
    WHERE term IS NOT NULL
    GROUP BY ALL"""


def scores_sql(table: str, key: str) -> str:
    """Build SQL that adds the saved model's margin, probability and prediction to ``table``."""
    return f"""
    SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction
    FROM (
        SELECT * EXCLUDE (product), coalesce(product, 0)
            + coalesce((SELECT weight FROM saved_model WHERE term = '<intercept>'), 0) AS margin
        FROM {table} LEFT JOIN (
            SELECT {key},
                sum(occurrences * idf * weight) / nullif(sqrt(sum((occurrences * idf) ** 2)), 0) AS product
            FROM ({term_counts_sql(table, key)}) JOIN saved_model USING (term)
            GROUP BY ALL) USING ({key}))"""
