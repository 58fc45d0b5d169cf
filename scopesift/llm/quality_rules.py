"""Text quality rules using built-in Spark functions: basic counts and divergence from per-language profiles.

Each text's character-class and common-word distributions are compared, by Jensen-Shannon distance, with
reference profiles computed from the corpus. Texts are scanned twice and never shuffled.
"""

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopesift.llm.texts import doc_id, sanitize_text
from scopesift.operators.relational import collect_bounded
from scopesift.scratch import materialize

MAX_LANGUAGES = 2_000

_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
_LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SYMBOLS = "#*$%&|<>"
# Uppercase letters, digits and punctuation. The three remaining classes are lowercase letters, whitespace and other.
_MARKED_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:?!'\x22()\p{Pd}\p{Pi}\p{Pf}¿¡…。、，",
)
_N_CLASSES = len(_MARKED_CLASSES) + 3
_REFERENCES_SCHEMA = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for a text's counts and distances. Distances range from 0 to 1.

    Short texts are noisier, so each squared distance threshold is increased: for character classes, by the
    divergence that ``stray_chars`` unexpected characters would add; for words, by ``chance_factor`` times the
    expected sampling divergence. A language needs ``min_reference_words`` in the corpus to get a reference profile.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_common_words: int = 16
    min_reference_words: int = 2_000
    max_class_distance: float = 0.16
    max_word_distance: float = 0.27
    stray_chars: int = 20
    chance_factor: float = 2.5


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (square root of the base-2 divergence) between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.sqrt(
        F.greatest(
            _array_sum(
                F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2,
            F.lit(0.0),
        )
    )


def _words(text_col: str) -> Column:
    # Java regex matches an explicit character list in one lookup; ranges and categories need a chain of calls.
    return F.array_remove(F.split(text_col, f"[{string.whitespace}]"), "")


def _find_common_words(docs: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    """Return the most frequent lowercase words per language, breaking ties alphabetically."""
    word_pattern = F.lit(
        f"(?<!{_NON_WHITESPACE})[{_LOWERCASE_LETTERS}]++(?!{_NON_WHITESPACE})"
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        docs.filter(F.col("lang").isNotNull())
        .select(
            "lang",
            F.explode_outer(F.regexp_extract_all("text", word_pattern, 0)).alias(
                "word"
            ),
        )
        .filter("word is not null")
        .groupBy("lang", "word")
        .count()
        .withColumn("place", rank)
        .filter(F.col("place") <= rules.n_common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")))
    )
    return dict(collect_bounded(top_words, "list of languages", MAX_LANGUAGES))


def _with_repeat_count(df: DataFrame) -> DataFrame:
    """Replace ``words`` with n_repeat_words, the number of words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent. All trigrams are first sorted as integers (hash in the upper bits,
    position in the lower), and only those with matching hashes are then sorted and compared as strings.
    """
    trigram_hashes = """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 32) | at))"""
    candidate_positions = """transform(
        filter(hashed, (key, i) ->
            shiftright(key ^ get(hashed, i - 1), 32) = 0 or shiftright(key ^ get(hashed, i + 1), 32) = 0),
        key -> int(key & 2147483647))"""
    candidate_trigrams = f"""sort_array(transform(
        {candidate_positions}, at -> named_struct('text', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'at', at)))"""
    repeated = "filter(spelled, (it, i) -> it.text in (get(spelled, i - 1).text, get(spelled, i + 1).text))"
    covered_positions = f"array_distinct(flatten(transform({repeated}, it -> array(it.at, it.at + 1, it.at + 2))))"
    return (
        df.withColumn("hashed", F.expr(trigram_hashes))
        .withColumn("spelled", F.expr(candidate_trigrams))
        .withColumn("n_repeat_words", F.expr(f"bigint(size({covered_positions}))"))
        .drop("words", "hashed", "spelled")
    )


def _compute_text_profiles(
    docs: DataFrame, vocabulary: list[str], rules: QualityRules
) -> DataFrame:
    """Compute each text's counts and its character-class (``classes``) and common-word (``common``) histograms."""

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", "")).cast(
            "bigint"
        )

    remaining_chars = F.regexp_replace(
        "text", f"[{string.whitespace}{string.ascii_lowercase}]+", ""
    )
    tokenized = docs.select(
        "doc_id",
        "lang",
        F.xxhash64("text").alias("text_hash"),
        F.length("text").alias("n_chars"),
        _words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_NON_WHITESPACE)).alias(
            "lines"
        ),
        F.regexp_replace(remaining_chars, f"[{_LOWERCASE_LETTERS}]+", "").alias(
            "marks"
        ),
    )
    with_counts = tokenized.withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.length(F.concat_ws("", "words")).cast("bigint"),
            "n_symbols": count_chars(_SYMBOLS),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
                "bigint"
            ),
            "n_marks": F.length("marks"),
            "marked": F.array(*map(count_chars, _MARKED_CLASSES)),
            "hits": F.filter("words", lambda word: word.isin(vocabulary)),
        }
    )
    n_chars = F.col("n_chars")
    word_chars = F.col("word_chars")
    hits = F.col("hits")
    other_counts = F.array(
        word_chars - F.col("n_marks"),
        n_chars - word_chars,
        F.col("n_marks") - _array_sum(F.col("marked")),
    )
    word_counts = F.transform(
        F.array_distinct(hits),
        lambda w: F.struct(w, F.size(hits) - F.size(F.array_remove(hits, w))),
    )
    histograms = with_counts.withColumns(
        {
            "classes": F.transform(
                F.concat("marked", other_counts), lambda n: _safe_ratio(n, n_chars)
            ),
            "common": F.map_from_entries(word_counts),
        }
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    profiles = _with_repeat_count(
        histograms.drop("lines", "marks", "n_marks", "marked", "hits")
    )
    return profiles.withColumn("base_failed", too_short | too_repetitive)


def _build_reference_profiles(
    profiles: DataFrame, common_words: dict[str, list[str]], rules: QualityRules
) -> list[dict]:
    """Build each language's reference histograms from its deduplicated texts that pass the base rules.

    Class frequencies use the median to be robust to outliers. Rounding limits the distinct values it must buffer.
    """
    lang_words = F.from_json(
        F.lit(json.dumps(common_words)), "map<string, array<string>>"
    )[F.col("lang")]
    word_counts = [
        F.sum(F.col("common")[F.get(lang_words, i)])
        for i in range(rules.n_common_words)
    ]
    medians = [F.median(F.round(F.col("classes")[i], 4)) for i in range(_N_CLASSES)]
    lang_stats = (
        profiles.filter("lang is not null and not base_failed")
        .dropDuplicates(["lang", "text_hash"])
        .groupBy("lang")
        .agg(
            F.sum("n_words").alias("n_words"), F.array(*word_counts), F.array(*medians)
        )
        .filter(F.col("n_words") >= max(rules.min_reference_words, 1))
    )
    references = []
    for lang, n_words, counts, class_freqs in sorted(
        collect_bounded(lang_stats, "list of languages", MAX_LANGUAGES)
    ):
        words = common_words.get(lang, [])
        word_freqs = [(count or 0) / n_words for count in counts[: len(words)]]
        class_freqs = [freq / (sum(class_freqs) or 1) for freq in class_freqs]
        word_freqs.append(max(1 - sum(word_freqs), 0.0))
        references.append(
            {"lang": lang, "classes": class_freqs, "words": words, "shares": word_freqs}
        )
    return references


def _reference_distances(reference: Column) -> Column:
    """Compute a text profile's distances from a reference. The last word histogram bin holds all other words."""
    n_words = F.col("n_words")
    counts = F.transform(
        reference["words"], lambda word: F.coalesce(F.col("common")[word], F.lit(0.0))
    )
    word_freqs = F.transform(
        F.array_append(counts, n_words - _array_sum(counts)),
        lambda count: _safe_ratio(count, n_words),
    )
    return F.struct(
        jensen_shannon(word_freqs, reference["shares"]).alias("word_distance"),
        jensen_shannon(F.col("classes"), reference["classes"]).alias("class_distance"),
        reference["lang"].alias("nearest_lang"),
    )


def _flag_outliers(distances: Column, rules: QualityRules) -> Column:
    """Return a (diverges, distances) struct, where ``diverges`` is true if either distance exceeds its threshold."""
    sampling_noise = rules.chance_factor * rules.n_common_words / (8 * math.log(2))
    class_threshold = F.sqrt(
        rules.max_class_distance**2
        + _safe_ratio(F.lit(rules.stray_chars / 2), F.col("n_chars"))
    )
    word_threshold = F.sqrt(
        rules.max_word_distance**2
        + _safe_ratio(F.lit(sampling_noise), F.col("n_words"))
    )
    diverges = (distances["class_distance"] > class_threshold) | (
        distances["word_distance"] > word_threshold
    )
    return F.struct(diverges.alias("diverges"), distances.alias("distances"))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on every row of ``docs``, which must also have a ``lang`` column.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too short or too
    repetitive), kept, nearest_lang, class_distance and word_distance.

    A text is kept if it passes the base rules and is within both thresholds for any language, so a wrong or
    null ``lang`` alone doesn't reject it. nearest_lang is the matching language with the smallest word distance,
    or the nearest overall if none match, with ties broken by name. Only the base rules apply if the text's
    language has no reference profile, or if there are no references at all. A null or empty text has no words and
    fails the base rules. Duplicate rows are all returned, but count once in the references.
    """
    texts = docs.select(
        doc_id(),
        F.col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
    )
    common_words = _find_common_words(texts, rules)
    vocabulary = sorted({word for words in common_words.values() for word in words})
    profiles = materialize(_compute_text_profiles(texts, vocabulary, rules), "profiles")
    references = _build_reference_profiles(profiles, common_words, rules)

    distances = F.transform(
        F.from_json(F.lit(json.dumps(references)), _REFERENCES_SCHEMA),
        _reference_distances,
    )
    with_best_match = profiles.withColumn(
        "best", F.array_min(F.transform(distances, lambda x: _flag_outliers(x, rules)))
    )
    thresholds_apply = F.col("lang").isNull() | F.col("lang").isin(
        [reference["lang"] for reference in references]
    )
    diverges = F.coalesce(thresholds_apply & F.col("best.diverges"), F.lit(False))
    return with_best_match.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & ~diverges).alias("kept"),
        *(
            f"best.distances.{name}"
            for name in ("nearest_lang", "class_distance", "word_distance")
        ),
    )
