"""Audits of the labelling rule on a corpus: outcome counts, missed disclosures and phrase matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.functions import excerpts, rule
from scopesift.functions.filenames import detect_filename_pattern
from scopesift.functions.text import WORD
from scopesift.operators.labeling import with_rule_label
from scopesift.operators.relational import create_local_table
from scopesift.settings import (
    DatasetSettings,
    ExcerptSettings,
    LabelingSettings,
    Lexicon,
)


def count_outcomes(
    labeled_files: DataFrame, min_files: int = DatasetSettings.min_files
) -> DataFrame:
    """Count all files in a labelling run by outcome (error or reason) and anchor."""
    counts = labeled_files.groupBy(
        F.coalesce("error", "reason").alias("outcome"),
        F.coalesce("anchor", F.lit("none")).alias("anchor"),
    ).agg(
        F.count("*").alias("n_files"),
        F.count_if(detect_filename_pattern(F.col("filename")) == 0).alias(
            "n_unparsed_names"
        ),
    )
    # A global collect_list is safe: there is one row per outcome and anchor, a few dozen at most.
    collected = counts.selectExpr(
        "collect_list(struct(*)) as outcomes", "sum(n_files) as total"
    )
    summary_cols = {
        "share": F.expr("n_files / total"),
        "enough_files": F.col("total") >= min_files,
    }
    return (
        collected.selectExpr("inline(outcomes)", "total")
        .withColumns(summary_cols)
        .drop("total")
    )


def extract_all_passages(
    texts: DataFrame, settings: ExcerptSettings = ExcerptSettings()
) -> DataFrame:
    """Return (filename, position, text_excerpt) for each occurrence of the top-priority anchor, in linear time.

    Every passage is extracted like the first, but one truncated inside a run of whitespace may omit that run.
    """
    lowered, start = F.col("lowered"), F.col("place")
    passage = excerpts.cut_excerpt(
        F.col("text"), start, excerpts.passage_end(lowered, start, settings), settings
    )
    return (
        texts.select("filename", "text", F.lower("text").alias("lowered"))
        .filter(lowered.contains(settings.anchors[0]))
        .select(
            "filename",
            F.inline(excerpts.anchor_blocks(F.col("text"), lowered, settings)),
        )
        .withColumn("place", F.explode("positions"))
        .select(
            "filename",
            (F.col("offset") + start).cast("bigint").alias("position"),
            passage.alias("text_excerpt"),
        )
    )


def find_missed_disclosures(
    texts: DataFrame, settings: LabelingSettings = LabelingSettings()
) -> DataFrame:
    """Find missed disclosures by labelling the passage at every occurrence of the top-priority anchor.

    A report is ``missed`` if its first passage is labelled 0 and a later one is labelled 1. Passages are
    labelled and partially aggregated map-side, so only a few numbers per report are shuffled.
    """
    return (
        with_rule_label(extract_all_passages(texts, settings.excerpt), settings.lexicon)
        .groupBy("filename")
        .agg(
            F.count("*").alias("n_passages"),
            F.sum("label").alias("n_positive"),
            F.min_by("label", "position").alias("first_label"),
            F.expr("min(position) filter (where label = 1) as first_positive_position"),
        )
        .withColumn("missed", F.expr("first_label = 0 and n_positive > 0"))
    )


def _true_indices(conditions: list[Column]) -> Column:
    """Return an array of the indices of the conditions that are true."""
    indices = [
        F.when(condition, index).otherwise(-1)
        for index, condition in enumerate(conditions)
    ]
    return F.array_remove(F.array(*indices), -1)


def count_phrase_hits(
    excerpts_df: DataFrame, lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Count, per lexicon phrase, the excerpts where it matches, matches only inside words, or is decisive.

    A phrase is decisive if removing only that phrase would change the excerpt's label. Excerpts are first
    grouped by their set of matched phrases, so the rule is re-evaluated per set instead of per excerpt.
    """
    entries = [
        (flag, term) for flag, terms in lexicon.by_flag().items() for term in terms
    ]

    def evaluate_rule(matches_sql: str) -> Column:
        def has_flag(flag: str) -> Column:
            indices_sql = ", ".join(
                str(index) for index, entry in enumerate(entries) if entry[0] == flag
            )
            return F.expr(f"arrays_overlap({matches_sql}, array({indices_sql}))")

        return rule.discloses({flag: has_flag(flag) for flag in lexicon.by_flag()})

    lowered = F.col("lowered")
    substring_matches = [lowered.contains(term) for _, term in entries]
    # Putting the phrase before the lookbehind lets the regex engine skip directly between literal matches.
    # Java measures lookbehind in UTF-16 code units, and one letter can take two.
    whole_word_matches = [
        F.array_contains("found", index)
        & lowered.rlike(rf"\Q{term}\E(?![{WORD}])(?<![{WORD}]{{1,2}}\Q{term}\E)")
        for index, (_, term) in enumerate(entries)
    ]
    is_decisive = evaluate_rule("found") != evaluate_rule("array_remove(found, number)")
    hits = (
        excerpts_df.select(rule.to_search_text(F.col("text_excerpt")).alias("lowered"))
        .withColumn("found", _true_indices(substring_matches))
        .groupBy("found", _true_indices(whole_word_matches).alias("alone"))
        .count()
        .withColumn("number", F.explode_outer("found"))
        .groupBy("number")
        .agg(
            F.sum("count").alias("n_excerpts"),
            F.expr(
                "sum(count) filter (where not array_contains(alone, number)) as n_inside_word"
            ),
            F.sum(F.when(is_decisive, F.col("count"))).alias("n_decisive"),
        )
    )
    indexed_entries = [(index, *entry) for index, entry in enumerate(entries)]
    phrases = create_local_table(
        excerpts_df.sparkSession,
        indexed_entries,
        "number int, flag string, term string",
    )
    return phrases.join(hits, "number", "left").drop("number").fillna(0)


def compute_model_agreement(scored_records: DataFrame) -> DataFrame:
    """Compute the agreement between classifier predictions and rule labels, by exchange and reason."""
    return scored_records.groupBy("exchange", "reason").agg(
        F.count("*").alias("n_reports"),
        F.sum("prediction").alias("n_model_positive"),
        F.expr("count_if(prediction != label) as n_disagree"),
        F.expr("1 - count_if(prediction != label) / count(*) as agreement"),
        F.avg("probability").alias("mean_probability"),
    )
