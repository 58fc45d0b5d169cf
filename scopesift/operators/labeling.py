"""Convert text files to labelled records. Every step is a projection, so text is never shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions import excerpts, rule
from scopesift.functions.filenames import parse_filename_metadata
from scopesift.functions.text import decode_utf8, decoding_error
from scopesift.settings import ExcerptSettings, LabelingSettings, Lexicon

RECORD_COLUMNS = (
    "filename",
    "company_name",
    "exchange",
    "year",
    "text_excerpt",
    "label",
    "reason",
    "original_filename",
)


def decode_corpus(files: DataFrame) -> DataFrame:
    """Decode the '.txt' files, replacing ``content`` with ``text``, or with ``error`` if decoding fails."""
    content = F.col("content")
    decoded_columns = {"text": decode_utf8(content), "error": decoding_error(content)}
    return (
        files.filter(F.col("filename").endswith(".txt"))
        .withColumns(decoded_columns)
        .drop("content")
    )


def with_excerpts(
    texts: DataFrame, rules: ExcerptSettings = ExcerptSettings()
) -> DataFrame:
    """Add the anchor, position and text_excerpt columns, derived from ``text``.

    Each intermediate result has its own column so that the text is lower-cased and searched only once.
    """
    lowercase_text = F.col("_lowered")
    position = F.col("position")
    excerpt = excerpts.cut_excerpt(F.col("text"), position, F.col("_end"), rules)
    return (
        texts.withColumn("_lowered", F.lower("text"))
        .withColumn("anchor", excerpts.find_anchor(lowercase_text, rules))
        .withColumn("position", F.instr(lowercase_text, F.col("anchor")))
        .withColumn("_end", excerpts.passage_end(lowercase_text, position, rules))
        .withColumns({"text_excerpt": excerpt, "position": position.cast("bigint")})
        .drop("_lowered", "_end")
    )


def with_rule_label(
    df: DataFrame,
    lexicon: Lexicon = Lexicon(),
    label: str = "label",
    show_flags: bool = False,
) -> DataFrame:
    """Add the keyword rule's label and ``reason`` for ``text_excerpt``, plus its flags if ``show_flags`` is set."""
    flags = rule.keyword_flags(F.col("_lowered"), lexicon)
    df = df.withColumn("_lowered", rule.to_search_text(F.col("text_excerpt")))
    if show_flags:
        df, flags = df.withColumns(flags), {name: F.col(name) for name in flags}
    df = df.withColumn("reason", rule.rule_reason(flags)).drop("_lowered")
    return df.withColumn(label, rule.reason_to_label(F.col("reason")))


def extract_file_excerpts(
    files: DataFrame, rules: LabelingSettings = LabelingSettings()
) -> DataFrame:
    """Return each '.txt' file with the metadata parsed from its name and either its excerpt or its ``error``."""
    file_excerpts = with_excerpts(decode_corpus(files), rules.excerpt)
    return file_excerpts.withColumns(
        parse_filename_metadata(F.col("filename"), rules.exchange_first)
    )


def nullify_on_error(df: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null in rows with an ``error``, since they are meaningless for an unreadable file."""
    is_readable = F.col("error").isNull()
    return df.withColumns({name: F.when(is_readable, F.col(name)) for name in columns})


def label_files(
    files: DataFrame, rules: LabelingSettings = LabelingSettings()
) -> DataFrame:
    """Add label and reason to the output of ``extract_file_excerpts``, based only on the excerpt."""
    labeled = with_rule_label(
        extract_file_excerpts(files, rules).drop("text"), rules.lexicon
    )
    return nullify_on_error(labeled, "label", "reason")


def build_labeled_records(
    files: DataFrame, rules: LabelingSettings = LabelingSettings()
) -> DataFrame:
    """Return one labelled record for each readable '.txt' file."""
    return label_files(files, rules).filter("error is null").select(*RECORD_COLUMNS)
