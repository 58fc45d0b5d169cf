"""Term extraction, vocabulary building and TF-IDF vectorisation."""

import json
from dataclasses import dataclass, replace

from pyspark.ml.feature import CountVectorizerModel, NGram, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions import vectors
from scopesift.functions.text import tokenize
from scopesift.operators.relational import collect_bounded
from scopesift.scratch import checkpoint
from scopesift.settings import TokenizerSettings

# The empty string is never a real term, so it serves as a sentinel to count rows and pad an empty vocabulary.
_NO_TERM = ""


def rules_from_table(stop_words: DataFrame) -> TokenizerSettings:
    """Return the default tokenizer settings with stop words from the table's ``word`` column."""
    word_rows = collect_bounded(stop_words.select("word"), "stop word list")
    return TokenizerSettings(stop_words=tuple(sorted(row.word for row in word_rows)))


def _stop_words(settings: TokenizerSettings) -> tuple[str, ...]:
    if settings.stop_words is None:
        return tuple(StopWordsRemover.loadDefaultStopWords("english"))
    return settings.stop_words


def _with_words(
    df: DataFrame, settings: TokenizerSettings, text: str = "text_excerpt"
) -> DataFrame:
    """Add ``_words``, the tokens of the ``text`` column with stop words removed."""
    remover = StopWordsRemover(
        inputCol="_tokens",
        outputCol="_words",
        stopWords=[_NO_TERM, *_stop_words(settings)],
        caseSensitive=True,
    )
    return remover.transform(
        df.withColumn("_tokens", tokenize(F.col(text), settings.min_token_chars))
    ).drop("_tokens")


def _words_to_terms(df: DataFrame, settings: TokenizerSettings) -> DataFrame:
    ngram_cols = ["_words", *(f"_grams{n}" for n in range(2, settings.max_words + 1))]
    for n, output_col in enumerate(ngram_cols[1:], start=2):
        df = NGram(n=n, inputCol=ngram_cols[0], outputCol=output_col).transform(df)
    return df.withColumn("terms", F.concat(*ngram_cols)).drop(*ngram_cols)


def with_terms(
    df: DataFrame, settings: TokenizerSettings, text: str = "text_excerpt"
) -> DataFrame:
    """Add ``terms``, the tokens and n-grams of the ``text`` column after stop word removal.

    Flatten the column with ``explode_outer``. With plain ``explode``, the optimiser adds an
    empty-array filter that repeats the entire tokenisation.
    """
    return _words_to_terms(_with_words(df, settings, text), settings)


def count_terms(df: DataFrame, key: str, settings: TokenizerSettings) -> DataFrame:
    """Return (key, term, n_words, occurrences) for each distinct term in each excerpt.

    Sorting makes equal terms adjacent, so they can be run-length counted within the row without a shuffle.
    """
    is_run_boundary = "at = 0 or at = size(terms) or terms[at] != terms[at - 1]"
    return (
        with_terms(df, settings)
        .selectExpr(key, "sort_array(terms) as terms")
        .selectExpr(
            "*", f"filter(sequence(0, size(terms)), at -> {is_run_boundary}) as edges"
        )
        .selectExpr("*", "posexplode(slice(edges, 2, size(edges))) as (run, run_end)")
        .selectExpr(
            key,
            "terms[run_end - 1] as term",
            "bigint(run_end - edges[run]) as occurrences",
        )
        .selectExpr(
            key,
            "term",
            "length(term) - length(replace(term, ' ')) + 1 as n_words",
            "occurrences",
        )
    )


def build_vocabulary(train_df: DataFrame, settings: TokenizerSettings) -> DataFrame:
    """Compute (term, term_index, total_count, doc_count, idf) for the most frequent terms in one pass.

    Ties are broken by ascending term, and terms are indexed in sorted order. The idf is
    ln((1 + rows) / (1 + doc_count)) + 1; MLlib's ``IDF`` omits the final + 1, and its
    ``CountVectorizer`` breaks ties arbitrarily.
    """
    return _select_top_terms(with_terms(train_df, settings), settings)


def _select_top_terms(df: DataFrame, settings: TokenizerSettings) -> DataFrame:
    term_arrays = df.select(
        "terms", F.array_append(F.array_distinct("terms"), _NO_TERM).alias("once")
    )
    exploded = term_arrays.selectExpr(
        "size(once) as n_once", "posexplode(concat(once, terms)) as (place, term)"
    )
    is_sentinel = F.col("term") == _NO_TERM
    top_terms = (
        exploded.groupBy("term")
        .agg(
            F.expr("count_if(place >= n_once) as total_count"),
            F.expr("count_if(place < n_once) as doc_count"),
        )
        .orderBy(is_sentinel.desc(), F.desc("total_count"), "term")
        .limit(settings.vocabulary_size + 1)
    )
    # The sentinel entry holds the row count and sorts before every real term.
    sorted_terms = top_terms.selectExpr(
        "sort_array(collect_list(struct(term, total_count, doc_count))) as terms"
    )
    return sorted_terms.selectExpr(
        "get(terms, 0).doc_count as n_rows",
        "posexplode(slice(terms, 2, size(terms))) as (term_index, entry)",
    ).selectExpr(
        "entry.term",
        "term_index",
        "entry.total_count",
        "entry.doc_count",
        "ln((1 + n_rows) / (1 + entry.doc_count)) + 1 as idf",
    )


@dataclass(frozen=True)
class Vectorizer:
    """A fitted vocabulary that converts excerpts to L2-normalised TF-IDF vectors."""

    rules: TokenizerSettings
    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, settings: TokenizerSettings) -> "Vectorizer":
        return cls._fit_terms(with_terms(train_df, settings), settings)

    @classmethod
    def _fit_terms(cls, df: DataFrame, settings: TokenizerSettings) -> "Vectorizer":
        settings = replace(settings, stop_words=_stop_words(settings))
        vocabulary = sorted(
            _select_top_terms(df, settings)
            .select("term_index", "term", "idf")
            .collect()
        )
        return cls(
            settings,
            tuple(row.term for row in vocabulary),
            tuple(row.idf for row in vocabulary),
        )

    @classmethod
    def fit_transform(
        cls, train_df: DataFrame, settings: TokenizerSettings, *keep_cols: str
    ) -> tuple["Vectorizer", DataFrame]:
        """Fit a vectorizer and return it along with the training rows' ``keep_cols`` and ``features``.

        The input is evaluated and tokenised once. Tokens are checkpointed as a string, which is smaller than an array.
        """
        tokenized = checkpoint(
            _with_words(train_df, settings).select(
                *keep_cols, F.array_join("_words", " ").alias("_words")
            )
        )
        df = _words_to_terms(
            tokenized.withColumn(
                "_words", F.array_remove(F.split("_words", " "), _NO_TERM)
            ),
            settings,
        )
        vectorizer = cls._fit_terms(df, settings)
        return vectorizer, vectorizer._terms_to_features(df)

    @property
    def width(self) -> int:
        return len(self.terms)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the sparse vector of ``text_excerpt``. Works row by row, so it supports streaming."""
        return self._terms_to_features(with_terms(df, self.rules))

    def _terms_to_features(self, df: DataFrame) -> DataFrame:
        count_vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.terms) or [_NO_TERM], inputCol="terms", outputCol="features"
        )
        features = F.col("features")
        weighted = vectors.scale_entries(features, vectors.constant_vector(self.idf))
        normalized = vectors.sparse_vector(
            features["indices"], vectors.l2_normalize(F.col("_weighted"))
        )
        return (
            count_vectorizer.transform(df)
            .withColumn("features", F.unwrap_udt(features))
            .withColumn("_weighted", weighted)
            .withColumn("features", normalized)
            .drop("terms", "_weighted")
        )

    def entries(self, df: DataFrame) -> DataFrame:
        """Explode each excerpt into one row per term, adding term_index, term and weight.

        An excerpt with no in-vocabulary terms produces one row with index -1 and weight 0.
        """
        vocabulary = F.from_json(F.lit(json.dumps(self.terms)), "array<string>")
        index_weight_pairs = F.inline_outer(
            F.arrays_zip("features.indices", "features.values")
        )
        return (
            self.transform(df)
            .select(*df.columns, index_weight_pairs.alias("term_index", "weight"))
            .withColumn("term", vocabulary[F.col("term_index")])
            .fillna({"term_index": -1, "weight": 0.0})
        )
