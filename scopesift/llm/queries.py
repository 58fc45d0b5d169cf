"""Queries that run each operator on a full table with default settings. Each takes a session and a data folder.

For large outputs, such as token ids, the query returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.llm import tables
from scopesift.llm.encoding import decode, encode_documents, ids_to_bytes
from scopesift.llm.licenses import scan_licenses
from scopesift.llm.packing import pack_documents
from scopesift.llm.passages import deduplicate_passages
from scopesift.llm.personal_data import RECOGNIZERS, find_personal_data
from scopesift.llm.quality_classifier import fit_quality
from scopesift.llm.quality_rules import apply_quality_rules
from scopesift.llm.simhash import near_duplicate_groups
from scopesift.llm.supervision import held_out
from scopesift.llm.toxicity import fit_toxicity
from scopesift.llm.vector_search import build_index, search_index


def nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, excluding self-matches."""
    vectors = tables.embeddings(spark, folder)
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII count per base kind, a digest of those spans, and all spans as kind:start:end."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(tables.documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _with_held_out_flag(scores: DataFrame, label_kind: str) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out(*tables.HELD_OUT[label_kind]).alias("held_out"),
        "score",
        "predicted",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = tables.documents(spark, folder)
    return _with_held_out_flag(
        fit_quality(docs, tables.load_training_labels(spark, folder, "quality")).score(
            docs
        ),
        "quality",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = tables.load_default_vocabulary(spark)
    return encode_documents(tables.documents(spark, folder), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_to_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def passage_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's passages that duplicate an earlier document, and its text with them removed."""
    return deduplicate_passages(tables.documents(spark, folder))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token ids, keeping ``ids`` as the last column."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return piece_digests(
        pack_documents(
            tables.documents(spark, folder), tables.load_default_vocabulary(spark)
        )
    ).drop("ids")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(tables.documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out from training."""
    docs = tables.documents(spark, folder)
    return _with_held_out_flag(
        fit_toxicity(docs, tables.load_training_labels(spark, folder, "toxic")).score(
            docs
        ),
        "toxic",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its distances from the nearest language, and whether it passes the rules."""
    return apply_quality_rules(tables.documents(spark, folder))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license text matches in each document, with the best match and the most restrictive category."""
    return scan_licenses(tables.documents(spark, folder))
