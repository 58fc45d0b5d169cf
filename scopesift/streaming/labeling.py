"""Streaming jobs that label and classify reports as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions import rule
from scopesift.functions.pdf import PageExtractor, simple_pages
from scopesift.functions.text import join_pages
from scopesift.functions.urls import is_successful_response
from scopesift.operators.classifiers import TextClassifier
from scopesift.operators.downloads import extract_pages
from scopesift.operators.labeling import (
    RECORD_COLUMNS,
    label_files,
    with_excerpts,
    with_rule_label,
)
from scopesift.scratch import checkpoint
from scopesift.settings import LabelingSettings
from scopesift.sources.stores import UpsertStore, open_label_store
from scopesift.streaming.job import StreamJob

_REASON_COUNTS = {
    "n_scope3": rule.SCOPE3_CURRENT,
    "n_scope12_only": rule.SCOPE12_ONLY,
    "n_ambiguous": rule.SCOPE3_AMBIGUOUS,
    "n_no_scope": rule.NO_SCOPE,
}


class ReportLabeling(StreamJob):
    """Labels a stream of text files and maintains counts per exchange and year.

    Partial counts are keyed by batch ID, so a replayed micro-batch overwrites them instead of
    double-counting, and computing totals never requires a scan of the records.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: LabelingSettings = LabelingSettings(),
    ):
        super().__init__(spark, output)
        self.rules = rules
        self.labels = open_label_store(spark, f"{output}/labels")
        self.skipped = UpsertStore(
            spark, f"{output}/skipped", "filename string, error string", ["filename"]
        )
        counts_ddl = "".join(
            f"{name} bigint, " for name in ("n_reports", *_REASON_COUNTS)
        )
        schema = f"batch_id bigint, exchange string, year string, {counts_ddl}last_modified_at timestamp"
        self.tallies = UpsertStore(
            spark, f"{output}/tallies", schema, ["batch_id", "exchange", "year"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return label_files(stream_df, self.rules).select(
            *RECORD_COLUMNS, "modified_at", "error"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        valid_df = batch_df.filter("error is null")
        self.labels.upsert(valid_df)
        self.skipped.upsert(batch_df.filter("error is not null"))
        counts_df = valid_df.groupBy("exchange", "year").agg(
            F.count("*").alias("n_reports"),
            *(
                F.count_if(F.col("reason") == reason).alias(name)
                for name, reason in _REASON_COUNTS.items()
            ),
            F.max("modified_at").alias("last_modified_at"),
        )
        self.tallies.upsert(counts_df.withColumn("batch_id", F.lit(batch_id)))

    def current(self) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("n_reports", *_REASON_COUNTS)]
        last_modified_at = F.max("last_modified_at").alias("last_modified_at")
        return (
            self.tallies.read()
            .groupBy("exchange", "year")
            .agg(*totals, last_modified_at)
        )


class DownloadClassification(StreamJob):
    """Parses each PDF in a stream of downloads and classifies it with both the rule and a saved model.

    Parsing and scoring run in one narrow stage; only the results are shuffled, for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: TextClassifier,
        rules: LabelingSettings = LabelingSettings(),
        extractor: PageExtractor = simple_pages,
    ):
        super().__init__(spark, output)
        self.model = model
        self.rules = rules
        self.extractor = extractor
        download_ddl = "download_id bigint, url string"
        key_cols = ["download_id"]
        prediction_ddl = "rule_label int, probability double, prediction int"
        self.results = UpsertStore(
            spark, f"{output}/results", f"{download_ddl}, {prediction_ddl}", key_cols
        )
        self.unreadable = UpsertStore(
            spark, f"{output}/unreadable", f"{download_ddl}, error string", key_cols
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pdfs_df = stream_df.filter(is_successful_response()).select(
            "download_id", "url", "content"
        )
        texts_df = extract_pages(pdfs_df, self.extractor).withColumn(
            "text", join_pages(F.col("pages"))
        )
        excerpts_df = with_excerpts(texts_df, self.rules.excerpt)
        labeled_df = with_rule_label(
            excerpts_df, self.rules.lexicon, label="rule_label"
        )
        return self.model.score(labeled_df).select(*self.results.schema.names, "error")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.dropDuplicates(["download_id"]))
        self.results.upsert(batch_df.filter("error is null"))
        self.unreadable.upsert(batch_df.filter("error is not null"))

    def current(self) -> DataFrame:
        return self.results.read()
