"""Windowed aggregations over the crawl and prediction logs.

There is no watermark, because rows must count in their event-time window however late they arrive.
The state holds the IDs seen and a few counters per window, and each micro-batch upserts the windows
that it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.functions import scores
from scopesift.functions.urls import is_successful_response
from scopesift.operators.run_logs import is_scored
from scopesift.sources.stores import UpsertStore
from scopesift.streaming.job import StreamJob, deduplicate_events


def union_fetch_attempts(fetches_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Union page fetches and downloads into one log, distinguished by a ``source`` column."""
    common_cols = ("site_id", "fetched_at", "status")
    return fetches_df.selectExpr(
        "'page' as source", "fetch_id as id", *common_cols
    ).union(
        downloads_df.selectExpr(
            "'download' as source", "download_id as id", *common_cols
        )
    )


class FetchHealth(StreamJob):
    """Counts attempts from a ``union_fetch_attempts`` stream by outcome, per source, site and UTC hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "source string, site_id bigint, hour_start timestamp, n_attempts bigint, n_ok bigint, "
            "n_client_errors bigint, n_server_errors bigint, n_no_response bigint"
        )
        self.hours = UpsertStore(
            spark, f"{output}/hours", schema, ["source", "site_id", "hour_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_events(stream_df, ["source", "id"])
            .groupBy("source", "site_id", F.window("fetched_at", "1 hour"))
            .agg(
                F.count("*").alias("n_attempts"),
                F.count_if(is_successful_response()).alias("n_ok"),
                F.expr("count_if(status between 400 and 499) as n_client_errors"),
                F.expr("count_if(status >= 500) as n_server_errors"),
                F.expr("count_if(status is null) as n_no_response"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df)

    def current(self) -> DataFrame:
        return self.hours.read()


class ModelMetrics(StreamJob):
    """Tracks each model's validation accuracy and macro F1 in 7-day windows that slide at UTC midnight."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "model string, window_start timestamp, tn bigint, fp bigint, fn bigint, tp bigint"
        schema += ", n_rows bigint, accuracy double, f1 double"
        self.weeks = UpsertStore(
            spark, f"{output}/weeks", schema, ["model", "window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        final_predictions_df = stream_df.filter(is_scored("final"))
        final_predictions_df = final_predictions_df.select(
            "log_id", "model", "label", "prediction", "logged_at"
        )
        return (
            deduplicate_events(final_predictions_df, ["log_id"])
            .groupBy("model", F.window("logged_at", "7 days", "1 day"))
            .agg(*scores.confusion_count_aggs())
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "n_rows": scores.confusion_total(),
                }
            )
            .withColumns(
                {"accuracy": scores.accuracy(), "f1": scores.macro_average("f1")}
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.upsert(batch_df)

    def current(self) -> DataFrame:
        return self.weeks.read().drop(*scores.CONFUSION_CELLS)
