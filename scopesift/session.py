"""Spark session setup, with default configuration tuned for these jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows contain whole documents, so the default batch of 4096 rows could use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches between the JVM and Python, unless a limit is already configured."""
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, str(_BATCH_BYTES))


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    conf = (
        SparkConf()
        .setAppName("scopesift")
        .setAll(list((DEFAULTS | (options or {})).items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
