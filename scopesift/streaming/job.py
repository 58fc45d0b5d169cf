"""Shared checkpointing, triggers and idempotent micro-batch processing for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scopesift.sources.stores import UpsertStore

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_events(events_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream of narrow rows by ``key_cols``, no matter how late duplicates arrive.

    A streaming ``dropDuplicates`` has no map-side aggregation, so millions of copies of a row would
    all be shuffled to one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return events_df.mapInArrow(deduplicate_batches, events_df.schema).dropDuplicates(
        key_cols
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain their stores and checkpoint under ``output``.

    On restart, Spark replays the unfinished micro-batch with the same rows. Jobs write only keyed
    upserts, so the replay is idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of the prepared stream into the stores."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def compact(self) -> None:
        """Compact each store into one version. Must not run concurrently with a micro-batch."""
        for member in vars(self).values():
            if isinstance(member, UpsertStore):
                member.compact()

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute'), or with ``availableNow`` if unset.

        Every micro-batch adds a version to the stores. Set ``compact_every`` to compact them after
        that many batches, which keeps reads fast.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint_dir = f"{self.output}/checkpoints/{type(self).__name__}"
        with _apply_default_conf(stream_df.sparkSession, _STATE_STORE_CONF):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.current()
