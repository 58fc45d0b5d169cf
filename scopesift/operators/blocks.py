"""Training rows cached as Arrow blocks, for iterative algorithms that make many passes over the data."""

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCHEMA = "value binary"
_MIN_ROWS_PER_TASK = 500
_MAX_ROWS_PER_TASK = 200_000
_FAN_IN = 32


def _serialize(value: object) -> pa.RecordBatch:
    return pa.record_batch({"value": pa.array([pickle.dumps(value)], pa.binary())})


def _deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(value.as_buffer()) for batch in batches for value in batch["value"]
    )


def _combine_per_partition(
    values: DataFrame, combine_fn: Callable[[Iterator], object]
) -> DataFrame:
    return values.mapInArrow(
        lambda batches: [_serialize(combine_fn(_deserialize(batches)))], _SCHEMA
    )


class Blocks:
    """A context manager that caches rows as Arrow blocks and unpersists them on exit.

    A block is one Arrow batch stored as a single binary value, so each pass copies bytes to the Python workers
    instead of converting every row again. Rows are partitioned by ``shard``, which defaults to ``key_hash``,
    and sorted within partitions by ``key_hash``. The partition count depends only on the row count, so the
    layout is the same on any cluster, and blocks are recomputed deterministically after an executor is lost.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        key_hash: Column,
        shard: Column | None = None,
    ):
        # Partition count and size both scale with the square root of the row count, up to the size limit.
        self._n_tasks = max(
            2,
            math.isqrt(n_rows // _MIN_ROWS_PER_TASK),
            math.ceil(n_rows / _MAX_ROWS_PER_TASK),
        )
        partition_id = F.pmod(
            key_hash if shard is None else shard, F.lit(self._n_tasks)
        ).cast("int")
        partitioned = rows.repartitionById(
            self._n_tasks, partition_id
        ).sortWithinPartitions(key_hash)
        self._blocks = partitioned.mapInArrow(
            lambda batches: map(_serialize, batches), _SCHEMA
        )

    def __enter__(self) -> "Blocks":
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(
        self, aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
    ) -> np.ndarray:
        """Apply ``aggregate_fn`` to each partition's blocks and sum the results with a tree reduction."""
        partials, n_partials = (
            _combine_per_partition(self._blocks, aggregate_fn),
            self._n_tasks,
        )
        while n_partials > _FAN_IN:
            n_partials = math.ceil(n_partials / _FAN_IN)
            partials = _combine_per_partition(partials.repartition(n_partials), sum)
        return sum(pickle.loads(row.value) for row in partials.collect())
