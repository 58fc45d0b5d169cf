"""Process a DataFrame's text column with NumPy in slices of bounded size, and merge updated texts back."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scopesift.llm.arrays import sizes_to_offsets
from scopesift.session import limit_arrow_batch_size

SLICE_BYTES = 1 << 20

BatchIterator = Iterator[pa.RecordBatch]


def sanitize_text(text: Column | str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitize_text().alias("text"))


def text_id(text: Column | str = "text") -> Column:
    """Return a hash that distinguishes texts with the same doc_id, or null if doc_id is null.

    Data grouped by this key is bounded by the length of one text, however many rows share a doc_id.
    """
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", text))


def _iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``SLICE_BYTES`` of text each. Rows are never split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    start_rows = np.flatnonzero(
        np.diff(byte_offsets // SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*start_rows, len(texts)]))


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain sequences of columns."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: BatchIterator) -> BatchIterator:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[BatchIterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``map_batches`` to slices of bounded size. The ``text`` column must not contain nulls."""
    return map_batches(
        df,
        lambda batches: func(
            b[rows] for b in batches for rows in _iter_row_slices(b["text"])
        ),
        schema,
    )


def map_text_column(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column of ``return_type`` computed by applying ``func`` to slices of whole texts."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def from_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in _iter_row_slices(texts)])

    return from_texts(sanitize_text(text))


def aggregate_corpus_counts(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute a count matrix over all texts. ``accumulate`` updates one matrix per task, and Spark sums them."""
    count_cols = [f"n{column}" for column in range(shape[1])]

    def count_partition(slices: BatchIterator) -> Iterator[Sequence]:
        counts = np.zeros(shape, np.int64)
        for batch in slices:
            accumulate(counts, batch["text"])
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        for chunk in np.array_split(nonzero_rows, len(nonzero_rows) // 8192 + 1):
            yield chunk, *counts[chunk].T

    schema = ", ".join(f"{name} bigint" for name in ["line", *count_cols])
    partial_counts = map_slices(
        docs.select(sanitize_text().alias("text")), count_partition, schema
    )
    row_indices, *columns = (
        partial_counts.groupBy("line").sum(*count_cols).toArrow().columns
    )
    total = np.zeros(shape, np.int64)
    total[row_indices.to_numpy()] = np.column_stack(columns)
    return total


def pack_row_struct(docs: DataFrame) -> DataFrame:
    """Return (doc_id, row) with the whole row as a struct, to avoid name collisions with intermediate columns."""
    return docs.select(doc_id(), F.struct("*").alias("row"))


def unpack_row_struct(df: DataFrame, new_text: Column) -> DataFrame:
    """Restore the columns packed by ``pack_row_struct``, updating text and n_chars where ``new_text`` is not null."""
    replacements = {"text": new_text, "n_chars": F.length(new_text)}
    columns = []
    for field in df.schema["row"].dataType:
        value = F.col("row")[field.name]
        if field.name in replacements:
            value = F.coalesce(replacements[field.name].cast(field.dataType), value)
        columns.append(value.alias(field.name))
    return df.select(columns)
