"""Feature vector column expressions, and conversions to and from NumPy on executors.

A dense vector is an array of numbers. A sparse vector is a struct of ``indices`` (zero-based, ascending) and
``values``.
"""

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scopesift.functions.scores import is_finite


def constant_vector(values: Iterable[float]) -> Column:
    """Build an array literal, sent to the JVM in one call rather than one per element."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check that a dense vector has exactly ``width`` finite, non-null values. The result is never null."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_no_nulls = F.array_contains(vector, float("inf")).isNotNull()
    all_finite = is_finite(F.array_max(vector)) & is_finite(F.array_min(vector))
    return F.coalesce(
        (F.size(vector) == width) & has_no_nulls & all_finite, F.lit(False)
    )


def sparse_vector(indices: Column, values: Column) -> Column:
    return F.struct(indices.alias("indices"), values.alias("values"))


def scale_entries(vector: Column, factors: Column) -> Column:
    """Return a sparse vector's values, each multiplied by the matching element of the dense ``factors``."""
    return F.zip_with(
        vector["indices"], vector["values"], lambda index, value: value * factors[index]
    )


def sparse_dot(vector: Column, weights: Column) -> Column:
    return F.aggregate(
        scale_entries(vector, weights), F.lit(0.0), lambda acc, term: acc + term
    )


def l2_normalize(values: Column) -> Column:
    """Divide ``values`` by their L2 norm. A zero vector is returned unchanged."""

    def divide_by_norm(squared_norm: Column) -> Column:
        scaled = F.transform(values, lambda value: value / F.sqrt(squared_norm))
        return F.when(squared_norm > 0, scaled).otherwise(values)

    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + value * value, divide_by_norm
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null dense or sparse vectors to a float64 matrix with one row per vector."""
    if not pa.types.is_struct(vectors.type):
        return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
            len(vectors), width
        )
    indices = pc.struct_field(vectors, "indices")
    values = pc.struct_field(vectors, "values")
    rows = np.repeat(np.arange(len(vectors)), np.asarray(pc.list_value_length(indices)))
    matrix = np.zeros((len(vectors), width))
    matrix[rows, np.asarray(pc.list_flatten(indices))] = np.asarray(
        pc.list_flatten(values)
    )
    return matrix


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat ``values`` into an Arrow list array with the given list lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
