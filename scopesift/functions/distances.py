"""Distance kernels that a task runs on one block of vectors."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from scopesift.functions.vectors import to_matrix

_QUERY_TILE = 256
_POINT_TILE = 2048
_MAX_VALUES_PER_TILE = 1 << 20
_MAX_VALUES_PER_CHUNK = 1 << 23
_DROPPED_VARIANCE = 0.05
_MAX_PAIRS_PER_TILE = 20_000
# Single precision can't tell squared distances below this from 0.
_UNDERFLOW = 1e-30


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.maximum(squares, 0.0)


def row_tiles(n_rows: int, values_per_row: int) -> list[slice]:
    """Runs of rows whose intermediate matrices stay a few megabytes in size."""
    size = max(1, _MAX_VALUES_PER_TILE // max(1, values_per_row))
    return [slice(start, start + size) for start in range(0, max(1, n_rows), size)]


def nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    origin = np.median(centers, axis=0)
    centers = centers - origin
    tiles = row_tiles(len(vectors), len(centers))
    return np.concatenate(
        [_squared_distances(vectors[t] - origin, centers).argmin(1) for t in tiles]
    )


def cell_distances(vectors: np.ndarray, centers: np.ndarray, home: int) -> np.ndarray:
    """For vectors nearest to center ``home``, a lower bound on their distance to each center's cell.

    The bound is the distance to the plane halfway between the two centers, shaded down a little so
    that rounding can't rule out a cell.
    """
    axes = centers - centers[home]
    offsets = vectors - centers[home]
    lengths = np.linalg.norm(axes, axis=1)
    along = offsets @ (axes / np.where(lengths > 0, lengths, 1.0)[:, None]).T
    return (
        lengths * (0.5 - 1e-6) - along - 1e-6 * np.linalg.norm(offsets, axis=1)[:, None]
    )


def _pair_distances(
    queries: np.ndarray, points: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    tiles = row_tiles(len(rows), 8 * points.shape[1])
    return np.sqrt(
        np.concatenate(
            [((queries[rows[t]] - points[columns[t]]) ** 2).sum(axis=1) for t in tiles]
        )
    )


class _LowerBoundFilter:
    """Rules out nearly all pairs of queries and points by cheap lower bounds on their distance.

    For the bounds, each vector is cut down to its coordinates along the points' main axes and the
    length of the rest, which can only bring two vectors closer. They are computed by matrix products
    in single precision, less its worst rounding error, so no true neighbour and no tie is lost.
    """

    def __init__(self, queries: np.ndarray, points: np.ndarray, radius: np.ndarray):
        self.queries, self.points = queries, points
        self.origin = np.median(points[:_QUERY_TILE], axis=0)
        corners = np.array(
            [
                extreme(side, axis=0)
                for side in (queries, points)
                for extreme in (np.min, np.max)
            ]
        )
        self.unit = np.abs(corners - self.origin).max(initial=0) or 1.0
        self.limit = self._squared(radius)

        sample = self._scaled(points[:_POINT_TILE])
        variances, axes = np.linalg.eigh(sample.T @ sample)
        axes = axes[:, np.cumsum(variances) > _DROPPED_VARIANCE * variances.sum()]
        self.left, right = (
            np.vstack(
                [self._shortened(side[tile], axes) for tile in row_tiles(*side.shape)]
            )
            for side in (queries, points)
        )
        self.right = np.column_stack([-2 * right[:, :-2], right[:, -1], right[:, -2]])

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) / self.unit

    def _squared(self, distances: np.ndarray) -> np.ndarray:
        return (distances / self.unit) ** 2 + _UNDERFLOW

    def _shortened(self, vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Each vector's coordinates and the length of its rest, then a 1 and its squared length."""
        scaled = self._scaled(vectors)
        squares = np.einsum("rd,rd->r", scaled, scaled)
        kept = scaled @ axes
        rest = np.sqrt(np.maximum(squares - np.einsum("rd,rd->r", kept, kept), 0.0))
        error = (axes.shape[1] + 8) * float(np.finfo(np.float32).eps)
        return np.column_stack(
            [kept, rest, np.ones(len(kept)), (1 - error) * squares]
        ).astype(np.float32)

    def _tighten(
        self, rows: np.ndarray, bounds: np.ndarray, start: int, n: int
    ) -> None:
        """Lower the queries' limits by measuring the most promising point of each of 2n strips."""
        edges = np.linspace(0, bounds.shape[1], 2 * n + 1).astype(int)
        best = np.column_stack(
            [start + a + bounds[:, a:b].argmin(axis=1) for a, b in pairwise(edges)]
        )
        measured = _pair_distances(
            self.queries, self.points, rows.repeat(2 * n), best.ravel()
        )
        nth = np.sort(measured.reshape(best.shape), axis=1)[:, n - 1]
        self.limit[rows] = np.minimum(self.limit[rows], self._squared(nth))

    def close_pairs(self, first: int, start: int, n: int) -> np.ndarray:
        """The index pairs in one tile of queries and points that may be among a query's n nearest."""
        queries = slice(first, first + _QUERY_TILE)
        points = slice(start, start + _POINT_TILE)
        bounds = self.left[queries] @ self.right[points].T
        hits = np.flatnonzero(bounds.min(axis=1) <= self.limit[queries])
        bounds, rows = bounds[hits], hits + first

        def below_limit() -> np.ndarray:
            return bounds <= self.limit[rows, None].astype(bounds.dtype)

        def narrowed() -> np.ndarray:
            if (loose := below_limit().sum(axis=1, dtype=np.uint16) > 4 * n).any():
                self._tighten(rows[loose], bounds[loose], start, n)
            return np.flatnonzero(below_limit())

        if len(close := narrowed()) > _MAX_PAIRS_PER_TILE:
            # The main axes don't tell these points apart, so use all of them, in double precision.
            whole = _squared_distances(
                self._scaled(self.queries[rows]), self._scaled(self.points[points])
            )
            bounds = whole - 1e-12 * len(self.origin)
            close = narrowed()
        return np.stack(
            [rows[close // bounds.shape[1]], start + close % bounds.shape[1]]
        )


def _select_top_k(
    rows: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, distances, rows))
    best = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[best], ids[best], distances[best]


def nearest_points(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
    radius: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, point id, distance) of each query's ``k`` nearest other points, nearest first.

    Points beyond a query's radius may be left out. Distances are measured again in double
    precision, and ties go to the smaller id.
    """
    if not len(queries):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    screen = _LowerBoundFilter(queries, points, radius)
    found = []
    for first in range(0, len(queries), _QUERY_TILE):
        # One more than k, as a query may be among the points itself.
        pairs = np.hstack(
            [
                screen.close_pairs(first, start, k + 1)
                for start in range(0, len(points), _POINT_TILE)
            ]
        )
        rows, columns = pairs[:, query_ids[pairs[0]] != point_ids[pairs[1]]]
        found.append(
            _select_top_k(
                rows,
                point_ids[columns],
                _pair_distances(queries, points, rows, columns),
                k,
            )
        )
    return tuple(np.concatenate(column) for column in zip(*found))


def _iter_matrix_chunks(
    vectors: pa.ChunkedArray, width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    n_parts = math.ceil(len(vectors) / max(1, _MAX_VALUES_PER_CHUNK // max(1, width)))
    for start, end in pairwise(
        np.linspace(0, len(vectors), n_parts + 1).astype(int).tolist()
    ):
        yield slice(start, end), to_matrix(vectors[start:end], width)


def nearest_vectors(
    queries: pa.Table, points: pa.Table, width: int, k: int, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``nearest_points`` for two tables of ids and vectors, of which only bounded parts are unpacked at a time."""
    query_ids = queries[0].to_numpy()
    point_ids = points[0].to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for ours, seekers in _iter_matrix_chunks(queries[1], width):
        best, limit = found[0], radius[ours].copy()
        for theirs, candidates in _iter_matrix_chunks(points[1], width):
            latest = nearest_points(
                seekers, query_ids[ours], candidates, point_ids[theirs], k, limit
            )
            best = rows, _, distances = _select_top_k(
                *map(np.concatenate, zip(best, latest)), k
            )
            is_last = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
            np.minimum.at(limit, rows[is_last], distances[is_last])
        found.append((ours.start + best[0], *best[1:]))
    return tuple(np.concatenate(column) for column in zip(*found))
