"""Class-weighted logistic regression and linear SVM on sparse features.

Both minimise half the squared L2 norm of the weights plus ``c`` times the summed loss. Each row is
weighted by n / (2 * size of its class), and the intercept isn't penalised.

Tuning needs dozens of fits on the same rows. With MLlib each makes its own 40 to 400 passes over
them. Here one pass evaluates all fits at once. Its cost scales with the number of non-zero features,
so the same solver handles a vocabulary of any size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions.distances import row_tiles
from scopesift.operators.blocks import Blocks
from scopesift.operators.descent import Evaluation, Preconditioner, minimize_lbfgs
from scopesift.operators.sampling import require_both_labels
from scopesift.settings import LABELS, LOGISTIC_REGRESSION, SVM

MAX_ITERATIONS = 1000

_TILE_VALUES = 1 << 18
# Converting rows to a dense matrix is only worthwhile if more than this many fits share it.
_MAX_SPARSE_FITS = 3
# The preconditioner models correlations among this many top features by sum of squares. All features are still fitted.
_CORE_FEATURES = 1024


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model, trained on all rows or on those whose ``fold_column`` isn't ``fold``."""

    model: str
    c: float = 1.0
    fold_column: str | None = None
    fold: int | None = None

    def __post_init__(self):
        if self.model not in (LOGISTIC_REGRESSION, SVM) or not self.c > 0:
            raise ValueError(f"Can't fit model {self.model!r} with c = {self.c}")


class DenseTile(NamedTuple):
    """A slice of rows as a dense matrix over only the ``columns`` they use, with the intercept column last."""

    columns: np.ndarray
    features: np.ndarray

    def margins(self, points: np.ndarray) -> np.ndarray:
        return self.features @ points[self.columns]

    def subtract_from(self, gradients: np.ndarray, residuals: np.ndarray) -> None:
        gradients[self.columns] -= self.features.T @ residuals


class SparseTile(NamedTuple):
    """A slice of rows in sparse form, with the number of non-zero entries per row in ``lengths``."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def margins(self, points: np.ndarray) -> np.ndarray:
        margins = np.tile(points[-1], (len(self.lengths), 1))
        nonempty_rows = np.flatnonzero(self.lengths)
        row_offsets = (np.cumsum(self.lengths) - self.lengths)[nonempty_rows]
        for margin, point in zip(margins.T, points.T):
            margin[nonempty_rows] += np.add.reduceat(
                self.values * point[self.indices], row_offsets
            )
        return margins

    def subtract_from(self, gradients: np.ndarray, residuals: np.ndarray) -> None:
        for gradient, residual in zip(gradients.T, residuals.T):
            gradient -= np.bincount(
                self.indices, self.values * residual.repeat(self.lengths), len(gradient)
            )
            gradient[-1] -= residual.sum()


def _to_sparse_tile(rows: pa.RecordBatch) -> SparseTile:
    indices, values = (rows["features"].field(name) for name in ("indices", "values"))
    lengths = indices.value_lengths().to_numpy()
    return SparseTile(
        lengths,
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )


def _to_coo(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and value of each non-zero feature (COO format)."""
    lengths, indices, values = _to_sparse_tile(rows)
    return np.repeat(np.arange(len(rows)), lengths), indices, values


def _build_holdout_mask(rows: pa.RecordBatch, fits: Sequence[FitSpec]) -> np.ndarray:
    holdout_mask = np.zeros((len(rows), len(fits)), dtype=bool)
    for index, fit in enumerate(fits):
        if fit.fold_column:
            holdout_mask[:, index] = rows[fit.fold_column].to_numpy() == fit.fold
    return holdout_mask


def iter_tiles(
    batches: Iterator[pa.RecordBatch], width: int, fits: Sequence[FitSpec]
) -> Iterator[tuple[DenseTile | SparseTile, np.ndarray, np.ndarray]]:
    """Yield each tile of rows with its labels and per-fit holdout mask. Dense tiles are sized to fit in cache."""
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy()
        holdout_mask = _build_holdout_mask(batch, fits)
        if len(fits) <= _MAX_SPARSE_FITS:
            yield _to_sparse_tile(batch), labels, holdout_mask
            continue
        nnz_per_row = 1 + len(batch["features"].field("indices").flatten()) // len(
            batch
        )
        tile_size = max(
            1, _TILE_VALUES // (width + 1), math.isqrt(_TILE_VALUES // nnz_per_row)
        )
        for row_slice in (
            slice(start, start + tile_size) for start in range(0, len(batch), tile_size)
        ):
            row_indices, col_indices, values = _to_coo(rows := batch[row_slice])
            is_used = np.zeros(width + 1, bool)
            col_positions = np.empty(width + 1, np.intp)
            is_used[col_indices] = is_used[width] = True
            columns = np.flatnonzero(is_used)
            col_positions[columns] = np.arange(len(columns))
            features = np.zeros((len(rows), len(columns)))
            (
                features.ravel()[
                    row_indices * len(columns) + col_positions[col_indices]
                ],
                features[:, -1],
            ) = (values, 1.0)
            yield DenseTile(columns, features), labels[row_slice], holdout_mask[
                row_slice
            ]


def _compute_moments(width: int, blocks: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Compute the sum and the sum of squares of each feature."""
    sums = np.zeros((2, width))
    for _, col_indices, values in map(_to_coo, blocks):
        sums += np.bincount(col_indices, values, width), np.bincount(
            col_indices, values**2, width
        )
    return sums


def _compute_gram_matrix(
    width: int, core: np.ndarray, blocks: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Compute the Gram matrix (summed pairwise products) of the core features."""
    gram, col_positions = np.zeros((len(core) + 1, len(core) + 1)), np.full(
        width, len(core)
    )
    col_positions[core] = np.arange(len(core))
    for batch in blocks:
        for rows in (
            batch[row_slice] for row_slice in row_tiles(len(batch), len(gram))
        ):
            row_indices, col_indices, values = _to_coo(rows)
            features = np.zeros((len(rows), len(gram)))
            features[row_indices, col_positions[col_indices]] = values
            gram += features.T @ features
    return gram[:-1, :-1]


def _build_preconditioner(blocks: Blocks, n_rows: int, width: int) -> Preconditioner:
    sums, sum_squares = blocks.total(partial(_compute_moments, width))
    core = np.sort(
        np.argsort(-sum_squares, kind="stable")[
            : min(_CORE_FEATURES, np.count_nonzero(sum_squares))
        ]
    )
    return Preconditioner(
        n_rows,
        sums,
        sum_squares,
        core,
        blocks.total(partial(_compute_gram_matrix, width, core)),
    )


def _compute_loss_sums(
    fits: Sequence[FitSpec],
    costs: np.ndarray,
    points: np.ndarray,
    softness: np.ndarray,
    blocks: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Return one column per fit, holding its loss, the duality gap due to smoothing, and its gradient.

    Both losses are softness * ln(1 + exp((target - signed margin) / softness)), where ``softness`` is the smoothing
    width. Target 0 with softness 1 is the logistic loss; target 1 with softness approaching 0 is the hinge loss.
    """
    targets = np.array([float(fit.model == SVM) for fit in fits])
    sums = np.zeros((2 + len(points), len(fits)))
    for tile, labels, holdout_mask in iter_tiles(blocks, len(points) - 1, fits):
        signs = 2.0 * labels[:, None] - 1.0
        sample_weights = costs[labels] * ~holdout_mask
        margin_violation = targets - signs * tile.margins(points)
        exp_term = np.exp(-np.minimum(np.abs(margin_violation) / softness, 50.0))
        loss_derivative = (
            sample_weights
            * np.where(margin_violation > 0, 1.0, exp_term)
            / (1.0 + exp_term)
        )
        hinge_loss = (sample_weights * np.maximum(margin_violation, 0.0)).sum(axis=0)
        sums[0] += hinge_loss + softness * (sample_weights * np.log1p(exp_term)).sum(
            axis=0
        )
        sums[1] += hinge_loss - (loss_derivative * margin_violation).sum(axis=0)
        tile.subtract_from(sums[2:], loss_derivative * signs)
    return sums


def _fit_jointly(
    blocks: Blocks, precond: Preconditioner, costs: dict[FitSpec, np.ndarray]
) -> dict[FitSpec, np.ndarray]:
    optimizers = {
        fit: minimize_lbfgs(precond, fit.c, fit.model == SVM, MAX_ITERATIONS)
        for fit in costs
    }
    pending = {fit: next(optimizer) for fit, optimizer in optimizers.items()}
    results = {}
    while fits := list(pending):
        points = np.column_stack([point for point, _ in pending.values()])
        smoothing = np.array([smoothing for _, smoothing in pending.values()])
        class_costs = np.column_stack([costs[fit] for fit in fits])
        sums = blocks.total(
            partial(_compute_loss_sums, fits, class_costs, points, smoothing)
        )
        for fit, point, fit_sums in zip(fits, points.T, sums.T, strict=True):
            weights = precond.penalized * point
            evaluation = Evaluation(
                weights @ weights / 2 + fit_sums[0], fit_sums[1], weights + fit_sums[2:]
            )
            try:
                pending[fit] = optimizers[fit].send(evaluation)
            except StopIteration as stop:
                results[fit] = stop.value
                del pending[fit]
    return {fit: results[fit] for fit in costs}


def fit_linear(
    rows: DataFrame, key: str, width: int, fits: Sequence[FitSpec]
) -> dict[FitSpec, np.ndarray]:
    """Train each model in ``fits`` and return its coefficients, with the intercept last.

    ``rows`` must have a unique ``key``, ``label``, sparse ``features`` and the fits' fold columns. They
    are read more than once, so checkpoint them if they are expensive to compute.
    """
    group_columns = [
        "label",
        *sorted({fit.fold_column for fit in fits if fit.fold_column}),
    ]
    group_counts = rows.groupBy(*group_columns).count().collect()
    class_sizes = {}
    for fit in fits:
        train_counts = [
            row
            for row in group_counts
            if not fit.fold_column or row[fit.fold_column] != fit.fold
        ]
        label_counts = {
            label: sum(row["count"] for row in train_counts if row.label == label)
            for label in LABELS
        }
        require_both_labels(
            label_counts,
            "rows outside one fold" if fit.fold_column else "training rows",
        )
        class_sizes[fit] = np.array(list(label_counts.values()))

    costs = {fit: fit.c * n.sum() / (2 * n) for fit, n in class_sizes.items()}
    n_rows = sum(row["count"] for row in group_counts)
    with Blocks(
        rows.select(key, "features", *group_columns), n_rows, F.xxhash64(key)
    ) as blocks:
        return _fit_jointly(blocks, _build_preconditioner(blocks, n_rows, width), costs)
