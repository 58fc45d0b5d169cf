"""Tests for PCA and the neural network classifier."""

import numpy as np
import pytest
from scopesift.queries import features
from tests import plain
from tests.support import assert_same_rows


def test_pca_components_and_projection_match_eigendecomposition(spark, tables):
    train_vectors = plain.load_valid_vectors(tables, "train").vectors
    variances, components = np.linalg.eigh(np.cov(train_vectors.T))
    total_variance, variances, components, mean = (
        variances.sum(),
        variances[::-1][:15],
        components.T[::-1][:15],
        train_vectors.mean(0),
    )
    components *= np.sign(components[np.arange(15), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    loadings = [
        (
            k + 1,
            d + 1,
            components[k, d],
            mean[d],
            variances[k],
            variances[k] / total_variance,
        )
        for k, d in np.ndindex(15, 64)
    ]
    assert_same_rows(features.pca_components(spark, tables), loadings)

    coordinates = [
        (int(key), k + 1, split, value)
        for split in ("train", "validation")
        for dataset in [plain.load_valid_vectors(tables, split)]
        for key, vector in zip(dataset.ids, dataset.vectors)
        for k, value in enumerate(components @ (vector - mean))
    ]
    assert_same_rows(features.pca_projection(spark, tables), coordinates)
