"""Linear models share one scan of the prepared rows, which are never materialized per scope."""

from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pytest

from shelfcast.features.preprocessor import TrainingSet
from shelfcast.models import gram
from shelfcast.models.lineup import LASSO, DEFAULT_LEARNERS, MEDIAN


@contextmanager
def _assert_scan_count(count: int):
    with (
        patch.object(
            TrainingSet, "stored", side_effect=AssertionError("rows were stored")
        ),
        patch.object(gram, "_packed", wraps=gram._packed) as packed_spy,
    ):
        yield
    assert packed_spy.call_count == count


@pytest.fixture(scope="module")
def from_stored_rows(odd_training):
    return {name: DEFAULT_LEARNERS[name].fit(odd_training) for name in (LASSO, MEDIAN)}


def test_block_sums_match_dense_gram_matrix():
    rng = np.random.default_rng(0)
    n_rows = 500
    n_levels = 24
    dense = np.vstack(
        [rng.normal(size=(12, n_rows)), np.ones(n_rows), rng.normal(size=n_rows)]
    )
    codes = rng.integers(-1, 3, (8, n_rows))
    one_hot_indices = np.where(codes < 0, -1, codes + 3 * np.arange(8)[:, None]).astype(
        np.int16
    )
    layout = gram.Layout(n_levels, rng.normal(size=12))
    reweighting = gram.Reweighting(rng.normal(size=12 + n_levels + 1), 0.5)

    actual = gram.compute_block_sums(dense, one_hot_indices, layout, reweighting)

    indicators = (one_hot_indices[:, None] == np.arange(n_levels)[:, None]).any(axis=0)
    design = np.vstack([dense[:12] - layout.origin[:, None], indicators, dense[12:]])
    residual = np.abs(reweighting.coefficients @ design[:-1] - design[-1])
    gram_matrix = (design * 0.5 / np.maximum(residual, 0.5)) @ design.T
    np.testing.assert_allclose(
        actual, np.append(np.triu(gram_matrix), [residual.sum(), n_rows])
    )
