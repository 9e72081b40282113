"""Test the distributed positive-unlabelled risk and gradient against a dense NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.functions.arrays import sizes_to_offsets
from halfstar.llm import positive_unlabelled
from halfstar.llm.corpus import materialize_large_rows
from halfstar.llm.positive_unlabelled import (
    ENTRY_DTYPE,
    CsrMatrix,
    non_negative_risk,
    fit_positive_unlabelled,
    mean_scores,
)


def points(mean: float, size: int) -> np.ndarray:
    """Generate samples with two informative features, one sparse feature and an intercept."""
    rng = np.random.default_rng(size)
    columns = [rng.normal(mean, 1, (size, 2)), rng.random(size) < 0.2, np.ones(size)]
    return np.column_stack(columns).astype(np.float32).astype(float)


POSITIVE = points(2, 60)
MIXED = np.vstack([points(2, 600), points(-2, 1400)])


def to_sparse_rows(dense: np.ndarray) -> CsrMatrix:
    entries = np.empty(np.count_nonzero(dense), ENTRY_DTYPE)
    entries["column"], entries["value"] = np.nonzero(dense)[1], dense[dense != 0]
    return CsrMatrix(entries, sizes_to_offsets(np.count_nonzero(dense, axis=1)))


def scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-features @ weights))


def numerical_gradient(func, weights: np.ndarray) -> np.ndarray:
    steps = 1e-5 * np.eye(len(weights))
    differences = [func(weights + step) - func(weights - step) for step in steps]
    return np.array(differences) / 2e-5


@pytest.fixture(scope="module")
def rows(spark):
    is_positive = np.arange(len(POSITIVE) + len(MIXED)) < len(POSITIVE)
    columns = {
        "features": to_sparse_rows(np.vstack([POSITIVE, MIXED])).pack(),
        "positive": is_positive / len(POSITIVE),
        "unlabelled": ~is_positive / len(MIXED),
    }
    return materialize_large_rows(
        spark.createDataFrame(pa.table(columns)).repartition(5)
    )


@pytest.mark.parametrize("prior, below_zero", [(0.2, False), (0.6, True)])
def test_tree_aggregated_risk_and_gradient_match_reference(
    rows, monkeypatch, prior, below_zero
):
    monkeypatch.setattr(positive_unlabelled, "FAN_IN", 2)
    monkeypatch.setattr(positive_unlabelled, "COLLECTED_BYTES", 1)

    def negative_class_risk(weights: np.ndarray) -> float:
        return scores(MIXED, weights).mean() - prior * scores(POSITIVE, weights).mean()

    def total_risk(weights: np.ndarray) -> float:
        return prior * scores(POSITIVE, -weights).mean() + max(
            negative_class_risk(weights), 0
        )

    weights = np.array([0.8, 0.5, -0.3, 0.1])
    risk, gradient = non_negative_risk(mean_scores(rows)(weights), prior)
    assert (negative_class_risk(weights) < 0) == below_zero
    assert risk == pytest.approx(total_risk(weights))
    expected = (
        -numerical_gradient(negative_class_risk, weights)
        if below_zero
        else numerical_gradient(total_risk, weights)
    )
    assert gradient == pytest.approx(expected, abs=1e-9)


def test_fit_matches_dense_reference_and_identifies_unlabelled_positives(rows):
    def dense_mean_scores(weights: np.ndarray) -> np.ndarray:
        scored_sets = [
            (features, scores(features, weights)) for features in (POSITIVE, MIXED)
        ]
        return np.array(
            [
                np.append(s.mean(), s * (1 - s) @ features / len(s))
                for features, s in scored_sets
            ]
        )

    weights = fit_positive_unlabelled(mean_scores(rows), 4, prior=0.3)
    expected = scores(MIXED, fit_positive_unlabelled(dense_mean_scores, 4, prior=0.3))
    assert to_sparse_rows(MIXED).scores(weights) == pytest.approx(expected, abs=1e-9)
    assert (points(2, 1000) @ weights > 0).mean() > 0.95
    assert (points(-2, 1000) @ weights < 0).mean() > 0.95


def test_fit_learns_strong_feature_among_many_weak_features():
    rng = np.random.default_rng(0)
    is_positive = np.arange(2000) % 10 == 0
    weak_features = rng.random((2000, 400)) < 0.5 + 0.02 * is_positive[:, None]
    features = to_sparse_rows(
        np.column_stack([is_positive, weak_features, np.ones(2000)])
    )
    sample_weights = is_positive / 200, np.full(2000, 1 / 2000)
    weights = fit_positive_unlabelled(
        lambda w: features.score_sums(w, *sample_weights), 402, prior=0.1
    )
    assert ((features.scores(weights) > 0.5) == is_positive).mean() > 0.99
