"""Fit a linear positive-unlabelled (PU) classifier with distributed gradient aggregation.

Unlabelled rows are a mixture of both classes with a known class *prior*. The risk on negatives is
therefore the risk on unlabelled rows minus the prior times that on positives. A flexible model
drives this estimate below zero by overfitting, so it is kept non-negative (Kiryo et al., 2017).

Each step is a full pass over the data. Only model-sized aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.arrays import sizes_to_offsets
from halfstar.llm.arrays import binary_rows, concat_binary_rows

# Each step runs a Spark job, so keep the count low. The learning rate decays linearly to zero.
NUM_STEPS = 20
INITIAL_LEARNING_RATE = 1.0

# The most discriminative features use the full learning rate, until their cumulative mean over the
# negatives reaches this value.
FREE_MASS = 0.5

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.7, 0.9

# Partial sums are tree-aggregated with this fan-in until they fit within the collect size limit.
FAN_IN = 32
COLLECTED_BYTES = 32 << 20

ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])

# Maps weights to two rows, for the positive and the unlabelled examples. Each row holds the mean
# score followed by its gradient.
MeanScores = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CsrMatrix:
    """A sparse matrix whose row ``r`` is ``entries[offsets[r]:offsets[r + 1]]``, never empty."""

    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, rows: pa.Array) -> CsrMatrix:
        sizes = pc.binary_length(rows).to_numpy() // ENTRY_DTYPE.itemsize
        return cls(concat_binary_rows(rows, ENTRY_DTYPE), sizes_to_offsets(sizes))

    def pack(self) -> pa.Array:
        return binary_rows(self.entries, self.offsets)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's dot product with ``weights``."""
        products = self.entries["value"] * weights[self.entries["column"]]
        return 0.5 + 0.5 * np.tanh(np.add.reduceat(products, self.offsets[:-1]) / 2)

    def score_sums(
        self, weights: np.ndarray, *sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the weighted score sum followed by its gradient, per set of sample weights."""
        scores, sums = self.scores(weights), []
        for sample_weight in sample_weights:
            entry_grads = np.repeat(
                sample_weight * scores * (1 - scores), np.diff(self.offsets)
            )
            entry_grads *= self.entries["value"]
            gradient = np.bincount(self.entries["column"], entry_grads, len(weights))
            sums.append(np.append(sample_weight @ scores, gradient))
        return np.array(sums)


def mean_scores(rows: DataFrame) -> MeanScores:
    """Build a ``MeanScores`` function that makes one pass over materialized ``rows`` per call.

    ``rows`` has packed ``features`` and the sample weights ``positive`` and ``unlabelled``.
    """
    n_partitions = rows.selectExpr("spark_partition_id()").distinct().count()

    def compute_means(weights: np.ndarray) -> np.ndarray:
        shape = (2, 1 + len(weights))

        def sum_scores(batch: pa.RecordBatch) -> np.ndarray:
            sample_weights = (
                batch[name].to_numpy() for name in ("positive", "unlabelled")
            )
            return CsrMatrix.unpack(batch["features"]).score_sums(
                weights, *sample_weights
            )

        def merge_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
            return (
                concat_binary_rows(batch["sums"], float).reshape(-1, *shape).sum(axis=0)
            )

        def sum_per_partition(
            df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
        ) -> DataFrame:
            def sum_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                total = sum(map(batch_fn, batches), np.zeros(shape))
                yield pa.record_batch({"sums": [total.tobytes()]})

            return df.mapInArrow(sum_batches, "sums BINARY")

        partial_sums = sum_per_partition(rows, sum_scores)
        n_partials = n_partitions
        while n_partials > max(COLLECTED_BYTES / (2 * weights.nbytes), 1):
            n_partials = math.ceil(n_partials / FAN_IN)
            partial_sums = sum_per_partition(
                partial_sums.repartition(n_partials), merge_sums
            )
        return merge_sums(partial_sums.toArrow())

    return compute_means


def non_negative_risk(means: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """Return the non-negative sigmoid risk and the gradient to descend, from ``MeanScores`` output.

    While the estimated risk on negatives is below zero, the gradient only pushes that term back up.
    """
    positive_stats, unlabelled_stats = means
    negative_stats = unlabelled_stats - prior * positive_stats
    positive_risk = prior * (1 - positive_stats[0])
    if negative_stats[0] < 0:
        return positive_risk, -negative_stats[1:]
    return (
        positive_risk + negative_stats[0],
        negative_stats[1:] - prior * positive_stats[1:],
    )


def fit_positive_unlabelled(
    compute_means: MeanScores, n_features: int, prior: float, l2_penalty: float = 0
) -> np.ndarray:
    """Minimise ``non_negative_risk`` with Adam and return the fitted weights.

    The last feature must be the intercept (constant 1). All other weights are regularised by
    ``l2_penalty / 2`` times their square.
    """
    weights, first_moment, second_moment = np.zeros((3, n_features))
    initial_means = compute_means(weights)
    # The sigmoid's derivative at 0 is 1/4, so 4x the initial gradients gives the feature means.
    step_scales = _feature_step_scales(*4 * initial_means[:, 1:], prior)
    for step in range(1, NUM_STEPS + 1):
        _, gradient = non_negative_risk(
            initial_means if step == 1 else compute_means(weights), prior
        )
        gradient[:-1] += l2_penalty * weights[:-1]
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = (
            SQUARE_MOMENTUM * second_moment + (1 - SQUARE_MOMENTUM) * gradient**2
        )
        rms = np.sqrt(second_moment / (1 - SQUARE_MOMENTUM**step)) + 1e-12
        learning_rates = (
            step_scales * INITIAL_LEARNING_RATE * (1 - (step - 1) / NUM_STEPS)
        )
        weights = weights - learning_rates * first_moment / (1 - MOMENTUM**step) / rms
    return weights


def _feature_step_scales(
    positive_means: np.ndarray, unlabelled_means: np.ndarray, prior: float
) -> np.ndarray:
    """Compute per-feature learning rate multipliers from the positive and unlabelled feature means.

    Adam updates all weights by a similar amount. Hundreds of weak features per row would together
    push every score to 0, where the sigmoid saturates and the gradient vanishes. With these
    multipliers, all features combined shift the negatives no more than the intercept does.
    """
    negative_mass = np.maximum(abs(unlabelled_means) - prior * abs(positive_means), 0)[
        :-1
    ]
    order = np.argsort(
        negative_mass / (abs(unlabelled_means[:-1]) + 1e-12), kind="stable"
    )
    step_scales = np.ones(len(positive_means))
    step_scales[order] = (
        np.maximum(np.cumsum(negative_mass[order]) / FREE_MASS, 1) ** -2
    )
    return step_scales
