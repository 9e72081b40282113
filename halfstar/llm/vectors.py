"""Integer vector utilities: embedding quantization, exact inner products and top-k selection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.arrays import run_offsets, expand_group_indices
from halfstar.functions.sql import double_literal, quoted

# Scores are clipped to [-INT64_MAX, INT64_MAX].
INT64_MAX = 2**63 - 1


def quantize_embedding(embedding_col: str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = f"forall({quoted(embedding_col)}, x -> abs(double(x)) < double('inf'))"
    quantized = f"transform({quoted(embedding_col)}, x -> floor({double_literal(scale)} * double(x)))"
    return expr(f"IF({all_finite}, {quantized}, NULL)")


def select_non_null_vectors(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``id``, ``vector`` and extra integer columns, dropping rows with any null in them."""
    bigint_exprs = (f"bigint({name}) AS {name}" for name in ("id", *extra_cols))
    typed_df = df.selectExpr(*bigint_exprs, "CAST(vector AS ARRAY<BIGINT>) AS vector")
    return typed_df.dropna().filter("forall(vector, x -> x IS NOT NULL)")


def to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows of the narrowest integer dtype, truncated or zero-padded to ``width``."""
    row, column = expand_group_indices(pc.list_value_length(vectors).to_numpy())
    values = pc.list_flatten(vectors).to_numpy()
    dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    )
    matrix = np.zeros((len(vectors), width), dtype)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def exact_product_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype in which all inner products of these matrices' rows are exact."""
    upper_bound = left.shape[1]
    for matrix in (left, right):
        upper_bound *= max(int(matrix.max()), -int(matrix.min()))
    exact_limits = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**63}
    return next(
        (dtype for dtype, limit in exact_limits.items() if upper_bound < limit), object
    )


def as_scores(products: np.ndarray) -> np.ndarray:
    """Convert products of any ``exact_product_dtype`` to int64, clipping on overflow."""
    if products.dtype == object:
        products = products.clip(-INT64_MAX, INT64_MAX)
    return products.astype(np.int64)


class TopKAccumulator:
    """Track the top ``k`` matches per probe, ordered by score descending, then id ascending.

    ``bar`` and ``bar_id`` hold each probe's threshold: the score and id that a match must equal or
    outrank. It starts at the given values and rises to the k-th best match once there are ``k``.
    """

    def __init__(self, bar: np.ndarray, bar_id: np.ndarray, k: int):
        self.bar = bar.copy()
        self.bar_id = bar_id.copy()
        self.k = k
        self.found = np.empty((3, 0), np.int64)

    def admits(
        self, probes: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        threshold = self.bar[probes]
        return (scores > threshold) | (scores == threshold) & (
            ids <= self.bar_id[probes]
        )

    def add(self, matches: np.ndarray) -> None:
        """Merge in matches given as three rows, as in ``found``: probes, scores and ids."""
        candidates = np.hstack([self.found, matches[:, self.admits(*matches)]])
        probes, scores, ids = candidates
        candidates = candidates[:, np.lexsort((ids, -scores, probes))]
        _, rank = expand_group_indices(np.diff(run_offsets(candidates[0])))
        self.found = candidates[:, rank < self.k]
        full_probes, kth_scores, kth_ids = candidates[:, rank == self.k - 1]
        self.bar[full_probes], self.bar_id[full_probes] = kth_scores, kth_ids
