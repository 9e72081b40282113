"""Compute exact overlaps of TF-IDF vectors in batches, and their prefixes for prefix filtering.

Each occurrence of a shingle in a document is a separate *token*, weighted by the shingle's IDF.
The sum of two vectors' element-wise minimums is then the total weight of their shared tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.arrays import (
    slices_by_size,
    dictionary_encode,
    sizes_to_offsets,
    expand_group_indices,
)
from halfstar.llm.arrays import find, concat_binary_rows, mix64
from halfstar.llm.weighted_minhash import SimilarityConfig

# Tokens shared by more pairs than this use a dense matrix product; the rest are summed per pair.
MAX_SPARSE_PAIRS = 256

COLUMNS_PER_PRODUCT = 1024
PAIRS_PER_STEP = 1 << 19


class TokenSets:
    """A batch of weighted token sets, all sorted in the same global order of descending weight."""

    def __init__(
        self, tokens: pa.Array | pa.ChunkedArray, weights: pa.Array | pa.ChunkedArray
    ):
        self.tokens = concat_binary_rows(tokens, np.uint64)
        self.weights = concat_binary_rows(weights, np.float32)
        self.sizes = pc.binary_length(tokens).to_numpy() // self.tokens.itemsize
        self.owners = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def __len__(self) -> int:
        return len(self.sizes)

    def paired_overlaps(self, other: TokenSets) -> np.ndarray:
        """Return the overlap of each set with the set at the same index in ``other``."""
        left_keys, right_keys = (
            sets.tokens + mix64(sets.owners) for sets in (self, other)
        )
        shared, _ = find(left_keys, np.sort(right_keys))
        return np.bincount(self.owners[shared], self.weights[shared], len(self)).astype(
            float
        )

    def all_overlaps(self, other: TokenSets) -> np.ndarray:
        """Return the matrix of pairwise overlaps between these sets and those in ``other``."""
        vocabulary, token_ids = dictionary_encode(
            pa.chunked_array([self.tokens, other.tokens])
        )
        left_ids, right_ids = np.split(token_ids, [len(self.tokens)])
        n_left, n_right = (
            np.bincount(ids, minlength=len(vocabulary)) for ids in (left_ids, right_ids)
        )
        is_dense = n_left * n_right > MAX_SPARSE_PAIRS
        overlaps = np.zeros((len(self), len(other)))

        dense_cols = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        n_dense = np.count_nonzero(is_dense)
        for start in range(0, n_dense, COLUMNS_PER_PRODUCT):
            width = min(COLUMNS_PER_PRODUCT, n_dense - start)
            left = self._matrix(dense_cols[left_ids] - start, width)
            overlaps += (
                left @ np.sign(other._matrix(dense_cols[right_ids] - start, width)).T
            )

        left_sparse = np.flatnonzero(~is_dense[left_ids])
        right_sparse = np.flatnonzero(~is_dense[right_ids])
        postings = other.owners[right_sparse[np.argsort(right_ids[right_sparse])]]
        posting_offsets = sizes_to_offsets(n_right * ~is_dense)
        for batch in slices_by_size(n_right[left_ids[left_sparse]], PAIRS_PER_STEP):
            group_idx, pos = expand_group_indices(n_right[left_ids[left_sparse[batch]]])
            token_idx = left_sparse[batch][group_idx]
            flat_idx = (
                self.owners[token_idx] * len(other)
                + postings[posting_offsets[left_ids[token_idx]] + pos]
            )
            np.add.at(overlaps.ravel(), flat_idx, self.weights[token_idx].astype(float))
        return overlaps

    def prefixes(self, weight: np.ndarray, similarity: SimilarityConfig) -> pa.Array:
        """Return each vector's prefix, given the total ``weight`` of each: every ``token`` that can
        be the first shared with a similar vector, and that vector's maximum weight (``heaviest``).
        """
        cum_weights = np.append(0, np.cumsum(self.weights, dtype=float))
        suffix_weights = (
            cum_weights[sizes_to_offsets(self.sizes)[self.owners + 1]]
            - cum_weights[:-1]
        )
        max_weights = similarity.heaviest_partner(suffix_weights, weight[self.owners])
        in_prefix = max_weights >= suffix_weights
        entries = {
            "token": self.tokens[in_prefix].view(np.int64),
            "heaviest": max_weights[in_prefix],
        }
        offsets = sizes_to_offsets(
            np.bincount(self.owners[in_prefix], minlength=len(self))
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(entries).to_struct_array()
        )

    def _matrix(self, columns: np.ndarray, width: int) -> np.ndarray:
        """Build a dense weight matrix with one row per set, for the columns in ``[0, width)``."""
        matrix = np.zeros((len(self), width))
        in_range = (columns >= 0) & (columns < width)
        matrix[self.owners[in_range], columns[in_range]] = self.weights[in_range]
        return matrix
