"""Find all inner products above a threshold using length buckets and coordinate pruning.

This is LEMP's COORD method (Teflioudi, Gemulla and Mykytiuk, 2015). Within a *bucket* of vectors
with similar norms, a threshold on the inner product becomes a threshold on the angle. This bounds
each coordinate of a match's direction to a feasible range, which is a contiguous slice of the
bucket's sorted list for that coordinate. Only vectors within range for all of an anchor's *focus*
coordinates (those of largest magnitude) are candidates, and their products are computed exactly.

Pruning is most effective for high thresholds and for anchors with a few dominant coordinates.
"""

import numpy as np

from halfstar.llm.sharded_search import Arrays
from halfstar.llm.vectors import as_scores, exact_product_dtype

FOCUS_COORDINATES = 4

# A bucket ends where norms drop below this fraction of its largest, subject to the row limits.
LENGTH_RATIO = 0.9
MIN_BUCKET, MAX_BUCKET = 32, 512

# Below this candidate density, scoring pairs individually is faster than a matrix product.
SPARSE_SHARE = 1 / 32

# Widens every bound by far more than its rounding error, so pruning never drops a true match.
BOUND_TOLERANCE = 1e-6

# Unit vector coordinates lie in [-1, 1], so lists offset by this much form one sorted array.
_LIST_SPACING = 4


def bucket_index(rows: Arrays) -> Arrays:
    """Return the rows sorted by descending norm, with bucket ``edges`` and coordinate ``lists``.

    ``lists[c, a:b]`` sorts the members of the bucket from ``a`` to ``b`` by coordinate ``c``.
    """
    norms, directions = _norms_and_directions(rows["vector"])
    order = np.lexsort((rows["id"], -norms))
    neg_norms = -norms[order]
    edges = [0]
    coord_lists = []
    while (start := edges[-1]) < len(order):
        n_similar = (
            np.searchsorted(neg_norms, LENGTH_RATIO * neg_norms[start], "right") - start
        )
        # Keep the first buckets small so thresholds have risen before the large ones are searched.
        edges.append(
            min(start + max(min(n_similar, start, MAX_BUCKET), MIN_BUCKET), len(order))
        )
        coord_lists.append(
            np.argsort(directions[order[start : edges[-1]]].T).astype(np.uint16)
        )
    sorted_rows = {name: values[order] for name, values in rows.items()}
    return {**sorted_rows, "edges": np.array(edges), "lists": np.hstack(coord_lists)}


class BucketSearch:
    """Searches the buckets of a ``bucket_index`` for matches to a batch of anchor vectors."""

    def __init__(self, anchors: np.ndarray, index: Arrays):
        dtype = exact_product_dtype(anchors, index["vector"])
        self.anchors = anchors.astype(dtype)
        self.vectors = index["vector"].astype(dtype)
        self.lists = index["lists"]
        self.lengths, directions = _norms_and_directions(anchors)
        self.focus = np.argsort(-abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        self.focus_angles = np.arccos(
            np.take_along_axis(directions, self.focus, 1).clip(-1, 1)
        )

    def between(
        self, min_scores: np.ndarray, max_scores: np.ndarray, bucket: slice
    ) -> np.ndarray:
        """Return stacked anchor indices, vector indices and scores within each anchor's bounds."""
        anchor_idx, candidate_mask = self.candidates(min_scores, bucket)
        left = self.anchors[anchor_idx]
        right = self.vectors[bucket]
        if np.count_nonzero(candidate_mask) <= SPARSE_SHARE * candidate_mask.size:
            row, col = np.divmod(np.flatnonzero(candidate_mask), len(right))
            scores = as_scores((left[row] * right[col]).sum(axis=1))
        else:
            scores = as_scores(left @ right.T)
            flat_idx = np.flatnonzero(
                candidate_mask & (scores >= min_scores[anchor_idx, None])
            )
            (row, col), scores = (
                np.divmod(flat_idx, len(right)),
                scores.ravel()[flat_idx],
            )
        matches = np.stack([anchor_idx[row], bucket.start + col, scores])
        return matches[
            :, (min_scores[matches[0]] <= scores) & (scores <= max_scores[matches[0]])
        ]

    def candidates(
        self, thresholds: np.ndarray, bucket: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of anchors that pass the norm bound, and their candidate masks."""
        norms, directions = _norms_and_directions(self.vectors[bucket])
        # The largest norm gives the loosest bound for a positive threshold, the smallest otherwise.
        scale = self.lengths * np.where(thresholds > 0, norms.max(), norms.min())
        cosines = np.divide(
            thresholds, scale, np.where(thresholds > 0, 2.0, -2.0), where=scale > 0
        )
        anchor_idx = np.flatnonzero(cosines <= 1 + BOUND_TOLERANCE)
        max_angles = np.arccos(
            (cosines[anchor_idx, None] - BOUND_TOLERANCE).clip(-1, 1)
        )
        focus = self.focus[anchor_idx]
        angles = self.focus_angles[anchor_idx]
        lower = np.cos(np.minimum(angles + max_angles, np.pi)) - BOUND_TOLERANCE
        upper = np.cos(np.maximum(angles - max_angles, 0)) + BOUND_TOLERANCE

        coord_lists = self.lists[:, bucket]
        coordinates = np.arange(len(coord_lists))[:, None]
        sorted_values = (
            directions[coord_lists, coordinates] + _LIST_SPACING * coordinates
        ).ravel()
        ranks = np.empty_like(coord_lists)
        ranks[coordinates, coord_lists] = np.arange(len(norms))
        ranges = np.searchsorted(
            sorted_values, np.stack([lower, upper]) + _LIST_SPACING * focus
        )
        starts, ends = (ranges - focus * len(norms)).astype(coord_lists.dtype)

        candidate_mask = np.ones((len(anchor_idx), len(norms)), bool)
        for coordinate, start, end in zip(focus.T, starts.T, ends.T):
            rank = ranks[coordinate]
            candidate_mask &= (start[:, None] <= rank) & (rank < end[:, None])
        return anchor_idx, candidate_mask


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms and unit directions of integer vectors. Zero vectors stay zero."""
    vectors = vectors.astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.maximum(norms, 1)[:, None]
