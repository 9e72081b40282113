"""Exact top-k inner product search with block-max pruning (Mallia et al., 2024).

Documents with consecutive ids form a *block*, which stores the maximum and minimum weight of each
term (vector dimension). Using the maximum for positive query weights and the minimum for negative
ones gives an upper bound on the query's scores in that block. A query visits blocks in descending
bound order, scores their documents from the block's forward index, and stops at the first bound
below its k-th best score.

Pruning effectiveness depends on the id order. It works best when adjacent documents are similar or
vectors are sparse, and saves nothing for dense vectors in random order.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from halfstar.functions.arrays import run_offsets
from halfstar.llm.sharded_search import SHARD_COMPONENTS, Arrays, ShardedIndex
from halfstar.llm.vectors import (
    TopKAccumulator,
    as_scores,
    select_non_null_vectors,
    exact_product_dtype,
)
from halfstar.runtime import keeps_only_result

BLOCK_SIZE = 64


@keeps_only_result
def top_inner_products(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_size: int = BLOCK_SIZE,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id, rank, id, score``.

    Both inputs need an ``id`` and an integer ``vector`` (see ``vectors.quantize_embedding``). Ties
    are broken by the smaller id. Rows with a null id, vector or component are skipped, and short
    or empty vectors are zero-padded. Duplicate documents are ranked separately, and duplicate
    queries each get their own results. Scores saturate at the 64-bit limits. Other columns are
    ignored, and the result is empty if either input is empty.

    Args:
        skip_own_id: whether to exclude documents that have the same id as the query.
    """
    build_index = partial(block_index, block_size=block_size)
    shards = ShardedIndex.build(
        select_non_null_vectors(documents), ["id"], build_index, shard_components
    )
    scan = partial(scan_blocks, skip_own_id=skip_own_id)
    matches_df = shards.search(select_non_null_vectors(queries), scan, k)
    return matches_df.selectExpr("id AS query_id", "rank", "match AS id", "score")


def block_index(documents: Arrays, block_size: int = BLOCK_SIZE) -> Arrays:
    """Sort documents by id and compute block offsets (``edges``) and per-block max/min weights."""
    order = np.argsort(documents["id"])
    vectors = documents["vector"][order]
    block_starts = np.arange(0, len(order), block_size)
    block_extremes = [
        ufunc.reduceat(vectors, block_starts) for ufunc in (np.maximum, np.minimum)
    ]
    return {
        "id": documents["id"][order],
        "vector": vectors,
        "edges": np.append(block_starts, len(order)),
        "extremes": np.hstack(block_extremes),
    }


def scan_blocks(
    queries: Arrays, index: Arrays, leaders: TopKAccumulator, skip_own_id: bool
) -> None:
    """Scan each query's blocks in descending bound order, adding matches to ``leaders``.

    All queries advance together, in rounds that double in size. Queries that reach the same block
    in a round share one matrix product. Score thresholds are updated between rounds, so a query
    scores at most twice as many blocks as it would when scanning one block at a time.
    """
    dtype = exact_product_dtype(queries["vector"], index["vector"])
    weights = queries["vector"].astype(dtype)
    forward_index = index["vector"].astype(dtype)
    weights_by_sign = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
    upper_bounds = as_scores(weights_by_sign @ index["extremes"].astype(dtype).T)
    # Among blocks with equal bounds, visit smaller ids first because they can still win a tie.
    block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
    doc_ids = index["id"]
    block_offsets = index["edges"]

    def score_block(query_rows: np.ndarray, block: int) -> np.ndarray:
        scores = as_scores(
            weights[query_rows]
            @ forward_index[block_offsets[block] : block_offsets[block + 1]].T
        )
        flat_idx = np.flatnonzero(scores >= leaders.bar[query_rows, None])
        row, column = np.divmod(flat_idx, scores.shape[1])
        return np.stack(
            [
                query_rows[row],
                scores[row, column],
                doc_ids[block_offsets[block] + column],
            ]
        )

    active_queries = np.arange(len(weights))[:, None]
    depth = 0
    while depth < block_order.shape[1]:
        blocks = block_order[active_queries[:, 0], depth : 2 * depth + 1]
        is_candidate = leaders.admits(
            active_queries,
            upper_bounds[active_queries, blocks],
            doc_ids[block_offsets[blocks]],
        )
        if not is_candidate.any():
            return
        pair_keys = np.sort((blocks * len(weights) + active_queries)[is_candidate])
        block_idx, query_idx = np.divmod(pair_keys, len(weights))
        matches = np.hstack(
            [
                score_block(query_idx[start:end], block_idx[start])
                for start, end in pairwise(run_offsets(block_idx))
            ]
        )
        leaders.add(
            matches[:, queries["id"][matches[0]] != matches[2]]
            if skip_own_id
            else matches
        )
        active_queries = active_queries[is_candidate[:, -1]]
        depth = 2 * depth + 1
