"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A good negative scores high but clearly below the positive; otherwise it is likely a mislabelled
positive. Both searches are exact and use ``length_buckets``. The positive search scans only the
shards that contain the anchor's label. The negative search scans all shards, largest norm first.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from halfstar.functions.arrays import run_offsets, expand_group_indices
from halfstar.llm.corpus import materialize_large_rows
from halfstar.llm.length_buckets import BucketSearch, bucket_index
from halfstar.llm.sharded_search import SHARD_COMPONENTS, Arrays, ShardedIndex
from halfstar.llm.vectors import INT64_MAX, TopKAccumulator, select_non_null_vectors
from halfstar.operators.joins import lookup
from halfstar.runtime import keeps_only_result

NUM_POSITIVES = 5
NUM_NEGATIVES = 3

# Minimum and maximum score of a negative, as a percentage of its positive's score.
NEGATIVE_BAND = (50, 95)


@keeps_only_result
def mine_hard_negatives(
    anchors: DataFrame,
    pool: DataFrame,
    n_positives: int = NUM_POSITIVES,
    n_negatives: int = NUM_NEGATIVES,
    band: tuple[int, int] = NEGATIVE_BAND,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Find each anchor's top positives and, for each positive, the top negatives within ``band``.

    Positives share the anchor's label; negatives have any other label. Both tables have ``id``, an
    integer ``label`` and an integer ``vector`` (see ``vectors.quantize_embedding``). The score is
    the inner product with the anchor, with ties broken by the smaller id. Rows with the anchor's id
    are excluded from its positives. A positive with a score below 0 has no negatives, and a
    positive without negatives produces no rows.

    Rows with a null id, label, vector or component are dropped, and short or empty vectors are
    zero-padded. Duplicate rows, including duplicate anchors, are counted separately. Scores
    saturate at the 64-bit limit. Other columns are ignored, and the output is empty if either table
    is empty.

    Returns:
        ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, with the
        negatives of each positive ranked from 1.
    """
    if not 0 <= band[0] < band[1] <= 100:
        raise ValueError("the band is two rising percentages, from 0 to 100")
    squared_norm = expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)")
    candidates = materialize_large_rows(
        select_non_null_vectors(pool, "label").withColumn("square", squared_norm)
    )
    norm_desc = desc("square")
    build_index = partial(
        ShardedIndex.build, index=bucket_index, shard_components=shard_components
    )

    label_index = build_index(candidates, ["label", norm_desc, "id"])
    shard_ranges = label_index.vectors.groupBy("label").agg(
        expr("min(shard) AS first_shard"), expr("max(shard) AS last_shard")
    )
    probes = lookup(
        select_non_null_vectors(anchors, "label"),
        "label",
        materialize_large_rows(shard_ranges),
        how="inner",
    )
    probes = probes.withColumn("ceiling", lit(INT64_MAX))
    positives = label_index.search(
        probes, partial(_scan_buckets, same_label=True), n_positives
    )

    probes = positives.filter("score >= 0").selectExpr(
        "id",
        "label",
        "vector",
        "match AS positive_id",
        "score AS positive_score",
        f"bigint(ceil(score * 0.01 * {band[0]:d})) AS bar",
        f"bigint(floor(score * 0.01 * {band[1]:d})) AS ceiling",
    )
    norm_index = build_index(candidates, [norm_desc, "id"])
    return norm_index.search(
        probes, partial(_scan_buckets, same_label=False), n_negatives
    ).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "rank",
        "match AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _scan_buckets(
    probes: Arrays, index: Arrays, leaders: TopKAccumulator, same_label: bool
) -> None:
    """Scan the buckets in order. Consecutive probes with the same vector share inner products."""
    vectors = probes["vector"]
    offsets = run_offsets(
        np.cumsum((vectors != np.roll(vectors, 1, axis=0)).any(axis=1))
    )
    run_starts = offsets[:-1]
    run_lengths = np.diff(offsets)
    search = BucketSearch(vectors[run_starts], index)
    max_scores = np.maximum.reduceat(probes["ceiling"], run_starts)
    for start, end in pairwise(index["edges"]):
        min_scores = np.minimum.reduceat(leaders.bar, run_starts)
        run_idx, row_idx, scores = search.between(
            min_scores, max_scores, slice(start, end)
        )
        match_idx, offset_in_run = expand_group_indices(run_lengths[run_idx])
        probe_idx = run_starts[run_idx[match_idx]] + offset_in_run
        row_idx = row_idx[match_idx]
        scores = scores[match_idx]
        is_eligible = (
            probes["label"][probe_idx] == index["label"][row_idx]
        ) == same_label
        is_eligible &= scores <= probes["ceiling"][probe_idx]
        if same_label:
            is_eligible &= probes["id"][probe_idx] != index["id"][row_idx]
        leaders.add(np.stack([probe_idx, scores, index["id"][row_idx]])[:, is_eligible])
