"""Group exact and near duplicates so that statistics can count each text once.

Duplicates are detected with plain MinHash. Unlike the TF-IDF similarity that decides which
documents are dropped, it does not decrease as a text is duplicated more often, and only signatures
are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from halfstar.functions.arrays import sizes_to_offsets, expand_group_indices
from halfstar.llm.arrays import binary_rows, concat_binary_rows, mix64, make_text_udf
from halfstar.llm.components import connected_components, with_component_root
from halfstar.llm.corpus import select_with_doc_key, materialize_large_rows
from halfstar.llm.words import TokenizedTexts, window_hashes
from halfstar.operators.joins import lookup
from halfstar.runtime import keeps_only_result

SHINGLE_WORDS = 3
BANDS = 24
BAND_SIZE = 4

# Two edited copies differ by both sets of edits, so they are less similar to each other than to
# their source.
MIN_AGREEMENT = 0.5

_NUM_PERMUTATIONS = BANDS * BAND_SIZE
_SIGNATURE_DTYPE = np.dtype(np.uint16)


@keeps_only_result
def copy_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``group`` for every row; duplicates share a group.

    In each LSH band, a signature is compared with one fixed representative of its bucket. The pair
    forms an edge if its estimated Jaccard similarity is at least ``MIN_AGREEMENT``, and groups are
    the connected components. Exact duplicates always share a group, and near duplicates do with
    high probability. Case and ASCII punctuation are ignored, so texts without words form one
    group. Long texts are not truncated.
    """
    signature = make_text_udf(_minhash_signatures, "BINARY")("text").alias("signature")
    signatures_df = materialize_large_rows(
        select_with_doc_key(docs).select("doc_id", "text_hash", signature)
    )
    signatures_df = signatures_df.withColumn("node", xxhash64("signature"))
    roots_df = connected_components(
        _similarity_edges(
            materialize_large_rows(signatures_df.select("node", "signature").distinct())
        )
    )
    return with_component_root(
        materialize_large_rows(signatures_df.drop("signature")),
        "node",
        roots_df,
        "group",
    ).drop("node")


def _similarity_edges(nodes_df: DataFrame) -> DataFrame:
    """Return ``node, hub`` for nodes similar to the smallest node in one of their LSH buckets."""
    band_bytes = BAND_SIZE * _SIGNATURE_DTYPE.itemsize
    bucket_expr = (
        f"xxhash64(band, substring(signature, 1 + band * {band_bytes}, {band_bytes}))"
    )
    buckets_expr = f"transform(sequence(0, {BANDS - 1}), band -> {bucket_expr})"
    node_buckets_df = materialize_large_rows(
        nodes_df.selectExpr("node", f"explode({buckets_expr}) AS bucket")
    )
    hubs_df = node_buckets_df.groupBy("bucket").agg(
        expr("min(node) AS hub"), expr("count(*) AS n")
    )
    candidates_df = lookup(
        node_buckets_df,
        "bucket",
        materialize_large_rows(hubs_df.filter("n > 1").drop("n")),
        how="inner",
    )
    candidates_df = materialize_large_rows(
        candidates_df.filter("node != hub").select("node", "hub").distinct()
    )

    hub_signatures_df = nodes_df.toDF("hub", "hub_signature")
    signature_pairs_df = lookup(
        candidates_df.join(nodes_df, "node"),
        "hub",
        hub_signatures_df,
        how="inner",
        probe=candidates_df,
    )
    similarity = make_text_udf(_estimate_jaccard, "DOUBLE")(
        "signature", "hub_signature"
    )
    scored_df = materialize_large_rows(
        signature_pairs_df.select("node", "hub", similarity.alias("agreement"))
    )
    return scored_df.filter(col("agreement") >= MIN_AGREEMENT).select("node", "hub")


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature. Texts shorter than a shingle are padded."""
    words = TokenizedTexts.folded(texts)
    padded_lengths = np.maximum(words.counts, SHINGLE_WORDS)
    word_offsets = sizes_to_offsets(padded_lengths)
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    text_indices, positions = expand_group_indices(words.counts)
    padded_hashes[word_offsets[text_indices] + positions] = words.hashes()

    shingle_counts = padded_lengths - SHINGLE_WORDS + 1
    text_indices, positions = expand_group_indices(shingle_counts)
    shingles = window_hashes(padded_hashes, SHINGLE_WORDS)[
        word_offsets[text_indices] + positions
    ].astype(np.uint32)
    shingle_offsets = sizes_to_offsets(shingle_counts)[:-1]
    multipliers = mix64(np.arange(_NUM_PERMUTATIONS)).astype(np.uint32) | 1
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, shingle_offsets)
            for multiplier in multipliers
        ]
    )
    return binary_rows(
        mix64(min_hashes).astype(_SIGNATURE_DTYPE).ravel(),
        _NUM_PERMUTATIONS * np.arange(len(texts) + 1),
    )


def _estimate_jaccard(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    is_equal = concat_binary_rows(ours, _SIGNATURE_DTYPE) == concat_binary_rows(
        theirs, _SIGNATURE_DTYPE
    )
    return pa.array(is_equal.reshape(-1, _NUM_PERMUTATIONS).mean(axis=1))
