"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Documents whose signatures agree in a band share a bucket, and get an edge if their exact weighted
Jaccard similarity reaches the threshold. Buckets are never expanded into all pairs:

1. Exact duplicates are first collapsed into one node.
2. Each member is compared with the bucket's *hub*, its most representative member. This linear step
   resolves a bucket of true near duplicates, regardless of its size.
3. Members still not connected to the hub (flagged ``stray``) must be compared with the others.
   Similar vectors share a token in their *prefixes* (their rarest tokens), so the posting lists of
   those tokens are an alternative to the buckets. Each unmatched member probes whichever are
   smaller. Variants of one template share large buckets, but their prefixes are their own edits.
4. Buckets and posting lists are compared with sparse matrix products, in bounded-size tiles
   distributed across the cluster. Tasks only emit edges that merge two components.

This loses no matches relative to an all-pairs comparison within each bucket. Vectors are larger
than their texts, so each step filters out those it does not need before shuffling.

The more often a text is copied, the lower the IDF of the shingles its copies share, while their
edits keep full weight. The same steps therefore also run on raw term frequencies, whose similarity
is independent of the rest of the corpus, and an edge under either weighting counts.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    monotonically_increasing_id,
    xxhash64,
)

from halfstar.llm.arrays import make_text_udf
from halfstar.llm.components import connected_components, with_component_root
from halfstar.llm.corpus import (
    DOC_KEY,
    select_representatives,
    select_with_doc_key,
    filter_kept_rows,
    materialize_large_rows,
)
from halfstar.llm.overlaps import TokenSets
from halfstar.llm.sieve import might_contain
from halfstar.llm.totals import SHARD_BYTES, ShardedTable, AggregationSpec
from halfstar.llm.weighted_minhash import (
    SKETCH_SCHEMA,
    WEIGHTINGS,
    ShardShingles,
    SimilarityConfig,
)
from halfstar.operators.joins import lookup
from halfstar.runtime import keeps_only_result

# Approximate limits on the number of shingles and documents on each side of a tile.
TILE_SHINGLES = 200_000
TILE_DOCUMENTS = 512

_MEMBER_COLUMNS = ["node", "class", "size", "stray"]

# SQL expressions for a sketch's token weights. Without IDF all weights are 1 and are not stored.
_TOKEN_WEIGHT_EXPRS = {
    "tfidf": "weights",
    "tf": f"unhex(repeat('{np.float32(1).tobytes().hex()}', int(size)))",
}


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Assign each row to a class: its connected component in the near-duplicate graph.

    Text is split on ASCII whitespace and lowercased. A shingle's weight is its count in the text
    times ``1 + ln((1 + rows) / (1 + rows containing it))``. Texts match if they reach the threshold
    with these weights or with raw counts, so near duplicates match however many copies exist. A
    text shorter than a shingle is a single shingle, so null and blank texts form one class. Long
    texts are not truncated. Only one of any duplicate rows is kept, and null ids sort last. Other
    columns are ignored, and empty input gives empty output.

    Returns:
        ``doc_id``, ``class_id`` (the smallest ``doc_id`` in the class), ``class_size``, and
        ``kept``, which is true for the row with that smallest id.
    """
    assignments = _verdicts(docs, similarity, shard_bytes)
    return assignments.selectExpr(
        "doc_id", "keep_id AS class_id", "group_size AS class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per class as chosen by ``near_duplicate_classes``."""
    return filter_kept_rows(docs, _verdicts(docs, similarity, shard_bytes))


@keeps_only_result
def _verdicts(
    docs: DataFrame, similarity: SimilarityConfig, shard_bytes: int
) -> DataFrame:
    sketches = _sketches(docs, similarity, shard_bytes)

    # The first row with a given digest is also the first in its shard, so it holds the sketch.
    distinct_nodes = materialize_large_rows(
        sketches.groupBy("digest").agg(F.min("row").alias("node"))
    )
    lsh_indexes = [
        _build_buckets_and_vectors(sketches, distinct_nodes, weighting)
        for weighting in WEIGHTINGS
    ]

    edges = [
        _verified_hub_edges(members, vectors, similarity)
        for members, vectors in lsh_indexes
    ]
    roots = connected_components(reduce(DataFrame.union, edges))
    edges = []
    for members, vectors in lsh_indexes:
        unresolved = _unresolved_buckets(members, roots)
        if not unresolved.isEmpty():
            candidate_vectors = _prefilter_vectors(unresolved, "node", vectors)
            groups = _choose_candidate_groups(
                unresolved,
                _prefix_filter_groups(unresolved, candidate_vectors, similarity),
            )
            edges.append(_stray_links(groups, candidate_vectors, similarity))
    if edges:
        roots = connected_components(reduce(DataFrame.union, edges, roots))

    classes = materialize_large_rows(
        with_component_root(distinct_nodes, "node", roots, "class").drop("node")
    )
    rows = lookup(
        sketches.select("doc_id", *DOC_KEY, "row", "digest"), "digest", classes
    )
    return select_representatives(materialize_large_rows(rows.drop("digest")), "class")


@keeps_only_result
def _sketches(
    docs: DataFrame, similarity: SimilarityConfig, shard_bytes: int
) -> DataFrame:
    n_docs = docs.count()
    shingle_shard = partial(ShardShingles, similarity=similarity, n_docs=n_docs)
    shards = ShardedTable.lay_out(select_with_doc_key(docs), shard_bytes)
    sketches = shards.with_totals(
        shingle_shard, AggregationSpec(np.add, n_docs), SKETCH_SCHEMA
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _build_buckets_and_vectors(
    sketches: DataFrame, distinct_nodes: DataFrame, weighting: str
) -> tuple[DataFrame, ...]:
    """Return the LSH bucket members and the node vectors for one weighting scheme."""
    nodes = sketches.filter(f"size({weighting}_buckets) > 0").selectExpr(
        "row AS node",
        "size",
        "tokens",
        f"{_TOKEN_WEIGHT_EXPRS[weighting]} AS weights",
        *(
            f"{weighting}_{field} AS {field}"
            for field in ("weight", "shared", "buckets")
        ),
    )
    members = materialize_large_rows(
        _bucket_members(nodes.join(distinct_nodes, "node", "left_semi"))
    )
    return members, nodes.select("node", "weight", "tokens", "weights")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, hub, node, size`` for non-hub members, deduplicating identical buckets."""
    memberships = materialize_large_rows(
        nodes.selectExpr(
            "node", "size", "shared / weight AS typical", "explode(buckets) AS bucket"
        )
    )
    buckets = memberships.groupBy("bucket").agg(
        expr("max_by(node, typical) AS hub"),
        expr("count(*) AS n"),
        expr("bit_xor(xxhash64(node)) AS nodes"),
    )
    hubs = (
        buckets.filter("n > 1")
        .groupBy("n", "nodes")
        .agg(expr("min(bucket) AS bucket"), expr("min(hub) AS hub"))
    )
    hubs = materialize_large_rows(hubs.select("bucket", "hub"))
    return lookup(memberships.drop("typical"), "bucket", hubs, how="inner").filter(
        "node != hub"
    )


def _prefilter_vectors(
    members: DataFrame, node_col: str, vectors: DataFrame
) -> DataFrame:
    """Filter vectors to the nodes in ``node_col`` without a shuffle, allowing false positives."""
    maybe_member = might_contain(
        members.select(xxhash64(node_col).alias("hash")), "hash"
    )
    return (
        vectors.withColumn("hash", xxhash64("node")).filter(maybe_member).drop("hash")
    )


def _verified_hub_edges(
    members: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    nodes, hubs = (
        _prefilter_vectors(members, column, vectors) for column in ("node", "hub")
    )
    pairs = members.select("node", "hub").distinct().join(nodes, "node")
    hubs = hubs.toDF("hub", *(f"hub_{column}" for column in hubs.columns[1:]))
    pairs = lookup(pairs, "hub", hubs, how="inner", probe=members)

    def compute_overlaps(*columns: pa.Array) -> pa.Array:
        return pa.array(
            TokenSets(*columns[:2]).paired_overlaps(TokenSets(*columns[2:]))
        )

    overlap = make_text_udf(compute_overlaps, "DOUBLE")(
        "tokens", "weights", "hub_tokens", "hub_weights"
    )
    scored_pairs = pairs.select(
        "node", "hub", overlap.alias("overlap"), "weight", "hub_weight"
    )
    is_similar = similarity.reached(col("overlap"), col("weight") + col("hub_weight"))
    return materialize_large_rows(scored_pairs).filter(is_similar).select("node", "hub")


def _unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets (as ``group``) with an unmatched and another non-hub member."""
    members = materialize_large_rows(
        with_component_root(members, "hub", roots, "hub_class")
    )
    members = with_component_root(members, "node", roots, "class").withColumnRenamed(
        "bucket", "group"
    )
    members = materialize_large_rows(
        members.withColumn("stray", expr("class != hub_class"))
    )
    buckets = members.groupBy("group").agg(expr("any(stray) AND count(*) > 1 AS open"))
    buckets = materialize_large_rows(buckets.filter("open"))
    return materialize_large_rows(
        lookup(
            members.select("group", *_MEMBER_COLUMNS), "group", buckets, how="left_semi"
        )
    )


def _prefix_filter_groups(
    buckets: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a posting list (``group``) per token that can be a similar pair's first shared token.

    The pair's overlap is at most either vector's remaining weight from that token onward, which
    bounds the total weight of the other vector. Lists with identical nodes are deduplicated.
    """

    def compute_prefixes(
        tokens: pa.Array, weights: pa.Array, weight: pa.Array
    ) -> pa.Array:
        return TokenSets(tokens, weights).prefixes(weight.to_numpy(), similarity)

    prefix = make_text_udf(
        compute_prefixes, "ARRAY<STRUCT<token BIGINT, heaviest DOUBLE>>"
    )
    prefix = inline(prefix("tokens", "weights", "weight")).alias("group", "heaviest")
    nodes = buckets.groupBy("node", "class", "size").agg(expr("any(stray) AS stray"))
    postings = materialize_large_rows(
        nodes.join(vectors, "node").select(*_MEMBER_COLUMNS, "weight", prefix)
    )

    is_unresolved = expr("any(stray) AND min(class) < max(class) AS open")
    weight_bounds = postings.groupBy("group").agg(
        is_unresolved, expr("min(weight) AS lightest"), expr("max(heaviest) AS limit")
    )
    postings = lookup(
        postings,
        "group",
        materialize_large_rows(weight_bounds.filter("open")),
        how="inner",
    )
    postings = postings.filter("heaviest >= lightest AND weight <= limit")
    postings = materialize_large_rows(postings.select("group", *_MEMBER_COLUMNS))

    posting_lists = postings.groupBy("group").agg(
        is_unresolved, expr("count(*) AS n"), expr("bit_xor(xxhash64(node)) AS nodes")
    )
    posting_lists = (
        posting_lists.filter("open")
        .groupBy("n", "nodes")
        .agg(expr("min(group) AS group"))
    )
    return lookup(
        postings,
        "group",
        materialize_large_rows(posting_lists.select("group")),
        how="left_semi",
    )


def _choose_candidate_groups(buckets: DataFrame, lists: DataFrame) -> DataFrame:
    """Union the buckets and posting lists, adding each group's ``width`` in tiles.

    Each unmatched node probes only the cheaper of the two group types, flagged by ``asks``.
    """
    tile_fraction = expr(f"greatest(size / {TILE_SHINGLES}, 1 / {TILE_DOCUMENTS})")
    groups = buckets.selectExpr("*", "false AS listed").union(
        lists.selectExpr("*", "true")
    )
    groups = materialize_large_rows(groups.withColumn("room", tile_fraction))
    widths = materialize_large_rows(
        groups.groupBy("group").agg(expr("ceil(sum(room)) AS width"))
    )
    tiles_saved = "sum(IF(listed, -width, width) * int(stray)) OVER (PARTITION BY node)"
    is_probe = expr(f"stray AND listed = ({tiles_saved} >= 0)")
    return materialize_large_rows(
        lookup(groups, "group", widths).withColumn("asks", is_probe)
    )


def _stray_links(
    groups: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between classes by tiling each group: probe nodes as rows, members as columns."""
    heights = (
        groups.filter("asks").groupBy("group").agg(expr("ceil(sum(room)) AS height"))
    )
    tile_ids = """array_union(
        transform(sequence(0, height - 1), y -> y * width + own_x),
        IF(asks, sequence(own_y * width, own_y * width + width - 1), array())
    )"""
    tiled = (
        lookup(groups, "group", materialize_large_rows(heights), how="inner")
        .withColumn("own_x", expr("pmod(xxhash64(node), width)"))
        .withColumn("own_y", expr("pmod(xxhash64(node), height)"))
        .join(vectors, "node")
        .withColumn("tile", expr(f"explode({tile_ids})"))
        .withColumn("down", expr("asks AND tile DIV width = own_y"))
        .withColumn("across", expr("tile % width = own_x"))
        .select(
            "group", "tile", "class", "down", "across", "weight", "tokens", "weights"
        )
    )
    return tiled.groupBy("group", "tile").applyInArrow(
        lambda tile: _tile_edges(tile, similarity), "a BIGINT, b BIGINT"
    )


def _tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest connecting the classes that have a similar pair in this tile."""
    side_indices = [
        np.flatnonzero(tile[side].to_numpy()) for side in ("down", "across")
    ]
    probes, members = (
        TokenSets(*tile.select(["tokens", "weights"]).take(idx)) for idx in side_indices
    )
    weight_sums = np.add.outer(
        *(tile["weight"].to_numpy()[idx] for idx in side_indices)
    )
    similar_pairs = np.nonzero(
        similarity.reached(probes.all_overlaps(members), weight_sums)
    )

    classes, class_idx = np.unique(tile["class"].to_numpy(), return_inverse=True)
    src, dst = (
        class_idx[idx[positions]] for idx, positions in zip(side_indices, similar_pairs)
    )
    roots = np.arange(len(classes))
    while (roots[src] != roots[dst]).any():
        endpoints = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        roots = roots[roots]
    is_merged = classes[roots] != classes
    return pa.table({"a": classes[is_merged], "b": classes[roots[is_merged]]})
