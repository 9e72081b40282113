"""Test top-k search and hard-negative mining against brute-force scoring with Python integers."""

import math
from functools import partial
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from halfstar.llm import top_k
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.length_buckets import BucketSearch, bucket_index
from halfstar.llm.sharded_search import BATCHES_PER_SHARD, ShardedIndex
from halfstar.llm.top_k import block_index, scan_blocks, top_inner_products
from halfstar.llm.vectors import INT64_MAX, TopKAccumulator, quantize_embedding
from tests.helpers import assert_same_rows, make_df

SCHEMA = "id BIGINT, vector ARRAY<BIGINT>, label INT"

EDGE_CASE_ROWS = [
    (None, [9, 9], 0),
    (1, None, 0),
    (2, [9, None], 0),
    (3, [], 0),
    (4, [0, 0, 0], 1),
    *[(5, [4, 4], 0)] * 2,
    (5, [3, 3, 50], 1),
    (6, [4], 1),
    (7, [5, 4], None),
    (8, [-4, -4], 2),
    (9, [1, 1], 2),
    (10, [2**62, -(2**62), 2**61], 1),
    (-(2**63), [4, 3], 1),
    (2**63 - 1, [4, 4], 0),
]


def make_vector_df(spark, rows: list[tuple]):
    conflicting_columns = (
        "probe batch shard bar score rank match place ceiling square _part".split()
    )
    return make_df(spark, rows, SCHEMA).withColumns(
        {name: lit("own") for name in conflicting_columns}
    )


def make_random_rows(n_rows: int) -> list[tuple]:
    """Generate skewed rows with varied norms and many ties: a third share a vector, half a label."""
    rng = np.random.default_rng(n_rows)
    vectors = rng.integers(-3, 4, (n_rows, 5)) * rng.integers(1, 9, (n_rows, 1))
    vectors[::3] = vectors[0]
    labels = rng.integers(1, 6, n_rows) * rng.integers(0, 2, n_rows)
    return list(
        zip(rng.permutation(n_rows).tolist(), vectors.tolist(), labels.tolist())
    )


def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if None not in row and None not in row[1]]


def rank_by_similarity(vector: list[int], rows: list[tuple]) -> list[tuple]:
    scores = [
        (row[0], min(max(sum(map(mul, vector, row[1])), -INT64_MAX), INT64_MAX))
        for row in rows
    ]
    return sorted(scores, key=lambda score: (-score[1], score[0]))


def expected_top_k(
    queries: list[tuple], rows: list[tuple], k: int, skip_own_id: bool
) -> list[tuple]:
    queries, rows = (
        filter_valid_rows([row[:2] for row in table]) for table in (queries, rows)
    )
    results = []
    for query_id, vector in queries:
        ranked = rank_by_similarity(
            vector, [row for row in rows if row[0] != query_id or not skip_own_id]
        )
        results += [
            (query_id, rank, *match) for rank, match in enumerate(ranked[:k], 1)
        ]
    return results


def expected_triplets(anchors: list[tuple], rows: list[tuple]) -> list[tuple]:
    triplets, rows = [], filter_valid_rows(rows)
    for anchor_id, vector, label in filter_valid_rows(anchors):
        negatives = rank_by_similarity(vector, [row for row in rows if row[2] != label])
        positives = rank_by_similarity(
            vector, [row for row in rows if row[2] == label and row[0] != anchor_id]
        )
        for pos_id, pos_score in positives[:5]:
            hard_negatives = [
                neg
                for neg in negatives
                if 50 * pos_score <= 100 * neg[1] <= 95 * pos_score
            ]
            for rank, (neg_id, neg_score) in enumerate(hard_negatives[:3], 1):
                triplets.append((anchor_id, pos_id, rank, neg_id, pos_score, neg_score))
    return triplets


def test_top_k_matches_brute_force_across_shard_waves(spark, as_if_large):
    rows = make_random_rows(900)
    queries_df = make_vector_df(spark, rows[:40])
    vectors_df = make_vector_df(spark, rows)
    actual = top_inner_products(
        queries_df, vectors_df, 7, True, block_size=4, shard_components=250
    )
    assert_same_rows(actual, expected_top_k(rows[:40], rows, 7, True))


@pytest.mark.parametrize("k, skip_own_id", [(3, False), (20, True)])
def test_top_k_handles_edge_cases(spark, k, skip_own_id):
    df = make_vector_df(spark, EDGE_CASE_ROWS)
    actual = top_inner_products(df, df, k, skip_own_id, block_size=2)
    assert_same_rows(
        actual, expected_top_k(EDGE_CASE_ROWS, EDGE_CASE_ROWS, k, skip_own_id)
    )


def test_blocks_below_kth_score_are_pruned(monkeypatch):
    rng = np.random.default_rng(1)
    score_counts = []
    original_as_scores = top_k.as_scores
    vectors = np.repeat(rng.integers(-40, 40, (100, 16)), 64, axis=0)
    vectors += rng.integers(-2, 3, vectors.shape)
    ids = np.arange(len(vectors))

    def spy_as_scores(products: np.ndarray) -> np.ndarray:
        score_counts.append(products.size)
        return original_as_scores(products)

    monkeypatch.setattr(top_k, "as_scores", spy_as_scores)
    accumulator = TopKAccumulator(np.full(50, -INT64_MAX), np.full(50, INT64_MAX), 10)
    queries = {"id": ids[::128], "vector": vectors[::128]}
    scan_blocks(
        queries,
        block_index({"id": ids, "vector": vectors}),
        accumulator,
        skip_own_id=False,
    )
    products = vectors[::128] @ vectors.T
    assert (
        accumulator.found[2] == np.argsort(-products, kind="stable")[:, :10].ravel()
    ).all()
    assert sum(score_counts) < 0.05 * products.size


def test_shards_stay_balanced_with_skewed_vectors_and_labels(spark):
    df = make_df(spark, make_random_rows(900), SCHEMA)
    index = ShardedIndex.build(
        df, ["label", "vector", "id"], bucket_index, shard_components=500
    )
    assert_same_rows(
        index.vectors.groupBy("shard").count(), [(shard, 100) for shard in range(9)]
    )


@pytest.mark.parametrize("n_batches, most_waves", [(1, 9), (20_000, 200)])
def test_waves_cover_all_shards_with_bounded_message_volume(
    spark, n_batches, most_waves
):
    n_shards = 100_000
    routes = spark.range(n_batches).selectExpr(
        "id batch", "0 first_shard", "99999 last_shard"
    )
    waves = list(ShardedIndex(None, None, n_shards, 1, 1)._waves(routes))
    shard_ranges = [range(n_shards)[wave.stretch] for wave in waves]
    assert [shard for shards in shard_ranges for shard in shards] == list(
        range(n_shards)
    )
    assert len(waves) <= most_waves
    message_counts = (
        n_batches * len(shards) / wave.shelf_shards
        for shards, wave in zip(shard_ranges, waves)
    )
    assert max(message_counts) / BATCHES_PER_SHARD <= 2 * n_shards


def test_triplets_match_brute_force_across_shard_waves(spark, as_if_large):
    rows = make_random_rows(1200)
    anchors_df = make_vector_df(spark, rows[:50])
    candidates_df = make_vector_df(spark, rows)
    expected = expected_triplets(rows[:50], rows)
    assert len(expected) > 600
    assert_same_rows(
        mine_hard_negatives(anchors_df, candidates_df, shard_components=500), expected
    )


def test_hard_negative_mining_handles_edge_cases(spark):
    df = make_vector_df(spark, EDGE_CASE_ROWS)
    expected = expected_triplets(EDGE_CASE_ROWS, EDGE_CASE_ROWS)
    # Cover a negative at exactly half its positive's score, and an empty anchor whose scores all tie at 0.
    assert (5, 2**63 - 1, 3, 6, 32, 16) in expected and (3, 5, 2, 4, 0, 0) in expected
    assert_same_rows(mine_hard_negatives(df, df), expected)


@given(
    arrays(np.int64, (4, 3), elements=st.integers(-6, 6)),
    arrays(np.int64, (70, 3), elements=st.integers(-6, 6)),
    arrays(np.int64, 4, elements=st.integers(-60, 60)),
)
@settings(deadline=None, max_examples=300)
def test_coordinate_pruning_has_no_false_negatives(anchors, vectors, thresholds):
    index = bucket_index({"id": np.arange(70), "vector": vectors})
    search = BucketSearch(anchors, index)
    upper_bounds = thresholds + 30
    buckets = map(slice, index["edges"], index["edges"][1:])
    actual = np.hstack(
        [search.between(thresholds, upper_bounds, bucket) for bucket in buckets]
    )
    products = anchors @ index["vector"].T
    expected_pairs = np.argwhere(
        (products >= thresholds[:, None]) & (products <= upper_bounds[:, None])
    )
    assert sorted(actual.T.tolist()) == [
        [*pair, products[tuple(pair)]] for pair in expected_pairs.tolist()
    ]


def test_feasible_ranges_and_norms_prune_most_vectors():
    directions = np.random.default_rng(2).normal(size=(3000, 6))
    vectors = (
        100 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    index = bucket_index({"id": np.arange(3000), "vector": vectors})
    search = BucketSearch(vectors[:20], index)
    bucket = slice(*index["edges"][-3:-1])
    anchors, feasible = search.candidates(np.repeat([8500, 10_500], 10), bucket)
    assert anchors.tolist() == list(range(10))
    assert 0 < feasible.mean() < 0.15


def test_quantization_floors_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    df = make_df(spark, enumerate(embeddings), "id INT, `a.b` ARRAY<FLOAT>").orderBy(
        "id"
    )
    vectors = [row[0] for row in df.select(quantize_embedding("a.b", 64)).collect()]
    assert vectors == [[32, -1], [], None, None, None, None, [INT64_MAX]]


@pytest.mark.parametrize(
    "search", [partial(top_inner_products, k=3), mine_hard_negatives]
)
def test_search_returns_no_rows_when_either_input_is_empty(spark, search):
    df = make_vector_df(spark, EDGE_CASE_ROWS)
    empty_df = make_vector_df(spark, [])
    assert search(df, empty_df).collect() == search(empty_df, df).collect() == []
