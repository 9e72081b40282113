"""Tests for broadcast and salted lookup joins, and other operators that handle key skew."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id, xxhash64

from halfstar.operators import copies, joins
from halfstar.operators.ordering import with_row_index, top_k_per_group
from halfstar.runtime import materialize
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    executed_plan,
    make_df,
    settings,
    measure_shuffle_write_bytes,
)


def make_skewed_df(spark):
    """Return 30,000 rows where a third have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(30_000, numPartitions=16).selectExpr(key_expr)


def max_partition_rows(df) -> int:
    return max(n for _, n in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(spark, either_join, how):
    df = make_skewed_df(spark)
    lookup_rows = [(7, "a"), (7, "b"), (None, "c"), (0, "d"), (-1, "e")]
    lookup_df = make_df(spark, lookup_rows, "key INT, v STRING")
    expected = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_same_rows(joins.lookup(df, "key", lookup_df, how=how), expected)


def test_lookup_handles_join_key_hash_collisions(spark, either_join):
    df = make_df(spark, [(1, None), (None, 1)], "a BIGINT, b BIGINT")
    assert df.select(xxhash64("a", "b")).distinct().count() == 1
    lookup_df = make_df(spark, [(1, None, "found")], "a BIGINT, b BIGINT, v STRING")
    assert_same_rows(
        joins.lookup(df, ["a", "b"], lookup_df), [(1, None, "found"), (None, 1, None)]
    )


def test_lookup_spreads_hot_keys_across_partitions(spark):
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        lookup_df = spark.range(500).selectExpr("id AS key", "id AS v")
        joined = joins.lookup(make_skewed_df(spark), "key", lookup_df)
        assert "Broadcast" not in executed_plan(joined)
        assert max_partition_rows(joined) < 7_000


def test_keyed_rows_are_not_reshuffled(spark):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS v")
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        with joins.keyed_by(make_skewed_df(spark), "key") as keyed:
            joined = keyed.lookup(lookup_df)
            plan = executed_plan(joined)
            assert (
                "InMemoryTableScan" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
            )
            assert joined.filter("key <=> v").count() == joined.count() == 30_000
        assert not keyed.rows.is_cached


def test_null_key_is_known_only_if_present_in_reference(spark, either_join):
    df = make_df(spark, [(1, 1), (1, 1), (None, None), (2, 3)], "a BIGINT, b BIGINT")
    known_keys = make_df(spark, [(1, 3), (None, 3)], "a BIGINT, b BIGINT")
    flagged = joins.flag_known_keys(
        df, {"a": known_keys, "b": known_keys}, {"a": "a_known", "b": "b_known"}
    )
    expected = [(1, 1, True, False)] * 2 + [
        (None, None, True, False),
        (2, 3, False, True),
    ]
    assert_same_rows(flagged, expected)


def test_anti_join_keeps_or_drops_all_duplicates_of_a_row(spark, either_join):
    matched = (1, None, 3.0, None)
    unmatched = (1, None, 3.0, 5)
    left_df = make_df(spark, [matched, matched, unmatched, unmatched])
    right_df = make_df(spark, [matched] * 3)
    assert_same_rows(
        joins.anti_join_on_shared_columns(left_df, right_df), [unmatched, unmatched]
    )


def test_row_index_is_contiguous_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed = with_row_index(
            spark.range(1000, numPartitions=5), "place", [desc("id")]
        )
    assert len(indexed.inputFiles()) > 1
    assert_same_rows(indexed, [(n, 999 - n) for n in range(1000)])
    assert with_row_index(spark.range(0), "place").count() == 0


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_k = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), "g", [desc("id")], 2
    )
    assert_same_rows(top_k, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top_k)


def test_expand_duplicates_spreads_large_group_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "CHUNK", 100)
    collapsed = copies.collapse_duplicates(
        spark.range(1051).selectExpr("sign(id) AS value")
    )
    expanded = copies.expand_duplicates(collapsed, most_copies=1050)
    assert_same_rows(expanded, [(0.0, 0)] + [(1.0, n) for n in range(1050)])
    assert max_partition_rows(expanded) <= 300


def test_salted_lookup_has_low_shuffle_overhead(spark):
    df = spark.range(200_000).selectExpr("pmod(xxhash64(id), 100000) AS key")
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS value")
    baseline_bytes = measure_shuffle_write_bytes(
        spark, lambda: materialize(df.repartition(8, "key"))
    )
    with settings(spark, NO_BROADCAST):
        join_bytes = measure_shuffle_write_bytes(
            spark, lambda: materialize(joins.lookup(df, "key", lookup_df))
        )
    assert join_bytes < 1.3 * baseline_bytes
