"""Test that merged tables are bucketed, so upserts of any size avoid shuffling the stored rows."""

import pytest

from halfstar.operators.merge import (
    RATING_KEY_COLUMNS,
    latest_versions,
    select_rating_versions,
)
from halfstar.plans import maintenance, promotion
from halfstar.runtime import materialize
from halfstar.sources.delimited import format_ratings
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    settings,
    measure_shuffle_write_bytes,
)


def ratings(spark, start: int, end: int):
    """Generate ratings over 22,500 possible user-movie pairs, so different ranges share keys."""
    id_exprs = (
        f"pmod(xxhash64(id, '{key}'), 150) AS {key}" for key in RATING_KEY_COLUMNS
    )
    ts_expr = "nullif(pmod(xxhash64(id), 4), 0) AS ts"
    return spark.range(start, end).selectExpr(
        *id_exprs, "id % 9 / 2 AS rating", ts_expr
    )


def upsert_rating_range(spark, folder: str, start: int, end: int) -> None:
    maintenance.upsert_ratings(format_ratings(ratings(spark, start, end)), folder)


def assert_merged_up_to(spark, folder: str, end: int) -> None:
    expected = latest_versions(select_rating_versions(ratings(spark, 0, end))).drop(
        "n_versions"
    )
    assert_same_rows(maintenance.read_current_ratings(spark, folder), expected)


def test_merged_ratings_are_read_without_shuffle(spark, tmp_path, either_join):
    folder = str(tmp_path / "it's 100% odd")
    maintenance.init_current_ratings(ratings(spark, 0, 20_000), folder)
    for start, end in ((20_000, 22_000), (22_000, 22_300), (22_300, 22_400)):
        upsert_rating_range(spark, folder, start, end)
        assert_merged_up_to(spark, folder, end)
    merged_df = maintenance.read_current_ratings(spark, folder)
    assert measure_shuffle_write_bytes(spark, lambda: materialize(merged_df)) == 0
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_find_common_pairs_does_not_shuffle_merged_ratings(spark, tmp_path):
    folder = str(tmp_path)
    test_df = ratings(spark, 21_900, 22_100)
    results = []
    with settings(spark, NO_BROADCAST):
        maintenance.init_current_ratings(ratings(spark, 0, 20_000), folder)
        upsert_rating_range(spark, folder, 20_000, 22_000)
        merged_df = maintenance.read_current_ratings(spark, folder)
        shuffle_bytes = measure_shuffle_write_bytes(
            spark,
            lambda: results.append(promotion._find_common_pairs(merged_df, test_df)),
        )
    pairs_df = ratings(spark, 0, 22_000).select(*RATING_KEY_COLUMNS)
    assert_same_rows(
        results[0], pairs_df.intersect(test_df.select(*RATING_KEY_COLUMNS))
    )
    assert (
        shuffle_bytes
        < measure_shuffle_write_bytes(spark, lambda: materialize(pairs_df.distinct()))
        / 2
    )
