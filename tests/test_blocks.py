"""Test that the blockwise additive model gives the same results with one shuffle of narrow rows."""

import pytest

from halfstar.models import grid, tuning
from halfstar.models.effects import EffectsModel
from halfstar.operators import blocks
from halfstar.operators.blocks import BLOCK_COL, BlockedRows
from halfstar.queries import modelling
from halfstar.runtime import materialize
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    settings,
    measure_shuffle_write_bytes,
    to_sorted_tuples,
)


def assert_blockwise_matches(job, monkeypatch) -> None:
    expected = to_sorted_tuples(job())
    calls = []
    original_of = BlockedRows.of
    monkeypatch.setattr(grid, "MANY_RATINGS", 1)
    monkeypatch.setattr(
        BlockedRows, "of", lambda *args: calls.append(args) or original_of(*args)
    )
    assert_same_rows(job(), expected)
    assert len(calls) == 1


@pytest.mark.parametrize("hashed_bytes", [0, blocks.MAX_HASHED_BYTES])
def test_block_lookup_handles_hot_and_null_keys_without_shuffle(
    spark, monkeypatch, hashed_bytes
):
    monkeypatch.setattr(blocks, "MAX_HASHED_BYTES", hashed_bytes)
    user_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS user"
    df = spark.range(30_000).selectExpr("id", user_expr, "nullif(id % 50, 0) AS movie")
    lookup_df = spark.range(40).selectExpr("nullif(id, 0) AS movie", "id AS value")
    with settings(spark, NO_BROADCAST), BlockedRows.of(df, "user") as blocked:
        joined_df = blocked.lookup(
            blocked.rows, "movie", blocked.copies(lookup_df, "movie", blocked.rows)
        )
        assert measure_shuffle_write_bytes(spark, lambda: materialize(joined_df)) == 0
        assert (
            joined_df.filter("value <=> IF(id % 50 < 40, id % 50, NULL)").count()
            == 30_000
        )
        block_sizes = [n for _, n in joined_df.groupBy(BLOCK_COL).count().collect()]
        assert sum(block_sizes) == 30_000 and max(block_sizes) < 1.5 * min(block_sizes)
    assert not blocked.rows.is_cached


def test_fit_shuffles_ratings_once_without_feature_columns(spark, monkeypatch):
    monkeypatch.setattr(grid, "MANY_RATINGS", 1)
    id_exprs = (
        f"pmod(xxhash64(id, '{key}'), 300) AS {key}" for key in ("user_id", "movie_id")
    )
    ratings = materialize(
        spark.range(200_000).selectExpr(*id_exprs, "id % 9 / 2 AS rating", "id AS ts")
    )
    movies = spark.range(300).selectExpr(
        "id AS movie_id", "'A (1960)' title", "hex(id) AS genres"
    )
    baseline_bytes = measure_shuffle_write_bytes(
        spark, lambda: materialize(ratings.repartition(8, "user_id"))
    )
    with settings(spark, NO_BROADCAST):
        shuffle_bytes = measure_shuffle_write_bytes(
            spark, lambda: tuning.cross_validate(ratings, [5], movies=movies)
        )
    assert shuffle_bytes < 1.5 * baseline_bytes


def test_long_genre_strings_add_little_shuffle_to_movie_replication(spark, monkeypatch):
    monkeypatch.setattr(grid, "MANY_RATINGS", 1)
    id_exprs = (
        f"pmod(xxhash64(id, '{key}'), 8000) AS {key}" for key in ("user_id", "movie_id")
    )
    ratings = materialize(
        spark.range(200_000).selectExpr(*id_exprs, "id % 9 / 2 AS rating", "id AS ts")
    )

    def measure_fit_shuffle(genres_expr: str) -> int:
        movies = spark.range(8000).selectExpr(
            "id AS movie_id", "'A' title", f"{genres_expr} AS genres"
        )
        movies = materialize(movies)
        return measure_shuffle_write_bytes(
            spark, lambda: EffectsModel.fit(ratings, movies=movies)
        )

    assert measure_fit_shuffle("sha2(hex(id % 200), 512)") < 1.5 * measure_fit_shuffle(
        "hex(id % 200)"
    )


def test_blockwise_predictions_match_default_path(spark, data, monkeypatch):
    assert_blockwise_matches(
        lambda: modelling.explain_predictions(spark, data), monkeypatch
    )


@pytest.mark.parametrize(
    "query",
    [
        modelling.error_by_user_activity,
        modelling.yearly_backtest,
        modelling.cross_validate_lambda,
        modelling.effect_ablation,
        modelling.ladder_rmse,
    ],
)
def test_blockwise_error_metrics_match_default_path(
    spark, awkward_data, monkeypatch, query
):
    assert_blockwise_matches(lambda: query(spark, awkward_data), monkeypatch)


def test_lambda_search_reuses_blocks_across_sweeps(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(tuning, "GRID_STEPS", (80, 84))
    monkeypatch.setattr(tuning, "SEARCH_PROBES", ())
    assert_blockwise_matches(
        lambda: modelling.lambda_search(spark, awkward_data), monkeypatch
    )
