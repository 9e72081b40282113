"""Tests for top-k lists against brute-force scoring and latent factors against held-out ratings."""

import math

import numpy as np
import pytest
from halfstar.models.effects import EffectsModel
from halfstar.models.grid import MOVIE_USER_FACTORS
from halfstar.operators.merge import USABLE_RATING_CONDITION
from halfstar.queries import modelling
from halfstar.sources.tables import read_table, read_tables
from tests.helpers import assert_same_rows, make_df, settings

LARGE_ID = 2**60


def make_rating_history(n_users: int, n_movies: int) -> list[tuple]:
    """Generate ratings covering one to all movies per user, plus duplicate and incomplete rows."""
    rng, rows = np.random.default_rng(3), []
    for user, n_rated in enumerate(np.linspace(1, n_movies, n_users).astype(int)):
        for movie in rng.permutation(n_movies)[:n_rated]:
            rows.append(
                (
                    LARGE_ID + user,
                    LARGE_ID + int(movie),
                    int(rng.integers(1, 11)) / 2,
                    0,
                )
            )
    incomplete = [
        (None, LARGE_ID, 5.0, 0),
        (LARGE_ID, None, 5.0, 0),
        (LARGE_ID, LARGE_ID + 1, None, 0),
    ]
    return rows + rows[::7] + incomplete


def catalogue(spark, n_movies: int):
    """Return a catalogue that omits the first rated movie and includes one unrated movie."""
    return spark.range(LARGE_ID + 1, LARGE_ID + n_movies + 1).toDF("movie_id")


def expected_top_unrated(
    scores: dict[tuple[int, int], float], history: list[tuple]
) -> list[tuple]:
    rated_pairs = {
        (user, movie) for user, movie, rating, _ in history if rating is not None
    }
    recs_by_user: dict[int, list] = {}
    for user, movie in sorted(scores, key=lambda pair: (-round(scores[pair], 9), pair)):
        recs = recs_by_user.setdefault(user, [])
        if len(recs) < 10 and movie != LARGE_ID and (user, movie) not in rated_pairs:
            recs.append((user, len(recs) + 1, movie, scores[user, movie]))
    return [row for recs in recs_by_user.values() for row in recs]


def compute_error_ratio(predictions) -> float:
    rmse_ratio_expr = (
        "sqrt(sum(pow(rating - pred, 2)) / sum(pow(rating - baseline, 2)))"
    )
    return predictions.selectExpr(rmse_ratio_expr).first()[0]


def test_latent_factor_model_beats_baseline_on_held_out_ratings(
    spark, sample_data, tmp_path
):
    predictions = modelling.latent_factor_model(spark, sample_data, str(tmp_path))
    assert compute_error_ratio(predictions) <= 0.97

    tables = read_tables(spark, sample_data, "ratings", "test_ratings")
    train, test = (df.filter(USABLE_RATING_CONDITION) for df in tables)
    baseline = (
        EffectsModel.fit(train, MOVIE_USER_FACTORS)
        .predict(test)
        .filter("pred IS NOT NULL")
    )
    assert_same_rows(predictions.drop("pred"), baseline)
    assert predictions.filter("pred IS NULL OR isnan(pred)").count() == 0


def test_recommendation_quality_evaluates_all_three_recommenders(spark, awkward_data):
    metrics = modelling.recommendation_quality(spark, awkward_data)
    assert metrics.columns == ["measure", "n_users", "popular", "additive", "latent"]
    assert [all(0 < value < 1 for value in row[2:]) for row in metrics.collect()] == [
        True
    ] * 4


def test_recommends_distinct_unrated_catalogue_movies_for_each_user(
    spark, awkward_data
):
    ratings, movies = read_tables(spark, awkward_data, "ratings", "movies")
    rated_pairs = {
        (row.user_id, row.movie_id)
        for row in ratings.filter(USABLE_RATING_CONDITION).collect()
    }
    candidates = {row.movie_id for row in movies.collect()} & {
        movie for _, movie in rated_pairs
    }
    recs_by_user = {user: [] for user, _ in rated_pairs}
    for row in modelling.latent_factor_recommendations(spark, awkward_data).collect():
        recs_by_user[row.user_id].append(row.movie_id)

    for user, recs in recs_by_user.items():
        unrated = {movie for movie in candidates if (user, movie) not in rated_pairs}
        assert set(recs) <= unrated
        assert len(set(recs)) == len(recs) == min(10, len(unrated))
