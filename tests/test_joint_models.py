"""Tests for jointly fitted models against dense linear algebra solutions."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models import converged, genre_tokens
from halfstar.operators.moments import summarize
from halfstar.queries import modelling
from halfstar.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df, read_pandas_table


def expected_ridge_effects(label_sets: list[set], ratings: list[float]) -> list[tuple]:
    """Return ``(label, n, effect)`` rows from a ridge regression of centred ratings on labels."""
    vocabulary = list(set().union(*label_sets))
    design = np.array(
        [[label in labels for label in vocabulary] for labels in label_sets],
        dtype=float,
    )
    rhs = design.T @ (np.array(ratings) - np.mean(ratings))
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(len(vocabulary)), rhs)
    return list(zip(vocabulary, map(int, design.sum(axis=0)), effects))


def tokens(genres) -> set[str]:
    return set() if pd.isna(genres) else set(genres.split("|")) - {""}


def test_converged_effects_are_a_fixed_point(spark, data):
    rows = read_table(spark, data, "ratings").where("rating IS NOT NULL").collect()
    effects = modelling.converged_effects(spark, data).collect()
    fitted = {(row.factor, row.id): row for row in effects}
    mu = np.mean([row.rating for row in rows])
    residuals_by_key = {}
    for row in rows:
        movie_key = ("movie_id", row.movie_id)
        user_key = ("user_id", row.user_id)
        residuals_by_key.setdefault(movie_key, []).append(
            row.rating - mu - fitted[user_key].effect
        )
        residuals_by_key.setdefault(user_key, []).append(
            row.rating - mu - fitted[movie_key].effect
        )

    assert fitted.keys() == residuals_by_key.keys()
    for key, residuals in residuals_by_key.items():
        refitted_effect = sum(residuals) / (len(residuals) + 5)
        assert fitted[key].n == len(residuals)
        assert fitted[key].effect == pytest.approx(
            refitted_effect, abs=converged.TOLERANCE
        )


def test_converged_effects_match_ridge_solution_on_disconnected_components(spark):
    rows = (
        [(1, 1, 5.0, 0)] * 200
        + [(2, 2, 1.0, 0)] * 90
        + [(2, None, 2.0, 0), (None, 1, 4.5, 0)]
    )
    model = converged.fit_converged(make_df(spark, rows), tolerance=1e-10)
    label_sets = [
        {("user_id", user), ("movie_id", movie)} for user, movie, _, _ in rows
    ]
    fitted = [
        ((factor, value), n, effect)
        for factor, table in model.tables.items()
        for value, n, effect in table.collect()
    ]
    assert_same_rows(
        fitted, expected_ridge_effects(label_sets, [row[2] for row in rows]), 1e-7
    )


def test_genre_effects_match_ridge_solution(spark, data):
    ratings = read_pandas_table(data, "ratings").merge(
        read_pandas_table(data, "movies"), "left", "movie_id"
    )
    ratings = ratings.dropna(subset="rating")
    expected = expected_ridge_effects(
        [tokens(genres) for genres in ratings.genres], list(ratings.rating)
    )
    assert_same_rows(modelling.genre_token_effects(spark, data), expected)


def test_distributed_solver_matches_ridge_solution_for_large_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(genre_tokens, "MAX_DIRECT_GENRES", 1)
    rows = [("A|B", 5), ("B|A|A", 4), ("B", 1), ("A|C", 2), (None, 3), ("", 4)] * 9
    summary = summarize(make_df(spark, rows, "genres STRING, rating DOUBLE"), "genres")
    expected = expected_ridge_effects(
        [tokens(genres) for genres, _ in rows], [rating for _, rating in rows]
    )
    assert_same_rows(genre_tokens.fit_genre_effects(summary), expected)


def test_genre_effects_are_empty_without_genres(spark):
    summary = summarize(
        make_df(spark, [(None, 3)], "genres STRING, rating DOUBLE"), "genres"
    )
    assert genre_tokens.fit_genre_effects(summary).count() == 0
