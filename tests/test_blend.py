"""Test blended recommendations against brute-force scoring, and weight tuning on held-out ratings."""

import math
from statistics import fmean

from halfstar.models.blend import CANDIDATE_WEIGHTS, recommend_blended, tune_weight
from halfstar.models.effects import DEFAULT_LAM
from tests.helpers import assert_same_rows, make_df
from tests.test_recommendations import (
    expected_top_unrated,
    catalogue,
    make_rating_history,
)


def test_blended_recommendations_match_brute_force(spark):
    history = make_rating_history(20, 40)
    valid_rows = [row for row in history if None not in row]
    global_mean = fmean(row[2] for row in valid_rows)

    def score_movie(movie: int) -> float:
        movie_rows = [row for row in valid_rows if row[1] == movie]
        effect = sum(row[2] - global_mean for row in movie_rows) / (
            len(movie_rows) + DEFAULT_LAM
        )
        return math.log(len({row[0] for row in movie_rows})) + 2 * effect

    users, movies = ({row[column] for row in valid_rows} for column in (0, 1))
    scores = {(user, movie): score_movie(movie) for user in users for movie in movies}
    recommendations = recommend_blended(
        make_df(spark, history), catalogue(spark, 40), weight=2
    )
    assert_same_rows(recommendations, expected_top_unrated(scores, history))


def test_no_valid_ratings_yields_first_weight_and_no_recommendations(spark):
    ratings = make_df(spark, [(None, 1, 5.0, 0), (1, None, 5.0, 0), (1, 1, None, None)])
    assert (
        tune_weight(ratings, catalogue(spark, 3), CANDIDATE_WEIGHTS[1:3])
        == CANDIDATE_WEIGHTS[1]
    )
    assert recommend_blended(ratings, catalogue(spark, 3), weight=1).collect() == []
