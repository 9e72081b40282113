"""Tests for sketch-based estimates against exact results."""

import math

import pytest

from halfstar.operators import sketches
from halfstar.queries import exploration
from halfstar.sources.tables import MOVIE_SCHEMA
from tests.helpers import assert_same_rows, make_df, read_pandas_table, to_sorted_tuples


def close(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def read_ratings_with_movies(data_dir: str):
    return read_pandas_table(data_dir, "ratings").merge(
        read_pandas_table(data_dir, "movies"), "left", "movie_id"
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    ratings = read_ratings_with_movies(data)
    exact = dict(ratings[["user_id", "movie_id", "title", "genres"]].nunique())
    exact["pair"] = len(ratings[["user_id", "movie_id"]].dropna().drop_duplicates())
    profile = exploration.approx_dataset_profile(spark, data).collect()
    assert {row.measure: row.estimate for row in profile} == {
        k: close(n) for k, n in exact.items()
    }
    assert {row.n_rows for row in profile} == {len(ratings)}


def test_high_cardinality_estimates_are_independent_of_order_and_partitioning(spark):
    ratings = spark.range(200_000).selectExpr(
        "id % 70001 AS user_id", "id % 3001 AS movie_id"
    )
    movies = make_df(spark, [], MOVIE_SCHEMA)
    estimates = to_sorted_tuples(sketches.approx_profile(ratings, movies))
    assert ("pair", 200_000, close(200_000)) in estimates
    assert ("title", 200_000, 0) in estimates
    assert estimates == to_sorted_tuples(
        sketches.approx_profile(ratings.coalesce(1), movies)
    )
    assert estimates == to_sorted_tuples(
        sketches.approx_profile(ratings.repartition(3, "movie_id"), movies)
    )


def test_approx_percentiles_are_within_one_rank(spark, data):
    ratings = read_pandas_table(data, "ratings").dropna(subset="rating")
    estimates = exploration.approx_group_quantiles(spark, data).collect()
    assert (
        len({(row.measure, row.percent) for row in estimates}) == len(estimates) == 28
    )
    for measure, percent, n_groups, estimate in estimates:
        group, statistic = measure.split("_")
        exact = sorted(
            ratings.groupby(f"{group}_id", dropna=False).rating.agg(statistic)
        )
        index = math.ceil(len(exact) * percent / 100) - 1
        assert n_groups == len(exact)
        assert (
            exact[max(index - 1, 0)] - 1e-9 <= estimate <= exact[: index + 2][-1] + 1e-9
        )


def test_approx_percentiles_are_null_when_all_ratings_are_null(spark):
    estimates = sketches.approx_group_quantiles(make_df(spark, [(1, 1, None, 1)]))
    assert_same_rows(estimates.select("n_groups", "estimate"), [(0, None)] * 28)


def test_approx_genre_audience_is_within_tolerance(spark, data):
    ratings = read_ratings_with_movies(data).dropna(
        subset=["user_id", "rating", "ts", "genres"]
    )
    ratings["year"] = (
        (ratings.ts.astype("int64") + 43_200).astype("datetime64[s]").dt.year
    )
    ratings["genre"] = [
        list(set(genres.split("|")) - {""}) for genres in ratings.genres
    ]
    ratings = ratings.explode("genre").dropna(subset="genre")

    audience = exploration.approx_genre_audience(spark, data).collect()
    assert len(audience) == ratings.groupby(["genre", "year"]).ngroups
    for genre, year, n, users, users_to_date in audience:
        ratings_to_date = ratings[(ratings.genre == genre) & (ratings.year <= year)]
        ratings_in_year = ratings_to_date[ratings_to_date.year == year]
        assert n == len(ratings_in_year)
        assert users == close(ratings_in_year.user_id.nunique())
        assert users_to_date == close(ratings_to_date.user_id.nunique())
