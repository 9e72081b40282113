"""Exact descriptions of a data set, its movies and its users."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from halfstar.functions.dates import nearest_day
from halfstar.functions.sql import quoted
from halfstar.operators.joins import lookup
from halfstar.operators.moments import (
    with_summary_stats,
    drop_null_ratings,
    roll_up,
    summarize,
)
from halfstar.runtime import materialize_unless_small


def column_profile(
    rows: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """``column_name, dtype, n_rows, n_null, n_distinct``; null counts as one distinct value.

    Each column is counted from its own narrow scan. With ``weight``, a row stands for that many.
    """
    types = dict(rows.dtypes)
    size = f"sum({quoted(weight)})" if weight else "count(*)"

    def profile(column: str) -> DataFrame:
        values = rows.groupBy(expr(f"{quoted(column)} AS value")).agg(
            expr(f"{size} AS n")
        )
        return values.select(
            lit(column).alias("column_name"),
            lit(types[column]).alias("dtype"),
            expr("coalesce(sum(n), 0) AS n_rows"),
            expr("coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_null"),
            expr("count(*) AS n_distinct"),
        )

    return reduce(DataFrame.union, map(profile, columns or rows.columns))


def count_ratings_per_movie(
    ratings: DataFrame, movies: DataFrame, how: str = "inner"
) -> DataFrame:
    """The movies that occur in ``ratings``, with their number of rows ``n``.

    With ``how="left"``, ids that the catalogue lacks are listed too.
    """
    return (
        ratings.groupBy("movie_id")
        .agg(expr("count(*) AS n"))
        .join(movies, "movie_id", how)
    )


def profile_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The profile of the ratings joined to their movies, without building that join."""
    per_movie = materialize_unless_small(
        count_ratings_per_movie(ratings, movies, "left")
    )
    own_columns = [column for column in ratings.columns if column != "movie_id"]
    return column_profile(ratings, own_columns).union(
        column_profile(per_movie, movies.columns, weight="n")
    )


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """The titles that ``n`` > 1 different movie ids share, compared exactly."""
    ids = movies.filter("title IS NOT NULL").select("title", "movie_id").distinct()
    return ids.groupBy("title").agg(expr("count(*) AS n")).filter("n > 1")


def find_movies_with_duplicate_titles(movies: DataFrame) -> DataFrame:
    """The rows of the movies whose title another movie id has too."""
    movies = materialize_unless_small(movies)
    shared = materialize_unless_small(duplicate_titles(movies).select("title"))
    return lookup(movies, "title", shared, how="left_semi")


def summarize_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every catalogue movie with its ratings, raters, mean and the uncertainty of that mean."""
    parts = summarize(ratings, "movie_id").unionByName(
        _count_distinct_per_key(ratings, "movie_id", "user_id"),
        allowMissingColumns=True,
    )
    summary = roll_up(parts, "movie_id", extra=["sum(partners) AS n_users"])
    return (
        movies.join(with_summary_stats(summary), "movie_id", "left")
        .select("movie_id", "title", "n", "n_users", "mean_rating", "sd", "se")
        .fillna(0, ["n", "n_users"])
    )


def summarize_users(ratings: DataFrame) -> DataFrame:
    """Every user's activity, mean rating, spread, and first and last review day."""
    parts = summarize(ratings, "user_id", nearest_day().alias("day")).unionByName(
        _count_distinct_per_key(ratings, "user_id", "movie_id"),
        allowMissingColumns=True,
    )
    activity = [
        "sum(partners) AS n_movies",
        "min(day) AS first_date",
        "max(day) AS last_date",
        "count(day) AS n_days",
    ]
    return with_summary_stats(roll_up(parts, "user_id", extra=activity)).select(
        "user_id",
        "n",
        "n_movies",
        "mean_rating",
        "sd",
        "first_date",
        "last_date",
        "n_days",
    )


def _count_distinct_per_key(ratings: DataFrame, key: str, partner: str) -> DataFrame:
    """Kept apart from the other measures, so that the shuffle of all pairs carries just two ids."""
    return (
        drop_null_ratings(ratings)
        .groupBy(key)
        .agg(expr(f"count(DISTINCT {partner}) AS partners"))
    )
