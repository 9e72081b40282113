"""Mergeable summary statistics for ratings.

A summary has one row per group, with ``n``, ``total``, ``squares``, ``low`` and ``high``. Summaries
roll up losslessly to a coarser grain, so ratings can be pre-aggregated per movie before joining
the catalogue. This prevents popular movies or genres from becoming hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from halfstar.functions.dates import review_year
from halfstar.functions.text import release_year
from halfstar.sizes import fits_broadcast

_RATING_AGGREGATES = (
    "count(*) AS n",
    "sum(rating) AS total",
    "sum(rating * rating) AS squares",
    "min(rating) AS low",
    "max(rating) AS high",
)
_ROLLUP_AGGREGATES = (
    "sum(n) AS n",
    "sum(total) AS total",
    "sum(squares) AS squares",
    "min(low) AS low",
    "max(high) AS high",
)


def drop_null_ratings(df: DataFrame) -> DataFrame:
    """Drop rows with a null rating."""
    return df.filter("rating IS NOT NULL")


def summarize(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Summarise the non-null ratings per key."""
    return drop_null_ratings(ratings).groupBy(*keys).agg(*map(expr, _RATING_AGGREGATES))


def roll_up(
    summary: DataFrame, *keys: Column | str, extra: Sequence[str] = ()
) -> DataFrame:
    """Re-aggregate a summary by ``keys``; ``extra`` holds additional SQL aggregate expressions."""
    return summary.groupBy(*keys).agg(*map(expr, [*_ROLLUP_AGGREGATES, *extra]))


def with_summary_stats(summary: DataFrame) -> DataFrame:
    """Add ``mean_rating``, the sample standard deviation ``sd`` and the standard error ``se``."""
    # Return exactly zero when all ratings are equal, to avoid floating-point cancellation error.
    sd_expr = """CASE WHEN n > 1 AND low = high THEN 0D
                 WHEN n > 1 THEN sqrt(greatest(squares - total * total / n, 0D) / (n - 1)) END"""
    return summary.selectExpr(
        "*",
        "total / n AS mean_rating",
        f"{sd_expr} AS sd",
        f"{sd_expr} / sqrt(n) AS se",
    )


def summarize_by_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarise ratings by the unsplit ``genres`` string; unknown movies are grouped under null."""
    return _summarize_by_movie_feature(ratings, movies, "genres")


def summarize_by_genres_and_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarise ratings by ``genres`` string and ``review_year``."""
    ratings_with_year = ratings.withColumn("review_year", review_year())
    return _summarize_by_movie_feature(
        ratings_with_year, movies, "genres", "review_year"
    )


def summarize_by_release_year(
    ratings: DataFrame, movies: DataFrame, *keys: str
) -> DataFrame:
    """Summarise ratings by ``release_year`` (including null) and any rating columns in ``keys``."""
    movies_with_year = movies.withColumn("release_year", release_year())
    return _summarize_by_movie_feature(ratings, movies_with_year, "release_year", *keys)


def summarize_by_review_delay(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarise ratings by ``review_delay`` (including null)."""
    ratings_with_year = ratings.withColumn("review_year", review_year())
    summary = summarize_by_release_year(ratings_with_year, movies, "review_year")
    return roll_up(
        summary, expr("try_subtract(review_year, release_year) AS review_delay")
    )


def _summarize_by_movie_feature(
    ratings: DataFrame, movies: DataFrame, feature: str, *keys: str
) -> DataFrame:
    """Broadcast-join a small catalogue; otherwise pre-aggregate per movie before the join."""
    features_df = movies.select("movie_id", feature)
    if fits_broadcast(features_df):
        return summarize(
            ratings.join(broadcast(features_df), "movie_id", "left"), feature, *keys
        )
    movie_summary = summarize(ratings, "movie_id", *keys)
    return roll_up(movie_summary.join(features_df, "movie_id", "left"), feature, *keys)
