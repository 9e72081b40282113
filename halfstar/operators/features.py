"""Derive the release year, review date and review delay features."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from halfstar.functions.dates import nearest_day, nearest_week, years_since
from halfstar.functions.text import release_year, trimmed
from halfstar.operators.joins import lookup

Rounding = Literal["day", "week"]
ROUNDING_FUNCTIONS = {"day": nearest_day, "week": nearest_week}


def with_release_year(rows: DataFrame) -> DataFrame:
    """Trim ``title`` and add ``release_year``. Cheapest on the movies table, before any join."""
    return rows.withColumns(
        {"title": trimmed("title"), "release_year": release_year("title")}
    )


def select_movie_features(movies: DataFrame) -> DataFrame:
    """What the models use of the catalogue: ``movie_id, genres, release_year``."""
    return movies.select("movie_id", "genres", release_year().alias("release_year"))


def drop_features(rows: DataFrame) -> DataFrame:
    """Drop existing feature columns so that they can be recomputed."""
    return rows.drop("genres", "release_year", "review_delay")


def with_review_delay(rows: DataFrame, rounding: Rounding = "day") -> DataFrame:
    """Add the rounded ``review_date``, and ``review_delay`` in calendar years since release."""
    with_date = rows.withColumn("review_date", ROUNDING_FUNCTIONS[rounding]())
    return with_date.withColumn(
        "review_delay", years_since("release_year", "review_date")
    )


def build_featured_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich ratings with the movie's title, genres and release year, and review date features.

    Ratings with no matching movie are kept, with nulls in the movie-derived columns.
    """
    rows = with_review_delay(lookup(ratings, "movie_id", with_release_year(movies)))
    return rows.withColumn("review_year", year("review_date"))


def with_week_delay(featured_ratings: DataFrame) -> DataFrame:
    """Add ``review_week`` and ``week_delay``, which differs from ``review_delay`` near New Year."""
    with_week = featured_ratings.withColumn("review_week", nearest_week())
    return with_week.withColumn(
        "week_delay", years_since("release_year", "review_week")
    )
