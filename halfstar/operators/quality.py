"""Data quality checks for deliveries and stored ratings, run before the data reaches a model."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, size, when

from halfstar.functions.dates import review_year
from halfstar.functions.stars import off_scale
from halfstar.functions.text import NO_GENRES, genre_tokens, release_year
from halfstar.operators.joins import lookup
from halfstar.runtime import materialize_unless_small
from halfstar.sources.delimited import MOVIE_COLUMNS, parse_movies, parse_ratings
from halfstar.sources.tables import RATING_COLUMNS

VERDICT_OK = "ok"


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse rating lines and add a ``verdict`` column with the first failed check, or 'ok'."""
    verdict = when(expr(r"btrim(line, ' \t') = ''"), "blank").when(
        expr(f"n_fields != {len(RATING_COLUMNS)}"), "field_count"
    )
    for column in RATING_COLUMNS:
        verdict = verdict.when(isnull(column), f"bad_{column}")
    verdict = verdict.when(off_scale(), "off_scale").otherwise(VERDICT_OK)
    return parse_ratings(lines).withColumn("verdict", verdict).drop("n_fields")


def count_verdicts(validated_df: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file and verdict."""
    return validated_df.groupBy("file_name", "verdict").agg(
        expr("count(*) AS n_lines"), expr("min(line_id) AS first_line_id")
    )


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id, problem, movie_id`` for each failed check on each numbered catalogue line."""
    movies = parse_movies(lines)
    duplicate_ids = (
        movies.groupBy("movie_id")
        .agg(expr("min(line_id) AS first_line_id"), expr("count(movie_id) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    failure_conditions = {
        "field_count": expr(f"n_fields != {len(MOVIE_COLUMNS)}"),
        "bad_movie_id": isnull("movie_id"),
        "repeated_id": expr("line_id > first_line_id"),
        "no_release_year": isnull(release_year()),
        "no_genres": (size(genre_tokens()) == 0) | (col("genres") == NO_GENRES),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return (
        lookup(movies, "movie_id", materialize_unless_small(duplicate_ids))
        .select("line_id", explode(failed_checks).alias("problem"), "movie_id")
        .filter("problem IS NOT NULL")
    )


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``check_name, n_failed, n_rows`` for ten quality checks; a row can fail several."""
    row_check_counts = ratings.withColumn("off_scale", off_scale()).selectExpr(
        "count(*) AS n_rows",
        *(f"count_if({column} IS NULL) AS null_{column}" for column in RATING_COLUMNS),
        "count_if(off_scale) AS off_scale",
    )
    duplicate_row_counts = _count_duplicates(
        ratings.select(*RATING_COLUMNS), "repeated_row"
    )
    duplicate_key_counts = _count_duplicates(
        ratings.select("user_id", "movie_id").dropna(), "repeated_pair"
    )

    catalogue = movies.select(
        "movie_id", release_year().alias("year"), lit(True).alias("listed")
    )
    movie_check_counts = (
        lookup(ratings.filter("movie_id IS NOT NULL"), "movie_id", catalogue)
        .withColumn("review_year", review_year())
        .selectExpr(
            "count_if(listed IS NULL) AS unknown_movie",
            "count_if(listed AND year IS NULL) AS no_release_year",
            "count_if(review_year < year) AS negative_delay",
        )
    )

    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            row_check_counts,
            movie_check_counts,
            duplicate_row_counts,
            duplicate_key_counts,
        ],
    )
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    check_results = totals.unpivot("n_rows", None, "check_name", "n_failed")
    return check_results.select("check_name", "n_failed", "n_rows")


def _count_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single row with the number of duplicate rows, excluding first occurrences."""
    return df.groupBy(*df.columns).count().selectExpr(f"sum(count - 1) AS {output_col}")
