"""Per-genre rating statistics.

Ratings are pre-aggregated by the full ``genres`` string, so only the aggregates are exploded.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    desc,
    explode,
    expr,
    lit,
)

from halfstar.functions.sql import double_literal
from halfstar.functions.text import NO_GENRES, genre_tokens
from halfstar.operators.joins import lookup
from halfstar.operators.moments import with_summary_stats, roll_up
from halfstar.operators.ordering import with_global_rank
from halfstar.runtime import materialize, materialize_unless_small

GenreMatchMode = Literal["substring", "token"]

# Error bars extend this many standard errors on either side of the mean.
ERROR_BAR_WIDTH = 2.0


def explode_genres(rows: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per distinct ``genre``, dropping rows that have none."""
    return rows.withColumn("genre", explode(genre_tokens()))


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Count the distinct ``genres`` strings and distinct movies for each genre."""
    count_exprs = [
        "count(DISTINCT genres) AS n_combinations",
        "count(DISTINCT movie_id) AS n_movies",
    ]
    return explode_genres(movies).groupBy("genre").agg(*map(expr, count_exprs))


def summarize_genres(
    by_genres: DataFrame, match: GenreMatchMode = "token"
) -> DataFrame:
    """Roll up a summary per ``genres`` string into a summary per ``genre``.

    With 'token', a rating counts towards each genre its movie lists. With 'substring', it also
    counts towards any genre whose name is a substring of those, so 'Musical' counts as 'Music'.
    """
    if match == "token":
        return roll_up(explode_genres(by_genres), "genre")
    if match != "substring":
        raise ValueError(f"match must be 'substring' or 'token', not {match!r}")
    exploded = explode_genres(materialize_unless_small(by_genres)).withColumnRenamed(
        "genre", "name"
    )
    substring_pairs = materialize(
        _find_substring_matches(exploded.select("name").distinct())
    )
    matches = (
        lookup(exploded, "name", substring_pairs, how="inner").drop("name").distinct()
    )
    return roll_up(matches, "genre")


def genre_stats(by_genre: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and standard error per genre, ranked by count."""
    stats = with_global_rank(with_summary_stats(by_genre), [desc("n"), "genre"])
    return stats.select("genre", "rank", "n", "mean_rating", "sd", "se")


def compute_genre_intervals(
    by_genre: DataFrame, width: float = ERROR_BAR_WIDTH
) -> DataFrame:
    """Rank genres by ascending mean rating and add error bars, excluding ``NO_GENRES``."""
    # Round so that floating-point summation order cannot break ties between equal means.
    sort_keys = [F.round("mean_rating", 9), "genre"]
    return with_global_rank(
        with_summary_stats(by_genre.filter(by_genre.genre != NO_GENRES)), sort_keys
    ).selectExpr(
        "genre",
        "rank",
        "mean_rating",
        f"mean_rating - {double_literal(width)} * se AS lower",
        f"mean_rating + {double_literal(width)} * se AS upper",
    )


def compute_genre_year_trend(by_genres_and_year: DataFrame) -> DataFrame:
    """Compute the count, mean and share of the year's ratings per genre and review year."""
    # A null genre marks the yearly total, so a single aggregation also computes the totals.
    genres_with_total = array_append(
        coalesce(genre_tokens(), array()), lit(None).cast("string")
    )
    rows = by_genres_and_year.filter("review_year IS NOT NULL").withColumn(
        "genre", explode(genres_with_total)
    )
    share_sql = "n / max(n) OVER (PARTITION BY review_year) AS share"
    return (
        roll_up(rows, "genre", "review_year")
        .selectExpr("genre", "review_year", "n", "total / n AS mean_rating", share_sql)
        .filter("genre IS NOT NULL")
    )


def _find_substring_matches(names: DataFrame) -> DataFrame:
    """Return all ``name, genre`` pairs where ``genre`` is a substring of, or equal to, ``name``.

    To avoid a cross join, each name is exploded into its substrings of every length that occurs
    among the names, and those are equi-joined back to the names.
    """
    lengths = names.agg(expr("collect_set(length(name))")).scalar()
    substrings = (
        names.withColumn("lengths", lengths)
        .selectExpr(
            "name", "explode(filter(lengths, size -> size <= length(name))) AS size"
        )
        .selectExpr(
            "name", "size", "explode(sequence(1, length(name) - size + 1)) AS start"
        )
        .selectExpr("name", "substr(name, start, size) AS genre")
    )
    return substrings.join(names.selectExpr("name AS genre"), "genre", "left_semi")
