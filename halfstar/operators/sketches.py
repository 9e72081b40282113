"""Estimates from fixed-size sketches, for when exact distinct counts or sorts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from halfstar.functions.dates import review_year
from halfstar.functions.text import genre_tokens
from halfstar.operators.joins import lookup
from halfstar.operators.moments import summarize
from halfstar.runtime import materialize, session_setting

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Each input partition produces one sketch. They are merged in two stages, in batches of this size.
SKETCHES_PER_MERGE = 1000

# A task falls back to sort-based aggregation above this setting's group count (128 by default).
AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
SKETCHES_PER_TASK = 4096

DEFAULT_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def approx_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``measure, n_rows, estimate`` for distinct users, movies, titles, genre lists and pairs."""
    rated_movies = movies.join(ratings.select("movie_id").distinct(), "movie_id")
    rating_estimates = _approx_count_distinct(
        ratings,
        user_id=["user_id"],
        movie_id=["movie_id"],
        pair=["user_id", "movie_id"],
    )
    movie_estimates = _approx_count_distinct(
        rated_movies, title=["title"], genres=["genres"]
    ).drop("n_rows")
    combined_df = rating_estimates.unionByName(
        movie_estimates, allowMissingColumns=True
    )
    wide_df = combined_df.selectExpr(
        *(f"max({column}) AS {column}" for column in combined_df.columns)
    )
    estimates = wide_df.unpivot("n_rows", None, "measure", "estimate")
    return estimates.select("measure", "n_rows", "estimate")


def approx_group_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the rating count and mean rating, across users and across movies."""
    probabilities_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)

    def estimate_quantiles(entity: str) -> DataFrame:
        wide_df = summarize(ratings, f"{entity}_id").selectExpr(
            "count(*) AS n_groups",
            *(
                f"percentile_approx({value_expr}, array({probabilities_sql}), {PERCENTILE_ACCURACY}) AS {name}"
                for name, value_expr in (
                    (f"{entity}_count", "double(n)"),
                    (f"{entity}_mean", "total / n"),
                )
            ),
        )
        return wide_df.unpivot("n_groups", None, "measure", "estimates")

    return (
        estimate_quantiles("user")
        .union(estimate_quantiles("movie"))
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (index, percent)",
        )
        .selectExpr("measure", "percent", "n_groups", "estimates[index] AS estimate")
    )


def approx_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct ``users`` and cumulative ``users_to_date`` per genre and review year.

    The rating count ``n`` is exact. The cumulative estimate merges the yearly sketches, so the
    ratings are scanned only once.
    """
    valid_ratings = ratings.dropna(subset=["user_id", "rating", "ts"]).select(
        "user_id", "movie_id", review_year().alias("review_year")
    )
    movie_genres = movies.select("movie_id", genre_tokens().alias("genres"))
    yearly_sketches = (
        lookup(valid_ratings, "movie_id", movie_genres, how="inner")
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "review_year")
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_agg(user_id, {HLL_LG_CONFIG_K}) AS sketch"),
        )
    )
    with session_setting(
        ratings.sparkSession, AGG_FALLBACK_THRESHOLD_CONF, str(SKETCHES_PER_TASK)
    ):
        yearly_sketches = materialize(yearly_sketches)
    cumulative_expr = "hll_union_agg(sketch) OVER (PARTITION BY genre ORDER BY review_year) AS to_date"
    return yearly_sketches.selectExpr("*", cumulative_expr).selectExpr(
        "genre",
        "review_year",
        "n",
        f"{_hll_estimate_sql('sketch')} AS users",
        f"{_hll_estimate_sql('to_date')} AS users_to_date",
    )


def _approx_count_distinct(df: DataFrame, **measures: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and each measure's estimated count of distinct null-free tuples."""

    def build_sketch_expr(name: str) -> str:
        # Hashing first also ensures empty strings are counted; the sketch would otherwise skip them.
        not_null_condition = " AND ".join(
            f"{column} IS NOT NULL" for column in measures[name]
        )
        hash_expr = (
            f"IF({not_null_condition}, xxhash64({', '.join(measures[name])}), NULL)"
        )
        return f"hll_sketch_agg({hash_expr}, {HLL_LG_CONFIG_K}) AS {name}"

    partial_sketches = (
        df.withColumn("merger", expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}"))
        .groupBy("merger")
        .agg(
            expr("count(*) AS n"), *(expr(build_sketch_expr(name)) for name in measures)
        )
    )
    estimate_exprs = (
        f"{_hll_estimate_sql(f'hll_union_agg({name})')} AS {name}" for name in measures
    )
    return partial_sketches.selectExpr("coalesce(sum(n), 0) AS n_rows", *estimate_exprs)


def _hll_estimate_sql(sketch_expr: str) -> str:
    # Union the sketch with itself for determinism: an unmerged sketch's estimate depends on row order.
    return f"hll_sketch_estimate(hll_union({sketch_expr}, {sketch_expr}))"
