"""Jobs that audit, split and enrich the stored ratings before modelling."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.point_in_time import compute_point_in_time_effects
from halfstar.operators import features, split
from halfstar.operators.joins import anti_join_on_shared_columns
from halfstar.operators.quality import audit_ratings
from halfstar.plans import consolidation, maintenance
from halfstar.queries.support import resolve_output_folder
from halfstar.runtime import materialize, step
from halfstar.sources.tables import read_table, read_tables
from halfstar.sources.versioned import VersionedFolder, write_versioned_table


def ratings_quality_audit(spark: SparkSession, data: str) -> DataFrame:
    """Count nulls, duplicates, unknown movies, off-scale ratings and pre-release ratings."""
    return audit_ratings(*read_tables(spark, data, "ratings", "movies"))


def stratified_split(spark: SparkSession, data: str) -> DataFrame:
    """Flag exactly 10% of each rating stratum as the test set, using a fixed seed."""
    return split.stratified_split(read_table(spark, data, "ratings"))


def warm_holdout(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Move test ratings of cold-start users or movies to the dev set, and write both sets."""
    dev, candidates = read_tables(spark, data, "ratings", "test_ratings")
    assigned = materialize(split.warm_holdout(dev, candidates))
    folder = VersionedFolder(
        spark, resolve_output_folder(spark, output, "warm-holdout")
    )
    folder.publish(split.build_dev_and_holdout(dev, assigned))
    return assigned


def anti_join_rows(spark: SparkSession, data: str) -> DataFrame:
    """Remove leaked test ratings by anti-joining against the stored ratings on all columns."""
    return anti_join_on_shared_columns(
        *read_tables(spark, data, "test_ratings", "ratings")
    )


def release_year(spark: SparkSession, data: str) -> DataFrame:
    """Trim each movie's title and extract the release year from its trailing parentheses."""
    return features.with_release_year(read_table(spark, data, "movies")).drop("genres")


def review_delay(spark: SparkSession, data: str) -> DataFrame:
    """Return each rating's review date and week, and the years since release based on each."""
    featured = features.build_featured_ratings(
        *read_tables(spark, data, "ratings", "movies")
    )
    return features.with_week_delay(featured).select(
        "user_id",
        "movie_id",
        "ts",
        "review_date",
        "review_week",
        "review_delay",
        "week_delay",
    )


def write_featured_ratings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write all ratings with title, genres and date features, partitioned by review year."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    folder = resolve_output_folder(spark, output, "featured-ratings")
    return maintenance.write_featured_ratings(ratings, movies, folder)


def merge_duplicate_movies(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Deduplicate movies by title, keeping the most rated; write catalogue, id map and ratings."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    folder = resolve_output_folder(spark, output, "merged-movies")
    return consolidation.merge_duplicate_movies(ratings, movies, folder).table(
        "ratings"
    )


def point_in_time_features(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write each rating with the mean and effects of strictly earlier ratings, to avoid leakage."""
    folder = resolve_output_folder(spark, output, "point-in-time")
    with step(spark):
        return write_versioned_table(
            compute_point_in_time_effects(read_table(spark, data, "ratings")),
            folder,
            "features",
        )
