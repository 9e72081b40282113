"""Deduplicate catalogue entries by title and remap their ratings to the canonical entry.

A duplicated movie has its ratings split across ids, so the duplicate's effect is estimated from
only a few ratings. Titles are matched exactly as stored, including year, case and whitespace. Null
or empty titles are never treated as duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from halfstar.operators.joins import lookup
from halfstar.operators.profile import find_movies_with_duplicate_titles
from halfstar.runtime import materialize, step
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.versioned import Version, VersionedFolder


def merge_duplicate_movies(
    ratings: DataFrame, movies: DataFrame, folder: str
) -> Version:
    """Write ``id_map``, ``movies`` and ``ratings`` as one version to keep them consistent.

    Canonical catalogue entries are unchanged. Ratings are never dropped or deduplicated, even if a
    user rated several entries for the same movie. Rerunning the merge on its output changes no ids.
    """
    spark = ratings.sparkSession
    with step(spark), VersionedFolder(spark, folder).new_version() as version:
        version.write("id_map", build_canonical_id_map(ratings, movies))
        id_map_df = version.table("id_map")
        duplicate_ids_df = id_map_df.selectExpr("old_movie_id AS movie_id")
        version.write(
            "movies", lookup(movies, "movie_id", duplicate_ids_df, how="left_anti")
        )
        version.write(
            "ratings", remap_movie_ids(ratings, id_map_df, version.table("movies"))
        )
    return version


def build_canonical_id_map(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Map each duplicate's ``old_movie_id`` to the canonical ``movie_id`` for its title.

    The canonical entry has the most rows in ``ratings``, including duplicates and null ratings,
    with ties broken by lowest id. Only ratings of duplicated titles are counted, and a title's
    entries are never collected in a single task.
    """
    titles_df = movies.filter("title != ''").select("movie_id", "title")
    candidates_df = materialize(find_movies_with_duplicate_titles(titles_df))
    candidate_ids_df = candidates_df.select("movie_id")
    counts_df = lookup(
        ratings.select("movie_id"), "movie_id", candidate_ids_df, how="left_semi"
    )
    counts_df = materialize(counts_df.groupBy("movie_id").count())
    canonical_id = expr("min(struct(-nvl(count, 0), movie_id)).movie_id AS main_id")
    canonical_df = materialize(
        lookup(candidates_df, "movie_id", counts_df).groupBy("title").agg(canonical_id)
    )
    duplicates_df = lookup(candidates_df, "title", canonical_df).filter(
        "movie_id != main_id"
    )
    return duplicates_df.selectExpr("movie_id AS old_movie_id", "main_id AS movie_id")


def remap_movie_ids(
    ratings: DataFrame, id_map_df: DataFrame, movies: DataFrame
) -> DataFrame:
    """The ratings under their main entries, with ``old_movie_id, title, genres``.

    ``movies`` is the merged catalogue. A null id, or one that it never had, stays as it is. Map and
    catalogue are combined first, so the ratings meet one table. It serves later deliveries too.
    """
    catalogue_df = movies.select("movie_id", "title", "genres")
    identity_map_df = catalogue_df.withColumn("old_movie_id", col("movie_id"))
    lookup_df = materialize(
        identity_map_df.unionByName(lookup(id_map_df, "movie_id", catalogue_df))
    )
    df = ratings.select(*RATING_COLUMNS).withColumnRenamed("movie_id", "old_movie_id")
    df = lookup(df, "old_movie_id", lookup_df)
    df = df.withColumn("movie_id", coalesce("movie_id", "old_movie_id"))
    return df.select(*RATING_COLUMNS, "old_movie_id", "title", "genres")
