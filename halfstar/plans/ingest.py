"""Ingest raw text files into typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.operators.joins import lookup
from halfstar.operators.quality import VERDICT_OK, count_verdicts, validate_rating_lines
from halfstar.runtime import materialize
from halfstar.sources.delimited import read_movie_files, read_rating_files
from halfstar.sources.versioned import VersionedFolder, write_versioned_table


def load_ratings(spark: SparkSession, rating_files: str, output: str) -> DataFrame:
    """Write the ``ratings`` table with one row per input line and nulls for unparseable fields."""
    return write_versioned_table(
        read_rating_files(spark, rating_files), output, "ratings"
    )


def load_movies(spark: SparkSession, movie_files: str, output: str) -> DataFrame:
    """Write the ``movies`` table with one row per input line, preserving text fields verbatim."""
    return write_versioned_table(read_movie_files(spark, movie_files), output, "movies")


def read_interactions(
    spark: SparkSession, rating_files: str, movie_files: str, *derived_columns: Column
) -> DataFrame:
    """Read the ratings and left join the catalogue to add title and genres.

    A rating yields one row per matching catalogue row; unmatched ratings are kept with nulls.
    ``derived_columns`` are computed once per catalogue row, before the join.
    """
    movies = read_movie_files(spark, movie_files).filter("movie_id IS NOT NULL")
    movies = materialize(movies.select("*", *derived_columns))
    return lookup(read_rating_files(spark, rating_files), "movie_id", movies)


def quarantine_invalid_rating_lines(lines: DataFrame, output: str) -> DataFrame:
    """Validate numbered lines, quarantine the invalid ones, and return verdict counts per file.

    The ``lines`` table stores valid, typed rows in the ``quarantined=false`` partition, and all
    others, with their raw text and verdict, in ``quarantined=true``. Each line is parsed once.
    """
    validated_df = validate_rating_lines(lines).withColumns(
        {
            "line": expr(f"IF(verdict = '{VERDICT_OK}', NULL, line)"),
            "quarantined": expr(f"verdict != '{VERDICT_OK}'"),
        }
    )
    with VersionedFolder(lines.sparkSession, output).new_version() as version:
        version.write("lines", validated_df, partition_by=["quarantined"])
    return count_verdicts(version.table("lines"))
