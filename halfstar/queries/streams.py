"""Run each streaming job on all available input in the data folder, and return its table."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries.support import (
    stage_stream_input,
    read_archived_lines,
    resolve_output_folder,
    fit_and_reload_model,
)
from halfstar.sources.delimited import stream_lines
from halfstar.sources.tables import read_table, stream_ratings, table_path
from halfstar.streaming import jobs

# Limits how much work is lost if a job is interrupted while processing a backlog.
FILES_PER_BATCH = 4096


def stream_ingest_ratings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Append complete records from incoming rating files to a table, and quarantine the rest."""
    folder = resolve_output_folder(spark, output, "ingested-ratings")
    input_glob = stage_stream_input(
        read_archived_lines(spark, data, "rating_lines"), folder
    )
    return jobs.RatingIngest(spark, folder).catch_up(
        stream_lines(spark, input_glob, FILES_PER_BATCH)
    )


def stream_latest_ratings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling updates and late-arriving rows."""
    job = jobs.LatestRatings(
        spark, resolve_output_folder(spark, output, "latest-ratings")
    )
    return job.catch_up(_read_ratings_stream(spark, data, "ratings"))


def stream_daily_trend(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain the rating count and mean per review date, updating past dates for late rows."""
    job = jobs.DailyTrend(spark, resolve_output_folder(spark, output, "daily-trend"))
    return job.catch_up(_read_ratings_stream(spark, data, "ratings"))


def stream_genre_stats(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain count, mean and standard error per genre, joining new ratings to the catalogue."""
    folder = resolve_output_folder(spark, output, "genre-stats")
    job = jobs.GenreStats(spark, folder, read_table(spark, data, "movies"))
    return job.catch_up(_read_ratings_stream(spark, data, "ratings"))


def stream_movie_effects(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain the global mean and each movie's regularized effect."""
    job = jobs.MovieEffects(
        spark, resolve_output_folder(spark, output, "live-movie-effects")
    )
    return job.catch_up(_read_ratings_stream(spark, data, "ratings"))


def stream_weekly_rmse(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Score incoming test ratings with the saved model, and maintain its RMSE per review week."""
    folder = resolve_output_folder(spark, output, "weekly-error")
    model = fit_and_reload_model(spark, data, f"{folder}/model")
    job = jobs.WeeklyError(spark, folder, model, read_table(spark, data, "movies"))
    return job.catch_up(_read_ratings_stream(spark, data, "test_ratings"))


def _read_ratings_stream(spark: SparkSession, data: str, table: str) -> DataFrame:
    return stream_ratings(spark, table_path(data, table), FILES_PER_BATCH)
