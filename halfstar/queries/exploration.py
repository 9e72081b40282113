"""Profiles, genre statistics, distributions and trends of the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import nearest_day
from halfstar.operators import genres, histogram, moments, profile, sketches, trends
from halfstar.sources.tables import read_table, read_tables


def dataset_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile each column of ratings joined to movies: type and row, null and distinct counts."""
    return profile.profile_ratings(*_read_ratings_and_movies(spark, data))


def duplicate_titles(spark: SparkSession, data: str) -> DataFrame:
    """Find titles shared by multiple rated movies."""
    return profile.duplicate_titles(_count_ratings_per_movie(spark, data))


def duplicate_title_detail(spark: SparkSession, data: str) -> DataFrame:
    """List genres and rating counts of movies sharing a title, to identify the primary record."""
    movies = _count_ratings_per_movie(spark, data).select(
        "movie_id", "title", "genres", "n"
    )
    return profile.find_movies_with_duplicate_titles(movies)


def movie_rating_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return rating and user counts, mean and standard error for every movie, rated or not."""
    return profile.summarize_movies(*_read_ratings_and_movies(spark, data))


def user_rating_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return each user's activity, rating mean and standard deviation, and review date range."""
    return profile.summarize_users(_read_ratings(spark, data))


def genre_vocabulary(spark: SparkSession, data: str) -> DataFrame:
    """List the distinct genres of rated movies, with combination and movie counts for each."""
    return genres.genre_vocabulary(_count_ratings_per_movie(spark, data))


def genre_stats(spark: SparkSession, data: str) -> DataFrame:
    """Compute the rating count, mean, standard deviation and standard error per genre.

    Genres are matched by substring and ranked by descending rating count.
    """
    return genres.genre_stats(_summarize_by_genre(spark, data, "substring"))


def whole_genre_stats(spark: SparkSession, data: str) -> DataFrame:
    """Compute ``genre_stats`` with exact token matching, so 'Music' does not match 'Musical'."""
    return genres.genre_stats(_summarize_by_genre(spark, data, "token"))


def genre_intervals(spark: SparkSession, data: str) -> DataFrame:
    """Rank genres by mean rating, with error bars of two standard errors."""
    return genres.compute_genre_intervals(_summarize_by_genre(spark, data, "substring"))


def genre_year_trend(spark: SparkSession, data: str) -> DataFrame:
    """Compute each genre's share of ratings and mean rating per review year."""
    summary = moments.summarize_by_genres_and_year(
        *_read_ratings_and_movies(spark, data)
    )
    return genres.compute_genre_year_trend(summary)


def rating_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute a histogram of ratings with half-star bins."""
    return histogram.rating_histogram(_read_ratings(spark, data))


def movie_mean_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute a 50-bin histogram of the mean rating per movie."""
    return histogram.mean_histogram(
        moments.summarize(_read_ratings(spark, data), "movie_id")
    )


def user_mean_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute a 50-bin histogram of the mean rating per user."""
    return histogram.mean_histogram(
        moments.summarize(_read_ratings(spark, data), "user_id")
    )


def user_activity_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute a 50-bin, log-scale histogram of the rating count per user."""
    return histogram.activity_histogram(
        moments.summarize(_read_ratings(spark, data), "user_id")
    )


def movie_popularity_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute a 50-bin, log-scale histogram of the rating count per movie."""
    return histogram.activity_histogram(
        moments.summarize(_read_ratings(spark, data), "movie_id")
    )


def release_year_trend(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean rating per release year, with local quadratic (LOESS) smoothing."""
    return trends.compute_smoothed_trend(
        _summarize_by_release_year(spark, data), "release_year"
    )


def release_year_volume(spark: SparkSession, data: str) -> DataFrame:
    """Count ratings per release year."""
    return trends.compute_volume(
        _summarize_by_release_year(spark, data), "release_year"
    )


def release_year_smooth_band(spark: SparkSession, data: str) -> DataFrame:
    """Smooth the mean rating by release year on an 80-point grid, with a 95% confidence band."""
    return trends.compute_trend_band(
        _summarize_by_release_year(spark, data), "release_year"
    )


def review_date_trend(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean rating per review date, with local quadratic (LOESS) smoothing."""
    return trends.compute_smoothed_trend(
        _summarize_by_review_date(spark, data), "review_date"
    )


def review_date_smooth_band(spark: SparkSession, data: str) -> DataFrame:
    """Smooth the mean rating by review date on an 80-point grid, with a 95% confidence band."""
    return trends.compute_trend_band(
        _summarize_by_review_date(spark, data), "review_date"
    )


def review_delay_trend(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean rating per review delay (years between release and review)."""
    return trends.compute_mean_trend(
        _summarize_by_review_delay(spark, data), "review_delay"
    )


def review_delay_smooth(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean rating per review delay, with smoothing since some have few ratings."""
    return trends.compute_smoothed_trend(
        _summarize_by_review_delay(spark, data), "review_delay"
    )


def review_delay_volume(spark: SparkSession, data: str) -> DataFrame:
    """Count ratings per review delay (years between release and review)."""
    return trends.compute_volume(
        _summarize_by_review_delay(spark, data), "review_delay"
    )


def approx_dataset_profile(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct counts of users, movies, titles, genre combinations and rated pairs."""
    return sketches.approx_profile(*_read_ratings_and_movies(spark, data))


def approx_group_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate percentiles of rating count and mean rating, across users and across movies."""
    return sketches.approx_group_quantiles(_read_ratings(spark, data))


def approx_genre_audience(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each genre's distinct user count, per review year and cumulatively."""
    return sketches.approx_genre_audience(*_read_ratings_and_movies(spark, data))


def _read_ratings(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "ratings")


def _read_ratings_and_movies(spark: SparkSession, data: str) -> list[DataFrame]:
    return read_tables(spark, data, "ratings", "movies")


def _count_ratings_per_movie(spark: SparkSession, data: str) -> DataFrame:
    return profile.count_ratings_per_movie(*_read_ratings_and_movies(spark, data))


def _summarize_by_genre(
    spark: SparkSession, data: str, match: genres.GenreMatchMode
) -> DataFrame:
    by_genres = moments.summarize_by_genres(*_read_ratings_and_movies(spark, data))
    return genres.summarize_genres(by_genres, match)


def _summarize_by_release_year(spark: SparkSession, data: str) -> DataFrame:
    return moments.summarize_by_release_year(*_read_ratings_and_movies(spark, data))


def _summarize_by_review_date(spark: SparkSession, data: str) -> DataFrame:
    return moments.summarize(
        _read_ratings(spark, data), nearest_day().alias("review_date")
    )


def _summarize_by_review_delay(spark: SparkSession, data: str) -> DataFrame:
    return moments.summarize_by_review_delay(*_read_ratings_and_movies(spark, data))
