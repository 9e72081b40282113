"""Exploratory report: a profile of the development set and the data for ten charts."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from halfstar.operators import genres, histogram, profile, trends
from halfstar.operators.moments import roll_up, summarize
from halfstar.runtime import map_concurrently, materialize
from halfstar.sources.versioned import Version

_HISTOGRAM_COLUMNS = {"point": "bin", "x": "center", "y": "n"}

# Maps each chart's axes to columns of its table. "x" defaults to the "point" column.
CHART_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "rating_distribution": _HISTOGRAM_COLUMNS,
    "movie_mean_distribution": _HISTOGRAM_COLUMNS,
    "user_mean_distribution": _HISTOGRAM_COLUMNS,
    "user_activity_distribution": _HISTOGRAM_COLUMNS,
    "genre_intervals": {"point": "rank", "y": "mean_rating", "label": "genre"},
    "release_year_trend": {"point": "release_year", "y": "mean_rating", "fit": "fit"},
    "release_year_volume": {"point": "release_year", "y": "n"},
    "review_date_trend": {
        "point": "unix_date(review_date)",
        "y": "mean_rating",
        "fit": "fit",
    },
    "review_delay_trend": {"point": "review_delay", "y": "mean_rating"},
    "review_delay_volume": {"point": "review_delay", "y": "n"},
}

# Fitted curves and confidence bands for the two smoothed charts, on an evenly spaced grid.
BAND_TABLES = ("release_year_smooth_band", "review_date_smooth_band")


def write_report(dev_df: DataFrame, holdout_df: DataFrame, version: Version) -> None:
    """Write one table per chart and profile section. The holdout set is only counted.

    ``dev_df`` contains ratings with feature columns. It is first aggregated into a few summaries,
    from which the tables are then built concurrently.
    """
    spark = dev_df.sparkSession
    movie_columns = ["movie_id", "title", "genres"]
    by_movie, by_user, by_date, by_delay = map_concurrently(
        spark,
        lambda keys: materialize(summarize(dev_df, *keys)),
        [
            [*movie_columns, "release_year"],
            ["user_id"],
            ["review_date"],
            ["review_delay"],
        ],
    )
    movie_counts = by_movie.select(*movie_columns, "n")
    by_year = roll_up(by_movie, "release_year")
    by_genre = genres.summarize_genres(roll_up(by_movie, "genres"), "substring")

    builders: dict[str, Callable[[], DataFrame]] = {
        "row_counts": lambda: _count_split_rows(dev_df, "dev").union(
            _count_split_rows(holdout_df, "holdout")
        ),
        "column_profile": lambda: profile.column_profile(dev_df),
        "duplicate_titles": lambda: profile.find_movies_with_duplicate_titles(
            movie_counts
        ),
        "genre_vocabulary": lambda: genres.genre_vocabulary(movie_counts),
        "genre_stats": lambda: genres.genre_stats(by_genre),
        "genre_intervals": lambda: genres.compute_genre_intervals(by_genre),
        "review_date_trend": lambda: trends.compute_smoothed_trend(
            by_date, "review_date"
        ),
        "release_year_trend": lambda: trends.compute_smoothed_trend(
            by_year, "release_year"
        ),
        "review_date_smooth_band": lambda: _compute_band(by_date, "review_date"),
        "release_year_smooth_band": lambda: _compute_band(by_year, "release_year"),
        "release_year_volume": lambda: trends.compute_volume(by_year, "release_year"),
        "review_delay_trend": lambda: trends.compute_mean_trend(
            by_delay, "review_delay"
        ),
        "review_delay_volume": lambda: trends.compute_volume(by_delay, "review_delay"),
        "rating_distribution": lambda: histogram.rating_histogram(dev_df),
        "movie_mean_distribution": lambda: histogram.mean_histogram(
            roll_up(by_movie, "movie_id")
        ),
        "user_mean_distribution": lambda: histogram.mean_histogram(by_user),
        "user_activity_distribution": lambda: histogram.activity_histogram(by_user),
    }
    map_concurrently(
        spark, lambda name: version.write(name, builders[name]()), builders
    )


def read_chart_points(report: Version) -> DataFrame:
    """Read all charts of a report into one long table: ``chart, point, label, x, y, fit``."""

    def read_chart(chart: str) -> DataFrame:
        axes = CHART_COLUMNS[chart]
        return report.table(chart).selectExpr(
            f"'{chart}' AS chart",
            f"bigint({axes['point']}) AS point",
            f"string({axes.get('label', 'NULL')}) AS label",
            f"double({axes.get('x', axes['point'])}) AS x",
            f"double({axes['y']}) AS y",
            f"double({axes.get('fit', 'NULL')}) AS fit",
        )

    return reduce(DataFrame.union, map(read_chart, CHART_COLUMNS))


def read_band_points(report: Version) -> DataFrame:
    """Read both confidence bands into one table: ``chart, position, x, fit, se, lower, upper``."""
    bands = (
        report.table(chart).selectExpr(f"'{chart}' AS chart", "*")
        for chart in BAND_TABLES
    )
    return reduce(DataFrame.union, bands)


def _compute_band(summary: DataFrame, key: str) -> DataFrame:
    """Compute a trend's confidence band. An empty chart has no grid, so it yields no rows."""
    return trends.compute_trend_band(summary, key).filter("x IS NOT NULL")


def _count_split_rows(df: DataFrame, split_name: str) -> DataFrame:
    return df.select(lit(split_name).alias("side"), expr("count(*) AS n_rows"))
