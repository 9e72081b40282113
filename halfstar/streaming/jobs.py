"""Streaming jobs that incrementally maintain tables from a ratings stream.

Each job owns an output directory. ``start`` runs the query and ``read`` returns the current table.
No watermarks are used, because ratings can arrive years late and none may be dropped. State that
grows with users or movies is kept in the stored tables, not in executor memory. Every job can be
stopped and restarted at any point without losing or duplicating rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.functions.dates import nearest_day, nearest_week
from halfstar.models.effects import DEFAULT_LAM, EffectsModel
from halfstar.models.incremental import StoredMovieEffects, movie_totals
from halfstar.models.metrics import (
    error_totals,
    merge_error_totals,
    replace_squared_error_with_rmse,
)
from halfstar.operators.genres import summarize_genres
from halfstar.operators.merge import latest_versions, select_rating_versions
from halfstar.operators.moments import (
    with_summary_stats,
    drop_null_ratings,
    roll_up,
    summarize_by_genres,
)
from halfstar.sources.delimited import parse_ratings
from halfstar.sources.running import RunningTable
from halfstar.sources.tables import RATING_COLUMNS, RATING_SCHEMA
from halfstar.sources.versioned import VersionedFolder

# The source name under which a stream's batch ids are recorded in its target tables.
SOURCE = "stream"


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and output tables in the same directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class RatingIngest(StreamJob):
    """Appends valid lines from incoming rating files to a table and quarantines malformed ones.

    Both are written as partitions of one file sink, so a single commit covers every line.
    """

    def read(self) -> DataFrame:
        return (
            self._lines()
            .filter("NOT quarantined")
            .select(*RATING_COLUMNS, "review_date")
        )

    def quarantine(self) -> DataFrame:
        """Return the raw lines that have a missing or unparseable field."""
        return self._lines().filter("quarantined").select("line")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_complete = " AND ".join(f"{column} IS NOT NULL" for column in RATING_COLUMNS)
        parsed_df = parse_ratings(stream_df).select(
            *RATING_COLUMNS,
            nearest_day().alias("review_date"),
            expr(f"IF({is_complete}, NULL, line) AS line"),
            expr(f"NOT ({is_complete}) AS quarantined"),
        )
        writer = parsed_df.writeStream.format("parquet").partitionBy("quarantined")
        return writer.option("path", f"{self.folder}/lines")

    def _lines(self) -> DataFrame:
        schema = f"{RATING_SCHEMA}, review_date DATE, line STRING, quarantined BOOLEAN"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/lines")


class LatestRatings(StreamJob):
    """Maintains the latest rating per user and movie, by event time rather than arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = RunningTable(spark, f"{output_dir}/ratings", latest_versions)

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.add(batch_df, SOURCE, batch_id)

        return select_rating_versions(stream_df).writeStream.foreachBatch(merge_batch)


class DailyTrend(StreamJob):
    """Maintains the rating count and mean per review date; late rows update their original date.

    State is bounded by the number of dates, so this is a streaming aggregation in complete mode.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._days = VersionedFolder(spark, f"{output_dir}/days")

    def read(self) -> DataFrame:
        return self._days.current().table("days")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._days.publish({"days": batch_df}, batch_id=batch_id)

        daily_stats_df = (
            stream_df.dropna(subset=["rating", "ts"])
            .groupBy(nearest_day().alias("review_date"))
            .agg(expr("count(*) AS n"), expr("avg(rating) AS mean_rating"))
        )
        return daily_stats_df.writeStream.outputMode("complete").foreachBatch(
            publish_batch
        )


class GenreStats(StreamJob):
    """Maintains the count, mean, standard deviation and standard error per exact genre name."""

    def __init__(self, spark: SparkSession, output_dir: str, movies: DataFrame):
        super().__init__(spark, output_dir)
        self._movies = movies
        self._table = RunningTable(
            spark, f"{output_dir}/genres", lambda df: roll_up(df, "genre")
        )

    def read(self) -> DataFrame:
        return with_summary_stats(self._table.read()).select(
            "genre", "n", "mean_rating", "sd", "se"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            genre_stats_df = summarize_genres(
                summarize_by_genres(batch_df, self._movies)
            )
            self._table.add(genre_stats_df, SOURCE, batch_id)

        return stream_df.select("movie_id", "rating").writeStream.foreachBatch(
            merge_batch
        )


class MovieEffects(StreamJob):
    """Maintains the global mean and regularized movie effects, matching a batch fit on all input."""

    def __init__(self, spark: SparkSession, output_dir: str, lam: float = DEFAULT_LAM):
        super().__init__(spark, output_dir)
        self._lam = lam
        self._effects = StoredMovieEffects(spark, f"{output_dir}/effects")

    def read(self) -> DataFrame:
        return self._effects.read(self._lam)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._effects.add(movie_totals(batch_df), SOURCE, batch_id)

        return stream_df.select("movie_id", "rating").writeStream.foreachBatch(
            merge_batch
        )


class WeeklyError(StreamJob):
    """Scores incoming ratings with a fitted model and tracks its RMSE per review week."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: EffectsModel,
        movies: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self._model = model
        self._movies = movies
        self._predictions = RunningTable(spark, f"{output_dir}/predictions")
        self._weeks = RunningTable(
            spark,
            f"{output_dir}/weeks",
            lambda df: merge_error_totals(df, "review_week"),
        )

    def read(self) -> DataFrame:
        return replace_squared_error_with_rmse(self._weeks.read())

    def predictions(self) -> DataFrame:
        """Return all processed ratings with their ``pred`` column."""
        return self._predictions.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = self._model.predict(batch_df, self._movies).persist()
            try:
                self._predictions.add(scored_df, SOURCE, batch_id)
                weekly_errors_df = error_totals(
                    scored_df, nearest_week().alias("review_week")
                )
                self._weeks.add(weekly_errors_df, SOURCE, batch_id)
            finally:
                scored_df.unpersist()

        return drop_null_ratings(stream_df).writeStream.foreachBatch(score_batch)
