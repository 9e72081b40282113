"""Run the analysis pipeline from raw text files up to a chosen stage; see ``plans.analysis``."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.moments import with_summary_stats, summarize
from halfstar.plans.analysis import SPLIT_NAMES, Analysis, Settings, union_splits
from halfstar.plans.report import read_band_points, read_chart_points
from halfstar.queries.support import read_archived_lines, resolve_output_folder
from halfstar.runtime import map_concurrently
from halfstar.sources.delimited import write_lines
from halfstar.sources.paths import SharedPath
from halfstar.sources.tables import RATING_COLUMNS, table_path
from halfstar.sources.versioned import VersionedFolder


def load_interactions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write every input rating joined with its movie's title and genres."""
    return _create_pipeline(spark, data, output).interactions.table("interactions")


def holdout_split(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Hold out a deterministic, stratified 10% of ratings, without cold-start users or movies."""
    splits = _create_pipeline(spark, data, output).holdout
    return union_splits({name: splits.table(name) for name in ("dev", "holdout")})


def prepare_featured_splits(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the train, validation and holdout sets with review date, release year and delay."""
    splits = _create_pipeline(spark, data, output).splits
    return union_splits({name: splits.table(name) for name in SPLIT_NAMES}).select(
        *RATING_COLUMNS,
        "title",
        "genres",
        "side",
        "review_date",
        "release_year",
        "review_delay",
    )


def split_balance(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return each split's row count, share and rating statistics, to check the stratification."""
    summary = summarize(prepare_featured_splits(spark, data, output), "side")
    return with_summary_stats(summary).selectExpr(
        "side", "n", "n / sum(n) OVER () AS share", "mean_rating", "sd", "se"
    )


def exploration_report(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the dev set's profile and ten charts, and return the charts' data points."""
    return read_chart_points(_create_pipeline(spark, data, output).report)


def report_smooth_bands(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the report, and return its two smoothed curves with their 95% confidence bands."""
    return read_band_points(_create_pipeline(spark, data, output).report)


def model_leaderboard(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the validation RMSE of the six nested models and the tuned, regularized model."""
    return _create_pipeline(spark, data, output).leaderboard.table("leaderboard")


def validation_tuning_curve(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return the validation RMSE for each of 41 regularization strengths, flagging the best."""
    return _create_pipeline(spark, data, output).leaderboard.table("tuning_curve")


def final_holdout_rmse(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Tune, refit on the full dev set, save the model and return its holdout RMSE."""
    return _create_pipeline(spark, data, output).evaluation.table("error")


def uniform_holdout_rmse(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return the holdout RMSE with dates rounded to the day in all splits and the mean refitted."""
    settings = Settings(holdout_rounding="day", refit_mean=True)
    return _create_pipeline(spark, data, output, settings).evaluation.table("error")


def full_analysis_run(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Run every stage, and return the final model's predictions for the holdout."""
    return _create_pipeline(spark, data, output).run().table("predictions")


def _create_pipeline(
    spark: SparkSession, data: str, output: str | None, settings: Settings = Settings()
) -> Analysis:
    """Create the pipeline, unpacking its input into the output folder so resumed runs reuse it."""
    folder = resolve_output_folder(spark, output, "analysis")

    def unpack_archive(table_name: str) -> str:
        archive_path = table_path(data, table_name)
        fingerprint = SharedPath(spark, archive_path).stamp()
        if fingerprint is None:
            raise FileNotFoundError(f"there is no delivery at {archive_path}")
        unpacked = VersionedFolder(spark, f"{folder}/{table_name}").made_from(
            {"archive": fingerprint},
            lambda out: write_lines(
                read_archived_lines(spark, data, table_name), f"{out.path}/files"
            ),
        )
        return f"{unpacked.path}/files"

    rating_files, movie_files = map_concurrently(
        spark, unpack_archive, ["rating_lines", "movie_lines"]
    )
    return Analysis(spark, rating_files, movie_files, folder, settings)
