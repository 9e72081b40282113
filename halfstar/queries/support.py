"""Shared job helpers for resolving output folders, staging input and fitting the full model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import DEFAULT_LAM, EffectsModel
from halfstar.runtime import new_scratch_path, get_shared_folder, step
from halfstar.sizes import get_broadcast_threshold, estimate_size_bytes
from halfstar.sources.delimited import compute_content_hash, write_lines
from halfstar.sources.paths import SharedPath
from halfstar.sources.tables import read_table, read_tables


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, else a new folder named after the job that outlives the session."""
    if output is not None:
        return output
    return str(
        (SharedPath(spark, get_shared_folder(spark)) / "halfstar-output").new_folder(
            job_name
        )
    )


def read_archived_lines(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    """Read archived raw lines, rebalancing small, single-split tables to parallelize parsing."""
    lines = read_table(spark, data, table_name)
    return (
        lines.hint("rebalance")
        if estimate_size_bytes(lines) <= get_broadcast_threshold(spark)
        else lines
    )


def unpack_archived_lines(spark: SparkSession, data: str, table_name: str) -> str:
    """Write an archived table of raw lines to a scratch folder as text, and return its path."""
    folder = new_scratch_path(spark)
    write_lines(read_archived_lines(spark, data, table_name), folder)
    return folder


def stage_stream_input(lines: DataFrame, folder: str) -> str:
    """Stage lines in a stream's input folder unless already present, and return the input glob.

    The file source tracks processed files by path, so the same lines must always get the same path.
    """
    root = SharedPath(lines.sparkSession, folder)
    target_path = root / "inbox" / compute_content_hash(lines).replace(":", "_")
    if not target_path.exists():
        temp_path = root.new_folder("unpacking")
        write_lines(lines, f"{temp_path}/files")
        temp_path.move_to(target_path)
    return f"{root}/inbox/*/files"


def fit_full_model(
    spark: SparkSession, data: str, lam: float = DEFAULT_LAM
) -> EffectsModel:
    """Fit the five-effect model on the stored ratings."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    return EffectsModel.fit(ratings, lam=lam, movies=movies)


def fit_and_reload_model(spark: SparkSession, data: str, folder: str) -> EffectsModel:
    """Fit the full regularized model, save it to ``folder``, and return the reloaded model."""
    with step(spark):
        fit_full_model(spark, data).save(spark, folder)
    return EffectsModel.load(spark, folder)
