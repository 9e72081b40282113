"""Read a rating service's Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.paths import SharedPath

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "test_ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movie_lines": "line_id BIGINT, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_ratings(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet rating files from ``path``."""
    reader = spark.readStream.schema(RATING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
