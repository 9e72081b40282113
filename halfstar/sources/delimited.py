"""Read and write raw input files: headerless, unquoted UTF-8 text delimited by ``::``.

Rating lines are ``user_id::movie_id::rating::ts`` and catalogue lines ``movie_id::title::genres``.
Every line produces one row. The CSV reader is not used because it drops blank lines and converts
empty strings to nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from halfstar.functions.numerals import read_double, read_long
from halfstar.runtime import materialize
from halfstar.sources.tables import RATING_COLUMNS

SEPARATOR = "::"
MOVIE_COLUMNS = ("movie_id", "title", "genres")
LINE_SCHEMA = "line STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text from a file, folder or glob pattern into the column ``line``."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``file_name`` and a 1-based ``line_id``, consecutive across files.

    Files are ordered by path. Lines are numbered within each file block and offset by the row
    counts of the preceding blocks, so no task has to read a whole file.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = materialize(
        read_lines(spark, path).selectExpr(
            "line",
            "monotonically_increasing_id() AS serial",
            *(f"_metadata.{field}" for field in ["file_name", *block_keys]),
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        expr("count(*) AS n"), expr("max(serial) AS last")
    )
    offsets = block_stats.select(
        *block_keys,
        (F.sum("n").over(Window.orderBy(*block_keys)) - col("last")).alias("shift"),
    )
    return lines.join(materialize(offsets), block_keys).selectExpr(
        "serial + shift AS line_id", "file_name", "line"
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from existing and newly arriving files in a folder."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the column ``line`` to a new folder as text files."""
    lines.select("line").write.text(folder)


def compute_content_hash(lines: DataFrame) -> str:
    """Compute a content hash of the lines that is independent of row order and file layout."""
    n, checksum = lines.selectExpr(
        "count(*)", "sum(CAST(xxhash64(line) AS DECIMAL(28)))"
    ).first()
    return f"{n}:{checksum or 0}"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the four rating columns, with nulls for unparseable fields."""
    return _with_fields(lines, RATING_COLUMNS).withColumns(
        {
            "user_id": read_long("user_id"),
            "movie_id": read_long("movie_id"),
            "rating": read_double("rating"),
            "ts": read_long("ts"),
        }
    )


def format_ratings(ratings: DataFrame) -> DataFrame:
    """Serialize ratings to a round-trippable ``line`` column, with nulls as empty fields."""
    fields = ", ".join(f"coalesce(string({column}), '')" for column in RATING_COLUMNS)
    return ratings.selectExpr(f"concat_ws('{SEPARATOR}', {fields}) AS line")


def parse_movies(lines: DataFrame) -> DataFrame:
    """Add ``n_fields``, ``movie_id`` (null if unparseable), and the raw title and genres."""
    return _with_fields(lines, MOVIE_COLUMNS).withColumn(
        "movie_id", read_long("movie_id")
    )


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw rating files as typed rows."""
    return parse_ratings(read_lines(spark, path)).select(*RATING_COLUMNS)


def read_movie_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw catalogue files as typed rows, without deduplicating movie ids."""
    return parse_movies(read_lines(spark, path)).select(*MOVIE_COLUMNS)


def _with_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split lines into ``columns``. Missing fields become empty strings; extra ones are ignored."""
    exprs = [
        f"coalesce(get(_fields, {index}), '') AS {name}"
        for index, name in enumerate(columns)
    ]
    # The generator blocks predicate pushdown, which would otherwise repeat the split in filters.
    return (
        lines.selectExpr("*", f"explode(array(split(line, '{SEPARATOR}'))) AS _fields")
        .selectExpr("*", "size(_fields) AS n_fields", *exprs)
        .drop("_fields")
    )
