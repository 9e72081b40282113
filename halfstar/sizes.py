"""Estimate table sizes on disk and in memory.

Spark estimates a scan from its compressed size, but millions of repeated rows or titles fit in a
few kilobytes of Parquet. A broadcast must therefore be bounded by the decoded size as well.
"""

from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.paths import FEW_FILES

# Maximum decoded broadcast size, as a multiple of ``spark.sql.autoBroadcastJoinThreshold``.
DECODED_SIZE_FACTOR = 4

FIELD_BYTES = 8


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate if unknown."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's on-disk and decoded sizes are within their broadcast limits."""
    limit = get_broadcast_threshold(table.sparkSession)
    estimate = estimate_size_bytes(table)
    return (
        estimate <= limit
        and _estimate_decoded_bytes(table, estimate) <= DECODED_SIZE_FACTOR * limit
    )


def _estimate_decoded_bytes(table: DataFrame, estimate: int) -> float:
    """Scale ``estimate`` by the compression ratio of the table's input files.

    Fall back to a Spark job that measures the rows if there are too many files, or if any file
    lacks usable Parquet footer statistics.
    """
    files = table.inputFiles()
    if not files:
        return estimate
    sizes = [_read_footer_sizes(table.sparkSession, file) for file in files[:FEW_FILES]]
    if len(files) > FEW_FILES or None in sizes:
        return table.selectExpr("sum(octet_length(string(struct(*))))").first()[0] or 0
    disk_bytes, decoded_bytes = map(sum, zip(*sizes))
    return estimate * decoded_bytes / disk_bytes


def _read_footer_sizes(spark: SparkSession, uri: str) -> tuple[int, int] | None:
    """Return a file's on-disk and decoded bytes, or None without usable Parquet footer stats."""
    if not uri.endswith(".parquet"):
        return None
    make_path, make_input_file, open_reader, hadoop_conf, read_options = (
        _get_parquet_api(spark)
    )
    input_file = make_input_file(make_path(unquote(uri)), hadoop_conf)
    reader = open_reader(input_file, read_options)
    try:
        row_groups = reader.getRowGroups().toArray()
    finally:
        reader.close()
    decoded_bytes = 0
    for column in (
        column for group in row_groups for column in group.getColumns().toArray()
    ):
        decoded_bytes += FIELD_BYTES * column.getValueCount()
        if column.getType().name() == "BINARY":
            size_stats = column.getSizeStatistics()
            text_bytes = (
                size_stats.getUnencodedByteArrayDataBytes().orElse(0)
                if size_stats
                else 0
            )
            if (
                not text_bytes
                and column.getStatistics().getNumNulls() < column.getValueCount()
            ):
                return None
            decoded_bytes += text_bytes
    return input_file.getLength(), decoded_bytes


@lru_cache(maxsize=8)
def _get_parquet_api(spark: SparkSession) -> tuple:
    def get_jvm_class(name: str):
        return getattr(spark._jvm, f"org.apache.{name}")

    hadoop_conf = spark._jsc.hadoopConfiguration()
    return (
        get_jvm_class("hadoop.fs.Path"),
        get_jvm_class("parquet.hadoop.util.HadoopInputFile").fromPath,
        get_jvm_class("parquet.hadoop.ParquetFileReader").open,
        hadoop_conf,
        get_jvm_class("parquet.HadoopReadOptions").builder(hadoop_conf).build(),
    )
