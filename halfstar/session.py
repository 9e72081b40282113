"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Multi-step jobs generate more classes than the default codegen cache holds, which would
    # cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A million ratings in four narrow columns take only a few megabytes, so use small file splits.
    "spark.sql.files.openCostInBytes": "256k",
    # Batch jobs do not need the Spark UI.
    "spark.ui.enabled": "false",
}


def get_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("halfstar")
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()
