"""Row numbering, cumulative sums and top-k for tables and groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, spark_partition_id

from halfstar.runtime import materialize
from halfstar.sizes import fits_broadcast


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global ``rank`` column. ``order_by`` must not produce ties.

    The input is materialised to measure its size. A single-partition window is used only if the
    data is small enough to broadcast.
    """
    materialized_df = materialize(df)
    if fits_broadcast(materialized_df):
        return materialized_df.withColumn(
            "rank", row_number().over(Window.orderBy(*order_by))
        )
    return with_row_index(materialized_df, "rank", order_by).withColumn(
        "rank", expr("int(rank + 1)")
    )


def with_row_index(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Add a consecutive 0-based row index, sorted by ``order_by`` if given.

    Each partition of a distributed sort numbers its rows locally, offset by the row counts of the
    preceding partitions. Only one row per partition is collected to the driver.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    materialized_df = materialize(
        ordered_df.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        materialized_df.groupBy("_part")
        .agg(expr("count(*)"), expr("min(_serial)"))
        .collect()
    )

    offsets, preceding_rows = {}, 0
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - min_row_id
        preceding_rows += row_count
    row_index = col("_serial") + lookup_by_partition_id(offsets, "_part")
    return materialized_df.withColumn(output_col, row_index).drop("_part", "_serial")


def with_cumulative_offsets(
    df: DataFrame, output_col: str, size: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the exclusive prefix sum of ``size``, using a distributed sort as in ``with_row_index``."""
    partitioned_df = df.repartitionByRange(*order_by)
    materialized_df = materialize(
        partitioned_df.withColumn("_part", spark_partition_id())
    )
    offsets, running_total = {}, 0
    for partition_id, partition_total in sorted(
        materialized_df.groupBy("_part").sum(size).collect()
    ):
        offsets[partition_id] = running_total
        running_total += partition_total
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        F.sum(size).over(window) - col(size) + lookup_by_partition_id(offsets, "_part")
    )
    return materialized_df.withColumn(output_col, offset).drop("_part")


def lookup_by_partition_id(values: Mapping[int, int], partition_col: str) -> Column:
    """Return a column that maps the partition ID in ``partition_col`` to its entry in ``values``."""
    literals = (
        f"{values.get(partition_id, 0)}L"
        for partition_id in range(1 + max(values, default=0))
    )
    return expr(f"array({', '.join(literals)})[{partition_col}]")


def top_k_per_group(
    df: DataFrame, group_by: str | list[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so even a skewed group
    shuffles at most ``k`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")
