"""Skew-resistant running totals: for each row, sums over strictly earlier rows with the same key.

A window partitioned by key would send a popular movie, a shared account or, with no key, the whole
table to a single task. Instead, each key is range-partitioned into time slices at boundaries
sampled from its rows, so larger keys get proportionally more slices. A window runs within each
slice, and the totals of the preceding slices are added as an offset. Each boundary timestamp forms
its own slice, whose rows do not contribute to each other's totals and so can be salted freely. This
prevents skew even when many rows share a timestamp.

The rows are shuffled once. Sampling affects only the partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, collect_set, lit

from halfstar.functions.sql import quoted
from halfstar.operators.joins import SPLITS_PER_PARTITION, lookup
from halfstar.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)


@dataclass(frozen=True)
class SlicedHistory:
    """A table's per-key time slices. ``carried`` holds the running totals before each slice."""

    slicing: _SliceBoundaries
    sums: Mapping[str, str]
    carried: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        time_col: str,
        sums: Mapping[str, str],
    ) -> SlicedHistory:
        """Prepare running totals. ``rows`` is scanned three times, so it should be materialized.

        Args:
            keys: columns to partition by, with null as a regular value; empty for global totals.
            time_col: a non-null integer column to order by.
            sums: maps each output column name to the SQL expression to sum.
        """
        boundaries = _SliceBoundaries.draw(rows, keys, time_col)
        slice_totals = (
            boundaries.apply(rows)
            .filter("_cuts IS NOT NULL")
            .groupBy(*keys, "_slice")
            .agg(
                *(
                    F.expr(f"sum({expr})").alias(_carry_column_name(name))
                    for name, expr in sums.items()
                )
            )
        )
        window = Window.partitionBy(*keys).orderBy("_slice")
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = {
            column: F.sum(column).over(window)
            for column in map(_carry_column_name, sums)
        }
        return cls(boundaries, sums, materialize(slice_totals.withColumns(offsets)))

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the running total columns, which are 0 where there are no earlier rows.

        ``rows`` must be the same rows that were passed to ``of``, optionally with extra columns.
        """
        slice_keys = [*self.slicing.keys, "_slice"]
        salt = F.expr("IF(_slice % 2 = 1, spark_partition_id(), 0)")
        sliced = self.slicing.apply(rows).drop("_cuts").withColumn("_lane", salt)
        window = Window.partitionBy(*slice_keys, "_lane").orderBy(self.slicing.time)
        window = window.rangeBetween(Window.unboundedPreceding, -1)
        in_slice_sums = {
            name: F.sum(F.expr(expr)).over(window) for name, expr in self.sums.items()
        }
        totals = (
            f"nvl({name}, 0) + nvl({_carry_column_name(name)}, 0) AS {name}"
            for name in self.sums
        )
        joined = lookup(
            sliced.withColumns(in_slice_sums), slice_keys, self.carried, probe=sliced
        )
        return joined.selectExpr(*map(quoted, rows.columns), *totals)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sampled slice boundaries.

    ``cuts`` has a sorted ``_cuts`` array for each sampled key; ``most`` is the maximum array size.
    """

    keys: Sequence[str]
    time: str
    cuts: DataFrame
    most: int

    @classmethod
    def draw(
        cls, rows: DataFrame, keys: Sequence[str], time_col: str
    ) -> _SliceBoundaries:
        """Sample boundaries. The sample size scales with the partition count, not the row count."""
        sample_size = SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        sample = rows.select(*keys, time_col).sample(
            sample_size / max(rows.count(), sample_size), seed=0
        )
        boundaries = sample.groupBy(*keys).agg(
            array_sort(collect_set(time_col)).alias("_cuts")
        )
        boundaries, (max_boundaries,) = materialize_with_metrics(
            boundaries, "max(size(_cuts))"
        )
        return cls(keys, time_col, boundaries, max_boundaries or 0)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``_cuts`` and ``_slice``.

        ``_slice`` is twice the number of earlier boundaries, plus 1 if the row is on a boundary.
        """
        if self.keys:
            rows = lookup(rows, self.keys, self.cuts)
        else:
            rows = rows.withColumn("_cuts", self.cuts.scalar())
        # Binary search over the boundaries, unrolled into one projection per step.
        rows = rows.withColumn("_slice", lit(0))
        time_col = quoted(self.time)
        for bit in reversed(range(self.most.bit_length())):
            is_after_boundary = f"get(_cuts, _slice + {2**bit - 1}) < {time_col}"
            rows = rows.withColumn(
                "_slice", F.expr(f"_slice + IF({is_after_boundary}, {2**bit}, 0)")
            )
        return rows.withColumn(
            "_slice", F.expr(f"2 * _slice + int(get(_cuts, _slice) <=> {time_col})")
        )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
