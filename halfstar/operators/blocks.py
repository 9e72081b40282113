"""Partition rows into blocks once, then aggregate and join on any key without reshuffling them.

Rows with the same partition key share a block, unless the key is hot and gets salted. To join a
table on any other key, each of its rows is replicated to the blocks that contain that key value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    pmod,
    struct,
    xxhash64,
)

from halfstar.operators.joins import salt_count_for_key
from halfstar.runtime import materialize
from halfstar.sizes import estimate_size_bytes

BLOCK_COL = "_block"
HOLDERS_COL = "_holders"

# Approximate upper limits on the rows and distinct partition keys per block.
ROWS_PER_BLOCK = 1 << 22
KEYS_PER_BLOCK = 1 << 17

# Use a shuffle hash join up to this table size per block, and a sort-merge join above it.
MAX_HASHED_BYTES = 128 << 20


class BlockedRows:
    """``rows`` partitioned by block ID. ``is_spread`` is true for rows whose ``key`` is salted.

    Tables are cached on disk to leave memory free for joins. Lineage is preserved and a row's block
    depends only on its values, so data on a lost executor can be safely recomputed.
    """

    def __init__(self, rows: DataFrame, key: str):
        n_rows, n_keys = rows.select(count("*"), approx_count_distinct(key)).first()
        min_blocks = math.ceil(max(n_rows / ROWS_PER_BLOCK, n_keys / KEYS_PER_BLOCK))
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = n_cores * max(math.ceil(min_blocks / n_cores), 1)
        self._held: dict[str, DataFrame] = {}

        salt_count = salt_count_for_key(rows, key)
        salt = pmod(xxhash64(*rows.columns), salt_count)
        block_id = pmod(pmod(xxhash64(key), self._n_blocks) + salt, self._n_blocks)
        self.key, self.is_spread = key, salt_count > 1
        self.rows = self._dealt(rows.withColumn(BLOCK_COL, block_id.cast("int")))

    @classmethod
    @contextmanager
    def of(cls, rows: DataFrame, key: str) -> Iterator[BlockedRows]:
        """Partition rows into blocks by ``key``, and unpersist all cached tables on exit."""
        blocks = cls(rows, key)
        try:
            blocks._hold("rows", blocks.rows)
            yield blocks
        finally:
            for table in reversed(blocks._held.values()):
                table.unpersist()

    def sums(self, rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
        """Aggregate block-partitioned rows by block and key, without a shuffle."""
        return self._hold(
            f"sums by {key}", rows.groupBy(BLOCK_COL, key).agg(*aggregates)
        )

    def copies(self, table: DataFrame, key: str, key_locations: DataFrame) -> DataFrame:
        """Replicate each row of ``table`` to every block where ``key_locations`` has its key."""
        block_keys = materialize(
            key_locations.select(BLOCK_COL, col(key).alias("_wanted")).distinct()
        )
        replicated = block_keys.join(table, col("_wanted").eqNullSafe(col(key))).drop(
            "_wanted"
        )
        return self._hold(f"copies by {key}", self._dealt(replicated))

    def listed_copies(
        self, table: DataFrame, key: str, sort_columns: Sequence[str]
    ) -> DataFrame:
        """Replicate each row of ``table`` to every block listed in its ``HOLDERS_COL``.

        Rows are sorted by ``sort_columns`` before the shuffle so that those columns compress well.
        """
        replicated = table.sortWithinPartitions(*sort_columns).withColumn(
            BLOCK_COL, explode(HOLDERS_COL)
        )
        return self._hold(f"copies by {key}", self._dealt(replicated.drop(HOLDERS_COL)))

    def lookup(self, rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
        """Left join two block-partitioned tables with null-safe equality, without a shuffle."""
        use_hash_join = estimate_size_bytes(table) <= MAX_HASHED_BYTES * self._n_blocks
        table = table.withColumnsRenamed({BLOCK_COL: "_table_block", key: "_table_key"})
        condition = (col(BLOCK_COL) == col("_table_block")) & col(key).eqNullSafe(
            col("_table_key")
        )
        joined = rows.join(
            table.hint("shuffle_hash" if use_hash_join else "merge"), condition, "left"
        )
        return joined.drop("_table_block", "_table_key")

    def overlaid(self, table: DataFrame, hot_key_values: DataFrame) -> DataFrame:
        """Overwrite values in a per-block, per-partition-key table with ``hot_key_values``."""
        value_columns = [
            column for column in hot_key_values.columns if column != self.key
        ]
        overrides = hot_key_values.select(
            self.key, struct(*value_columns).alias("_whole")
        )
        overrides = self.copies(overrides, self.key, table.filter(self.is_spread))
        joined = self.lookup(table, self.key, overrides)
        merged = joined.withColumn("_whole", coalesce("_whole", struct(*value_columns)))
        return self._hold("overlaid", merged.select(BLOCK_COL, self.key, "_whole.*"))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_blocks, BLOCK_COL)

    def _hold(self, cache_key: str, table: DataFrame) -> DataFrame:
        """Cache a table, evicting any previous entry for ``cache_key``.

        Caching is eager because only a materialized cache reports its partitioning.
        """
        if cache_key in self._held:
            self._held.pop(cache_key).unpersist()
        self._held[cache_key] = table.persist(StorageLevel.DISK_ONLY)
        table.count()
        return table
