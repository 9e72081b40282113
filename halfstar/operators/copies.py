"""Collapse exact duplicate rows into counts, and expand the counts back into rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.sql import quoted
from halfstar.runtime import get_shuffle_partitions

DUPLICATE_COUNT_COL = "_copies"
DUPLICATE_INDEX_COL = "_copy"

# Rows with more duplicates than this are expanded in chunks across multiple tasks.
CHUNK = 10_000


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``DUPLICATE_COUNT_COL``."""
    return rows.groupBy(*map(quoted, rows.columns)).agg(
        expr(f"count(*) AS {DUPLICATE_COUNT_COL}")
    )


def expand_duplicates(collapsed: DataFrame, most_copies: int) -> DataFrame:
    """Repeat each row ``DUPLICATE_COUNT_COL`` times, indexed from 0 in ``DUPLICATE_INDEX_COL``.

    ``most_copies`` is an upper bound on the counts. The chunk size grows with its square root,
    which keeps both the chunk size and the number of chunks per row small.
    """
    chunk_size = max(CHUNK, math.isqrt(most_copies))
    chunks = collapsed.selectExpr(
        "*",
        f"explode(sequence(0L, {DUPLICATE_COUNT_COL} - 1, {chunk_size}L)) AS _start",
    )
    if most_copies > chunk_size:
        skewed_chunks = chunks.filter(f"{DUPLICATE_COUNT_COL} > {chunk_size}")
        skewed_chunks = skewed_chunks.repartition(
            get_shuffle_partitions(collapsed.sparkSession)
        )
        chunks = chunks.filter(f"{DUPLICATE_COUNT_COL} <= {chunk_size}").union(
            skewed_chunks
        )
    indices_sql = (
        f"sequence(_start, least(_start + {chunk_size}, {DUPLICATE_COUNT_COL}) - 1)"
    )
    return chunks.selectExpr(
        "*", f"explode({indices_sql}) AS {DUPLICATE_INDEX_COL}"
    ).drop(DUPLICATE_COUNT_COL, "_start")
