"""Prefilter a selective join with a bounded-size bitmap (a Bloom filter with one hash function).

A row whose bit is not set is definitely not in the table and can skip the join. A larger table only
passes more false positives to the exact join, so the filter never affects the result.

The bit test runs in SQL. Each Python step of a task needs its own worker, and executors keep their
workers alive, so a Python filter would double the worker count for the rest of the session.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get

# Every task gets a copy of the bitmap, so size it at about one 64-bit word per hash, clamped to
# these powers of two.
MIN_FILTER_WORDS = 1 << 15
SIEVE_WORDS = 1 << 20


def might_contain(table: DataFrame, hash_column: str) -> Column:
    """Return a predicate that tests whether a 64-bit hash may be in ``table``.

    False positives are possible, but false negatives are not.
    """
    word_index = expr(f"int(pmod(shiftright({hash_column}, 6), {SIEVE_WORDS}))")
    bit_mask = expr(f"shiftleft(1L, int({hash_column} & 63))")
    word_masks_df = table.groupBy(word_index.alias("word")).agg(bit_or(bit_mask))
    word_indices, word_masks = (column.to_numpy() for column in word_masks_df.toArrow())
    n_words = min(
        max(1 << len(word_indices).bit_length(), MIN_FILTER_WORDS), SIEVE_WORDS
    )
    words = np.zeros(n_words, np.int64)
    np.bitwise_or.at(words, word_indices % n_words, word_masks)

    # Use a scalar subquery because a literal would be inlined in the query plan.
    bitmap = table.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return get(bitmap, word_index % n_words).bitwiseAND(bit_mask) != 0
