"""Exact quantiles in bounded memory.

Spark's ``percentile`` collects every distinct value in a single task, which is fine for
low-cardinality star ratings but can run out of memory on continuous scores.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from halfstar.functions.sql import quoted
from halfstar.operators.ordering import with_row_index

# Up to this cardinality, collect value counts to the driver; above it, use a distributed sort.
MAX_COUNTED_VALUES = 4096


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[float]:
    """Return linearly interpolated quantiles of the non-null values, or ``[]`` if there are none."""
    values = rows.selectExpr(f"double({quoted(column)}) AS value").filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy("value").count().take(MAX_COUNTED_VALUES + 1)
    if len(counts) <= MAX_COUNTED_VALUES:
        return quantiles_from_counts(dict(counts), probabilities)
    return _interpolate_quantiles(
        values.count(), probabilities, partial(_get_values_at_positions, values)
    )


def quantiles_from_counts(
    counts: Mapping[float, int], probabilities: Sequence[Fraction]
) -> list[float]:
    """Return linearly interpolated quantiles from value counts, or ``[]`` if there are none."""
    values = sorted(counts)
    cumulative_counts = list(accumulate(counts[value] for value in values))

    def get_values_at(positions: set[int]) -> dict[int, float]:
        return {
            position: values[bisect_right(cumulative_counts, position)]
            for position in positions
        }

    return (
        _interpolate_quantiles(cumulative_counts[-1], probabilities, get_values_at)
        if counts
        else []
    )


def _interpolate_quantiles(
    size: int,
    probabilities: Sequence[Fraction],
    get_values_at: Callable[[set[int]], dict[int, float]],
) -> list[float]:
    ranks = [probability * (size - 1) for probability in probabilities]
    value_by_position = get_values_at(
        {round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)}
    )

    def interpolate(rank: Fraction) -> float:
        lower = value_by_position[math.floor(rank)]
        upper = value_by_position[math.ceil(rank)]
        return lower + (upper - lower) * float(rank % 1)

    return [interpolate(rank) for rank in ranks]


def _get_values_at_positions(
    values: DataFrame, positions: set[int]
) -> dict[int, float]:
    # Salt the sort key with the source partition ID so a skewed value can span several partitions.
    salted_df = values.selectExpr("value", "spark_partition_id() AS origin")
    ranked_df = with_row_index(salted_df, "position", ["value", "origin"]).select(
        "position", "value"
    )
    return dict(ranked_df.filter(ranked_df.position.isin(*positions)).collect())
