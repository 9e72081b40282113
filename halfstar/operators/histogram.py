"""Histograms as DataFrames, with right-closed bins centred on multiples of the bin width."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from halfstar.functions import stars
from halfstar.functions.sql import double_literal, quoted
from halfstar.runtime import materialize_unless_small

DEFAULT_NUM_BINS = 50

# Bin width used when all values are equal, so their range is zero.
FALLBACK_BIN_WIDTH = 0.1

# Values up to this many bin widths above a bin's upper edge are treated as on the edge.
EDGE_TOLERANCE = 1e-8


def bin_index(column: str, width: float) -> Column:
    """Return the index k of the value's bin, ``((k - 1/2) * width, (k + 1/2) * width]``."""
    return expr(
        f"ceil({quoted(column)} / {double_literal(width)} - 0.5D - {double_literal(EDGE_TOLERANCE)})"
    )


def histogram_by_width(rows: DataFrame, column: str, width: float) -> DataFrame:
    """Return ``bin, lower, upper, center, n`` for all bins from the first to the last non-empty."""
    if not width > 0:
        raise ValueError("width must be positive")
    values = rows.filter(f"{quoted(column)} IS NOT NULL")
    counts = materialize_unless_small(
        values.groupBy(bin_index(column, width).alias("bin")).count()
    )
    first_bin, last_bin = counts.selectExpr(
        "coalesce(min(bin), 0)", "coalesce(max(bin), -1)"
    ).first()
    return _fill_empty_bins(counts, first_bin, last_bin, width)


def histogram_by_count(
    rows: DataFrame, column: str, bins: int = DEFAULT_NUM_BINS
) -> DataFrame:
    """Build a histogram, choosing the width so that ``bins`` bin centres span the value range."""
    if bins < 2:
        raise ValueError("bins must be at least 2")
    values = materialize_unless_small(
        rows.selectExpr(f"double({quoted(column)}) AS x")
    ).filter("x IS NOT NULL")
    low, high = values.selectExpr("min(x)", "max(x)").first()
    if low is None:
        return histogram_by_width(values, "x", FALLBACK_BIN_WIDTH)
    # Means of equal values can differ by floating-point error; treat that as a zero range.
    width = (
        FALLBACK_BIN_WIDTH
        if math.isclose(low, high, rel_tol=1e-12)
        else (high - low) / (bins - 1)
    )
    counts = values.select(bin_index("x", width).alias("bin"), lit(1).alias("count"))
    return _fill_empty_bins(
        counts, _scalar_bin_index(low, width), _scalar_bin_index(high, width), width
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count ratings in half-star bins."""
    return histogram_by_width(ratings, "rating", stars.STEP)


def mean_histogram(summary: DataFrame, bins: int = DEFAULT_NUM_BINS) -> DataFrame:
    """Build a histogram of a summary's mean ratings, weighting each group equally."""
    return histogram_by_count(summary.selectExpr("total / n AS mean"), "mean", bins)


def activity_histogram(summary: DataFrame, bins: int = DEFAULT_NUM_BINS) -> DataFrame:
    """Build a histogram of a summary's group sizes on a log10 scale."""
    return histogram_by_count(
        summary.selectExpr("log10(n) AS activity"), "activity", bins
    )


def _scalar_bin_index(value: float, width: float) -> int:
    return math.ceil(value / width - 0.5 - EDGE_TOLERANCE)


def _fill_empty_bins(
    counts: DataFrame, first_bin: int, last_bin: int, width: float
) -> DataFrame:
    empty_bins = counts.sparkSession.range(first_bin, last_bin + 1).selectExpr(
        "id", "0L"
    )
    center = f"bin * {double_literal(width)}"
    return (
        counts.union(empty_bins)
        .groupBy("bin")
        .agg(expr("sum(count) AS n"))
        .selectExpr(
            "bin",
            f"{center} - {double_literal(width / 2)} AS lower",
            f"{center} + {double_literal(width / 2)} AS upper",
            f"{center} AS center",
            "n",
        )
    )
