"""Local quadratic regression (LOESS; Cleveland and Devlin, 1988) of a series of group means.

The input is aggregated to one point per year or per day, so its size depends on the date range,
not the number of ratings, and a single-partition window is safe. The weighted sums, which dominate
the cost, come from an equi-join between each query point and the nearby blocks of data points.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from halfstar.functions.sql import double_literal
from halfstar.functions.student import t_critical_value
from halfstar.runtime import get_shuffle_partitions

DEFAULT_SPAN = 0.15
BAND_POINTS = 80
CONFIDENCE_LEVEL = 0.95

# Approximate join blocks per neighbourhood; more blocks mean fewer unused pairs at the boundaries.
BLOCKS_PER_NEIGHBOURHOOD = 8
PAIRS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class _SeriesStats:
    points: DataFrame
    size: int
    low: float | None
    high: float | None
    neighbours: int


def fit_loess(points: DataFrame, span: float = DEFAULT_SPAN) -> DataFrame:
    """Return ``x, fit`` for points ``x, y``, which must have distinct x and be cheap to rescan.

    At each x, the nearest ``span`` fraction of the points is weighted with a tricube kernel, the
    farthest getting zero weight. The fit is the value of the weighted least-squares quadratic, or
    null if fewer than three points have non-zero weight.
    """
    series = _compute_series_stats(points, span)
    return _compute_local_fits(series, series.points).select("x", "fit")


def fit_loess_band(
    points: DataFrame,
    span: float = DEFAULT_SPAN,
    size: int = BAND_POINTS,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return the fit and confidence band on a uniform grid: ``position, x, fit, se, lower, upper``.

    The variance is estimated from the residuals at the data points, so the band is null unless
    every point has a fit and at least one residual degree of freedom remains.
    """
    series = _compute_series_stats(points, span)
    n_fitted, residual_sum_squares, residual_dof = (
        _compute_local_fits(series, series.points)
        .selectExpr(
            "count(fit)", "sum(pow(y - fit, 2))", "sum(1 - 2 * own_weight + noise_gain)"
        )
        .first()
    )
    variance = t_critical = None
    if 0 < n_fitted == series.size and residual_dof >= 1:
        variance = residual_sum_squares / residual_dof
        t_critical = t_critical_value(level, residual_dof)

    x_min = double_literal(series.low)
    x_max = double_literal(series.high)
    grid = points.sparkSession.range(size, numPartitions=1).selectExpr(
        "int(id + 1) AS position",
        f"{x_min} + ({x_max} - {x_min}) * id / {size - 1} AS x",
    )
    se_expr = f"sqrt(noise_gain * {double_literal(variance)})"
    return _compute_local_fits(series, grid).selectExpr(
        "position",
        "x",
        "fit",
        f"{se_expr} AS se",
        f"fit - {double_literal(t_critical)} * {se_expr} AS lower",
        f"fit + {double_literal(t_critical)} * {se_expr} AS upper",
    )


def _compute_series_stats(points: DataFrame, span: float) -> _SeriesStats:
    if not 0 < span <= 1:
        raise ValueError("span must be above 0 and at most 1")
    points = points.selectExpr("double(x) AS x", "double(y) AS y").dropna()
    n_points, x_min, x_max = points.selectExpr("count(*)", "min(x)", "max(x)").first()
    return _SeriesStats(
        points,
        n_points,
        x_min,
        x_max,
        max(1, math.floor(n_points * Fraction(str(span)))),
    )


def _compute_local_fits(series: _SeriesStats, query_points: DataFrame) -> DataFrame:
    """Add ``fit``, ``noise_gain`` and ``own_weight`` to distinct query points with an ``x`` column.

    Each fit is a linear combination of the observed y values. ``noise_gain`` is the sum of its
    squared coefficients, and ``own_weight`` is the coefficient of the nearest data point.
    """
    ranked_points = series.points.selectExpr(
        "*", "row_number() OVER (ORDER BY x) - 1 AS rank"
    )
    block_size = math.ceil(series.neighbours / BLOCKS_PER_NEIGHBOURHOOD)
    blocks = ranked_points.selectExpr(
        f"rank DIV {block_size} AS block", "x AS near_x", "y AS near_y"
    )
    last_rank_expr = f"first + {series.neighbours - 1}"
    n_partitions = 1 + series.size * series.neighbours // PAIRS_PER_TASK
    pairs = (
        _with_neighbourhood(query_points, ranked_points, series.neighbours)
        .repartition(
            min(n_partitions, get_shuffle_partitions(query_points.sparkSession)), "x"
        )
        .withColumn(
            "block",
            expr(
                f"explode_outer(sequence(first DIV {block_size}, ({last_rank_expr}) DIV {block_size}))"
            ),
        )
        .join(blocks, "block", "left")
        # Centre the polynomial on the nearest data point for numerical stability in wide gaps.
        .selectExpr(
            "*",
            "IF(abs(near_x - x) < reach, abs(near_x - x) / reach, NULL) AS d",
            "try_divide(near_x - anchor, reach) AS t",
        )
        .selectExpr("*", "(1 - d * d * d) * (1 - d * d * d) * (1 - d * d * d) AS w")
    )

    def build_moments(prefix: str, weight_expr: str, n_moments: int) -> list[str]:
        return [
            f"sum({weight_expr}{' * t' * power}) AS {prefix}{power}"
            for power in range(n_moments)
        ]

    moment_exprs = [
        *build_moments("s", "w", 5),
        *build_moments("r", "w * near_y", 3),
        *build_moments("v", "w * w", 5),
    ]
    moments_df = pairs.groupBy(
        *query_points.columns, expr("try_divide(x - anchor, reach) AS t0")
    ).agg(*map(expr, ["count(w) AS weighted", *moment_exprs]))
    return _solve_normal_equations(moments_df).select(
        *query_points.columns, "fit", "noise_gain", "own_weight"
    )


def _with_neighbourhood(
    query_points: DataFrame, ranked_points: DataFrame, n_neighbours: int
) -> DataFrame:
    """Add each query point's ``first`` neighbour rank, bandwidth ``reach`` and nearest x, ``anchor``.

    The nearest neighbours form a sliding window of consecutive ranks. It advances by one whenever
    x passes the midpoint between the outgoing and incoming points. The anchor changes in the same
    way, so a single forward fill over the sorted breakpoints and query points resolves both.
    """
    neighbour_windows = ranked_points.selectExpr(
        "rank AS first",
        "x AS start",
        f"lead(x, {n_neighbours - 1}) OVER (ORDER BY x) AS end",
        "lag(x, 1, double('-inf')) OVER (ORDER BY x) AS previous",
    )
    window_breakpoint = "(previous + end) / 2, struct(first, start, end), NULL"
    anchor_breakpoint = "(previous + start) / 2, NULL, start"
    breakpoints = neighbour_windows.selectExpr(
        f"stack(2, {window_breakpoint}, {anchor_breakpoint}) AS (x, run, anchor)"
    )
    forward_fill_window = "OVER (ORDER BY x, is_place ROWS UNBOUNDED PRECEDING)"
    return (
        query_points.withColumn("is_place", lit(True))
        .unionByName(breakpoints.filter("x IS NOT NULL"), allowMissingColumns=True)
        .selectExpr(
            *query_points.columns,
            "is_place",
            f"last(run, true) {forward_fill_window} AS run",
            f"last(anchor, true) {forward_fill_window} AS anchor",
        )
        .filter("is_place")
        .selectExpr(
            *query_points.columns,
            "anchor",
            "run.first",
            "greatest(x - run.start, run.end - x) AS reach",
        )
    )


def _solve_normal_equations(moments_df: DataFrame) -> DataFrame:
    """Solve the 3x3 normal equations by cofactors.

    A point's coefficient in the fit at ``t0`` is ``w * (a0 + a1 * t + a2 * t * t)``.
    """
    return (
        moments_df.selectExpr(
            "*",
            "s2 * s4 - s3 * s3 AS c00",
            "s2 * s3 - s1 * s4 AS c01",
            "s1 * s3 - s2 * s2 AS c02",
            "s0 * s4 - s2 * s2 AS c11",
            "s1 * s2 - s0 * s3 AS c12",
            "s0 * s2 - s1 * s1 AS c22",
        )
        .selectExpr(
            "*", "IF(weighted >= 3, s0 * c00 + s1 * c01 + s2 * c02, NULL) AS det"
        )
        .selectExpr(
            "*",
            "try_divide(c00 + c01 * t0 + c02 * t0 * t0, det) AS a0",
            "try_divide(c01 + c11 * t0 + c12 * t0 * t0, det) AS a1",
            "try_divide(c02 + c12 * t0 + c22 * t0 * t0, det) AS a2",
        )
        .selectExpr(
            "*",
            "a0 * r0 + a1 * r1 + a2 * r2 AS fit",
            """a0 * a0 * v0 + 2 * a0 * a1 * v1 + (a1 * a1 + 2 * a0 * a2) * v2
               + 2 * a1 * a2 * v3 + a2 * a2 * v4 AS noise_gain""",
            "a0 AS own_weight",
        )
    )
