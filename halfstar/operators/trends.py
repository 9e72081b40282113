"""Rating trends over time, computed from a summary with one row per year or date."""

from pyspark.sql import DataFrame

from halfstar.functions.sql import quoted
from halfstar.operators.smoothing import DEFAULT_SPAN, fit_loess, fit_loess_band
from halfstar.runtime import materialize


def compute_volume(summary_df: DataFrame, key: str) -> DataFrame:
    """Return the rating count per key, with its base-10 logarithm for log-scale charts."""
    return summary_df.selectExpr(quoted(key), "n", "log10(n) AS log10_n")


def compute_mean_trend(summary_df: DataFrame, key: str) -> DataFrame:
    """Return the mean rating per key."""
    return summary_df.selectExpr(quoted(key), "total / n AS mean_rating")


def compute_smoothed_trend(
    summary_df: DataFrame, key: str, span: float = DEFAULT_SPAN
) -> DataFrame:
    """Return the count, mean and LOESS ``fit`` per key. The fit is not weighted by rating count."""
    points_df = _materialize_points(summary_df, key)
    return points_df.join(fit_loess(points_df, span), "x", "left").selectExpr(
        quoted(key), "n", "y AS mean_rating", "fit"
    )


def compute_trend_band(
    summary_df: DataFrame, key: str, span: float = DEFAULT_SPAN
) -> DataFrame:
    """Return the LOESS fit of the means and its confidence band on an evenly spaced grid."""
    return fit_loess_band(_materialize_points(summary_df, key), span)


def _materialize_points(summary_df: DataFrame, key: str) -> DataFrame:
    """Materialize the series so smoothing does not rescan the ratings. Dates become epoch days."""
    x_sql = (
        f"unix_date({quoted(key)})"
        if dict(summary_df.dtypes)[key] == "date"
        else quoted(key)
    )
    return materialize(
        summary_df.selectExpr(
            quoted(key), "n", f"double({x_sql}) AS x", "total / n AS y"
        )
    )
