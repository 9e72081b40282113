"""Root mean squared error (RMSE) metrics. Rows with a null rating or prediction are excluded, so
every metric is reported with the number of rows it was computed over."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def error_totals(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the additive error aggregates ``n_total, n_scored, squared_error`` per key."""
    return scored.groupBy(*keys).agg(
        expr("count(*) AS n_total"),
        expr("count(rating - pred) AS n_scored"),
        expr("sum(pow(rating - pred, 2)) AS squared_error"),
    )


def merge_error_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial error totals per key."""
    columns = ("n_total", "n_scored", "squared_error")
    return totals.groupBy(*keys).agg(
        *(expr(f"sum({column}) AS {column}") for column in columns)
    )


def replace_squared_error_with_rmse(totals: DataFrame) -> DataFrame:
    """Replace ``squared_error`` with ``rmse``, which is null if no rows were scored."""
    return totals.withColumn("rmse", expr("sqrt(squared_error / n_scored)")).drop(
        "squared_error"
    )


def rmse(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_total, n_scored, rmse`` of ``pred`` against ``rating``, overall or per key."""
    return replace_squared_error_with_rmse(error_totals(scored, *keys))


def compare_predictions(
    rows: DataFrame,
    predictions: Sequence[str],
    count_proxies: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``position, n_scored, rmse`` for each SQL prediction expression in a single pass.

    ``count_proxies`` optionally gives, for each prediction, an expression that is null on the same
    rows and is counted in its place. Identical proxies are only counted once.
    """
    squared_errors = ", ".join(f"sum(pow(rating - {pred}, 2))" for pred in predictions)
    counts = ", ".join(
        f"count(rating - {pred})" for pred in count_proxies or predictions
    )
    return (
        rows.selectExpr(
            f"array({squared_errors}) AS squares", f"array({counts}) AS counts"
        )
        .selectExpr("posexplode(counts) AS (position, n_scored)", "squares")
        .selectExpr(
            "position", "n_scored", "sqrt(squares[position] / n_scored) AS rmse"
        )
    )


def select_by_position_sql(values: Sequence[str]) -> str:
    """Build SQL that indexes ``values`` by the ``position`` of a ``compare_predictions`` row."""
    return f"array({', '.join(values)})[position]"
