"""Point-in-time global mean, movie effect and user effect as of just before each rating.

Effects fitted on a full table leak the target rating and all later ratings, so a model trained on
them scores better offline than in production. These features use only earlier ratings.
"""

from pyspark.sql import DataFrame

from halfstar.functions.sql import double_literal
from halfstar.models.effects import DEFAULT_LAM
from halfstar.operators.history import SlicedHistory
from halfstar.runtime import map_concurrently, materialize
from halfstar.sources.tables import RATING_COLUMNS


def compute_point_in_time_effects(
    ratings: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Drop ratings with nulls and add ``mu, movie_n, movie_effect, user_n, user_effect``.

    A row's history is every row with a smaller ``ts``, regardless of arrival order. Duplicates are
    counted, rows with the same timestamp exclude each other, and later ratings never change an
    earlier row.

    ``mu`` is the mean of the history, and the movie effect is the movie's regularized mean
    deviation from it. Each rating's residual is computed against the mean and movie effect as of
    its own timestamp, and the user effect is the regularized mean of the user's earlier residuals.
    With no history, ``mu`` is null and the counts, effects and residual are 0.
    """
    rows = ratings.select(*RATING_COLUMNS).dropna()
    partition_keys = {"all": [], "movie": ["movie_id"]}

    def build_rating_history(scope: str) -> SlicedHistory:
        return SlicedHistory.of(
            rows,
            partition_keys[scope],
            "ts",
            {f"{scope}_n": "1", f"{scope}_sum": "rating"},
        )

    def build_effect_sql(scope: str, residual_sum: str) -> str:
        return f"nvl(try_divide({residual_sum}, {scope}_n + {double_literal(lam)}), 0) AS {scope}_effect"

    global_history, movie_history = map_concurrently(
        rows.sparkSession, build_rating_history, partition_keys
    )
    mu = "try_divide(all_sum, all_n)"
    with_movie_effect = materialize(
        movie_history.add_to(global_history.add_to(rows)).selectExpr(
            *rows.columns,
            f"{mu} AS mu",
            "movie_n",
            build_effect_sql("movie", f"movie_sum - movie_n * {mu}"),
        )
    )
    user_sums = {"user_n": "1", "user_sum": "rating - mu - movie_effect"}
    user_history = SlicedHistory.of(with_movie_effect, ["user_id"], "ts", user_sums)
    return user_history.add_to(with_movie_effect).selectExpr(
        *with_movie_effect.columns, "user_n", build_effect_sql("user", "user_sum")
    )
