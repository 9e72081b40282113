"""Fit movie and user effects jointly, so the result does not depend on the fitting order."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.models.effects import DEFAULT_LAM, EffectsModel
from halfstar.models.matrix import RatingMatrix
from halfstar.models.matrix_tasks import Sums
from halfstar.models.solver import solve_ridge
from halfstar.operators.moments import drop_null_ratings
from halfstar.runtime import keeping_step, materialize

TOLERANCE = 0.0005


def fit_converged(
    ratings: DataFrame, lam: float = DEFAULT_LAM, tolerance: float = TOLERANCE
) -> EffectsModel:
    """Minimise the squared error plus an L2 penalty of ``lam`` on the effects, with the mean fixed.

    Given the movie effects, the optimal user effects can be computed in one pass, so the solver
    iterates only on the movie effects. At convergence, refitting any effect with the others held
    fixed would change it by at most ``tolerance``.
    """
    if not lam > 0:
        raise ValueError("lam must be positive for the minimum to be unique")
    with keeping_step(ratings.sparkSession) as keep_result, RatingMatrix.of(
        drop_null_ratings(ratings)
    ) as matrix:
        return _fit(matrix, lam, tolerance, keep_result)


def _fit(
    matrix: RatingMatrix,
    lam: float,
    tolerance: float,
    keep_result: Callable[[DataFrame], DataFrame],
) -> EffectsModel:
    mu = matrix.mu

    def compute_residuals(n, total, value=(0,)) -> list:
        """Return the rating count and the residual after the mean and the other factor's effect."""
        return [n, total - n * (mu + value[0])]

    def compute_effect(sums) -> list:
        return [sums[1] / (sums[0] + lam)]

    # The system's right-hand side is each movie's residual sum after removing the user biases.
    user_biases = matrix.relay("user_id", Sums(compute_residuals, compute_effect))
    movie_targets = matrix.table("movie_id", Sums(compute_residuals), value=user_biases)
    movie_targets = movie_targets.selectExpr(
        "movie_id", "bigint(values[0]) AS n", "values[1] AS target"
    )

    def apply_user_coupling(movie_values: DataFrame) -> DataFrame:
        """Propagate movie values through the user effects and back to the movies.

        Increasing a movie's effect decreases its raters' effects, affecting every movie they rated.
        """
        movie_messages = matrix.messages(movie_values, "movie_id", "array(value)")
        user_delta_agg = Sums(
            lambda n, total, value: [n, -n * value[0]], compute_effect
        )
        user_deltas = matrix.relay("user_id", user_delta_agg, value=movie_messages)
        coupling_terms = matrix.table(
            "movie_id", Sums(lambda n, total, value: n * value), value=user_deltas
        )
        return coupling_terms.selectExpr("movie_id", "values[0] AS value")

    movie_effects = keep_result(
        solve_ridge(
            materialize(movie_targets), "movie_id", apply_user_coupling, lam, tolerance
        )
    )
    effect_messages = matrix.messages(movie_effects, "movie_id", "array(effect)")
    user_effect_agg = Sums(
        compute_residuals, lambda sums: [sums[0], *compute_effect(sums)]
    )
    user_effects = matrix.table("user_id", user_effect_agg, value=effect_messages)
    user_effects = keep_result(
        user_effects.selectExpr(
            "user_id", "bigint(values[0]) AS n", "values[1] AS effect"
        )
    )
    return EffectsModel(
        mu, lam, matrix.n, {"movie_id": movie_effects, "user_id": user_effects}
    )
