"""Solve the normal equations of a ridge regression, with one unknown per DataFrame row."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.sql import double_literal
from halfstar.runtime import make_iteration_materializer

MAX_ITERATIONS = 1000

_STATE_COLUMNS = ("n", "effect", "residual", "direction")


def solve_ridge(
    unknowns: DataFrame,
    key: str,
    coupling: Callable[[DataFrame], DataFrame],
    lam: float,
    tolerance: float,
) -> DataFrame:
    """Solve ``(n + lam) * effect + coupling(effects) = target`` for the effect of every key.

    ``unknowns`` has the columns ``key, n, target``. ``coupling`` is a linear operator that maps one
    ``key, value`` row per key to any number of such rows, which are summed by key. The resulting
    system must be symmetric positive definite. The preconditioned conjugate gradient method applies
    the operator once per iteration, and stops when solving any single equation would change its
    effect by at most ``tolerance``.
    """
    jacobi_step = f"residual / (n + {double_literal(lam)})"
    state = unknowns.selectExpr(
        key, "n", "0D AS effect", "target AS residual", "0D AS direction"
    )
    materialize_state = make_iteration_materializer(unknowns.sparkSession)
    prev_norm_sq = None
    for _ in range(MAX_ITERATIONS):
        norm_sq, max_step = state.selectExpr(
            f"sum(residual * {jacobi_step})", f"max(abs({jacobi_step}))"
        ).first()
        if max_step is None or max_step <= tolerance:
            return state.select(key, "n", "effect")

        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        state = state.withColumn(
            "direction", expr(f"{jacobi_step} + {double_literal(beta)} * direction")
        )
        diagonal_terms = state.selectExpr(
            "*", f"(n + {double_literal(lam)}) * direction AS value"
        )
        coupling_terms = coupling(state.selectExpr(key, "direction AS value"))
        state = materialize_state(
            diagonal_terms.unionByName(coupling_terms, allowMissingColumns=True)
            .groupBy(key)
            .agg(
                *(
                    expr(f"sum({column}) AS {column}")
                    for column in (*_STATE_COLUMNS, "value")
                )
            )
        )

        step_size = double_literal(
            norm_sq / state.selectExpr("sum(direction * value)").first()[0]
        )
        state = state.selectExpr(
            key,
            "n",
            f"effect + {step_size} * direction AS effect",
            f"residual - {step_size} * value AS residual",
            "direction",
        )
        prev_norm_sq = norm_sq
    raise RuntimeError(f"the effects did not settle within {MAX_ITERATIONS} iterations")
