"""Hyperparameter tuning for the regularization strength, lambda."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from halfstar.functions.sql import double_literal
from halfstar.models.grid import (
    HOLDOUT_FILTER,
    TRAIN_FILTER,
    EffectGrid,
    union_as_folds,
)
from halfstar.models.metrics import select_by_position_sql, compare_predictions
from halfstar.models.variants import ModelVariant
from halfstar.operators.moments import drop_null_ratings
from halfstar.runtime import keeps_only_result, materialize, step

# Lambda is searched in steps of 0.05, represented as integers to avoid floating-point error.
STEPS_PER_UNIT = 20
GRID_STEPS = range(4 * STEPS_PER_UNIT, 6 * STEPS_PER_UNIT + 1)
LAMBDA_GRID = tuple(step / STEPS_PER_UNIT for step in GRID_STEPS)

# Initial candidates in addition to the grid. The first and last values are the search bounds.
SEARCH_PROBES = (0, 1, 2, 3, 8, 12, 20, 40, 100)
STEPS_PER_REFINEMENT = 40

NUM_FOLDS = 5
CV_LAMBDAS = (4.0, 4.5, 5.0, 5.5, 6.0)


@keeps_only_result
def lambda_sweep(
    train: DataFrame,
    test: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Compute the tuning curve ``position, lam, n_scored, rmse, is_best`` for the full model."""
    with EffectGrid.fitting(
        union_as_folds(train, test, movies=movies), movies=movies
    ) as fit:
        return materialize(_evaluate_lambdas(fit, lambdas))


def _evaluate_lambdas(
    fit: Callable[..., EffectGrid], lambdas: Sequence[float]
) -> DataFrame:
    grid = fit([ModelVariant(lam, folds=TRAIN_FILTER) for lam in lambdas])
    predictions = [grid.prediction(variant) for variant in grid.variants]
    errors = compare_predictions(
        grid.own_rows(HOLDOUT_FILTER), predictions, predictions[:1] * len(predictions)
    )
    return tuning_curve(errors, lambdas)


def tuning_curve(errors: DataFrame, lambdas: Sequence[float]) -> DataFrame:
    """Add ``lam`` to ``compare_predictions`` output and flag the first row with the lowest RMSE."""
    rank_sql = "row_number() OVER (ORDER BY rmse NULLS LAST, position)"
    return errors.selectExpr(
        "position",
        f"{select_by_position_sql([double_literal(lam) for lam in lambdas])} AS lam",
        "n_scored",
        "rmse",
        f"rmse IS NOT NULL AND {rank_sql} = 1 AS is_best",
    )


def search_best_lambda(
    train: DataFrame, test: DataFrame, *, movies: DataFrame | None = None
) -> DataFrame:
    """Return one ``lam, n_scored, rmse`` row: a local minimum no worse than any fixed grid value.

    The first sweep covers the grid and a few candidates far outside it. Each later sweep refines
    the intervals on both sides of the current best value, until both of its neighbours have been
    evaluated.
    """
    results: dict[int, Row] = {}
    steps = sorted({*GRID_STEPS, *(probe * STEPS_PER_UNIT for probe in SEARCH_PROBES)})
    with EffectGrid.fitting(
        union_as_folds(train, test, movies=movies), movies=movies
    ) as fit:
        while steps:
            with step(train.sparkSession):
                for row in _evaluate_lambdas(
                    fit, [n / STEPS_PER_UNIT for n in steps]
                ).collect():
                    results[steps[row.position]] = row
            best_step = min(results, key=lambda n: (results[n].rmse or 0.0, n))
            steps = (
                _get_refinement_steps(best_step, sorted(results))
                if results[best_step].n_scored
                else []
            )
    lam = results[best_step].lam
    n_scored = results[best_step].n_scored
    rmse = results[best_step].rmse
    return train.sparkSession.sql(
        f"SELECT {double_literal(lam)} AS lam, {n_scored}L AS n_scored, {double_literal(rmse)} AS rmse"
    )


@keeps_only_result
def cross_validate(
    ratings: DataFrame,
    lambdas: Sequence[float] = CV_LAMBDAS,
    folds: int = NUM_FOLDS,
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Run k-fold cross-validation and return ``fold, lam, n_scored, rmse``.

    Folds are assigned by ``ts`` modulo ``folds``, so duplicate rows never leak across folds.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    rows = drop_null_ratings(ratings).withColumn(
        "fold", expr(f"int(coalesce(pmod(ts, {folds}), 0))")
    )
    variants = {
        (fold, lam): ModelVariant(lam, folds=f"fold != {fold}")
        for fold in range(folds)
        for lam in lambdas
    }
    with EffectGrid.fitting(rows, movies=movies) as fit:
        grid = fit(variants.values())

        def build_holdout_sql(fold: int, lam: float) -> str:
            return f"IF(fold = {fold}, {grid.prediction(variants[fold, lam])}, NULL)"

        predictions = [build_holdout_sql(fold, lam) for fold, lam in variants]
        count_proxies = [build_holdout_sql(fold, lambdas[0]) for fold, _ in variants]
        errors = materialize(
            compare_predictions(grid.own_rows(), predictions, count_proxies)
        )
    return errors.selectExpr(
        f"{select_by_position_sql([str(fold) for fold, _ in variants])} AS fold",
        f"{select_by_position_sql([double_literal(lam) for _, lam in variants])} AS lam",
        "n_scored",
        "rmse",
    )


def _get_refinement_steps(best_step: int, evaluated_steps: Sequence[int]) -> list[int]:
    """Return evenly spaced steps between the nearest evaluated neighbours of ``best_step``."""
    index = evaluated_steps.index(best_step)
    low = evaluated_steps[max(index - 1, 0)]
    high = evaluated_steps[min(index + 1, len(evaluated_steps) - 1)]
    candidates = [step for step in range(low + 1, high) if step != best_step]
    return candidates[:: len(candidates) // (STEPS_PER_REFINEMENT + 1) + 1]
