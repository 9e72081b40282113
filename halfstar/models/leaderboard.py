"""Compare the unregularized nested models with the best regularized model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.functions.sql import double_literal
from halfstar.models.evaluation import nested_model_predictions
from halfstar.models.grid import (
    HOLDOUT_FILTER,
    TRAIN_FILTER,
    EffectGrid,
    union_as_folds,
)
from halfstar.models.metrics import compare_predictions
from halfstar.models.tuning import LAMBDA_GRID, tuning_curve
from halfstar.models.variants import ModelVariant
from halfstar.runtime import materialize_with_metrics

# Leaderboard row labels, in display order.
MODEL_NAMES = (
    "Naive Prediction (Average)",
    "+ Movie Effect",
    "+ User Effect",
    "+ Genre Combination Effect",
    "+ Release Year Effect",
    "+ Review Delay Effect",
    "+ Regularized",
)


@dataclass(frozen=True)
class ModelComparison:
    """The leaderboard, tuning curve, selected regularization strength and training mean."""

    leaderboard: DataFrame
    curve: DataFrame
    lam: float
    mu: float | None


def compare_models(
    train: DataFrame, valid: DataFrame, lambdas: Sequence[float] = LAMBDA_GRID
) -> ModelComparison:
    """Fit and score all models together. Both inputs must contain the five factor columns.

    Selects the lambda with the lowest RMSE, with ties going to the earliest. If no rows can be
    scored, the first lambda is selected.
    """
    unregularized, *regularized = (
        ModelVariant(lam, folds=TRAIN_FILTER) for lam in (0, *lambdas)
    )
    with EffectGrid.fitting(union_as_folds(train, valid)) as fit:
        grid = fit([*regularized, unregularized])
        sweep_preds = [grid.prediction(variant) for variant in regularized]
        nested_preds = nested_model_predictions(grid, unregularized)
        errors = compare_predictions(
            grid.own_rows(HOLDOUT_FILTER),
            sweep_preds + nested_preds,
            nested_preds[-1:] * len(sweep_preds) + nested_preds,
        )
        sweep_filter = f"position < {len(sweep_preds)}"
        errors, (best_index,) = materialize_with_metrics(
            errors, f"min(IF({sweep_filter}, struct(rmse, position), NULL)).position"
        )

    sweep_errors = errors.filter(sweep_filter).coalesce(1)
    names_sql = ", ".join(f"'{name}'" for name in MODEL_NAMES)
    step_sql = f"IF(position = {best_index}, {len(MODEL_NAMES)}, position - {len(sweep_preds)} + 1)"
    leaderboard = errors.filter(
        f"position = {best_index} OR position >= {len(sweep_preds)}"
    ).selectExpr(
        f"{step_sql} AS step",
        f"elt({step_sql}, {names_sql}) AS model",
        f"IF(position = {best_index}, {double_literal(lambdas[best_index])}, 0D) AS lam",
        "rmse",
        "n_scored",
    )
    return ModelComparison(
        leaderboard.sortWithinPartitions("step"),
        tuning_curve(sweep_errors, lambdas).sortWithinPartitions("position"),
        lambdas[best_index],
        grid.mu(unregularized),
    )
