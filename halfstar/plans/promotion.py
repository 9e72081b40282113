"""Promote a retrained model only if it outperforms the current model on unseen ratings."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import double_literal
from halfstar.models.effects import EffectsModel
from halfstar.operators.joins import anti_join_on_shared_columns
from halfstar.operators.merge import RATING_KEY_COLUMNS, USABLE_RATING_CONDITION
from halfstar.runtime import (
    COMPACT_PARQUET_OPTIONS,
    map_concurrently,
    materialize,
    session_setting,
    step,
)
from halfstar.sources.versioned import Version, VersionedFolder, write_versioned_table

# Name of the catalogue table saved with each model.
CATALOGUE_TABLE = "movies"

# RMSE improvements below this threshold are treated as floating-point noise.
MIN_IMPROVEMENT = 1e-9

_materialize_compact = partial(materialize, **COMPACT_PARQUET_OPTIONS)


class TrainingData(NamedTuple):
    ratings: DataFrame
    movies: DataFrame


def promote_best_model(
    current: TrainingData, retrained: TrainingData, test_df: DataFrame, folder: str
) -> DataFrame:
    """Fit a model on each of two datasets, save both, and promote the better one.

    The models are compared on the test ratings that both can score, excluding user-movie pairs in
    the retrained model's training data. The better model and its catalogue are published to
    ``<folder>/live`` atomically, so an interrupted run leaves the previous model in place.

    Returns:
        The stored comparison: ``model, n_train, n_scored, n_common, rmse, is_live``.
    """
    spark = test_df.sparkSession
    test_df = test_df.filter(USABLE_RATING_CONDITION)
    with step(spark):
        leaked_pairs_df = _find_common_pairs(retrained.ratings, test_df)
        retrained = TrainingData(
            *map_concurrently(spark, _materialize_compact, retrained)
        )
        datasets = {"current": current, "retrained": retrained}

        def fit_and_save(name: str) -> Version:
            ratings, movies = datasets[name]
            return _save_model(
                EffectsModel.fit(ratings, movies=movies), movies, f"{folder}/{name}"
            )

        versions = dict(zip(datasets, map_concurrently(spark, fit_and_save, datasets)))

        def add_predictions(df: DataFrame, name: str) -> DataFrame:
            model, movies = _load_model(versions[name])
            return model.predict(df, movies).withColumnRenamed("pred", name)

        predictions_df = _materialize_compact(
            add_predictions(
                anti_join_on_shared_columns(test_df, leaked_pairs_df), "current"
            )
        )
        predictions_df = add_predictions(predictions_df, "retrained")
        training_sizes = {
            name: version.facts["n"] for name, version in versions.items()
        }
        comparison_df = write_versioned_table(
            _compare_models(predictions_df, training_sizes),
            f"{folder}/comparison",
            "comparison",
        )
    _save_model(
        *_load_model(versions[comparison_df.filter("is_live").first().model]),
        f"{folder}/live",
    )
    return comparison_df


def load_live_model(spark: SparkSession, folder: str) -> tuple[EffectsModel, DataFrame]:
    """Load the live model and its catalogue for use in scoring jobs."""
    return _load_model(VersionedFolder(spark, f"{folder}/live").current())


def _find_common_pairs(ratings: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the user-movie pairs in both inputs. Ratings bucketed by that key are not shuffled."""
    test_pairs_df = _materialize_compact(
        test_df.select(*RATING_KEY_COLUMNS).distinct()
    ).hint("merge")
    # The null filters that Spark infers from a join would stop it from using a union's bucketing.
    with session_setting(
        test_df.sparkSession, "spark.sql.constraintPropagation.enabled", "false"
    ):
        return _materialize_compact(
            ratings.select(*RATING_KEY_COLUMNS)
            .distinct()
            .join(test_pairs_df, list(RATING_KEY_COLUMNS))
        )


def _compare_models(
    predictions_df: DataFrame, training_sizes: dict[str, int]
) -> DataFrame:
    """Return one row of test metrics per model from the ``current`` and ``retrained`` predictions."""
    scored_by_both = "current + retrained IS NOT NULL"
    retrained_is_better = (
        f"((retrained < current - {double_literal(MIN_IMPROVEMENT)}) IS TRUE)"
    )
    aggregates = [f"count_if({scored_by_both}) AS n"]
    stack_rows = []
    for name, size in training_sizes.items():
        rmse_sql = f"sqrt(avg(pow(rating - {name}, 2)) FILTER (WHERE {scored_by_both}))"
        aggregates += [f"count({name}) AS n_{name}", f"{rmse_sql} AS {name}"]
        stack_rows.append(
            f"'{name}', {size}L, n_{name}, n, {name}, {retrained_is_better} = {name == 'retrained'}"
        )
    columns = "model, n_train, n_scored, n_common, rmse, is_live"
    return predictions_df.selectExpr(*aggregates).selectExpr(
        f"stack(2, {', '.join(stack_rows)}) AS ({columns})"
    )


def _save_model(model: EffectsModel, movies: DataFrame, folder: str) -> Version:
    with VersionedFolder(movies.sparkSession, folder).new_version() as version:
        model.write_to(version)
        version.write(CATALOGUE_TABLE, movies)
    return version


def _load_model(version: Version) -> tuple[EffectsModel, DataFrame]:
    return EffectsModel.read_from(version), version.table(CATALOGUE_TABLE)
