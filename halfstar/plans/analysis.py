"""End-to-end analysis pipeline, from raw input files to a tuned model and its holdout error::

    interactions
    holdout
    splits -> report
           -> leaderboard -> model -> evaluation

Each stage writes its tables to a versioned folder named after it, and records its input files and
settings. A stage is skipped if its stored output is complete and up to date. Restarting an
interrupted analysis therefore resumes it, and a change reruns only the stages that depend on it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from halfstar import __version__
from halfstar.functions.dates import nearest_day, years_since
from halfstar.functions.sql import double_literal
from halfstar.functions.text import release_year, trimmed
from halfstar.models.effects import EffectsModel
from halfstar.models.leaderboard import compare_models
from halfstar.models.tuning import LAMBDA_GRID
from halfstar.operators import split
from halfstar.operators.features import ROUNDING_FUNCTIONS, Rounding
from halfstar.operators.moments import drop_null_ratings
from halfstar.plans.ingest import read_interactions
from halfstar.plans.report import write_report
from halfstar.runtime import (
    map_concurrently,
    materialize_with_metrics,
    observe_metrics,
    step,
)
from halfstar.sources.paths import SharedPath
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.versioned import Version, VersionedFolder

SPLIT_NAMES = ("train", "valid", "holdout")

# Stage name -> (parent stage whose inputs and settings it inherits, additional settings).
_STAGES = {
    "interactions": (None, ()),
    "holdout": ("interactions", ("seed", "holdout_share")),
    "splits": ("holdout", ("validation_share", "holdout_rounding")),
    "report": ("splits", ()),
    "leaderboard": ("splits", ("lambdas",)),
    "model": ("leaderboard", ("refit_mean",)),
    "evaluation": ("model", ()),
}


@dataclass(frozen=True)
class Settings:
    """Configuration for an analysis run.

    By default, review dates are rounded to the week in the holdout and to the day elsewhere, and
    the final model reuses the training set mean. Set ``holdout_rounding="day"`` and
    ``refit_mean=True`` to treat all rows consistently instead.
    """

    seed: int = split.DEFAULT_SEED
    holdout_share: float = split.TEST_FRACTION
    validation_share: float = split.TEST_FRACTION
    holdout_rounding: Rounding = "week"
    lambdas: tuple[float, ...] = LAMBDA_GRID
    refit_mean: bool = False


class RatingsChecksum(NamedTuple):
    """Row count and checksum of a set of ratings. Both are additive across disjoint subsets."""

    size: int
    checksum: int

    @staticmethod
    def sql(condition: str = "true") -> tuple[str, str]:
        """Return SQL aggregates for the count and checksum of the rows matching ``condition``."""
        checksum = f"pmod(hash({', '.join(RATING_COLUMNS)}), 65536)"
        return f"count_if({condition})", f"nvl(sum(IF({condition}, {checksum}, 0)), 0)"


class Analysis:
    """Exposes each stage as a lazy property that runs its dependencies and returns its output.

    ``interactions`` and ``holdout`` each contain a full copy of the data, so they are written only
    on request. ``splits`` depends on neither: it builds all three sets from the input files.
    """

    def __init__(
        self,
        spark: SparkSession,
        rating_files: str,
        movie_files: str,
        output: str,
        settings: Settings = Settings(),
    ):
        self._spark = spark
        self._files = {"rating": rating_files, "movie": movie_files}
        paths = [SharedPath(spark, path) for path in self._files.values()]
        self._stamps = dict(
            zip(self._files, map_concurrently(spark, SharedPath.stamp, paths))
        )
        for dataset, fingerprint in self._stamps.items():
            if fingerprint is None:
                raise FileNotFoundError(
                    f"there are no {dataset} files at {self._files[dataset]}"
                )
        self._output = output
        self._settings = settings
        self._holdout_draw = split.HashSampler(
            "holdout", settings.holdout_share, settings.seed
        )
        self._validation_draw = split.HashSampler(
            "tune", settings.validation_share, settings.seed
        )

    def run(self) -> Version:
        """Bring every stage up to date, and return the evaluation."""

        def run_stages(stages: list[str]) -> list[Version]:
            return [getattr(self, stage) for stage in stages]

        run_stages(["interactions", "holdout", "splits"])
        map_concurrently(
            self._spark,
            run_stages,
            [["leaderboard", "model", "evaluation"], ["report"]],
        )
        return self.evaluation

    @cached_property
    def interactions(self) -> Version:
        """Table ``interactions``: every rating joined with its movie's title and genres."""

        def build(version: Version) -> None:
            version.write(
                "interactions", read_interactions(self._spark, *self._files.values())
            )

        return self._stage("interactions", build)

    @cached_property
    def holdout(self) -> Version:
        """Tables ``dev`` and ``holdout``; every holdout user and movie also appears in dev."""

        def build(version: Version) -> None:
            keyed_df, checksum = self._ticketed_rows(self._holdout_draw)
            assigned_df = split.assign_holdout(
                keyed_df, self._holdout_draw, checksum.size
            )
            write_verified_splits(assigned_df, ("dev", "holdout"), checksum, version)

        return self._stage("holdout", build)

    @cached_property
    def splits(self) -> Version:
        """Tables ``train``, ``valid`` and ``holdout``: all non-null ratings with their features."""
        holdout_sampler = self._holdout_draw
        validation_sampler = self._validation_draw
        holdout_date = ROUNDING_FUNCTIONS[self._settings.holdout_rounding]()
        review_date = when(col("side") == "holdout", holdout_date).otherwise(
            nearest_day()
        )

        def build(version: Version) -> None:
            # Sampling breaks ties on the raw title, so keep the trimmed title in a separate column.
            derived_columns = trimmed("title").alias(
                "trimmed_title"
            ), release_year().alias("release_year")
            keyed_df, checksum = self._ticketed_rows(
                holdout_sampler, validation_sampler, derived=derived_columns
            )
            assigned_df = split.assign_holdout(keyed_df, holdout_sampler, checksum.size)
            assigned_df = split.with_validation(
                assigned_df,
                validation_sampler,
                int(checksum.size * (1 - holdout_sampler.share)),
            )
            features_df = assigned_df.withColumn("review_date", review_date).select(
                *RATING_COLUMNS,
                col("trimmed_title").alias("title"),
                "genres",
                "review_date",
                "release_year",
                years_since("release_year", "review_date").alias("review_delay"),
                "side",
            )
            write_verified_splits(features_df, SPLIT_NAMES, checksum, version)

        return self._stage("splits", build)

    @cached_property
    def report(self) -> Version:
        """The data profile and chart tables for the development set."""
        return self._stage(
            "report",
            lambda version: write_report(
                self._dev(), self.splits.table("holdout"), version
            ),
        )

    @cached_property
    def leaderboard(self) -> Version:
        """Tables ``tuning_curve`` and ``leaderboard``, scored on the validation set only."""

        def build(version: Version) -> None:
            train_df = self.splits.table("train")
            validation_df = self.splits.table("valid")
            result = compare_models(train_df, validation_df, self._settings.lambdas)
            version.write_all(
                {"tuning_curve": result.curve, "leaderboard": result.leaderboard}
            )
            version.facts.update(lam=result.lam, mu=result.mu)

        return self._stage("leaderboard", build)

    @cached_property
    def model(self) -> Version:
        """The model refitted on all of dev; ``EffectsModel.load`` reads this stage's folder."""

        def build(version: Version) -> None:
            tuned_params = self.leaderboard.facts
            fit = partial(EffectsModel.fit, self._dev(), lam=tuned_params["lam"])
            if self._settings.refit_mean:
                fit().write_to(version)
            else:
                # If the training set is empty, its mean is None and the final model's must be too.
                replace(fit(mu=tuned_params["mu"]), mu=tuned_params["mu"]).write_to(
                    version
                )

        return self._stage("model", build)

    @cached_property
    def evaluation(self) -> Version:
        """Tables ``predictions`` for the holdout and ``error``, a one-row metrics summary."""

        def build(version: Version) -> None:
            model = EffectsModel.read_from(self.model)
            predictions_df = model.predict(self.splits.table("holdout"))
            predictions_df, get_metrics = observe_metrics(
                predictions_df.select(*RATING_COLUMNS, "pred"),
                "count(*)",
                "count(pred)",
                "sqrt(avg(pow(rating - pred, 2)))",
            )
            version.write("predictions", predictions_df)
            n_holdout, n_scored, rmse = get_metrics()
            metrics_df = self._spark.range(1, numPartitions=1).selectExpr(
                f"{double_literal(model.lam)} AS lam",
                f"{double_literal(model.mu)} AS mu",
                f"{model.n}L AS n_dev",
                f"{n_holdout}L AS n_holdout",
                f"{n_scored}L AS n_scored",
                f"{double_literal(rmse)} AS rmse",
            )
            version.write("error", metrics_df)

        return self._stage("evaluation", build)

    def _ticketed_rows(
        self, *samplers: split.HashSampler, derived: Sequence[Column] = ()
    ) -> tuple[DataFrame, RatingsChecksum]:
        """Return the rated interactions with their sample keys, and their checksum.

        The rows are materialized because sampling scans them repeatedly.
        """
        interactions_df = drop_null_ratings(
            read_interactions(self._spark, *self._files.values(), *derived)
        )
        interactions_df = interactions_df.select(
            "*", *(sampler.ticket for sampler in samplers)
        )
        materialized_df, metrics = materialize_with_metrics(
            interactions_df, *RatingsChecksum.sql()
        )
        return materialized_df, RatingsChecksum(*metrics)

    def _dev(self) -> DataFrame:
        return self.splits.table("train").union(self.splits.table("valid"))

    def _stage(self, name: str, build: Callable[[Version], None]) -> Version:
        with step(self._spark):
            return self._folder(name).made_from(self._recipe(name), build)

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._output}/{name}")

    def _recipe(self, name: str) -> dict[str, Any]:
        parent, setting_names = _STAGES[name]
        inherited = (
            self._recipe(parent) if parent else {**self._stamps, "version": __version__}
        )
        return {
            **inherited,
            **{key: getattr(self._settings, key) for key in setting_names},
        }


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the splits into one DataFrame, with each row's split name in ``side``."""
    labelled_dfs = (df.withColumn("side", lit(name)) for name, df in splits.items())
    return reduce(DataFrame.unionByName, labelled_dfs)


def write_verified_splits(
    df: DataFrame,
    split_names: Sequence[str],
    expected: RatingsChecksum,
    version: Version,
) -> None:
    """Write one table per ``side`` and verify by checksum that no rows were lost or duplicated."""
    aggregates = [
        sql for name in split_names for sql in RatingsChecksum.sql(f"side = '{name}'")
    ]
    df, get_metrics = observe_metrics(df, *aggregates)
    version.write_apart(df, "side", split_names)
    checksums = [RatingsChecksum(*pair) for pair in batched(get_metrics(), 2)]
    if RatingsChecksum(*map(sum, zip(*checksums))) != expected:
        raise RuntimeError(
            f"the sets do not hold every rated row exactly once: {checksums}, {expected}"
        )
    version.facts["sizes"] = {
        name: checksum.size for name, checksum in zip(split_names, checksums)
    }
