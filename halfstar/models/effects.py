"""The additive rating model: the global mean plus one regularized effect per factor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.sql import double_literal
from halfstar.functions.stars import clamp_rating
from halfstar.models.grid import FACTORS, EffectGrid
from halfstar.models.variants import ModelVariant
from halfstar.operators.features import (
    select_movie_features,
    with_review_delay,
    drop_features,
)
from halfstar.operators.joins import lookup, join_lookup_tables
from halfstar.sizes import fits_broadcast
from halfstar.sources.versioned import Version, VersionedFolder

# Default regularization strength: the midpoint of the tuning grid.
DEFAULT_LAM = 5.0


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive model. ``tables[factor]`` has the columns ``<factor>, n, effect``.

    Null is treated as a regular factor level: it has an effect if it appears in the training data.
    """

    mu: float | None
    lam: float
    n: int
    tables: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        factors: Sequence[str] = FACTORS,
        lam: float = DEFAULT_LAM,
        *,
        movies: DataFrame | None = None,
        mu: float | None = None,
    ) -> EffectsModel:
        """Fit the factors sequentially, each on the residuals of the previous ones.

        ``lam`` shrinks the effects of rare levels toward zero, like adding ``lam`` ratings with zero
        residual. Factor columns are read from ``ratings``, unless ``movies`` is given to supply the
        movie features. If given, ``mu`` overrides the training mean.
        """
        variant = ModelVariant(lam)
        grid = EffectGrid.fit(ratings, [variant], factors, movies=movies, mu=mu)
        tables = {factor: grid.table(factor, variant) for factor in factors}
        return cls(grid.mu(variant), lam, grid.training_size(variant), tables)

    def first(self, n_factors: int) -> EffectsModel:
        """Return the model of the first ``n_factors`` without refitting; 0 keeps only the mean."""
        return replace(self, tables=dict(list(self.tables.items())[:n_factors]))

    def explain(self, rows: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add the ``<factor>_effect`` columns and ``pred``; both are null for an unseen level."""
        effect_tables = {
            factor: table.selectExpr(factor, f"effect AS {factor}_effect")
            for factor, table in self.tables.items()
        }
        enriched = rows
        if movies is not None:
            # Run shuffle joins on the rows' own keys first, before movie features widen the rows.
            enriched = drop_features(rows)
            for key in enriched.drop("movie_id").columns:
                if key in effect_tables and not fits_broadcast(effect_tables[key]):
                    enriched = lookup(enriched, key, effect_tables.pop(key), probe=rows)
            # Join the catalogue and the movie effects together so they share any shuffle.
            movie_effects = (
                [effect_tables.pop("movie_id")] if "movie_id" in effect_tables else []
            )
            movie_tables = sorted(
                [select_movie_features(movies), *movie_effects], key=fits_broadcast
            )
            enriched = with_review_delay(
                lookup(enriched, "movie_id", *movie_tables, probe=rows)
            )
        return join_lookup_tables(enriched, effect_tables, probe=rows).select(
            *rows.columns, *self._effect_columns, expr(f"{self._sum('{}')} AS pred")
        )

    def predict(self, rows: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add an unclamped ``pred``, which is null if any factor level was unseen in training."""
        return self.explain(rows, movies).drop(*self._effect_columns)

    def predict_with_fallback(
        self, rows: DataFrame, movies: DataFrame | None = None
    ) -> DataFrame:
        """Add ``n_unseen`` and a ``pred`` clamped to the rating scale, with unseen effects as zero."""
        n_unseen_sql = " + ".join(
            ["0", *(f"int({name} IS NULL)" for name in self._effect_columns)]
        )
        return self.explain(rows, movies).select(
            *rows.columns,
            expr(f"{n_unseen_sql} AS n_unseen"),
            clamp_rating(expr(self._sum("coalesce({}, 0D)"))).alias("pred"),
        )

    def levels(self, factors: Sequence[str] | None = None) -> DataFrame:
        """Return ``factor, level, n, effect`` for the given factors (all by default)."""
        return reduce(
            DataFrame.union,
            (
                self.tables[factor].selectExpr(
                    f"'{factor}' AS factor", f"string({factor}) AS level", "n", "effect"
                )
                for factor in factors or self.tables
            ),
        )

    def parameters(self) -> DataFrame:
        """Return all factor levels, plus a row for the global mean with the factor 'mu'."""
        levels = self.levels()
        mean_row = levels.sparkSession.sql(
            f"SELECT 'mu', NULL, {self.n}L, {double_literal(self.mu)}"
        )
        return levels.union(mean_row)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically replace the model stored in ``folder``."""
        with VersionedFolder(spark, folder).new_version() as version:
            self.write_to(version)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EffectsModel:
        return cls.read_from(VersionedFolder(spark, folder).current())

    def write_to(self, version: Version) -> None:
        version.write_all(self.tables)
        version.facts.update(
            mu=self.mu, lam=self.lam, n=self.n, factors=list(self.tables)
        )

    @classmethod
    def read_from(cls, version: Version) -> EffectsModel:
        metadata = version.facts
        tables = {factor: version.table(factor) for factor in metadata["factors"]}
        return cls(metadata["mu"], metadata["lam"], metadata["n"], tables)

    @property
    def _effect_columns(self) -> list[str]:
        return [f"{factor}_effect" for factor in self.tables]

    def _sum(self, term: str) -> str:
        return " + ".join(
            [double_literal(self.mu), *map(term.format, self._effect_columns)]
        )
