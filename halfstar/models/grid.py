"""Fit many variants of the additive model in the same three passes over the ratings.

The model predicts the mean rating plus one effect per factor. Effects are fitted sequentially,
each on the residuals of the earlier ones, and are never refitted::

    effect(level) = sum(rating - mu - earlier effects) / (n + lam)

1. The first factor needs only a count and a sum per level, regardless of the regularization.
2. The second factor sums the residuals of all variants in one aggregation.
3. The remaining factors are coarse (low-cardinality). Residuals are summed per *cell*, a combination
   of their levels, and their effects are fitted from the cells without rescanning the ratings.

A tuning grid, ablation or cross-validation therefore shuffles no more rows than a single fit.

Large inputs are first partitioned into ``BlockedRows`` by the second factor. This shuffle runs once
for any number of fits, before joins widen the rows. That factor's effects are then computed and
stored co-located with its ratings, and the other tables are replicated to the blocks. The third
factor gets a separate pass, which keeps the number of cells small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    try_subtract,
)

from halfstar.functions.dates import review_year
from halfstar.functions.sql import double_literal
from halfstar.models.variants import VariantLayout, ModelVariant, VariantSql
from halfstar.operators.blocks import BLOCK_COL, HOLDERS_COL, BlockedRows
from halfstar.operators.features import (
    select_movie_features,
    with_review_delay,
    drop_features,
)
from halfstar.operators.joins import keyed_by, lookup, join_lookup_tables
from halfstar.operators.moments import drop_null_ratings
from halfstar.runtime import (
    keeping_step,
    materialize,
    materialize_with_metrics,
    session_setting,
)
from halfstar.sizes import fits_broadcast

# The factors of the full model, in fitting order. 'genres' is the full, unsplit string.
FACTORS = ("movie_id", "user_id", "genres", "release_year", "review_delay")
MOVIE_USER_FACTORS = FACTORS[:2]

# At this row count and above, each task sees few ratings per user, so they are co-located first.
MANY_RATINGS = 2_000_000

# Up to this many cells, fitting in a single task is faster than shuffling once per factor.
FEW_CELLS = 50_000

# Filters that select the first and second table passed to ``union_as_folds``.
TRAIN_FILTER = "fold = 0"
HOLDOUT_FILTER = "fold = 1"


def union_as_folds(*tables: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Union rating tables for the full model, setting ``fold`` to each source table's index."""
    fold_tables = (
        _select_fit_columns(table, FACTORS, movies).withColumn("fold", lit(fold))
        for fold, table in enumerate(tables)
    )
    return reduce(DataFrame.unionByName, fold_tables)


class EffectGrid:
    """The fitted effects of several model variants. Create one with ``fit`` or ``fitting``.

    ``with_effects`` joins rows to all effect tables once. ``count``, ``effect`` and ``prediction``
    then return SQL expressions over the joined rows for any variant.
    """

    def __init__(
        self,
        rows: DataFrame,
        layout: VariantLayout,
        factors: Sequence[str],
        holds_traits: bool,
    ):
        self.variants = layout.variants
        self.factors = tuple(factors)
        self._rows = rows
        self._layout = layout
        self._holds_traits = holds_traits
        self._tables: dict[str, DataFrame] = {}
        # When set, the rows are already joined to the tables of the first three factors.
        self._blocks: BlockedRows | None = None
        self._sizes: list[int] = []
        self._means: list[float | None] = []
        # Store the first factor as a count and a sum when that is narrower than per-variant effects.
        self._first_as_totals = len(layout.variants) > 2 * len(layout.training_sets)

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        variants: Iterable[ModelVariant],
        factors: Sequence[str] = FACTORS,
        *,
        movies: DataFrame | None = None,
        mu: float | None = None,
    ) -> EffectGrid:
        """Fit on the non-null ratings, centered on ``mu`` if given, otherwise on the training mean.

        Factor columns are read from ``ratings``, unless ``movies`` is given to supply the movie
        features. These are then denormalized into the movie factor's table, so ``movie_id`` must
        be the first factor.
        """
        with cls.fitting(ratings, factors, movies=movies) as fit:
            grid = fit(variants, mu)
            if grid._blocks is not None:
                grid._tables[factors[1]] = materialize(grid._tables[factors[1]])
        grid._rows, grid._blocks = drop_null_ratings(ratings), None
        return grid

    @classmethod
    @contextmanager
    def fitting(
        cls,
        ratings: DataFrame,
        factors: Sequence[str] = FACTORS,
        *,
        movies: DataFrame | None = None,
    ) -> Iterator[Callable[..., EffectGrid]]:
        """Yield ``fit(variants, mu=None)``, for fits that are evaluated on folds of ``ratings``.

        Finish using each grid before fitting the next, and materialize results inside the context.
        """
        if not factors or not all(factor.isidentifier() for factor in factors):
            raise ValueError(
                f"factors must be one or more plain column names, not {factors}"
            )
        if movies is not None and factors[0] != "movie_id":
            raise ValueError(
                "a fit that looks movies up must start with the factor 'movie_id'"
            )
        rows = _select_fit_columns(drop_null_ratings(ratings), factors, movies)
        has_second_factor = len(factors) > 1 and factors[1] in rows.columns
        use_blocks = has_second_factor and rows.count() >= MANY_RATINGS
        if use_blocks and movies is not None:
            rows = rows.withColumn("review_year", review_year()).drop("ts")
        with (
            BlockedRows.of(rows, factors[1]) if use_blocks else nullcontext()
        ) as blocks:

            def fit(
                variants: Iterable[ModelVariant], mu: float | None = None
            ) -> EffectGrid:
                input_rows = blocks.rows if blocks else rows
                grid = cls(
                    input_rows,
                    VariantLayout(variants),
                    factors,
                    holds_traits=movies is not None,
                )
                grid._fit_first(input_rows, movies, mu)
                if blocks:
                    grid._fit_rest_in(blocks)
                elif len(factors) > 1:
                    grid._fit_rest(input_rows)
                return grid

            yield fit

    def mu(self, variant: ModelVariant) -> float | None:
        return self._means[self._layout.set_number(variant)]

    def training_size(self, variant: ModelVariant) -> int:
        return self._sizes[self._layout.set_number(variant)]

    def table(self, factor: str, variant: ModelVariant) -> DataFrame:
        """Return ``<factor>, n, effect`` for one variant."""
        count_sql = self.count(factor, variant)
        effect_sql = self.effect(factor, variant)
        return self._tables[factor].selectExpr(
            factor, f"{count_sql} AS n", f"{effect_sql} AS effect"
        )

    def with_effects(self, rows: DataFrame) -> DataFrame:
        """Join rows that have the same columns as the fit input to every factor's effect table."""
        if self._holds_traits:
            rows = drop_features(rows)
        direct_tables = {
            name: table for name, table in self._tables.items() if name in rows.columns
        }
        joined = join_lookup_tables(rows, direct_tables, probe=rows)
        if self._holds_traits:
            joined = with_review_delay(joined)
        derived_tables = {
            name: table
            for name, table in self._tables.items()
            if name not in direct_tables
        }
        return join_lookup_tables(joined, derived_tables, probe=rows)

    def own_rows(self, folds: str = "true") -> DataFrame:
        """Return the input ratings that match the SQL predicate ``folds``, joined to their effects."""
        if self._blocks is None:
            return self.with_effects(self._rows.filter(folds))
        rows = self._rows.filter(folds)
        for factor, table in list(self._tables.items())[3:]:
            if fits_broadcast(table):
                rows = lookup(rows, factor, table)
            else:
                rows = self._blocks.lookup(
                    rows, factor, self._blocks.copies(table, factor, rows)
                )
        return rows

    def count(self, factor: str, variant: ModelVariant) -> str:
        """Return SQL for the number of training rows that share the row's factor level."""
        return self._layout.of_set(f"{factor}_n", variant)

    def effect(self, factor: str, variant: ModelVariant) -> str:
        """Return SQL for the effect of the row's factor level, which is null for an unseen level."""
        if factor == self.factors[0] and self._first_as_totals:
            centered_sum = self._layout.of_set(f"{factor}_excess", variant)
            return variant.shrunken_mean(
                factor, centered_sum, self.count(factor, variant)
            )
        return self._layout.of_variant(f"{factor}_effect", variant)

    def prediction(self, variant: ModelVariant, n_factors: int | None = None) -> str:
        """Return SQL for the mean plus the effects of the first ``n_factors`` (all by default)."""
        effects = [self.effect(factor, variant) for factor in self.factors[:n_factors]]
        return f"({' + '.join([double_literal(self.mu(variant)), *effects])})"

    def _first_totals(self, rows: DataFrame) -> DataFrame:
        """Count and sum the ratings per level of the first factor.

        For blocked rows, also collect the blocks that contain each level into ``HOLDERS_COL``.
        """
        first_factor = self.factors[0]
        layout = self._layout
        agg_builders = {f"{first_factor}_n": _row_count, "total": _rating_sum}
        agg_exprs = [
            expr(layout.per_set(sql)).alias(name) for name, sql in agg_builders.items()
        ]
        if BLOCK_COL not in rows.columns:
            return rows.groupBy(first_factor).agg(*agg_exprs)

        def merge_partial_sums(name: str) -> Column:
            return expr(
                layout.per_set(lambda v: f"sum({layout.of_set(name, v)})")
            ).alias(name)

        partial_sums = rows.groupBy(BLOCK_COL, first_factor).agg(*agg_exprs)
        return partial_sums.groupBy(first_factor).agg(
            *map(merge_partial_sums, agg_builders),
            collect_list(BLOCK_COL).alias(HOLDERS_COL),
        )

    def _fit_first(
        self, rows: DataFrame, movies: DataFrame | None, mu: float | None
    ) -> None:
        first_factor = self.factors[0]
        layout = self._layout
        totals = self._first_totals(rows)
        if movies is not None:
            totals = totals.join(select_movie_features(movies), first_factor, "left")

        training_sets = layout.training_sets
        size_exprs = [
            f"coalesce(sum({self.count(first_factor, variant)}), 0)"
            for variant in training_sets
        ]
        mean_exprs = [
            f"sum({layout.of_set('total', variant)}) / {n}"
            for variant, n in zip(training_sets, size_exprs)
        ]
        totals, metrics = materialize_with_metrics(totals, *size_exprs, *mean_exprs)
        self._sizes = list(metrics[: len(training_sets)])
        self._means = (
            list(metrics[len(training_sets) :])
            if mu is None
            else [mu] * len(training_sets)
        )

        def centered_sum_sql(variant: ModelVariant) -> str:
            expected_total = f"{self.count(first_factor, variant)} * {double_literal(self.mu(variant))}"
            return f"{layout.of_set('total', variant)} - {expected_total}"

        def effect_sql(variant: ModelVariant) -> str:
            return variant.shrunken_mean(
                first_factor,
                centered_sum_sql(variant),
                self.count(first_factor, variant),
            )

        if self._first_as_totals:
            fitted_expr = f"{layout.per_set(centered_sum_sql)} AS {first_factor}_excess"
        else:
            fitted_expr = f"{layout.per_variant(effect_sql)} AS {first_factor}_effect"
        self._tables[first_factor] = totals.selectExpr("*", fitted_expr).drop("total")

    def _fit_rest(self, rows: DataFrame) -> None:
        first_factor, second_factor, *coarse_factors = self.factors
        joined = self.with_effects(rows)
        if not coarse_factors:
            self._fit_second(joined)
        elif fits_broadcast(self._tables[first_factor]):
            self._fit_second(joined)
            self._fit_coarse(self.with_effects(rows))
        else:
            suffixes = ["n", "excess"] if self._first_as_totals else ["effect"]
            required_columns = [
                "rating",
                "fold",
                second_factor,
                *coarse_factors,
                *(f"{first_factor}_{suffix}" for suffix in suffixes),
            ]
            projected = joined.select(
                *(column for column in joined.columns if column in required_columns)
            )
            with keyed_by(
                projected,
                second_factor,
                probe=rows if second_factor in rows.columns else None,
            ) as keyed:
                self._fit_second(keyed.rows)
                self._fit_coarse(keyed.lookup(self._tables[second_factor]))

    def _fit_rest_in(self, blocks: BlockedRows) -> None:
        first_factor, second_factor, *coarse_factors = self.factors
        feature_columns = ["genres", "release_year"] if self._holds_traits else []
        replicas = blocks.listed_copies(
            self._tables[first_factor],
            first_factor,
            [*feature_columns, f"{first_factor}_n"],
        )
        self._tables[first_factor] = self._tables[first_factor].drop(HOLDERS_COL)
        rows = blocks.lookup(blocks.rows, first_factor, replicas)
        if self._holds_traits:
            rows = rows.withColumn(
                "review_delay", try_subtract("review_year", "release_year")
            )
        rows = blocks.lookup(rows, second_factor, self._fit_second_in(blocks, rows))
        if coarse_factors:
            third_factor = coarse_factors[0]
            partial_sums = blocks.sums(rows, third_factor, *self._row_sums())
            self._tables[third_factor] = materialize(
                self._effects(partial_sums, third_factor, *self._cell_sums([]))
            )
            rows = blocks.lookup(
                rows,
                third_factor,
                blocks.copies(self._tables[third_factor], third_factor, partial_sums),
            )
        if coarse_factors[1:]:
            self._fit_coarse(rows)
        self._rows, self._blocks = rows, blocks

    def _fit_second_in(self, blocks: BlockedRows, rows: DataFrame) -> DataFrame:
        """Fit the second factor's effects per block. Only the partial sums of hot keys are shuffled."""
        second_factor = self.factors[1]
        layout = self._layout

        def effect_sql(variant: ModelVariant) -> str:
            total = layout.of_variant("residual", variant)
            n = layout.of_set("n", variant)
            return variant.shrunken_mean(second_factor, total, n)

        partial_sums = blocks.sums(rows, second_factor, *self._row_sums())
        effects_expr = f"{layout.per_variant(effect_sql)} AS {second_factor}_effect"
        local_effects = partial_sums.selectExpr(
            BLOCK_COL, second_factor, f"n AS {second_factor}_n", effects_expr
        )
        hot_key_effects = self._effects(
            partial_sums.filter(blocks.is_spread), second_factor, *self._cell_sums([])
        )
        hot_key_effects = materialize(hot_key_effects)
        self._tables[second_factor] = (
            local_effects.filter(~blocks.is_spread)
            .drop(BLOCK_COL)
            .union(hot_key_effects)
        )
        return blocks.overlaid(local_effects, hot_key_effects)

    def _fit_second(self, rows: DataFrame) -> None:
        second_factor = self.factors[1]
        effects = self._effects(rows, second_factor, _row_count, self._residual_sum)
        self._tables[second_factor] = materialize(effects)

    def _fit_coarse(self, rows: DataFrame) -> None:
        """Fit all remaining factors from per-cell aggregates."""
        coarse_factors = self.factors[len(self._tables) :]
        with keeping_step(rows.sparkSession) as keep_result:
            cells = rows.groupBy(*coarse_factors).agg(*self._row_sums())
            cells, (n_cells,) = materialize_with_metrics(cells, "count(*)")
            fit_cells = (
                self._fit_few_cells if n_cells <= FEW_CELLS else self._fit_many_cells
            )
            fit_cells(cells, coarse_factors, keep_result)

    def _fit_many_cells(
        self,
        cells: DataFrame,
        coarse_factors: Sequence[str],
        keep_result: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run one aggregation per factor, joining its effects back to the cells for the next one."""
        joined = cells
        for index, factor in enumerate(coarse_factors):
            table = keep_result(
                self._effects(joined, factor, *self._cell_sums(coarse_factors[:index]))
            )
            self._tables[factor] = table
            if factor != self.factors[-1]:
                joined = lookup(joined, factor, table, probe=cells)

    def _fit_few_cells(
        self,
        cells: DataFrame,
        coarse_factors: Sequence[str],
        keep_result: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Fit the factors with chained window functions in one task, using one job and one table."""
        layout = self._layout
        windowed = cells.coalesce(1).withColumn("cell", monotonically_increasing_id())
        for index, factor in enumerate(coarse_factors):
            window = f" OVER (PARTITION BY {factor})"
            count_sql, residual_sum_sql = self._cell_sums(
                coarse_factors[:index], window
            )
            effects_expr = layout.per_variant(
                lambda variant: variant.shrunken_mean(
                    factor,
                    layout.of_variant("left", variant),
                    self.count(factor, variant),
                )
            )
            windowed = windowed.selectExpr(
                "*",
                f"{layout.per_set(count_sql)} AS {factor}_n",
                f"{layout.per_variant(residual_sum_sql)} AS left",
                f"cell = min(cell){window} AS {factor}_first",
            )
            windowed = windowed.selectExpr(
                "*", f"{effects_expr} AS {factor}_effect"
            ).drop("left")
        # With many variants, whole-stage codegen would emit a method too large for the JVM to JIT-compile.
        with session_setting(
            cells.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000"
        ):
            windowed = keep_result(
                windowed.filter(
                    " OR ".join(f"{factor}_first" for factor in coarse_factors)
                )
            )
        for factor in coarse_factors:
            distinct_levels = windowed.filter(f"{factor}_first")
            self._tables[factor] = distinct_levels.select(
                factor, f"{factor}_n", f"{factor}_effect"
            )

    def _row_sums(self) -> list[Column]:
        """Return the per-cell aggregates: the rating count ``n`` and the ``residual`` sum."""
        return [
            expr(f"{self._layout.per_set(_row_count)} AS n"),
            expr(f"{self._layout.per_variant(self._residual_sum)} AS residual"),
        ]

    def _cell_sums(
        self, fitted_factors: Sequence[str], window: str = ""
    ) -> tuple[VariantSql, VariantSql]:
        """Return SQL builders for the cells' rating count and residual sum after ``fitted_factors``."""
        layout = self._layout

        def count_sql(variant: ModelVariant) -> str:
            return f"sum({layout.of_set('n', variant)}){window}"

        def residual_sum_sql(variant: ModelVariant) -> str:
            n = layout.of_set("n", variant)
            effect_terms = [
                f"{n} * {self.effect(name, variant)}" for name in fitted_factors
            ]
            residual = " - ".join(
                [layout.of_variant("residual", variant), *effect_terms]
            )
            return f"sum({residual}){window}"

        return count_sql, residual_sum_sql

    def _effects(
        self,
        rows: DataFrame,
        factor: str,
        count_sql: VariantSql,
        residual_sum_sql: VariantSql,
    ) -> DataFrame:
        def effect_sql(variant: ModelVariant) -> str:
            return variant.shrunken_mean(
                factor, residual_sum_sql(variant), count_sql(variant)
            )

        return rows.groupBy(factor).agg(
            expr(f"{self._layout.per_set(count_sql)} AS {factor}_n"),
            expr(f"{self._layout.per_variant(effect_sql)} AS {factor}_effect"),
        )

    def _residual_sum(self, variant: ModelVariant) -> str:
        """Return SQL that sums a group's training residuals after the factors fitted so far."""
        residual = f"rating - {self.prediction(variant, len(self._tables))}"
        return f"sum({variant.in_training(residual)})"


def _select_fit_columns(
    rows: DataFrame, factors: Sequence[str], movies: DataFrame | None
) -> DataFrame:
    """Select only the columns required for fitting."""
    required_columns = {"rating", "fold", *factors}
    if movies is not None:
        rows, required_columns = drop_features(rows), {*required_columns, "ts"}
    return rows.select(
        *(column for column in rows.columns if column in required_columns)
    )


def _row_count(variant: ModelVariant) -> str:
    return f"count({variant.in_training('1')})"


def _rating_sum(variant: ModelVariant) -> str:
    return f"sum({variant.in_training('rating')})"
