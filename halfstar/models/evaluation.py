"""Error analysis and diagnostics for the additive model.

Functions that fit a model accept either rows with the factor columns, or raw ratings and ``movies``.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions import stars
from halfstar.functions.dates import review_year
from halfstar.functions.sql import double_literal
from halfstar.models.effects import DEFAULT_LAM
from halfstar.models.grid import (
    FACTORS,
    HOLDOUT_FILTER,
    MOVIE_USER_FACTORS,
    TRAIN_FILTER,
    EffectGrid,
    union_as_folds,
)
from halfstar.models.metrics import (
    select_by_position_sql,
    compare_predictions,
    error_totals,
    merge_error_totals,
    replace_squared_error_with_rmse,
)
from halfstar.models.variants import ModelVariant, VariantSql
from halfstar.operators.features import (
    build_featured_ratings,
    select_movie_features,
    with_review_delay,
)
from halfstar.operators.genres import explode_genres
from halfstar.operators.histogram import bin_index, histogram_by_width
from halfstar.operators.joins import flag_known_keys
from halfstar.operators.moments import drop_null_ratings
from halfstar.runtime import keeps_only_result, map_concurrently, materialize

SEEN_FLAGS = {
    "movie_id": "movie_seen",
    "user_id": "user_seen",
    "genres": "genres_seen",
    "release_year": "year_seen",
    "review_delay": "delay_seen",
}

# Maximum number of backtest years fitted in one batch.
YEARS_PER_FIT = 24
BACKTEST_SCHEMA = "review_year INT, n_train BIGINT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, rmse_mean DOUBLE"


def nested_model_predictions(grid: EffectGrid, variant: ModelVariant) -> list[str]:
    """Return the prediction SQL for each nested model, from mean-only to the full model."""
    return [
        grid.prediction(variant, n_factors)
        for n_factors in range(len(grid.factors) + 1)
    ]


@keeps_only_result
def ladder_errors(
    train: DataFrame, test: DataFrame, *, movies: DataFrame | None = None
) -> DataFrame:
    """Return ``step, n_scored, rmse, rmse_common`` for the unregularized nested models.

    Each added factor excludes the rows with an unseen level, so ``rmse`` is computed on different
    rows for each model. ``rmse_common`` uses only the rows that every model can score.
    """
    unregularized = ModelVariant(0, folds=TRAIN_FILTER)
    with EffectGrid.fitting(
        union_as_folds(train, test, movies=movies), movies=movies
    ) as fit:
        grid = fit([unregularized])
        predictions = nested_model_predictions(grid, unregularized)
        step_structs = [
            f"""named_struct(
                'step', {step},
                'n_scored', count({pred}),
                'rmse', sqrt(avg(pow(rating - {pred}, 2))),
                'rmse_common', sqrt(avg(pow(rating - {pred}, 2)) FILTER (WHERE common)))"""
            for step, pred in enumerate(predictions, start=1)
        ]
        return materialize(
            grid.own_rows(HOLDOUT_FILTER)
            .withColumn("common", expr(f"{predictions[-1]} IS NOT NULL"))
            .selectExpr(f"array({', '.join(step_structs)}) AS steps")
            .selectExpr("inline(steps)")
        )


@keeps_only_result
def effect_ablation(
    train: DataFrame,
    test: DataFrame,
    lam: float = DEFAULT_LAM,
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Refit without each factor in turn and return ``left_out, n_scored, rmse`` on the same rows."""
    variants = [
        ModelVariant(lam, without=factor, folds=TRAIN_FILTER)
        for factor in (None, *FACTORS)
    ]
    with EffectGrid.fitting(
        union_as_folds(train, test, movies=movies), movies=movies
    ) as fit:
        grid = fit(variants)
        predictions = [grid.prediction(variant) for variant in variants]
        errors = materialize(
            compare_predictions(grid.own_rows(HOLDOUT_FILTER), predictions)
        )
    label_sql = select_by_position_sql(
        [f"'{variant.without or 'none'}'" for variant in variants]
    )
    return errors.selectExpr(f"{label_sql} AS left_out", "n_scored", "rmse")


@keeps_only_result
def error_by_user_activity(
    train: DataFrame,
    test: DataFrame,
    lam: float = DEFAULT_LAM,
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Return unregularized and regularized RMSE, by order of magnitude of the user's rating count."""
    unregularized = ModelVariant(0, folds=TRAIN_FILTER)
    regularized = ModelVariant(lam, folds=TRAIN_FILTER)
    with EffectGrid.fitting(
        union_as_folds(train, test, movies=movies), movies=movies
    ) as fit:
        grid = fit([unregularized, regularized])
        activity_bucket_sql = f"bigint(rpad('1', length(string({grid.count('user_id', unregularized)})), '0'))"
        return materialize(
            grid.own_rows(HOLDOUT_FILTER)
            .selectExpr(
                f"{activity_bucket_sql} AS activity",
                f"rating - {grid.prediction(unregularized)} AS plain",
                f"rating - {grid.prediction(regularized)} AS shrunk",
            )
            .groupBy("activity")
            .agg(
                expr("count(plain) AS n_scored"),
                expr("sqrt(avg(plain * plain)) AS rmse_plain"),
                expr("sqrt(avg(shrunk * shrunk)) AS rmse_regularized"),
            )
            .filter("n_scored > 0")
        )


def error_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``genre, n_scored, rmse``, counting each scored row once per genre of its movie."""
    movie_errors = (
        error_totals(scored, "movie_id").filter("n_scored > 0").join(movies, "movie_id")
    )
    return replace_squared_error_with_rmse(
        merge_error_totals(explode_genres(movie_errors), "genre")
    ).drop("n_total")


def calibration(scored: DataFrame, width: float = stars.STEP) -> DataFrame:
    """Return the mean predicted and mean actual rating for each non-empty prediction bin."""
    return (
        drop_null_ratings(scored)
        .groupBy(bin_index("pred", width).alias("bin"))
        .agg(
            expr("count(pred) AS n_scored"),
            expr("avg(pred) AS mean_pred"),
            expr("avg(rating) AS mean_rating"),
        )
        .filter("n_scored > 0")
        .selectExpr(
            "bin",
            f"bin * {double_literal(width)} AS center",
            "n_scored",
            "mean_pred",
            "mean_rating",
        )
    )


def residual_histogram(scored: DataFrame, width: float = stars.STEP / 2) -> DataFrame:
    """Return a histogram of the residuals (rating minus prediction) of the scored rows."""
    return histogram_by_width(
        scored.selectExpr("rating - pred AS residual"), "residual", width
    )


@keeps_only_result
def coverage(
    train: DataFrame, test: DataFrame, *, movies: DataFrame | None = None
) -> DataFrame:
    """Return the count and share of test ratings by which factor levels were seen in training."""
    train = drop_null_ratings(train)
    test = drop_null_ratings(test)
    known_levels = dict.fromkeys(FACTORS, train)
    if movies is not None:
        # Every factor except user_id is determined by the movie and the review year.
        movie_years = train.groupBy("movie_id", review_year()).agg(
            expr("min(ts) AS ts")
        )
        movie_years = with_review_delay(
            movie_years.join(select_movie_features(movies), "movie_id", "left")
        )
        movie_factors = [factor for factor in FACTORS if factor != "user_id"]
        movie_years, test = map_concurrently(
            train.sparkSession,
            materialize,
            [
                movie_years.select(*movie_factors),
                build_featured_ratings(test, movies).select(*FACTORS),
            ],
        )
        known_levels.update(dict.fromkeys(movie_factors, movie_years))
    flag_columns = SEEN_FLAGS.values()
    counts = (
        flag_known_keys(test, known_levels, SEEN_FLAGS).groupBy(*flag_columns).count()
    )
    return counts.selectExpr(
        *flag_columns, "count AS n", "count / sum(count) OVER () AS share"
    )


def yearly_backtest(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Score each review year with the movie and user model fitted on all earlier years.

    ``rmse_mean`` is the baseline RMSE of predicting the earlier years' mean, on the same rows.
    """
    rows = (
        drop_null_ratings(ratings)
        .filter("ts IS NOT NULL")
        .withColumn("fold", review_year())
    )
    years = sorted(
        year for (year,) in rows.select("fold").dropna().distinct().collect()
    )
    results = [
        _backtest(rows, test_years, lam)
        for test_years in batched(years[1:], YEARS_PER_FIT)
    ]
    if not results:
        return ratings.sparkSession.createDataFrame([], BACKTEST_SCHEMA)
    return reduce(DataFrame.union, results)


@keeps_only_result
def _backtest(rows: DataFrame, tested: tuple[int, ...], lam: float) -> DataFrame:
    variants_by_year = {
        year: ModelVariant(lam, folds=f"fold < {year}") for year in tested
    }
    with EffectGrid.fitting(
        rows.filter(f"fold <= {tested[-1]}"), MOVIE_USER_FACTORS
    ) as fit:
        return materialize(
            _yearly_errors(fit(variants_by_year.values()), variants_by_year)
        )


def _yearly_errors(
    grid: EffectGrid, variants_by_year: dict[int, ModelVariant]
) -> DataFrame:
    def select_by_year_sql(variant_sql: VariantSql) -> str:
        cases = " ".join(
            f"WHEN {year} THEN {variant_sql(variant)}"
            for year, variant in variants_by_year.items()
        )
        return f"CASE fold {cases} END"

    return (
        grid.own_rows(f"fold >= {min(variants_by_year)}")
        .selectExpr(
            "fold",
            f"rating - {select_by_year_sql(grid.prediction)} AS error",
            f"rating - {select_by_year_sql(lambda variant: grid.prediction(variant, 0))} AS deviation",
        )
        .groupBy("fold")
        .agg(
            expr(
                f"bigint({select_by_year_sql(lambda v: str(grid.training_size(v)))}) AS n_train"
            ),
            expr("count(*) AS n_test"),
            expr("count(error) AS n_scored"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr(
                "sqrt(avg(IF(error IS NULL, NULL, deviation * deviation))) AS rmse_mean"
            ),
        )
        .withColumnRenamed("fold", "review_year")
    )
