"""DuckDB SQL reference queries for the jobs in ``modelling``."""

from halfstar.queries.shared_sql import (
    FACTORS,
    GENRE_TOKENS,
    LAMBDA_GRID,
    RATED_CTE,
    RATED_TEST_CTE,
    USABLE_RATING_CONDITION,
    featured_ratings_sql,
    fit_and_score_ctes,
    histogram_sql,
    nested_predictions_sql,
    variants,
)


def _model_ctes(settings_sql: str) -> str:
    """Build CTEs that fit a model and score the test set for each ``variant, lam, left_out``."""
    ctes = fit_and_score_ctes(
        "fit", variants("rated", settings_sql), f"FROM rated_test, ({settings_sql})"
    )
    return f"WITH {RATED_CTE}, {RATED_TEST_CTE}, {ctes}"


def _factor_levels_sql(factors: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS factor, CAST(level AS VARCHAR) AS level, n, effect FROM fit_{name}"
        for name in factors
    )


_UNREGULARIZED_SETTINGS = "SELECT 0 AS variant, 0 AS lam, 'none' AS left_out"
_REGULARIZED_SETTINGS = "SELECT 1 AS variant, 5 AS lam, 'none' AS left_out"
_WITH_UNREGULARIZED_MODEL = _model_ctes(_UNREGULARIZED_SETTINGS)
WITH_REGULARIZED_MODEL = _model_ctes(_REGULARIZED_SETTINGS)
RMSE = "sqrt(avg(pow(rating - pred, 2)))"

MOVIE_EFFECTS = """
SELECT movie_id, count(*) AS n, mu, avg(rating - mu) AS effect
FROM ratings, (SELECT avg(rating) AS mu FROM ratings) WHERE rating IS NOT NULL GROUP BY ALL"""

USER_EFFECTS = (
    f"{_WITH_UNREGULARIZED_MODEL} SELECT level AS user_id, n, effect FROM fit_user_id"
)

CONTEXT_EFFECTS = f"{_WITH_UNREGULARIZED_MODEL} {_factor_levels_sql(FACTORS[2:])}"

MODEL_PARAMETERS = f"""
{WITH_REGULARIZED_MODEL} {_factor_levels_sql(FACTORS)}
UNION ALL SELECT 'mu', NULL, count(*), avg(rating) FROM rated"""

_ALL_TEST_ROWS = f"SELECT *, 1 AS variant FROM {featured_ratings_sql('test_ratings')}"
_WITH_ALL_ROWS_SCORED = f"WITH {RATED_CTE}, {fit_and_score_ctes('fit', variants('rated', _REGULARIZED_SETTINGS), _ALL_TEST_ROWS)}"
_EFFECT_COLUMNS = [f"{factor}_effect" for factor in FACTORS]

PREDICTIONS = f"{_WITH_ALL_ROWS_SCORED} SELECT user_id, movie_id, rating, ts, pred FROM fit_scored"

EXPLAINED_PREDICTIONS = f"""
{_WITH_ALL_ROWS_SCORED}
SELECT user_id, movie_id, rating, ts, {", ".join(_EFFECT_COLUMNS)}, pred FROM fit_scored"""

RESIDUAL_DISTRIBUTION = f"""
{WITH_REGULARIZED_MODEL} FROM ({histogram_sql("SELECT rating - pred AS x FROM fit_scored", "0.25")})"""

FALLBACK_PREDICTIONS = f"""
{_WITH_ALL_ROWS_SCORED}
SELECT user_id, movie_id, ts, CAST(5 - list_count(effects) AS INTEGER) AS n_unseen,
       least(5, greatest(0.5, mu + coalesce(list_sum(effects), 0))) AS pred
FROM (SELECT *, [{", ".join(_EFFECT_COLUMNS)}] AS effects FROM fit_scored)"""

NESTED_MODEL_ERRORS = f"""
{_WITH_UNREGULARIZED_MODEL}
SELECT step, count(step_pred) AS n_scored, sqrt(avg(pow(rating - step_pred, 2))) AS rmse,
       sqrt(avg(pow(rating - step_pred, 2)) FILTER (pred IS NOT NULL)) AS rmse_common
FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS step) LEFT JOIN {nested_predictions_sql("fit_scored")} USING (step)
GROUP BY step"""

TUNING_CURVE = f"""
{_model_ctes(LAMBDA_GRID)},
curve AS (
    SELECT variant AS position, grid.lam, count(pred) AS n_scored, {RMSE} AS rmse
    FROM ({LAMBDA_GRID}) grid LEFT JOIN fit_scored USING (variant) GROUP BY ALL)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, position) = 1 AS is_best
FROM curve"""

_FOLD_SETTINGS = """
    SELECT 5 * held_out + i AS variant, CAST(held_out AS INTEGER) AS held_out,
           CAST(8 + i AS DOUBLE) / 2 AS lam, 'none' AS left_out
    FROM range(5) folds(held_out), range(5) steps(i)"""
_FOLD_TRAIN = f"""
    SELECT *, avg(rating) OVER (PARTITION BY variant) AS mu
    FROM rated JOIN ({_FOLD_SETTINGS}) ON coalesce(ts % 5, 0) <> held_out"""
_FOLD_TEST = f"FROM rated JOIN ({_FOLD_SETTINGS}) ON coalesce(ts % 5, 0) = held_out"

CROSS_VALIDATION_ERRORS = f"""
WITH {RATED_CTE}, {fit_and_score_ctes("fit", _FOLD_TRAIN, _FOLD_TEST)}
SELECT s.held_out AS fold, s.lam, count(pred) AS n_scored, {RMSE} AS rmse
FROM ({_FOLD_SETTINGS}) s LEFT JOIN fit_scored USING (variant) GROUP BY ALL"""

_ABLATION_SETTINGS = f"""
    SELECT left_out AS variant, 5 AS lam, left_out FROM unnest({["none", *FACTORS]}) t(left_out)"""

ABLATION_ERRORS = f"""
{_model_ctes(_ABLATION_SETTINGS)}
SELECT s.left_out, count(pred) AS n_scored, {RMSE} AS rmse
FROM ({_ABLATION_SETTINGS}) s LEFT JOIN fit_scored USING (variant) GROUP BY ALL"""

COVERAGE = f"""
{WITH_REGULARIZED_MODEL}
SELECT movie_id_n IS NOT NULL AS movie_seen, user_id_n IS NOT NULL AS user_seen,
       genres_n IS NOT NULL AS genres_seen, release_year_n IS NOT NULL AS year_seen,
       review_delay_n IS NOT NULL AS delay_seen,
       count(*) AS n, count(*) / (SELECT count(*) FROM rated_test) AS share
FROM fit_scored GROUP BY 1, 2, 3, 4, 5"""

ERROR_BY_GENRE = f"""
{WITH_REGULARIZED_MODEL}
SELECT genre, count(*) AS n_scored, {RMSE} AS rmse
FROM (SELECT *, unnest({GENRE_TOKENS}) AS genre FROM fit_scored WHERE pred IS NOT NULL)
GROUP BY genre"""

ERROR_BY_USER_ACTIVITY = f"""
{_model_ctes(f"{_UNREGULARIZED_SETTINGS} UNION ALL {_REGULARIZED_SETTINGS}")}
SELECT CAST(pow(10, floor(log10(user_id_n + 0.5))) AS BIGINT) AS activity,
       count(*) FILTER (lam = 0) AS n_scored,
       sqrt(avg(pow(rating - pred, 2)) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg(pow(rating - pred, 2)) FILTER (lam = 5)) AS rmse_regularized
FROM fit_scored WHERE pred IS NOT NULL GROUP BY activity"""

CALIBRATION = f"""
{WITH_REGULARIZED_MODEL}
SELECT bin, bin / 2 AS center, count(*) AS n_scored, avg(pred) AS mean_pred,
       avg(rating) AS mean_rating
FROM (SELECT *, CAST(ceil(2 * pred - 0.50000001) AS BIGINT) AS bin FROM fit_scored)
WHERE pred IS NOT NULL GROUP BY bin"""

_BACKTEST_TRAIN = """
    SELECT *, 5 AS lam, 'none' AS left_out, avg(rating) OVER (PARTITION BY variant) AS mu
    FROM rated JOIN (SELECT DISTINCT review_year AS variant FROM rated) ON review_year < variant"""

BACKTEST_ERRORS = f"""
WITH {RATED_CTE},
{fit_and_score_ctes("fit", _BACKTEST_TRAIN, "SELECT *, review_year AS variant FROM rated", FACTORS[:2])}
SELECT review_year, n_train, count(*) AS n_test, count(pred) AS n_scored, {RMSE} AS rmse,
       sqrt(avg(pow(rating - mu, 2)) FILTER (pred IS NOT NULL)) AS rmse_mean
FROM fit_scored JOIN (SELECT variant, count(*) AS n_train FROM fit_0 GROUP BY ALL) USING (variant)
GROUP BY ALL"""

TOP_MOVIES_BY_GENRE = f"""
WITH scored AS (
    SELECT movie_id, title, genres, count(*) AS n, avg(rating) AS mean_rating,
           mu + sum(rating - mu) / (count(*) + 5) AS score
    FROM ratings JOIN movies USING (movie_id), (SELECT avg(rating) AS mu FROM ratings)
    WHERE rating IS NOT NULL GROUP BY movie_id, title, genres, mu)
SELECT genre, CAST(row_number() OVER best_first AS INTEGER) AS rank,
       movie_id, title, n, mean_rating, score
FROM (SELECT *, unnest({GENRE_TOKENS}) AS genre FROM scored) WHERE genre <> '(no genres listed)'
WINDOW best_first AS (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)
QUALIFY rank <= 10"""

RECOMMENDATIONS = f"""
{WITH_REGULARIZED_MODEL},
offers AS (
    SELECT u.level AS user_id, m.level AS movie_id, m.effect,
           (SELECT avg(rating) FROM rated) + m.effect + u.effect AS pred
    FROM fit_user_id u, fit_movie_id m
    WHERE u.level IS NOT NULL AND m.level IN (SELECT movie_id FROM movies))
SELECT user_id, CAST(row_number() OVER best_first AS INTEGER) AS rank, movie_id, pred
FROM offers ANTI JOIN rated USING (user_id, movie_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY round(effect, 9) DESC, movie_id)
QUALIFY rank <= 10"""

_USABLE_TEST = (
    f"SELECT *, 1 AS variant FROM test_ratings WHERE {USABLE_RATING_CONDITION}"
)
_WITH_SIMILAR_PAIRS = f"""
WITH usable AS (FROM ratings WHERE {USABLE_RATING_CONDITION}),
{fit_and_score_ctes("fit", variants("usable", _REGULARIZED_SETTINGS), _USABLE_TEST, FACTORS[:2])},
residuals AS MATERIALIZED (SELECT user_id, movie_id, avg(residual) AS r FROM fit_2 GROUP BY ALL),
sums AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
           sum(a.r * b.r) AS ab, sum(a.r * a.r) AS aa, sum(b.r * b.r) AS bb
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT *, ab / sqrt(aa * bb) * n_common / (n_common + 100) AS similarity
    FROM sums WHERE n_common >= 5 AND least(aa, bb, similarity) > 1e-9)"""
_ORDER_BY_SIMILARITY = "ORDER BY round(similarity, 9) DESC, similar_id"

SIMILAR_MOVIES = f"""
{_WITH_SIMILAR_PAIRS}
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id {_ORDER_BY_SIMILARITY}) AS INTEGER) AS rank,
       similar_id, n_common, similarity
FROM pairs QUALIFY rank <= 10"""

NEIGHBOUR_PREDICTIONS = f"""
{_WITH_SIMILAR_PAIRS},
nearest AS (
    SELECT t.user_id, t.movie_id, similarity, r
    FROM (SELECT DISTINCT user_id, movie_id FROM fit_scored) t
    JOIN pairs USING (movie_id)
    JOIN residuals own ON own.user_id = t.user_id AND own.movie_id = similar_id
    QUALIFY row_number() OVER (PARTITION BY t.user_id, t.movie_id {_ORDER_BY_SIMILARITY}) <= 20),
shifts AS (
    SELECT user_id, movie_id, count(*) AS n, sum(similarity * r) / (sum(similarity) + 0.25) AS shift
    FROM nearest GROUP BY ALL)
SELECT user_id, movie_id, rating, ts, s.pred AS baseline,
       CAST(coalesce(n, 0) AS INTEGER) AS n_neighbours, s.pred + coalesce(shift, 0) AS pred
FROM fit_scored s LEFT JOIN shifts USING (user_id, movie_id) WHERE s.pred IS NOT NULL"""
