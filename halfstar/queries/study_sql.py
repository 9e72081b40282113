"""DuckDB SQL equivalents of the pipeline stages in ``study``."""

from halfstar.queries.exploration_sql import CHART_QUERIES
from halfstar.queries.modelling_sql import RMSE
from halfstar.queries.shared_sql import (
    LAMBDA_GRID,
    PARSED_MOVIES,
    PARSED_RATINGS,
    RELEASE_YEAR,
    REVIEW_DATE,
    REVIEW_WEEK,
    TRIMMED_TITLE,
    fit_and_score_ctes,
    nested_predictions_sql,
    variants,
)

_COLUMNS = "user_id, movie_id, rating, ts, title, genres"


def _stratified_sample_sql(source: str, salt: str) -> str:
    """Build a query that flags the first 10% of each stratum, in hash order, as ``drawn``."""
    hash_input = (
        f"concat_ws(':', '1:{salt}', user_id, movie_id, ts, trunc(rating * 2)::BIGINT)"
    )
    tiebreakers = ", ".join(f"{column} NULLS FIRST" for column in _COLUMNS.split(", "))
    return f"""
    WITH pool AS (SELECT {_COLUMNS} FROM {source}),
    breaks AS (
        SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS value FROM pool),
    strata AS (
        SELECT *, greatest(1, (SELECT count(*) FROM breaks WHERE value < rating)) AS stratum
        FROM pool)
    SELECT {_COLUMNS},
           row_number() OVER (PARTITION BY stratum ORDER BY md5({hash_input}), {tiebreakers})
           <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
    FROM strata"""


_WITH_INTERACTIONS = f"""
WITH {PARSED_RATINGS}, {PARSED_MOVIES},
interactions AS MATERIALIZED (
    SELECT {_COLUMNS} FROM parsed_ratings LEFT JOIN parsed_movies USING (movie_id))"""

_WITH_HOLDOUT = f"""{_WITH_INTERACTIONS},
outer_draw AS MATERIALIZED ({_stratified_sample_sql("interactions WHERE rating IS NOT NULL", "holdout")}),
rest AS (FROM outer_draw WHERE NOT drawn),
two_sides AS MATERIALIZED (
    SELECT {_COLUMNS}, if(
        drawn AND EXISTS (FROM rest WHERE rest.user_id IS NOT DISTINCT FROM o.user_id)
              AND EXISTS (FROM rest WHERE rest.movie_id IS NOT DISTINCT FROM o.movie_id),
        'holdout', 'dev') AS side
    FROM outer_draw o)"""

_WITH_SPLITS = f"""{_WITH_HOLDOUT},
three_sides AS (
    SELECT {_COLUMNS}, if(drawn, 'valid', 'train') AS side
    FROM ({_stratified_sample_sql("two_sides WHERE side = 'dev'", "tune")})
    UNION ALL FROM two_sides WHERE side = 'holdout'),
splits AS MATERIALIZED (
    SELECT * REPLACE ({TRIMMED_TITLE} AS title),
           CAST(year(review_date) - release_year AS INTEGER) AS review_delay
    FROM (SELECT *, if(side = 'holdout', {REVIEW_WEEK}, {REVIEW_DATE}) AS review_date,
                 {RELEASE_YEAR} AS release_year
          FROM three_sides)),
train AS (FROM splits WHERE side = 'train'),
valid AS (FROM splits WHERE side = 'valid'),
dev AS (FROM splits WHERE side <> 'holdout')"""

_UNREGULARIZED_AND_GRID_SETTINGS = f"{LAMBDA_GRID} UNION ALL SELECT -1, 0, 'none'"

_WITH_TUNING = f"""{_WITH_SPLITS},
{fit_and_score_ctes("tune", variants("train", _UNREGULARIZED_AND_GRID_SETTINGS), f"FROM valid, ({_UNREGULARIZED_AND_GRID_SETTINGS})")},
curve AS MATERIALIZED (
    SELECT variant AS position, grid.lam, count(pred) AS n_scored, {RMSE} AS rmse
    FROM ({LAMBDA_GRID}) grid LEFT JOIN tune_scored USING (variant) GROUP BY ALL),
best AS (FROM curve ORDER BY rmse, position LIMIT 1)"""


def _final_model_ctes(mean_source: str, holdout_delay_expr: str) -> str:
    refit_sql = f"""
        SELECT *, 0 AS variant, (SELECT lam FROM best) AS lam, 'none' AS left_out,
               (SELECT avg(rating) FROM {mean_source}) AS mu FROM dev"""
    holdout_sql = f"""
        SELECT * REPLACE ({holdout_delay_expr} AS review_delay), 0 AS variant
        FROM splits WHERE side = 'holdout'"""
    return f"{_WITH_TUNING}, {fit_and_score_ctes('final', refit_sql, holdout_sql)}"


_WITH_FINAL_MODEL = _final_model_ctes("train", "review_delay")

INTERACTIONS = f"{_WITH_INTERACTIONS} FROM interactions"

HOLDOUT_SPLIT = f"{_WITH_HOLDOUT} FROM two_sides"

FEATURED_SPLITS = f"{_WITH_SPLITS} FROM splits"

SPLIT_BALANCE = f"""{_WITH_SPLITS}
SELECT side, count(*) AS n, count(*) / (SELECT count(*) FROM splits) AS share,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd, sd / sqrt(n) AS se
FROM splits GROUP BY side"""

_EPOCH_DAYS = "review_date - DATE '1970-01-01'"
_HISTOGRAM_AXES = "bin, NULL, center, n, NULL"
_CHART_AXES = {
    "rating_distribution": _HISTOGRAM_AXES,
    "movie_mean_distribution": _HISTOGRAM_AXES,
    "user_mean_distribution": _HISTOGRAM_AXES,
    "user_activity_distribution": _HISTOGRAM_AXES,
    "genre_intervals": "rank, genre, rank, mean_rating, NULL",
    "release_year_trend": "release_year, NULL, release_year, mean_rating, fit",
    "release_year_volume": "release_year, NULL, release_year, n, NULL",
    "review_date_trend": f"{_EPOCH_DAYS}, NULL, {_EPOCH_DAYS}, mean_rating, fit",
    "review_delay_trend": "review_delay, NULL, review_delay, mean_rating, NULL",
    "review_delay_volume": "review_delay, NULL, review_delay, n, NULL",
}
_ALL_CHARTS = " UNION ALL ".join(
    f"SELECT '{chart}', {axes} FROM ({CHART_QUERIES[chart]})"
    for chart, axes in _CHART_AXES.items()
)

CHART_POINTS = f"""{_WITH_SPLITS}, rated AS MATERIALIZED (FROM dev)
FROM ({_ALL_CHARTS}) charts(chart, point, label, x, y, fit)"""

LEADERBOARD = f"""{_WITH_TUNING},
models(step, model) AS (VALUES
    (1, 'Naive Prediction (Average)'), (2, '+ Movie Effect'), (3, '+ User Effect'),
    (4, '+ Genre Combination Effect'), (5, '+ Release Year Effect'), (6, '+ Review Delay Effect'))
SELECT step, model, CAST(0 AS DOUBLE) AS lam, sqrt(avg(pow(rating - step_pred, 2))) AS rmse,
       count(step_pred) AS n_scored
FROM models LEFT JOIN {nested_predictions_sql("tune_scored WHERE variant = -1")} USING (step) GROUP BY step, model
UNION ALL SELECT 7, '+ Regularized', lam, rmse, n_scored FROM best"""

VALIDATION_CURVE = f"""{_WITH_TUNING}
SELECT *, rmse IS NOT NULL AND position = (SELECT position FROM best) AS is_best FROM curve"""

_FINAL_ERROR_SELECT = f"""
SELECT (SELECT lam FROM best) AS lam, (SELECT any_value(mu) FROM final_0) AS mu,
       (SELECT count(*) FROM dev) AS n_dev, count(*) AS n_holdout, count(pred) AS n_scored,
       {RMSE} AS rmse
FROM final_scored"""

HOLDOUT_ERROR = f"{_WITH_FINAL_MODEL} {_FINAL_ERROR_SELECT}"

UNIFORM_HOLDOUT_ERROR = f"""
{_final_model_ctes("dev", f"year({REVIEW_DATE}) - release_year")} {_FINAL_ERROR_SELECT}"""

HOLDOUT_PREDICTIONS = f"""{_WITH_FINAL_MODEL}
SELECT user_id, movie_id, rating, ts, pred FROM final_scored"""
