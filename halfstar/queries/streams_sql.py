"""DuckDB SQL equivalents of the ``streams`` output tables after all input is processed."""

from halfstar.queries.exploration_sql import WHOLE_GENRE_STATS
from halfstar.queries.modelling_sql import RMSE, WITH_REGULARIZED_MODEL
from halfstar.queries.shared_sql import PARSED_RATINGS, REVIEW_DATE, REVIEW_WEEK

COMPLETE_RATINGS = f"""
WITH {PARSED_RATINGS}
SELECT user_id, movie_id, rating, ts, {REVIEW_DATE} AS review_date FROM parsed_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL"""

LATEST_RATINGS = """
SELECT user_id, movie_id, rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"""

DAILY_TREND = f"""
SELECT {REVIEW_DATE} AS review_date, count(*) AS n, avg(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

UNRANKED_GENRE_STATS = f"SELECT * EXCLUDE rank FROM ({WHOLE_GENRE_STATS})"

REGULARIZED_MOVIE_EFFECTS = """
SELECT movie_id, count(*) AS n, mu, sum(rating - mu) / (count(*) + 5) AS effect
FROM ratings, (SELECT avg(rating) AS mu FROM ratings) WHERE rating IS NOT NULL GROUP BY ALL"""

WEEKLY_ERRORS = f"""
{WITH_REGULARIZED_MODEL}
SELECT {REVIEW_WEEK} AS review_week, count(*) AS n_total, count(pred) AS n_scored, {RMSE} AS rmse
FROM fit_scored GROUP BY ALL"""
