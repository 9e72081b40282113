"""DuckDB SQL reference queries for the jobs in ``deliveries``."""

from halfstar.queries.shared_sql import (
    VALID_RATING_CONDITION,
    PARSED_MOVIES,
    PARSED_RATINGS,
    RELEASE_YEAR,
    USABLE_RATING_CONDITION,
    featured_ratings_sql,
    fit_and_score_ctes,
)

TYPED_RATINGS = (
    f"WITH {PARSED_RATINGS} SELECT user_id, movie_id, rating, ts FROM parsed_ratings"
)

TYPED_MOVIES = f"WITH {PARSED_MOVIES} SELECT movie_id, title, genres FROM parsed_movies"

RATING_LINE_VERDICTS = rf"""
WITH {PARSED_RATINGS}
SELECT file_name,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN NOT {VALID_RATING_CONDITION} THEN 'off_scale'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed_ratings GROUP BY ALL"""

MOVIE_LINE_PROBLEMS = f"""
WITH {PARSED_MOVIES},
checked AS (
    SELECT line_id, movie_id, [
        CASE WHEN len(f) <> 3 THEN 'field_count' END,
        CASE WHEN movie_id IS NULL THEN 'bad_movie_id' END,
        CASE WHEN movie_id IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY movie_id)
             THEN 'repeated_id' END,
        CASE WHEN {RELEASE_YEAR} IS NULL THEN 'no_release_year' END,
        CASE WHEN replace(genres, '|', '') = '' OR genres = '(no genres listed)'
             THEN 'no_genres' END] AS problems
    FROM parsed_movies)
SELECT * FROM (SELECT line_id, unnest(problems) AS problem, movie_id FROM checked)
WHERE problem IS NOT NULL"""

MERGED_RATINGS = f"""
WITH {PARSED_RATINGS},
versions AS (
    SELECT user_id, movie_id, rating, ts, true AS stored FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, false FROM parsed_ratings)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN stored THEN 'kept'
            WHEN bool_or(stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, stored DESC) = 1"""

MERGED_MOVIES = f"""
WITH {PARSED_MOVIES},
delivered AS (
    FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT d.movie_id, d.title, d.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN m.title = d.title AND m.genres = d.genres THEN 'kept'
            ELSE 'updated' END AS action
FROM delivered d LEFT JOIN movies m ON m.movie_id = d.movie_id
UNION ALL SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)"""

REFRESHED_MOVIE_EFFECTS = f"""
WITH {PARSED_RATINGS},
everything AS (
    SELECT movie_id, rating, rating AS old FROM ratings
    UNION ALL SELECT movie_id, rating, NULL FROM parsed_ratings)
SELECT movie_id, count(old) AS n_before, count(*) AS n_after,
       sum(old - (SELECT avg(old) FROM everything)) / (count(old) + 5) AS effect_before,
       sum(rating - (SELECT avg(rating) FROM everything)) / (count(*) + 5) AS effect_after
FROM everything WHERE rating IS NOT NULL GROUP BY movie_id"""


def _union_model_inputs_sql(current_table: str, retrained_table: str) -> str:
    return f"""
    SELECT *, 'current' AS variant FROM {featured_ratings_sql(current_table)} UNION ALL BY NAME
    SELECT *, 'retrained' AS variant FROM {featured_ratings_sql(retrained_table, "merged_movies")}"""


_BOTH_TRAINING_SETS = f"""
    SELECT *, 5 AS lam, 'none' AS left_out, avg(rating) OVER (PARTITION BY variant) AS mu
    FROM ({_union_model_inputs_sql("ratings", "merged_ratings")}) WHERE rating IS NOT NULL"""

MODEL_COMPARISON = f"""
WITH merged_ratings AS MATERIALIZED (SELECT * EXCLUDE (action) FROM ({MERGED_RATINGS})),
merged_movies AS MATERIALIZED (SELECT * EXCLUDE (action) FROM ({MERGED_MOVIES})),
unseen AS MATERIALIZED (
    SELECT *, row_number() OVER () AS test_row
    FROM test_ratings ANTI JOIN merged_ratings USING (user_id, movie_id) WHERE {USABLE_RATING_CONDITION}),
{fit_and_score_ctes("fit", _BOTH_TRAINING_SETS, _union_model_inputs_sql("unseen", "unseen"))},
errors AS (
    SELECT variant AS model, (SELECT count(*) FROM fit_0 t WHERE t.variant = m.variant) AS n_train,
           count(pred) AS n_scored, count(*) FILTER (common) AS n_common,
           sqrt(avg(pow(rating - pred, 2)) FILTER (common)) AS rmse
    FROM unnest(['current', 'retrained']) m(variant) LEFT JOIN (
        SELECT *, count(pred) OVER (PARTITION BY test_row) = 2 AS common FROM fit_scored
    ) USING (variant)
    GROUP BY variant)
SELECT *, (model = 'retrained') = coalesce(
           sum(if(model = 'current', rmse, -rmse)) OVER () > 1e-9, false) AS is_live
FROM errors"""

# Expected output of ``onboard_new_users``, excluding the learned ``pred`` column.
NEWCOMER_BASELINES = f"""
WITH {PARSED_RATINGS},
training AS (SELECT *, avg(rating) OVER () AS mu FROM ratings WHERE {USABLE_RATING_CONDITION}),
usual AS (
    SELECT movie_id, mu + sum(rating - mu) / (count(*) + 5) AS expected
    FROM training GROUP BY movie_id, mu),
theirs AS (
    FROM parsed_ratings JOIN usual USING (movie_id) ANTI JOIN training USING (user_id)
    WHERE {USABLE_RATING_CONDITION})
SELECT user_id, movie_id, rating, ts, count(*) FILTER (ts % 5 <> 0) OVER own AS n_known,
       expected + sum(if(ts % 5 <> 0, rating - expected, 0)) OVER own / (n_known + 5) AS baseline
FROM theirs WINDOW own AS (PARTITION BY user_id) QUALIFY ts % 5 = 0"""
