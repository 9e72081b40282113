"""DuckDB SQL equivalents of the jobs in ``preparation``."""

from halfstar.queries.shared_sql import (
    VALID_RATING_CONDITION,
    RELEASE_YEAR,
    REVIEW_WEEK,
    TRIMMED_TITLE,
    USABLE_RATING_CONDITION,
    featured_ratings_sql,
)

QUALITY_AUDIT = f"""
WITH flagged AS (
    SELECT *, movie_id IN (SELECT movie_id FROM movies) AS listed,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) AS nth_row,
           row_number() OVER (PARTITION BY user_id, movie_id) AS nth_pair
    FROM {featured_ratings_sql("ratings")}),
counts AS (
    SELECT count(*) AS n_rows,
           count(*) - count(user_id) AS null_user_id,
           count(*) - count(movie_id) AS null_movie_id,
           count(*) - count(rating) AS null_rating,
           count(*) - count(ts) AS null_ts,
           count(*) FILTER (NOT {VALID_RATING_CONDITION}) AS off_scale,
           count(movie_id) FILTER (NOT listed) AS unknown_movie,
           count(*) FILTER (listed AND release_year IS NULL) AS no_release_year,
           count(*) FILTER (review_delay < 0) AS negative_delay,
           count(*) FILTER (nth_row > 1) AS repeated_row,
           count(user_id) FILTER (nth_pair > 1 AND movie_id IS NOT NULL) AS repeated_pair
    FROM flagged)
SELECT check_name, n_failed, n_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)"""

ASSIGNED_CANDIDATES = """
SELECT *, if(user_known AND movie_known, 'holdout', 'dev') AS side
FROM (SELECT *,
             EXISTS (FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM t.user_id) AS user_known,
             EXISTS (FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM t.movie_id) AS movie_known
      FROM test_ratings t)"""

UNMATCHED_TEST_ROWS = """
SELECT t.* FROM test_ratings t ANTI JOIN ratings r
    ON r.user_id IS NOT DISTINCT FROM t.user_id AND r.movie_id IS NOT DISTINCT FROM t.movie_id
    AND r.rating IS NOT DISTINCT FROM t.rating AND r.ts IS NOT DISTINCT FROM t.ts"""

RELEASE_YEARS = f"""
SELECT movie_id, trimmed AS title, release_year
FROM (SELECT *, {TRIMMED_TITLE} AS trimmed, {RELEASE_YEAR} AS release_year FROM movies)"""

REVIEW_DELAYS = f"""
SELECT user_id, movie_id, ts, review_date, {REVIEW_WEEK} AS review_week, review_delay,
       TRY_CAST(year(review_week) - release_year AS INTEGER) AS week_delay
FROM {featured_ratings_sql("ratings")}"""

FEATURED_RATINGS = f"""
SELECT user_id, movie_id, rating, ts, {TRIMMED_TITLE} AS title, genres,
       release_year, review_date, review_year, review_delay
FROM {featured_ratings_sql("ratings")}"""

REMAPPED_RATINGS = """
WITH counts AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY ALL),
entries AS (
    SELECT movie_id AS old_id,
           if(title <> '', first(movie_id) OVER main_first, movie_id) AS main_id
    FROM movies LEFT JOIN counts USING (movie_id)
    WINDOW main_first AS (PARTITION BY title ORDER BY n DESC NULLS LAST, movie_id))
SELECT user_id, coalesce(main_id, r.movie_id) AS movie_id, rating, ts, r.movie_id AS old_movie_id,
       title, genres
FROM ratings r LEFT JOIN entries ON old_id = r.movie_id
     LEFT JOIN movies m ON m.movie_id = main_id"""

_PRECEDING_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_EFFECTS = f"""
WITH known AS (
    SELECT user_id, movie_id, rating, ts, avg(rating) OVER overall AS mu,
           count(*) OVER same_movie AS movie_n, sum(rating) OVER same_movie AS stars
    FROM ratings WHERE {USABLE_RATING_CONDITION} AND ts IS NOT NULL
    WINDOW overall AS ({_PRECEDING_WINDOW}), same_movie AS (PARTITION BY movie_id {_PRECEDING_WINDOW})),
by_movie AS (
    SELECT * EXCLUDE stars, coalesce((stars - movie_n * mu) / (movie_n + 5), 0) AS movie_effect
    FROM known)
SELECT *, count(*) OVER same_user AS user_n,
       coalesce(sum(rating - mu - movie_effect) OVER same_user, 0) / (user_n + 5) AS user_effect
FROM by_movie WINDOW same_user AS (PARTITION BY user_id {_PRECEDING_WINDOW})"""
