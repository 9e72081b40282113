"""DuckDB SQL reference queries for the reports in ``exploration``."""

from halfstar.queries.shared_sql import GENRE_TOKENS, RATED_CTE, histogram_sql

_FIFTY_BIN_WIDTH = (
    "(SELECT if(max(x) = min(x), 0.1, (max(x) - min(x)) / 49) FROM points)"
)


def _smoothed_trend_sql(key: str, x_expr: str) -> str:
    return f"""
    WITH means AS MATERIALIZED (
        SELECT {key}, CAST({x_expr} AS DOUBLE) AS x, count(*) AS n, avg(rating) AS y
        FROM rated GROUP BY ALL),
    points AS MATERIALIZED (
        SELECT x, y, row_number() OVER (ORDER BY x) AS i, count(*) OVER () * 15 // 100 AS q
        FROM means WHERE x IS NOT NULL),
    pairs AS (
        SELECT a.x, a.q, b.x - a.x AS d, b.y
        FROM points a JOIN points b ON b.i BETWEEN a.i - a.q AND a.i + a.q),
    reaches AS (SELECT x, list_sort(list(abs(d)))[q] AS h FROM pairs GROUP BY x, q),
    weighted AS (
        SELECT x, y, d / h AS u, pow(1 - pow(abs(d) / h, 3), 3) AS w
        FROM pairs JOIN reaches USING (x) WHERE abs(d) < h),
    sums AS (
        SELECT x, sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * u * u * u) AS s3,
               sum(w * u * u * u * u) AS s4,
               sum(w * y) AS r0, sum(w * y * u) AS r1, sum(w * y * u * u) AS r2
        FROM weighted GROUP BY x HAVING count(*) >= 3)
    SELECT {key}, n, y AS mean_rating,
           (r0 * (s2 * s4 - s3 * s3) - r1 * (s1 * s4 - s2 * s3) + r2 * (s1 * s3 - s2 * s2))
           / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2)) AS fit
    FROM means LEFT JOIN sums USING (x)"""


def _volume_sql(key: str) -> str:
    return f"SELECT {key}, count(*) AS n, log10(count(*)) AS log10_n FROM rated GROUP BY ALL"


def _genre_stats_sql(from_clause: str) -> str:
    return f"""
    SELECT genre, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INTEGER) AS rank,
           count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd,
           stddev_samp(rating) / sqrt(count(*)) AS se
    FROM {from_clause} GROUP BY genre"""


_GENRES_BY_SUBSTRING = _genre_stats_sql(
    f"""rated JOIN (SELECT DISTINCT unnest({GENRE_TOKENS}) AS genre FROM rated)
        ON contains(genres, genre)"""
)

# One query per chart. Each reads from ``rated``, the ratings with feature columns.
CHART_QUERIES = {
    "rating_distribution": histogram_sql("SELECT rating AS x FROM rated", "0.5"),
    "movie_mean_distribution": histogram_sql(
        "SELECT avg(rating) AS x FROM rated GROUP BY movie_id", _FIFTY_BIN_WIDTH
    ),
    "user_mean_distribution": histogram_sql(
        "SELECT avg(rating) AS x FROM rated GROUP BY user_id", _FIFTY_BIN_WIDTH
    ),
    "user_activity_distribution": histogram_sql(
        "SELECT log10(count(*)) AS x FROM rated GROUP BY user_id", _FIFTY_BIN_WIDTH
    ),
    "genre_intervals": f"""
        SELECT genre,
               CAST(row_number() OVER (ORDER BY round(mean_rating, 9), genre) AS INTEGER) AS rank,
               mean_rating, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper
        FROM ({_GENRES_BY_SUBSTRING}) WHERE genre <> '(no genres listed)'""",
    "release_year_trend": _smoothed_trend_sql("release_year", "release_year"),
    "release_year_volume": _volume_sql("release_year"),
    "review_date_trend": _smoothed_trend_sql(
        "review_date", "review_date - DATE '1970-01-01'"
    ),
    "review_delay_trend": "SELECT review_delay, avg(rating) AS mean_rating FROM rated GROUP BY ALL",
    "review_delay_volume": _volume_sql("review_delay"),
}

RATING_DISTRIBUTION = f"WITH {RATED_CTE} FROM ({CHART_QUERIES['rating_distribution']})"
MOVIE_MEAN_DISTRIBUTION = (
    f"WITH {RATED_CTE} FROM ({CHART_QUERIES['movie_mean_distribution']})"
)
USER_MEAN_DISTRIBUTION = (
    f"WITH {RATED_CTE} FROM ({CHART_QUERIES['user_mean_distribution']})"
)
USER_ACTIVITY_DISTRIBUTION = (
    f"WITH {RATED_CTE} FROM ({CHART_QUERIES['user_activity_distribution']})"
)
GENRE_INTERVALS = f"WITH {RATED_CTE} FROM ({CHART_QUERIES['genre_intervals']})"
RELEASE_YEAR_TREND = f"WITH {RATED_CTE} FROM ({CHART_QUERIES['release_year_trend']})"
RELEASE_YEAR_VOLUME = f"WITH {RATED_CTE} FROM ({CHART_QUERIES['release_year_volume']})"
REVIEW_DATE_TREND = f"WITH {RATED_CTE} FROM ({CHART_QUERIES['review_date_trend']})"
REVIEW_DELAY_TREND = f"WITH {RATED_CTE} FROM ({CHART_QUERIES['review_delay_trend']})"
REVIEW_DELAY_VOLUME = f"WITH {RATED_CTE} FROM ({CHART_QUERIES['review_delay_volume']})"
GENRE_STATS = f"WITH {RATED_CTE} {_GENRES_BY_SUBSTRING}"

WHOLE_GENRE_STATS = f"""
WITH {RATED_CTE} {_genre_stats_sql(f"(SELECT rating, unnest({GENRE_TOKENS}) AS genre FROM rated)")}"""

MOVIE_POPULARITY_DISTRIBUTION = f"""
WITH {RATED_CTE}
FROM ({histogram_sql("SELECT log10(count(*)) AS x FROM rated GROUP BY movie_id", _FIFTY_BIN_WIDTH)})"""

SMOOTHED_DELAY_TREND = (
    f"WITH {RATED_CTE} FROM ({_smoothed_trend_sql('review_delay', 'review_delay')})"
)

_PROFILED_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}

DATASET_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS dtype, count(*) AS n_rows,
               count(*) - count({name}) AS n_null, count(DISTINCT [{name}]) AS n_distinct
        FROM ratings LEFT JOIN movies USING (movie_id)"""
    for name, dtype in _PROFILED_COLUMNS.items()
)

DUPLICATE_TITLES = """
SELECT title, count(*) AS n FROM movies SEMI JOIN ratings USING (movie_id)
WHERE title IS NOT NULL GROUP BY title HAVING n > 1"""

MOVIES_WITH_DUPLICATE_TITLES = f"""
SELECT movie_id, title, genres, count(*) AS n FROM movies JOIN ratings USING (movie_id)
WHERE title IN (SELECT title FROM ({DUPLICATE_TITLES})) GROUP BY ALL"""

GENRE_VOCABULARY = f"""
SELECT genre, count(DISTINCT genres) AS n_combinations, count(*) AS n_movies
FROM (SELECT genres, unnest({GENRE_TOKENS}) AS genre FROM movies SEMI JOIN ratings USING (movie_id))
GROUP BY genre"""

GENRE_YEAR_TREND = f"""
WITH {RATED_CTE},
dated AS (
    SELECT *, count(*) OVER (PARTITION BY review_year) AS n_year FROM rated WHERE ts IS NOT NULL)
SELECT genre, review_year, count(*) AS n, avg(rating) AS mean_rating, count(*) / n_year AS share
FROM (SELECT *, unnest({GENRE_TOKENS}) AS genre FROM dated) GROUP BY genre, review_year, n_year"""

MOVIE_SUMMARY = """
SELECT movie_id, title, count(rating) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd, sd / sqrt(n) AS se
FROM movies LEFT JOIN (FROM ratings WHERE rating IS NOT NULL) USING (movie_id)
GROUP BY movie_id, title"""

USER_SUMMARY = f"""
WITH {RATED_CTE}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd, min(review_date) AS first_date, max(review_date) AS last_date,
       count(DISTINCT review_date) AS n_days
FROM rated GROUP BY user_id"""
