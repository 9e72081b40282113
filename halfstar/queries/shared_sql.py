"""DuckDB expressions and common table expressions (CTEs) shared by several queries."""

FACTORS = ("movie_id", "user_id", "genres", "release_year", "review_delay")

TRIMMED_TITLE = (
    r"regexp_replace(title, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')"
)
RELEASE_YEAR = (
    rf"TRY_CAST(regexp_extract({TRIMMED_TITLE}, ' \( *(-?[0-9]+) *\)$', 1) AS INTEGER)"
)
_REVIEW_TIMESTAMP = "make_timestamp(ts * 1000000)"
REVIEW_DATE = f"CAST({_REVIEW_TIMESTAMP} + INTERVAL 12 HOUR AS DATE)"
# Round to the nearest Sunday. DuckDB weeks start on Monday: add 4.5 days, truncate, subtract a day.
REVIEW_WEEK = (
    f"CAST(date_trunc('week', {_REVIEW_TIMESTAMP} + INTERVAL 108 HOUR) AS DATE) - 1"
)
GENRE_TOKENS = "list_distinct(regexp_extract_all(genres, '[^|]+'))"
USABLE_RATING_CONDITION = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
)
VALID_RATING_CONDITION = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"


def _extract_number_sql(field: str) -> str:
    pattern = r"^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$"
    return f"regexp_extract({field}, '{pattern}', 1)"


def _parse_bigint_sql(field: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({_extract_number_sql(field)} AS DECIMAL(38, 18))) AS BIGINT)"


PARSED_RATINGS = f"""parsed_ratings AS (
    SELECT *, {_parse_bigint_sql("f[1]")} AS user_id, {_parse_bigint_sql("f[2]")} AS movie_id,
           CASE WHEN isfinite(stars) THEN stars END AS rating, {_parse_bigint_sql("f[4]")} AS ts
    FROM (SELECT *, string_split(line, '::') AS f, TRY_CAST({_extract_number_sql("f[3]")} AS DOUBLE) AS stars
          FROM rating_lines))"""

PARSED_MOVIES = f"""parsed_movies AS (
    SELECT *, {_parse_bigint_sql("f[1]")} AS movie_id,
           coalesce(f[2], '') AS title, coalesce(f[3], '') AS genres
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines))"""


def featured_ratings_sql(ratings_table: str, movies_table: str = "movies") -> str:
    """Build a subquery that adds movie and date features to every row of a ratings table."""
    return f"""(
        SELECT *, {REVIEW_DATE} AS review_date, CAST(year(review_date) AS INTEGER) AS review_year,
               TRY_CAST(year(review_date) - release_year AS INTEGER) AS review_delay
        FROM {ratings_table} LEFT JOIN (SELECT *, {RELEASE_YEAR} AS release_year FROM {movies_table})
             USING (movie_id))"""


RATED_CTE = f"rated AS MATERIALIZED (FROM {featured_ratings_sql('ratings')} WHERE rating IS NOT NULL)"
RATED_TEST_CTE = f"rated_test AS (FROM {featured_ratings_sql('test_ratings')} WHERE rating IS NOT NULL)"


def histogram_sql(values_sql: str, bin_width: str) -> str:
    """Build a histogram query over the column ``x`` selected by ``values_sql``."""
    return f"""
    WITH points AS MATERIALIZED ({values_sql}),
    scale AS (SELECT CAST({bin_width} AS DOUBLE) AS w),
    binned AS (SELECT CAST(ceil(x / w - 0.5 - 1e-8) AS BIGINT) AS bin FROM points, scale),
    bins AS (SELECT unnest(range(min(bin), max(bin) + 1)) AS bin FROM binned)
    SELECT bins.bin, bins.bin * w - w / 2 AS lower, bins.bin * w + w / 2 AS upper,
           bins.bin * w AS center, count(binned.bin) AS n
    FROM bins CROSS JOIN scale LEFT JOIN binned ON binned.bin = bins.bin GROUP BY ALL"""


def fit_and_score_ctes(
    prefix: str, train_sql: str, test_sql: str, factors: tuple[str, ...] = FACTORS
) -> str:
    """Build the CTEs ``<prefix>_<factor>`` (fitted effects) and ``<prefix>_scored`` (predictions).

    ``train_sql`` must include ``variant, lam, left_out, mu``; ``test_sql`` needs ``variant``.
    """
    ctes = [
        f"{prefix}_0 AS MATERIALIZED (SELECT *, rating - mu AS residual FROM ({train_sql}))"
    ]
    for index, factor in enumerate(factors):
        ctes.append(
            f"""{prefix}_{factor} AS MATERIALIZED (
                SELECT variant, {factor} AS level, count(*) AS n,
                       if(left_out = '{factor}', 0, sum(residual) / (count(*) + lam)) AS effect
                FROM {prefix}_{index} GROUP BY variant, lam, left_out, {factor}),
            {prefix}_{index + 1} AS MATERIALIZED (
                SELECT r.* REPLACE (r.residual - e.effect AS residual)
                FROM {prefix}_{index} r JOIN {prefix}_{factor} e
                     ON e.variant = r.variant AND e.level IS NOT DISTINCT FROM r.{factor})"""
        )
    effect_joins = " ".join(
        f"""LEFT JOIN {prefix}_{factor} e_{factor} ON e_{factor}.variant = t.variant
            AND e_{factor}.level IS NOT DISTINCT FROM t.{factor}"""
        for factor in factors
    )
    ctes.append(f"""{prefix}_scored AS MATERIALIZED (
            SELECT t.*, mu,
                   {", ".join(f"e_{f}.effect AS {f}_effect, e_{f}.n AS {f}_n" for f in factors)},
                   mu + {" + ".join(f"e_{f}.effect" for f in factors)} AS pred
            FROM ({test_sql}) t LEFT JOIN (SELECT DISTINCT variant, mu FROM {prefix}_0) m
                 ON m.variant = t.variant {effect_joins})""")
    return ",\n".join(ctes)


def variants(source: str, settings_sql: str) -> str:
    """Cross join ``source`` with each ``variant, lam, left_out`` for ``fit_and_score_ctes``."""
    return f"SELECT *, (SELECT avg(rating) FROM {source}) AS mu FROM {source}, ({settings_sql})"


def nested_predictions_sql(scored_table: str) -> str:
    """Build a subquery with each scored row's ``step_pred`` for each nested model ``step``."""
    pred_exprs = [
        " + ".join(["mu", *(f"{f}_effect" for f in FACTORS[:n])]) for n in range(6)
    ]
    return f"""(
        SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step, unnest([{", ".join(pred_exprs)}]) AS step_pred
        FROM {scored_table})"""


LAMBDA_GRID = """SELECT CAST(range AS INTEGER) AS variant, CAST(80 + range AS DOUBLE) / 20 AS lam,
                        'none' AS left_out FROM range(41)"""
