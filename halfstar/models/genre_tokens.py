"""Fit one effect per individual genre, so that unseen genre combinations can still be scored."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from halfstar.functions.text import genre_tokens
from halfstar.models.effects import DEFAULT_LAM
from halfstar.models.solver import solve_ridge
from halfstar.operators.genres import explode_genres
from halfstar.operators.joins import lookup
from halfstar.runtime import materialize, materialize_unless_small

# Up to this many genres, the normal equations are small enough to solve directly on the driver.
# Above it, an iterative solver is used and the matrix is never built.
MAX_DIRECT_GENRES = 500

TOLERANCE = 1e-10


def fit_genre_effects(genre_summary: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Return ``genre, n, effect`` from rating totals per ``genres`` string, including null.

    This is a ridge regression of the mean-centered rating on genre indicators. Ratings with the
    same genres have identical features, so their counts and sums are sufficient statistics.
    """
    if not lam > 0:
        raise ValueError("lam must be positive for the minimum to be unique")
    combinations = materialize(genre_summary.select("genres", "n", "total"))
    mu = combinations.selectExpr("sum(total) / sum(n)").scalar()
    exploded = explode_genres(combinations)
    genres = exploded.groupBy("genre").agg(
        expr("sum(n) AS n"), expr("sum(total) AS total")
    )
    genres = genres.select("genre", "n", (col("total") - col("n") * mu).alias("target"))

    collected_genres = genres.limit(MAX_DIRECT_GENRES + 1).toArrow()
    if len(collected_genres) <= MAX_DIRECT_GENRES:
        return _solve_direct(collected_genres, exploded, lam)
    return _solve_iteratively(materialize(genres), exploded, lam)


def _solve_direct(genres: pa.Table, exploded: DataFrame, lam: float) -> DataFrame:
    """Count genre co-occurrences in Spark, then solve the normal equations on the driver."""
    genre_index = {genre: i for i, genre in enumerate(genres["genre"].to_pylist())}
    genre_pairs = exploded.withColumn("other", explode(genre_tokens()))
    matrix = lam * np.eye(len(genre_index))
    for genre, other, n in genre_pairs.groupBy("genre", "other").sum("n").collect():
        matrix[genre_index[genre], genre_index[other]] += n
    effects = pa.array(np.linalg.solve(matrix, genres["target"].to_numpy()))
    genre_effects = genres.drop_columns("target").append_column("effect", effects)
    return exploded.sparkSession.createDataFrame(genre_effects)


def _solve_iteratively(genres: DataFrame, exploded: DataFrame, lam: float) -> DataFrame:
    def apply_genre_coupling(genre_values: DataFrame) -> DataFrame:
        """Return each genre's off-diagonal terms: the contributions of its co-occurring genres."""
        joined = lookup(exploded, "genre", genre_values)
        combination_sums = materialize_unless_small(
            joined.groupBy("genres").agg(expr("sum(value) AS combined"))
        )
        return lookup(joined, "genres", combination_sums, probe=exploded).selectExpr(
            "genre", "n * (combined - value) AS value"
        )

    return solve_ridge(genres, "genre", apply_genre_coupling, lam, TOLERANCE)
