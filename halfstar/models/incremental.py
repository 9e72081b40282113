"""Update movie effects incrementally, without rescanning the rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.sql import double_literal
from halfstar.models.effects import DEFAULT_LAM
from halfstar.operators.moments import drop_null_ratings
from halfstar.sources.running import RunningTable


class StoredMovieEffects:
    """Stores each movie's rating count and sum rather than its effect.

    These totals are additive across batches. Effects are derived on read, for the current mean and
    any regularization strength, so the result always matches a full refit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = RunningTable(spark, folder, _merge_totals)

    def add(self, totals: DataFrame, source: str, sequence: int = 0) -> bool:
        """Merge a batch of ``movie_totals`` unless already applied; see ``RunningTable.add``."""
        return self._totals.add(totals, source, sequence)

    def read(
        self, lam: float = DEFAULT_LAM, without: DataFrame | None = None
    ) -> DataFrame:
        """Return the current ``movie_id, n, mu, effect``.

        If given, ``without`` holds previously added totals to exclude from the result.
        """
        totals = self._totals.read()
        if without is not None:
            negated_totals = without.selectExpr("movie_id", "-n", "-total")
            totals = _merge_totals(totals.union(negated_totals)).filter("n > 0")
        mu = totals.selectExpr("sum(total) / sum(n)").scalar()
        return totals.withColumn("mu", mu).selectExpr(
            "movie_id",
            "n",
            "mu",
            f"(total - n * mu) / (n + {double_literal(lam)}) AS effect",
        )


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate the non-null ratings into ``movie_id, n, total``."""
    return _merge_totals(
        drop_null_ratings(ratings).selectExpr("movie_id", "1L AS n", "rating AS total")
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(
        expr("sum(n) AS n"), expr("sum(total) AS total")
    )
