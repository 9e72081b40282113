"""Top-k recommendations that blend a movie's popularity with its rating effect.

Ranking by predicted rating alone favours highly rated niche movies, and ranking by popularity alone
favours popular but poorly rated ones. Each movie is scored as ``ln(raters) + weight * effect``,
where ``effect`` is its regularized effect in stars, so weight 0 gives the popularity ranking. All
users share one ranking, which keeps the results exact at a cost that scales with the rating count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.sql import double_literal
from halfstar.models.effects import DEFAULT_LAM
from halfstar.models.list_quality import liked_candidates, list_quality
from halfstar.models.recommend import LIST_LENGTH, best_unrated
from halfstar.operators.merge import RATING_KEY_COLUMNS, USABLE_RATING_CONDITION
from halfstar.operators.split import HashSampler, stratified_hash_split
from halfstar.runtime import (
    keeps_only_result,
    map_concurrently,
    materialize,
    materialize_with_metrics,
    step,
)

# Default tuning grid. At weight 1, one extra star is equivalent to 2.7 times as many raters.
CANDIDATE_WEIGHTS = (0.0, 0.5, 1.0, 2.0, 4.0)


@keeps_only_result
def recommend_blended(
    ratings: DataFrame, movies: DataFrame, weight: float, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unrated catalogue movies as ``user_id, rank, movie_id, score``.

    Rows with a null user, movie or rating are ignored. Repeated ratings all contribute to the
    effect, but their user counts as one rater. Ties are broken by ascending ``movie_id``.
    """
    history = _RatingHistory.of(ratings, movies)
    return history.lists(history.seen.select("user_id").distinct(), weight, k)


def tune_weight(
    ratings: DataFrame,
    movies: DataFrame,
    weights: Sequence[float] = CANDIDATE_WEIGHTS,
    k: int = LIST_LENGTH,
) -> float:
    """Return the weight with the highest NDCG on a stratified 10% holdout of the ratings.

    Ties go to the earliest weight. If the holdout has no liked movies, the first weight is returned.
    """
    with step(ratings.sparkSession):
        split_ratings = materialize(
            stratified_hash_split(ratings, HashSampler("blend"))
        )
        train = split_ratings.filter("NOT is_test")
        valid = split_ratings.filter("is_test")
        liked = materialize(liked_candidates(train, valid, movies))
        eval_users = materialize(liked.select("user_id").distinct())
        history = _RatingHistory.of(train, movies)
        recommendations = map_concurrently(
            ratings.sparkSession,
            lambda weight: history.lists(eval_users, weight, k),
            weights,
        )
        names = [f"list{index}" for index in range(len(weights))]
        ndcg = (
            list_quality(dict(zip(names, recommendations)), liked, k)
            .filter("measure = 'ndcg'")
            .first()
        )
    # Round so that floating-point summation order cannot break ties.
    ndcg_scores = [round(ndcg[name] or 0.0, 9) for name in names]
    return weights[ndcg_scores.index(max(ndcg_scores))]


@dataclass(frozen=True)
class _RatingHistory:
    """Distinct user-movie pairs (``seen``) and each candidate movie's rater count and effect."""

    seen: DataFrame
    candidates: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, movies: DataFrame) -> _RatingHistory:
        agg_exprs = expr("count(*) AS n"), expr("sum(rating) AS total")
        pair_totals, [mu] = materialize_with_metrics(
            ratings.filter(USABLE_RATING_CONDITION)
            .groupBy(*RATING_KEY_COLUMNS)
            .agg(*agg_exprs),
            "sum(total) / sum(n)",
        )
        effect_sql = f"(sum(total) - sum(n) * {double_literal(mu)}) / (sum(n) + {double_literal(DEFAULT_LAM)})"
        movie_stats = pair_totals.groupBy("movie_id").agg(
            expr("count(*) AS raters"), expr(f"{effect_sql} AS effect")
        )
        return cls(
            pair_totals.select(*RATING_KEY_COLUMNS),
            materialize(movie_stats.join(movies, "movie_id", "left_semi")),
        )

    def lists(self, users: DataFrame, weight: float, k: int) -> DataFrame:
        score_sql = f"ln(raters) + {double_literal(weight)} * effect"
        scored_movies = self.candidates.selectExpr("movie_id", f"{score_sql} AS effect")
        recommendations = best_unrated(
            users.selectExpr("user_id", "0 AS base"), self.seen, scored_movies, k
        )
        return recommendations.withColumnRenamed("pred", "score")
