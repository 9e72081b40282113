"""Merge delivery batches into the current ratings and movie catalogue tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.operators.joins import lookup
from halfstar.sizes import fits_broadcast

RATING_KEY_COLUMNS = ("user_id", "movie_id")

# The timestamp is nullable; the key columns and the rating are required.
USABLE_RATING_CONDITION = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
)

# For duplicate keys, keep the latest timestamp (nulls sort earliest), then the highest rating.
_PRECEDENCE_COLUMNS = ("ts", "rating")


def select_rating_versions(ratings: DataFrame) -> DataFrame:
    """Return the usable ratings, each counted as one version of its (user, movie) key."""
    return ratings.filter(USABLE_RATING_CONDITION).selectExpr(
        *RATING_KEY_COLUMNS, "rating", "ts", "1L AS n_versions"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, with the version count in ``n_versions``.

    The result can be unioned with new versions and passed in again for incremental updates.
    """
    latest_expr = f"max(struct({', '.join(_PRECEDENCE_COLUMNS)})) AS winner"
    return (
        versions.groupBy(*RATING_KEY_COLUMNS)
        .agg(expr(latest_expr), expr("sum(n_versions) AS n_versions"))
        .select(*RATING_KEY_COLUMNS, "winner.rating", "winner.ts", "n_versions")
    )


@dataclass(frozen=True)
class MergeRule:
    """Define how numbered deliveries are upserted into a table with one record per key.

    ``fold`` compacts rows by key and must give the same result whether or not parts of its input
    were already compacted. ``entries`` converts compacted rows to the output table, adding the
    ``action`` that the given delivery applied to each record: 'inserted', 'updated' or 'kept'.
    """

    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    entries: Callable[[DataFrame, int], DataFrame]

    def merge(self, batches: Sequence[DataFrame], delivery: int) -> DataFrame:
        """Merge compacted batches. The first batch is not shuffled if the others are small."""
        base_df, *update_batches = batches
        if not update_batches:
            return self.entries(base_df, delivery)
        updates_df = reduce(DataFrame.unionByName, update_batches)
        update_keys_df = updates_df.select(*self.keys)
        if not fits_broadcast(update_keys_df):
            return self.entries(self.fold(base_df.unionByName(updates_df)), delivery)
        candidates_df = lookup(
            base_df, self.keys, update_keys_df, how="left_semi"
        ).unionByName(updates_df)
        unchanged_df = lookup(base_df, self.keys, update_keys_df, how="left_anti")
        return self.entries(
            unchanged_df.unionByName(self.fold(candidates_df)), delivery
        )


def delivered_ratings(ratings: DataFrame, delivery: int) -> DataFrame:
    """Tag the usable ratings with their delivery number, as input for ``RATINGS_MERGE_RULE``."""
    delivery_exprs = f"{delivery} AS won_in", f"{delivery} AS first_in"
    return ratings.filter(USABLE_RATING_CONDITION).selectExpr(
        *RATING_KEY_COLUMNS, "rating", "ts", *delivery_exprs
    )


def _deduplicate_ratings(rows: DataFrame) -> DataFrame:
    """Keep the latest rating per key. Stale or identical ratings never replace the existing one."""
    latest_expr = (
        f"max(struct({', '.join(_PRECEDENCE_COLUMNS)}, -won_in AS earliness)) AS winner"
    )
    return (
        rows.groupBy(*RATING_KEY_COLUMNS)
        .agg(expr(latest_expr), expr("min(first_in) AS first_in"))
        .selectExpr(
            *RATING_KEY_COLUMNS,
            "winner.rating",
            "winner.ts",
            "-winner.earliness AS won_in",
            "first_in",
        )
    )


def _resolve_rating_actions(rows: DataFrame, delivery: int) -> DataFrame:
    action_expr = f"decode({delivery}, first_in, 'inserted', won_in, 'updated', 'kept')"
    return rows.selectExpr(
        *RATING_KEY_COLUMNS, "rating", "ts", f"{action_expr} AS action"
    )


def delivered_movies(movies: DataFrame, delivery: int) -> DataFrame:
    """Keep each movie's last row by ``line_id`` in a delivery, as input for ``MOVIES_MERGE_RULE``."""
    version_expr = f"struct({delivery} AS delivery, struct(title, genres) AS text)"
    grouped_movies = movies.filter("movie_id IS NOT NULL").groupBy("movie_id")
    return grouped_movies.agg(expr(f"array(max_by({version_expr}, line_id)) AS newest"))


def _compact_movie_versions(rows: DataFrame) -> DataFrame:
    """Keep each movie's two latest versions; the older one is needed for change detection."""
    latest_versions_expr = (
        "slice(sort_array(flatten(collect_list(newest)), false), 1, 2) AS newest"
    )
    return rows.groupBy("movie_id").agg(expr(latest_versions_expr))


def _resolve_movie_actions(rows: DataFrame, delivery: int) -> DataFrame:
    action_expr = f"""CASE WHEN newest[0].delivery != {delivery} THEN 'kept'
                      WHEN size(newest) = 1 THEN 'inserted'
                      WHEN newest[0].text = newest[1].text THEN 'kept' ELSE 'updated' END"""
    attribute_exprs = (
        "newest[0].text.title AS title",
        "newest[0].text.genres AS genres",
    )
    return rows.selectExpr("movie_id", *attribute_exprs, f"{action_expr} AS action")


RATINGS_MERGE_RULE = MergeRule(
    RATING_KEY_COLUMNS, _deduplicate_ratings, _resolve_rating_actions
)
MOVIES_MERGE_RULE = MergeRule(
    ["movie_id"], _compact_movie_versions, _resolve_movie_actions
)
