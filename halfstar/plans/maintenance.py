"""Incrementally update stored tables with new batches.

A batch is identified by its content hash, so it is applied only once even if it is redelivered
under another name. Every job here is therefore idempotent: rerunning it, including after an
interruption, returns the same rows.
"""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from halfstar.functions.dates import review_year
from halfstar.models.effects import DEFAULT_LAM
from halfstar.models.incremental import StoredMovieEffects, movie_totals
from halfstar.operators.features import build_featured_ratings
from halfstar.operators.merge import (
    MOVIES_MERGE_RULE,
    RATINGS_MERGE_RULE,
    USABLE_RATING_CONDITION,
    MergeRule,
    delivered_movies,
    delivered_ratings,
)
from halfstar.runtime import COMPACT_PARQUET_OPTIONS, materialize, step
from halfstar.sources.delimited import (
    compute_content_hash,
    format_ratings,
    parse_movies,
    parse_ratings,
)
from halfstar.sources.running import RunningTable
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.versioned import Version, VersionedFolder

# Batch id of a table's initial load.
HISTORY = "history"

FEATURED_COLUMNS = (
    *RATING_COLUMNS,
    "title",
    "genres",
    "release_year",
    "review_date",
    "review_year",
    "review_delay",
)


class _MergeOnReadTable:
    """Stores each deduplicated batch as a delta, so the cost of a merge scales with batch size."""

    def __init__(self, spark: SparkSession, folder: str, rule: MergeRule):
        self._rule = rule
        self._table = RunningTable(spark, f"{folder}/table", rule.fold, keys=rule.keys)

    def start(self, build_batch: Callable[[int], DataFrame]) -> None:
        self._table.add(build_batch(0), HISTORY)

    def merge(
        self, build_batch: Callable[[int], DataFrame], batch_id: str
    ) -> DataFrame:
        """Apply a batch if it is new. ``build_batch`` takes the batch number and returns its rows."""
        applied_batches = self._table.applied()
        batch_number = applied_batches.get(batch_id, len(applied_batches))
        if batch_id not in applied_batches:
            self._table.add(build_batch(batch_number), batch_id, batch_number)
        return self._rule.merge(self._table.parts(), batch_number)

    def read(self) -> DataFrame:
        return self._rule.merge(self._table.parts(), 0).drop("action")


def init_current_ratings(history_df: DataFrame, folder: str) -> None:
    """Store the current rating per user and movie, unless the table is already initialized."""
    _write_quarantine(
        format_ratings(history_df.filter(f"NOT ({USABLE_RATING_CONDITION})")),
        folder,
        HISTORY,
    )
    table = _MergeOnReadTable(history_df.sparkSession, folder, RATINGS_MERGE_RULE)
    table.start(partial(delivered_ratings, history_df))


def upsert_ratings(lines: DataFrame, folder: str) -> DataFrame:
    """Upsert a batch of rating lines and return the current ratings with an ``action`` column.

    Invalid lines are quarantined. Readers see the old table until the merge is complete.
    """
    table = _MergeOnReadTable(lines.sparkSession, folder, RATINGS_MERGE_RULE)
    batch_id = compute_content_hash(lines)

    def build_batch(batch_number: int) -> DataFrame:
        invalid_line = expr(f"IF({USABLE_RATING_CONDITION}, NULL, line)")
        parsed_df = materialize(
            parse_ratings(lines).withColumn("line", invalid_line),
            **COMPACT_PARQUET_OPTIONS,
        )
        _write_quarantine(parsed_df.filter("line IS NOT NULL"), folder, batch_id)
        return delivered_ratings(parsed_df, batch_number)

    with step(lines.sparkSession):
        return table.merge(build_batch, batch_id)


def read_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rating for each user and movie."""
    return _MergeOnReadTable(spark, folder, RATINGS_MERGE_RULE).read()


def init_catalogue(movies: DataFrame, folder: str) -> None:
    """Store a copy of the catalogue as the upsert target, unless it is already initialized."""
    table = _MergeOnReadTable(movies.sparkSession, folder, MOVIES_MERGE_RULE)
    table.start(partial(delivered_movies, movies.withColumn("line_id", lit(0))))


def upsert_movies(lines: DataFrame, folder: str) -> DataFrame:
    """Upsert numbered catalogue lines and return the catalogue with an ``action`` column.

    The last line for each id replaces its entry, and lines without a parseable id are quarantined.
    Readers see the old table until the merge is complete.
    """
    # Line order affects the result, so include line_id in the content hash.
    batch_id = compute_content_hash(
        lines.selectExpr("concat_ws(' ', string(line_id), line) AS line")
    )

    def build_batch(batch_number: int) -> DataFrame:
        parsed_df = parse_movies(lines)
        _write_quarantine(parsed_df.filter("movie_id IS NULL"), folder, batch_id)
        return delivered_movies(parsed_df, batch_number)

    return _MergeOnReadTable(lines.sparkSession, folder, MOVIES_MERGE_RULE).merge(
        build_batch, batch_id
    )


def read_current_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the catalogue with all batches applied."""
    return _MergeOnReadTable(spark, folder, MOVIES_MERGE_RULE).read()


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines rejected by merges into a folder, as ``delivery, file_name, line_id, line``."""
    return RunningTable(spark, f"{folder}/quarantine").read()


def write_featured_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Write the ratings with their features, partitioned by review year, and return the table.

    Overwrites the whole table, or only the partitions in ``years`` if given, even when there are
    no new rows for them. Files for other years remain in the versions that wrote them.
    """
    versions = VersionedFolder(ratings.sparkSession, folder)
    layers = {}
    if years is not None:
        years = sorted(set(years))
        ratings = ratings.filter(review_year().isin(years))
        if latest_version := versions.latest():
            layers = {
                name: layer_years
                for name, layer_years in latest_version.facts["layers"].items()
                if layer_years is None or not set(layer_years) <= set(years)
            }
    features_df = build_featured_ratings(ratings, movies).select(*FEATURED_COLUMNS)
    with versions.new_version(builds_on=list(layers)) as version:
        version.write(
            "ratings", features_df.hint("rebalance", "review_year"), ["review_year"]
        )
        version.facts["layers"] = {**layers, version.path.name: years}
    return read_featured_ratings(ratings.sparkSession, folder)


def read_featured_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read each year of the feature table from its latest write. Year filters prune partitions."""
    versions = VersionedFolder(spark, folder)
    current_version = versions.current()
    layer_dfs = []
    overwritten_years = []
    for name, years in sorted(current_version.facts["layers"].items(), reverse=True):
        df = Version(versions.path / name, current_version.schemas).table("ratings")
        layer_dfs.append(
            df.filter(df.review_year.isNull() | ~df.review_year.isin(overwritten_years))
        )
        overwritten_years += years or []
    return reduce(DataFrame.union, layer_dfs)


def init_movie_effects(history_df: DataFrame, folder: str) -> None:
    """Store movie effects from historical ratings in a form that supports incremental updates."""
    StoredMovieEffects(history_df.sparkSession, folder).add(
        movie_totals(history_df), source=HISTORY
    )


def refresh_movie_effects(
    lines: DataFrame, folder: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Apply a batch to the stored effects; return each movie's count and effect before and after."""
    effects = StoredMovieEffects(lines.sparkSession, folder)
    batch_totals_df = materialize(movie_totals(parse_ratings(lines)))
    effects.add(batch_totals_df, source=compute_content_hash(lines))
    before_df = effects.read(lam, without=batch_totals_df).selectExpr(
        "movie_id", "n AS n_before", "effect AS effect_before"
    )
    after_df = effects.read(lam).selectExpr(
        "movie_id", "n AS n_after", "effect AS effect_after"
    )
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            expr("coalesce(max(n_before), 0) AS n_before"),
            expr("max(n_after) AS n_after"),
            expr("max(effect_before) AS effect_before"),
            expr("max(effect_after) AS effect_after"),
        )
    )


def _write_quarantine(lines: DataFrame, folder: str, batch_id: str) -> None:
    """Append lines to the quarantine table once per batch, with file name and line id if known."""
    source_columns = [
        expr(
            f"CAST({name if name in lines.columns else 'NULL'} AS {data_type}) AS {name}"
        )
        for name, data_type in (("file_name", "STRING"), ("line_id", "BIGINT"))
    ]
    quarantine_df = lines.select(
        lit(batch_id).alias("delivery"), *source_columns, "line"
    )
    RunningTable(lines.sparkSession, f"{folder}/quarantine").add(
        quarantine_df, batch_id
    )
