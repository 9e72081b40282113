"""Tests for the physical plan properties that queries need in order to scale."""

import re
from pathlib import Path

import pytest

from halfstar.models import grid
from halfstar.models.effects import EffectsModel
from halfstar.operators.features import build_featured_ratings
from halfstar.operators.joins import lookup, anti_join_on_shared_columns
from halfstar.operators.split import (
    HashSampler,
    stratified_hash_split,
    stratified_split,
)
from halfstar.queries import exploration, modelling
from halfstar.runtime import get_shared_folder
from halfstar.sizes import estimate_size_bytes, fits_broadcast
from halfstar.sources.tables import read_tables
from tests.helpers import (
    NO_BROADCAST,
    assert_cleans_up_shuffles,
    assert_same_rows,
    executed_plan,
    make_df,
    settings,
)


@pytest.mark.parametrize(
    "query, scans",
    [
        (exploration.release_year_volume, {"movie_id,rating", "movie_id,title"}),
        (exploration.genre_vocabulary, {"movie_id", "movie_id,genres"}),
        (exploration.approx_group_quantiles, {"user_id,rating", "movie_id,rating"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_data, query, scans):
    schemas = re.findall(
        r"ReadSchema: struct<(.*?)>", executed_plan(query(spark, sample_data))
    )
    assert {re.sub(r":\w+", "", schema) for schema in schemas} == scans


def test_splits_avoid_sorts_and_shuffle_only_to_count_duplicates(spark, written_plans):
    columns = [
        "id DIV 10 AS user_id",
        "1L AS movie_id",
        "id % 10 / 2 AS rating",
        "0L AS ts",
    ]
    df = spark.range(50_000).selectExpr(*columns)
    split_plans = [
        executed_plan(stratified_hash_split(df, HashSampler("tune"))),
        executed_plan(stratified_split(df)),
    ]
    operators = [
        re.findall("Exchange|Sort|Window", plan)
        for plan in (*written_plans, *split_plans)
    ]
    assert operators == [[], ["Exchange"], [], []]


@pytest.mark.parametrize(
    "query, n_tables",
    [
        (modelling.ladder_rmse, 1),
        (modelling.converged_effects, 2),
        (modelling.similar_movies, 1),
    ],
)
def test_fit_cleans_up_intermediate_tables(spark, awkward_data, query, n_tables):
    def list_scratch_tables() -> set[Path]:
        return set(
            Path(get_shared_folder(spark).removeprefix("file:")).rglob("_SUCCESS")
        )

    existing_tables = list_scratch_tables()
    assert query(spark, awkward_data).count() > 0
    assert len(list_scratch_tables() - existing_tables) == n_tables


def test_large_table_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, awkward_data, written_plans
):
    ratings, movies = read_tables(spark, awkward_data, "ratings", "movies")
    with settings(spark, NO_BROADCAST):
        predictions = EffectsModel.fit(ratings, movies=movies).predict(ratings, movies)
        results = [predictions, exploration.genre_stats(spark, awkward_data)]
        plans = [*map(executed_plan, results), *written_plans]
    assert not re.search("Broadcast|Cartesian|EvalPython", "\n".join(plans))


def test_large_input_plans_produce_same_effects(spark, awkward_data, monkeypatch):
    ratings, movies = read_tables(spark, awkward_data, "ratings", "movies")
    featured = build_featured_ratings(ratings, movies)
    reference_model = EffectsModel.fit(featured)
    monkeypatch.setattr(grid, "MANY_RATINGS", 1)
    monkeypatch.setattr(grid, "FEW_CELLS", 1)
    assert_same_rows(
        EffectsModel.fit(featured, movies=movies).parameters(),
        reference_model.parameters(),
    )


def test_long_titles_are_not_broadcast_despite_small_compressed_size(spark, tmp_path):
    ratings = make_df(spark, [(1, 1, 3.0, 0)])

    def get_lookup_plan(title_length: int, file_format: str) -> str:
        folder = str(tmp_path / f"{file_format}{title_length}")
        movies = spark.range(30_000, numPartitions=1).selectExpr(
            "id AS movie_id",
            f"repeat('x', {title_length}) AS title",
            "'Drama' AS genres",
        )
        movies.write.save(folder, file_format)
        stored_df = spark.read.load(folder, file_format)
        assert estimate_size_bytes(stored_df) < 500_000
        return executed_plan(lookup(ratings, "movie_id", stored_df))

    for file_format in ("parquet", "orc"):
        assert "Broadcast" in get_lookup_plan(20, file_format)
        assert "Broadcast" not in get_lookup_plan(2000, file_format)


def test_anti_join_handles_millions_of_duplicates_without_broadcast(
    spark, tmp_path, written_plans
):
    duplicates = spark.range(20_000_000).selectExpr(
        "1L AS user_id", "sign(id) AS rating"
    )
    duplicates.write.parquet(str(tmp_path / "copies"))
    stored_df = spark.read.parquet(str(tmp_path / "copies"))
    assert estimate_size_bytes(stored_df) < 1_000_000 and not fits_broadcast(stored_df)
    assert_same_rows(
        anti_join_on_shared_columns(stored_df, make_df(spark, [(1, 1, 1.0, 0)])),
        [(1, 0.0)],
    )
    assert "Broadcast" not in "".join(written_plans)


def test_latent_factor_recommendations_clean_up_shuffles(spark, awkward_data):
    query = modelling.latent_factor_recommendations
    assert_cleans_up_shuffles(spark, lambda: query(spark, awkward_data))


def test_recommendation_quality_cleans_up_shuffles(spark, awkward_data):
    query = modelling.recommendation_quality
    assert_cleans_up_shuffles(spark, lambda: query(spark, awkward_data))
