"""Tests that upserts and overwrites are safe to interrupt and retry."""

import pytest

from halfstar.cli import main
from halfstar.plans import ingest, maintenance, promotion
from halfstar.sources.paths import SharedPath
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_COLUMNS, SCHEMAS
from halfstar.sources.versioned import read_versioned_table
from tests.helpers import assert_same_rows, executed_plan, make_df

IN_2001, IN_2011 = 1_000_000_000, 1_300_000_000


def make_numbered_lines(spark, *lines: str):
    """Build a DataFrame of numbered synthetic lines, which may be deliberately malformed."""
    rows = [(line_number, "file", line) for line_number, line in enumerate(lines)]
    return make_df(spark, rows, SCHEMAS["rating_lines"])


def stop_before_commit(*_):
    raise InterruptedError


def test_each_line_is_accepted_or_quarantined(spark, tmp_path):
    ingest.quarantine_invalid_rating_lines(
        make_numbered_lines(spark, "1::2::3::4", "1::2::3.7::4", ""), str(tmp_path)
    )
    lines = read_versioned_table(spark, str(tmp_path), "lines")
    assert_same_rows(
        lines.filter("NOT quarantined").select(*RATING_COLUMNS), [(1, 2, 3.0, 4)]
    )
    assert_same_rows(
        lines.filter("quarantined").select("file_name", "line", "verdict"),
        [("file", "1::2::3.7::4", "off_scale"), ("file", "", "blank")],
    )


def test_upsert_ratings_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    history = [(1, 1, 3.0, 10), (1, 2, 3.0, 10), (1, 3, 3.0, None), (1, 4, 3.0, 10)]
    maintenance.init_current_ratings(
        make_df(spark, [*history, (1, None, 3.0, 10)]), folder
    )
    stale = "1::1::5::9"
    higher_rating = "1::2::4::10"
    with_ts = "1::3::1::0"
    without_ts = "1::4::5"
    lines = make_numbered_lines(
        spark, stale, higher_rating, with_ts, without_ts, "2::1::2", "x::1::2::3"
    )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SharedPath, "create_text", stop_before_commit)
        maintenance.upsert_ratings(lines, folder)
    assert_same_rows(maintenance.read_current_ratings(spark, folder), history)

    expected = [
        (1, 1, 3.0, 10, "kept"),
        (1, 2, 4.0, 10, "updated"),
        (1, 3, 1.0, 0, "updated"),
        (1, 4, 3.0, 10, "kept"),
        (2, 1, 2.0, None, "inserted"),
    ]
    assert_same_rows(maintenance.upsert_ratings(lines, folder), expected)
    assert_same_rows(maintenance.upsert_ratings(lines, folder), expected)
    replay_result = maintenance.upsert_ratings(
        make_numbered_lines(spark, higher_rating, with_ts), folder
    )
    assert_same_rows(replay_result, [(*row[:-1], "kept") for row in expected])
    rejected = [(None, None, "1::::3.0::10"), ("file", 5, "x::1::2::3")]
    assert_same_rows(
        maintenance.read_quarantine(spark, folder).drop("delivery"), rejected
    )


def test_upsert_movies_keeps_last_record_even_with_empty_fields(spark, tmp_path):
    folder = str(tmp_path)
    catalogue = make_df(spark, [(1, "A", None), (2, None, None)], MOVIE_SCHEMA)
    maintenance.init_catalogue(catalogue, folder)
    lines = make_numbered_lines(
        spark, "1::B::Drama", " 1 ::A", "3::C::Drama", "x::D::Drama"
    )
    expected = [
        (1, "A", "", "updated"),
        (2, None, None, "kept"),
        (3, "C", "Drama", "inserted"),
    ]
    assert_same_rows(maintenance.upsert_movies(lines, folder), expected)
    assert_same_rows(
        maintenance.read_quarantine(spark, folder).select("line"), [("x::D::Drama",)]
    )
    assert_same_rows(maintenance.upsert_movies(lines, folder), expected)
    replay_result = maintenance.upsert_movies(
        make_numbered_lines(spark, "3::C::Drama", "1::A"), folder
    )
    assert_same_rows(replay_result, [(*row[:-1], "kept") for row in expected])


def test_refresh_movie_effects_is_idempotent(spark, tmp_path):
    maintenance.init_movie_effects(make_df(spark, [(1, 1, 4.0, 0)]), str(tmp_path))
    lines = ["1::2::1::0", "1::::1::0", "1::3::NA::0"]
    first_result = maintenance.refresh_movie_effects(
        make_numbered_lines(spark, *lines), str(tmp_path), lam=1
    )
    replay_result = maintenance.refresh_movie_effects(
        make_numbered_lines(spark, *lines[::-1]), str(tmp_path), lam=1
    )
    assert_same_rows(
        first_result,
        [(1, 1, 1, 0.0, 1.0), (2, 0, 1, None, -0.5), (None, 0, 1, None, -0.5)],
    )
    assert_same_rows(replay_result, first_result)


def test_small_upsert_does_not_rewrite_or_shuffle_table(spark, tmp_path):
    def get_parquet_size_bytes() -> int:
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    columns = ["xxhash64(id) AS user_id", "1L AS movie_id", "3D AS rating", "id AS ts"]
    maintenance.init_current_ratings(
        spark.range(50_000).selectExpr(*columns), str(tmp_path)
    )
    initial_bytes = get_parquet_size_bytes()
    merged = maintenance.upsert_ratings(
        make_numbered_lines(spark, "1::2::4::1"), str(tmp_path)
    )
    assert get_parquet_size_bytes() < 1.02 * initial_bytes
    assert "LeftAnti, BuildRight" in executed_plan(merged)
    assert_same_rows(
        merged.groupBy("action").count(), [("kept", 50_000), ("inserted", 1)]
    )


def test_write_overwrites_full_table_or_only_selected_year_partitions(spark, tmp_path):
    movies = make_df(spark, [(1, "A (2000)", "Drama")], MOVIE_SCHEMA)

    def write(rating: float, timestamps=(IN_2001, IN_2011, None), years=None):
        ratings = make_df(spark, [(1, 1, rating, ts) for ts in timestamps])
        table = maintenance.write_featured_ratings(
            ratings, movies, str(tmp_path), years
        )
        return table.select("review_year", "rating")

    write(1.0)
    assert_same_rows(write(2.0), [(2001, 2.0), (2011, 2.0), (None, 2.0)])
    files_2001 = set(tmp_path.rglob("review_year=2001/*.parquet"))
    assert_same_rows(write(3.0, years=[2011]), [(2001, 2.0), (2011, 3.0), (None, 2.0)])
    assert_same_rows(write(4.0, [IN_2001], years=[2011]), [(2001, 2.0), (None, 2.0)])
    assert files_2001 and files_2001 == set(
        tmp_path.rglob("review_year=2001/*.parquet")
    )
    assert_same_rows(write(5.0, [IN_2011]), [(2011, 5.0)])


def test_model_promotion_is_atomic_and_requires_improvement(
    spark, tmp_path, monkeypatch
):
    def make_training_data(rating: float, title: str) -> promotion.TrainingData:
        ratings = make_df(spark, [(1, 1, rating, 0), (2, 2, rating, 0)])
        return promotion.TrainingData(
            ratings, make_df(spark, [(1, title, None)], MOVIE_SCHEMA)
        )

    def promote(rating: float):
        return promotion.promote_best_model(
            make_training_data(3, "old"),
            make_training_data(rating, "new"),
            test,
            str(tmp_path),
        )

    def load_live_mean_and_title() -> tuple:
        model, movies = promotion.load_live_model(spark, str(tmp_path))
        return model.mu, movies.first().title

    def stop_before_live_commit(
        path: SharedPath, text: str, create_text=SharedPath.create_text
    ):
        return (
            stop_before_commit() if "/live/" in str(path) else create_text(path, text)
        )

    test = make_df(spark, [(1, 2, 5.0, 0), (1, 1, 1.0, 0), (3, 1, 1.0, 0)])
    expected_on_tie = [
        ("current", 2, 1, 1, 2.0, True),
        ("retrained", 2, 1, 1, 2.0, False),
    ]
    assert_same_rows(promote(3), expected_on_tie)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SharedPath, "create_text", stop_before_live_commit)
        promote(4)
    assert load_live_mean_and_title() == (3, "old")
    promote(4)
    assert load_live_mean_and_title() == (4, "new")

    pairs_path = str(tmp_path / "pairs")
    output_path = str(tmp_path / "scores")
    test.write.parquet(pairs_path)
    cli_args = [
        "--model",
        f"{tmp_path}/live",
        "--pairs",
        pairs_path,
        "--output",
        output_path,
    ]
    assert main(["predict", *cli_args]) == 0
    assert (
        read_versioned_table(spark, output_path, "predictions")
        .filter("pred = 4")
        .count()
        == 2
    )
