"""Test the resumable analysis pipeline and the CLI."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from halfstar.cli import main
from halfstar.plans import analysis, maintenance
from halfstar.plans.analysis import (
    Analysis,
    Settings,
    RatingsChecksum,
    write_verified_splits,
)
from halfstar.plans.report import BAND_TABLES, CHART_COLUMNS, read_band_points
from halfstar.queries.catalog import QUERIES
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA, table_path
from halfstar.sources.versioned import MANIFEST, VersionedFolder, read_versioned_table
from tests.helpers import assert_same_rows, make_df, read_pandas_table, write_text
from tests.test_charts import EPOCH_DAYS, brute_force_band


def list_committed_versions(output_dir: str) -> set[Path]:
    return {manifest.parent for manifest in Path(output_dir).glob(f"*/*/{MANIFEST}")}


def get_stage_names(versions: set[Path]) -> list[str]:
    return sorted(version.parent.name for version in versions)


@pytest.fixture(scope="module")
def files(awkward_data, tmp_path_factory) -> tuple[str, str]:
    folder = tmp_path_factory.mktemp("delivery")
    return tuple(
        write_text(folder / f"{table}.dat", read_pandas_table(awkward_data, table).line)
        for table in ("rating_lines", "movie_lines")
    )


@pytest.fixture(scope="module")
def resumed(spark, files, tmp_path_factory) -> tuple[str, set[Path]]:
    """Interrupt the pipeline in its third stage, then resume it through the CLI."""
    output_dir = str(tmp_path_factory.mktemp("study"))

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(analysis.split, "with_validation", interrupt)
        Analysis(spark, *files, output_dir).run()
    versions_before = list_committed_versions(output_dir)
    assert (
        main(
            [
                "analyze",
                "--ratings",
                files[0],
                "--movies",
                files[1],
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    return output_dir, versions_before


def test_resume_runs_only_unfinished_stages(resumed):
    output_dir, versions_before = resumed
    assert get_stage_names(versions_before) == ["holdout", "interactions"]
    new_versions = list_committed_versions(output_dir) - versions_before
    assert get_stage_names(new_versions) == [
        "evaluation",
        "leaderboard",
        "model",
        "report",
        "splits",
    ]


def test_resumed_run_matches_uninterrupted_run(spark, files, resumed, tmp_path):
    expected_splits = Analysis(spark, *files, str(tmp_path)).splits
    assert get_stage_names(list_committed_versions(str(tmp_path))) == ["splits"]
    for split in analysis.SPLIT_NAMES:
        assert_same_rows(
            read_versioned_table(spark, f"{resumed[0]}/splits", split),
            expected_splits.table(split),
        )


def test_report_describes_only_dev_set(spark, files, resumed):
    pipeline = Analysis(spark, *files, resumed[0])
    dev_rows = (
        pipeline.splits.table("train").union(pipeline.splits.table("valid")).collect()
    )
    report = pipeline.report
    n_holdout = pipeline.splits.table("holdout").count()
    assert set(CHART_COLUMNS) < set(report.schemas)
    assert_same_rows(
        report.table("row_counts"), [("dev", len(dev_rows)), ("holdout", n_holdout)]
    )
    assert_same_rows(
        report.table("column_profile").select("column_name", "n_distinct"),
        [
            (column, len({row[column] for row in dev_rows}))
            for column in dev_rows[0].asDict()
        ],
    )
    same_title_ids = [row.movie_id for row in dev_rows if row.title == "Twin (1990)"]
    assert_same_rows(
        report.table("duplicate_titles")
        .where("title = 'Twin (1990)'")
        .select("movie_id", "n"),
        [
            (movie_id, same_title_ids.count(movie_id))
            for movie_id in set(same_title_ids)
        ],
    )
    genre_movie_pairs = {
        (name, row.movie_id)
        for row in dev_rows
        for name in (row.genres or "").split("|")
        if name
    }
    genre_names = [name for name, _ in genre_movie_pairs]
    assert_same_rows(
        report.table("genre_vocabulary").select("genre", "n_movies"),
        [(name, genre_names.count(name)) for name in set(genre_names)],
    )
    assert report.table("genre_stats").count() == len(set(genre_names))


def test_report_contains_both_confidence_bands_for_dev_set(spark, files, resumed):
    pipeline = Analysis(spark, *files, resumed[0])
    dev_df = pipeline.splits.table("train").union(pipeline.splits.table("valid"))
    expected = []
    for chart, x_expr in zip(BAND_TABLES, ["release_year", EPOCH_DAYS]):
        xs, ys = np.array(
            dev_df.groupBy(expr(x_expr)).avg("rating").dropna().collect()
        ).T
        expected += [(chart, *point) for point in brute_force_band(xs, ys)]
    assert_same_rows(read_band_points(pipeline.report), expected, 1e-7)


def test_changed_setting_reruns_only_dependent_stages(spark, files, resumed):
    output_dir, _ = resumed
    versions_before = list_committed_versions(output_dir)
    Analysis(spark, *files, output_dir).run()
    assert list_committed_versions(output_dir) == versions_before
    Analysis(spark, *files, output_dir, Settings(refit_mean=True)).run()
    assert get_stage_names(list_committed_versions(output_dir) - versions_before) == [
        "evaluation",
        "model",
    ]


def test_changed_input_files_replace_stored_table(spark, files, tmp_path):
    for lines in (["1::999::3::4"], ["1::999::3::4", "2::999::3::4"]):
        ratings_path = write_text(tmp_path / "ratings.dat", lines)
        version = Analysis(
            spark, ratings_path, files[1], str(tmp_path / "out")
        ).interactions
        assert version.table("interactions").count() == len(lines)


def test_split_checksum_detects_missing_or_duplicate_rows(spark, tmp_path):
    row_a, row_b = (1, 1, 3.0, 0), (2, 1, 3.0, 0)
    checksum = RatingsChecksum(
        *make_df(spark, [row_a, row_b]).selectExpr(*RatingsChecksum.sql()).first()
    )

    def write_splits(*rows: tuple) -> dict[str, int]:
        with VersionedFolder(spark, str(tmp_path)).new_version() as version:
            splits_df = make_df(spark, rows, f"{RATING_SCHEMA}, side STRING")
            write_verified_splits(splits_df, "abc", checksum, version)
        assert version.facts["sizes"] == {
            split: version.table(split).count() for split in "abc"
        }
        return version.facts["sizes"]

    assert write_splits((*row_a, "a"), (*row_b, "b")) == {"a": 1, "b": 1, "c": 0}
    with pytest.raises(RuntimeError, match="exactly once"):
        write_splits((*row_a, "a"), (*row_a, "b"))


def test_missing_input_exits_with_error_message(spark, files, tmp_path, capsys):
    missing_path = str(tmp_path / "missing.dat")
    input_args = ["--ratings", files[0], "--movies", missing_path]
    assert main(["analyze", *input_args, "--output", str(tmp_path)]) == 1
    assert f"no movie files at {missing_path}" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_predict_command_uses_pipeline_model(spark, awkward_data, resumed, tmp_path):
    pairs_path = table_path(awkward_data, "test_ratings")
    movies_path = table_path(awkward_data, "movies")
    input_args = [
        "--model",
        f"{resumed[0]}/model",
        "--pairs",
        pairs_path,
        "--catalogue",
        movies_path,
    ]
    assert main(["predict", *input_args, "--output", str(tmp_path), "--fallback"]) == 0
    predictions = read_versioned_table(spark, str(tmp_path), "predictions")
    assert (
        predictions.where("pred BETWEEN 0.5 AND 5").count()
        == spark.read.parquet(pairs_path).count()
    )


def test_ingestion_commands(spark, tmp_path, capsys):
    # Synthetic input batch with a deliberately truncated line and a duplicate ID.
    ratings_path = write_text(
        tmp_path / "inbox" / "ratings.dat", ["1::2::3::4", "1::2"]
    )
    movies_path = write_text(
        tmp_path / "movies.dat", ["2::Old (1999)::A", "2::New (1999)::A"]
    )
    check_dir, ratings_table, catalogue_table, watch_dir = (
        str(tmp_path / f"output{n}") for n in range(4)
    )
    base_ratings_path = str(tmp_path / "history")
    base_movies_path = str(tmp_path / "listed")
    make_df(spark, [(1, 2, 1.0, 0)]).write.parquet(base_ratings_path)
    make_df(spark, [], MOVIE_SCHEMA).write.parquet(base_movies_path)

    assert (
        main(
            [
                "check",
                "--ratings",
                ratings_path,
                "--movies",
                movies_path,
                "--output",
                check_dir,
            ]
        )
        == 0
    )
    merge_args = ["merge-ratings", "--ratings", ratings_path, "--table", ratings_table]
    assert main(merge_args) == 1
    assert main([*merge_args, "--start-from", base_ratings_path]) == 0
    merge_args = ["merge-movies", "--movies", movies_path, "--table", catalogue_table]
    assert main([*merge_args, "--start-from", base_movies_path]) == 0
    assert (
        main(["watch", "--ratings", str(tmp_path / "inbox"), "--output", watch_dir])
        == 0
    )

    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("field_count", "repeated_id", "updated", "inserted")
    )
    assert_same_rows(
        maintenance.read_current_ratings(spark, ratings_table), [(1, 2, 3.0, 4)]
    )
    assert_same_rows(
        maintenance.read_current_catalogue(spark, catalogue_table),
        [(2, "New (1999)", "A")],
    )
    assert spark.read.parquet(f"{watch_dir}/lines").count() == 2


def test_query_commands(spark, awkward_data, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    output_dir = str(tmp_path / "years")
    assert (
        main(["query", "release_year", "--data", awkward_data, "--save", output_dir])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir), QUERIES["release_year"](spark, awkward_data)
    )
