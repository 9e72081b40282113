"""Tests that streaming matches batch results regardless of arrival order, batch size or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar.functions.dates import nearest_day, nearest_week
from halfstar.models.effects import EffectsModel
from halfstar.models.grid import MOVIE_USER_FACTORS
from halfstar.models.metrics import rmse
from halfstar.operators import merge, moments
from halfstar.queries.catalog import QUERIES
from halfstar.queries.exploration import whole_genre_stats
from halfstar.sources.delimited import stream_lines
from halfstar.sources.tables import read_tables, stream_ratings, table_path
from halfstar.streaming import jobs
from tests.helpers import assert_same_rows, to_sorted_tuples, write_text


@pytest.fixture
def tables(spark, awkward_data):
    return read_tables(spark, awkward_data, "ratings", "movies")


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_restarts(spark, awkward_data, tmp_path):
    """Return a runner that streams ratings newest first, one file per batch, replaying one batch."""
    ratings = pq.read_table(table_path(awkward_data, "ratings"))
    newest_first = ratings.sort_by([("ts", "descending")])
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()

    def run(make_job) -> jobs.StreamJob:
        pq.write_table(newest_first[:500], input_dir / "a.parquet")
        pq.write_table(newest_first[500:900], input_dir / "b.parquet")
        make_job(str(job_dir)).catch_up(
            stream_ratings(spark, str(input_dir), files_per_batch=1)
        )
        delete_last_commit(job_dir)
        pq.write_table(newest_first[900:], input_dir / "c.parquet")
        job = make_job(str(job_dir))
        job.catch_up(stream_ratings(spark, str(input_dir), files_per_batch=1))
        return job

    return run


def test_ingests_each_line_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    job = jobs.RatingIngest(spark, str(job_dir))
    # Synthetic input, including deliberately malformed lines.
    write_text(input_dir / "a.txt", ["1::2::3::4", "1::2::3::4", "1::2::NA::4"])
    job.catch_up(stream_lines(spark, str(input_dir)))
    delete_last_commit(job_dir)
    write_text(input_dir / "b.txt", ["5::6::8::7::extra", ""])
    ingested_df = job.catch_up(stream_lines(spark, str(input_dir)))
    assert_same_rows(
        ingested_df.drop("review_date"),
        [(1, 2, 3.0, 4), (1, 2, 3.0, 4), (5, 6, 8.0, 7)],
    )
    assert_same_rows(job.quarantine(), [("1::2::NA::4",), ("",)])


def test_running_job_ingests_new_files(spark, tmp_path):
    write_text(tmp_path / "inbox" / "a.txt", ["1::2::3::4"])
    job = jobs.RatingIngest(spark, str(tmp_path / "job"))
    query = job.start(
        stream_lines(spark, str(tmp_path / "inbox")), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        Path(write_text(tmp_path / "b.txt", ["1::2::3::5"])).rename(
            tmp_path / "inbox" / "b.txt"
        )
        # A directory listing already in progress may miss the file, so wait for the next one too.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 2


def test_latest_ratings_match_batch(spark, tables, run_with_restarts):
    job = run_with_restarts(lambda job_dir: jobs.LatestRatings(spark, job_dir))
    assert_same_rows(
        job.read(), merge.latest_versions(merge.select_rating_versions(tables[0]))
    )


def test_daily_trend_matches_batch(spark, tables, run_with_restarts):
    job = run_with_restarts(lambda job_dir: jobs.DailyTrend(spark, job_dir))
    daily_stats_df = moments.summarize(tables[0], nearest_day().alias("day")).dropna()
    assert_same_rows(job.read(), daily_stats_df.selectExpr("day", "n", "total / n"))


def test_genre_stats_match_batch(spark, awkward_data, tables, run_with_restarts):
    job = run_with_restarts(lambda job_dir: jobs.GenreStats(spark, job_dir, tables[1]))
    assert_same_rows(job.read(), whole_genre_stats(spark, awkward_data).drop("rank"))


def test_movie_effects_match_batch(spark, tables, run_with_restarts):
    job = run_with_restarts(lambda job_dir: jobs.MovieEffects(spark, job_dir))
    batch_model = EffectsModel.fit(tables[0], ["movie_id"])
    assert_same_rows(job.read().drop("mu"), batch_model.tables["movie_id"])


def test_weekly_error_matches_batch(spark, tables, run_with_restarts):
    ratings_df, movies_df = tables
    model = EffectsModel.fit(ratings_df.filter("user_id < 50"), MOVIE_USER_FACTORS)
    job = run_with_restarts(
        lambda job_dir: jobs.WeeklyError(spark, job_dir, model, movies_df)
    )
    predictions_df = model.predict(moments.drop_null_ratings(ratings_df))
    assert_same_rows(job.predictions(), predictions_df)
    assert_same_rows(job.read(), rmse(predictions_df, nearest_week()))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_catalog_stream_resumes_from_checkpoint(spark, awkward_data, tmp_path, name):
    def run_and_collect() -> list[list[tuple]]:
        results = [QUERIES[name](spark, awkward_data, str(tmp_path))]
        if name == "stream_ingest_ratings":
            results.append(jobs.RatingIngest(spark, str(tmp_path)).quarantine())
        return [to_sorted_tuples(df) for df in results]

    first_run = run_and_collect()
    second_run = run_and_collect()
    delete_last_commit(tmp_path)
    for expected, repeated, resumed in zip(first_run, second_run, run_and_collect()):
        assert expected
        assert_same_rows(repeated, expected)
        assert_same_rows(resumed, expected)
