"""Tests for delimited text input, versioned folders, incremental tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar import runtime
from halfstar.sources import delimited, paths
from halfstar.sources.paths import SharedPath
from halfstar.sources.tables import read_table
from halfstar.sources.versioned import (
    VersionedFolder,
    write_versioned_table,
    read_versioned_table,
)
from tests.helpers import assert_same_rows, make_df, settings, write_text


def test_each_rating_line_parses_to_one_row(spark, tmp_path):
    # Synthetic lines, some deliberately malformed.
    cases = {
        "1::2::3.5::4": (1, 2, 3.5, 4),
        "": (None, None, None, None),
        "1::2": (1, 2, None, None),
        "1::2:::3::4": (1, 2, None, 4),
        '"1"::2::8::4::more': (None, 2, 8.0, 4),
    }
    input_path = write_text(tmp_path / "ratings.dat", [*cases, *cases])
    assert_same_rows(
        delimited.read_rating_files(spark, input_path), [*cases.values()] * 2
    )


def test_ratings_round_trip_through_text(spark, awkward_data, tmp_path):
    ratings = read_table(spark, awkward_data, "ratings")
    delimited.write_lines(delimited.format_ratings(ratings), str(tmp_path / "files"))
    assert_same_rows(
        delimited.read_rating_files(spark, str(tmp_path / "files")), ratings
    )


def test_movie_titles_are_read_verbatim(spark, tmp_path):
    cases = {
        '1::"Q" Tale: Two, The (1995)::A|B': (1, '"Q" Tale: Two, The (1995)', "A|B"),
        "2:: Жук\\ (1990)\t": (2, " Жук\\ (1990)\t", ""),
        "3::X (1991)::A::extra": (3, "X (1991)", "A"),
        "": (None, "", ""),
    }
    input_path = write_text(tmp_path / "movies.dat", cases)
    assert_same_rows(delimited.read_movie_files(spark, input_path), cases.values())


def test_line_numbers_are_contiguous_across_splits_and_files(spark, tmp_path):
    lines = [
        (n + 1, "a.txt" if n < 300 else "b.txt", f"line {n}" * (n % 3))
        for n in range(400)
    ]
    for name in ("b.txt", "a.txt"):
        write_text(tmp_path / name, [line for _, file, line in lines if file == name])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_same_rows(delimited.read_numbered_lines(spark, str(tmp_path)), lines)


def test_content_hash_ignores_order_but_not_duplicates(spark):
    def hash_lines(*lines: str) -> str:
        return delimited.compute_content_hash(
            make_df(spark, [(line,) for line in lines], "line STRING")
        )

    assert hash_lines("a", "b", "b") == hash_lines("b", "a", "b")
    assert hash_lines("a", "b", "b") != hash_lines("a", "c", "c")


@pytest.mark.parametrize("few_files", [64, 0], ids=["one by one", "by a job"])
def test_stamp_detects_file_changes(spark, tmp_path, monkeypatch, few_files):
    monkeypatch.setattr(paths, "FEW_FILES", few_files)
    assert SharedPath(spark, str(tmp_path / "missing")).stamp() is None
    write_text(tmp_path / "_SUCCESS", [])
    assert SharedPath(spark, str(tmp_path)).stamp() is None
    write_text(tmp_path / "a.txt", ["1"])
    initial_fingerprint = SharedPath(spark, f"{tmp_path}/*.txt").stamp()
    assert initial_fingerprint == SharedPath(spark, str(tmp_path)).stamp() is not None
    write_text(tmp_path / "a.txt", ["12"])
    assert SharedPath(spark, str(tmp_path)).stamp() != initial_fingerprint


def test_versioned_write_replaces_table_and_retains_previous_version(spark, tmp_path):
    original_df = write_versioned_table(spark.range(3), str(tmp_path), "numbers")
    write_versioned_table(spark.range(2), str(tmp_path), "numbers")
    assert_same_rows(
        read_versioned_table(spark, str(tmp_path), "numbers"), [(0,), (1,)]
    )
    assert original_df.count() == 3
    (superseded_path,) = VersionedFolder(spark, str(tmp_path)).superseded()
    assert Path(superseded_path).name.startswith("v000000001")


def test_uncommitted_version_is_never_read(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no finished output"):
        folder.current()
    folder.publish({"numbers": spark.range(1)}, note="first")
    with pytest.raises(InterruptedError), folder.new_version() as version:
        version.write("numbers", spark.range(5))
        raise InterruptedError
    assert folder.current().facts == {"note": "first"}
    assert folder.current().table("numbers").count() == 1


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"):
        with VersionedFolder(spark, str(tmp_path)).new_version():
            write_versioned_table(spark.range(2), str(tmp_path), "numbers")
    assert read_versioned_table(spark, str(tmp_path), "numbers").count() == 2


def test_materialize_writes_to_shared_folder(spark):
    materialized = runtime.materialize(spark.range(3))
    shared_folder = runtime.get_shared_folder(spark).removeprefix("file:")
    assert materialized.count() == 3
    assert all(shared_folder in file for file in materialized.inputFiles())


def test_step_cleans_up_only_its_own_scratch_data(spark):
    def create_scratch_file(_=None) -> SharedPath:
        return SharedPath(spark, runtime.materialize(spark.range(3)).inputFiles()[0])

    existing_file = create_scratch_file()
    with runtime.step(spark):
        step_files = [
            create_scratch_file(),
            *runtime.map_concurrently(spark, create_scratch_file, range(2)),
        ]
        assert all(file.exists() for file in step_files)
    assert existing_file.exists()
    assert not any(file.exists() for file in step_files)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
