"""Test deduplication of catalogue entries by title."""

from halfstar.plans.consolidation import merge_duplicate_movies
from halfstar.sources.tables import MOVIE_SCHEMA
from tests.helpers import assert_same_rows, make_df

MOVIES = [
    (1, "Twin (1990)", "Drama"),
    (2, "Twin (1990)", "Comedy"),
    (3, "Twin (1990)", None),
    (4, "twin (1990)", "Drama"),
    (5, "Twin (1990) ", "Drama"),
    (6, "Unrated (2000)", "War"),
    (7, "Unrated (2000)", "Music"),
    (8, "", "A"),
    (9, "", "B"),
    (10, None, "A"),
    (11, None, "B"),
]
RATINGS = [
    (1, 1, 4.0, 5),
    (1, 2, None, None),
    (1, 2, None, None),
    (2, 9, 3.0, 6),
    (2, 11, 3.0, 7),
    (2, 99, 2.0, 8),
    (None, None, 1.0, 9),
]


def test_merge_keeps_most_rated_entry_and_is_idempotent(spark, either_join, tmp_path):
    movies = make_df(spark, MOVIES, MOVIE_SCHEMA)
    merged = merge_duplicate_movies(make_df(spark, RATINGS), movies, str(tmp_path))
    assert_same_rows(merged.table("id_map"), [(1, 2), (3, 2), (7, 6)])
    assert_same_rows(
        merged.table("movies"), [row for row in MOVIES if row[0] not in (1, 3, 7)]
    )
    expected = [
        (1, 2, 4.0, 5, 1, "Twin (1990)", "Comedy"),
        *[(1, 2, None, None, 2, "Twin (1990)", "Comedy")] * 2,
        (2, 9, 3.0, 6, 9, "", "B"),
        (2, 11, 3.0, 7, 11, None, "B"),
        (2, 99, 2.0, 8, 99, None, None),
        (None, None, 1.0, 9, None, None, None),
    ]
    assert_same_rows(merged.table("ratings"), expected)

    remerged = merge_duplicate_movies(
        merged.table("ratings"), merged.table("movies"), str(tmp_path)
    )
    assert remerged.table("id_map").isEmpty()
    assert_same_rows(
        remerged.table("ratings"), [(*row[:4], row[1], *row[5:]) for row in expected]
    )


def test_empty_inputs_write_empty_tables(spark, tmp_path):
    merged = merge_duplicate_movies(
        make_df(spark, []), make_df(spark, [], MOVIE_SCHEMA), str(tmp_path)
    )
    assert [merged.table(name).count() for name in ("id_map", "movies", "ratings")] == [
        0,
        0,
        0,
    ]
