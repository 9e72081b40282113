"""Tests for exact quantiles, stratified sampling and cold-start handling in the holdout set."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.operators import copies, quantiles, split
from halfstar.queries.preparation import stratified_split
from halfstar.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df, to_sorted_tuples


def make_random_ratings(size: int) -> list[tuple]:
    rng = random.Random(size)
    return [
        (rng.choice([None, *range(9)]), rng.randrange(50), rng.randint(1, 10) / 2, ts)
        for ts in range(size)
    ]


def assign_strata(ratings: list[float]) -> list[int]:
    breaks = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    return [max(1, int((breaks < rating).sum())) for rating in ratings]


def assert_ten_percent_per_stratum(rows: list[tuple]) -> None:
    assert [row[4] for row in rows] == assign_strata([row[2] for row in rows])
    sizes = Counter(row[4] for row in rows)
    sample_counts = Counter(row[4] for row in rows if row[5])
    assert sample_counts == {stratum: -(-size // 10) for stratum, size in sizes.items()}


@pytest.mark.parametrize("most_counted", [4096, 5], ids=["counted", "sorted"])
def test_quantiles_are_exact(spark, monkeypatch, most_counted):
    monkeypatch.setattr(quantiles, "MAX_COUNTED_VALUES", most_counted)
    values = [n * n / 7 for n in range(40)] + [9.0] * 22
    df = make_df(spark, [(value,) for value in [*values, None]], "score DOUBLE")
    expected = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert quantiles.exact_quantiles(df, "score", split.QUARTILES) == pytest.approx(
        expected
    )


def test_split_preserves_rated_rows_with_exact_sample_sizes(spark, data):
    split_rows = to_sorted_tuples(stratified_split(spark, data))
    rated_df = read_table(spark, data, "ratings").filter("rating IS NOT NULL")
    assert_same_rows([row[:4] for row in split_rows], rated_df)
    assert_ten_percent_per_stratum(split_rows)


def test_split_depends_on_seed_but_not_on_order_or_partitioning(spark):
    rows = make_random_ratings(400) * 2
    baseline = to_sorted_tuples(split.stratified_split(make_df(spark, rows)))
    assert baseline == to_sorted_tuples(
        split.stratified_split(make_df(spark, rows[::-1]).repartition(5))
    )
    assert baseline != to_sorted_tuples(
        split.stratified_split(make_df(spark, rows), seed=2)
    )


def test_split_is_unbiased_with_large_duplicate_group(spark):
    rows = make_random_ratings(20_000) + [(77, 1, 3.0, 1)] * 10_000
    split_rows = to_sorted_tuples(split.stratified_split(make_df(spark, rows)))
    assert_ten_percent_per_stratum(split_rows)
    for group_key in (
        lambda row: row[0],
        lambda row: row[2],
        lambda row: row[3] // 4000,
    ):
        sizes = Counter(map(group_key, split_rows))
        sample_counts = Counter(group_key(row) for row in split_rows if row[5])
        assert all(
            0.075 < sample_counts[group] / size < 0.125 for group, size in sizes.items()
        )


@pytest.mark.parametrize("n_copies", [0, 2000], ids=["alone", "beside a large group"])
def test_duplicates_are_sampled_independently(spark, n_copies):
    rows = make_random_ratings(5000) * 2 + [(77, 1, 3.0, -1)] * n_copies
    sample_counts = Counter(
        row[:4]
        for row in to_sorted_tuples(split.stratified_split(make_df(spark, rows)))
        if row[5]
    )
    assert list(sample_counts.values()).count(1) == pytest.approx(
        5000 * 2 * 0.1 * 0.9, rel=0.1
    )


def test_high_cardinality_fallback_produces_same_split(spark, monkeypatch):
    df = make_df(spark, [(1, 1, n * n / 7, n) for n in range(500)])
    baseline = to_sorted_tuples(split.stratified_split(df))
    assert_ten_percent_per_stratum(baseline)
    monkeypatch.setattr(split, "MAX_FIRST_COUNTS", 20)
    assert to_sorted_tuples(split.stratified_split(df)) == baseline


@pytest.mark.parametrize(
    "stars", [[3.0], [3.0] * 30, [1.0, 5.0]], ids=["one", "constant", "apart"]
)
def test_split_handles_tiny_and_constant_tables(spark, stars):
    df = make_df(spark, [(1, 1, value, 1) for value in [*stars, None]])
    assert_ten_percent_per_stratum(to_sorted_tuples(split.stratified_split(df)))


def test_split_is_empty_when_all_ratings_are_null(spark):
    assert split.stratified_split(make_df(spark, [(1, 1, None, 1)])).count() == 0


def test_hash_split_matches_full_sort_when_ranges_are_narrowed(spark, monkeypatch):
    monkeypatch.setattr(split, "RANGES_PER_PASS", 4)
    monkeypatch.setattr(split, "MAX_LISTED_TICKETS", 15)
    monkeypatch.setattr(copies, "CHUNK", 2)
    rows = make_random_ratings(150)
    # The hash input truncates ratings to half stars, so the offset rows collide with the originals.
    rows = (
        rows * 5
        + [(user, movie, rating + 0.2, ts) for user, movie, rating, ts in rows] * 2
    )

    def sort_key(row: tuple) -> tuple:
        fields = [3, "tune", row[0], row[1], row[3], int(row[2] * 2)]
        hash_input = ":".join(str(field) for field in fields if field is not None)
        return hashlib.md5(hash_input.encode()).hexdigest(), row[2]

    strata = assign_strata([row[2] for row in rows])
    expected = []
    for stratum in set(strata):
        sorted_rows = sorted(
            (row for row, row_stratum in zip(rows, strata) if row_stratum == stratum),
            key=sort_key,
        )
        expected += [
            (*row, stratum, 4 * rank < len(sorted_rows))
            for rank, row in enumerate(sorted_rows)
        ]
    assert_same_rows(
        split.stratified_hash_split(
            make_df(spark, rows), split.HashSampler("tune", 0.25, 3)
        ),
        expected,
    )


def test_cold_start_rows_moved_to_dev_do_not_make_other_candidates_warm(spark):
    dev = [(1, 10, 3.0, 0), (None, 20, None, 0)]
    warm = [(1, 20, 4.0, 1), (None, 10, 4.0, 1)]
    cold = [(2, 10, 4.0, 1), (2, 20, 4.0, 1), (1, None, 4.0, 1)]
    assigned_df = split.warm_holdout(make_df(spark, dev), make_df(spark, warm + cold))
    splits = split.build_dev_and_holdout(make_df(spark, dev), assigned_df)
    assert_same_rows(splits["holdout"], warm)
    assert_same_rows(splits["dev"], dev + cold)
