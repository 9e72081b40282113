"""Test histograms, LOESS smoothing and genre statistics."""

import numpy as np
import pytest

from halfstar.functions.student import t_critical_value
from halfstar.operators import genres, histogram, moments, smoothing
from halfstar.queries import exploration
from tests.helpers import assert_same_rows, executed_plan, make_df

EPOCH_DAYS = "unix_date(review_date)"


def values(spark, *numbers):
    return make_df(spark, [(number,) for number in numbers], "x DOUBLE")


def points(spark, xs, ys):
    return make_df(spark, zip(map(float, xs), map(float, ys)), "x DOUBLE, y DOUBLE")


def brute_force_loess_weights(xs: np.ndarray, x0: float) -> np.ndarray | None:
    """Return each observation's weight in the local quadratic fit at `x0`, or None if underdetermined."""
    distances = np.abs(xs - x0)
    n_neighbours = len(xs) * 15 // 100
    bandwidth = np.sort(distances)[n_neighbours - 1] if n_neighbours else 0
    if (distances < bandwidth).sum() < 3:
        return None
    sqrt_weights = np.sqrt(np.clip(1 - (distances / bandwidth) ** 3, 0, None) ** 3)
    design_matrix = np.vander((xs - x0) / bandwidth, 3, increasing=True)
    return np.linalg.pinv(design_matrix * sqrt_weights[:, None])[0] * sqrt_weights


def brute_force_band(xs: np.ndarray, ys: np.ndarray) -> list[tuple]:
    hat_matrix = np.array([brute_force_loess_weights(xs, x) for x in xs])
    residual_dof = len(xs) - 2 * np.trace(hat_matrix) + (hat_matrix**2).sum()
    variance = ((ys - hat_matrix @ ys) ** 2).sum() / residual_dof
    t_critical = t_critical_value(0.95, residual_dof)
    band = []
    for position, x in enumerate(np.linspace(xs.min(), xs.max(), 80), start=1):
        weights = brute_force_loess_weights(xs, x)
        fit = weights @ ys
        se = np.sqrt(variance * weights @ weights)
        band.append(
            (position, x, fit, se, fit - t_critical * se, fit + t_critical * se)
        )
    return band


def test_bins_are_right_closed_and_gaps_are_filled(spark):
    df = values(spark, -0.25, 0.25, 0.5, 0.75, 0.76, 2, None)
    bins = histogram.histogram_by_width(df, "x", 0.5)
    counts = {-1: 1, 0: 1, 1: 2, 2: 1, 3: 0, 4: 1}
    assert_same_rows(
        bins, [(k, k / 2 - 0.25, k / 2 + 0.25, k / 2, n) for k, n in counts.items()]
    )


def test_bin_count_determines_width(spark):
    bins = histogram.histogram_by_count(values(spark, 2, 3, 6), "x", bins=3)
    assert_same_rows(bins.select("center", "n"), [(2.0, 2), (4.0, 0), (6.0, 1)])


def test_equal_values_use_fallback_width(spark):
    bins = histogram.histogram_by_count(values(spark, 3, 3 + 4e-16), "x")
    assert_same_rows(bins, [(30, 2.95, 3.05, 3.0, 2)])


def test_all_null_input_yields_no_bins(spark):
    assert histogram.histogram_by_count(values(spark, None), "x").count() == 0
    assert histogram.histogram_by_width(values(spark, None), "x", 1).count() == 0


def test_loess_reproduces_parabola_without_cross_join(spark):
    xs = np.cumsum(np.arange(60) % 5 + 1) + 19_000.0
    ys = 3 + (xs - 19_050) ** 2 / 1000
    fitted_df = smoothing.fit_loess(points(spark, xs, ys))
    assert_same_rows(fitted_df, zip(xs, ys))
    assert not any(
        join in executed_plan(fitted_df) for join in ("Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("size", [1, 26, 27, 34])
def test_loess_requires_three_weighted_points(spark, size):
    xs = np.arange(float(size))
    ys = np.sin(np.arange(size))
    weights = [brute_force_loess_weights(xs, x) for x in xs]
    expected = [(x, None if row is None else row @ ys) for x, row in zip(xs, weights)]
    assert_same_rows(smoothing.fit_loess(points(spark, xs, ys)), expected)


@pytest.mark.parametrize("size", [0, 1, 30, 34])
def test_too_few_points_yield_grid_with_null_confidence_band(spark, size):
    band = smoothing.fit_loess_band(
        points(spark, range(size), np.sin(range(size))), span=0.13
    )
    expected = [(position, None, None) for position in range(1, 81)]
    assert_same_rows(band.select("position", "se", "lower"), expected)


def test_confidence_band_stays_accurate_across_wide_gaps(spark):
    xs = np.array([0, *range(14_000, 17_000, 10), 25_200], dtype=float)
    ys = np.random.default_rng(1).normal(3.5, 0.3, len(xs))
    assert_same_rows(
        smoothing.fit_loess_band(points(spark, xs, ys)), brute_force_band(xs, ys), 1e-7
    )


@pytest.mark.parametrize(
    "band, trend, x",
    [
        (
            exploration.release_year_smooth_band,
            exploration.release_year_trend,
            "release_year",
        ),
        (
            exploration.review_date_smooth_band,
            exploration.review_date_trend,
            EPOCH_DAYS,
        ),
    ],
    ids=["release_year", "review_date"],
)
def test_confidence_bands_match_brute_force(spark, data, band, trend, x):
    xs, ys = np.array(
        trend(spark, data).selectExpr(x, "mean_rating").dropna().collect()
    ).T
    assert_same_rows(band(spark, data), brute_force_band(xs, ys), 1e-8)


@pytest.mark.parametrize(
    "match, counts",
    [
        ("token", {"Music": 1, "Musical": 2, "M.sic": 1, "(x": 1, "c": 1}),
        ("substring", {"Music": 2, "Musical": 2, "M.sic": 1, "(x": 1, "c": 3}),
    ],
)
def test_rating_counts_once_per_matching_genre(spark, match, counts):
    rows = [("Music|Musical|Music", 1), ("Musical", 2), ("M.sic|(x|c", 3)]
    rows += [(None, 4), ("Unrated", None)]
    moments_df = moments.summarize(
        make_df(spark, rows, "genres STRING, rating DOUBLE"), "genres"
    )
    assert_same_rows(
        genres.summarize_genres(moments_df, match).select("genre", "n"), counts.items()
    )


def test_equal_ratings_have_exactly_zero_standard_deviation(spark):
    df = make_df(spark, [(1, 1, 3.7, 0)] * 7 + [(1, 2, 3.7, 0)])
    stats_df = moments.with_summary_stats(moments.summarize(df, "movie_id")).select(
        "movie_id", "sd", "se"
    )
    assert_same_rows(stats_df, [(1, 0.0, 0.0), (2, None, None)], tolerance=0)
