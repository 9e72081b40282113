"""Tests for fitting, tuning and evaluating the additive effects model."""

import numpy as np
import pytest

from halfstar.models import evaluation, tuning
from halfstar.models.effects import EffectsModel
from halfstar.models.grid import FACTORS
from halfstar.models.leaderboard import compare_models
from halfstar.models.metrics import rmse
from halfstar.operators.features import build_featured_ratings
from halfstar.operators.moments import drop_null_ratings
from halfstar.queries import modelling
from halfstar.sources.tables import read_table, read_tables
from tests.helpers import assert_same_rows, make_df

SCHEMA = "user_id INT, movie_id INT, genres STRING, release_year INT, review_delay INT, rating DOUBLE"
TRAIN = [
    (1, 10, "A|B", 1990, 5, 5),
    (1, 20, "B", None, 0, 3),
    (2, 10, "A|B", 1990, 6, 4),
    (2, 30, "B", 1990, 6, 2),
    (3, 20, "B", None, 1, 4),
    (3, 30, "B", 1990, 5, 3),
]
KNOWN_ID_ROWS = [
    (1, 30, "B", 1990, 5, 3),
    (2, 20, "B", None, 1, 3),
    (3, 10, "A|B", 1990, 6, 5),
]
UNSEEN_ID_ROWS = [(4, 10, "A|B", 1990, 5, 4), (1, None, "B", None, 0, 2)]

# Calculated by hand as exact fractions for lam = 2.
EXPECTED_EFFECTS = {
    "movie_id": {10: 1 / 2, 20: 0, 30: -1 / 2},
    "user_id": {1: 1 / 8, 2: -1 / 4, 3: 1 / 8},
    "genres": {"A|B": 9 / 32, "B": -3 / 16},
    "release_year": {1990: 1 / 96, None: 1 / 32},
    "review_delay": {0: -5 / 32, 1: 17 / 96, 5: 61 / 384, 6: -59 / 384},
}
EXPECTED_ERRORS = [
    (5, 1.024695),
    (4, 0.559017),
    (3, 0.530330),
    (3, 0.346579),
    (3, 0.342432),
    (3, 0.457489),
]


@pytest.fixture(scope="module")
def model(spark) -> EffectsModel:
    return EffectsModel.fit(
        make_df(spark, [*TRAIN, (9, 9, "C", 9, 9, None)], SCHEMA), lam=2
    )


def test_effects_match_hand_calculated_values(model):
    assert (model.mu, model.n) == (3.5, 6)
    for factor, effects in EXPECTED_EFFECTS.items():
        assert_same_rows(model.tables[factor].drop("n"), effects.items())


def test_nested_models_skip_rows_with_unseen_values(spark, model):
    validation_df = make_df(spark, KNOWN_ID_ROWS + UNSEEN_ID_ROWS, SCHEMA)
    for n_factors, (n_scored, expected_rmse) in enumerate(EXPECTED_ERRORS):
        assert_same_rows(
            rmse(model.first(n_factors).predict(validation_df)),
            [(5, n_scored, expected_rmse)],
            1e-6,
        )


def test_save_overwrites_entire_model(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert_same_rows(
        EffectsModel.load(spark, str(tmp_path)).parameters(), model.parameters()
    )
    model.first(1).save(spark, str(tmp_path))
    assert list(EffectsModel.load(spark, str(tmp_path)).tables) == ["movie_id"]


def test_fallback_defaults_unseen_effects_to_zero_and_clips_predictions(spark):
    train = make_df(spark, [(1, 1, 9.0, 0), (2, 2, -3.0, 0)])
    model = EffectsModel.fit(train, ["movie_id", "user_id"], lam=0)
    pairs = make_df(spark, [(1, 1), (9, 2), (9, 9)], "user_id BIGINT, movie_id BIGINT")
    expected = [(1, 1, 0, 5.0), (9, 2, 1, 0.5), (9, 9, 2, 3.0)]
    assert_same_rows(model.predict_with_fallback(pairs), expected)


def test_fit_uses_provided_global_mean(spark):
    model = EffectsModel.fit(
        make_df(spark, [(1, 1, 4.0, 0)]), ["movie_id"], lam=1, mu=3.0
    )
    assert_same_rows(
        model.parameters(), [("mu", None, 1, 3.0), ("movie_id", "1", 1, 0.5)]
    )


def test_empty_training_set_scores_no_rows(spark):
    model = EffectsModel.fit(make_df(spark, [], SCHEMA))
    assert_same_rows(
        rmse(model.predict(make_df(spark, KNOWN_ID_ROWS, SCHEMA))), [(3, 0, None)]
    )


def test_fit_rejects_negative_lambda(spark):
    with pytest.raises(ValueError, match="negative"):
        EffectsModel.fit(make_df(spark, TRAIN, SCHEMA), lam=-1)


def test_lambda_sweep_selects_first_lambda_on_rmse_tie(spark):
    curve = tuning.lambda_sweep(
        make_df(spark, TRAIN, SCHEMA), make_df(spark, KNOWN_ID_ROWS, SCHEMA), [2, 0, 0]
    )
    expected = [(0, 0.457489, False), (1, 0.274811, True), (2, 0.274811, False)]
    assert_same_rows(curve.select("position", "rmse", "is_best"), expected, 1e-6)


def test_no_best_lambda_without_scored_rows(spark):
    result = compare_models(
        make_df(spark, TRAIN, SCHEMA), make_df(spark, UNSEEN_ID_ROWS, SCHEMA), [4, 5]
    )
    assert_same_rows(result.curve, [(0, 4.0, 0, None, False), (1, 5.0, 0, None, False)])
    assert_same_rows(
        result.leaderboard.filter("step = 7"), [(7, "+ Regularized", 4.0, None, 0)]
    )


def test_lambda_sweep_job_count_is_independent_of_grid_size(spark):
    train = make_df(spark, TRAIN, SCHEMA)
    test = make_df(spark, KNOWN_ID_ROWS, SCHEMA)

    def count_sweep_jobs(lambdas: list[int]) -> int:
        job_group = f"sweep of {len(lambdas)}"
        spark.sparkContext.setJobGroup(job_group, job_group)
        tuning.lambda_sweep(train, test, lambdas).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_sweep_jobs(list(range(30))) == count_sweep_jobs(list(range(3)))


def test_lambda_search_finds_local_minimum_no_worse_than_grid(spark, data):
    train, test, movies = read_tables(spark, data, "ratings", "test_ratings", "movies")
    train, test = (
        drop_null_ratings(build_featured_ratings(df, movies)).collect()
        for df in (train, test)
    )
    encodings = [
        {value: i for i, value in enumerate({row[f] for row in train})} for f in FACTORS
    ]
    test = [
        row
        for row in test
        if all(row[f] in encoding for f, encoding in zip(FACTORS, encodings))
    ]
    encoded_factors = [
        [np.array([encoding[row[factor]] for row in rows]) for rows in (train, test)]
        for factor, encoding in zip(FACTORS, encodings)
    ]
    y_train, y_test = (np.array([row.rating for row in rows]) for rows in (train, test))

    def compute_rmse(lam: float) -> float:
        train_resid = y_train - y_train.mean()
        test_resid = y_test - y_train.mean()
        for train_codes, test_codes in encoded_factors:
            effects = np.bincount(train_codes, train_resid) / (
                np.bincount(train_codes) + lam
            )
            train_resid = train_resid - effects[train_codes]
            test_resid = test_resid - effects[test_codes]
        return float(np.sqrt((test_resid**2).mean()))

    ((lam, n_scored, best_rmse),) = modelling.lambda_search(spark, data).collect()
    assert (n_scored, best_rmse) == (
        len(test),
        pytest.approx(compute_rmse(lam), abs=1e-10),
    )
    candidate_lambdas = [max(lam - 0.05, 0), min(lam + 0.05, 100), *tuning.LAMBDA_GRID]
    assert best_rmse <= min(map(compute_rmse, candidate_lambdas)) + 1e-10


def test_batched_backtest_does_not_leak_future_data(spark, awkward_data, monkeypatch):
    ratings = read_table(spark, awkward_data, "ratings")
    expected = (
        evaluation.yearly_backtest(ratings).filter("review_year <= 2010").collect()
    )
    monkeypatch.setattr(evaluation, "YEARS_PER_FIT", 2)
    assert len(expected) == 3
    assert_same_rows(
        evaluation.yearly_backtest(ratings.filter("ts < 1293796800")), expected
    )


def test_backtest_is_empty_for_single_year(spark):
    assert evaluation.yearly_backtest(make_df(spark, [(1, 1, 3.0, 0)])).count() == 0
