"""Tests that scoring shuffles no feature columns when user and movie tables cannot be broadcast."""

import re

import pytest

from halfstar.models import effects
from halfstar.operators import joins
from halfstar.queries import modelling, streams
from tests.helpers import NO_BROADCAST, assert_same_rows, settings, to_sorted_tuples

QUERIES = [
    modelling.error_by_genre,
    modelling.prediction_calibration,
    modelling.residual_distribution,
    modelling.predict_with_fallback,
    streams.stream_weekly_rmse,
    modelling.explain_predictions,
    modelling.predict_ratings,
]


def is_coarse(table) -> bool:
    return not {"user_id", "movie_id"} & set(table.columns)


@pytest.mark.parametrize("query", QUERIES)
def test_scoring_shuffles_exclude_feature_columns(
    spark, awkward_data, monkeypatch, capsys, query
):
    expected = to_sorted_tuples(query(spark, awkward_data))
    original_explain = effects.EffectsModel.explain

    def explain_and_print_plan(*args):
        predictions = original_explain(*args)
        predictions.explain("formatted")
        return predictions

    monkeypatch.setattr(effects.EffectsModel, "explain", explain_and_print_plan)
    for module in (effects, joins):
        monkeypatch.setattr(module, "fits_broadcast", is_coarse, raising=False)
    with settings(spark, NO_BROADCAST):
        assert_same_rows(query(spark, awkward_data), expected)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    rating_inputs = [
        columns
        for columns in shuffle_inputs
        if "user_id#" in columns and "movie_id#" in columns
    ]
    assert len(rating_inputs) == 2
    assert not re.search(
        "genres|release_year|review_|movie_id_effect", " ".join(rating_inputs)
    )
