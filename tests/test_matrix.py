"""Tests for fits on a block-partitioned rating matrix: results, shuffle volume and disk usage."""

import numpy as np
import pytest

from halfstar.models import converged
from halfstar.models.effects import EffectsModel
from halfstar.runtime import materialize
from halfstar.sources.tables import read_table
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    make_df,
    settings,
    measure_shuffle_write_bytes,
)


@pytest.fixture(scope="module")
def ratings(spark):
    id_exprs = (
        f"pmod(xxhash64(id, '{key}'), 500) AS {key}" for key in ("user_id", "movie_id")
    )
    return materialize(
        spark.range(200_000).selectExpr(*id_exprs, "id % 9 / 2 AS rating")
    )


@pytest.fixture(scope="module")
def one_shuffle(spark, ratings) -> int:
    return measure_shuffle_write_bytes(
        spark, lambda: materialize(ratings.repartition(8, "user_id"))
    )


def test_fit_converged_shuffles_fewer_bytes_than_one_repartition(
    spark, ratings, one_shuffle
):
    with settings(spark, NO_BROADCAST):
        assert (
            measure_shuffle_write_bytes(spark, lambda: converged.fit_converged(ratings))
            < one_shuffle
        )
    assert converged.fit_converged(ratings.limit(0)).levels().isEmpty()
