"""Tests for exact and near-duplicate grouping, and the toxicity prior that counts each group once."""

import pytest

from halfstar.llm.copies import copy_groups
from halfstar.llm.toxicity import estimate_toxic_prior
from tests.helpers import make_df
from tests.llm.texts import (
    make_edge_case_rows,
    make_documents_df,
    replace_words,
    make_prose,
)


def test_duplicates_count_once_and_shared_footer_does_not_merge_groups(
    spark, as_if_large
):
    duplicated_text = make_prose(1000, 40)
    footer = make_prose(1001, 12)
    rows = [(n, f"{make_prose(n, 30)}\n{footer}") for n in range(99)]
    rows += [(n, duplicated_text.upper()) for n in range(100, 200)]
    rows += [
        (n, replace_words(duplicated_text, n % 40, word=f"w{n}"))
        for n in range(200, 500)
    ]
    groups_df = copy_groups(make_documents_df(spark, rows + make_edge_case_rows()))
    assert groups_df.count() == len(rows + make_edge_case_rows())
    group_by_id = dict(groups_df.select("doc_id", "group").collect())
    assert len({group_by_id[n] for n in range(100, 500)}) == 1
    assert len({group_by_id[n] for n, _ in rows}) == 100
    assert (
        group_by_id[1000]
        == group_by_id[1001]
        == group_by_id[1002]
        != group_by_id[1005]
        == group_by_id[2**62]
    )

    labels = [
        *((n, int(n >= 100)) for n, _ in rows),
        (1005, None),
        (None, 1),
        (5000, 1),
    ]
    prior = estimate_toxic_prior(
        groups_df, make_df(spark, labels, "doc_id BIGINT, toxic INT")
    )
    assert prior == pytest.approx(0.01)
