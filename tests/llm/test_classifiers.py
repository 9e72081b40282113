"""Tests for the quality and toxicity classifiers on held-out documents and degenerate input."""

import random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import quality, queries, toxicity
from halfstar.llm.corpus import sample_labelled_docs
from halfstar.llm.quality import QualityModel
from halfstar.llm.toxicity import ToxicityModel
from tests.helpers import assert_same_rows, make_df
from tests.llm.texts import (
    SCHEMA,
    make_edge_case_rows,
    make_documents_df,
    replace_words,
    make_prose,
    words,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnak", "snerfle", "blixxard", "wompus"]


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: a navigation menu, all caps or repeated words."""
    tokens = words(seed, 40)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(sorted(tokens[:4] * 10)),
    ][seed % 3]


def make_toxic_text(seed: int) -> str:
    return f"{make_prose(seed, 40)} {', '.join(random.Random(seed).sample(TOXIC_WORDS, 2)).title()}!"


def collect_scores(scored_df) -> dict[int, float]:
    return dict(scored_df.select("doc_id", "score").collect())


@pytest.fixture(scope="module")
def mixed_quality(spark) -> tuple[list[tuple], QualityModel]:
    """Fit a model on 300 documents; every fourth is low quality and the first 200 are labelled."""
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else make_prose(n, 40))
        for n in range(300)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    labels += [(1, 1), (None, 0), (201, None), (5000, 1), (1000, 1)]
    return rows, QualityModel.fit(
        make_documents_df(spark, rows), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_quality_model_scores_unlabelled_and_edge_case_documents(spark, mixed_quality):
    rows, model = mixed_quality
    scored_df = model.score(make_documents_df(spark, rows))
    assert len(model.examples) == 200
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    scores = collect_scores(scored_df)
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(200, 300))
    assert scores[1000] == scores[1001] == scores[1002] == 0


def test_knn_scores_match_full_sort_reference(spark, mixed_quality):
    _, model = mixed_quality
    texts = [
        f"{make_prose(n, n % 40)} {make_low_quality_text(n)[: 2 * n]}"
        for n in range(1, 300)
    ]
    expected = []
    for n, vector in enumerate(
        quality._term_weights(pa.array(texts)) @ model.projection
    ):
        cosines = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(cosines)[-model.neighbours :]
        expected.append(
            (n, np.average(model.labels[nearest], weights=cosines[nearest]))
        )
    assert any(0.1 < score < 0.9 for _, score in expected)
    assert_same_rows(
        model.score(make_df(spark, enumerate(texts), SCHEMA)).drop("text"), expected
    )


def test_knn_includes_all_examples_tied_with_kth_neighbour(spark):
    docs_df = make_df(spark, [(n, make_prose(1, 40)) for n in range(20)], SCHEMA)
    labels_df = make_df(spark, [(n, int(n < 5)) for n in range(20)], LABEL_SCHEMA)
    scored_df = QualityModel.fit(docs_df, labels_df, neighbours=3).score(docs_df)
    assert_same_rows(scored_df.select("score"), [(0.25,)] * 20)


def test_risk_covers_all_rows_and_weights_duplicate_groups_equally(spark, monkeypatch):
    captured_weights = []
    original_mean_scores = toxicity.mean_scores

    def recording_mean_scores(df):
        captured_weights.extend(df.select("positive", "unlabelled").collect())
        return original_mean_scores(df)

    monkeypatch.setattr(toxicity, "mean_scores", recording_mean_scores)
    docs_df = make_df(
        spark, [(n, make_prose(max(n, 3), 30)) for n in range(13)], SCHEMA
    )
    ToxicityModel.fit(docs_df, docs_df.filter("doc_id IN (0, 12)"), prior=0.2)
    assert_same_rows(captured_weights, [(0.5, 0.1)] * 2 + [(0.0, 0.1)] * 8)


@pytest.mark.parametrize("size", [1e3, 1e9])
def test_weakly_associated_terms_are_not_selected_at_any_corpus_size(spark, size):
    positive_rates = [("rude", 0.9), ("the", 0.11), ("tea", 0.05)]
    rows = [(word, rate * size, size) for word, rate in positive_rates]
    texts_df = make_df(spark, rows, "text STRING, positive DOUBLE, unlabelled DOUBLE")
    assert len(
        toxicity._select_predictive_terms(texts_df, share=0.1, prior=0.1)
    ) == len(toxicity.STEM_LENGTHS)


def test_toxicity_model_learns_from_few_positive_examples(spark):
    rows = [
        (n, make_toxic_text(n) if n % 10 == 0 else make_prose(n, 42))
        for n in range(800)
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    positives_df = make_df(
        spark, [(n,) for n in (*range(0, 400, 10), 0, None, 5000)], "doc_id BIGINT"
    )
    scored_df = ToxicityModel.fit(docs_df, positives_df, prior=0.1).score(docs_df)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    scores = collect_scores(scored_df)
    assert all((scores[n] >= 0.7) == (n % 10 == 0) for n in range(400, 800))
    assert scores[1000] == scores[1001] == scores[1002] == 0


def test_every_predictive_term_contributes_to_score(spark):
    # 400 synthetic placeholders for toxic words.
    toxic_terms = [f"{n:03}x" for n in range(400)]
    rows = [(n, " ".join(random.Random(n).sample(toxic_terms, 80))) for n in range(100)]
    rows += [(n, make_prose(n, 80)) for n in range(100, 1000)]
    docs_df = make_df(spark, rows, SCHEMA)
    model = ToxicityModel.fit(docs_df, docs_df.filter("doc_id < 100"), prior=0.1)
    scores = collect_scores(
        model.score(make_df(spark, [(-1, "plain"), *enumerate(toxic_terms)], SCHEMA))
    )
    assert all(scores[n] > scores[-1] for n in range(400))


def test_heavily_duplicated_toxic_text_does_not_mask_other_toxic_texts(spark, tmp_path):
    # One synthetic toxic text fills a third of the rows. Every other duplicate has two words changed.
    duplicated_text = f"{make_prose(5000, 120)} {make_toxic_text(5001)}"
    rows = [
        (n, make_toxic_text(n) if n % 10 == 0 else make_prose(n, 42))
        for n in range(800)
    ]
    rows += [(n, duplicated_text) for n in range(800, 1200, 2)]
    rows += [
        (n, replace_words(duplicated_text, n % 157, n % 151, word=f"w{n}"))
        for n in range(801, 1200, 2)
    ]
    labels = [(n, int(n % 10 == 0 or n >= 800)) for n in range(1200)]
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    held_out_rows = (
        queries.toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    )
    toxic_ids = {row.doc_id for row in held_out_rows if labels[row.doc_id][1]}
    assert sum(doc_id < 800 for doc_id in toxic_ids) > 15
    assert {row.doc_id for row in held_out_rows if row.predicted} == toxic_ids


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words"), (2, None)]], ids=["no rows", "no labels"]
)
def test_models_return_default_scores_without_training_data(spark, rows):
    docs_df = make_documents_df(spark, rows)
    labels_df = make_df(spark, [], LABEL_SCHEMA)
    assert collect_scores(QualityModel.fit(docs_df, labels_df).score(docs_df)) == (
        {1: 0.5, 2: 0} if rows else {}
    )
    toxicity_scores = collect_scores(
        ToxicityModel.fit(docs_df, labels_df, prior=0).score(docs_df)
    )
    assert toxicity_scores == pytest.approx({doc_id: 0 for doc_id, _ in rows}, abs=1e-9)


def test_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [(n, str(n)) for n in range(1000)]
    labels_df = make_df(spark, [(n, n % 2) for n in range(2000)], LABEL_SCHEMA)
    sample = sample_labelled_docs(make_df(spark, rows, SCHEMA), labels_df, 50).collect()
    assert len(sample) == 50
    assert_same_rows(
        sample_labelled_docs(make_df(spark, rows[::-1] * 2, SCHEMA), labels_df, 50),
        sample,
    )


@pytest.mark.parametrize(
    "query, label, held_out",
    [
        (queries.quality_scores, "quality", queries.QUALITY_HELD_OUT),
        (queries.toxicity_scores, "toxic", queries.TOXICITY_HELD_OUT),
    ],
    ids=["quality", "toxicity"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_sample_data, tmp_path, query, label, held_out
):
    labels_df = queries.read(spark, larger_sample_data, "labels")
    scored_df = query(spark, larger_sample_data)
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.6

    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF({held_out}, 1 - {label}, {label}) AS {label}"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    texts_df = queries.read(spark, larger_sample_data).select("doc_id", "text")
    texts_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), scored_df)
