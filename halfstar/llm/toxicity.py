"""Train a toxicity classifier from confirmed toxic documents and unlabelled text, with no negatives.

Moderators label toxic documents but rarely label clean ones, so the whole corpus serves as the
unlabelled set for ``positive_unlabelled`` learning. There is no sampling: every document
contributes to feature selection and to every gradient.

Duplicates add no new evidence, so each group of exact and near duplicates counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from halfstar.functions.sql import double_literal
from halfstar.llm.arrays import slices_by_bytes, find, make_text_udf
from halfstar.llm.copies import copy_groups
from halfstar.llm.corpus import TEXT_EXPR, select_with_doc_key, materialize_large_rows
from halfstar.llm.positive_unlabelled import (
    ENTRY_DTYPE,
    CsrMatrix,
    fit_positive_unlabelled,
    mean_scores,
)
from halfstar.llm.sieve import might_contain
from halfstar.llm.words import TokenizedTexts
from halfstar.operators.joins import lookup
from halfstar.runtime import step

# Terms are whole words (None) and byte prefixes, which act as stems to match inflected forms.
STEM_LENGTHS = (None, 6, 4)

# Feature hashing bounds the model size regardless of the corpus size.
NUM_HASH_BUCKETS = 1 << 22

# A term must occur in at least this many toxic texts, and be overrepresented in them with a
# significance equivalent to this many standard deviations.
MIN_TOXIC_TEXTS = 3
MIN_LOG_LIKELIHOOD_RATIO = 3

# It must also raise the odds of toxicity by this factor. In a large corpus even weak associations
# of common words are significant, so significance alone would select more of them as it grows.
MIN_ODDS_RATIO = 2

# Center and scale used to standardize the length feature, ``log(1 + words)``.
TYPICAL_LENGTH, LENGTH_UNIT = 5, 4

# L2 regularization strength, before it is divided by the number of toxic examples.
L2_PENALTY = 5e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the counts of ``terms`` (sorted hashes), the text length and a bias."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic: DataFrame,
        prior: float,
        groups: DataFrame | None = None,
    ) -> ToxicityModel:
        """Fit the model with the ``toxic`` ids (``doc_id``) as positives and all docs as unlabelled.

        Each duplicate group (the ``copy_groups`` of ``docs``) has a total weight of one; pass them
        as ``groups`` if already computed. ``prior`` is the fraction of groups that are toxic (see
        ``estimate_toxic_prior``). Null or unknown toxic ids are ignored, and duplicate ids count
        once. If there are no toxic examples, all scores are 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share, from 0 to 1")
        with step(docs.sparkSession):
            groups = copy_groups(docs) if groups is None else groups
            sample_weights, n_toxic, n_groups = _compute_sample_weights(groups, toxic)
            if n_toxic == 0:
                return cls(np.empty(0, np.uint64), np.array([0, -100.0]))
            texts = select_with_doc_key(docs).select("text_hash", "text")
            may_have_weight = might_contain(sample_weights, "text_hash")
            default_weighted = texts.filter(~may_have_weight).selectExpr(
                "text", "0D positive", "1D unlabelled"
            )
            weighted_texts = default_weighted.union(
                _with_sample_weights(
                    texts.filter(may_have_weight), "text", sample_weights
                )
            )
            terms = _select_predictive_terms(weighted_texts, n_toxic / n_groups, prior)
            features_udf = make_text_udf(
                lambda batch: _extract_features(batch, terms).pack(), "BINARY"
            )
            training_df = texts.select(
                "text_hash", features_udf("text").alias("features")
            )
            training_df = _with_sample_weights(
                training_df, "features", sample_weights
            ).selectExpr(
                "features",
                f"positive / {n_toxic} AS positive",
                f"unlabelled / {n_groups} AS unlabelled",
            )
            means = mean_scores(materialize_large_rows(training_df))
            weights = fit_positive_unlabelled(
                means, len(terms) + 2, prior, L2_PENALTY / n_toxic
            )
        return cls(terms, weights)

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add a score column from 0 (clean) to 1 (toxic). Null texts and texts without words get 0.

        The score depends only on the row's full text, so duplicate rows get the same score.
        Other columns are unchanged, including nulls, and empty input gives empty output.
        """
        score_batch = partial(_score_texts, terms=self.terms, weights=self.weights)
        return docs.withColumn(
            column, make_text_udf(score_batch, "DOUBLE")(expr(TEXT_EXPR))
        )


def estimate_toxic_prior(groups: DataFrame, labels: DataFrame) -> float:
    """Return the toxic fraction of the texts with ``labels`` (``doc_id, toxic``), or 0 if none.

    Each of the ``copy_groups`` counts once, using its mean label. Null labels are ignored.
    """
    labelled = groups.join(labels.select("doc_id", "toxic"), "doc_id")
    group_rates = labelled.groupBy("group").agg(expr("avg(int(toxic = 1)) AS share"))
    # Average as decimals so that the result does not depend on summation order.
    return float(
        group_rates.selectExpr("avg(CAST(share AS DECIMAL(19, 18)))").first()[0] or 0
    )


def _compute_sample_weights(
    groups: DataFrame, toxic: DataFrame
) -> tuple[DataFrame, int, int]:
    """Compute the per-row ``positive`` and ``unlabelled`` sample weights for each ``text_hash``.

    Texts with the default weights (0 and 1) are omitted. Also returns the number of toxic groups
    and the total number of groups.
    """
    confirmed = materialize_large_rows(
        toxic.selectExpr("doc_id", "1 AS confirmed").dropna().distinct()
    )
    texts = lookup(groups, "doc_id", confirmed).groupBy("group", "text_hash")
    texts = materialize_large_rows(
        texts.agg(expr("count(*) AS n"), expr("count(confirmed) AS confirmed"))
    )
    group_sizes = texts.groupBy("group").agg(
        expr("sum(n) AS size"), expr("sum(confirmed) AS toxic")
    )
    group_sizes = materialize_large_rows(group_sizes)
    sample_weights = lookup(
        texts, "group", group_sizes.filter("size > 1 OR toxic > 0"), how="inner"
    ).selectExpr(
        "text_hash",
        "confirmed / n / greatest(toxic, 1) AS positive",
        "1 / size AS unlabelled",
    )
    return (
        materialize_large_rows(sample_weights),
        *group_sizes.selectExpr("count_if(toxic > 0)", "count(*)").first(),
    )


def _with_sample_weights(
    rows: DataFrame, column: str, sample_weights: DataFrame
) -> DataFrame:
    """Return ``column`` and the total positive and unlabelled weights of each distinct text.

    The join is implemented as a union and aggregation, so each task deduplicates its texts before
    the shuffle.
    """
    grouped = rows.unionByName(sample_weights, allowMissingColumns=True).groupBy(
        "text_hash"
    )
    return grouped.agg(
        expr(f"any_value({column}, true) AS {column}"),
        expr(f"count({column}) * nvl(max(positive), 0) AS positive"),
        expr(f"count({column}) * nvl(max(unlabelled), 1) AS unlabelled"),
    ).drop("text_hash")


def _select_predictive_terms(
    texts: DataFrame, share: float, prior: float
) -> np.ndarray:
    """Select terms whose toxic rate significantly exceeds ``share``, by a likelihood-ratio test."""
    counts = texts.mapInArrow(
        _term_counts, "term BIGINT, toxic DOUBLE, n DOUBLE"
    ).groupBy("term")
    counts = counts.agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "n"))
    )
    expected_toxic = f"n * {double_literal(share)}"
    log_ratio_exprs = (
        f"nvl(({observed}) * ln(try_divide({observed}, {expected})), 0)"
        for observed, expected in (
            ("toxic", expected_toxic),
            ("n - toxic", f"n - {expected_toxic}"),
        )
    )
    min_lift = double_literal(MIN_ODDS_RATIO / (1 + (MIN_ODDS_RATIO - 1) * prior))
    candidates = counts.filter(
        f"toxic >= {MIN_TOXIC_TEXTS} AND toxic > {min_lift} * {expected_toxic}"
    )
    significant = candidates.filter(
        f"2 * ({' + '.join(log_ratio_exprs)}) >= {MIN_LOG_LIKELIHOOD_RATIO**2}"
    ).select("term")
    return np.sort(
        materialize_large_rows(significant).toArrow()["term"].to_numpy().view(np.uint64)
    )


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the weighted toxic and total document frequency of each term in a partition."""
    toxic_counts, total_counts = np.zeros((2, NUM_HASH_BUCKETS))
    for texts in (
        batch[rows] for batch in batches for rows in slices_by_bytes(batch["text"])
    ):
        words = TokenizedTexts.folded(texts["text"])
        flat_indices = words.owners[:, None] * np.int64(NUM_HASH_BUCKETS) + _hash_terms(
            words
        ).view(np.int64)
        text_idx, term_idx = np.divmod(
            np.unique_counts(flat_indices).values, NUM_HASH_BUCKETS
        )
        np.add.at(toxic_counts, term_idx, texts["positive"].to_numpy()[text_idx])
        np.add.at(total_counts, term_idx, texts["unlabelled"].to_numpy()[text_idx])
    terms = np.flatnonzero(total_counts)
    yield pa.record_batch(
        {"term": terms, "toxic": toxic_counts[terms], "n": total_counts[terms]}
    )


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Return a matrix of term hashes with one row per word and one column per stem length."""
    hashes = [
        words.hashes(stem_length) + np.uint64(stem_length or 0)
        for stem_length in STEM_LENGTHS
    ]
    return np.column_stack(hashes) & np.uint64(NUM_HASH_BUCKETS - 1)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> CsrMatrix:
    """Build one feature row per text: log term counts, scaled log length, and 1 if it has words."""
    words = TokenizedTexts.folded(texts)
    positions, term_idx = find(_hash_terms(words).ravel(), terms)
    n_features = len(terms) + 2
    row_starts = n_features * np.arange(len(texts) + 1)
    match_indices = row_starts[words.owners[positions // len(STEM_LENGTHS)]] + term_idx
    flat_indices = np.concatenate(
        [match_indices, row_starts[1:] - 2, row_starts[1:] - 1]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    entries = np.empty(len(flat_indices), ENTRY_DTYPE)
    offsets = np.searchsorted(flat_indices, row_starts)
    entries["column"], entries["value"] = flat_indices % n_features, np.log1p(counts)
    entries["value"][offsets[1:] - 2] = (
        np.log1p(words.counts) - TYPICAL_LENGTH
    ) / LENGTH_UNIT
    entries["value"][offsets[1:] - 1] = words.counts > 0
    return CsrMatrix(entries, offsets)


def _score_texts(texts: pa.Array, terms: np.ndarray, weights: np.ndarray) -> pa.Array:
    features = _extract_features(texts, terms)
    return pa.array(
        features.scores(weights) * features.entries["value"][features.offsets[1:] - 1]
    )
