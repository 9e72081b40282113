"""Score text quality with a k-nearest-neighbours classifier over labelled documents.

Each text is a bag of hashed terms: its words and their *shapes* (case, trailing punctuation,
length, and whether a word repeats the previous one). Shapes distinguish prose from menus, all-caps
text and spam in any language. Latent semantic analysis reduces the labelled sample to
low-dimensional vectors, which are broadcast and compared with every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.llm.arrays import binary_rows, concat_binary_rows, mix64, make_text_udf
from halfstar.llm.corpus import TEXT_EXPR, sample_labelled_docs
from halfstar.llm.words import TokenizedTexts
from halfstar.runtime import step

# The labelled sample size bounds both the fitting cost and the broadcast (512 bytes per document).
MAX_EXAMPLES = 8192
LATENT_DIMENSIONS = 64
NUM_NEIGHBOURS = 9

NUM_WORD_TERMS = 512
NUM_SHAPE_TERMS = 512
NUM_TERMS = NUM_WORD_TERMS + NUM_SHAPE_TERMS
TEXTS_PER_MATMUL = 256

# Character class per byte: lowercase (including non-ASCII), uppercase and digits each share a
# class; every punctuation byte is its own class.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """A kNN model: a term-to-latent-space ``projection`` and the projected labelled ``examples``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = LATENT_DIMENSIONS,
        neighbours: int = NUM_NEIGHBOURS,
    ) -> QualityModel:
        """Fit on up to ``max_examples`` rows of ``labels`` (``doc_id, label``; 1 is high quality).

        Null labels, and labels whose document is missing or has no words, are ignored.
        """

        def featurize(texts: pa.Array) -> pa.Array:
            return binary_rows(
                _term_weights(texts).ravel(), NUM_TERMS * np.arange(len(texts) + 1)
            )

        with step(docs.sparkSession):
            sample = sample_labelled_docs(docs, labels, max_examples)
            sample = sample.select(
                make_text_udf(featurize, "BINARY")("text").alias("bag"), "label"
            )
            sample = sample.toArrow().sort_by(
                [("bag", "ascending"), ("label", "ascending")]
            )
        tf = concat_binary_rows(sample["bag"], np.float32).reshape(-1, NUM_TERMS)
        has_words = tf.any(axis=1)
        tf = tf[has_words]

        idf = 1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))
        tfidf = _l2_normalize_rows(tf * idf.astype(np.float32))
        eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
        projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
        is_positive = sample["label"].to_numpy()[has_words] > 0
        return cls(
            projection,
            _l2_normalize_rows(tf @ projection),
            is_positive.astype(float),
            neighbours,
        )

    def score(self, docs: DataFrame, output_column: str = "score") -> DataFrame:
        """Add the fraction of high-quality nearest neighbours, weighted by cosine similarity.

        Examples tied with the k-th neighbour are included. Null and blank texts score 0. A text
        with no similar example (e.g. when there are no labels) scores 0.5. The score depends only
        on the row's full text, so duplicate rows get the same score. Other columns pass through
        unchanged, including nulls, and empty input returns an empty result.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(self))

        def score_batch(texts: pa.Array) -> pa.Array:
            starts = range(0, len(texts), TEXTS_PER_MATMUL)
            blocks = (texts[start : start + TEXTS_PER_MATMUL] for start in starts)
            return pa.array(
                np.concatenate(
                    [_knn_scores(block, **model_broadcast.value) for block in blocks]
                )
            )

        return docs.withColumn(
            output_column, make_text_udf(score_batch, "DOUBLE")(expr(TEXT_EXPR))
        )


def _knn_scores(
    texts: pa.Array,
    projection: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
) -> np.ndarray:
    """Score a block of texts using exact cosine similarity against all examples."""
    tf = _term_weights(texts)
    similarities = _l2_normalize_rows(tf @ projection) @ examples.T
    threshold = 0.0
    if len(examples) > neighbours:
        threshold = np.maximum(
            np.partition(similarities, -neighbours, axis=1)[:, [-neighbours]] - 1e-9, 0
        )
    similarities *= similarities > threshold
    total_weight = similarities.sum(axis=1)
    default_scores = 0.5 * tf.any(axis=1)
    return np.divide(
        similarities @ labels, total_weight, out=default_scores, where=total_weight > 0
    ).clip(0, 1)


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed term counts, one row per text."""
    words = TokenizedTexts.split(texts)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    shapes = np.minimum(words.sizes // 3, 4) * 2
    shapes[1:] += hashes[1:] == hashes[:-1]
    shapes[words.offsets[:-1][words.counts > 0]] &= ~1
    for byte_positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[data[byte_positions]]

    def count_terms(term_hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        flat_indices = words.owners * np.int64(n_buckets) + (
            term_hashes % np.uint64(n_buckets)
        ).view(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
            -1, n_buckets
        )

    term_counts = np.hstack(
        [
            count_terms(hashes, NUM_WORD_TERMS),
            count_terms(mix64(shapes), NUM_SHAPE_TERMS),
        ]
    )
    return np.sqrt(term_counts, dtype=np.float32)


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
