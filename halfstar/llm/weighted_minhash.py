"""TF-IDF vectors of word shingles, weighted Jaccard similarity, and weighted MinHash sketches."""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.arrays import (
    slices_by_size,
    sizes_to_offsets,
    run_offsets,
    expand_group_indices,
)
from halfstar.llm.arrays import binary_rows, slices_by_bytes, mix64
from halfstar.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from halfstar.llm.words import TokenizedTexts, window_hashes

# Each text has two vectors: shingle counts weighted by IDF, and raw shingle counts.
WEIGHTINGS = ("tfidf", "tf")

SKETCH_SCHEMA = ", ".join(
    [
        f"doc_id BIGINT, {DOC_KEY_SCHEMA}, digest BINARY, size BIGINT, tokens BINARY, weights BINARY"
    ]
    + [
        f"{w}_weight DOUBLE, {w}_shared DOUBLE, {w}_buckets ARRAY<BIGINT>"
        for w in WEIGHTINGS
    ]
)

# A shard is sketched in chunks of about this many shingles to keep intermediate arrays small.
SHINGLES_PER_STEP = 1 << 17

# Vectors are sampled in blocks of about this many shingles so that the arrays fit in the CPU cache.
SHINGLES_PER_BLOCK = 16_384


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``:
    by default 0.0004 at the threshold, and 0.00000002 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_size: int = 5

    def reached(self, overlap, total):
        """Check whether two vectors with this overlap and ``total`` weight meet the threshold."""
        return overlap >= (self.threshold - 1e-9) * (total - overlap)

    def heaviest_partner(self, overlap, weight):
        """Return the maximum weight of a vector that can match one of ``weight`` at this overlap."""
        return overlap * (1 + 1 / (self.threshold - 1e-6)) - weight


class ShardShingles:
    """The distinct shingles of each document in a shard."""

    def __init__(self, docs: pa.Table, similarity: SimilarityConfig, n_docs: int):
        self.docs = docs
        self.similarity = similarity
        self.n_docs = n_docs
        texts = docs["text"]
        shingle_counts = (
            _count_shingles(texts[rows], similarity.shingle_words)
            for rows in slices_by_bytes(texts)
        )
        self.hashes, self.frequencies, self.sizes = map(
            np.concatenate, zip(*shingle_counts)
        )
        self.values = np.ones(len(self.hashes), np.int8)

    def result(self, doc_frequencies: np.ndarray) -> pa.Table:
        """Return one sketch row per document. Equal vectors have equal digests.

        ``tokens`` (see ``overlaps``) encodes the document's ``shared`` shingles, those that also
        occur in another document. Tokens and buckets are empty for duplicates after the first, and
        for documents whose shared weight is too low to reach the threshold.
        """
        offsets = sizes_to_offsets(self.sizes)
        digests = [
            blake2b(
                self.hashes[start:end].tobytes() + self.frequencies[start:end].tobytes()
            ).digest()[:16]
            for start, end in pairwise(offsets)
        ]
        is_first_copy = np.zeros(len(digests), bool)
        is_first_copy[np.unique(digests, return_index=True)[1]] = True

        def sketch_chunk(rows: slice) -> pa.Table:
            shingle_range = slice(offsets[rows.start], offsets[rows.stop])
            keys = {name: self.docs[name][rows] for name in ("doc_id", *DOC_KEY)}
            sketches = self._sketches(
                shingle_range,
                self.sizes[rows],
                is_first_copy[rows],
                doc_frequencies[shingle_range],
            )
            return pa.table(keys | {"digest": digests[rows]} | sketches)

        return pa.concat_tables(
            map(sketch_chunk, slices_by_size(self.sizes, SHINGLES_PER_STEP))
        )

    def _sketches(
        self,
        shingle_range: slice,
        sizes: np.ndarray,
        is_first_copy: np.ndarray,
        doc_frequencies: np.ndarray,
    ) -> dict:
        """Compute the sketch columns for the consecutive documents covered by ``shingle_range``."""
        hashes = self.hashes[shingle_range]
        frequencies = self.frequencies[shingle_range]
        idf = (1 + np.log((1 + self.n_docs) / (1 + doc_frequencies))).astype(np.float32)
        columns = {}
        is_sketched = np.zeros(len(sizes), bool)

        starts = sizes_to_offsets(sizes)[:-1]
        bands = self.similarity.bands
        for weighting, weights in zip(
            WEIGHTINGS, (frequencies * idf, frequencies * 1.0)
        ):
            doc_weight = np.add.reduceat(weights, starts)
            shared_weight = np.add.reduceat(weights * (doc_frequencies > 1), starts)
            is_candidate = is_first_copy & self.similarity.reached(
                shared_weight, doc_weight + shared_weight
            )
            shingle_mask = np.repeat(is_candidate, sizes)
            vectors = hashes[shingle_mask], weights[shingle_mask], sizes[is_candidate]
            buckets = band_buckets(*vectors, self.similarity)
            buckets = pa.ListArray.from_arrays(
                sizes_to_offsets(is_candidate * bands), buckets
            )
            sketch = {"weight": doc_weight, "shared": shared_weight, "buckets": buckets}
            columns |= {
                f"{weighting}_{suffix}": values for suffix, values in sketch.items()
            }
            is_sketched |= is_candidate

        shingle_mask = np.repeat(is_sketched, sizes) & (doc_frequencies > 1)
        return columns | _build_weighted_tokens(
            hashes, frequencies * shingle_mask, idf, sizes
        )


def _build_weighted_tokens(
    hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray, sizes: np.ndarray
) -> dict:
    """Build one token per counted shingle occurrence, sorted by descending weight per document."""
    shingle_idx, occurrence = expand_group_indices(counts)
    tokens = mix64(hashes[shingle_idx] + occurrence.view(np.uint64))
    weights = idf[shingle_idx]
    offsets = np.searchsorted(shingle_idx, sizes_to_offsets(sizes))
    order = np.lexsort((tokens, -weights, expand_group_indices(np.diff(offsets))[0]))
    return {
        "size": np.diff(offsets),
        "tokens": binary_rows(tokens[order], offsets),
        "weights": binary_rows(weights[order], offsets),
    }


def _count_shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, ...]:
    """Return each text's sorted distinct shingle hashes, their counts, and the number per text."""
    words = TokenizedTexts.split(pc.utf8_lower(texts))
    hashes = words.hashes()
    windows = window_hashes(hashes, size)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= size:
            return windows[start : end - size + 1]
        return window_hashes(np.pad(hashes[start:end], (0, start + size - end)), size)

    distinct, counts = zip(
        *(np.unique_counts(get_shingles(*bounds)) for bounds in pairwise(words.offsets))
    )
    sizes = np.array([len(shingles) for shingles in distinct])
    return np.concatenate(distinct), np.concatenate(counts, dtype=np.int32), sizes


def band_buckets(
    shingles: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return the LSH bucket hash of each band of each vector, flattened in vector order."""
    n_samples = similarity.bands * similarity.band_size
    offsets = sizes_to_offsets(sizes)
    samples = np.empty((len(sizes), n_samples), np.uint64)
    for start, end in pairwise(run_offsets(offsets[:-1] // SHINGLES_PER_BLOCK)):
        block = slice(offsets[start], offsets[end])
        samples[start:end] = consistent_weighted_samples(
            shingles[block], weights[block], sizes[start:end], n_samples
        )
    salted_hashes = mix64(samples + np.arange(n_samples, dtype=np.uint64))
    return salted_hashes.reshape(-1, similarity.band_size).sum(axis=1).view(np.int64)


def consistent_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_samples: int
) -> np.ndarray:
    """Apply improved consistent weighted sampling (Ioffe, 2010) to concatenated vectors of ``sizes``.

    Two vectors agree in a sample with a probability equal to their weighted Jaccard similarity.
    The random numbers are seeded by the shingle hashes, so they are deterministic across tasks.
    """
    seeds = (
        np.stack([mix64(shingles + np.uint64(draw)) for draw in range(5)]).astype(
            np.uint32
        )
        | 1
    )
    multipliers = (
        mix64(np.arange(5 * n_samples)).astype(np.uint32).reshape(n_samples, 5, 1) | 1
    )
    log_weights = np.log(weights, dtype=np.float32)
    indices = np.arange(len(shingles))
    starts = sizes_to_offsets(sizes)[:-1]

    samples = np.empty((len(sizes), n_samples), np.uint64)
    for sample_idx, multiplier in enumerate(multipliers):
        uniform = (seeds * multiplier).astype(np.float32) * np.float32(0.999999 / 2**32)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(log_weights / r + beta)
        a = c * np.exp(r * (beta - t - 1))
        # Positive floats sort like their bit patterns, so packing in the index also gives the argmin.
        packed_min = np.minimum.reduceat(
            a.view(np.int32).astype(np.int64) << 32 | indices, starts
        )
        argmin = packed_min & 0xFFFFFFFF
        samples[:, sample_idx] = shingles[argmin] ^ mix64(t[argmin].astype(np.int64))
    return samples
