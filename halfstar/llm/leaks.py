"""Detect benchmark contamination by searching a batch of texts for benchmark passages.

A lossless prefilter limits fingerprinting to windows with enough shingle overlap with the passages
they would be compared against. All candidates are then retrieved from a Hamming index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from halfstar.functions.arrays import (
    slices_by_size,
    sizes_to_offsets,
    run_offsets,
    expand_group_indices,
)
from halfstar.llm.arrays import find
from halfstar.llm.simhash import (
    build_hamming_index,
    window_fingerprints,
    search_within_radius,
)
from halfstar.llm.words import TokenizedTexts, window_hashes

MATCHES_SCHEMA = "ARRAY<STRUCT<item_id BIGINT, start BIGINT, end BIGINT, distance BIGINT, similarity DOUBLE>>"

WINDOWS_PER_LOOKUP = 2048
SHINGLES_PER_CHECK = 1 << 19

# A window of ``length`` words at batch offset ``start``, paired with a passage it may match.
_CANDIDATE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("start", "length", "passage", "distance")]
    + [("similarity", float)]
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Criteria for matching a text window to a benchmark item.

    A window has as many words as the item, or is the whole text if that is shorter. It matches if
    its fingerprint is within Hamming distance ``radius`` of an equally long span of the item, and
    the weighted Jaccard similarity between its shingles and the whole item's is at least
    ``threshold``. Each occurrence of a shingle is weighted by the byte length of its words. Item
    lines with at least ``min_line_words`` words are also matched individually.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    min_line_words: int = 13


class _ShingledTexts:
    """Tokenized texts with the hash and weight of the shingle starting at each word.

    A non-empty text shorter than one shingle is padded with empty words, so its shingle matches
    only that of an identical text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, size: int):
        words = TokenizedTexts.folded(texts)
        self.n_words = words.counts
        self.shingle_words = size
        self.lengths = np.maximum(self.n_words, size) * (self.n_words > 0)
        self.n_shingles = np.maximum(self.lengths - size + 1, 0)
        self.offsets = sizes_to_offsets(self.lengths)
        pad_positions = np.repeat(words.offsets[1:], self.lengths - self.n_words)
        self.hashes = np.insert(words.hashes(), pad_positions, 0)
        self.shingles = window_hashes(self.hashes, size)
        byte_offsets = sizes_to_offsets(np.insert(words.sizes, pad_positions, 0))
        self.weights = byte_offsets[size:] - byte_offsets[:-size]
        self._weight_before = sizes_to_offsets(self.weights)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def weight(self, starts: np.ndarray, n_shingles) -> np.ndarray:
        return self._weight_before[starts + n_shingles] - self._weight_before[starts]

    def weight_at(
        self, positions: np.ndarray, starts: np.ndarray, n_shingles
    ) -> np.ndarray:
        """Sum, for each window, the weights of the shingles at the sorted ``positions``."""
        prefix_sums = sizes_to_offsets(self.weights[positions])
        lo, hi = np.searchsorted(positions, [starts, starts + n_shingles])
        return prefix_sums[hi] - prefix_sums[lo]


@dataclass(frozen=True)
class PassageIndex:
    """Search index over benchmark passages.

    ``known`` holds the sorted distinct shingles; a shingle's position in it is its *shingle ID*.
    ``bags`` holds sorted ``passage << 32 | shingle_id`` keys, and ``uses`` holds ``shingle_id << 32
    | length`` keys for the lengths of the passages that contain each shingle. ``by_length`` maps
    each length to its passages and their Hamming index.
    """

    item_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    totals: np.ndarray
    known: np.ndarray
    known_weights: np.ndarray
    bags: np.ndarray
    bag_counts: np.ndarray
    uses: np.ndarray
    by_length: dict[int, tuple[np.ndarray, dict]]

    @classmethod
    def of(cls, passages: pa.Table, config: ContaminationConfig) -> PassageIndex:
        """Index rows of ``item_id, text, whole``, each a full item or a single line of one."""
        texts = _ShingledTexts(passages["text"], config.shingle_words)
        is_indexed = passages["whole"].to_numpy() | (
            texts.n_words >= config.min_line_words
        )
        lengths = texts.lengths * is_indexed
        passage_idx, positions = expand_group_indices(texts.n_shingles * is_indexed)
        positions += texts.offsets[passage_idx]
        unique_shingles, first_idx, shingle_ids, _ = np.unique_all(
            texts.shingles[positions]
        )
        bags, bag_counts = np.unique_counts(passage_idx << 32 | shingle_ids)
        by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            fingerprints = window_fingerprints(
                texts.hashes, texts.offsets[rows], length
            )
            by_length[length] = rows, build_hamming_index(fingerprints, config.radius)
        return cls(
            item_ids=passages["item_id"].combine_chunks(),
            words=texts.hashes,
            offsets=texts.offsets,
            totals=np.bincount(passage_idx, texts.weights[positions], len(passages)),
            known=unique_shingles,
            known_weights=texts.weights[positions[first_idx]],
            bags=bags,
            bag_counts=bag_counts,
            uses=np.unique_counts(shingle_ids << 32 | lengths[passage_idx]).values,
            by_length=by_length,
        )

    def search(self, batch: pa.Array, config: ContaminationConfig) -> pa.Array:
        """Return a ``MATCHES_SCHEMA`` list for each text.

        Each matching passage is reported with its most similar window, the earliest on ties.
        """
        texts = _ShingledTexts(batch, config.shingle_words)
        positions, shingle_ids = find(texts.shingles, self.known)
        best = np.empty(0, _CANDIDATE_DTYPE)
        for candidates in chain(
            self._sliding_passages(texts, positions, shingle_ids, config),
            self._sliding_texts(texts, positions, shingle_ids, config),
        ):
            for chunk in slices_by_size(candidates["length"], SHINGLES_PER_CHECK):
                self._verify(candidates[chunk], texts, positions, shingle_ids)
            verified = np.append(
                best, candidates[candidates["similarity"] >= config.threshold]
            )
            pair_keys = texts.owners(verified["start"]) << 32 | verified["passage"]
            order = np.lexsort((verified["start"], -verified["similarity"], pair_keys))
            best = verified[order[run_offsets(pair_keys[order])[:-1]]]

        text_idx = texts.owners(best["start"])
        start = best["start"] - texts.offsets[text_idx]
        matches = {
            "item_id": self.item_ids.take(best["passage"]),
            "start": start,
            "end": np.minimum(start + best["length"], texts.n_words[text_idx]),
            "distance": best["distance"],
            "similarity": best["similarity"],
        }
        offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(matches).to_struct_array()
        )

    def _sliding_passages(
        self,
        texts: _ShingledTexts,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
        config: ContaminationConfig,
    ) -> Iterator[np.ndarray]:
        """Yield candidates among the text windows that have the same length as a passage."""
        lo, hi = np.searchsorted(self.uses, [shingle_ids << 32, shingle_ids + 1 << 32])
        hit_idx, use_offset = expand_group_indices(hi - lo)
        hits = np.sort(self.uses[lo[hit_idx] + use_offset] << 32 | positions[hit_idx])
        for run_start, run_end in pairwise(run_offsets(hits >> 32)):
            length = int(hits[run_start] >> 32)
            passages, index = self.by_length[length]
            min_passage_weight = self.totals[passages].min()
            starts = _candidate_window_starts(
                texts,
                hits[run_start:run_end] & 0xFFFFFFFF,
                length,
                min_passage_weight,
                config,
            )
            for offset in range(0, len(starts), WINDOWS_PER_LOOKUP):
                chunk_starts = starts[offset : offset + WINDOWS_PER_LOOKUP]
                yield _find_candidate_pairs(
                    texts, chunk_starts, length, index, passages
                )

    def _sliding_texts(
        self,
        texts: _ShingledTexts,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
        config: ContaminationConfig,
    ) -> Iterator[np.ndarray]:
        """Yield candidates among whole texts by indexing text-length windows of longer passages."""
        rows = np.unique(texts.owners(positions))
        starts = texts.offsets[rows]
        n_shingles = texts.n_shingles[rows]
        shared_weights = texts.weight_at(positions, starts, n_shingles)
        can_match = (
            shared_weights / texts.weight(starts, n_shingles) >= config.threshold
        )
        if not can_match.any():
            return
        bag_shingle_ids = self.bags & 0xFFFFFFFF
        lengths = np.diff(self.offsets)
        matched_weights = (
            np.isin(bag_shingle_ids, shingle_ids)
            * self.bag_counts
            * self.known_weights[bag_shingle_ids]
        )
        matched_weights = np.bincount(self.bags >> 32, matched_weights, len(lengths))
        for length in np.unique(texts.lengths[rows[can_match]]).tolist():
            text_mask = can_match & (texts.lengths[rows] == length)
            max_similarity = np.minimum(
                matched_weights, shared_weights[text_mask].max()
            ) / np.maximum(self.totals, 1)
            longer_passages = np.flatnonzero(
                (lengths > length) & (max_similarity >= config.threshold)
            )
            if len(longer_passages):
                passage_idx, window_offset = expand_group_indices(
                    lengths[longer_passages] - length + 1
                )
                window_starts = (
                    self.offsets[longer_passages[passage_idx]] + window_offset
                )
                index = build_hamming_index(
                    window_fingerprints(self.words, window_starts, length),
                    config.radius,
                )
                yield _find_candidate_pairs(
                    texts,
                    starts[text_mask],
                    length,
                    index,
                    longer_passages[passage_idx],
                )

    def _verify(
        self,
        candidates: np.ndarray,
        texts: _ShingledTexts,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> None:
        """Set each candidate's ``similarity``, in place, to its exact weighted Jaccard similarity."""
        starts = candidates["start"]
        n_shingles = candidates["length"] - texts.shingle_words + 1
        lo, hi = np.searchsorted(positions, [starts, starts + n_shingles])
        row, hit_offset = expand_group_indices(hi - lo)
        pair_keys, counts = np.unique_counts(
            row << 32 | shingle_ids[lo[row] + hit_offset]
        )
        row = pair_keys >> 32
        shingle_id = pair_keys & 0xFFFFFFFF
        bag_keys = candidates["passage"][row] << 32 | shingle_id
        bag_idx = np.searchsorted(self.bags[:-1], bag_keys)
        shared_counts = np.minimum(counts, self.bag_counts[bag_idx]) * (
            self.bags[bag_idx] == bag_keys
        )
        intersection = np.bincount(
            row, shared_counts * self.known_weights[shingle_id], len(candidates)
        )
        total_weight = (
            texts.weight(starts, n_shingles) + self.totals[candidates["passage"]]
        )
        candidates["similarity"] = intersection / (total_weight - intersection)


def _candidate_window_starts(
    texts: _ShingledTexts,
    hits: np.ndarray,
    length: int,
    min_passage_weight: float,
    config: ContaminationConfig,
) -> np.ndarray:
    """Return the starts of windows with enough shingle weight at ``hits`` to match some passage."""
    n_shingles = length - config.shingle_words + 1
    can_be_first_hit = (
        texts.weight_at(hits, hits, n_shingles) / min_passage_weight >= config.threshold
    )
    hit_idx, offset_in_window = expand_group_indices(
        np.minimum(np.diff(hits, prepend=-1), n_shingles) * can_be_first_hit
    )
    starts = np.sort(hits[hit_idx] - offset_in_window)
    starts = starts[texts.owners(starts) == texts.owners(starts + length - 1)]
    min_union_weight = np.maximum(texts.weight(starts, n_shingles), min_passage_weight)
    return starts[
        texts.weight_at(hits, starts, n_shingles) / min_union_weight >= config.threshold
    ]


def _find_candidate_pairs(
    texts: _ShingledTexts,
    starts: np.ndarray,
    length: int,
    index: dict,
    passages: np.ndarray,
) -> np.ndarray:
    """Return the distinct (window, passage) pairs within the radius, at their minimum distance."""
    fingerprints = window_fingerprints(texts.hashes, starts, length)
    window_idx, entry_idx, distances = search_within_radius(index, fingerprints).T
    pair_keys = window_idx << 32 | passages[entry_idx]
    order = np.lexsort((distances, pair_keys))
    nearest = order[run_offsets(pair_keys[order])[:-1]]
    candidates = np.zeros(len(nearest), _CANDIDATE_DTYPE)
    candidates["start"], candidates["length"] = starts[window_idx[nearest]], length
    candidates["passage"], candidates["distance"] = (
        passages[entry_idx[nearest]],
        distances[nearest],
    )
    return candidates
