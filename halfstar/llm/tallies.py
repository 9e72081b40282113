"""Compute per-group term counts and per-prefix document frequencies for a block of documents.

A term is a run of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.arrays import dictionary_encode, sizes_to_offsets, run_offsets
from halfstar.llm.arrays import slices_by_bytes
from halfstar.llm.words import TokenizedTexts

INITIAL_PREFIX_BYTES = 4

NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())


def prefix_bytes(level: int) -> int:
    """Return the prefix length in bytes at ``level``. Shorter terms are complete at that level."""
    return INITIAL_PREFIX_BYTES << level


def prefix_runs(terms: pa.Array, level: int) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct prefixes of sorted terms and their run offsets, including the end."""
    runs = pc.run_end_encode(pc.binary_slice(terms, 0, prefix_bytes(level)))
    return runs.values, np.append(0, runs.run_ends)


def tally(texts: pa.ChunkedArray, groups: np.ndarray) -> pa.Table:
    """Count terms by group, returning one row per ``term``.

    ``place`` is the term's index in byte order, and the parallel lists ``group`` and ``n`` hold
    its count in each group.

    The list ``n_docs`` has one entry per level, up to the level at which the term is complete: the
    number of documents in which it sorts first among the terms with its prefix. Summing over the
    terms of a prefix therefore counts each document once.
    """
    token_chunks, doc_lengths = [], []
    for rows in slices_by_bytes(texts):
        words = TokenizedTexts.split(pc.ascii_lower(texts[rows]), NON_LETTER_BYTES)
        token_chunks.append(words.spellings())
        doc_lengths.append(words.counts)
    terms, term_ids = _sorted_dictionary_encode(token_chunks)
    doc_ids = np.repeat(np.arange(len(texts)), np.concatenate(doc_lengths))

    pair_term_ids, pair_group_ids, pair_counts = _count_distinct_pairs(
        term_ids, groups[doc_ids]
    )
    offsets = sizes_to_offsets(np.bincount(pair_term_ids))
    return pa.table(
        {
            "term": terms,
            "place": np.arange(len(terms), dtype=np.int32),
            "n_docs": _count_first_occurrences(
                terms, *_count_distinct_pairs(doc_ids, term_ids)[:2]
            ),
            "group": pa.ListArray.from_arrays(offsets, pair_group_ids),
            "n": pa.ListArray.from_arrays(offsets, pair_counts),
        }
    )


class TermCounts(NamedTuple):
    """``terms`` with their document frequencies ``n_docs``, and counts ``n`` by group and term."""

    terms: pa.Array
    n_docs: np.ndarray
    group: np.ndarray
    term: np.ndarray
    n: np.ndarray

    @classmethod
    def folded(cls, partial_counts: Sequence[TermCounts]) -> TermCounts:
        """Merge partial counts, sorting terms in byte order and counts by group and term."""
        vocabularies, n_docs, group_ids, term_ids, counts = zip(*partial_counts)
        terms, merged_ids = _sorted_dictionary_encode(vocabularies)
        offsets = sizes_to_offsets([len(vocabulary) for vocabulary in vocabularies])
        term_ids = merged_ids[
            np.concatenate(
                [offset + local_ids for offset, local_ids in zip(offsets, term_ids)]
            )
        ]
        pair_keys, pair_idx = np.unique_inverse(
            np.concatenate(group_ids, dtype=np.int64) << 32 | term_ids
        )
        n_docs = _sum_by_index(merged_ids, np.concatenate(n_docs))
        counts = _sum_by_index(pair_idx, np.concatenate(counts))
        return cls(terms, n_docs, pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts)

    def totals(self) -> np.ndarray:
        """Return each term's total count across all groups."""
        return _sum_by_index(self.term, self.n)


def _sorted_dictionary_encode(
    token_chunks: Sequence[pa.Array],
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct tokens in byte order and each input token's index among them."""
    terms, indices = dictionary_encode(pa.chunked_array(token_chunks))
    order = pc.sort_indices(terms).to_numpy()
    return terms.take(order), np.argsort(order)[indices]


def _sum_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(indices.max() + 1, np.int64)
    np.add.at(sums, indices, values.astype(np.int64))
    return sums


def _count_distinct_pairs(major: np.ndarray, minor: np.ndarray) -> list[np.ndarray]:
    """Return the major values, minor values and counts of the distinct pairs, in sorted order."""
    pairs = major << 32 | minor
    pairs.sort()
    offsets = run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    return [
        column.astype(np.int32)
        for column in (pairs >> 32, pairs & 0xFFFFFFFF, np.diff(offsets))
    ]


def _count_first_occurrences(
    terms: pa.Array, doc_ids: np.ndarray, term_ids: np.ndarray
) -> pa.Array:
    n_levels = (
        1 + np.frexp(pc.binary_length(terms).to_numpy() // INITIAL_PREFIX_BYTES)[1]
    )
    offsets = sizes_to_offsets(n_levels)
    counts = np.zeros(offsets[-1], np.int32)
    for level in range(n_levels.max(initial=0)):
        active_terms = np.flatnonzero(n_levels > level)
        _, prefix_offsets = prefix_runs(terms.take(active_terms), level)
        prefix_by_term = np.full(len(terms), -1, np.int32)
        prefix_by_term[active_terms] = np.repeat(
            prefix_offsets[:-1], np.diff(prefix_offsets)
        )
        prefix_ids = prefix_by_term[term_ids]
        doc_ids, term_ids, prefix_ids = (
            values[prefix_ids >= 0] for values in (doc_ids, term_ids, prefix_ids)
        )
        first_term_ids = term_ids[
            run_offsets(doc_ids.astype(np.int64) << 32 | prefix_ids)[:-1]
        ]
        counts[offsets[active_terms] + level] = np.bincount(
            first_term_ids, minlength=len(terms)
        )[active_terms]
    return pa.ListArray.from_arrays(offsets, counts)
