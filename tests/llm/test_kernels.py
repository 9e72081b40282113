"""The array functions that tasks run, against their definitions."""

from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import overlaps
from halfstar.llm.arrays import mix64
from halfstar.llm.hilbert import hilbert_keys
from halfstar.llm.overlaps import TokenSets
from halfstar.llm.queries import resolve_tokenizer_path
from halfstar.llm.simhash import (
    build_hamming_index,
    window_fingerprints,
    search_within_radius,
)
from halfstar.llm.tokens import BatchEncoder
from halfstar.llm.weighted_minhash import consistent_weighted_samples
from halfstar.llm.words import TokenizedTexts, window_hashes
from tests.llm.texts import split

TEXT_FRAGMENTS = [
    *"ab1é😀' \n\t\x00\x1c\x85\xa0 　",
    "  ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@given(TEXTS, st.integers(1, 6))
@settings(deadline=None)
def test_windows_have_equal_hashes_exactly_if_their_words_are_equal(texts, size):
    words = TokenizedTexts.split(pa.array([*texts, None], pa.string()))
    lists = [split(text) for text in texts]
    windows = [
        tuple(row[at : at + size]) for row in lists for at in range(len(row) - size + 1)
    ]
    hashes = window_hashes(words.hashes(), size)[words.window_starts(size)]
    assert words.counts.tolist() == [*map(len, lists), 0]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> BatchEncoder:
    file = Path(resolve_tokenizer_path()).with_name(request.param)
    return BatchEncoder.from_json(file.read_text("utf-8"))


@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_encoding_distinct_pieces_gives_the_tokenizers_own_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_the_hilbert_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_a_fingerprint_is_the_majority_of_each_bit():
    hashes = mix64(np.arange(60))
    starts = np.array([0, 3, 40])
    expected = [
        sum(
            (sum(int(value) >> bit & 1 for value in hashes[start : start + 10]) > 5)
            << bit
            for bit in range(64)
        )
        for start in starts
    ]
    assert window_fingerprints(hashes, starts, 10).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 11, 15])
def test_the_hamming_index_finds_everything_within_the_radius(radius):
    chance = np.random.default_rng(1)
    stored = mix64(np.arange(300))
    flips = [
        sum(1 << int(bit) for bit in chance.permutation(64)[: n % 18])
        for n in range(300)
    ]
    queries = stored ^ np.array(flips, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ stored)
    expected = [
        [*pair, distances[tuple(pair)]] for pair in np.argwhere(distances <= radius)
    ]
    assert (
        search_within_radius(build_hamming_index(stored, radius), queries).tolist()
        == expected
    )


@pytest.mark.parametrize("noise", [0.1, 0.5, 2.0])
def test_samples_agree_as_often_as_the_weighted_jaccard_similarity(noise):
    chance = np.random.default_rng(2)
    first = chance.lognormal(1, 1, 60)
    second = np.append(first[:50] * chance.lognormal(0, noise, 50), np.zeros(10))
    shingles = mix64(np.arange(110) % 60)
    weights = np.append(first, second[:50])
    samples = consistent_weighted_samples(shingles, weights, np.array([60, 50]), 4000)
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.025)


def test_overlaps_equal_the_weights_of_the_common_tokens(monkeypatch):
    monkeypatch.setattr(overlaps, "COLUMNS_PER_PRODUCT", 7)
    monkeypatch.setattr(overlaps, "PAIRS_PER_STEP", 500)
    chance = np.random.default_rng(3)
    tokens = mix64(np.arange(200))
    weights = chance.uniform(1, 9, 200).astype(np.float32)
    ours, theirs = chance.random((2, 40, 200)) < np.linspace(0, 1, 200) ** 3
    ours[5] = theirs[9] = False

    def stored_sets(has: np.ndarray) -> TokenSets:
        columns = (
            pa.array(part[row].tobytes() for row in has) for part in (tokens, weights)
        )
        return TokenSets(*columns)

    expected = (ours * weights.astype(float)) @ theirs.T
    left = stored_sets(ours)
    right = stored_sets(theirs)
    assert left.all_overlaps(right) == pytest.approx(expected)
    assert left.paired_overlaps(right) == pytest.approx(np.diag(expected))
