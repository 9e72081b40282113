"""Test frequent terms and source divergence against pure-Python reference implementations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from halfstar.llm import divergence, vocabulary
from halfstar.llm.divergence import source_divergence
from halfstar.llm.tallies import tally
from halfstar.llm.vocabulary import frequent_terms
from tests.helpers import assert_same_rows, assert_self_contained
from tests.llm.texts import make_edge_case_rows, make_documents_df

SCHEMA = "text STRING, lang STRING, source STRING"


def extract_terms(text: str | None) -> list[str]:
    terms = re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode())
    return [term.lower().decode() for term in terms]


def expected_frequent_terms(rows: list[tuple], min_doc_freq: int = 3) -> list[tuple]:
    doc_freq = Counter(
        (lang or "", term)
        for text, lang, _ in rows
        for term in set(extract_terms(text))
    )
    return [(*key, n) for key, n in doc_freq.items() if n >= min_doc_freq]


def expected_audit(rows: list[tuple], top_terms: int) -> list[tuple]:
    vocab = expected_frequent_terms(rows)
    counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
    return [
        (lang, *row)
        for lang, counts_by_source in counts.items()
        for row in expected_language_audit(
            counts_by_source,
            [entry[1] for entry in vocab if entry[0] == lang],
            top_terms,
        )
    ]


def expected_language_audit(
    counts_by_source: dict[str, Counter], terms: list[str], top_terms: int
) -> list[tuple]:
    def compute_smoothed_probs(counts: Counter) -> list[int]:
        total = sum(counts[term] + 1 for term in terms)
        return [1 + 10**9 * (counts[term] + 1) // total for term in terms]

    def rank_by_score(scores: dict[str, int]) -> list[tuple]:
        ordered = sorted(scores.items(), key=lambda item: (-item[1], item[0].encode()))
        return [(*item, rank) for rank, item in enumerate(ordered, 1)]

    source_probs = {
        source: compute_smoothed_probs(counts)
        for source, counts in counts_by_source.items()
    }
    baseline_probs = compute_smoothed_probs(sum(counts_by_source.values(), Counter()))
    results = []
    for source, counts in counts_by_source.items():
        other_sources = source_probs.keys() - {source}
        pair_scores = {
            s: sum(
                (p - q) ** 2 // q for p, q in zip(source_probs[source], source_probs[s])
            )
            for s in other_sources
        }
        term_probs = zip(terms, source_probs[source], baseline_probs)
        overrepresented = {
            term: (p - q) ** 2 // q
            for term, p, q in term_probs
            if counts[term] and p > q
        }
        results += [(source, "pair", *row) for row in rank_by_score(pair_scores)]
        results += [
            (source, "term", *row) for row in rank_by_score(overrepresented)[:top_terms]
        ]
    return results


def make_shared_prefix_rows(n_rows: int, n_sources: int) -> list[tuple]:
    """Generate rows whose terms share prefixes of every length, with half the rows in one source."""
    rng = random.Random(n_rows)

    def make_term() -> str:
        prefix = "x" * rng.choice([0, 0, 3, 14])
        return prefix + "".join(rng.choices("aAbé", k=rng.randint(1, 6)))

    return [
        (
            rng.choice(" 7_\n").join(make_term() for _ in range(rng.randint(0, 20))),
            rng.choice(["en", "en", "fr"]),
            f"s{n % 2 and rng.randrange(n_sources)}",
        )
        for n in range(n_rows)
    ]


def test_prefix_refinement_finds_terms_meeting_min_doc_frequency(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 3000)
    rows = make_shared_prefix_rows(300, 3)
    assert_same_rows(
        frequent_terms(make_documents_df(spark, rows, SCHEMA), 4),
        expected_frequent_terms(rows, 4),
    )


def test_terms_with_infrequent_prefixes_are_pruned(spark, monkeypatch):
    shuffled_prefixes = []
    original_by_slice = vocabulary._by_slice

    def by_slice_spy(batches_df):
        shuffled_prefixes.append(
            {bytes(entry).decode() for row in batches_df.collect() for entry in row[1]}
        )
        return original_by_slice(batches_df)

    monkeypatch.setattr(vocabulary, "_by_slice", by_slice_spy)
    texts = [
        "rarea rareb rarec commonest",
        "rared commonest commuters",
        "commonest commonesq",
    ]
    terms_df = frequent_terms(
        make_documents_df(spark, [(text, "en", "") for text in texts], SCHEMA)
    )
    assert terms_df.collect() == [("en", "commonest", 3)]
    prefixes_per_level = [
        {"rare", "comm"},
        {"commones", "commuter"},
        {"commonest", "commonesq"},
    ]
    assert shuffled_prefixes == [*prefixes_per_level, {"commonest"}]


def test_divergence_aggregates_across_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(vocabulary, "SLICE_COUNTS", 40)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    rows = make_shared_prefix_rows(150, 11)
    assert_same_rows(
        source_divergence(make_documents_df(spark, rows, SCHEMA), top_terms=9),
        expected_audit(rows, 9),
    )


def test_term_in_every_shard_is_aggregated_incrementally(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 1)
    monkeypatch.setattr(vocabulary, "SLICE_COUNTS", 20)
    rows = [
        ("the " * (1 + n % 4) + "abc"[n % 3], "en", f"s{n % 6}") for n in range(240)
    ]
    assert_same_rows(
        source_divergence(make_documents_df(spark, rows, SCHEMA)),
        expected_audit(rows, 200),
    )


def test_term_ties_across_slices_are_broken_by_utf8_order(spark):
    texts = [
        " ".join(prefix + suffix for suffix in "abcdefghijklmnopé😀") for prefix in "xy"
    ]
    rows = [(text, "en", text[0]) for text in texts] * 3
    assert_same_rows(
        source_divergence(make_documents_df(spark, rows, SCHEMA), top_terms=5),
        expected_audit(rows, 5),
    )


def test_divergence_handles_edge_cases(spark):
    rows = [
        (text, None, f"s{n % 3}") for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows += [("ÄB äb \N{FULLWIDTH TILDE} 😀 don't", "", None)] * 3 + [
        (None, "", "silent")
    ]
    rows += [
        ("too rare", "xx", "a"),
        ("too few", "xx", "b"),
        *[("alone", "yy", "a")] * 3,
    ]
    expected = expected_audit(rows, 200)
    assert ("xx", "a", "pair", "b", 0, 1) in expected
    assert_same_rows(
        source_divergence(make_documents_df(spark, rows, SCHEMA)), expected
    )


def test_fixed_point_shares_are_exact_for_trillions_of_occurrences():
    count, total = 3 * 10**12 + 1, 7 * 10**13
    assert divergence.fixed_point_shares(np.int64(count), total + 5) == 1 + 10**9 * (
        count + 1
    ) // (total + 5)


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(make_documents_df(spark, [], SCHEMA)).collect() == []


def test_tally_does_not_require_library_on_executors():
    assert_self_contained(tally)
