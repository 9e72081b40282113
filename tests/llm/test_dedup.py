"""Test exact, near-duplicate, substring and line deduplication against brute-force references."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import exact_dedup, line_dedup, near_dedup, substring_dedup
from halfstar.llm.components import connected_components
from halfstar.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from halfstar.llm.line_dedup import remove_cross_site_lines, find_cross_site_lines
from halfstar.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from halfstar.llm.parcels import deserialize_table
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.totals import ShardedTable
from halfstar.llm.words import TokenizedTexts, window_hashes
from tests.helpers import (
    assert_same_rows,
    make_df,
    measure_shuffle_write_bytes,
    to_sorted_tuples,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    SCHEMA,
    make_edge_case_rows,
    make_documents_df,
    replace_words,
    position,
    make_prose,
    split,
)


def expected_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), position(row[0]))
    ):
        groups["".join(split(text))].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(normalized.encode()).hexdigest(),
        )
        for normalized, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_exact_dedup_handles_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b"),
        (2, "a\tb"),
        (3, "a  b\n"),
        (4, "ab"),
        (5, "A b"),
    ]
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, rows), block_size=30_000
    )
    assert_same_rows(groups_df.drop("identity"), expected_exact_duplicates(rows))


def test_exact_dedup_ids_are_global_and_independent_of_partitioning(spark, as_if_large):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab ", k=rng.randint(0, 8))) for _ in range(200)]
    rows = list(enumerate(texts + ["abababa"] * 200))
    groups_df = exact_duplicate_groups(make_df(spark, rows, SCHEMA), block_size=2)
    assert_same_rows(groups_df.drop("identity"), expected_exact_duplicates(rows))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    assert_same_rows(
        exact_duplicate_groups(make_df(spark, rows[::-1], SCHEMA), 2), groups_df
    )


def test_exact_dedup_is_correct_when_all_hash_prefixes_collide(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_LEAD", "repeat('0', 16)")
    rows = [(n, "abc"[n % 3]) for n in range(100)]
    groups_df = exact_duplicate_groups(make_df(spark, rows, SCHEMA))
    assert_same_rows(groups_df.drop("identity"), expected_exact_duplicates(rows))


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(spark, [(2, "a b"), (2, "a b"), (1, "ab"), (2, "c")])
    passthrough = ["own"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        drop_exact_duplicates(docs_df),
        [(2, "a b", *passthrough), (2, "c", *passthrough)],
    )


def expected_near_duplicates(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text: str | None) -> Counter:
        words = split((text or "").lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = [count_shingles(text) for _, text in rows]
    doc_freq = Counter(shingle for bag in counts for shingle in bag)
    idf = {
        shingle: 1 + math.log((1 + len(rows)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    tf_idf = [Counter({key: n * idf[key] for key, n in bag.items()}) for bag in counts]
    labels = list(range(len(rows)))
    for bags in (counts, tf_idf):
        totals = [bag.total() for bag in bags]
        for a, b in combinations(range(len(rows)), 2):
            if labels[a] != labels[b]:
                common = bags[a].keys() & bags[b].keys()
                overlap = sum(min(bags[a][key], bags[b][key]) for key in common)
                if overlap / (totals[a] + totals[b] - overlap) >= 0.8:
                    labels = [
                        labels[a] if label == labels[b] else label for label in labels
                    ]
    clusters = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        clusters[label].append(doc_id)
    ordered = [sorted(ids, key=position) for ids in clusters.values()]
    return [
        (doc, ids[0], len(ids), rank == 0)
        for ids in ordered
        for rank, doc in enumerate(ids)
    ]


def test_near_dedup_handles_edge_cases_and_transitive_matches(spark):
    text = make_prose(1, 200)
    chain = [replace_words(text, *range(5, 20 * step, 10)) for step in range(9)]
    others = [
        text.upper(),
        text[: len(text) // 2],
        "a b",
        "A  b",
        "a c",
        "x " * 100,
        "x " * 60,
    ]
    rows = [*make_edge_case_rows(), *enumerate(chain + others)]
    clusters = to_sorted_tuples(near_duplicate_classes(make_documents_df(spark, rows)))
    assert (8, 0, 10, False) in clusters
    assert_same_rows(clusters, expected_near_duplicates(rows))


def test_near_dedup_does_not_split_large_clusters(spark):
    text = make_prose(7, 200)
    near_duplicates = [
        replace_words(text, 10 + n % 50, 80, 150, word=f"w{n}") for n in range(150)
    ]
    dissimilar = [replace_words(text, *range(5, 200, 20)), make_prose(8, 200)]
    clusters_df = near_duplicate_classes(
        make_df(spark, enumerate([text, *near_duplicates, *dissimilar]), SCHEMA)
    )
    expected = [(n, 0, 151, n == 0) for n in range(151)] + [
        (n, n, 1, True) for n in (151, 152)
    ]
    assert_same_rows(clusters_df, expected)


def test_near_dedup_finds_all_matches_in_skewed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 1500)
    for n_edits, expected_cluster_counts in ((3, [1]), (5, range(11, 60))):
        rng, text = random.Random(2), make_prose(2, 200)
        edit_positions = [rng.sample(range(200), n_edits) for _ in range(40)]
        variants = [
            replace_words(text, *indices, word=f"w{n}")
            for n, indices in enumerate(edit_positions)
        ]
        edited_variants = [
            replace_words(variant, rng.randrange(200)) for variant in variants
        ]
        rows = list(enumerate(2 * variants + edited_variants + [text] * 60))
        expected = expected_near_duplicates(rows)
        assert (
            sum(is_canonical for *_, is_canonical in expected)
            in expected_cluster_counts
        )
        clusters_df = near_duplicate_classes(
            make_df(spark, rows, SCHEMA), shard_bytes=60_000
        )
        assert_same_rows(clusters_df, expected)


def test_near_dedup_limits_comparisons_between_template_variants(spark, monkeypatch):
    recorded_groups = []
    original_compare = near_dedup._stray_links

    def compare_spy(groups, *args):
        recorded_groups.append(groups.select("group", "asks").collect())
        return original_compare(groups, *args)

    def count_comparisons(members: list) -> int:
        sizes = Counter(group for group, _ in members)
        return sum(sizes[group] for group, is_query in members if is_query)

    monkeypatch.setattr(near_dedup, "_stray_links", compare_spy)
    rng, text = random.Random(5), make_prose(5, 300)
    rows = [(n, replace_words(text, *rng.sample(range(300), 3))) for n in range(400)]
    expected = expected_near_duplicates(rows)
    assert sum(is_canonical for *_, is_canonical in expected) == 1
    assert_same_rows(near_duplicate_classes(make_df(spark, rows, SCHEMA)), expected)
    assert sum(map(count_comparisons, recorded_groups)) < 30 * len(rows)


def test_near_dedup_finds_all_matches_when_prefix_filter_is_not_selective(spark):
    rng, text = random.Random(5), make_prose(5, 300)
    rows = [(n, replace_words(text, *rng.sample(range(300), 6))) for n in range(400)]
    expected = expected_near_duplicates(rows)
    assert 200 < sum(is_canonical for *_, is_canonical in expected) < 395
    assert_same_rows(near_duplicate_classes(make_df(spark, rows, SCHEMA)), expected)


def test_near_dedup_shuffles_only_compared_vectors(spark, as_if_large, monkeypatch):
    original_sketches = near_dedup._sketches
    sketches = []
    sketch_shuffle_bytes = []
    results = []

    def sketches_spy(*args):
        sketch_shuffle_bytes.append(
            measure_shuffle_write_bytes(
                spark, lambda: sketches.append(original_sketches(*args))
            )
        )
        return sketches[0]

    monkeypatch.setattr(near_dedup, "_sketches", sketches_spy)
    rng, text = random.Random(2), make_prose(2, 100)
    variants = [
        (n, replace_words(text, *rng.sample(range(100), 2), word=f"w{n}"))
        for n in range(12)
    ]
    duplicates = [(n, make_prose(n // 2, 10_000)) for n in range(100, 160)]
    docs_df = make_df(spark, variants + duplicates, SCHEMA)
    total_shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: results.append(near_duplicate_classes(docs_df))
    )
    expected_duplicates = [(n, n - n % 2, 2, n % 2 == 0) for n, _ in duplicates]
    assert_same_rows(results[0].filter("doc_id >= 100"), expected_duplicates)
    token_bytes = 30 * 10_000 * 8
    assert total_shuffle_bytes - sketch_shuffle_bytes[0] < token_bytes / 2


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(20), 20)
    edges = [
        *zip(nodes, nodes[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 20)] + [
        (n, 100) for n in (*range(101, 150), 200)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a BIGINT, b BIGINT")), expected
    )


def expected_span_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def enumerate_ngrams(words: list[str]) -> enumerate:
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: position(row[0])):
        words, removed_indices = split(text), set()
        for start, ngram in enumerate_ngrams(words):
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id:
                removed_indices.update(range(start, start + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return results


def collect_span_dedup(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in df.collect()
    ]


def test_substring_dedup_handles_edge_cases(spark):
    twelve_words = make_prose(1, 12)
    thirteen_words = make_prose(2, 13)
    rows = [
        *make_edge_case_rows(),
        (1, f"{twelve_words} x {thirteen_words} y {thirteen_words}"),
        (2, f"first  line\n{thirteen_words} {twelve_words}\nlast {thirteen_words}"),
        (3, "ha " * 20),
        (4, "ha " * 30),
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_same_rows(collect_span_dedup(deduped_df), expected_span_dedup(rows, 13))
    second_doc = deduped_df.filter("doc_id = 2").first()
    assert second_doc.text == f"first  line\n{twelve_words}\nlast"
    assert second_doc.removed_spans == [(2, 15), (28, 41)]
    assert all(second_doc[name] == "own" for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("window", [3, 13])
def test_substring_dedup_handles_highly_repetitive_text(spark, as_if_large, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 60))) for _ in range(100)]
    rows = list(enumerate(texts + texts[:1] * 50))
    deduped_df = remove_repeated_passages(
        make_df(spark, rows, SCHEMA), window, shard_bytes=3000
    )
    assert_same_rows(collect_span_dedup(deduped_df), expected_span_dedup(rows, window))


@pytest.mark.parametrize("window", [2, 13])
def test_substring_dedup_is_exact_with_8_bit_hashes(
    spark, as_if_large, monkeypatch, window
):
    def truncated_window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
        return window_hashes(hashes, size) << np.uint64(56)

    monkeypatch.setattr(substring_dedup, "window_hashes", truncated_window_hashes)
    rng = random.Random(window)
    passages = [make_prose(n, 10 + n % 9) for n in range(60)]
    rows = [
        (
            n // 2,
            " ".join(rng.sample(passages, 3)).replace(" ", rng.choice([" ", "\n\t"])),
        )
        for n in rng.sample(range(80), 80)
    ]
    deduped_df = remove_repeated_passages(
        make_df(spark, rows, SCHEMA), window, shard_bytes=2500
    )
    assert_same_rows(collect_span_dedup(deduped_df), expected_span_dedup(rows, window))


def test_substring_dedup_removes_nothing_on_full_hash_collision(spark):
    # The last word of the second text is crafted to have the same hash as that of the first.
    rows = [
        (1, f"{make_prose(1, 12)} internationalise"),
        (2, f"{make_prose(1, 12)} fcgzdugk}}nfU~5$4"),
    ]
    assert (
        len(set(TokenizedTexts.split(pa.array(text for _, text in rows)).hashes()))
        == 13
    )
    deduped_df = remove_repeated_passages(make_df(spark, rows, SCHEMA), shard_bytes=100)
    assert_same_rows(deduped_df.select("doc_id", "text"), rows)


def test_window_doubling_prunes_candidates_and_stops_when_none_remain(
    spark, monkeypatch
):
    words_per_level = []
    original_lay_out = ShardedTable.lay_out

    def lay_out_spy(passages_df, shard_bytes):
        words_per_level.append(
            sum(len(split(row.text)) for row in passages_df.collect())
        )
        return original_lay_out(passages_df, shard_bytes)

    monkeypatch.setattr(ShardedTable, "lay_out", lay_out_spy)
    words = make_prose(1, 70).split()
    fragments = " ".join(" ".join([*words[i : i + 5], f"gap{i}"]) for i in range(66))
    remove_repeated_passages(
        make_df(spark, [(1, " ".join(words)), (2, fragments)], SCHEMA), window=64
    )
    assert words_per_level == [70 + 66 * 6, 70, 0]


def test_many_identical_rows_are_all_counted_without_shard_skew(spark):
    text = make_prose(4, 90)
    # The edited text must remain a near duplicate no matter how often the original is repeated.
    rows = [(1, replace_words(text, 40))] + [(2, text)] * 300 + [(None, None)] * 20
    assert (2, 1, 2, False) in expected_near_duplicates(list(set(rows)))
    assert (1, 1, 301, True) in (expected := expected_near_duplicates(rows))
    docs_df = make_df(spark, rows, SCHEMA)
    max_shard_bytes = 20_000
    assert_same_rows(
        near_duplicate_classes(docs_df, shard_bytes=max_shard_bytes), expected
    )
    deduped_df = remove_repeated_passages(docs_df, shard_bytes=max_shard_bytes)
    assert_same_rows(collect_span_dedup(deduped_df), expected_span_dedup(rows, 13))
    shards = ShardedTable.lay_out(
        docs_df.dropna().coalesce(1), max_shard_bytes
    ).table.toArrow()["rows"]
    assert len(shards) > 10 and all(
        deserialize_table(shard).nbytes < max_shard_bytes for shard in shards
    )


def expected_boilerplate_removal(
    rows: list[tuple], min_sites: int, min_article_bytes: float
) -> list[tuple]:
    def normalize_lines(text: str) -> list[str]:
        return [line.strip(" \t\r\v\f") for line in text.split("\n")]

    def find_shared_lines(pages: list[tuple]) -> set[str]:
        line_sites = {
            (line, site)
            for text, site in pages
            for line in normalize_lines(text)
            if line and site
        }
        return {
            line
            for line, n in Counter(line for line, _ in line_sites).items()
            if n >= min_sites
        }

    def is_syndicated(text: str) -> bool:
        shared_bytes = sum(
            len(line.encode()) for line in normalize_lines(text) if line in shared
        )
        return (
            shared_bytes >= min_article_bytes and shared_bytes > len(text.encode()) / 2
        )

    shared = find_shared_lines([row[1:] for row in rows])
    boilerplate = find_shared_lines(
        [
            (text, site and ("*" if is_syndicated(text) else site))
            for _, text, site in rows
        ]
    )
    cleaned = [zip(text.split("\n"), normalize_lines(text)) for _, text, _ in rows]
    cleaned = [
        "\n".join(
            line for line, normalized in page if normalized not in boilerplate & shared
        )
        for page in cleaned
    ]
    return [(row[0], text) for row, text in zip(rows, cleaned)]


@pytest.mark.parametrize("article", [None, 100])
def test_line_dedup_matches_exact_count_reference(spark, either_join, article):
    rng = random.Random(6)
    lines = ["", *(make_prose(n, 1 + n % 5) for n in range(400))]

    def make_page() -> str:
        sampled_lines = rng.choices(
            lines, [1 / (5 + n) for n in range(401)], k=rng.randint(0, 9)
        )
        return "\n".join(rng.choice(["", "", " \t"]) + line for line in sampled_lines)

    rows = [
        (n, make_page(), rng.choice([None, *"aaaaaabcdefghijkl"])) for n in range(300)
    ]
    expected = expected_boilerplate_removal(rows, 5, article or math.inf)
    assert expected != expected_boilerplate_removal(rows, 5, 30)
    docs_df = make_df(spark, rows, f"{SCHEMA}, source STRING")
    cleaned_df = remove_cross_site_lines(
        docs_df, min_sites=5, min_article_bytes=article
    )
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_line_dedup_removes_only_lines_meeting_min_sites(spark, either_join):
    rows = [
        (1, "footer\nown 1\n\n local", "a"),
        (2, " footer\t\r\nown 2\n\nlocal\nfooter", "b"),
        (2, " footer\t\r\nown 2\n\nlocal\nfooter", "b"),
        (2, "local\n\nFooter", "b"),
        (None, "footer", "c"),
        (4, "local\nfooter\n\nlocal", None),
        (5, None, "d"),
        (6, "", "d"),
        (7, "footer\nx\n" * 20_000, "a"),
    ]
    docs_df = make_documents_df(spark, rows, f"{SCHEMA}, source STRING")
    cleaned_df = remove_cross_site_lines(docs_df, min_sites=3)
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "removed_lines", "row"),
        [
            (1, "own 1\n\n local", [0], "own"),
            (2, "own 2\n\nlocal", [0, 4], "own"),
            (2, "own 2\n\nlocal", [0, 4], "own"),
            (2, "local\n\nFooter", [], "own"),
            (None, "", [0], "own"),
            (4, "local\n\nlocal", [1], "own"),
            (5, None, [], "own"),
            (6, "", [], "own"),
            (7, "x\n" * 20_000, list(range(0, 40_000, 2)), "own"),
        ],
    )


def test_exact_counts_correct_sketch_estimates_near_threshold(spark, monkeypatch):
    site_counts = [100, *range(4980, 5020), 9000]
    line_sites_df = make_df(
        spark, [(count,) for count in site_counts], "line_hash BIGINT"
    ).selectExpr(
        "line_hash",
        "explode(sequence(line_hash * 10000 + 1, line_hash * 10001)) AS site",
    )
    expected = [(count,) for count in site_counts if count >= 5000]
    assert_same_rows(
        find_cross_site_lines(line_sites_df.union(line_sites_df), 5000), expected
    )
    monkeypatch.setattr(line_dedup, "MARGIN", 0)
    assert to_sorted_tuples(find_cross_site_lines(line_sites_df, 5000)) != expected


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicate_groups,
        drop_near_duplicates,
        remove_repeated_passages,
        remove_cross_site_lines,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(make_documents_df(spark, [], f"{SCHEMA}, source STRING")).collect()
        == []
    )
