"""Measure word-distribution divergence between a language's sources, and find distinctive terms.

For each source, every frequent term of its language gets a smoothed *share*, scaled by one billion:
``1 + floor(10 ** 9 * (count + 1) / (sum of counts + number of terms))``. The divergence of a share
``p`` from a share ``q`` is Pearson's chi-square term ``floor((p - q) ** 2 / q)``. All arithmetic is
on integers, so results do not depend on summation order.

Term counts are sparse: most terms are absent from most sources and take that source's *zero-count*
share. Each pair's sum therefore starts from a baseline in which all terms are absent from both
sources, and is corrected for the terms that occur. Corrections are summed in tiles of one
vocabulary slice and two blocks of sources, which avoids materializing a row per term and pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from halfstar.functions.arrays import sizes_to_offsets
from halfstar.llm.corpus import materialize_large_rows
from halfstar.llm.parcels import group_into_lists, deserialize_table
from halfstar.llm.vocabulary import MIN_DOCUMENTS, Vocabulary
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import top_k_per_group
from halfstar.runtime import keeps_only_result, get_shuffle_partitions

TOP_TERMS = 200

# Number of digits and base of the fixed-point share representation.
_DIGITS, _BASE = 3, 1000
FIXED_POINT_SCALE = _BASE**_DIGITS

# Approximate number of sources per block.
TILE_SOURCES = 32

_GROUP_KEY = ["lang", "source"]


@keeps_only_result
def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Compare each ``source`` of a ``lang`` with the other sources and with the whole language.

    Only ``frequent_terms`` are counted. A null text, language or source is treated as empty, and
    every row counts as a document, including duplicates. A source with no terms is compared like
    any other; if a language has no terms, all its pairs have the value 0. Texts are not truncated,
    other columns are ignored, and empty input produces empty output.

    Returns:
        ``lang, source, part, item, value, rank``. For part 'pair', the item is another source and
        the value is the divergence from it, summed over all terms. For part 'term', the items are
        the ``top_terms`` most overrepresented terms that occur in the source, and the value is
        their divergence from the language's share. Ranks start at 1 and follow descending value,
        with ties broken by the item's byte order.
    """
    vocabulary = Vocabulary.of(docs, min_documents)
    groups = materialize_large_rows(_groups_with_totals(vocabulary))

    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(_GROUP_KEY).orderBy(*order))
    pairs = _pairwise_divergences(vocabulary, groups).withColumn("rank", rank)
    terms = top_k_per_group(
        _term_divergences(vocabulary, groups, top_terms), _GROUP_KEY, order, top_terms
    )
    combined = pairs.withColumn("part", lit("pair")).union(
        terms.withColumn("part", lit("term"))
    )
    return combined.select(*_GROUP_KEY, "part", "item", "value", "rank")


def fixed_point_shares(
    counts: np.ndarray | int, weights: np.ndarray | int
) -> np.ndarray:
    """Return the counts' shares of smoothed totals, using long division to avoid int64 overflow."""
    quotients, remainders = 0, counts + 1
    for _ in range(_DIGITS):
        digits, remainders = np.divmod(_BASE * remainders, weights)
        quotients = _BASE * quotients + digits
    return 1 + quotients


def _chi_square_terms(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return (observed - expected) ** 2 // expected


def _groups_with_totals(vocabulary: Vocabulary) -> DataFrame:
    """Return the groups with ``n_terms, n_sources`` and smoothed totals ``weight, lang_weight``."""
    totals = vocabulary.counts.groupBy("group").agg(expr("sum(total) AS total"))
    groups = materialize_large_rows(
        vocabulary.groups.join(totals, "group", "left").fillna(0, ["total"])
    )
    terms = vocabulary.slices().join(vocabulary.terms, "slice")
    sizes = groups.selectExpr(
        "lang", "total AS lang_total", "1 AS n_sources", "0 AS n_terms"
    )
    sizes = sizes.union(terms.selectExpr("lang", "0", "0", "n_terms"))
    lang_totals = sizes.groupBy("lang").agg(
        *(F.sum(name).alias(name) for name in sizes.columns[1:])
    )
    return lookup(groups, "lang", materialize_large_rows(lang_totals)).selectExpr(
        "* EXCEPT (total, lang_total)",
        "greatest(total + n_terms, 1) AS weight",
        "lang_total + n_terms AS lang_weight",
    )


def _term_divergences(
    vocabulary: Vocabulary, groups: DataFrame, top_terms: int
) -> DataFrame:
    """Return the candidates for each source's ``top_terms``, with their divergence as ``value``.

    Each slice computes a local top-k list. The first entries of all lists give a lower bound on the
    k-th largest value, which prunes most other terms before ranking, for any number of slices.
    """
    sources = lookup(vocabulary.counts, "group", groups).groupBy("slice")
    local_top_k = (
        vocabulary.terms.groupBy("slice")
        .cogroup(sources)
        .applyInArrow(
            lambda terms, counts: _top_overrepresented_terms(terms, counts, top_terms),
            "group BIGINT, item ARRAY<BINARY>, value ARRAY<BIGINT>",
        )
    )
    local_top_k = materialize_large_rows(
        lookup(local_top_k, "group", groups, probe=vocabulary.counts)
    )
    head_expr = f"explode(slice(value, 1, int({2 * top_terms} / n_slices) + 1)) AS bar"
    thresholds = top_k_per_group(
        local_top_k.selectExpr("group", head_expr), "group", [desc("bar")], top_terms
    )
    with_threshold = lookup(
        local_top_k,
        "group",
        materialize_large_rows(thresholds.filter(col("rank") == top_terms)),
    )
    candidates_expr = (
        "inline(filter(arrays_zip(item, value), term -> term.value >= nvl(bar, 0)))"
    )
    return with_threshold.selectExpr(*_GROUP_KEY, candidates_expr).withColumn(
        "item", col("item").cast("string")
    )


def _top_overrepresented_terms(
    vocabulary: pa.Table, sources: pa.Table, top_terms: int
) -> pa.Table:
    """Return each source's top terms in a slice, among those whose share exceeds the language's."""
    terms = deserialize_table(vocabulary["terms"][0])
    results = []
    lang_shares = fixed_point_shares(
        terms["n"].to_numpy(), sources["lang_weight"][0].as_py()
    )
    for group, counts, weight in zip(*sources.select(["group", "counts", "weight"])):
        term_idx, shares = _source_term_shares(counts, weight.as_py())
        is_overrepresented = shares > lang_shares[term_idx]
        term_idx, values = term_idx[is_overrepresented], _chi_square_terms(
            shares[is_overrepresented], lang_shares[term_idx[is_overrepresented]]
        )
        top_idx = np.argsort(-values, kind="stable")[:top_terms]
        results.append(
            np.stack(
                [
                    np.full(len(top_idx), group.as_py()),
                    term_idx[top_idx],
                    values[top_idx],
                ]
            )
        )
    group, term_idx, values = np.hstack(results)
    return group_into_lists(
        pa.table({"item": terms["term"].take(term_idx), "value": values}),
        "group",
        group,
    )


def _pairwise_divergences(vocabulary: Vocabulary, groups: DataFrame) -> DataFrame:
    """Compute the divergence of each ordered source pair.

    Every source is joined to every slice of its language, even if it has no terms in that slice.
    """
    n_blocks = f"(n_sources DIV {TILE_SOURCES} + 1)"
    source_slices = lookup(
        groups, "lang", materialize_large_rows(vocabulary.slices()), how="inner"
    )
    with_blocks = source_slices.join(
        vocabulary.counts.hint("merge"), ["slice", "group"], "left"
    ).selectExpr(
        *_GROUP_KEY,
        "slice",
        "counts",
        "weight",
        "IF(slice = first_slice, n_terms, 0) AS n_absent",
        f"pmod(xxhash64(source), {n_blocks}) AS block",
        f"explode(sequence(0, {n_blocks} - 1)) AS other_block",
    )
    tile_id = expr(
        "shiftleft(least(block, other_block), 32) + greatest(block, other_block)"
    )
    tiles = with_blocks.withColumn("tile", tile_id)
    tiles = tiles.repartition(
        get_shuffle_partitions(groups.sparkSession), "slice", "tile"
    )
    partial_sums = tiles.groupBy("slice", "tile").applyInArrow(
        _tile_divergences, "lang STRING, source STRING, item STRING, value BIGINT"
    )
    return partial_sums.groupBy(*_GROUP_KEY, "item").agg(expr("sum(value) AS value"))


def _tile_divergences(sources: pa.Table) -> pa.Table:
    """Compute one slice's partial sums for the source pairs in a tile.

    The first slice of a language also contributes the all-terms-absent baseline.
    """
    weights = sources["weight"].to_numpy()
    zero_count_shares = fixed_point_shares(0, weights)
    source_term_idx, source_shares = zip(
        *map(_source_term_shares, sources["counts"], weights)
    )
    sizes = [len(shares) for shares in source_shares]
    term_idx = np.concatenate(source_term_idx)
    present_shares = np.concatenate(source_shares)
    absent_shares = np.repeat(zero_count_shares, sizes)

    baseline = _chi_square_terms(zero_count_shares[:, None], zero_count_shares)
    values = baseline * sources["n_absent"][0].as_py()
    for other in range(len(sources)):
        unique_shares, frequencies = np.unique_counts(source_shares[other])
        values[:, other] += (
            _chi_square_terms(zero_count_shares[:, None], unique_shares)
            - baseline[:, [other]]
        ) @ frequencies
        other_shares = np.full(term_idx.max(initial=0) + 1, zero_count_shares[other])
        other_shares[source_term_idx[other]] = source_shares[other]
        corrections = _chi_square_terms(
            present_shares, other_shares[term_idx]
        ) - _chi_square_terms(absent_shares, other_shares[term_idx])
        values[:, other] += np.diff(
            sizes_to_offsets(corrections)[sizes_to_offsets(sizes)]
        )

    pair_mask = (
        sources["other_block"].to_numpy()[:, None] == sources["block"].to_numpy()
    )
    np.fill_diagonal(pair_mask, False)
    left_idx, right_idx = np.nonzero(pair_mask)
    pairs = (
        sources.select(_GROUP_KEY)
        .take(left_idx)
        .append_column("item", sources["source"].take(right_idx))
    )
    return pairs.append_column("value", pa.array(values[pair_mask]))


def _source_term_shares(
    counts: pa.BinaryScalar, weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and shares of the terms in a slice that occur in a source."""
    term_idx, term_counts = (
        deserialize_table(counts).columns
        if counts.is_valid
        else np.empty((2, 0), np.int64)
    )
    return np.asarray(term_idx), fixed_point_shares(np.asarray(term_counts), weight)
