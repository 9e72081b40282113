"""Find each language's terms with a minimum document frequency, by iceberg prefix refinement.

A term's document frequency cannot exceed that of its prefixes, so short byte prefixes are counted
first. Rare prefixes are pruned along with all their terms, and the rest are doubled in length,
level by level, until only complete terms remain. However long a rare term is, nothing beyond its
first rare prefix is shuffled for counting.

Texts are read once into *shards*: term counts for size-bounded blocks of one language. At each
level a shard sends each distinct prefix once to the *slice* (hash partition) that owns it, and gets
back the ranges of its terms that are rare. Hashes are used only for partitioning; prefixes are
compared byte for byte. Skew is bounded: even a prefix of a third of all terms, or a term in every
document, adds only one entry per shard to its slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from halfstar.functions.arrays import (
    dictionary_encode,
    run_offsets,
    expand_group_indices,
)
from halfstar.llm.arrays import range_mask, iter_text_blocks
from halfstar.llm.corpus import LARGE_ROW_WRITE_OPTIONS, materialize_large_rows
from halfstar.llm.parcels import (
    flatten_list_columns,
    serialize_table,
    group_into_lists,
    deserialize_table,
)
from halfstar.llm.tallies import TermCounts, prefix_bytes, prefix_runs, tally
from halfstar.llm.words import TokenizedTexts
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_row_index, with_cumulative_offsets
from halfstar.runtime import (
    keeps_only_result,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MIN_DOCUMENTS = 3

# Bytes of text a task pre-aggregates before emitting output. Memory use is about eight times this.
BLOCK_BYTES = 16 << 20

# Approximate maximum number of counts per slice, with one count per (term, source, shard).
SLICE_COUNTS = 1 << 20

_SHARD_SCHEMA = "shard BIGINT, first_slice INT, n_slices INT, tally BINARY"
_COUNT_COLUMNS = ("n_docs", "n_groups", "group", "n")


@dataclass(frozen=True)
class Vocabulary:
    """Each language's frequent terms and their counts by source, encoded by ``serialize_table``.

    Attributes:
        groups: ``lang, source, group, first_slice, n_slices`` for every source that occurs.
        terms: ``slice, n_terms, terms``, a table of ``term, n_docs, n`` in byte order.
        counts: ``slice, group, total, counts``, a table of ``place, n``, where ``place`` is an
            index into the slice's terms.
    """

    groups: DataFrame
    terms: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> Vocabulary:
        """Build from ``lang, source, text``, treating nulls as empty. Every row is a document."""
        docs = docs.selectExpr(
            *(f"nvl(string({c}), '') {c}" for c in ("lang", "source", "text"))
        )
        groups = with_row_index(docs.drop("text").distinct(), "group")
        grouped = lookup(docs, ["lang", "source"], groups).drop("source")
        schema = "lang STRING, size BIGINT, tally BINARY"
        shards = grouped.mapInArrow(
            partial(_build_shards, block_bytes=BLOCK_BYTES), schema
        )
        shards = materialize_large_rows(
            shards.withColumn("shard", monotonically_increasing_id()),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        language_slices = _assign_language_slices(shards)
        shards = lookup(shards, "lang", language_slices).drop("lang", "size")

        rare_ranges = _find_rare_term_ranges(shards, min_documents)
        count_fields = ", ".join(f"{name} ARRAY<INT>" for name in _COUNT_COLUMNS)
        frequent_counts = _map_pruned_shards(
            shards, rare_ranges, _kept, f"slice INT, term ARRAY<BINARY>, {count_fields}"
        )
        merged = materialize_large_rows(
            _merge_slice_counts(frequent_counts, 2 * SLICE_COUNTS),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        return cls(
            lookup(groups, "lang", language_slices),
            merged.filter("group IS NULL")
            .drop("group")
            .toDF("slice", "n_terms", "terms"),
            merged.filter("group IS NOT NULL").toDF(
                "slice", "group", "total", "counts"
            ),
        )

    def slices(self) -> DataFrame:
        """Return ``lang, slice`` for all slices, even empty ones. Each language has at least one."""
        slice_expr = (
            "explode(sequence(first_slice, first_slice + n_slices - 1)) AS slice"
        )
        return (
            self.groups.drop("source", "group")
            .distinct()
            .selectExpr("lang", slice_expr)
        )


@keeps_only_result
def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Return ``lang, term, n_docs`` for terms in at least ``min_documents`` rows of their ``lang``.

    A null language or text is treated as empty. Every row counts as a document, even duplicates.
    Texts and terms are never truncated, other columns are ignored, and empty input gives empty
    output.
    """

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, serialized in zip(batch["lang"], batch["terms"]):
                terms = deserialize_table(serialized).select(["term", "n_docs"])
                yield from terms.add_column(
                    0, "lang", pa.repeat(lang, len(terms))
                ).to_batches()

    vocabulary = Vocabulary.of(
        docs.selectExpr("lang", "'' AS source", "text"), min_documents
    )
    terms = vocabulary.terms.join(vocabulary.slices().hint("merge"), "slice")
    terms = terms.mapInArrow(explode_terms, "lang STRING, term BINARY, n_docs BIGINT")
    return terms.withColumn("term", col("term").cast("string"))


def _build_shards(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, block_bytes):
        languages, language_idx = dictionary_encode(block["lang"])
        order = np.argsort(language_idx, kind="stable")
        sorted_block = block.take(order)
        for lang, (start, end) in zip(
            languages, pairwise(run_offsets(language_idx[order]))
        ):
            terms = tally(
                sorted_block["text"][start:end],
                sorted_block["group"][start:end].to_numpy(),
            )
            size = len(pc.list_flatten(terms["n"]))
            yield pa.record_batch(
                {"lang": [lang], "size": [size], "tally": [serialize_table(terms)]}
            )


def _assign_language_slices(shards: DataFrame) -> DataFrame:
    """Return ``lang, first_slice, n_slices`` for evenly sized slices, at least one per task."""
    sizes = shards.groupBy("lang").agg(expr("sum(size) AS size"))
    sizes, (total,) = materialize_with_metrics(sizes, "nvl(sum(size), 0)")
    counts_per_slice = min(
        SLICE_COUNTS, total // get_shuffle_partitions(shards.sparkSession) + 1
    )
    sizes = sizes.selectExpr(
        "lang", f"int(size DIV {counts_per_slice}) + 1 AS n_slices"
    )
    with_offsets = with_cumulative_offsets(sizes, "first_slice", "n_slices", ["lang"])
    return materialize_large_rows(
        with_offsets.selectExpr("lang", "int(first_slice) AS first_slice", "n_slices")
    )


@keeps_only_result
def _find_rare_term_ranges(shards: DataFrame, min_documents: int) -> DataFrame:
    """Return ``shard`` with the ``first`` and ``last`` term indices of rare prefixes at all levels."""
    range_fields = "first ARRAY<INT>, last ARRAY<INT>"
    schema = f"slice INT, prefix ARRAY<BINARY>, n_docs ARRAY<INT>, {range_fields}, shard BIGINT"
    ranges_by_level = []
    for level in count():
        requests = shards.mapInArrow(
            partial(_build_prefix_requests, level=level), schema
        )
        rare_ranges = _by_slice(requests).applyInArrow(
            lambda slice_requests: _find_rare_prefixes(slice_requests, min_documents),
            f"shard BIGINT, {range_fields}",
        )
        ranges_by_level.append(materialize_large_rows(rare_ranges))
        shards = _map_pruned_shards(
            shards,
            ranges_by_level[-1],
            partial(_keep_incomplete_terms, level=level),
            _SHARD_SCHEMA,
        )
        if (
            shards := materialize_large_rows(shards, **LARGE_ROW_WRITE_OPTIONS)
        ).isEmpty():
            return reduce(DataFrame.union, ranges_by_level)


def _by_slice(parcels: DataFrame) -> GroupedData:
    n_partitions = get_shuffle_partitions(parcels.sparkSession)
    return parcels.repartitionById(n_partitions, "slice").groupBy("slice")


def _map_pruned_shards(
    shards: DataFrame,
    rare_ranges: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard and its terms, after pruning the terms in ``rare_ranges``."""

    def prune_and_apply(shard: pa.Table, ranges: pa.Table) -> pa.Table:
        terms = deserialize_table(shard["tally"][0])
        first, last = np.searchsorted(
            terms["place"], flatten_list_columns(ranges, ("first", "last"))
        )
        return func(shard, terms.filter(~range_mask(first, last + 1, len(terms))))

    return (
        shards.groupBy("shard")
        .cogroup(rare_ranges.groupBy("shard"))
        .applyInArrow(prune_and_apply, schema)
    )


def _partition_by_slice(
    entries: pa.Table, shard: pa.Table | pa.RecordBatch
) -> pa.Table:
    """Hash-partition entries on their first column into lists, per slice of the shard's language."""
    first_slice, n_slices = (
        shard[name][0].as_py() for name in ("first_slice", "n_slices")
    )
    hashes = TokenizedTexts.spelled(entries.column(0).combine_chunks()).hashes()
    return group_into_lists(
        entries, "slice", first_slice + (hashes % n_slices).astype(np.int32)
    )


def _build_prefix_requests(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        terms = deserialize_table(shard["tally"][0])
        prefixes, offsets = prefix_runs(terms["term"].combine_chunks(), level)
        term_indices = terms["place"].to_numpy()
        n_docs = pc.list_element(terms["n_docs"], level)
        entries = {
            "prefix": prefixes,
            "n_docs": np.add.reduceat(n_docs.to_numpy(), offsets[:-1], dtype=np.int32),
            "first": term_indices[offsets[:-1]],
            "last": term_indices[offsets[1:] - 1],
        }
        requests = _partition_by_slice(pa.table(entries), shard)
        shard_ids = pa.repeat(shard["shard"][0], len(requests))
        yield from requests.append_column("shard", shard_ids).to_batches()


def _find_rare_prefixes(requests: pa.Table, min_documents: int) -> pa.Table:
    _, prefix_idx = dictionary_encode(pc.list_flatten(requests["prefix"]))
    n_docs, first, last = flatten_list_columns(requests, ("n_docs", "first", "last"))
    shard_ids = np.repeat(
        requests["shard"].to_numpy(), pc.list_value_length(requests["first"])
    )
    is_rare = np.bincount(prefix_idx, n_docs)[prefix_idx] < min_documents
    return group_into_lists(
        pa.table({"first": first[is_rare], "last": last[is_rare]}),
        "shard",
        shard_ids[is_rare],
    )


def _keep_incomplete_terms(shard: pa.Table, terms: pa.Table, level: int) -> pa.Table:
    """Return the shard with only the terms that need another level, or no rows if none do."""
    incomplete = terms.filter(
        pc.binary_length(terms["term"]).to_numpy() >= prefix_bytes(level)
    )
    serialized = pa.array(
        [serialize_table(incomplete.select(["term", "place", "n_docs"]))]
    )
    shard = shard.drop_columns("tally").append_column("tally", serialized)
    return shard if len(incomplete) else shard[:0]


def _kept(shard: pa.Table, terms: pa.Table) -> pa.Table:
    n_docs_by_level = terms["n_docs"].combine_chunks()
    entries = {
        "term": terms["term"],
        "n_docs": n_docs_by_level.values.take(
            n_docs_by_level.offsets.to_numpy()[1:] - 1
        ),
        "n_groups": pc.list_value_length(terms["group"]),
        "group": terms["group"],
        "n": terms["n"],
    }
    return _partition_by_slice(pa.table(entries), shard)


def _merge_slice_counts(parcels: DataFrame, max_buffered_counts: int) -> DataFrame:
    """Merge each slice into one row of terms (with a null group) and one row of counts per group.

    A term in every source of every shard can grow its slice without bound, so a task aggregates
    its buffer whenever the newly received counts exceed ``max_buffered_counts``.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            n_docs, n_groups, group, n = flatten_list_columns(batch, _COUNT_COLUMNS)
            term_idx, _ = expand_group_indices(n_groups)
            buffered.append(
                TermCounts(pc.list_flatten(batch["term"]), n_docs, group, term_idx, n)
            )
            if sum(len(counts.n) for counts in buffered[1:]) > max_buffered_counts:
                buffered = [TermCounts.folded(buffered)]
        rows = pa.RecordBatch.from_pylist(
            list(_serialize_group_counts(TermCounts.folded(buffered)))
        )
        yield rows.append_column("slice", pa.repeat(batch["slice"][0], len(rows)))

    schema = "slice INT, group BIGINT, size BIGINT, content BINARY"
    return _by_slice(parcels).applyInArrow(merge, schema)


def _serialize_group_counts(counts: TermCounts) -> Iterator[dict]:
    terms = pa.table(
        {"term": counts.terms, "n_docs": counts.n_docs, "n": counts.totals()}
    )
    yield {"group": None, "size": len(terms), "content": serialize_table(terms)}
    for start, end in pairwise(run_offsets(counts.group)):
        serialized = serialize_table(
            pa.table({"place": counts.term[start:end], "n": counts.n[start:end]})
        )
        yield {
            "group": counts.group[start],
            "size": counts.n[start:end].sum(),
            "content": serialized,
        }
