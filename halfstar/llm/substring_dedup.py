"""Exact substring deduplication: remove passages that already occur in an earlier document.

A window can only be a duplicate if every shorter window inside it is one. The search therefore
starts with short windows, keeps only the passages in which every window repeats, and doubles the
window size for the next level. Each level processes a fraction of the previous level's text. The
search stops when no candidates remain or at the target size, which caps the last doubling.

Hashes only select candidates, so a collision costs time but never causes a word to be removed. The
final level shards the passages in document order and compares windows word for word:

1. within their own shard;
2. against the *witness* shard, which is the first shard that contains their hash;
3. if the witness match was a hash collision, against all other windows left unresolved that way.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    expr,
    nvl,
    pmod,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from halfstar.functions.arrays import dictionary_encode, run_offsets
from halfstar.llm.arrays import ROW_BYTES, range_mask, make_text_udf
from halfstar.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_annotations,
    select_with_doc_key,
    materialize_large_rows,
)
from halfstar.llm.parcels import deserialize_table
from halfstar.llm.totals import SHARD_BYTES, ShardedTable, AggregationSpec
from halfstar.llm.words import TokenizedTexts, window_hashes
from halfstar.operators.joins import lookup
from halfstar.runtime import keeps_only_result

WINDOW_WORDS = 13

# Nearly all shorter windows repeat by chance, so they would filter out nothing.
PREFILTER_WINDOW_WORDS = 4

# The final level uses longer hashes so that fewer collisions point to the wrong witness shard.
FINAL_EXTRA_HASH_BYTES = 2

# A passage with non-null text is still unverified. Null text marks a confirmed duplicate.
_PASSAGES_SCHEMA = f"{DOC_KEY_SCHEMA}, start BIGINT, end BIGINT, text STRING, shard BIGINT, witness BIGINT"
_UNVERIFIED_COLUMNS = [*DOC_KEY, "start", "text"]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. All windows are
    evaluated against the original input. Duplicates within a document or between rows with the
    same id are retained, and each such row appears in the output. Null, empty and short texts are
    returned unchanged, and long texts are never truncated. A null id sorts last. Other columns
    pass through, and empty input produces empty output.

    Returns:
        ``docs`` with deduplicated ``text``, ``n_words`` (before removal), ``n_removed``, and
        ``removed_spans``: zero-based ``start, end`` word offsets, end exclusive. Spans may overlap.
    """
    spans = _find_duplicate_spans(docs, window, shard_bytes)
    annotated_df = join_annotations(docs, spans).withColumn(
        "removed_spans", nvl("removed_spans", array())
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "text STRING, n_words BIGINT, n_removed BIGINT"
    )
    result = remove_spans_udf(expr("string(text)"), "removed_spans")
    return annotated_df.withColumns(
        {name: result[name] for name in ("text", "n_words", "n_removed")}
    )


@keeps_only_result
def _find_duplicate_spans(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    passages = select_with_doc_key(docs, "0L AS start").select(_UNVERIFIED_COLUMNS)
    size = PREFILTER_WINDOW_WORDS
    while size < window and not passages.isEmpty():
        passages = _filter_candidate_passages(passages, size, window, shard_bytes)
        size = 2 * size
    spans = sort_array(collect_set(struct("start", "end"))).alias("removed_spans")
    return (
        _find_later_duplicates(passages, window, shard_bytes)
        .groupBy(*DOC_KEY)
        .agg(spans)
    )


@keeps_only_result
def _filter_candidate_passages(
    passages: DataFrame, size: int, wanted: int, shard_bytes: int
) -> DataFrame:
    """Return passages of at least ``wanted`` words whose ``size``-word windows may all repeat."""
    shards = ShardedTable.lay_out(passages, shard_bytes)
    make_filter = partial(_RepeatedHashFilter, size=size, wanted=wanted)
    count_spec = AggregationSpec(np.add, 2, _required_hash_bytes(shards))
    return shards.with_totals(make_filter, count_spec, _PASSAGES_SCHEMA).select(
        _UNVERIFIED_COLUMNS
    )


def _required_hash_bytes(shards: ShardedTable, extra: int = 0) -> int:
    """Return a hash width with more values than the text has bytes, to limit collisions."""
    return min(max(math.ceil(math.log(shards.n_bytes, 256)) + extra, 3), 8)


def _find_later_duplicates(
    passages: DataFrame, size: int, shard_bytes: int
) -> DataFrame:
    """Return the passages in which every window exactly matches one in an earlier document."""
    sorted_df = passages.repartitionByRange(
        *DOC_KEY, spark_partition_id()
    ).sortWithinPartitions(DOC_KEY)
    shards = ShardedTable.lay_out(sorted_df, shard_bytes)
    min_shard_spec = AggregationSpec(
        np.minimum, shards.last, _required_hash_bytes(shards, FINAL_EXTRA_HASH_BYTES)
    )
    checked_df = materialize_large_rows(
        shards.with_totals(
            partial(_LaterDuplicateVerifier, size=size),
            min_shard_spec,
            _PASSAGES_SCHEMA,
        )
    )
    confirmed_df = checked_df.filter("text IS NULL")
    for verify in (
        partial(_verify_against_witnesses, shards=shards, size=size),
        _verify_by_text,
    ):
        if (unverified_df := checked_df.filter("text IS NOT NULL")).isEmpty():
            break
        checked_df = materialize_large_rows(verify(unverified_df))
        confirmed_df = confirmed_df.unionByName(checked_df.filter("text IS NULL"))
    return confirmed_df


def _verify_against_witnesses(
    claims: DataFrame, shards: ShardedTable, size: int
) -> DataFrame:
    """Verify candidate passages against their witness shards.

    The cogroup is salted to handle skew: each witness shard is replicated once per
    ``shard_bytes`` of candidates that reference it.
    """
    n_salts = expr(
        f"ceil(sum(octet_length(text) + {ROW_BYTES}) / {shards.shard_bytes}) AS n"
    )
    salt_counts_df = materialize_large_rows(claims.groupBy("witness").agg(n_salts))
    salt = pmod(xxhash64(*DOC_KEY, "start", "shard"), "n")
    claims = lookup(claims, "witness", salt_counts_df).withColumn("sitting", salt)
    shard_salts_df = salt_counts_df.selectExpr(
        "witness AS shard", "explode(sequence(0, n - 1)) AS turn"
    )
    witness_groups = shards.table.join(shard_salts_df.hint("merge"), "shard").groupBy(
        "shard", "turn"
    )

    def verify_group(candidates: pa.Table, witness_shard: pa.Table) -> pa.Table:
        witness_rows = deserialize_table(witness_shard["rows"][0])
        combined = pa.concat_tables(
            [
                witness_rows,
                candidates.select(witness_rows.column_names).cast(witness_rows.schema),
            ]
        )
        return _LaterDuplicateVerifier(combined, size).verdicts_after(len(witness_rows))

    return (
        claims.groupBy("witness", "sitting")
        .cogroup(witness_groups)
        .applyInArrow(verify_group, _PASSAGES_SCHEMA)
    )


def _verify_by_text(windows: DataFrame) -> DataFrame:
    """Return the single-window passages whose words match one from an earlier document."""
    normalized_df = windows.withColumn(
        "text", regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    )
    earliest_df = materialize_large_rows(
        normalized_df.groupBy("text").agg(expr("min(doc_order) AS earliest"))
    )
    duplicates_df = (
        lookup(normalized_df, "text", earliest_df)
        .filter("earliest < doc_order")
        .drop("earliest")
    )
    return duplicates_df.withColumn("text", expr("string(NULL)"))


class _PassageWindows:
    """All sliding windows of ``size`` words in a shard of passages."""

    def __init__(self, passages: pa.Table, size: int, wanted: int = 0):
        self.passages = passages
        self.size = size
        self.wanted = wanted
        self.words = TokenizedTexts.split(passages["text"])
        self.starts = self.words.window_starts(size)
        self.owners = self.words.owners[self.starts]
        self.hashes = window_hashes(self.words.hashes(), size)[self.starts]

    def unbroken_runs(
        self, mask: np.ndarray, witnesses=0, proven: bool = False
    ) -> pa.Table:
        """Merge consecutive selected windows that share a witness shard into passages.

        Passages shorter than ``self.wanted`` words are dropped.
        """
        words = self.words
        starts = self.starts[mask]
        passage_idx = self.owners[mask]
        witnesses = np.broadcast_to(witnesses, mask.shape)[mask]
        gap_offsets = run_offsets(starts + passage_idx - np.arange(len(starts)))
        run_bounds = np.union1d(gap_offsets, run_offsets(witnesses))
        lengths = np.diff(run_bounds) + self.size - 1
        long_enough = lengths >= self.wanted
        run_starts = run_bounds[:-1][long_enough]
        lengths = lengths[long_enough]
        first_word = starts[run_starts]
        rows = passage_idx[run_starts]

        start = (
            self.passages["start"].to_numpy()[rows] + first_word - words.offsets[rows]
        )
        byte_ranges = zip(
            words.starts[first_word], words.ends[first_word + lengths - 1]
        )
        texts = [
            None if proven else words.data[left:right] for left, right in byte_ranges
        ]
        columns = {name: self.passages[name].take(rows) for name in (*DOC_KEY, "shard")}
        columns.update(
            start=start, end=start + lengths, text=pa.array(texts, pa.string())
        )
        return pa.table({**columns, "witness": witnesses[run_starts]})


class _RepeatedHashFilter(_PassageWindows):
    """Keeps the windows whose hashes occur more than once."""

    @property
    def values(self) -> np.ndarray:
        return np.ones(len(self.hashes), np.int8)

    def result(self, counts: np.ndarray) -> pa.Table:
        return self.unbroken_runs(counts > 1)


class _LaterDuplicateVerifier(_PassageWindows):
    """Confirms duplicates of earlier documents in this shard and forwards unresolved windows."""

    @property
    def values(self) -> np.ndarray:
        return self.passages["shard"].to_numpy()[self.owners]

    def result(self, witnesses: np.ndarray) -> pa.Table:
        return self._verdicts(self._names(), True, witnesses < self.values, witnesses)

    def verdicts_after(self, n_witness_rows: int) -> pa.Table:
        """Verify the candidate passages that follow the witness shard's own rows.

        Unconfirmed windows that are missing from the witness shard are forwarded one per row.
        """
        window_ids = self._names()
        is_candidate = self.owners >= n_witness_rows
        is_unmatched = ~np.isin(window_ids, window_ids[~is_candidate], kind="table")
        return self._verdicts(
            window_ids, is_candidate, is_unmatched, np.arange(len(window_ids))
        )

    def _verdicts(
        self, window_ids: np.ndarray, is_candidate, may_match_elsewhere, witnesses
    ) -> pa.Table:
        doc_order = self.passages["doc_order"].to_numpy()[self.owners]
        min_doc_order = np.full(len(window_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_order, window_ids, doc_order)
        is_duplicate = min_doc_order[window_ids] < doc_order
        confirmed = self.unbroken_runs(is_duplicate & is_candidate, proven=True)
        return pa.concat_tables(
            [
                confirmed,
                self.unbroken_runs(may_match_elsewhere & ~is_duplicate, witnesses),
            ]
        )

    def _names(self) -> np.ndarray:
        """Return zero-based window ids that are equal if and only if the words are identical."""
        unique_hashes, window_ids = np.unique(self.hashes, return_inverse=True)
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[window_ids] = self.starts
        repeat_idx = np.flatnonzero(representatives[window_ids] != self.starts)
        repeat_starts = self.starts[repeat_idx]
        representative_starts = representatives[window_ids[repeat_idx]]
        _, word_ids = dictionary_encode(self.words.spellings())
        is_collision = np.zeros(len(repeat_idx), bool)
        for shift in range(self.size):
            is_collision |= (
                word_ids[shift:][repeat_starts]
                != word_ids[shift:][representative_starts]
            )
        colliding_windows = word_ids[
            repeat_starts[is_collision, None] + np.arange(self.size)
        ]
        window_ids[repeat_idx[is_collision]] = (
            len(unique_hashes)
            + np.unique(colliding_windows, axis=0, return_inverse=True)[1]
        )
        return window_ids


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, preserving spacing and line breaks in the remainder."""
    words = TokenizedTexts.split(texts)
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths())
    starts, ends = (
        words.offsets[rows] + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = range_mask(starts, ends, len(words.starts))

    cleaned_texts = texts.to_pylist()
    for row in np.unique(rows):
        first_word, end_word = words.offsets[row : row + 2]
        word_bounds = first_word + np.flatnonzero(
            np.diff(is_removed[first_word:end_word], prepend=True, append=True)
        )
        byte_bounds = np.append(
            words.starts[first_word:end_word], words.ends[end_word - 1]
        )[word_bounds - first_word]
        segments = (
            words.data[start:stop] for start, stop in byte_bounds.reshape(-1, 2)
        )
        cleaned_texts[row] = b"".join(segments).rstrip().decode()
    n_removed = np.bincount(words.owners[is_removed], minlength=len(texts))
    columns = [pa.array(cleaned_texts, pa.string()), words.counts, n_removed]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
