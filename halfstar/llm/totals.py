"""Compute a corpus-wide aggregate, such as an occurrence count, for every word window.

This is an aggregation joined back to its input. Using one row per window would shuffle several
times the corpus size, so windows are shuffled as packed arrays instead:

1. Each *shard* of the texts pre-aggregates its windows and sends each distinct hash once to the
   *bucket* that owns its hash range. Even a window that occurs in a third of all documents adds
   only one entry per shard to its bucket.
2. Each bucket merges the partial aggregates and responds with the totals in request order.
3. Each shard is cogrouped with its responses, so positions and document ids are never sent with
   the hashes.

A shard is a range of consecutive rows, stored once as a single compressed value. The requests
shuffle no text, and the final cogroup shuffles it once. Rows are not assigned to shards by key, so
key skew cannot overload a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from halfstar.functions.arrays import sizes_to_offsets, run_offsets
from halfstar.llm.arrays import (
    binary_rows,
    concat_binary_rows,
    release_memory,
    iter_text_blocks,
)
from halfstar.llm.corpus import LARGE_ROW_WRITE_OPTIONS, materialize_large_rows
from halfstar.llm.parcels import serialize_table, deserialize_table
from halfstar.runtime import get_shuffle_partitions

# A task needs about ten times this much memory. Larger shards send fewer, larger messages.
SHARD_BYTES = 8 << 20

# Number of shard ids reserved for each input partition.
_SHARDS_PER_PARTITION = 1 << 22


class ShardWindows(Protocol):
    """The windows of one shard, as parallel arrays of hashes and values to aggregate."""

    hashes: np.ndarray
    values: np.ndarray

    def result(self, totals: np.ndarray) -> pa.Table:
        """Return the shard's output, given each window's corpus-wide total."""


@dataclass(frozen=True)
class AggregationSpec:
    """An aggregation of non-negative values with ``merge`` (e.g. ``np.add``), capped at ``most``.

    Windows are grouped by the top ``hash_bytes`` bytes (3 to 8) of their hashes.
    """

    merge: np.ufunc
    most: int
    hash_bytes: int = 8

    @property
    def value_type(self) -> np.dtype:
        return np.min_scalar_type(self.most)

    @property
    def hash_parts(self) -> np.dtype:
        """Structured dtype that splits a hash into its low and high bytes.

        The high bytes of sorted hashes rarely change, so they compress well when stored separately.
        """
        low_field = (f"V{self.hash_bytes - 2}", 8 - self.hash_bytes)
        return np.dtype({"low": low_field, "high": ("V2", 6)})

    def shortened(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & np.uint64(2**64 - 256 ** (8 - self.hash_bytes))

    def sorted_parts(
        self, hashes: np.ndarray, part_bit: int = 61
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sort indices and equal-hash run offsets for each of eight hash partitions.

        Sorting all hashes at once would use many times their size in memory. The three bits from
        ``part_bit`` up select the partition, so using the top bits yields a global sort order.
        """
        partition_ids = (hashes >> np.uint64(part_bit)).astype(np.uint8) % 8
        for partition_id in range(8):
            indices = np.flatnonzero(partition_ids == partition_id)
            partition_hashes = self.shortened(hashes[indices])
            order = np.argsort(partition_hashes)
            yield indices[order], run_offsets(partition_hashes[order])

    def merged(self, values: np.ndarray, run_bounds: np.ndarray) -> np.ndarray:
        """Aggregate each run of values, capping the totals at ``most``."""
        totals = self.merge.reduceat(values, run_bounds[:-1], dtype=np.int64)
        return np.minimum(totals, self.most).astype(self.value_type)


@dataclass(frozen=True)
class ShardedTable:
    """A ``table`` of ``shard, rows``. Shard ids increase with row order but may have gaps."""

    table: DataFrame
    last: int
    n_bytes: int
    shard_bytes: int

    @classmethod
    def lay_out(
        cls, texts_df: DataFrame, shard_bytes: int = SHARD_BYTES
    ) -> ShardedTable:
        """Materialize rows as shards without a shuffle. The ``text`` column must not be null."""

        def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() * _SHARDS_PER_PARTITION
            for shard_id, rows in enumerate(
                iter_text_blocks(batches, shard_bytes), first_shard_id
            ):
                payload = serialize_table(
                    rows.append_column("shard", pa.repeat(shard_id, len(rows)))
                )
                yield pa.record_batch(
                    {"shard": [shard_id], "size": [rows.nbytes], "rows": [payload]}
                )

        schema = "shard BIGINT, size BIGINT, rows BINARY"
        shards_df = materialize_large_rows(
            texts_df.mapInArrow(pack_shards, schema), **LARGE_ROW_WRITE_OPTIONS
        )
        max_shard_id, n_bytes = shards_df.selectExpr(
            "nvl(max(shard), 0)", "nvl(sum(size), 1)"
        ).first()
        return cls(shards_df.drop("size"), max_shard_id, n_bytes, shard_bytes)

    def with_totals(
        self,
        extract_windows: Callable[[pa.Table], ShardWindows],
        spec: AggregationSpec,
        schema: str,
    ) -> DataFrame:
        """Return the output of all shards, computed from the corpus-wide totals of their windows.

        ``extract_windows`` receives a shard's rows, with the shard id in the ``shard`` column.
        """
        n_tasks = get_shuffle_partitions(self.table.sparkSession)
        n_buckets = n_tasks * math.ceil(self.n_bytes / self.shard_bytes / n_tasks)

        def load_windows(payload: pa.BinaryScalar) -> ShardWindows:
            release_memory()
            return extract_windows(deserialize_table(payload))

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, payload in zip(batch["shard"], batch["rows"]):
                    yield _build_requests(
                        load_windows(payload), spec, shard_id, n_buckets
                    )

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            release_memory()
            return _build_responses(requests, spec)

        def finalize_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            windows = load_windows(shard["rows"][0])
            totals = concat_binary_rows(
                responses.sort_by("bucket")["values"], spec.value_type
            )
            return windows.result(_lookup_window_totals(windows.hashes, totals, spec))

        message_schema = "shard BIGINT, bucket INT, values BINARY"
        requests_df = self.table.mapInArrow(
            emit_requests, f"{message_schema}, low BINARY, high BINARY"
        )
        requests_by_bucket = requests_df.repartitionById(n_tasks, "bucket").groupBy(
            "bucket"
        )
        responses_by_shard = materialize_large_rows(
            requests_by_bucket.applyInArrow(aggregate_bucket, message_schema)
        ).groupBy("shard")
        return (
            self.table.groupBy("shard")
            .cogroup(responses_by_shard)
            .applyInArrow(finalize_shard, schema)
        )


def _build_requests(
    windows: ShardWindows, spec: AggregationSpec, shard_id: pa.Scalar, n_buckets: int
) -> pa.RecordBatch:
    def aggregate_partition(
        order: np.ndarray, run_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hashes = spec.shortened(windows.hashes[order[run_bounds[:-1]]])
        buckets = ((hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32).astype(
            np.int32
        )
        return hashes, buckets, spec.merged(windows.values[order], run_bounds)

    partial_aggregates = starmap(aggregate_partition, spec.sorted_parts(windows.hashes))
    hashes, buckets, totals = map(np.concatenate, zip(*partial_aggregates))
    offsets = run_offsets(buckets)
    pack_by_bucket = partial(binary_rows, offsets=offsets)
    key_columns = {
        "shard": pa.repeat(shard_id, len(offsets) - 1),
        "bucket": buckets[offsets[:-1]],
    }
    hash_columns = {
        field: pack_by_bucket(hashes.view(spec.hash_parts)[field])
        for field in spec.hash_parts.names
    }
    return pa.record_batch(
        {**key_columns, "values": pack_by_bucket(totals), **hash_columns}
    )


def _build_responses(requests: pa.Table, spec: AggregationSpec) -> pa.Table:
    values = concat_binary_rows(requests["values"], spec.value_type)
    hashes = np.zeros(len(values), np.uint64)
    for field in spec.hash_parts.names:
        hashes.view(spec.hash_parts)[field] = concat_binary_rows(
            requests[field], spec.hash_parts[field]
        )
    totals = np.empty_like(values)
    # Hashes in a bucket share their top bits, so partition on the lowest retained bits instead.
    for order, run_bounds in spec.sorted_parts(
        hashes, part_bit=64 - 8 * spec.hash_bytes
    ):
        totals[order] = np.repeat(
            spec.merged(values[order], run_bounds), np.diff(run_bounds)
        )
    offsets = (
        sizes_to_offsets(pc.binary_length(requests["values"]).to_numpy())
        // values.itemsize
    )
    key_columns = requests.select(["shard", "bucket"])
    return key_columns.append_column("values", binary_rows(totals, offsets))


def _lookup_window_totals(
    hashes: np.ndarray, totals: np.ndarray, spec: AggregationSpec
) -> np.ndarray:
    """Return each window's total, given the totals of the distinct hashes in ascending order."""
    window_totals = np.empty(len(hashes), np.int64)
    for order, run_bounds in spec.sorted_parts(hashes):
        partition_totals, totals = np.split(totals, [len(run_bounds) - 1])
        window_totals[order] = np.repeat(partition_totals, np.diff(run_bounds))
    return window_totals
