"""Top-k search over any number of vectors and queries, without broadcasting either side.

Vectors are split into *shards*, each indexed once and stored as one row, and queries into
*batches*. Both are split by row position, so no vector or label can cause skew. Each task holds a
small *shard group* and streams query batches over it. A *tile* is one (batch, shard) pair.

Shards are searched in *rounds*, each several times larger than all previous rounds combined. A
query's current k-th best match is its threshold for the next round, which lets the index prune from
the start and limits its shuffled candidates to a few times ``k`` per round. Rounds stop growing
before their shuffle data exceeds the input tables, so disk usage scales with the sum of the table
sizes rather than their product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, nvl, spark_partition_id

from halfstar.llm.corpus import LARGE_ROW_WRITE_OPTIONS, frugal, materialize_large_rows
from halfstar.llm.vectors import INT64_MAX, TopKAccumulator, to_matrix
from halfstar.operators.ordering import with_row_index, top_k_per_group
from halfstar.runtime import make_iteration_materializer, get_shuffle_partitions, step

# Vector components per shard. A batch has up to a quarter as many and is sent once per shard group.
SHARD_COMPONENTS = 1 << 20
BATCHES_PER_SHARD = 4
SHARDS_PER_GROUP = 16

# Matrix multiplication is inefficient with fewer queries than this.
MIN_BATCH_ROWS = 512

# A round can always use this many shard groups, and more while it shuffles less than the index size.
SHARD_GROUPS_PER_ROUND = 32
ROUND_GROWTH_FACTOR = 4

# The columns of a shard or a batch by name, with ``vector`` as a matrix.
Arrays = dict[str, np.ndarray]

# Searches an indexed shard for a batch of queries and adds the matches to the top-k accumulator.
ScanFunction = Callable[[Arrays, Arrays, TopKAccumulator], None]


@dataclass(frozen=True)
class ShardedIndex:
    """``vectors`` holds the indexed rows with their ``shard``; ``shards`` holds ``shard, index``."""

    vectors: DataFrame
    shards: DataFrame
    n_shards: int
    shard_rows: int
    width: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        order_by: Sequence[Column | str],
        index: Callable[[Arrays], Arrays],
        shard_components: int = SHARD_COMPONENTS,
    ) -> ShardedIndex:
        """Shard rows of ``id``, ``vector`` and any other numeric columns, and index each shard."""
        sharded = with_row_index(vectors, "place", _with_tiebreaker(order_by))
        n_rows, width = sharded.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        shard_rows = math.ceil(shard_components / width)
        sharded = sharded.withColumn("shard", expr(f"place DIV {shard_rows}")).drop(
            "place"
        )

        def index_shard(rows: pa.Table) -> pa.Table:
            payload = _serialize_arrays(
                index(_to_arrays(rows.drop_columns("shard"), width))
            )
            return pa.table({"shard": rows["shard"][:1], "index": [payload]})

        shards = sharded.groupBy("shard").applyInArrow(
            index_shard, "shard BIGINT, index BINARY"
        )
        n_shards = math.ceil(n_rows / shard_rows)
        return cls(
            sharded,
            materialize_large_rows(shards, **LARGE_ROW_WRITE_OPTIONS),
            n_shards,
            shard_rows,
            width,
        )

    def search(self, queries: DataFrame, scan: ScanFunction, k: int) -> DataFrame:
        """Return each query's top ``k`` matches as its own columns plus ``rank, match, score``.

        Queries have ``id``, ``vector`` and any numeric columns that ``scan`` needs. They may also
        set a minimum score in ``bar`` and a shard range from ``first_shard`` to ``last_shard``.
        """
        if k < 1:
            raise ValueError("a search must keep at least one match")
        defaults = {
            "bar": -INT64_MAX,
            "first_shard": 0,
            "last_shard": self.n_shards - 1,
        }
        missing_columns = {
            name: lit(value)
            for name, value in defaults.items()
            if name not in queries.columns
        }
        queries = with_row_index(
            queries.withColumns(missing_columns),
            "probe",
            _with_tiebreaker(["first_shard", "id"]),
        )
        queries = queries.withColumn(
            "batch", expr(f"probe DIV {self._batch_rows(queries)}")
        )

        with_thresholds = queries.withColumn("bar_id", lit(INT64_MAX))
        top_k = None
        materialize_top_k = make_iteration_materializer(queries.sparkSession)
        for search_round in self._waves(queries):
            with step(queries.sparkSession), frugal(queries.sparkSession):
                candidates = self._tiles(with_thresholds, search_round).mapInArrow(
                    partial(_search_tiles, scan=scan, k=k),
                    "probe BIGINT, score BIGINT, match BIGINT",
                )
                candidates = (
                    candidates
                    if top_k is None
                    else candidates.union(top_k.drop("rank"))
                )
                top_k = materialize_top_k(
                    top_k_per_group(candidates, "probe", [desc("score"), "match"], k)
                )
            kth_match = top_k.filter(col("rank") == k).selectExpr(
                "probe", "score", "match AS bar_id"
            )
            new_thresholds = {
                "bar": nvl("score", "bar"),
                "bar_id": nvl("bar_id", lit(INT64_MAX)),
            }
            with_thresholds = (
                queries.join(kth_match, "probe", "left")
                .withColumns(new_thresholds)
                .drop("score")
            )
        return queries.join(top_k, "probe").drop("probe", "batch", *defaults)

    def _batch_rows(self, queries: DataFrame) -> int:
        """Return the largest batch size a task can hold, reduced if it would leave tasks idle."""
        n_batches = math.ceil(
            get_shuffle_partitions(queries.sparkSession) / max(self.n_shards, 1)
        )
        balanced_rows = max(math.ceil(queries.count() / n_batches), MIN_BATCH_ROWS)
        return min(balanced_rows, math.ceil(self.shard_rows / BATCHES_PER_SHARD))

    def _waves(self, queries: DataFrame) -> Iterator[_SearchRound]:
        """Yield search rounds (at least one) until every batch has covered its shard range."""
        shard_ranges = queries.groupBy("batch").agg(
            expr("min(first_shard) AS first"), expr("max(last_shard) AS last")
        )
        stats_exprs = (
            "greatest(count(*), 1)",
            "nvl(max(first), 0)",
            "greatest(max(last - first + 1), 1)",
        )
        n_batches, max_first_shard, max_span = shard_ranges.selectExpr(
            *stats_exprs
        ).first()
        max_round_shards = SHARDS_PER_GROUP * max(
            SHARD_GROUPS_PER_ROUND, self.n_shards * BATCHES_PER_SHARD // n_batches
        )
        start = 0
        while start < max_span:
            stop = min(
                ROUND_GROWTH_FACTOR * max(start, 1), start + max_round_shards, max_span
            )
            tiles_per_task = (
                n_batches
                * (stop - start)
                // get_shuffle_partitions(queries.sparkSession)
            )
            group_size = max(min(tiles_per_task, stop - start, SHARDS_PER_GROUP), 1)
            yield _SearchRound(
                slice(start, stop), group_size, max_first_shard + stop - 1
            )
            start = stop

    def _tiles(self, queries: DataFrame, search_round: _SearchRound) -> DataFrame:
        """Return ``batch, probes, index`` per (batch, shard) pair, co-located by shard group."""
        width = self.width
        group_size = search_round.shelf_shards

        def serialize_batch(rows: pa.Table) -> pa.Table:
            batch = _to_arrays(rows, width)
            shard_range = range(
                batch["first_shard"].min(), batch["last_shard"].max() + 1
            )[search_round.stretch]
            routing_columns = {
                "batch": rows["batch"][:1],
                "low": [shard_range.start],
                "high": [shard_range.stop - 1],
            }
            return pa.table({**routing_columns, "probes": [_serialize_arrays(batch)]})[
                : len(shard_range)
            ]

        schema = "batch BIGINT, low BIGINT, high BIGINT, probes BINARY"
        batches = materialize_large_rows(
            queries.groupBy("batch").applyInArrow(serialize_batch, schema),
            **LARGE_ROW_WRITE_OPTIONS,
        )

        # With few shard groups, salt the join on ``lane`` and replicate them so no task is idle.
        n_tasks = get_shuffle_partitions(queries.sparkSession)
        n_salts = math.ceil(
            n_tasks
            * group_size
            / (search_round.stretch.stop - search_round.stretch.start)
        )
        shard_group_expr = (
            f"explode(sequence(low DIV {group_size}, high DIV {group_size})) AS shelf"
        )
        salted_batches = batches.selectExpr(
            "*", shard_group_expr, f"batch % {n_salts} AS lane"
        )
        shards = self.shards.filter(
            col("shard").between(search_round.stretch.start, search_round.last_shard)
        )
        shards = shards.withColumn("shelf", expr(f"shard DIV {group_size}"))
        shard_replicas = (
            salted_batches.select("shelf", "lane")
            .distinct()
            .join(shards.hint("merge"), "shelf")
        )
        salted_batches = salted_batches.repartition(n_tasks, "shelf", "lane")
        tiles = salted_batches.join(shard_replicas.hint("merge"), ["shelf", "lane"])
        return tiles.filter("shard BETWEEN low AND high").select(
            "batch", "probes", "index"
        )


@dataclass(frozen=True)
class _SearchRound:
    """A round in which each batch scans slice ``stretch`` of its shards, up to ``last_shard``."""

    stretch: slice
    shelf_shards: int
    last_shard: int


def _with_tiebreaker(order_by: Sequence[Column | str]) -> list[Column | str]:
    """Append the partition id as a tiebreaker so a sort can spread duplicate rows across tasks."""
    return [*order_by, spark_partition_id()]


def _search_tiles(
    tiles: Iterator[pa.RecordBatch], scan: ScanFunction, k: int
) -> Iterator[pa.RecordBatch]:
    tile_rows = (tile for batch in tiles for tile in batch.to_pylist())
    for (_, payload), batch_tiles in groupby(tile_rows, itemgetter("batch", "probes")):
        queries = _deserialize_arrays(payload)
        top_k = TopKAccumulator(queries["bar"], queries["bar_id"], k)
        for tile in batch_tiles:
            scan(queries, _deserialize_arrays(tile["index"]), top_k)
        rows, scores, ids = top_k.found
        yield pa.record_batch(
            {"probe": queries["probe"][rows], "score": scores, "match": ids}
        )


def _to_arrays(rows: pa.Table, width: int) -> Arrays:
    scalar_columns = {
        name: rows[name].to_numpy() for name in rows.column_names if name != "vector"
    }
    return {**scalar_columns, "vector": to_matrix(rows["vector"], width)}


def _serialize_arrays(arrays: Arrays) -> bytes:
    buffer = BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialize_arrays(payload: bytes) -> Arrays:
    return dict(np.load(BytesIO(payload)))
