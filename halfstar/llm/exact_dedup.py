"""Exact deduplication by deterministic block ranking, which is immune to hash collisions.

Texts are split into fixed-size blocks. A global sort assigns each distinct block an integer ID (the
``name`` column): its dense rank. Adjacent IDs are then paired and the pairs ranked in the same way,
level by level, until each text has a single ID. Two texts get the same ID if and only if they are
equal, and the IDs do not depend on how the data is partitioned.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
)

from halfstar.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_representatives,
    select_with_doc_key,
    filter_kept_rows,
    materialize_large_rows,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import lookup_by_partition_id
from halfstar.runtime import keeps_only_result

BLOCK_CHARACTERS = 1024

# Values get a short, uniformly distributed hash prefix, so Spark samples prefixes rather than whole
# blocks to pick range partition boundaries. The prefix affects sort order only, never equality.
_SORT_PREFIX_LENGTH = 16
_LEAD = f"lpad(hex(xxhash64(value)), {_SORT_PREFIX_LENGTH}, '0')"


def exact_duplicate_groups(
    docs: DataFrame, block_size: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Null, empty and whitespace-only texts form one group. Each group keeps the row with the longest
    original text, breaking ties by the smallest ``doc_id`` (nulls last). Duplicate rows are all
    counted, but only one is kept. Long texts are not truncated, other columns are ignored, and
    empty input produces empty output.

    Returns:
        One row per input row, with ``doc_id, keep_id, group_size, kept``, the ``text_sha256`` of
        the text without whitespace, and ``identity``, the text's ID within this corpus.
    """
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "identity"]
    return _verdicts(docs, block_size).select(*columns)


def drop_exact_duplicates(
    docs: DataFrame, block_size: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``exact_duplicate_groups`` marks as kept."""
    return filter_kept_rows(docs, _verdicts(docs, block_size))


@keeps_only_result
def _verdicts(docs: DataFrame, block_size: int) -> DataFrame:
    texts = select_with_doc_key(docs).withColumn(
        "bare", regexp_replace("text", r"[\x20\x09-\x0D]+", "")
    )
    metadata = texts.selectExpr(
        "doc_id",
        *DOC_KEY,
        "char_length(text) AS length",
        "sha2(bare, 256) AS text_sha256",
    )
    members = lookup(
        materialize_large_rows(metadata),
        DOC_KEY,
        materialize_large_rows(_compute_text_ids(texts, block_size)),
        how="inner",
    )
    members = materialize_large_rows(
        members.withColumn("row", monotonically_increasing_id())
    )
    return select_representatives(members, "identity", [-col("length")])


def _compute_text_ids(texts: DataFrame, block_size: int) -> DataFrame:
    """Compute each text's ID. A text has ``width`` nodes per level, ordered by ``index``."""
    blocks = regexp_extract_all("bare", lit(rf"(?s).{{1,{block_size}}}|\A\z"), 0)
    nodes = texts.select(*DOC_KEY, blocks.alias("blocks")).selectExpr(
        *DOC_KEY, "size(blocks) AS width", "posexplode_outer(blocks) AS (index, value)"
    )
    roots, next_id = [], 0
    while True:
        with_ids, next_id, max_width = _assign_rank_ids(nodes, next_id)
        roots.append(
            with_ids.filter("width = 1").selectExpr(*DOC_KEY, "name AS identity")
        )
        if max_width <= 1:
            return reduce(DataFrame.union, roots).distinct()
        nodes = _pair_adjacent_nodes(with_ids.filter("width > 1"))


def _pair_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent IDs; an odd trailing ID forms a node by itself."""
    parents = nodes.groupBy(
        *DOC_KEY,
        expr("int((width + 1) DIV 2) AS width"),
        expr("int(index DIV 2) AS pair"),
    )
    left, right = (f"max(IF(index % 2 = {side}, name, NULL))" for side in (0, 1))
    pairs = parents.agg(
        expr(f"concat_ws(',', string({left}), string({right})) AS value")
    )
    return pairs.withColumnRenamed("pair", "index")


def _assign_rank_ids(nodes: DataFrame, next_id: int) -> tuple[DataFrame, int, int]:
    """Assign dense-rank IDs from ``next_id``; return the nodes, next unused ID and maximum width.

    To avoid skew, the range partitioning key includes the document key, so a value that makes up a
    third of the corpus is spread over many partitions. Each partition's first and last values show
    which IDs span a partition boundary.
    """
    prefixed = nodes.withColumn("value", expr(f"concat({_LEAD}, value)"))
    ranked, partition_stats = _rank_in_range_partitions(
        prefixed, f"left(value, {_SORT_PREFIX_LENGTH})"
    )
    if any(prev.last > curr.first for prev, curr in pairwise(partition_stats)):
        # A prefix collision spans a partition boundary, so repartition on the full value.
        ranked, partition_stats = _rank_in_range_partitions(prefixed, "value")

    id_offsets, previous_value = {}, None
    for partition_id, first, last, max_rank, _ in partition_stats:
        id_offsets[partition_id] = next_id - (first == previous_value)
        next_id = id_offsets[partition_id] + max_rank + 1
        previous_value = last
    with_ids = ranked.withColumn(
        "name", col("rank") + lookup_by_partition_id(id_offsets, "part")
    )
    return (
        with_ids,
        next_id,
        max((stats.widest for stats in partition_stats), default=0),
    )


def _rank_in_range_partitions(
    nodes: DataFrame, range_key: str
) -> tuple[DataFrame, list[Row]]:
    """Return the nodes with partition ID ``part`` and local ``rank``, plus per-partition stats."""
    partitioned = nodes.repartitionByRange(expr(range_key), *DOC_KEY, "index")
    schema = (
        f"{DOC_KEY_SCHEMA}, width INT, index INT, value STRING, part INT, rank BIGINT"
    )
    ranked = materialize_large_rows(
        partitioned.sortWithinPartitions("value").mapInArrow(
            _dense_rank_partition, schema
        )
    )
    agg_exprs = [
        "min(value) AS first",
        "max(value) AS last",
        "max(rank)",
        "max(width) AS widest",
    ]
    return ranked, sorted(ranked.groupBy("part").agg(*map(expr, agg_exprs)).collect())


def _dense_rank_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted partition from 0, nulling all values but each batch's first and last."""
    partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    last_rank, previous_value = -1, None
    for batch in batches:
        values = batch["value"]
        is_new_value = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        ranks = last_rank + np.cumsum(
            np.append(values[0].as_py() != previous_value, is_new_value)
        )
        last_rank = ranks[-1]
        previous_value = values[-1].as_py()
        is_boundary = np.isin(np.arange(len(values)), [0, len(values) - 1])
        columns = dict(zip(batch.column_names, batch.columns))
        columns.update(
            value=pc.if_else(is_boundary, values, None),
            part=pa.repeat(partition_id, len(values)),
            rank=ranks,
        )
        yield pa.record_batch(columns)
