"""Audit replicas of a web archive against each other with Merkle trees.

Each leaf hashes, in order, the records that start in one byte range of a file. Each internal node
hashes its children, up to one root per file. Every stored byte is covered by one leaf, even if it
cannot be decompressed, so equal roots imply identical files. When roots differ, the audit descends
only into mismatched subtrees, so only the records under mismatched leaves are compared.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array

from halfstar.llm.corpus import materialize_large_rows
from halfstar.llm.warc import PART_BYTES, RANGE_BYTES, record_digests
from halfstar.operators.joins import lookup
from halfstar.runtime import keeping_step

LEAF_BYTES = 1 << 16
FAN_OUT = 128

# Number of levels above the leaves. A file's root has one child per gigabyte.
TREE_HEIGHT = 3


def audit_replicas(
    spark: SparkSession,
    folders: Mapping[str, str],
    leaf_bytes: int = LEAF_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Find every record that is corrupt, or whose content or offset differs between replicas.

    Files are matched by relative path within the named folders, and offsets refer to stored bytes.
    If a file is missing or empty in one replica, all its records are reported. Bytes outside any
    record are treated as a corrupt record. Intact or entirely empty replicas produce no rows.
    Duplicate records are distinguished by offset, and for long records only the corrupt parts are
    reported.

    Returns:
        One row per version of each such record: ``file, offset, length, digest, record_id,
        target_uri`` as in ``record_digests``, ``held_by`` (the replicas with this version),
        ``readable`` and ``problem``. ``problem`` is 'unreadable' if every replica has the version
        and none can read it, 'shifted' if every replica has the same number of copies of these
        bytes but corruption earlier in the file has changed their offset, and 'differs' otherwise.
    """
    if len(folders) < 2:
        raise ValueError("an audit needs at least two replicas")
    with keeping_step(spark) as keep:
        digests = record_digests(spark, list(folders.values()), range_bytes)
        records = materialize_large_rows(
            digests.withColumn("replica", lit(list(folders))[col("folder")])
        )
        mismatched_leaves = find_mismatched_leaves(
            build_merkle_levels(records, leaf_bytes), len(folders)
        )
        with_leaf_id = records.withColumn("node", expr(f"offset DIV {leaf_bytes}"))
        candidates = materialize_large_rows(
            with_leaf_id.join(mismatched_leaves, ["file", "node"], "left_semi").drop(
                "node"
            )
        )
        return keep(
            _build_audit_report(candidates, _unreadable_parts(records), len(folders))
        )


def build_merkle_levels(
    records: DataFrame, leaf_bytes: int = LEAF_BYTES
) -> list[DataFrame]:
    """Build each file's Merkle tree as levels of ``replica, file, node, digest``, leaves first."""
    children = records.selectExpr("replica", "file", "offset AS node", "digest")
    levels = []
    for parent_expr in (
        f"node DIV {leaf_bytes}",
        *map(_parent_node_expr, range(TREE_HEIGHT)),
    ):
        sorted_children_expr = "sort_array(collect_list(struct(node, digest)))"
        parents = children.groupBy("replica", "file", expr(f"{parent_expr} AS parent"))
        hashed = parents.agg(
            expr(f"sha2(to_json({sorted_children_expr}), 256) AS digest")
        )
        children = materialize_large_rows(hashed.withColumnRenamed("parent", "node"))
        levels.append(children)
    return levels


def find_mismatched_leaves(levels: list[DataFrame], n_replicas: int) -> DataFrame:
    """Return ``file, node`` of the mismatched leaves, descending from the mismatched roots."""
    mismatched = _mismatched_nodes(levels[TREE_HEIGHT], n_replicas)
    for level in reversed(range(TREE_HEIGHT)):
        children = levels[level].withColumn("parent", expr(_parent_node_expr(level)))
        visited = children.join(
            mismatched.toDF("file", "parent"), ["file", "parent"], "left_semi"
        )
        mismatched = _mismatched_nodes(visited, n_replicas)
    return mismatched


def _parent_node_expr(level: int) -> str:
    return f"node DIV {FAN_OUT}" if level + 1 < TREE_HEIGHT else "node * 0"


def _mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    versions = nodes.groupBy("file", "node", "digest").count()
    return versions.filter(col("count") < n_replicas).select("file", "node").distinct()


def _unreadable_parts(records: DataFrame) -> DataFrame:
    """Return the parts not covered by a valid record, either their own or one that embeds them."""
    non_final_parts = records.filter("record_end > offset + length")
    spans = non_final_parts.groupBy("replica", "file", expr("record_end AS high"))
    spans = spans.agg(expr("min(offset) AS low"))
    bins_expr = (
        f"explode(sequence(low DIV {PART_BYTES}, high DIV {PART_BYTES})) AS cell"
    )
    spans = materialize_large_rows(spans.selectExpr("*", bins_expr))
    unparsed_parts = records.filter("record_end IS NULL").selectExpr(
        "*", f"offset DIV {PART_BYTES} AS cell"
    )
    key_conditions = [
        unparsed_parts[name] == spans[name] for name in ("replica", "file", "cell")
    ]
    range_condition = expr("low <= offset AND offset + length <= high")
    return unparsed_parts.join(
        spans, [*key_conditions, range_condition], "left_anti"
    ).drop("cell")


def _build_audit_report(
    candidates: DataFrame, unreadable: DataFrame, n_replicas: int
) -> DataFrame:
    """Report the record versions that are missing from some replica or unreadable in all."""
    flagged = candidates.withColumn("broken", lit(False))
    flagged = flagged.unionByName(unreadable.withColumn("broken", lit(True)))
    versions = flagged.groupBy("file", "offset", "length", "digest").agg(
        F.min("record_id").alias("record_id"),
        F.min("target_uri").alias("target_uri"),
        sort_array(collect_set("replica")).alias("held_by"),
        expr("count_if(broken) < count_if(NOT broken) AS readable"),
        expr(f"count_if(NOT broken) BETWEEN 1 AND {n_replicas - 1} AS disputed"),
        expr(f"count_if(broken) = {n_replicas} AS lost"),
    )
    versions = materialize_large_rows(versions.filter("disputed OR lost"))
    copy_counts = candidates.groupBy("file", "digest", "replica").agg(
        expr("count(*) AS n")
    )
    replication_status = copy_counts.groupBy("file", "digest").agg(
        expr(f"count(*) = {n_replicas} AND min(n) = max(n) AS everywhere")
    )
    problem_expr = (
        "IF(lost, 'unreadable', IF(everywhere, 'shifted', 'differs')) AS problem"
    )
    with_status = lookup(
        versions, ["file", "digest"], materialize_large_rows(replication_status)
    )
    return with_status.selectExpr(
        *versions.drop("disputed", "lost").columns, problem_expr
    )
