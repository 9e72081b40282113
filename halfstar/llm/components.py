"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, both need only a minimum per node, and a long chain
converges in a number of steps logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from halfstar.llm.corpus import materialize_large_rows
from halfstar.operators.joins import lookup


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list.

    The root is the smallest node in each component. Root nodes have no row of their own.
    """
    pairs_df = edge_list_df.toDF("a", "b").filter("a != b")
    edges_df = materialize_large_rows(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def with_component_root(
    df: DataFrame, node_col: str, roots_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``; isolated nodes are their own root."""
    joined_df = lookup(df, node_col, roots_df.toDF(node_col, output_col))
    return joined_df.withColumn(output_col, coalesce(output_col, node_col))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        expr("any(points) AND count(*) > 1 AS tangled")
    )
    return node_status_df.filter("tangled").count() == 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize_large_rows(
        edges_df.groupBy("node").agg(F.min("root").alias("root"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node to its smallest neighbour."""
    with_min_df = with_component_root(
        edges_df, "root", _min_neighbours(edges_df), "smallest"
    )
    return materialize_large_rows(with_min_df.selectExpr("node", "smallest AS root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours to the smallest of them."""
    with_min_df = with_component_root(
        edges_df, "node", _min_neighbours(edges_df), "smallest"
    )
    new_edges_df = with_min_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return materialize_large_rows(new_edges_df.distinct())
