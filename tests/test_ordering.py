"""Tests for global ranking: a single task for small tables, a distributed sort for large ones."""

from pyspark.sql.functions import desc

from halfstar.operators.ordering import with_global_rank
from tests.helpers import NO_BROADCAST, assert_same_rows, executed_plan, settings


def test_global_rank_is_independent_of_sort_strategy(spark, either_join):
    df = spark.range(500).selectExpr("id", "IF(id % 50 = 0, NULL, id % 7) AS n")
    order_by = [desc("n"), "id"]
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.n is None, -(row.n or 0), row.id)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_global_rank(df, order_by)
    assert dict(result.dtypes)["rank"] == "int"
    assert_same_rows(result, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)])
    assert with_global_rank(df.filter("id < 0"), order_by).collect() == []


def test_global_rank_avoids_single_partition_for_large_tables(spark, written_plans):
    with settings(spark, NO_BROADCAST):
        result_plan = executed_plan(with_global_rank(spark.range(500), [desc("id")]))
    assert not any("SinglePartition" in plan for plan in (result_plan, *written_plans))
