"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from halfstar.llm import arrays, sieve
from halfstar.llm.corpus import (
    BATCH_BYTES,
    DOC_KEY,
    join_annotations,
    select_with_doc_key,
    materialize_large_rows,
)
from halfstar.llm.decontaminate import mark_contamination
from halfstar.llm.line_dedup import remove_cross_site_lines
from halfstar.llm.quality import QualityModel
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.toxicity import ToxicityModel
from tests.helpers import assert_same_rows, executed_plan, make_df
from tests.llm.texts import OUTPUT_COLUMNS, SCHEMA, make_prose

ANNOTATORS = {
    "leaks": lambda df: mark_contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "lines": lambda df: remove_cross_site_lines(df, "doc_id", min_sites=2),
    "passages": remove_repeated_passages,
    "quality": lambda df: QualityModel.fit(df, df.withColumn("label", lit(1))).score(
        df
    ),
    "toxicity": ToxicityModel(np.empty(0, np.uint64), np.ones(2)).score,
}


@pytest.mark.parametrize("operator", ANNOTATORS)
def test_output_columns_overwrite_only_same_named_input_columns(spark, operator):
    docs_df = make_df(spark, [(n, make_prose(1, 20)) for n in range(2)], SCHEMA)
    baseline_df = ANNOTATORS[operator](docs_df)
    collision_df = ANNOTATORS[operator](
        docs_df.withColumns(dict.fromkeys(OUTPUT_COLUMNS, lit("own")))
    )
    assert sorted(collision_df.columns) == sorted(
        {*baseline_df.columns, *OUTPUT_COLUMNS}
    )
    assert_same_rows(collision_df.select(baseline_df.columns), baseline_df)
    assert set(collision_df.drop(*baseline_df.columns).first()) == {"own"}


def test_skewed_join_key_is_distributed_across_partitions(spark, as_if_large):
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    docs_df = spark.range(30_000, numPartitions=40)
    docs_df = docs_df.selectExpr(
        "IF(id % 3 = 0, -1, id) AS doc_id", "'some text' AS text"
    )
    annotations_df = materialize_large_rows(
        select_with_doc_key(docs_df).selectExpr(*DOC_KEY, "true AS found").distinct()
    )
    counts_df = (
        join_annotations(docs_df, annotations_df)
        .filter("found")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 12


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(conf_key)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = [
        row.size
        for row in materialize_large_rows(
            texts_df.mapInArrow(get_batch_sizes, "size BIGINT")
        ).collect()
    ]
    assert sum(batch_sizes) >= 200 * 100_000
    assert max(batch_sizes) < BATCH_BYTES + 2 * 100_000
    assert spark.conf.get(conf_key) == original_limit


@pytest.mark.parametrize(
    "n_words, most_passed", [(sieve.SIEVE_WORDS, 1010), (4, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_passed
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", n_words)
    df = spark.range(10_000).selectExpr("id", "xxhash64(id) AS hash")
    is_candidate = sieve.might_contain(df.filter("id < 1000"), "hash")
    true_positives, n_passed = (
        df.filter(is_candidate).selectExpr("count_if(id < 1000)", "count(*)").first()
    )
    assert true_positives == 1000 and n_passed <= most_passed


@pytest.mark.parametrize("n_members", [0, 100_000])
def test_bloom_filter_runs_without_python_workers(spark, n_members):
    df = spark.range(200_000).selectExpr(
        f"id < {n_members} AS member", "xxhash64(id) AS hash"
    )
    filtered_df = df.filter(sieve.might_contain(df.filter("member"), "hash"))
    counts_df = filtered_df.selectExpr("count_if(member)", "count_if(NOT member)")
    assert "Python" not in executed_plan(counts_df)
    true_positives, false_positives = counts_df.first()
    assert true_positives == n_members and false_positives < (200_000 - n_members) / 64


def test_worker_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(arrays, "release_memory", lambda: events.append("released"))
    identity_udf = arrays.make_text_udf(
        lambda texts: events.append("worked") or texts, "STRING"
    )
    assert identity_udf.func(pa.array(["a", "b"])).to_pylist() == ["a", "b"]
    assert events[-2:] == ["worked", "released"]
