"""Shared helpers for corpus operators: document keys, deduplication, sampling, materialization."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct

from halfstar.functions.sql import quoted
from halfstar.llm.sieve import might_contain
from halfstar.operators.joins import lookup
from halfstar.runtime import shuffle_cleanup, materialize, session_setting

TEXT_EXPR = "coalesce(string(text), '')"

# Composite key that identifies a document even if ids are null or duplicated. Both are non-null.
DOC_KEY = ["doc_order", "text_hash"]
DOC_KEY_SCHEMA = "doc_order BIGINT, text_hash BIGINT"
_DOC_KEY_EXPRS = (
    f"coalesce(bigint(doc_id), {2**63 - 1}L) AS doc_order",
    f"xxhash64({TEXT_EXPR}) AS text_hash",
)

# Each Arrow batch sent to Python is held in several copies, all off-heap. Spark's default limit
# suits narrow rows; texts and their vectors would hit it on every batch.
BATCH_BYTES = 4 << 20

# Write options for ``materialize_large_rows`` with megabyte-sized rows. By default, Parquet would
# buffer 100 rows before checking their size.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_with_doc_key(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, the ``DOC_KEY`` columns, a non-null ``text`` and extra SQL expressions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        *_DOC_KEY_EXPRS,
        f"{TEXT_EXPR} AS text",
        *extra_exprs,
    )


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join ``annotations_df``, which must have at most one row per ``DOC_KEY``."""
    annotation_cols = [
        column for column in annotations_df.columns if column not in DOC_KEY
    ]
    doc_cols = _unnest_doc_columns(docs.drop(*annotation_cols))
    return lookup(_nest_doc_columns(docs), DOC_KEY, annotations_df).select(
        *doc_cols, *annotation_cols
    )


def filter_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows kept by ``select_representatives``, deduplicated on ``DOC_KEY``.

    Only rows that the ``might_contain`` prefilter flags as candidates for removal are joined.
    """
    key_stats_df = decisions_df.groupBy(DOC_KEY).agg(
        expr("any(kept) AS kept"), expr("count(*) AS n")
    )
    affected_keys_df = materialize_large_rows(
        key_stats_df.filter("n > 1 OR NOT kept").drop("n")
    )
    is_candidate = might_contain(affected_keys_df, "text_hash")
    candidates_df = _nest_doc_columns(docs).filter(is_candidate)
    false_positives_df = lookup(
        candidates_df, DOC_KEY, affected_keys_df, how="left_anti", probe=decisions_df
    )
    result_df = (
        _nest_doc_columns(docs).filter(~is_candidate).unionByName(false_positives_df)
    )
    if not (duplicate_keys_df := affected_keys_df.filter("kept")).isEmpty():
        duplicates_df = lookup(
            candidates_df,
            DOC_KEY,
            duplicate_keys_df,
            how="left_semi",
            probe=decisions_df,
        )
        result_df = result_df.unionByName(duplicates_df.dropDuplicates(DOC_KEY))
    return result_df.select(*_unnest_doc_columns(docs))


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Select the key and nest the input columns in a struct to avoid name collisions."""
    return docs.selectExpr(*_DOC_KEY_EXPRS, "struct(*) AS doc")


def _unnest_doc_columns(docs: DataFrame) -> list[str]:
    return [f"doc.{quoted(column)}" for column in docs.columns]


def select_representatives(
    members_df: DataFrame, group_col: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Mark one row per group as kept: the first by ``order_by``, then by ``doc_id``.

    ``members_df`` must be materialized and have ``doc_id``, the ``DOC_KEY`` columns and a unique
    ``row``. All its rows are returned, with ``keep_id``, ``group_size`` and ``kept`` added.
    """
    representative = F.min(struct(*order_by, *DOC_KEY, "row", "doc_id"))
    groups_df = members_df.groupBy(group_col).agg(
        representative["doc_id"].alias("keep_id"),
        representative["row"].alias("keep_row"),
        count("*").alias("group_size"),
    )
    return lookup(members_df, group_col, materialize_large_rows(groups_df)).withColumn(
        "kept", expr("row = keep_row")
    )


def sample_labelled_docs(docs: DataFrame, labels_df: DataFrame, size: int) -> DataFrame:
    """Return ``text, label`` for at most ``size`` documents, sampled by a hash of ``doc_id``.

    ``labels_df`` has ``doc_id, label``. Null labels are ignored, and the largest label is used if
    a document has several.
    """
    doc_labels_df = (
        labels_df.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(label) AS label"))
    )
    doc_labels_df = materialize_large_rows(
        doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Prefilter to about twice the sample size so that no task has to sort all the labels.
    fraction = (2 * size + 100) / max(doc_labels_df.count(), 1)
    hashed_df = doc_labels_df.selectExpr(
        "*", f"xxhash64(doc_id) / {2.0**64} + 0.5 AS ticket"
    )
    sample_df = (
        hashed_df.filter(col("ticket") <= fraction).orderBy("ticket").limit(size)
    )
    texts_df = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text").join(
        broadcast(sample_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("doc_id", "label").agg(expr("min(text) AS text"))
    return deduplicated_df.select("text", "label")


def materialize_large_rows(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` with small Arrow batches and shuffle cleanup (see ``frugal``)."""
    with frugal(rows.sparkSession):
        return materialize(rows, **options)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size and clean up shuffle files after each action in the block."""
    with session_setting(
        spark, _ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES)
    ), shuffle_cleanup(spark):
        yield
