"""Predefined corpus jobs over a data directory, each a function of ``(spark, data)``.

The directory contains Parquet tables: ``documents`` (``doc_id, text, lang, source``), ``labels``
(``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``) and ``embeddings`` (``vec_id,
embedding, label``).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, regexp_replace, sha2, trim

from halfstar.llm.copies import copy_groups
from halfstar.llm.corpus import TEXT_EXPR
from halfstar.llm.decontaminate import mark_contamination
from halfstar.llm.divergence import source_divergence
from halfstar.llm.exact_dedup import exact_duplicate_groups
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.line_dedup import remove_cross_site_lines
from halfstar.llm.near_dedup import near_duplicate_classes
from halfstar.llm.packing import pack_documents
from halfstar.llm.quality import QualityModel
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.top_k import top_inner_products
from halfstar.llm.toxicity import ToxicityModel, estimate_toxic_prior
from halfstar.llm.vectors import quantize_embedding
from halfstar.sources.tables import table_path

TOKENIZER_NAME = "byte_bpe_50k.json"

# Holdout predicate and decision threshold for each classifier.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7

# Vector search: quantization scale, id stride for selecting queries, and results per query.
SEARCH_SCALE = 64
QUERY_STRIDE = 20
SEARCH_RESULTS = 20

# Hard negative mining: quantization scale and id stride for selecting anchors.
MINING_SCALE = 256
ANCHOR_STRIDE = 50


def read(spark: SparkSession, data: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data, table))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on the labels that are not held out."""
    train_labels = labels.filter(f"NOT ({QUALITY_HELD_OUT})")
    return QualityModel.fit(
        docs, train_labels.selectExpr("doc_id", "int(quality) AS label")
    )


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and highest similarity."""
    flagged = mark_contamination(read(spark, data), read(spark, data, "benchmark"))
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "nvl(array_max(matches.similarity), 0) AS similarity",
    )


def exact_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and mark the one to keep."""
    return exact_duplicate_groups(read(spark, data)).drop("identity")


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Cluster near-duplicate documents and mark the one to keep in each cluster."""
    return near_duplicate_classes(read(spark, data))


def cross_site_lines(spark: SparkSession, data: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_cross_site_lines(read(spark, data))
    return cleaned.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score document toxicity, taking positive examples and the prior from the training labels."""
    docs = read(spark, data)
    train_labels = read(spark, data, "labels").filter(f"NOT ({TOXICITY_HELD_OUT})")
    groups = copy_groups(docs)
    prior = estimate_toxic_prior(groups, train_labels)
    model = ToxicityModel.fit(
        docs, train_labels.filter("toxic = 1"), prior, groups=groups
    )
    return _predictions(model.score(docs), TOXICITY_HELD_OUT, MIN_TOXICITY)


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Count the words removed as repeats of earlier documents and hash the remaining text."""
    deduplicated = remove_repeated_passages(read(spark, data).select("doc_id", "text"))
    single_spaced = regexp_replace(
        expr(TEXT_EXPR), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(single_spaced), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def license_labels(spark: SparkSession, data: str) -> DataFrame:
    """Detect licences per document. A phrase match scores 1; otherwise use the best containment."""

    def join_distinct(labels_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

    return scan_licenses(read(spark, data), wrapped=True).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_hits)) AS n_base",
        "array_min(phrase_hits.word) AS first_word",
        "array_max(phrase_hits.word) AS last_word",
        f"{join_distinct('phrase_hits.label')} AS base_labels",
        f"{join_distinct('concat(phrase_hits.label, template_hits.label)')} AS labels",
        "IF(size(phrase_hits) > 0, 1, nvl(array_max(template_hits.containment), 0)) AS score",
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    docs = read(spark, data)
    model = train_quality_model(docs, read(spark, data, "labels"))
    return _predictions(model.score(docs), QUALITY_HELD_OUT, MIN_QUALITY)


def packed_pieces(
    spark: SparkSession, data: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return with_checksums(
        pack_documents(read(spark, data), resolve_tokenizer_path(tokenizer_dir))
    ).drop("ids")


def diverging_sources(spark: SparkSession, data: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its most distinctive terms."""
    return source_divergence(read(spark, data))


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """For every 20th id, find the top 20 other embeddings by inner product."""
    vectors = _quantize_embeddings(read(spark, data, "embeddings"), SEARCH_SCALE)
    query_vectors = vectors.filter(col("id") % QUERY_STRIDE == 0)
    matches = top_inner_products(
        query_vectors, vectors, SEARCH_RESULTS, skip_own_id=True
    )
    return matches.withColumnRenamed("id", "vec_id")


def training_triples(embeddings: DataFrame) -> DataFrame:
    """For every 50th id, mine its top five positives with three hard negatives each."""
    vectors = _quantize_embeddings(embeddings, MINING_SCALE, "label")
    return mine_hard_negatives(vectors.filter(col("id") % ANCHOR_STRIDE == 0), vectors)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Insert ``ids_crc32`` at the position of the ``ids`` column and move ``ids`` to the end."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns), "ids"
    )


def _predictions(scored: DataFrame, held_out_expr: str, threshold: float) -> DataFrame:
    predicted_expr = f"int(score >= {threshold}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "score", predicted_expr
    )


def _quantize_embeddings(
    embeddings: DataFrame, scale: int, *extra_columns: str
) -> DataFrame:
    vector = quantize_embedding("embedding", scale).alias("vector")
    return embeddings.select(col("vec_id").alias("id"), vector, *extra_columns)
