"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
``documents``, ``labels`` and ``benchmark``. All but the last preserve their input columns,
whatever their names. Every stage processes texts without truncation and accepts nulls in any
column; a null ``doc_id`` sorts last. Every stage also accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col

from halfstar.llm import queries
from halfstar.llm.decontaminate import drop_contaminated
from halfstar.llm.line_dedup import remove_cross_site_lines
from halfstar.llm.near_dedup import drop_near_duplicates
from halfstar.llm.packing import pack_documents
from halfstar.runtime import make_iteration_materializer, keeping_step, step
from halfstar.session import get_session

# A page shared by many sources counts as a copied article at this size or above, else boilerplate.
MIN_ARTICLE_BYTES = 400


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, including null and blank texts.

    Without usable labels, every text with at least one word is kept. Duplicate rows are kept or
    dropped together. All examples tied with the k-th nearest neighbour vote, and the score
    threshold is inclusive.
    """
    model = queries.train_quality_model(docs, queries.read(spark, sf_dir, "labels"))
    scored_df = model.score(docs.selectExpr("text", "struct(*) AS original"))
    return scored_df.filter(col("score") >= queries.MIN_QUALITY).select("original.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``.

    Copies of an article count as one source, so that the next stage can keep one of them intact.
    All rows are kept, including duplicates. Null texts stay null, and texts that consist entirely
    of boilerplate become empty.
    """
    nested_df = docs.selectExpr("doc_id", "text", "source", "struct(*) AS original")
    cleaned_df = remove_cross_site_lines(nested_df, min_article_bytes=MIN_ARTICLE_BYTES)
    updated_doc = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", char_length("text").cast("long"))
    return cleaned_df.select(updated_doc.alias("doc")).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    Identical rows also count as duplicates, as do all null or blank texts.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return their segments with ids and a checksum.

    Null texts are packed as empty. Rows at the same position on the ordering curve are sorted by
    ``doc_id``, and duplicate rows are each packed.
    """
    return queries.with_checksums(
        pack_documents(docs, queries.resolve_tokenizer_path())
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = queries.read(spark, sf_dir)
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with keeping_step(spark) as keep_result:
        materialize_docs = make_iteration_materializer(spark)
        for stage in cleaning_stages:
            with step(spark):
                docs = materialize_docs(stage(spark, docs, sf_dir))
        return keep_result(packing_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
