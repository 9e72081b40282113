"""Test the built-in corpus queries against reference SQL, and the pipeline end to end."""

import re
import textwrap
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfstar.llm import queries, queries_sql
from halfstar.llm.licenses import LICENSE_TEMPLATES
from halfstar.sources.tables import table_path
from tests.helpers import make_arrow_table, assert_same_rows, executed_plan
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_words,
    make_prose,
    words,
)

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def mined_triples(spark, data: str):
    return queries.training_triples(queries.read(spark, data, "embeddings"))


SQL_BY_QUERY = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.cross_site_lines: queries_sql.TEXTS_WITHOUT_CROSS_SITE_LINES,
    queries.repeated_passages: queries_sql.WORDS_WITHOUT_REPEATED_PASSAGES,
    queries.license_labels: queries_sql.LICENSE_LABELS,
    queries.diverging_sources: queries_sql.SOURCE_DIVERGENCES,
    queries.nearest_embeddings: queries_sql.HIGHEST_INNER_PRODUCTS,
    mined_triples: queries_sql.TRAINING_TRIPLES,
}


def write_data_folder(
    folder: Path, documents: list, labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": make_arrow_table(documents, DOCUMENT_SCHEMA),
        "labels": make_arrow_table(labels, "doc_id BIGINT, quality INT"),
        "benchmark": make_arrow_table(benchmark_items, "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_data, query):
    actual = query(spark, sample_data).toArrow()
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(table_path(sample_data, name)).create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def test_license_labels_match_wrapped_notices_and_ignore_scattered_words(
    spark, tmp_path
):
    headers = [
        (
            label,
            "/*\n * "
            + "\r\n * ".join(textwrap.wrap(notice, width, break_long_words=False)),
        )
        for label, notice in LICENSE_TEMPLATES
        for width in (1, 30, 72)
    ]
    scattered_text = (
        "Ein Text mit\nLicensed under the Apache License, Version 2.0.\nmit Anhang"
    )
    texts = [*(text for _, text in headers), scattered_text, None, ""]
    data = write_data_folder(
        tmp_path, [(n, text, "", "", 0) for n, text in enumerate(texts)], [], []
    )
    labels_df = queries.license_labels(spark, data)
    labels = [row.labels for row in labels_df.orderBy("doc_id").collect()]
    assert all(
        label in actual.split(",") for (label, _), actual in zip(headers, labels)
    )
    assert labels[len(headers) :] == ["apache-2.0", "", ""]
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data, "documents")).create_view("documents")
        assert_same_rows(labels_df, conn.sql(queries_sql.LICENSE_LABELS).fetchall())


@pytest.mark.parametrize("query", [queries.cross_site_lines, queries.license_labels])
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_data, written_plans, query
):
    plans = [executed_plan(query(spark, sample_data)), *written_plans]
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {n: f"{make_prose(n, 150)}\nAccept all cookies" for n in range(30)}
    # Synthetic documents that are deliberately low quality.
    texts |= {n: " | ".join(words(n, 50)) for n in range(30, 45)}
    texts |= {
        50: replace_words(texts[1], 70),
        51: f"{make_prose(51, 99)} {make_prose(52, 20)}",
        52: None,
        53: "",
    }
    texts |= {54: make_prose(54, 20_000), None: make_prose(55, 150)}
    texts |= dict.fromkeys(range(60, 72), make_prose(60, 150))
    rows = [
        (n, text, None, f"site{n % 12}" if n else None, None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n < 30)) for n in range(5, 42)]
    data = write_data_folder(tmp_path, [], labels, [(1, make_prose(52, 20))])

    docs, ids_by_stage = make_documents_df(spark, rows + rows[2:3], DOCUMENT_SCHEMA), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        ids_by_stage.append(
            sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)
        )
    clean_ids = [*range(30), 54, 60, None]
    duplicate_ids = [2, 50, *range(61, 72)]
    expected = [
        [*clean_ids, 51, *duplicate_ids],
        [*clean_ids, 51, *duplicate_ids],
        [*clean_ids, 51],
        clean_ids,
    ]
    assert ids_by_stage == [sorted(ids, key=str) for ids in expected]
    text = make_prose(0, 150)
    passthrough_values = ["own"] * len(CONFLICTING_COLUMNS)
    assert docs.where("doc_id = 0").first() == (
        0,
        text,
        None,
        None,
        len(text),
        *passthrough_values,
    )

    segments = corpus_pipeline.pack_sequences(spark, docs, data).collect()
    assert {segment.doc_id for segment in segments} == set(clean_ids)
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


def test_strip_boilerplate_empties_boilerplate_pages_and_preserves_near_duplicates(
    spark,
):
    boilerplate = "Accept all cookies\nImprint"
    article = [make_prose(n, 30) for n in range(8)]
    near_duplicates = [
        "\n".join(
            replace_words(line, n) if n % 8 == index else line
            for index, line in enumerate(article)
        )
        for n in range(20)
    ]
    unique_pages = [make_prose(100 + n, 80) for n in range(12)]
    pages = [*near_duplicates, *unique_pages, *[None] * 12, *["Page not found"] * 12]
    texts = ["\n".join(filter(None, [page, boilerplate])) for page in pages]
    rows = [(n, text, f"site{n}") for n, text in enumerate(texts)]
    docs = make_documents_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    cleaned_df = corpus_pipeline.strip_boilerplate(spark, docs, "")
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        enumerate([*near_duplicates, *unique_pages, *[""] * 24]),
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, cleaned_df, "")
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        [near_duplicates[0], *unique_pages, ""]
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, [], [], [])).collect()
        == []
    )
