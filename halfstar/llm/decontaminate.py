"""Detect exact and near-exact copies of whole benchmark items anywhere in the documents.

A sliding window of each item length is applied to every text. The windows' SimHash fingerprints
are looked up in an index of the items, and each candidate is verified by its exact
weighted-shingle similarity. If a text is shorter than an item, the window slides over the item
instead. The per-task search is implemented in ``leaks``.

With the default ``ContaminationConfig`` and words of similar length, the following cases fall
below the threshold and are missed, unless they leave a line of 13 or more words intact, since such
lines are matched separately:

- an item of under about 49 words with one interior word changed, which alters five shingles. Each
  further change elsewhere requires about 45 more words;
- a quotation of less than about 90% of an item, or 80% if the quotation is the entire text.

Paraphrases are not detected either.

The index is broadcast, so the search shuffles no text. A large benchmark is indexed in shards of
bounded size, with one pass over the documents per shard.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from halfstar.llm.arrays import make_text_udf
from halfstar.llm.corpus import (
    DOC_KEY,
    TEXT_EXPR,
    join_annotations,
    select_with_doc_key,
    materialize_large_rows,
)
from halfstar.llm.leaks import MATCHES_SCHEMA, ContaminationConfig, PassageIndex
from halfstar.operators.ordering import with_cumulative_offsets
from halfstar.runtime import keeps_only_result

# Bytes of benchmark text per broadcast index. The index itself is about eight times as large.
INDEX_BYTES = 8 << 20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Annotate each row with the ``benchmark`` items (``item_id, text``) that its text contains.

    Case and ASCII punctuation are ignored. Texts and items without words, including nulls, never
    match. An item shorter than a shingle can occur by chance, so it only matches a text that is
    exactly that item. Duplicate items count once, and duplicate documents are each annotated.
    Texts are never truncated, rows with null ids are handled like any others, other columns are
    preserved, and empty input produces empty output.

    Returns:
        ``docs`` with ``contaminated`` and ``matches``. Each match describes an item's most similar
        window (the first on ties): ``item_id``, zero-based word offsets ``start`` and ``end``, the
        Hamming ``distance`` and the ``similarity``.
    """
    annotated_df = join_annotations(
        docs, _find_matches(docs, benchmark, leak, index_bytes)
    )
    return annotated_df.withColumns(
        {
            "contaminated": expr("matches IS NOT NULL"),
            "matches": expr("nvl(matches, array())"),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``mark_contamination`` flags as contaminated."""
    nested_df = docs.selectExpr("doc_id", "text", "struct(*) AS original")
    annotated_df = mark_contamination(nested_df, benchmark, leak, index_bytes)
    return annotated_df.filter("NOT contaminated").select("original.*")


@keeps_only_result
def _find_matches(
    docs: DataFrame, benchmark: DataFrame, leak: ContaminationConfig, index_bytes: int
) -> DataFrame:
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT_EXPR} AS item"
    ).distinct()
    item_and_lines_expr = r"array_union(array(item), split(item, '\n'))"
    passages_df = items_df.selectExpr("*", f"explode({item_and_lines_expr}) AS text")
    passages_df = passages_df.selectExpr(
        "item_id", "text", "text = item AS whole", "octet_length(text) + 32 AS size"
    )
    passages_df = with_cumulative_offsets(
        passages_df, "offset", "size", ["item_id", "text"]
    )
    passages_df = materialize_large_rows(
        passages_df.withColumn("part", expr(f"offset DIV {index_bytes}"))
    )
    last_shard = passages_df.selectExpr("max(part)").first()[0] or 0
    match_dfs = [
        _search_passages(docs, passages_df.filter(f"part = {shard}").toArrow(), leak)
        for shard in range(last_shard + 1)
    ]
    sort_key = "struct(-match.similarity, match.start, -match.end, match.distance)"
    best_match_expr = f"min_by(match, {sort_key}) AS match"
    best_matches_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy(*DOC_KEY, "match.item_id")
        .agg(expr(best_match_expr))
    )
    return best_matches_df.groupBy(*DOC_KEY).agg(
        expr("sort_array(collect_list(match)) AS matches")
    )


def _search_passages(
    docs: DataFrame, passages: pa.Table, leak: ContaminationConfig
) -> DataFrame:
    """Search the documents for one shard of the benchmark in a single pass."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        vars(PassageIndex.of(passages, leak))
    )
    search_udf = make_text_udf(
        lambda texts: PassageIndex(**broadcast_index.value).search(texts, leak),
        MATCHES_SCHEMA,
    )
    try:
        return materialize_large_rows(
            select_with_doc_key(docs).select(
                *DOC_KEY, explode(search_udf("text")).alias("match")
            )
        )
    finally:
        broadcast_index.unpersist()
