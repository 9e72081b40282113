"""Detect license notices by exact phrases and template similarity, using only Spark built-ins.

Template matching is an exact set-similarity join. A text block matches a template if it contains
at least a given fraction of the template's distinct words. Words are sorted by ascending corpus
frequency, and three lossless filters select the candidate pairs:

- *prefix*: a match must share one of the template's first k + 1 words, where k may be missing;
- *length*: the block must contain at least as many template words as a match requires;
- *position*: enough words must remain in the block from the first shared word onward.

Hard-wrapped notices are matched with sliding windows of about the template's length, ignoring line
breaks. Matching whole paragraphs would give false positives, because a long paragraph can contain
the words of a short template by chance.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_repeat,
    broadcast,
    col,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from halfstar.llm.corpus import TEXT_EXPR, materialize_large_rows
from halfstar.runtime import keeps_only_result

# Maps each lowercase phrase to its license label.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Pairs of license label and standard notice text.
LICENSE_TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Notices of different licenses often differ by one word in seven; a lower threshold confuses them.
MIN_CONTAINMENT = 0.9

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@keeps_only_result
def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    block_end: str = "\n",
    wrapped: bool = False,
) -> DataFrame:
    """Label each row with the license phrases and templates found in its text.

    ASCII letters are lowercased, and words are split on non-alphanumeric ASCII characters. Phrases
    can span blocks; templates can only if ``wrapped`` is set. Null and empty texts have no words or
    labels, and long texts are not truncated. Duplicate rows and rows with null ids each get a
    result. Other columns are ignored, and empty input gives empty output.

    Args:
        block_end: regex for the whitespace that ends a block.
        wrapped: whether to also match templates against word windows spanning any number of blocks.
            The window size is the template length divided by ``min_containment``. Among overlapping
            windows only the best match counts, and it is attributed to the block where it starts.

    Returns:
        ``doc_id``, ``n_words``, ``phrase_hits`` (0-based ``word``, ``label``) and ``template_hits``
        (0-based ``block``, ``label``, ``containment``). Both arrays are sorted.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    notices = _literal_table(
        docs.sparkSession, templates, label="STRING", text="STRING"
    )
    notices = notices.select("label", _tokenize(col("text")).alias("words"))
    notices = [
        (label, words, math.ceil(min_containment * len(set(words)) - 1e-9))
        for label, words in notices.collect()
        if words
    ]
    vocabulary = sorted({word for _, words, _ in notices for word in words})
    scanned = _scan_documents(docs, phrases, vocabulary, block_end)
    scanned = materialize_large_rows(scanned if wrapped else scanned.drop("marks"))
    blocks = scanned.selectExpr("row", "posexplode(blocks) AS (block, words)")

    word_order = _sort_by_block_frequency(blocks, vocabulary)
    hits = _containment_join(blocks, notices, word_order)
    if wrapped:
        hits = hits.union(
            _cross_block_hits(scanned, notices, word_order, min_containment)
        )
    hits = hits.groupBy("row").agg(expr("sort_array(collect_set(hit)) AS hits"))
    return scanned.join(hits, "row", "left").selectExpr(
        "doc_id", "n_words", "phrase_hits", "nvl(hits, array()) AS template_hits"
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower()), lit(WORD_PATTERN), 0
    )


def _scan_documents(
    docs: DataFrame,
    phrases: Mapping[str, str],
    vocabulary: Sequence[str],
    block_end: str,
) -> DataFrame:
    """Extract phrase hits and template words (by block and position) in one pass over the text."""
    blocks = transform(split(expr(TEXT_EXPR), block_end), _tokenize)
    tokenized = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    empty = expr("CAST(array() AS ARRAY<STRUCT<word BIGINT, label STRING>>)")
    hits = concat(
        empty, *(_phrase_hits(text.split(), label) for text, label in phrases.items())
    )

    def extract_template_words(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(*vocabulary)))

    def to_occurrence(word: Column, pos: Column) -> Column:
        return when(
            word.isin(*vocabulary), struct(pos.alias("place"), word.alias("word"))
        )

    block_ids = flatten(
        transform("blocks", lambda block, i: array_repeat(i, size(block)))
    )
    occurrences = zip_with(
        transform("words", to_occurrence),
        block_ids,
        lambda x, i: x.withField("block", i),
    )
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        sort_array(hits).alias("phrase_hits"),
        array_compact(occurrences).alias("marks"),
        transform("blocks", extract_template_words).alias("blocks"),
    )


def _phrase_hits(phrase: Sequence[str], label: str) -> Column:
    def is_phrase_start(start: Column) -> Column:
        return F.slice("words", start + 1, len(phrase)) == lit(list(phrase))

    def to_hit(start: Column) -> Column:
        return struct(start.cast("long").alias("word"), lit(label).alias("label"))

    starts = F.filter(sequence(lit(0), size("words") - 1), is_phrase_start)
    has_longest_word = array_contains("words", max(phrase, key=len))
    return when(has_longest_word, transform(starts, to_hit)).otherwise(array())


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort the template words by the number of corpus blocks that contain them, rarest first."""
    counts = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _containment_join(
    blocks: DataFrame, notices: Sequence[tuple], word_order: list[str]
) -> DataFrame:
    """Return ``row, hit`` for each block that contains enough of a template's words to match."""
    rank_by_word = {word: rank for rank, word in enumerate(word_order, start=1)}
    prefix_rows = []
    for label, words, min_overlap in notices:
        template_ranks = sorted({rank_by_word[word] for word in words})
        prefix = template_ranks[: len(template_ranks) - min_overlap + 1]
        prefix_rows += [(rank, label, min_overlap, template_ranks) for rank in prefix]
    schema = {
        "rank": "BIGINT",
        "label": "STRING",
        "needed": "INT",
        "template": "ARRAY<BIGINT>",
    }
    prefixes = _literal_table(blocks.sparkSession, prefix_rows, **schema)

    min_words = min((min_overlap for _, _, min_overlap in notices), default=1)
    vocab_array = lit(word_order).cast("ARRAY<STRING>")
    ranks = sort_array(
        transform("words", lambda word: array_position(vocab_array, word))
    )
    block_prefix = f"slice(ranks, 1, size(ranks) - {min_words - 1})"
    return (
        blocks.filter(size("words") >= min_words)
        .select("row", "block", ranks.alias("ranks"))
        .selectExpr("*", f"posexplode({block_prefix}) AS (place, rank)")
        # Safe to broadcast: prefixes come from the templates and do not grow with the corpus.
        .join(broadcast(prefixes), "rank")
        .filter("size(ranks) - place >= needed")
        .withColumn("shared", array_intersect("ranks", "template"))
        .filter("rank = array_min(shared) AND size(shared) >= needed")
        .withColumn("containment", expr("size(shared) / size(template)"))
        .selectExpr("row", "struct(block, label, containment) AS hit")
    )


def _cross_block_hits(
    scanned: DataFrame,
    notices: Sequence[tuple],
    word_order: list[str],
    min_containment: float,
) -> DataFrame:
    """Return ``row, hit`` for the word windows that match a template and span multiple blocks.

    A window can only match if its whole document does, so a document-level join finds candidates.
    """
    indexed_notices = [
        (str(i), words, min_overlap)
        for i, (_, words, min_overlap) in enumerate(notices)
    ]
    doc_words = scanned.selectExpr(
        "row", "0 AS block", "array_distinct(flatten(blocks)) AS words"
    )
    candidates = _containment_join(doc_words, indexed_notices, word_order).selectExpr(
        "row", "int(hit.label) AS n"
    )
    window_templates = [
        (i, label, words, min_overlap, math.floor(len(words) / min_containment + 1e-9))
        for i, (label, words, min_overlap) in enumerate(notices)
    ]
    schema = {"n": "INT", "label": "STRING", "words": "ARRAY<STRING>", "needed": "INT"}
    window_templates = _literal_table(
        scanned.sparkSession, window_templates, **schema, span="INT"
    )

    windows = """transform(own, (a, i) ->
        filter(slice(own, i + 1, span), b -> b.place - a.place < span)
    )"""
    # The fields are ordered so that the smaller struct is the better match.
    scored_windows = f"""transform({windows}, s -> named_struct(
        'lacking', size(array_except(words, s.word)),
        'breaks', element_at(s, -1).block - s[0].block,
        'start', s[0].place, 'stop', element_at(s, -1).place, 'block', s[0].block
    ))"""
    best_matches = """filter(matches, (a, i) -> a.breaks > 0 AND NOT exists(
        slice(matches, greatest(i + 1 - span, 1), 2 * span),
        b -> b < a AND b.start <= a.stop AND a.start <= b.stop
    ))"""
    return (
        scanned.select("row", "marks")
        .join(materialize_large_rows(candidates), "row")
        .join(broadcast(window_templates), "n")
        .withColumn(
            "own", expr("filter(marks, mark -> array_contains(words, mark.word))")
        )
        .withColumn("size", expr("size(array_distinct(words))"))
        .withColumn(
            "matches",
            expr(f"filter({scored_windows}, s -> size - s.lacking >= needed)"),
        )
        .selectExpr("row", "label", "size", f"inline({best_matches})")
        .selectExpr(
            "row", "struct(block, label, (size - lacking) / size AS containment) AS hit"
        )
    )


def _literal_table(
    spark: SparkSession, rows: Sequence[tuple], **schema: str
) -> DataFrame:
    """Build a small DataFrame from one literal in the plan, so executors need no Python workers."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows])
    fields = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
    parsed = from_json(lit(rows_json), f"ARRAY<STRUCT<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
