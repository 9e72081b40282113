"""Remove boilerplate lines that appear on many distinct sites, using only Spark built-ins.

A line repeated within one site is treated as content, however often it occurs; a line found on many
sites is typically a cookie notice or footer. HyperLogLog sketches estimate each line's distinct
site count in bounded memory. Only lines with an estimate near the threshold are counted exactly.

The boilerplate hashes are broadcast if small enough. Otherwise the documents are shuffled once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    octet_length,
)

from halfstar.functions.sql import quoted
from halfstar.llm.corpus import (
    DOC_KEY,
    join_annotations,
    select_with_doc_key,
    materialize_large_rows,
)
from halfstar.operators.joins import lookup
from halfstar.runtime import keeping_step
from halfstar.sizes import fits_broadcast

MIN_SITES = 10

# Sketches have 2 ** 12 registers. Estimates within ten standard errors of the threshold are
# verified with an exact count.
SKETCH_PRECISION = 12
MARGIN = 10 * 1.04 / math.sqrt(2**SKETCH_PRECISION)

HASHES_PER_SLOT = 4

_LINES_EXPR = r"split(string(text), '\n')"
_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r\u000B\u000C')"


def remove_cross_site_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    min_article_bytes: int | None = None,
) -> DataFrame:
    """Remove every occurrence of the lines that appear on at least ``min_sites`` distinct sites.

    Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines are
    always kept. Null sites are not counted, but their documents are still cleaned. All rows are
    returned, including duplicates: null text stays null, and text that is entirely boilerplate
    becomes empty. Long texts are not truncated, rows with null ids are processed normally, other
    columns are unchanged, and empty input gives empty output.

    Args:
        min_article_bytes: protects syndicated articles, which would otherwise lose most of their
            lines. A page is a syndicated copy if its cross-site lines total at least this many
            bytes and more than half of the page. All copies count as one site, so they lose only
            the lines that other pages identify as boilerplate.

    Returns:
        ``docs`` with ``text`` cleaned and a ``removed_lines`` column of 0-based line numbers.
    """
    with keeping_step(docs.sparkSession) as keep:
        lines = materialize_large_rows(_lines(docs, site))
        boilerplate = keep(
            _find_boilerplate_hashes(lines, min_sites, min_article_bytes)
        )
        if fits_broadcast(boilerplate):
            annotated = _mark_lines_with_broadcast(docs, boilerplate)
        else:
            removed_by_doc = lookup(
                lines, "line_hash", boilerplate, how="left_semi"
            ).groupBy(*DOC_KEY)
            line_numbers = expr("sort_array(collect_set(number)) AS removed_lines")
            annotated = join_annotations(docs, keep(removed_by_doc.agg(line_numbers)))
    # Bind the split text to a lambda variable so it is not split again for every line.
    kept_lines = f"""transform(array({_LINES_EXPR}), lines ->
        transform(array_except(sequence(0, size(lines) - 1), removed_lines), line -> lines[line])
    )[0]"""
    cleaned_text = rf"IF(size(removed_lines) > 0, array_join({kept_lines}, '\n'), text)"
    # The generator stops Spark from inlining this expression wherever the text is used. Inlining
    # would repeat the work, and fails for nested lambdas in the arguments of a Python UDF.
    cleaned = annotated.withColumn("text", expr(f"explode(array({cleaned_text}))"))
    return cleaned.withColumn("removed_lines", expr("nvl(removed_lines, array())"))


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES
) -> DataFrame:
    """Given ``line_hash, site`` rows, return the hashes found on at least ``min_sites`` sites."""
    estimate = hll_sketch_estimate(hll_sketch_agg("site", SKETCH_PRECISION))
    approx_counts = occurrences.groupBy("line_hash").agg(estimate.alias("n_sites"))
    approx_counts = materialize_large_rows(
        approx_counts.filter(col("n_sites") >= min_sites * (1 - MARGIN))
    )
    is_above_margin = col("n_sites") > min_sites * (1 + MARGIN)

    borderline = lookup(
        occurrences,
        "line_hash",
        approx_counts.filter(~is_above_margin).select("line_hash"),
        how="left_semi",
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites)
    return approx_counts.filter(is_above_margin).union(confirmed).select("line_hash")


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """Return one row per non-blank line, with the line's hash in place of its text."""
    site_hash = f"nvl2({quoted(site)}, xxhash64({quoted(site)}), NULL) AS site"
    page_cols = [*DOC_KEY, "site", "page", "page_size"]
    return (
        select_with_doc_key(docs, site_hash, "monotonically_increasing_id() AS page")
        .withColumn("page_size", octet_length("text"))
        .selectExpr(*page_cols, f"posexplode({_LINES_EXPR}) AS (number, line)")
        .selectExpr(*page_cols, "number", f"{_TRIMMED_LINE_EXPR} AS line")
        .filter("line != ''")
        .selectExpr(
            *page_cols,
            "number",
            "octet_length(line) AS size",
            "xxhash64(line) AS line_hash",
        )
    )


def _find_boilerplate_hashes(
    lines: DataFrame, min_sites: int, min_article_bytes: int | None
) -> DataFrame:
    cross_site_hashes = find_cross_site_lines(
        lines.select("line_hash", "site"), min_sites
    )
    if min_article_bytes is None:
        return cross_site_hashes
    shared_lines = lookup(
        lines, "line_hash", materialize_large_rows(cross_site_hashes), how="left_semi"
    )
    shared_bytes = "sum(size) OVER (PARTITION BY page)"
    is_syndicated = (
        f"{shared_bytes} >= {min_article_bytes} AND {shared_bytes} > page_size / 2"
    )
    occurrences = shared_lines.selectExpr(
        "line_hash", f"IF({is_syndicated}, site * 0, site) AS site"
    )
    return find_cross_site_lines(materialize_large_rows(occurrences), min_sites)


def _mark_lines_with_broadcast(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Add ``removed_lines`` without shuffling the documents by broadcasting a hash table."""
    n_slots = boilerplate.count() // HASHES_PER_SLOT + 1
    slot = f"int(pmod(line_hash, {n_slots}))"
    empty_slots = docs.sparkSession.range(n_slots).selectExpr(
        "int(id) AS slot", "NULL AS line_hash"
    )
    slots = empty_slots.union(boilerplate.selectExpr(slot, "line_hash")).groupBy("slot")
    slots = slots.agg(expr("collect_list(line_hash) AS hashes"))
    hash_table = slots.selectExpr(
        "sort_array(collect_list((slot, hashes))).hashes"
    ).scalar()
    line_numbers = f"""array_compact(transform(
        transform({_LINES_EXPR}, line -> xxhash64({_TRIMMED_LINE_EXPR})),
        (line_hash, number) -> IF(array_contains(removed_lines[{slot}], line_hash), number, NULL)
    ))"""
    # Stage the hash table in the output column, the only name that cannot clash with the input's.
    return docs.withColumn("removed_lines", hash_table).withColumn(
        "removed_lines", expr(line_numbers)
    )
