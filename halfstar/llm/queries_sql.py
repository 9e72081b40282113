"""Brute-force DuckDB reference implementations of the corpus queries expressible in plain SQL."""

from halfstar.llm import queries
from halfstar.llm.divergence import FIXED_POINT_SCALE, TOP_TERMS
from halfstar.llm.hard_negatives import NEGATIVE_BAND, NUM_NEGATIVES, NUM_POSITIVES
from halfstar.llm.licenses import (
    ASCII_UPPERCASE,
    MIN_CONTAINMENT,
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    WORD_PATTERN,
)
from halfstar.llm.line_dedup import MIN_SITES
from halfstar.llm.substring_dedup import WINDOW_WORDS
from halfstar.llm.vocabulary import MIN_DOCUMENTS

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_preference AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER by_preference = 1 AS kept, sha256(bare) AS text_sha256
FROM texts
WINDOW by_preference AS (PARTITION BY bare ORDER BY n DESC, doc_id)
"""

TEXTS_WITHOUT_CROSS_SITE_LINES = rf"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM numbered
),
judged AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= {MIN_SITES} AS gone
    FROM lines
),
cleaned AS (
    SELECT doc_id, count(*) FILTER (gone) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

WORDS_WITHOUT_REPEATED_PASSAGES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = {WINDOW_WORDS} AS whole
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING
    )
),
repeats AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
),
judged AS (
    SELECT *,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS {WINDOW_WORDS - 1} PRECEDING)
            AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def _tokenize_sql(text_expr: str) -> str:
    return f"regexp_extract_all(translate({text_expr}, '{ASCII_UPPERCASE}', '{ASCII_UPPERCASE.lower()}'), '{WORD_PATTERN}')"


LICENSE_LABELS = f"""
WITH phrases (phrase, label) AS (VALUES {", ".join(map(str, LICENSE_PHRASES.items()))}),
templates (label, notice) AS (VALUES {", ".join(map(str, LICENSE_TEMPLATES))}),
texts AS (SELECT doc_id, {_tokenize_sql("coalesce(text, '')")} AS words FROM documents),
places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)),
        lambda i: words[i + 1:i + len(string_split(phrase, ' '))] = string_split(phrase, ' ')
    )) AS word
    FROM texts JOIN phrases ON list_has_all(words, string_split(phrase, ' '))
),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents),
blocks AS (SELECT doc_id, {_tokenize_sql("line")} AS block FROM lines),
notices AS (
    SELECT label, list_distinct({_tokenize_sql("notice")}) AS wanted,
        floor(len({_tokenize_sql("notice")}) / {MIN_CONTAINMENT} + 1e-9)::BIGINT AS span
    FROM templates
),
stretches AS (
    SELECT doc_id, label, wanted,
        unnest(list_transform(range(len(words)), lambda i: words[i + 1:i + span])) AS stretch
    FROM texts, notices WHERE len(list_intersect(wanted, words)) / len(wanted) >= {MIN_CONTAINMENT}
),
hits AS (
    SELECT doc_id, label, word, 1 AS score FROM places
    UNION ALL
    SELECT doc_id, label, NULL, len(list_intersect(wanted, block)) / len(wanted) AS containment
    FROM blocks, notices WHERE containment >= {MIN_CONTAINMENT}
    UNION ALL
    SELECT doc_id, label, NULL, len(list_intersect(wanted, stretch)) / len(wanted) AS containment
    FROM stretches WHERE containment >= {MIN_CONTAINMENT}
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base,
    min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (word >= 0), '') AS base_labels,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
    coalesce(max(score), 0)::DOUBLE AS score
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

SOURCE_DIVERGENCES = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), '{ASCII_UPPERCASE}', '{ASCII_UPPERCASE.lower()}') AS text
    FROM documents
),
words AS MATERIALIZED (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= {MIN_DOCUMENTS}),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term) GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *, 1 + {FIXED_POINT_SCALE} * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
),
usual AS (
    SELECT lang, term, 1 + {FIXED_POINT_SCALE} * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item
    FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
    FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER by_value)::INTEGER AS rank
FROM parts
WINDOW by_value AS (PARTITION BY lang, source, part ORDER BY value DESC, item)
QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""


def _score_ctes(table: str, scale: int, stride: int) -> str:
    """Build CTEs ending in ``scores``: inner products of every ``stride``-th id with all others."""
    return f"""
vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor({scale} * x::DOUBLE)) AS vector
    FROM {table} WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT a.vec_id AS asking, b.vec_id, a.label = b.label AS alike,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id WHERE a.vec_id % {stride} = 0
)"""


_SCORE_RANK_SQL = (
    "(row_number() OVER (PARTITION BY {} ORDER BY score DESC, vec_id))::INTEGER"
)

HIGHEST_INNER_PRODUCTS = f"""
WITH {_score_ctes("embeddings", queries.SEARCH_SCALE, queries.QUERY_STRIDE)}
SELECT asking AS query_id, {_SCORE_RANK_SQL.format("asking")} AS rank, vec_id, score
FROM scores QUALIFY rank <= {queries.SEARCH_RESULTS}
"""


def training_triples_sql(table: str) -> str:
    """Build the SQL that mines (anchor, positive, hard negative) triples from an embeddings table."""
    return f"""
WITH {_score_ctes(table, queries.MINING_SCALE, queries.ANCHOR_STRIDE)},
positives AS (
    SELECT asking, vec_id AS positive_id, score AS positive_score
    FROM scores WHERE alike QUALIFY {_SCORE_RANK_SQL.format("asking")} <= {NUM_POSITIVES}
)
SELECT asking AS anchor_id, positive_id, {_SCORE_RANK_SQL.format("asking, positive_id")} AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (asking)
WHERE NOT alike AND 100 * score BETWEEN {NEGATIVE_BAND[0]} * positive_score AND {NEGATIVE_BAND[1]} * positive_score
QUALIFY rank <= {NUM_NEGATIVES}
"""


TRAINING_TRIPLES = training_triples_sql("embeddings")
