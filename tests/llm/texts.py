"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "doc_order",
    "text_hash",
    "row",
    "shard",
    "start",
    "original",
    "_slot",
    "a.b",
)

# Names of the columns that the operators add.
OUTPUT_COLUMNS = (
    "score",
    "matches",
    "contaminated",
    "removed_lines",
    "n_words",
    "removed_spans",
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa té vü zo".split()


def words(seed: int, size: int) -> list[str]:
    """Generate synthetic words. Different seeds share no n-grams of a few words or more."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 6))) for _ in range(size)]


def make_prose(seed: int, size: int) -> str:
    return " ".join(words(seed, size))


def replace_words(text: str, *indices: int, word: str = "changed") -> str:
    """Replace the words at the given indices with `word`."""
    return " ".join(
        word if index in indices else original
        for index, original in enumerate(text.split(" "))
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, blanks, duplicate rows and IDs, ties, and a very long text and word."""
    long_text = make_prose(900, 30_000)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n"),
        (None, make_prose(901, 40)),
        (None, make_prose(902, 40)),
        (None, None),
        (1003, make_prose(901, 40)),
        *[(1004, make_prose(903, 30))] * 3,
        (1004, make_prose(904, 30)),
        (1005, long_text),
        (2**62, long_text),
        (-5, "😀" * 20_000),
        (1006, "one\N{NO-BREAK SPACE}word \x00"),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Build a DataFrame with extra columns that conflict with the operators' internal names."""
    return make_df(spark, rows, schema).select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def position(doc_id: int | None) -> float:
    """Return the sort key for a document ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id
