"""Repeatable stratified splits of exact size, and holdouts without unknown users or movies.

Every row holds a pseudo-random ticket that depends only on its content, and the lowest tickets of
each stratum are drawn. The table is never sorted: counting tickets per range, in ever narrower
ranges, finds the last ticket of each stratum's quota, and the draw is a comparison. Tickets are
spread evenly, so the first count already knows where to look closely, and is mostly the last.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from halfstar.functions.sql import double_literal, quoted
from halfstar.operators.copies import (
    DUPLICATE_COUNT_COL,
    DUPLICATE_INDEX_COL,
    collapse_duplicates,
    expand_duplicates,
)
from halfstar.operators.joins import lookup, flag_known_keys
from halfstar.operators.merge import RATING_KEY_COLUMNS
from halfstar.operators.moments import drop_null_ratings
from halfstar.operators.quantiles import quantiles_from_counts, exact_quantiles
from halfstar.runtime import materialize, materialize_with_metrics
from halfstar.sizes import fits_broadcast

TEST_FRACTION = 0.1
DEFAULT_SEED = 1
QUARTILES = [Fraction(quarter, 4) for quarter in range(5)]

SAMPLE_KEY_COL = "_ticket"
SAMPLE_KEY_BITS = 60

# A counting pass cuts a ticket range into this many pieces, or into single tickets once it holds
# few rows. So these two bound what is collected per stratum.
RANGES_PER_PASS = 1024
MAX_LISTED_TICKETS = 8192

# The first pass counts per value of the target, and so finds the strata too, unless that gives more
# than this many counts.
MAX_FIRST_COUNTS = 1 << 16

_BUCKET_AGGREGATES = ("count(*)", f"min({SAMPLE_KEY_COL})", f"max({SAMPLE_KEY_COL})")


@dataclass(frozen=True)
class HashSampler:
    """Takes ratings in the order of an MD5 digest of their content, then of their columns.

    Nested splits need different purposes, or the second would favour the rows that the first
    handed back.
    """

    purpose: str
    share: float = TEST_FRACTION
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not self.purpose.isidentifier():
            raise ValueError(f"purpose must be a single word, not {self.purpose!r}")

    @property
    def digest(self) -> str:
        """SQL for the digest of ``seed:purpose:user:movie:time:half stars``, without nulls."""
        fields = "user_id, movie_id, ts, try_cast(rating * 2 AS BIGINT)"
        return f"md5(concat_ws(':', '{self.seed}:{self.purpose}', {fields}))"

    @property
    def column(self) -> str:
        return f"{SAMPLE_KEY_COL}_{self.purpose}"

    @property
    def ticket(self) -> Column:
        """The leading bits of the digest, which cost more to compute than to store."""
        number = f"bigint(conv(left({self.digest}, {SAMPLE_KEY_BITS // 4}), 16, 10))"
        return expr(number).alias(self.column)


class _KeyBucket(NamedTuple):
    """The ``size`` rows of a stratum whose tickets run from ``low`` to ``high``."""

    size: int
    low: int
    high: int


@dataclass(frozen=True)
class _Cutoff:
    """The ticket range that decides a stratum: of its ``size`` rows, ``quota`` are drawn."""

    low: int
    high: int
    size: int
    quota: int

    @property
    def clean(self) -> bool:
        """Whether the quota ends exactly with the range."""
        return self.quota == self.size

    @property
    def too_wide(self) -> bool:
        return not self.clean and self.low < self.high

    @property
    def piece_width(self) -> int:
        if self.size <= MAX_LISTED_TICKETS:
            return 1
        return (self.high - self.low) // RANGES_PER_PASS + 1


def stratified_split(
    rows: DataFrame,
    target: str = "rating",
    share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``stratum`` and ``is_test``, true for exactly ``share`` of each stratum, rounded up.

    Strata are the right-closed intervals between the distinct quartiles of the target, counted
    from 1; rows without a target are left out. The same rows give the same draw in any order and
    on any cluster. Each copy of a row has a ticket of its own, so no group of copies tilts it.
    """
    with_target = rows.filter(f"{quoted(target)} IS NOT NULL")
    folded, (size, most_copies) = materialize_with_metrics(
        collapse_duplicates(with_target),
        f"sum({DUPLICATE_COUNT_COL})",
        f"max({DUPLICATE_COUNT_COL})",
    )
    # Hashes skip nulls, so say where they are.
    content = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in rows.columns
    )
    ticket = f"shiftrightunsigned(xxhash64({seed}L, {content}, {DUPLICATE_INDEX_COL}), {64 - SAMPLE_KEY_BITS})"
    ticketed = (
        expand_duplicates(folded, most_copies or 0)
        .withColumn(SAMPLE_KEY_COL, expr(ticket))
        .drop(DUPLICATE_INDEX_COL)
    )
    return _flag_stratified_sample(
        ticketed, quoted(target), share, size or 0, tie_break=rows.columns
    )


def stratified_hash_split(ratings: DataFrame, draw: HashSampler) -> DataFrame:
    """Like ``stratified_split``, with a draw that any system can reproduce row for row."""
    ticketed, (size,) = materialize_with_metrics(
        drop_null_ratings(ratings).select("*", draw.ticket), "count(*)"
    )
    return _flag_hash_sample(ticketed, draw, size)


def assign_holdout(ticketed: DataFrame, draw: HashSampler, size: int) -> DataFrame:
    """Add ``side``: 'holdout' for drawn rows whose user and movie the others have, else 'dev'.

    ``ticketed`` holds about ``size`` rated rows with the draw's ``ticket``, and should be stored.
    """
    flagged = _flag_hash_sample(ticketed, draw, size).drop("stratum")
    ids = flagged.unpivot("is_test", list(RATING_KEY_COLUMNS), "_kind", "_id").groupBy(
        "_kind", "_id"
    )
    unknown = materialize(ids.agg(expr("min(is_test) AS _unknown")).filter("_unknown"))

    def with_side(rows: DataFrame) -> DataFrame:
        for key in RATING_KEY_COLUMNS:
            rows = rows.withColumns({"_kind": lit(key), "_id": col(key)})
            rows = lookup(rows, ["_kind", "_id"], unknown)
            warm = expr("is_test AND _unknown IS NULL")
            rows = rows.withColumn("is_test", warm).drop("_unknown")
        side = expr("IF(is_test, 'holdout', 'dev')")
        return rows.withColumn("side", side).drop("is_test", "_kind", "_id")

    if fits_broadcast(unknown):
        return with_side(flagged)
    rest = flagged.filter("NOT is_test").drop("is_test").withColumn("side", lit("dev"))
    return rest.unionByName(materialize(with_side(flagged.filter("is_test"))))


def with_validation(sided: DataFrame, draw: HashSampler, size: int) -> DataFrame:
    """Turn the ``side`` of the ``size`` or so 'dev' rows into 'train' or 'valid'."""
    flagged = _flag_hash_sample(
        sided, draw, size, target="IF(side = 'dev', rating, NULL)"
    )
    side = (
        "CASE WHEN side != 'dev' THEN side WHEN is_test THEN 'valid' ELSE 'train' END"
    )
    return flagged.withColumn("side", expr(side)).drop("stratum", "is_test")


def warm_holdout(dev: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``user_known``, ``movie_known`` and the ``side`` that each candidate belongs on.

    A candidate is fit for the 'holdout' if ``dev`` has both its user and its movie; the others go
    to 'dev'. A candidate that is moved makes no other one known.
    """
    flags = {"user_id": "user_known", "movie_id": "movie_known"}
    marked = flag_known_keys(candidates, dict.fromkeys(flags, dev), flags)
    return marked.withColumn(
        "side", expr("IF(user_known AND movie_known, 'holdout', 'dev')")
    )


def build_dev_and_holdout(dev: DataFrame, assigned: DataFrame) -> dict[str, DataFrame]:
    """The final ``dev`` and ``holdout``, given the candidates with their ``side``."""
    moved = assigned.filter("side = 'dev'").select(*dev.columns)
    holdout = assigned.filter("side = 'holdout'").select(*dev.columns)
    return {"dev": dev.union(moved), "holdout": holdout}


def _flag_hash_sample(
    ticketed: DataFrame, draw: HashSampler, size: int, target: str = "rating"
) -> DataFrame:
    tie_break = [expr(draw.digest), *ticketed.drop(draw.column).columns]
    ticketed = ticketed.withColumnRenamed(draw.column, SAMPLE_KEY_COL)
    return _flag_stratified_sample(ticketed, target, draw.share, size, tie_break)


def _flag_stratified_sample(
    ticketed: DataFrame,
    target: str,
    share: float,
    size: int,
    tie_break: Sequence[Column | str],
) -> DataFrame:
    """Flag the lowest tickets of each stratum of a SQL ``target``, which about ``size`` rows have.

    Rows without a target get neither stratum nor flag.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    ticketed, ranges = _count_initial_buckets(
        ticketed, f"double({target})", _initial_bucket_sql(share, size)
    )
    if not ranges:
        return ticketed.drop(SAMPLE_KEY_COL).withColumn(
            "is_test", lit(None).cast("boolean")
        )
    cutoffs = {
        stratum: _find_cutoff(counts, _compute_sample_size(counts, share))
        for stratum, counts in ranges.items()
    }
    while wide := {stratum: cut for stratum, cut in cutoffs.items() if cut.too_wide}:
        for stratum, counts in _count_buckets_in_ranges(ticketed, wide).items():
            cutoffs[stratum] = _find_cutoff(counts, wide[stratum].quota)

    flagged = ticketed.withColumn(
        "is_test", expr(f"{SAMPLE_KEY_COL} <= {_cutoff_field_sql(cutoffs, 'high')}")
    )
    if ties := {stratum: cut for stratum, cut in cutoffs.items() if not cut.clean}:
        tied = f"{SAMPLE_KEY_COL} <=> {_cutoff_field_sql(ties, 'high')}"
        flagged = flagged.filter(f"NOT ({tied})").unionByName(
            _break_ties(ticketed.filter(tied), ties, tie_break)
        )
    return flagged.drop(SAMPLE_KEY_COL)


def _break_ties(
    tied: DataFrame, cutoffs: Mapping[int, _Cutoff], order: Sequence[Column | str]
) -> DataFrame:
    """Flag just enough of the rows that share a stratum's last ticket, nearly always as copies."""
    up_to_here = F.sum(DUPLICATE_COUNT_COL).over(
        Window.partitionBy("stratum").orderBy(*order)
    )
    queue = materialize(
        collapse_duplicates(tied).withColumn(
            "_ahead", up_to_here - col(DUPLICATE_COUNT_COL)
        )
    )
    return (
        expand_duplicates(queue, max(cut.size for cut in cutoffs.values()))
        .withColumn(
            "is_test",
            expr(
                f"_ahead + {DUPLICATE_INDEX_COL} < {_cutoff_field_sql(cutoffs, 'quota')}"
            ),
        )
        .drop("_ahead", DUPLICATE_INDEX_COL)
    )


def _initial_bucket_sql(share: float, size: int) -> str:
    """SQL that cuts tickets finely around the expected cutoff, and lumps those on either side."""
    margin = 3 / math.sqrt(size + 1)
    low, high = (
        int(2**SAMPLE_KEY_BITS * min(max(share + step, 0), 1))
        for step in (-margin, margin)
    )
    width = _Cutoff(low, high, math.ceil(2 * margin * size), 0).piece_width
    inside = f"({SAMPLE_KEY_COL} - {low}L) DIV {width}L"
    return f"CASE WHEN {SAMPLE_KEY_COL} < {low}L THEN -1 WHEN {SAMPLE_KEY_COL} > {high}L THEN -2 ELSE {inside} END"


def _count_initial_buckets(
    ticketed: DataFrame, value: str, piece: str
) -> tuple[DataFrame, dict[int, list[_KeyBucket]]]:
    """The rows with the ``stratum`` of their value, and each stratum's occupied pieces."""
    valued = ticketed.selectExpr(f"{value} AS value", SAMPLE_KEY_COL).filter(
        "value IS NOT NULL"
    )
    counts = _aggregate_buckets(valued, "value", piece).take(MAX_FIRST_COUNTS + 1)
    complete = len(counts) <= MAX_FIRST_COUNTS
    sizes = Counter()
    for counted, _, size, *_ in counts:
        sizes[counted] += size
    if complete:
        breaks = sorted(set(quantiles_from_counts(sizes, QUARTILES)))[1:-1]
    else:
        breaks = sorted(set(exact_quantiles(valued, "value", QUARTILES)))[1:-1]

    passed = [
        f"nvl2({value}, 1, NULL)",
        *(f"int({value} > {double_literal(edge)})" for edge in breaks),
    ]
    ticketed = ticketed.withColumn("stratum", expr(" + ".join(passed)))
    if complete:
        counts = [
            (1 + sum(row[0] > edge for edge in breaks), *row[1:]) for row in counts
        ]
    else:
        counts = _aggregate_buckets(
            ticketed.filter("stratum IS NOT NULL"), "stratum", piece
        ).collect()
    return ticketed, _merge_buckets_by_stratum(counts)


def _count_buckets_in_ranges(
    ticketed: DataFrame, within: Mapping[int, _Cutoff]
) -> dict[int, list[_KeyBucket]]:
    """Per stratum, the occupied pieces of its given ticket range."""
    low, high, width = (
        _cutoff_field_sql(within, name) for name in ("low", "high", "piece_width")
    )
    inside = ticketed.filter(f"{SAMPLE_KEY_COL} BETWEEN {low} AND {high}")
    return _merge_buckets_by_stratum(
        _aggregate_buckets(
            inside, "stratum", f"({SAMPLE_KEY_COL} - {low}) DIV {width}"
        ).collect()
    )


def _aggregate_buckets(ticketed: DataFrame, group: str, piece: str) -> DataFrame:
    return ticketed.groupBy(group, expr(piece)).agg(*map(expr, _BUCKET_AGGREGATES))


def _merge_buckets_by_stratum(counts: Iterable[tuple]) -> dict[int, list[_KeyBucket]]:
    """Merge rows of ``stratum, piece, size, low, high`` into each stratum's ascending pieces."""
    strata = defaultdict(dict)
    for stratum, piece, size, low, high in counts:
        other = strata[stratum].get(piece, _KeyBucket(0, low, high))
        merged = _KeyBucket(
            size + other.size, min(low, other.low), max(high, other.high)
        )
        strata[stratum][piece] = merged
    return {
        stratum: sorted(pieces.values(), key=lambda piece: piece.low)
        for stratum, pieces in strata.items()
    }


def _compute_sample_size(counts: Sequence[_KeyBucket], share: float) -> int:
    # In floating point, 0.07 * 100 is above 7 and would be rounded up to 8.
    return math.ceil(sum(piece.size for piece in counts) * Fraction(str(share)))


def _find_cutoff(counts: Sequence[_KeyBucket], quota: int) -> _Cutoff:
    for piece in counts:
        if quota <= piece.size:
            break
        quota -= piece.size
    return _Cutoff(piece.low, piece.high, piece.size, quota)


def _cutoff_field_sql(cutoffs: Mapping[int, _Cutoff], name: str) -> str:
    """SQL for a field of the cutoff of the row's stratum; null for a stratum without one."""
    values = (
        f"{getattr(cutoffs[stratum], name)}L" if stratum in cutoffs else "NULL"
        for stratum in range(max(cutoffs) + 1)
    )
    return f"get(array({', '.join(values)}), stratum)"
