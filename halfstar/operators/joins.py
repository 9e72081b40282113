"""Skew-resistant joins for large lookup tables and hot keys.

The numbers of users and movies both grow with the data, so tables keyed by them are never assumed
to be small. All joins are null-safe: null keys match each other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from halfstar.functions.sql import quoted
from halfstar.runtime import (
    map_concurrently,
    materialize_unless_small,
    get_shuffle_partitions,
)
from halfstar.sizes import estimate_size_bytes, fits_broadcast

# Fraction of rows sampled to detect hot keys. Sampling affects only partitioning, not results.
SKEW_SAMPLE_FRACTION = 0.01

# Hot keys are salted until each split is at most 1 / SPLITS_PER_PARTITION of an average partition.
SPLITS_PER_PARTITION = 16

# Use a shuffle hash join, which avoids sorting the rows, up to this stored size per partition.
MAX_HASHED_BYTES = 32 << 20

_SLOT_COL = "_slot"
_LOOKUP_SLOT_COL = "_table_slot"


def lookup(
    rows: DataFrame,
    keys: str | Sequence[str],
    *tables: DataFrame,
    how: str = "left",
    probe: DataFrame | None = None,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join lookup tables to ``rows`` on the same keys, without sending a hot key to a single task.

    Tables within the broadcast threshold are broadcast; the others share one salted shuffle.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        probe: a DataFrame to sample for hot keys, if it yields the same keys cheaper than ``rows``.
        bounded_by: a table at least as large as each lookup table, used as an upper bound when
            Spark cannot estimate their size.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or drops its rows, so it cannot be a {how!r} join"
        )
    join_key = _HashedJoinKey.of(rows, keys)
    salting = None
    for table in tables:
        if (bounded_by is not None and fits_broadcast(bounded_by)) or fits_broadcast(
            table
        ):
            hashed_table = table.selectExpr(
                "*", f"{join_key.hash} AS {_LOOKUP_SLOT_COL}"
            )
            rows = join_key.join(rows, join_key.hash, broadcast(hashed_table), how)
            continue
        if salting is None:
            salting = _SaltingPlan.find(rows if probe is None else probe, join_key)
            rows = salting.spread(rows)
        rows = salting.join(rows, table, how, bounded_by)
    return rows.drop(_SLOT_COL) if salting else rows


def join_lookup_tables(
    rows: DataFrame, tables: Mapping[str, DataFrame], probe: DataFrame
) -> DataFrame:
    """Left join one lookup table per key, sampling ``probe`` for hot keys if it has the column.

    Tables that need a shuffle are joined first, while the rows are still narrow.
    """
    for key in sorted(tables, key=lambda key: fits_broadcast(tables[key])):
        rows = lookup(
            rows, key, tables[key], probe=probe if key in probe.columns else None
        )
    return rows


@dataclass(frozen=True)
class SaltedRows:
    """Rows partitioned by a salted key; see ``keyed_by``."""

    rows: DataFrame
    salting: _SaltingPlan

    def lookup(
        self, table: DataFrame, bounded_by: DataFrame | None = None
    ) -> DataFrame:
        """Left join ``table`` on the key, shuffling only ``table``."""
        return self.salting.join(self.rows, table, "left", bounded_by)


@contextmanager
def keyed_by(
    rows: DataFrame, key: str, probe: DataFrame | None = None
) -> Iterator[SaltedRows]:
    """Repartition rows by a salted key once, and cache them for reuse within the context.

    Aggregations by the key then do nearly all their work map-side, before their own shuffle. The
    cache preserves lineage, so data on a lost executor can be recomputed.
    """
    salting = _SaltingPlan.find(
        rows if probe is None else probe, _HashedJoinKey.of(rows, key)
    )
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    salted_rows = salting.spread(rows).repartition(n_partitions, expr(salting.row_slot))
    try:
        yield SaltedRows(salted_rows.persist(), salting)
    finally:
        salted_rows.unpersist()


def salt_count_for_key(rows: DataFrame, key: str) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    return expr(_SaltingPlan.find(rows, _HashedJoinKey.of(rows, key)).slots)


def flag_known_keys(
    rows: DataFrame, known: Mapping[str, DataFrame], flag_columns: Mapping[str, str]
) -> DataFrame:
    """For each key, add a boolean ``flag_columns[key]``: whether its value is in ``known[key]``.

    Only the unknown values are joined back, since they are usually far fewer than the known ones.
    """

    def find_unknown_values(key: str) -> DataFrame:
        missing = _compute_key_presence(rows, known[key], [key]).filter("NOT in_other")
        return materialize_unless_small(
            missing.selectExpr(quoted(key), f"false AS {quoted(flag_columns[key])}")
        )

    tables = dict(
        zip(
            flag_columns,
            map_concurrently(rows.sparkSession, find_unknown_values, flag_columns),
        )
    )
    return join_lookup_tables(rows, tables, probe=rows).fillna(
        True, list(flag_columns.values())
    )


def anti_join_on_shared_columns(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``other`` on the columns the two tables share."""
    shared_columns = [column for column in rows.columns if column in other.columns]
    left_keys = rows.select(*shared_columns)
    if fits_broadcast(left_keys):
        matched_keys = lookup(
            other.select(*shared_columns), shared_columns, left_keys, how="left_semi"
        ).distinct()
    else:
        matched_keys = (
            _compute_key_presence(rows, other, shared_columns)
            .filter("in_rows AND in_other")
            .select(*shared_columns)
        )
    return lookup(
        rows, shared_columns, materialize_unless_small(matched_keys), how="left_anti"
    )


def _compute_key_presence(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct key in either table, with ``in_rows`` and ``in_other`` flags.

    Uses a single shuffle with map-side aggregation.
    """
    columns = [quoted(key) for key in keys]
    tagged = rows.selectExpr(*columns, "false AS _other").union(
        other.selectExpr(*columns, "true")
    )
    return tagged.groupBy(*columns).agg(
        expr("NOT min(_other) AS in_rows"), expr("max(_other) AS in_other")
    )


@dataclass(frozen=True)
class _HashedJoinKey:
    """Join columns that are matched on a 64-bit hash (the *slot*) and then compared exactly.

    A single long is by far the fastest key to hash or sort on, and ``<=>`` never reduces to one.
    """

    types: Mapping[str, str]

    @classmethod
    def of(cls, rows: DataFrame, names: str | Sequence[str]) -> _HashedJoinKey:
        types = dict(rows.dtypes)
        return cls(
            {
                name: types[name]
                for name in ([names] if isinstance(names, str) else names)
            }
        )

    @property
    def hash(self) -> str:
        """SQL for a key hash that matches on both join sides even if integer widths differ."""
        columns = (
            f"try_cast({quoted(name)} AS {dtype})" for name, dtype in self.types.items()
        )
        return f"xxhash64({', '.join(columns)})"

    def join(
        self, rows: DataFrame, hash_sql: str, hashed_table: DataFrame, how: str
    ) -> DataFrame:
        aliases = {name: f"_table_key_{index}" for index, name in enumerate(self.types)}
        conditions = [f"{hash_sql} = {_LOOKUP_SLOT_COL}"] + [
            f"coalesce({quoted(name)} = {alias}, {quoted(name)} IS NULL AND {alias} IS NULL)"
            for name, alias in aliases.items()
        ]
        table = hashed_table.withColumnsRenamed(aliases)
        joined = rows.join(table, expr(" AND ".join(conditions)), how)
        return joined.drop(_LOOKUP_SLOT_COL, *aliases.values())


@dataclass(frozen=True)
class _SaltingPlan:
    """Splits each hot key across salt buckets, and replicates its lookup rows to every bucket.

    ``hot`` maps a bucket count to the hashes of the hot keys that use it. The count is a power of
    two that scales with the key's share of the rows. The partition count bounds both the number of
    hot keys and their replication.
    """

    key: _HashedJoinKey
    hot: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, rows: DataFrame, key: _HashedJoinKey) -> _SaltingPlan:
        """Detect hot keys, cached per table and key. A stale plan only affects performance."""
        n_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        sample = rows.select(*map(quoted, key.types)).sample(
            SKEW_SAMPLE_FRACTION, seed=0
        )
        cache_entry = _get_salting_cache_entry(
            sample.semanticHash(), key.hash, n_splits
        )
        if not cache_entry:
            cache_entry.append(cls._probe(sample, key, n_splits))
        return cache_entry[0]

    @classmethod
    def _probe(
        cls, sample: DataFrame, key: _HashedJoinKey, pieces: int
    ) -> _SaltingPlan:
        counts = sample.groupBy(expr(f"{key.hash} AS hash")).count()
        total = counts.selectExpr("sum(count)").scalar()
        splits_per_key = counts.select(
            "hash", (col("count") * pieces / total).alias("pieces")
        )
        hot_keys = defaultdict(list)
        for key_hash, n_splits in sorted(splits_per_key.filter("pieces > 1").collect()):
            hot_keys[2 ** math.ceil(math.log2(n_splits))].append(key_hash)
        return cls(key, hot_keys)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt rows by partition ID, which splits even exact duplicates and is safe on retries."""
        return rows.selectExpr(
            "*", f"spark_partition_id() % {self.slots} AS {_SLOT_COL}"
        )

    def join(
        self,
        salted_rows: DataFrame,
        table: DataFrame,
        how: str,
        bounded_by: DataFrame | None,
    ) -> DataFrame:
        replicated = table.selectExpr(
            "*", f"explode(sequence(0, {self.slots} - 1)) AS _salt"
        )
        replicated = replicated.selectExpr(
            "*", f"{self.key.hash} ^ _salt AS {_LOOKUP_SLOT_COL}"
        ).drop("_salt")
        size_bytes = estimate_size_bytes(table if bounded_by is None else bounded_by)
        bytes_per_partition = size_bytes // get_shuffle_partitions(table.sparkSession)
        strategy = (
            "shuffle_hash" if bytes_per_partition <= MAX_HASHED_BYTES else "merge"
        )
        return self.key.join(salted_rows, self.row_slot, replicated.hint(strategy), how)

    @property
    def row_slot(self) -> str:
        """SQL for a row's salted key hash. Rows store only the salt, as hashes do not compress."""
        return f"({self.key.hash} ^ {_SLOT_COL})"

    @property
    def slots(self) -> str:
        cases = [
            f"WHEN {self.key.hash} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)}) THEN {salt_count}"
            for salt_count, key_hashes in self.hot.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"


@lru_cache(maxsize=64)
def _get_salting_cache_entry(plan: int, key: str, pieces: int) -> list[_SaltingPlan]:
    """Return the mutable cache entry for a salting plan, empty until hot key detection has run."""
    return []
