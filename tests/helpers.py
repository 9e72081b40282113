"""Helpers for building test DataFrames and comparing results."""

import math
import subprocess
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.tables import RATING_SCHEMA

# Disable automatic broadcasts so that every join runs as it would with a large lookup table.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark config per dataset. The edge-case dataset uses a large UTC offset and no broadcast joins.
DATA_SETTINGS = {
    "sample": {},
    "awkward": {**NO_BROADCAST, "spark.sql.session.timeZone": "Pacific/Kiritimati"},
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RATING_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates floating-point noise."""
    tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_cols = {
        i for row in tuples for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for i, value in enumerate(row) if i not in float_cols]
        rounded = [
            -math.inf if row[i] is None else round(row[i], 6)
            for i in sorted(float_cols)
        ]
        return exact, rounded

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats within tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def executed_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size of each shuffle file currently on disk for a local session."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_remaining_shuffle_bytes(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run ``job`` and return the number of shuffle bytes it leaves on disk."""
    before = get_shuffle_file_sizes(spark)
    job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in before
    )


def measure_shuffle_write_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle bytes it writes."""

    def get_total_shuffle_write() -> int:
        sc = spark._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_write()
    job()
    return get_total_shuffle_write() - before


def assert_cleans_up_shuffles(spark: SparkSession, job: Callable[[], object]) -> None:
    """Assert that ``job`` leaves less than half of its shuffle bytes on disk.

    Only shuffles that back cached tables are expected to remain.
    """
    remaining = []
    written = measure_shuffle_write_bytes(
        spark, lambda: remaining.append(measure_remaining_shuffle_bytes(spark, job))
    )
    assert remaining[0] < written / 2, f"{remaining[0]} of {written} bytes are left"


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas with nullable dtypes, so 64-bit ids stay exact despite nulls."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="numpy_nullable")


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def assert_self_contained(task_code) -> None:
    """Assert that task code can be unpickled in a process that cannot import this library."""
    script = "import pickle, sys; sys.modules['halfstar'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task_code), check=True
    )
