"""Session utilities for multi-step jobs: scratch storage and concurrent actions."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, wraps
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from halfstar.sizes import fits_broadcast
from halfstar.sources.paths import SharedPath

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Parquet options that enable delta encoding for large tables of ids and timestamps.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": "4096",
}

_step_folder: ContextVar[SharedPath | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. On a cluster that would strand data on
    single machines, so the setting is required there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when its step or the application ends."""
    return f"{_step_folder.get() or _get_application_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Use for work that writes its results elsewhere."""
    folder = _get_application_folder(spark, get_shared_folder(spark)).new_folder("step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


@lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, parent: str) -> SharedPath:
    folder = SharedPath(spark, parent).new_folder("halfstar-scratch")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet, and return a DataFrame that reads it.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy supports
    column pruning and gives the optimizer an accurate size. ``options`` are passed to the writer.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession), **options)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and compute SQL aggregates during the write, without an extra pass."""
    rows, get_metrics = observe_metrics(rows, *aggregates)
    return materialize(rows), get_metrics()


def observe_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, Callable[[], list]]:
    """Return the observed DataFrame and a function that gets its SQL aggregates after the write."""
    observation = Observation()
    metrics = {f"value{index}": expr(sql) for index, sql in enumerate(aggregates)}
    rows = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return rows, lambda: [observation.get[name] for name in metrics]


def _write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def keeping_step(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``step`` and yield a function that materializes results to survive its cleanup."""
    folder = new_scratch_path(spark)
    with step(spark):
        yield lambda rows: _write_and_reload(rows, f"{folder}/{uuid4().hex}")


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its other scratch data."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with keeping_step(input_df.sparkSession) as materialize_result:
            return materialize_result(operator(*args, **kwargs))

    return wrapper


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes loop state and deletes the previous iteration's copy."""
    parent = SharedPath(spark, new_scratch_path(spark))
    folders = []

    def materialize_state(rows: DataFrame) -> DataFrame:
        folders.append(parent.new_folder("state"))
        state = _write_and_reload(rows, str(folders[-1] / "rows"))
        if len(folders) > 1:
            folders.pop(0).remove()
        return state

    return materialize_state


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize a derived table so its size is known, unless it is small enough to broadcast.

    Size estimates ignore rows added by ``explode``, so use ``materialize`` for exploded tables.
    """
    return table if fits_broadcast(table) else materialize(table)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session tuning config. This also affects concurrent actions."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        # When blocks overlap, only the one that changed the config has the original to restore.
        if previous_value != value:
            spark.conf.set(key, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action in the block. Use when results are written out."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and step."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
