"""Publish versioned output atomically, without modifying versions that are in use.

Each run writes its Parquet tables to a new numbered directory and commits by adding a manifest::

    model/
      v000000001-3f9c.../   movie_id/  user_id/  _MANIFEST.json
      v000000002-a41e.../   movie_id/                             <- uncommitted; readers ignore it

Readers use the latest version that has a manifest. Each output directory supports one writer at a
time; a job that detects a concurrent commit fails instead of superseding it.
"""

from __future__ import annotations

import json
import logging
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.runtime import map_concurrently
from halfstar.sources.paths import ManagedFolder, SharedPath

log = logging.getLogger(__name__)

MANIFEST = "_MANIFEST.json"
VERSION_NAME = re.compile(r"v([0-9]{9})-[0-9a-f]+")

# A long-running writer retains this many of its latest versions, as readers may still be using them.
MAX_RETAINED_VERSIONS = 10


@dataclass
class Version:
    """A snapshot of related tables and their metadata."""

    path: SharedPath
    schemas: dict[str, dict] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    builds_on: list[str] = field(default_factory=list)
    subfolders: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.schemas[name])
        table_dir = self.path / self.subfolders.get(name, name)
        return self.path.spark.read.schema(schema).parquet(str(table_dir)).to(schema)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        rows.write.partitionBy(*partition_by).parquet(str(self.path / name))
        self.schemas[name] = rows.schema.toNullable().jsonValue()

    def write_apart(self, rows: DataFrame, column: str, names: Sequence[str]) -> None:
        """Partition by ``column`` in one write, and register each value in ``names`` as a table."""
        rows.write.partitionBy(column).parquet(str(self.path / "rows"))
        for name in names:
            self.subfolders[name] = f"rows/{column}={name}"
            self.schemas[name] = rows.drop(column).schema.toNullable().jsonValue()
            (self.path / self.subfolders[name]).make_folder()

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        map_concurrently(
            self.path.spark, lambda name: self.write(name, tables[name]), tables
        )


class VersionedFolder:
    """A versioned output directory that exposes its latest committed version."""

    def __init__(
        self, spark: SparkSession, path: str, max_versions: int = MAX_RETAINED_VERSIONS
    ):
        self.path = SharedPath(spark, path)
        self._made: list[ManagedFolder] = []
        self._kept: deque[Version] = deque(maxlen=max_versions)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        name = self._newest_finished(self._names())
        if name is None:
            return None
        return Version(
            self.path / name, **json.loads((self.path / name / MANIFEST).read_text())
        )

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished output in {self.path}")
        return version

    @contextmanager
    def new_version(self, builds_on: Sequence[str] = ()) -> Iterator[Version]:
        """Yield an empty version and commit it if the block succeeds.

        ``builds_on`` lists earlier versions whose tables the new version depends on.
        """
        names = self._names()
        base_version_name = self._newest_finished(names)
        next_number = (
            int(VERSION_NAME.fullmatch(names[-1]).group(1)) + 1 if names else 1
        )
        version_dir = self.path.new_folder(f"v{next_number:09d}")
        version = Version(version_dir, builds_on=list(builds_on))
        yield version
        if self._newest_finished(self._names()) != base_version_name:
            raise RuntimeError(
                f"another job has written to {self.path} in the meantime"
            )
        manifest = {
            name: value for name, value in vars(version).items() if name != "path"
        }
        (version_dir / MANIFEST).create_text(json.dumps(manifest, sort_keys=True))
        self._made.append(version_dir)
        self._kept.append(version)
        self._remove_own_old_versions()

    def publish(self, tables: Mapping[str, DataFrame], **metadata: Any) -> Version:
        """Write ``tables`` and commit them as the new current version."""
        with self.new_version() as version:
            version.write_all(tables)
            version.facts.update(metadata)
        return version

    def matching(self, build_spec: Mapping[str, Any]) -> Version | None:
        """Return the current version if it was built from ``build_spec``, otherwise None."""
        version = self.latest()
        normalized_spec = json.loads(json.dumps(build_spec))
        return (
            version
            if version and version.facts.get("recipe") == normalized_spec
            else None
        )

    def made_from(
        self, build_spec: Mapping[str, Any], build: Callable[[Version], None]
    ) -> Version:
        """Return the version for ``build_spec`` (inputs and settings), rebuilding only if stale."""
        if version := self.matching(build_spec):
            log.info("%s is up to date", self.path)
            return version
        log.info("building %s", self.path)
        with self.new_version() as version:
            build(version)
            version.facts["recipe"] = build_spec
        return version

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current version does not depend on.

        Output from earlier runs is never deleted automatically; use this list for manual cleanup.
        """
        current = self.current()
        return [
            str(self.path / name)
            for name in self._names()
            if name < current.path.name and name not in current.builds_on
        ]

    def _names(self) -> list[str]:
        return [
            name for name in self.path.child_names() if VERSION_NAME.fullmatch(name)
        ]

    def _newest_finished(self, names: Sequence[str]) -> str | None:
        committed = (
            name for name in reversed(names) if (self.path / name / MANIFEST).exists()
        )
        return next(committed, None)

    def _remove_own_old_versions(self) -> None:
        retained = {
            name
            for version in self._kept
            for name in [version.path.name, *version.builds_on]
        }
        for folder in [folder for folder in self._made if folder.name not in retained]:
            folder.remove()
            self._made.remove(folder)


def write_versioned_table(rows: DataFrame, path: str, name: str) -> DataFrame:
    """Publish ``rows`` as a new version under ``path`` and return the stored table."""
    return VersionedFolder(rows.sparkSession, path).publish({name: rows}).table(name)


def read_versioned_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from the current version under ``path``."""
    return VersionedFolder(spark, path).current().table(name)
