"""Lightweight file operations on any Spark-supported file system (local, HDFS, object stores)."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Up to this many files, fetching file statuses on the driver is faster than running a Spark job.
FEW_FILES = 64


class SharedPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def stamp(self) -> str | None:
        """Return a checksum of the file names, sizes and modification times at this path or glob.

        Spark lists the files without reading their contents. Returns None if no files match.
        """
        if not self._fs.globStatus(self._path):
            return None
        files_df = self.spark.read.format("binaryFile").load(self._text)
        uris = sorted(files_df.inputFiles())
        if len(uris) > FEW_FILES:
            checksum_df = files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            )
            return f"{len(uris)}:{checksum_df.first()[0]}"
        paths = (SharedPath(self.spark, unquote(uri))._path for uri in uris)
        statuses = map(self._fs.getFileStatus, paths)
        listing = repr(
            [uris, [(file.getLen(), file.getModificationTime()) for file in statuses]]
        )
        return sha256(listing.encode()).hexdigest() if uris else None

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subdirectory."""
        folder = ManagedFolder(self.spark, f"{self._text}/{prefix}-{uuid4().hex[:12]}")
        folder.make_folder()
        return folder

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")


class ManagedFolder(SharedPath):
    """A directory created by ``new_folder`` in this run. Only these paths support deletion."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def move_to(self, target: SharedPath) -> None:
        """Move this directory to ``target`` with a single rename. The target must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not create {target}")

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
