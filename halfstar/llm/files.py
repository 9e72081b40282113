"""List files and read raw byte ranges on the executors.

Spark's built-in readers decompress files and skip names that start with ``_`` or ``.``. Neither is
acceptable in an audit, so this module uses Arrow's filesystems: local mounts, HDFS, S3, GCS and
Azure.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from posixpath import relpath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from halfstar.runtime import get_shuffle_partitions

# Bytes fetched from storage per read, and bytes per chunk returned to the caller.
READ_BYTES = 4 << 20
CHUNK_BYTES = 16 << 10

# Upper bound on the match length of any search pattern.
_MAX_PATTERN_BYTES = 64

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_LISTING_SCHEMA = "folder STRING, file STRING, size BIGINT"


def list_files(folders: DataFrame) -> DataFrame:
    """Recursively list the files under the URIs in ``folder`` as ``folder, file, size``.

    ``file`` is the path relative to ``folder``. Only Hadoop checksum files are excluded: a
    ``.name.crc`` in the same directory as a file ``name``.
    """
    roots = folders.selectExpr(
        "folder", "'' AS file", "bigint(NULL) AS size"
    ).distinct()
    top_level = roots.mapInArrow(
        partial(_expand_folders, recursive=False), _LISTING_SCHEMA
    )
    repartitioned = top_level.repartition(
        get_shuffle_partitions(folders.sparkSession), "folder", "file"
    )
    return repartitioned.mapInArrow(
        partial(_expand_folders, recursive=True), _LISTING_SCHEMA
    )


def open_file(folder: str, file: str) -> pa.NativeFile:
    """Open a file returned by ``list_files`` for random-access reading."""
    filesystem, path = _resolve_path(folder, file)
    return filesystem.open_input_file(path)


class BufferedRangeReader:
    """Reads arbitrary byte ranges of an open file through a single buffer."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.buffered_at, self.buffer = 0, memoryview(b"")

    def read(self, start: int, size: int = CHUNK_BYTES) -> memoryview:
        """Read ``size`` bytes from offset ``start``; return fewer or none at end of file."""
        start, end = min(start, self.size), min(start + size, self.size)
        if start < self.buffered_at or end > self.buffered_at + len(self.buffer):
            self.buffered_at = start
            self.buffer = memoryview(self.file.read_at(max(size, READ_BYTES), start))
        return self.buffer[start - self.buffered_at : end - self.buffered_at]

    def find(self, patterns: Sequence[re.Pattern], start: int, end: int) -> int:
        """Return the first offset in the range where any short pattern matches, else ``end``."""
        for offset in range(start, end, CHUNK_BYTES):
            chunk = self.read(offset, CHUNK_BYTES + _MAX_PATTERN_BYTES)
            first_match = CHUNK_BYTES
            for pattern in patterns:
                if match := pattern.search(chunk, 0, first_match + _MAX_PATTERN_BYTES):
                    first_match = min(first_match, match.start())
            if first_match < CHUNK_BYTES:
                return min(offset + first_match, end)
        return end


def _resolve_path(folder: str, file: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}:{rest}/{quote(file)}"
    return fs.FileSystem.from_uri(uri.rstrip("/"))


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry (marked by a null size) with its contents."""
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for entry in batch.filter(batch["size"].is_null()).to_pylist():
            _, root = _resolve_path(entry["folder"], "")
            filesystem, path = _resolve_path(entry["folder"], entry["file"])
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, recursive=recursive)
            )
            checksum_paths = {
                re.sub(r"[^/]+\Z", r".\g<0>.crc", info.path) for info in file_infos
            }
            entries = [
                {**entry, "file": relpath(info.path, root), "size": info.size}
                for info in file_infos
                if info.path not in checksum_paths and (info.is_file or not recursive)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)
