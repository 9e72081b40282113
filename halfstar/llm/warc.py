"""Write web pages as WARC files, and compute digests of the stored bytes of WARC records."""

import gzip
import re
import zlib
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import make_text_udf
from halfstar.llm.files import CHUNK_BYTES, BufferedRangeReader, list_files, open_file
from halfstar.runtime import get_shuffle_partitions
from halfstar.sources.paths import SharedPath

RECORD_END = "\r\n\r\n"

# A task reads the records that start in its byte range. Records over PART_BYTES are hashed in parts.
RANGE_BYTES = 64 << 20
PART_BYTES = 1 << 20

# Maximum number of bytes read from a record's header.
HEADER_BYTES = 1 << 20

# Signatures of an uncompressed record and of the fixed header of a gzip member (RFC 1952).
_RECORD_START = re.compile(rb"WARC/[01]\.\d\d?\r\n")
_MEMBER_START = re.compile(
    rb"\x1f\x8b\x08[\x00-\x1f].{4}[\x00\x02\x04][\x00-\x13\xff]", re.DOTALL
)
_BLANK_LINE = re.compile(RECORD_END.encode())
_HEADER_FIELD = re.compile(
    rb"(?i)\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)"
)

_PARTS_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("folder", "file")),
        *((name, pa.int64()) for name in ("offset", "length")),
        *((name, pa.string()) for name in ("digest", "record_id", "target_uri")),
        ("record_end", pa.int64()),
    ]
)

# A WARC 1.1 resource record. Placeholders: id, date, URL, content length and content.
_RECORD_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %d\r\n"
    "\r\n"
    "%s\r\n\r\n"
)


def warc_record(captured_at: str = "1970-01-01T00:00:00Z") -> Column:
    """Build a binary WARC record from a row's ``page_id, url, html``.

    Null HTML becomes empty, a null URL becomes ``about:blank``, and line breaks in URLs are
    removed. The record id is derived from all three columns, so duplicate rows give equal records.
    """
    html = expr("coalesce(string(html), '')")
    url = regexp_replace(expr("coalesce(string(url), 'about:blank')"), r"[\r\n]", "")
    digest = md5(expr("concat_ws(' ', string(page_id), url, string(xxhash64(html)))"))
    uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    record = format_string(
        _RECORD_TEMPLATE, uuid, lit(captured_at), url, octet_length(html), html
    )
    return record.cast("binary")


def gzip_member(record: Column) -> Column:
    """Compress a record as its own gzip member, so readers can seek to it. The last byte is zero."""

    def compress_record(content: bytes) -> bytes:
        compressed = gzip.compress(content, compresslevel=6, mtime=0)
        # A member ends with the high byte of its size, so from 16 MB up an empty one must follow.
        return (
            compressed
            if compressed[-1] == 0
            else compressed + gzip.compress(b"", mtime=0)
        )

    def compress_batch(records: pa.Array) -> pa.Array:
        return pa.array(map(compress_record, records.to_pylist()), pa.binary())

    return make_text_udf(compress_batch, "BINARY")(record)


def write_warc(
    records: DataFrame,
    folder: str,
    sort_cols: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
    members: bool = False,
) -> None:
    """Write the ``record`` column to a new folder, with one file per partition and subfolder.

    The column must hold ``warc_record`` values, or ``gzip_member`` values if ``members`` is set.
    """
    # The text writer appends a separator to every row, so strip the trailing bytes and use them as it.
    line_sep = "\0" if members else RECORD_END
    trimmed_record = expr(
        f"string(substring(record, 1, length(record) - {len(line_sep)}))"
    )
    sorted_df = records.sortWithinPartitions(*partition_cols, *sort_cols, "record")
    sorted_df.select(*partition_cols, trimmed_record).write.partitionBy(
        *partition_cols
    ).text(folder, lineSep=line_sep)


def record_digests(
    spark: SparkSession, folders: Sequence[str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split all files under the folders into parts and hash them, covering every byte exactly once.

    A file is split at every record or gzip member signature, regardless of its name, so corruption
    affects nothing past the next signature. It is also split at the end of each valid record, and
    every ``PART_BYTES`` in between. The split points do not depend on ``range_bytes``. A span with
    no signature, such as a single-member gzip file, is streamed through one task.

    Returns:
        ``folder`` (its index in ``folders``), ``file, offset, length, digest``, the ``record_id``
        and ``target_uri`` if present in the header, and ``record_end``. The latter is null unless
        the part belongs to a valid record: a member with a correct checksum, or an uncompressed
        record that matches its declared length. Signatures inside page content also cause a split.
    """
    uris = [SharedPath(spark, folder).uri() for folder in folders]
    indexed_folders = spark.range(1).select(
        posexplode(lit(uris)).alias("number", "folder")
    )
    ranges = list_files(indexed_folders).selectExpr(
        "folder", "file", f"explode(sequence(0, size, {range_bytes})) AS start"
    )

    def hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder, name, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_file(folder, name) as file:
                parts = _iter_parts(
                    BufferedRangeReader(file), start, start + range_bytes
                )
                for rows in batched(((folder, name, *part) for part in parts), 4096):
                    yield pa.record_batch(list(zip(*rows)), _PARTS_SCHEMA)

    repartitioned = ranges.repartition(get_shuffle_partitions(spark), *ranges.columns)
    parts = repartitioned.mapInArrow(hash_ranges, from_arrow_schema(_PARTS_SCHEMA))
    parts = parts.join(broadcast(indexed_folders), "folder")
    return parts.withColumn("folder", col("number")).drop("number")


def _iter_parts(data: BufferedRangeReader, start: int, end: int) -> Iterator[tuple]:
    """Yield the parts from the first signature in a byte range up to the first one after it."""
    end = min(end, data.size)
    signatures = (_MEMBER_START, _RECORD_START)
    offset = data.find(signatures, start, end) if start else 0
    while offset < end:
        next_offset = data.find(signatures, offset + 1, data.size)
        parse = (
            _parse_gzip_member
            if data.read(offset, 1) == b"\x1f"
            else _parse_plain_record
        )
        fields, record_end = parse(data, offset)
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        split_offset = min(record_end or next_offset, next_offset)
        yield from (
            (*part, *identifiers, record_end)
            for part in _iter_digests(data, offset, split_offset)
        )
        yield from (
            (*part, None, None, None)
            for part in _iter_digests(data, split_offset, next_offset)
        )
        offset = next_offset


def _iter_digests(
    data: BufferedRangeReader, start: int, end: int
) -> Iterator[tuple[int, int, str]]:
    for offset in range(start, end, PART_BYTES):
        part = data.read(offset, min(PART_BYTES, end - offset))
        yield offset, len(part), sha256(part).hexdigest()


def _parse_plain_record(
    data: BufferedRangeReader, start: int
) -> tuple[dict[str, str], int | None]:
    """Return the header fields of the record at ``start`` and its end offset (None if invalid)."""
    head = data.read(start, HEADER_BYTES)
    fields, header_size = _parse_header(head)
    content_length = fields.get("content-length", "")
    if not (_RECORD_START.match(head) and re.fullmatch("[0-9]{1,18}", content_length)):
        return fields, None
    content_end = start + header_size + int(content_length)
    is_terminated = _BLANK_LINE.match(data.read(content_end, len(RECORD_END)))
    return fields, content_end + len(RECORD_END) if is_terminated else None


def _parse_gzip_member(
    data: BufferedRangeReader, start: int, step: int = CHUNK_BYTES
) -> tuple[dict[str, str], int | None]:
    """Return the WARC header fields of the member at ``start`` and its end offset (None if invalid)."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    head = b""
    offset = start
    try:
        while not decompressor.eof and (chunk := data.read(offset, step)):
            head += decompressor.decompress(chunk)[: HEADER_BYTES - len(head)]
            offset += len(chunk)
    except zlib.error:
        # A failed chunk gives no output, so retry the first one byte by byte to recover the header.
        return (
            _parse_gzip_member(data, start, 1)
            if offset == start and step > 1
            else (_parse_header(head)[0], None)
        )
    return _parse_header(head)[0], (
        offset - len(decompressor.unused_data) if decompressor.eof else None
    )


def _parse_header(record: bytes | memoryview) -> tuple[dict[str, str], int]:
    """Return the relevant header fields, keyed by lowercase name, and the header size in bytes."""
    blank_line = _BLANK_LINE.search(record)
    size = blank_line.end() if blank_line else len(record)
    fields = _HEADER_FIELD.findall(bytes(record[:size]))
    values = {
        name.decode().lower(): value.decode(errors="replace") for name, value in fields
    }
    return values, size
