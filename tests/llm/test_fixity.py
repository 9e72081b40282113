"""Test that WARC files round-trip and audits pinpoint corruption. All corruption is synthetic."""

import gzip
import hashlib
import random
import re
from itertools import accumulate
from pathlib import Path

import pytest

from halfstar.llm.fixity import (
    audit_replicas,
    build_merkle_levels,
    find_mismatched_leaves,
)
from halfstar.llm.warc import (
    PART_BYTES,
    gzip_member,
    record_digests,
    warc_record,
    write_warc,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.texts import make_documents_df, make_prose


def make_record(record_id: int, body: bytes | None = None) -> bytes:
    body = body or make_prose(record_id, 30).encode() + bytes([0xFF, 0, 0xC3])
    header = f"WARC/1.0\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORDS = [make_record(record_id) for record_id in range(40)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
INTACT_ARCHIVE = b"".join(RECORDS)

GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]
MEMBER_OFFSETS = [0, *accumulate(map(len, GZIP_MEMBERS))]
GZIP_ARCHIVE = b"".join(GZIP_MEMBERS)


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_replicas(root: Path, **files_by_replica: dict[str, bytes]) -> dict[str, str]:
    for replica, files in files_by_replica.items():
        for name, data in files.items():
            (root / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (root / replica / name).write_bytes(data)
    return {replica: str(root / replica) for replica in files_by_replica}


@pytest.mark.parametrize("members", [False, True])
def test_warc_records_round_trip_with_correct_offsets(spark, tmp_path, members):
    pages = [
        (n, f"https://example.com/{n}", f"<p>{make_prose(n, 50)}\r\n\r\n</p>")
        for n in range(9)
    ]
    pages += [
        (None, None, None),
        (9, "https://example.com/\r\n9", make_prose(9, 9000)),
        pages[0],
    ]
    pages_df = make_documents_df(
        spark, pages, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(1)
    output_dir = tmp_path / "an archive"
    record_col = gzip_member(warc_record()) if members else warc_record()
    write_warc(
        pages_df.withColumn("record", record_col),
        str(output_dir),
        ["page_id"],
        members=members,
    )

    (file,) = output_dir.glob("part-*")
    data, bodies = file.read_bytes(), []
    parts = (
        record_digests(spark, [str(output_dir)], range_bytes=1001)
        .orderBy("offset")
        .collect()
    )
    end_offsets = [part.record_end for part in parts]
    assert [*(part.offset for part in parts), len(data)] == [0, *end_offsets]
    for part in parts:
        stored_bytes = data[part.offset : part.offset + part.length]
        record_bytes = gzip.decompress(stored_bytes) if members else stored_bytes
        header_bytes, _, rest = record_bytes.partition(b"\r\n\r\n")
        headers = dict(re.findall(r"(\S+): ([^\r]*)", header_bytes.decode()))
        assert (part.file, part.digest) == (
            file.name,
            hashlib.sha256(stored_bytes).hexdigest(),
        )
        assert part.record_id == headers["WARC-Record-ID"]
        assert part.target_uri == headers["WARC-Target-URI"]
        assert rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        bodies.append(rest[:-4].decode())
    assert sorted(bodies) == sorted(html or "" for *_, html in pages)


def test_audit_locates_each_corruption_type(spark, tmp_path, either_join):
    corrupted = {
        "intact.warc": INTACT_ARCHIVE,
        "sub/flipped.warc": flip_bit(
            flip_bit(INTACT_ARCHIVE, OFFSETS[4] - 5), OFFSETS[30] + 90
        ),
        "shortened.warc": INTACT_ARCHIVE[: OFFSETS[37] + 90]
        + INTACT_ARCHIVE[OFFSETS[37] + 91 :],
        "truncated.warc": INTACT_ARCHIVE[: OFFSETS[39]],
        "repeats.warc": RECORDS[0] * 2,
    }
    intact = dict.fromkeys(corrupted, INTACT_ARCHIVE) | {
        "repeats.warc": RECORDS[0] * 3,
        "lost": RECORDS[0],
    }
    findings_df = audit_replicas(
        spark,
        write_replicas(tmp_path, a=intact, b=corrupted, c=intact),
        leaf_bytes=1000,
    )
    changed = [
        ("sub/flipped.warc", 3),
        ("sub/flipped.warc", 30),
        ("shortened.warc", 37),
    ]
    assert_same_rows(
        findings_df.selectExpr(
            "file", "offset", "int(record_id)", "concat_ws('', held_by)", "problem"
        ),
        [
            *(
                (file, OFFSETS[n], n, replicas, "differs")
                for file, n in changed
                for replicas in ("ac", "b")
            ),
            *(("shortened.warc", OFFSETS[n], n, "ac", "shifted") for n in (38, 39)),
            *(("shortened.warc", OFFSETS[n] - 1, n, "b", "shifted") for n in (38, 39)),
            ("truncated.warc", OFFSETS[39], 39, "ac", "differs"),
            ("repeats.warc", 2 * OFFSETS[1], 0, "ac", "differs"),
            ("lost", 0, 0, "ac", "differs"),
        ],
    )


def corrupt_randomly(data: bytes, rng: random.Random) -> bytes:
    for _ in range(rng.randint(1, 3)):
        start = rng.randrange(len(data))
        size = rng.choice([1, 5, 700])
        noise = rng.randbytes(size)
        rest = data[start + size :]
        suffixes = [
            flip_bit(data, start)[start:],
            noise + rest,
            noise + data[start:],
            rest,
            b"x",
        ]
        data = data[:start] + rng.choices(suffixes, [6, 3, 1, 1, 1])[0]
    return data


def test_audit_covers_all_differing_bytes_without_false_positives(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    archives = {
        "warc": INTACT_ARCHIVE,
        "warc.gz": GZIP_ARCHIVE,
        "whole.gz": gzip.compress(INTACT_ARCHIVE, mtime=0),
    }
    intact = {
        f"{n}/{n}.{ext}": data for n in range(20) for ext, data in archives.items()
    }
    files = {
        "a": intact,
        "b": {name: corrupt_randomly(intact[name], rng) for name in intact},
    }
    findings = audit_replicas(
        spark, write_replicas(tmp_path, **files), 1000, range_bytes=777
    ).collect()

    reported_offsets = {(replica, name): set() for replica in files for name in intact}
    for row in findings:
        (replica,), span = row.held_by, slice(row.offset, row.offset + row.length)
        assert hashlib.sha256(files[replica][row.file][span]).hexdigest() == row.digest
        assert (
            files["a"][row.file][span] != files["b"][row.file][span] or not row.readable
        )
        assert row.readable or replica == "b"
        reported_offsets[replica, row.file].update(range(span.start, span.stop))
    for (replica, name), offsets in reported_offsets.items():
        content, other_content = (
            files[replica][name],
            files["b" if replica == "a" else "a"][name],
        )
        assert {
            n
            for n in range(len(content))
            if content[n : n + 1] != other_content[n : n + 1]
        } <= offsets


def test_bit_flip_at_any_offset_flags_only_the_affected_record(spark, tmp_path):
    intact, corrupted, expected = {}, {}, []
    for file_format, records in {"plain": RECORDS, "packed": GZIP_MEMBERS}.items():
        start, size = len(records[0]), len(records[1])
        for offset in range(start, start + size):
            name = f"{file_format}{offset}"
            intact[name] = b"".join(records[:3])
            corrupted[name] = flip_bit(intact[name], offset)
            expected += [(name, start, size, [replica]) for replica in "ab"]
    findings_df = audit_replicas(spark, write_replicas(tmp_path, a=intact, b=corrupted))
    assert_same_rows(
        findings_df.select("file", "offset", "length", "held_by"), expected
    )


def test_audit_handles_shared_corruption_and_special_file_names(spark, tmp_path):
    corrupted = flip_bit(GZIP_ARCHIVE, MEMBER_OFFSETS[6] - 6)
    noise = random.Random(2).randbytes(5000)
    files_a = {
        "x.warc.gz": corrupted,
        "y.warc.gz": flip_bit(GZIP_MEMBERS[0], 0),
        "_a %20/.b": INTACT_ARCHIVE,
    }
    files_b = {
        "x.warc.gz": flip_bit(corrupted, MEMBER_OFFSETS[31] - 6),
        "y.warc.gz": noise,
    }
    files_b |= {"_a %20/.b": INTACT_ARCHIVE[: OFFSETS[38]], ".x.warc.gz.crc": b"crc"}
    findings_df = audit_replicas(spark, write_replicas(tmp_path, a=files_a, b=files_b))
    assert_same_rows(
        findings_df.selectExpr(
            "file", "int(record_id)", "concat_ws('', held_by)", "readable", "problem"
        ),
        [
            ("x.warc.gz", 5, "ab", False, "unreadable"),
            ("x.warc.gz", 30, "a", True, "differs"),
            ("x.warc.gz", 30, "b", False, "differs"),
            *(("y.warc.gz", None, replica, False, "differs") for replica in "ab"),
            *(("_a %20/.b", record_id, "a", True, "differs") for record_id in (38, 39)),
        ],
    )


def test_audit_ignores_embedded_records_and_locates_corrupt_part_of_large_record(
    spark, tmp_path
):
    outer_record = make_record(
        1, b"WARC/1.0\r\nfake " + INTACT_ARCHIVE + GZIP_ARCHIVE + b" the end"
    )
    large_record = gzip.compress(
        make_record(2, random.Random(3).randbytes(3 * PART_BYTES).hex().encode()), 1
    )
    intact = {
        "quotes": outer_record * 2,
        "unpacked": gzip.compress(outer_record, 0) * 2,
        "long": large_record,
    }
    replica_dirs = write_replicas(
        tmp_path,
        a=intact,
        b=intact | {"long": flip_bit(large_record, 2 * PART_BYTES + 9)},
    )
    assert_same_rows(
        audit_replicas(spark, replica_dirs, range_bytes=5000).select(
            "file", "offset", "record_id"
        ),
        [("long", 2 * PART_BYTES, "2")] * 2,
    )


def test_empty_replicas_produce_no_findings(spark, tmp_path):
    assert (
        audit_replicas(
            spark, write_replicas(tmp_path, a={"x": b""}, b={"x": b""})
        ).collect()
        == []
    )


def test_merkle_traversal_skips_matching_subtrees(spark):
    rows = [
        (
            replica,
            "file",
            offset,
            "bad" if (replica, offset) == ("b", 70_000) else "good",
        )
        for replica in "ab"
        for offset in range(0, 100_000, 100)
    ]
    records_df = make_df(
        spark, rows, "replica STRING, file STRING, offset BIGINT, digest STRING"
    )
    leaves_df, *upper_levels = build_merkle_levels(records_df, leaf_bytes=1)
    all_mismatched_df = leaves_df.selectExpr(
        "replica", "file", "node", "replica AS digest"
    )
    assert_same_rows(
        find_mismatched_leaves([leaves_df, *upper_levels], 2), [("file", 70_000)]
    )
    siblings = [("file", 69_900), ("file", 70_000)]
    assert_same_rows(
        find_mismatched_leaves([all_mismatched_df, *upper_levels], 2), siblings
    )
