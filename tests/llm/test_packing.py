"""Test that sequence packing is lossless and places similar documents next to each other."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer

from halfstar.llm.arrays import mix64
from halfstar.llm.hilbert import hilbert_keys
from halfstar.llm.packing import assemble_sequences, pack_documents
from halfstar.llm.queries import resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df
from tests.llm.texts import SCHEMA, make_edge_case_rows, make_documents_df, words


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def test_packed_chunks_are_contiguous_and_cover_each_token_once(spark):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    packed_df = pack_documents(make_documents_df(spark, rows), resolve_tokenizer_path())
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    global_offsets = [2048 * chunk.sequence_id + chunk.offset for chunk in chunks]
    assert global_offsets == [0, *accumulate(chunk.length for chunk in chunks[:-1])]
    assert all(0 < chunk.length <= 2048 - chunk.offset for chunk in chunks)

    restored = []
    for chunk in chunks:
        if chunk.start == 0:
            restored.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (restored[-1][0], len(restored[-1][2]))
        restored[-1][2].extend(decode_token_ids(chunk))
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    assert_same_rows(
        restored, [(row[0], len(ids), ids) for row, ids in zip(rows, encoded)]
    )


def test_packing_groups_by_topic_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(1)
    topics = [words(topic, 12) for topic in range(5)]
    rows = [(n, " ".join(rng.choices(topics[n % 5], k=200))) for n in range(200)]
    chunks = pack_documents(
        make_df(spark, rows, SCHEMA), resolve_tokenizer_path(), 512
    ).collect()
    first_chunks = sorted(
        (row.sequence_id, row.offset, row.doc_id) for row in chunks if row.start == 0
    )
    assert sum(a[2] % 5 != b[2] % 5 for a, b in pairwise(first_chunks)) < 20
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    reversed_df = make_df(spark, rows[::-1], SCHEMA)
    assert_same_rows(pack_documents(reversed_df, resolve_tokenizer_path(), 512), chunks)


def test_documents_are_sorted_by_hilbert_key_then_doc_id(spark, as_if_large):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = [" ".join(rng.choices(words(n % 7, 30), k=40 + n)) for n in range(90)] * 2
    vectors = []
    for text in texts:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1])
        bucket_freqs = np.bincount((mix64(ids) % 64).astype(int), minlength=64) / len(
            ids
        )
        vectors.append(np.rint(255 * np.sqrt(bucket_freqs)))
    variances, axes = np.linalg.eigh(np.cov(vectors, rowvar=False, bias=True))
    projected = (
        (vectors - np.mean(vectors, axis=0)) @ axes[:, :-5:-1] / np.sqrt(variances[-1])
    )
    keys = hilbert_keys((0.5 + np.arctan(projected) / np.pi) * (2**15 - 1), 15)

    packed_df = pack_documents(
        make_df(spark, enumerate(texts), SCHEMA), resolve_tokenizer_path(), 512
    )
    first_chunks = (
        packed_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    assert [row.doc_id for row in first_chunks] == np.argsort(
        keys, kind="stable"
    ).tolist()


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents_df(spark, []), resolve_tokenizer_path()).collect()
        == []
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    ids_by_position = {
        (0, 0): [5, 6, 1],
        (0, 3): [7, 8, 9, 9, 9],
        (1, 0): [9, 9, 1],
        (2, 0): [9, 1],
    }
    rows = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for position, ids in ids_by_position.items()
    ]
    schema = "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    chunks_df = make_df(spark, rows[::-1], schema)
    sequences = assemble_sequences(
        chunks_df, sequence_length=8, padding_id=70_000
    ).collect()
    expected = defaultdict(list)
    for (sequence_id, _), ids in ids_by_position.items():
        expected[sequence_id] += ids
    expected[1] += [70_000] * 5
    assert {row.sequence_id: decode_token_ids(row) for row in sequences} == expected
