"""Test that processing in chunks bounds task memory usage without changing the results."""

import tracemalloc
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import tokens, totals, weighted_minhash
from halfstar.llm.arrays import concat_binary_rows, mix64
from halfstar.llm.corpus import DOC_KEY
from halfstar.llm.queries import resolve_tokenizer_path


def measure_peak_memory(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("hash_bytes", [3, 8])
def test_window_aggregation_has_bounded_peak_memory(hash_bytes):
    hashes = mix64(np.arange(500_000) % 400_000)
    spec = totals.AggregationSpec(np.add, 255, hash_bytes)
    windows = SimpleNamespace(hashes=hashes, values=np.ones(len(hashes), np.int8))
    requests, request_peak = measure_peak_memory(
        lambda: totals._build_requests(windows, spec, pa.scalar(0), 5)
    )
    responses, response_peak = measure_peak_memory(
        lambda: totals._build_responses(pa.table(requests), spec)
    )
    assert max(request_peak, response_peak) < 3.8 * hashes.nbytes

    window_totals = totals._lookup_window_totals(
        hashes, concat_binary_rows(responses["values"], np.uint8), spec
    )
    expected = np.unique_all(spec.shortened(hashes))
    assert (window_totals == expected.counts[expected.inverse_indices]).all()


def test_sketching_avoids_shard_sized_intermediate_arrays(monkeypatch):
    texts = [
        " ".join(f"w{n % 1900}x{index}" for index in range(300)) for n in range(2000)
    ]
    docs = pa.table(
        dict.fromkeys(["doc_id", *DOC_KEY], np.arange(2000)) | {"text": texts}
    )
    shard = weighted_minhash.ShardShingles(
        docs, weighted_minhash.SimilarityConfig(), len(docs)
    )
    unique_hashes = np.unique_all(shard.hashes)
    doc_frequencies = unique_hashes.counts[unique_hashes.inverse_indices]
    sketches, peak = measure_peak_memory(lambda: shard.result(doc_frequencies))
    assert peak < 2 * shard.hashes.nbytes

    monkeypatch.setattr(weighted_minhash, "SHINGLES_PER_STEP", len(shard.hashes))
    assert sketches.equals(shard.result(doc_frequencies))


def test_encoder_caches_in_batches_and_evicts_oldest_entries(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 300)
    monkeypatch.setattr(tokens, "FULL_BATCH", 20)
    encoder = tokens.BatchEncoder.from_json(
        Path(resolve_tokenizer_path()).read_text("utf-8")
    )
    for start, end in [
        (0, 400),
        (0, 0),
        *((n, n + 100) for n in range(0, 900, 60)),
        (650, 700),
    ]:
        texts = [" ".join(f"w{n}" for n in range(start, end)), "", "the end"]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected
    cached_pieces = pa.Table.from_batches(encoder.memory)["piece"].to_pylist()
    assert (
        len(cached_pieces) == len(set(cached_pieces)) == 300
        and " w5" not in cached_pieces
    )
    assert max(map(len, encoder.memory)) < 150
