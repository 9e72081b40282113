"""NumPy and Arrow helpers for the functions that run on batches of texts."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from halfstar.functions.arrays import slices_by_size, sizes_to_offsets, run_offsets

# Word-level arrays use about 20x the memory of their text, so batches are sliced to this size.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
ROW_BYTES = 64

# The three constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in the sorted ``known`` array; return the matching indices in both arrays."""
    mask = np.uint64((1 << (16 * len(known)).bit_length()) - 1)
    prefilter = np.zeros(int(mask) + 1, dtype=bool)
    prefilter[known & mask] = True
    candidate_indices = np.flatnonzero(prefilter[(values & mask).view(np.int64)])
    known_indices = np.searchsorted(known[:-1], values[candidate_indices])
    is_match = known[known_indices] == values[candidate_indices]
    return candidate_indices[is_match], known_indices[is_match]


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at the given offsets into an Arrow binary column."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_rows(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Concatenate a binary column into a flat array; the inverse of ``binary_rows``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def slices_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a column, each within ``max_bytes`` excluding its last value."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a partition's rows in order, in tables within ``max_bytes`` excluding the last row."""

    def iter_block_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            block_ids = offsets[:-1] // max_bytes
            bytes_seen = offsets[-1]
            for start, end in pairwise(run_offsets(block_ids)):
                yield block_ids[start], batch[start:end]

    for _, chunks in groupby(iter_block_chunks(), itemgetter(0)):
        yield pa.Table.from_batches(chunk for _, chunk in chunks)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks. Arrow and NumPy each retain freed memory and cannot
    reuse the other's, so without this the peak usage of unrelated tasks accumulates.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices bounded by the first column's byte size."""

    def apply(*columns: pa.Array) -> pa.Array:
        release_memory()
        slices = slices_by_bytes(columns[0], max_bytes)
        result = pa.concat_arrays(
            [func(*(col[row_slice] for col in columns)) for row_slice in slices]
        )
        # The worker may be idle for a long time after this batch.
        release_memory()
        return result

    return arrow_udf(apply, return_type)
