"""SimHash fingerprints of word windows, and an index for exact Hamming radius search."""

import numpy as np

from halfstar.functions.arrays import run_offsets, expand_group_indices
from halfstar.llm.arrays import find

# Each fingerprint is split into blocks and indexed once per block.
BLOCK_BITS = 16
BLOCKS = 64 // BLOCK_BITS

PROBES_PER_STEP = 1 << 20


def window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the SimHash (bitwise majority of the word hashes) of each ``length``-word window.

    ``starts`` must be in ascending order.
    """
    window_idx, word_offset = expand_group_indices(
        np.minimum(np.diff(starts, append=len(hashes)), length)
    )
    word_idx = starts[window_idx] + word_offset
    bit_counts = np.zeros((len(word_idx) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(hashes[word_idx].view(np.uint8)).reshape(-1, 64),
        axis=0,
        out=bit_counts[1:],
    )
    start_idx = np.searchsorted(word_idx, starts)
    return np.packbits(
        2 * (bit_counts[start_idx + length] - bit_counts[start_idx]) > length
    ).view(np.uint64)


def build_hamming_index(fingerprints: np.ndarray, radius: int) -> dict:
    """Index fingerprints by each of their blocks, using multi-index hashing (Norouzi et al., 2012).

    If two fingerprints differ in at most ``radius`` bits, at least one of their blocks differs in
    at most ``radius // BLOCKS`` bits. A query therefore finds every match by probing each of its
    blocks with up to that many bits flipped.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    keys = _block_keys(fingerprints).ravel()
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    flip_masks = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
    return {
        "fingerprints": fingerprints,
        "radius": radius,
        "flips": flip_masks[np.bitwise_count(flip_masks) <= radius // BLOCKS],
        "keys": keys[order[offsets[:-1]]],
        "offsets": offsets,
        "members": order // BLOCKS,
    }


def search_within_radius(index: dict, queries: np.ndarray) -> np.ndarray:
    """Return distinct ``(query index, fingerprint index, distance)`` rows within the radius."""
    n_probes = BLOCKS * len(index["flips"])
    offsets = index["offsets"]
    batch_size = PROBES_PER_STEP // n_probes
    matches = [np.empty((0, 3), np.int64)]
    for start in range(0, len(queries), batch_size):
        probes = (
            _block_keys(queries[start : start + batch_size])[:, :, None]
            ^ index["flips"]
        )
        probe_idx, key_idx = find(probes.ravel(), index["keys"])
        hit_idx, bucket_pos = expand_group_indices(
            offsets[key_idx + 1] - offsets[key_idx]
        )
        query_idx = start + probe_idx[hit_idx] // n_probes
        candidate_idx = index["members"][offsets[key_idx[hit_idx]] + bucket_pos]
        distance = np.bitwise_count(
            queries[query_idx] ^ index["fingerprints"][candidate_idx]
        )
        matches.append(
            np.column_stack([query_idx, candidate_idx, distance])[
                distance <= index["radius"]
            ]
        )
    return np.unique(np.concatenate(matches), axis=0)


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of keys per fingerprint: each block's bits, prefixed with the block id."""
    block_ids = np.arange(BLOCKS, dtype=np.uint64)
    block_values = (
        fingerprints[:, None] >> BLOCK_BITS * block_ids & (1 << BLOCK_BITS) - 1
    )
    return block_ids << BLOCK_BITS | block_values
