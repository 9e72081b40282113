"""Encode batches of texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfstar.functions.arrays import dictionary_encode, sizes_to_offsets
from halfstar.llm.arrays import (
    binary_rows,
    slices_by_bytes,
    concat_binary_rows,
    release_memory,
)

PIECES_PER_CALL = 256

# Capacity of the LRU cache that maps pieces to token ids. Each entry takes about 40 bytes.
REMEMBERED_PIECES = 600_000
_CACHE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.list_(pa.uint32())})

# The cache is a list of batches, newest first. The first batch grows until it reaches this size.
FULL_BATCH = 32_768


class BatchEncoder:
    """Encodes texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a visible character with a following space. For such a
    tokenizer, texts are split into pieces at those boundaries and only cache misses are encoded,
    which is several times faster. Other tokenizers encode the whole texts.

    Encoders built with the same ``cache`` list share it. Caching never affects the result.
    """

    def __init__(
        self, tokenizer: Tokenizer, token_sizes: np.ndarray | None, cache: list
    ):
        self.tokenizer = tokenizer
        self.token_sizes = token_sizes
        self.memory = cache

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "BatchEncoder":
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if not _is_plain_byte_level(json.loads(tokenizer_json)):
            return cls(tokenizer, None, [])
        vocabulary = tokenizer.get_vocab()
        token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return cls(
            tokenizer, token_sizes, [pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        if self.token_sizes is None:
            return self._each(texts.to_pylist())
        unique_pieces, indices, text_offsets = _deduplicate_pieces(texts)
        release_memory()
        is_boundary = np.zeros(len(unique_pieces), bool)
        is_nonempty = np.diff(text_offsets) > 0
        is_boundary[indices[text_offsets[:-1][is_nonempty]]] = True
        is_boundary[indices[text_offsets[1:][is_nonempty] - 1]] = True
        encoded = self._recall_or_encode(unique_pieces, is_boundary).take(indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _recall_or_encode(
        self, pieces: pa.Array, is_boundary: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only the cache misses.

        ``is_boundary`` marks the pieces that start or end a text.
        """
        cached = pa.Table.from_batches(self.memory)
        piece_idx = pc.index_in(cached["piece"], value_set=pieces)
        hits = piece_idx.drop_null().to_numpy()
        is_miss = np.ones(len(pieces), bool)
        is_miss[hits] = False
        interior_misses = np.flatnonzero(is_miss & ~is_boundary)
        boundary_misses = np.flatnonzero(is_miss & is_boundary)
        new_ids = self._encode_pieces(
            pieces.take(interior_misses), pieces.take(boundary_misses)
        )
        ids = pa.concat_arrays(
            [*cached["ids"].filter(piece_idx.is_valid()).chunks, new_ids]
        )
        ids = ids.take(
            np.argsort(np.concatenate([hits, interior_misses, boundary_misses]))
        )
        del cached
        self._remember(
            pa.record_batch([pieces, ids], _CACHE_SCHEMA),
            piece_idx.is_null().combine_chunks(),
        )
        return ids

    def _remember(self, new_batch: pa.RecordBatch, is_unused: pa.BooleanArray) -> None:
        """Prepend ``new_batch`` to the cache, keeping older ``is_unused`` entries while they fit.

        To limit peak memory, only one batch is duplicated at a time.
        """
        older_batches = []
        capacity = max(REMEMBERED_PIECES - len(new_batch), 0)
        self.memory.insert(0, new_batch[:REMEMBERED_PIECES])
        while len(self.memory) > 1:
            batch = self.memory.pop(1)
            retained = batch.filter(is_unused[: len(batch)])[:capacity]
            is_unused = is_unused[len(batch) :]
            capacity -= len(retained)
            if len(retained):
                older_batches.append(retained)
        if older_batches and len(older_batches[0]) < FULL_BATCH:
            self.memory[0] = pa.concat_batches([new_batch, older_batches.pop(0)])
        self.memory.extend(older_batches)

    def _encode_pieces(self, interior: pa.Array, boundary: pa.Array) -> pa.ListArray:
        """Return the token ids of the interior pieces, followed by those of the boundary pieces.

        Interior pieces start and end at split points, so many can be joined and encoded at once.
        """
        batch_offsets = np.append(
            np.arange(0, len(interior), PIECES_PER_CALL), len(interior)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(batch_offsets, interior), "")
        ids, _ = self._each(joined.to_pylist() + boundary.to_pylist())
        piece_starts = sizes_to_offsets(
            pc.binary_length(pa.concat_arrays([interior, boundary])).to_numpy()
        )
        token_starts = sizes_to_offsets(self.token_sizes[ids])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, piece_starts), ids
        )

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), sizes_to_offsets(
            list(map(len, ids))
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens match the input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_plain = all(
        re.fullmatch("[!-~]+", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        added_tokens_are_plain
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
    )


def _deduplicate_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pieces, each piece's index among them, and per-text piece offsets."""
    piece_chunks, piece_counts = zip(
        *(
            _split_at_spaces(texts[rows])
            for rows in list(slices_by_bytes(texts)) or [slice(0)]
        )
    )
    unique_pieces, indices = dictionary_encode(pa.chunked_array(piece_chunks))
    return unique_pieces, indices, sizes_to_offsets(np.concatenate(piece_counts))


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is known to follow a visible character.

    Returns the pieces and the number of pieces per text.
    """
    data = concat_binary_rows(texts.cast(pa.binary()), np.uint8)
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    after_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_visible |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)  # two-byte UTF-8 letter
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[2:-1] = (data[2:] == 0x20) & after_visible
    is_split_point[text_starts] = True
    piece_starts = np.flatnonzero(is_split_point)
    piece_counts = np.diff(np.searchsorted(piece_starts, text_starts))
    return binary_rows(data, piece_starts).view(pa.string()), piece_counts
