"""Vectorized tokenization of text batches, with 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.arrays import sizes_to_offsets, expand_group_indices
from halfstar.llm.arrays import GOLDEN_RATIO_64, mix64

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` begins with word ``offsets[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ) -> TokenizedTexts:
        """Tokenize texts on the separator bytes, without normalization."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b" ".join([b"", *encoded, b" " * 8])
        in_word = data.translate(bytes(code not in separators for code in range(256)))
        boundaries = np.flatnonzero(np.diff(np.frombuffer(in_word, bool))) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @classmethod
    def folded(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Lowercase texts and tokenize them on non-alphanumeric ASCII characters."""
        return cls.split(pc.utf8_lower(texts), NOT_ALPHANUMERIC)

    @classmethod
    def spelled(cls, words: pa.Array) -> TokenizedTexts:
        """Wrap the values of a binary array without nulls as the words of a single text."""
        _, offsets, data = words.buffers()
        boundaries = np.frombuffer(offsets, np.int32)[words.offset :][
            : len(words) + 1
        ].astype(np.int64)
        return cls(
            data.to_pybytes() + bytes(8),
            boundaries[:-1],
            boundaries[1:],
            np.array([0, len(words)]),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``stem_length`` bytes."""
        sizes = (
            self.sizes if stem_length is None else np.minimum(self.sizes, stem_length)
        )
        hashes = mix64(self._eight_bytes(self.starts, sizes)) + sizes.view(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        long_word_idx, chunk_idx = expand_group_indices((sizes[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = self._eight_bytes(
            self.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
        )
        np.add.at(hashes, word_idx, mix64(chunks ^ mix64(byte_offsets)))
        return hashes

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(boundaries) - 1, 2)).cast(
            pa.binary()
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that lies within one text."""
        end_text_idx = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)

    def _eight_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] << (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete sliding window of ``size`` consecutive words."""
    length = 1
    while length < size:
        shift = min(length, size - length)
        hashes = mix64(hashes[:-shift] * GOLDEN_RATIO_64 + hashes[shift:])
        length += shift
    return hashes
