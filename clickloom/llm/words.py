"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of bytes other than ASCII whitespace, so UTF-8 can be processed without decoding.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from clickloom.llm.arrays import (
    ArrowColumn,
    reduce_windows,
    sizes_to_offsets,
    ranges,
    unpack,
)

# SplitMix64 multipliers (Steele, Lea and Flood, 2014).
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 24


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as a byte buffer, each word's start and end position, and per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, translation_table: bytes | None = None) -> "Words":
        """Tokenize each text after applying an optional `bytes.translate` table. Null texts have no words."""
        data, text_offsets = unpack(texts)
        if translation_table:
            data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Short words use a vectorized path, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = combine(
            sizes.view(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"),
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = combine(hashes[pending], chunks)
            pending = pending[remaining > 8]
        for word_idx in pending.tolist():
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of every n-gram within a text, and per-text n-gram offsets."""
        counts = np.maximum(self.counts() - n + 1, 0)
        return ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each (left, right) pair."""
    mixed = left * _GOLDEN + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, ignoring text boundaries."""
    return reduce_windows(hashes, n, combine)
