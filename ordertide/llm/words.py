"""Vectorised word tokenisation for a batch of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

from ordertide.llm.arrays import (
    bounds_of,
    to_binary_array,
    mix64,
    ranges,
    from_binary_array,
    sum_per_row,
)

# Byte translation table that lowercases A-Z and maps word separators to 0.
_CASE_FOLD_TABLE = bytes(
    (
        byte
        if byte > 0x7F
        else ord(chr(byte).lower()) if chr(byte) in ascii_letters + digits else 0
    )
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

# np.cumprod is slow, so it computes only this many powers. The rest come from an outer product.
_POWER_STEP = 1 << 12


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word i is `data[starts[i]:ends[i]]`. Text t contains words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise an array of strings or UTF-8 bytes. Null texts produce no words."""
        raw_bytes, text_bounds = from_binary_array(texts)
        data = np.frombuffer(
            raw_bytes.tobytes().translate(_CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        is_word_byte = data != 0
        continues_word = is_word_byte & np.roll(is_word_byte, 1)
        continues_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word)
        ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word[1:]) + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, text_bounds), text_bounds[:-1]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.LargeBinaryArray:
        """Return all words as UTF-8 bytes."""
        return to_binary_array(
            self.data[self.data != 0], bounds_of(self.ends - self.starts)
        )

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def suffixes(self, size: int) -> np.ndarray:
        """Return the last `size` bytes (at most 8) of each word, packed into an integer."""
        lengths = np.minimum(self.ends - self.starts, size)
        return self._read(self.ends - lengths, lengths)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams of length `size` as integers, and their per-word offsets."""
        counts = np.maximum(self.ends - self.starts - size + 1, 0)
        return self._read(ranges(self.starts, counts), size), bounds_of(counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._read(self.starts, lengths))
        long_idx = np.flatnonzero(lengths > 8)
        hashes[long_idx] += mix64(
            mix64(self._read(self.starts[long_idx] + 8, lengths[long_idx] - 8)) + 8
        )
        long_idx = long_idx[lengths[long_idx] > 16]
        extra_chunks = (lengths[long_idx] - 9) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * ranges(2, extra_chunks)
        chunk_hashes = mix64(
            self._read(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        )
        hashes[long_idx] += sum_per_row(
            mix64(chunk_hashes + offsets.view(np.uint64)), bounds_of(extra_chunks)
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles, and their per-text offsets.

        A text with at least one word but fewer than `size` produces a single shingle.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        prefix_sums = np.zeros(len(self.starts) + size, np.uint64)
        np.cumsum(
            self.hashes() * self._powers(_HASH_BASE),
            out=prefix_sums[1 : len(self.starts) + 1],
        )
        hashes = prefix_sums[size:] - prefix_sums[:-size]
        short_idx = np.flatnonzero((self.counts < size) & (self.counts > 0))
        hashes[self.bounds[short_idx]] = (
            prefix_sums[self.bounds[short_idx + 1]]
            - prefix_sums[self.bounds[short_idx]]
        )
        hashes *= self._powers(_HASH_BASE_INVERSE)
        is_shingle_start = np.ones(len(hashes), bool)
        is_shingle_start[ranges(self.bounds[:-1] + counts, self.counts - counts)] = (
            False
        )
        return mix64(hashes[is_shingle_start]), bounds_of(counts)

    def spans(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the `spans.SPAN_TYPE` fields for word ranges, with offsets relative to each text."""
        first_word = self.bounds[text_idx]
        first_byte = self.text_starts[text_idx]
        return {
            "start_word": start,
            "end_word": end,
            "start_byte": self.starts[first_word + start] - first_byte,
            "end_byte": self.ends[first_word + end - 1] - first_byte,
        }

    def _read(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def _powers(self, base: int) -> np.ndarray:
        low_powers = np.cumprod(np.full(_POWER_STEP, base, np.uint64))
        high_powers = low_powers[-1] ** np.arange(
            len(self.starts) // _POWER_STEP + 1, dtype=np.uint64
        )
        return np.outer(high_powers, low_powers).ravel()[: len(self.starts)]
