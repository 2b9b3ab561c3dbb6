"""An FM-index over a sequence of symbols, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is laid out level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from ordertide.llm.arrays import bounds_of, run_bounds

# Suffix array sampling interval in text positions. Locating a match takes fewer steps than this.
SAMPLE_STEP = 16

# Number of phrases searched per batch, chosen so that their row ranges stay in the CPU cache.
_PHRASE_BATCH_SIZE = 8192


class FMIndex:
    """FM-index over `symbols`, which must be dense positive integers terminated by a single 0."""

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._first_rows = bounds_of(np.bincount(symbols))
        self._preceding = _WaveletTree(symbols[suffix_array - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase.

        Phrase i is `symbols[ends[i] - lengths[i] : ends[i]]` and must be non-empty. Negative
        symbols never match.
        """
        rows = self._first_rows.take(symbols[ends - 1] + [[0], [1]], mode="clip")
        pending = np.flatnonzero((rows[0] < rows[1]) & (lengths > 1))
        for start in range(0, len(pending), _PHRASE_BATCH_SIZE):
            active = pending[start : start + _PHRASE_BATCH_SIZE]
            depth = 1
            while len(active):
                depth += 1
                symbol = symbols[ends[active] - depth]
                low, high = self._preceding.rank(symbol, rows.take(active, axis=1)) * (
                    symbol >= 0
                )
                rows[:, active] = low, high
                active = active[(low < high) & (lengths[active] > depth)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.follow(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        group_bounds = run_bounds(keys[sort_order])
        group_sizes = np.diff(group_bounds)
        rank[suffixes] = np.repeat(tied[group_bounds[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        prefix_length = 2 * prefix_length
    return suffix_array


class _RankBitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = bounds_of(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, where all zeros precede all ones."""
        ones = self.rank(positions)
        return np.where(is_set, self.zeros + ones, positions - ones)


class _WaveletTree:
    """Wavelet tree that splits on the least significant bit first, so leaves are in symbol order."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols in the sequence plus the equal symbols before each position."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols & (1 << level) != 0)
        return positions

    def follow(self, positions: np.ndarray) -> np.ndarray:
        """Return the `rank` of the symbol at each position (the LF mapping)."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.at(positions))
        return positions
