"""MinHash signatures and candidate pruning by estimated Jaccard similarity.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012).
"""

from dataclasses import dataclass
from math import comb

import numpy as np

from ordertide.llm.arrays import mix64

SIGNATURE_VALUES, VALUE_BYTES = 128, 2

# Number of signature values compared between posterior checks.
_STEP_VALUES = 32


def compute_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one signature per shingle set: the low 16 bits of each permutation's minimum hash."""
    non_empty = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_empty]
    hashes = shingles.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, SIGNATURE_VALUES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(bounds) - 1, SIGNATURE_VALUES), "<u2")
    permuted = np.empty_like(hashes)
    for column, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return signatures


def probability_at_least_threshold(
    threshold: float, matches: int, num_compared: int
) -> float:
    """Return the posterior probability that similarity >= `threshold`, under a uniform prior.

    The posterior is a beta distribution, whose upper tail equals the lower tail of a binomial.
    """
    trials = num_compared + 1
    return sum(
        comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@dataclass(frozen=True)
class Pruner:
    """The LSH band width and the minimum match count a candidate pair needs after each step."""

    band_values: int
    least_matches: tuple[int, ...]

    @classmethod
    def for_threshold(cls, threshold: float, tolerance: float) -> "Pruner":
        """Choose the widest bands and strictest cutoffs, each with error at most `tolerance`."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at most at 1")
        widths = (
            n
            for n in (4, 2)
            if (1 - threshold**n) ** (SIGNATURE_VALUES // n) <= tolerance
        )
        min_matches = tuple(
            next(
                (
                    m
                    for m in range(n)
                    if probability_at_least_threshold(threshold, m, n) >= tolerance
                ),
                n,
            )
            for n in range(_STEP_VALUES, SIGNATURE_VALUES + 1, _STEP_VALUES)
        )
        return cls(next(widths, 1), min_matches)

    def survivors(
        self,
        signatures: np.ndarray,
        band: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that first collide in `band` and may reach the threshold.

        A pair is kept only in its first matching band, so it is evaluated exactly once.
        """
        band_keys = signatures.view(f"<u{self.band_values * VALUE_BYTES}").T.copy()
        for band_index, key in enumerate(band_keys[: band.max()]):
            unseen = np.flatnonzero(
                (key[left] != key[right]) | (band[left] <= band_index)
            )
            left, right = left[unseen], right[unseen]
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            chunk = signatures[:, step * _STEP_VALUES : (step + 1) * _STEP_VALUES]
            matches += np.count_nonzero(chunk[left] == chunk[right], axis=1)
            candidates = np.flatnonzero(matches >= min_matches)
            left = left[candidates]
            right = right[candidates]
            matches = matches[candidates]
        return left, right
