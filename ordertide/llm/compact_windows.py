"""Compact windows over shingled text, and a similarity bound for pruning candidate passages.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

from typing import NamedTuple

import numpy as np

from ordertide.llm.arrays import (
    bounds_of,
    covered,
    finalize_mix64,
    mix64,
    iter_partial_mix64,
    ranges,
    find_true_runs,
)

_LOW_HALF = np.uint64(2**32 - 1)
_HIGH_HALF = np.uint64(2**64 - 2**32)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_ROUNDING_TOLERANCE = 1e-3


class Windows(NamedTuple):
    """Compact windows: all spans of `text` starting from `first` to `last` have min-hash `key`."""

    key: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    shingles: np.ndarray, bounds: np.ndarray, width: int, hashes: int
) -> Windows:
    """Group all spans of `width` shingles by min-hash, for each of `hashes` hash functions.

    The groups are the nodes of a text's Cartesian tree: the minimum hash in a range is the min-hash
    of every span containing it, and the ranges to its left and right are its children. Only
    ranges of at least `width` are visited, about two for every `width` shingles.
    """
    salts = _generate_salts(hashes)
    num_shingles = len(shingles)
    num_texts = len(bounds) - 1
    positions = ranges(0, np.diff(bounds)).view(np.uint64)
    # Build the trees for all hash functions at once, giving each function its own index range.
    indices, ranks = [], []
    for hash_idx, hashed in enumerate(iter_partial_mix64(shingles, salts)):
        candidates = _find_candidate_minima((hashed >> 48).astype(np.uint16), width)
        indices.append(candidates + hash_idx * num_shingles)
        # Break ties by hashed position, or repeated text would produce unbalanced trees.
        tie_breaks = positions[candidates] * _HASH_MULTIPLIER & _LOW_HALF
        ranks.append(finalize_mix64(hashed[candidates]) & _HIGH_HALF | tie_breaks)
    indices = np.concatenate(indices)
    ranks = np.append(np.concatenate(ranks), _HIGH_HALF)
    rank_indices = np.empty(hashes * num_shingles, np.min_scalar_type(-len(ranks) - 1))
    rank_indices[indices] = np.arange(len(indices))
    tree_offsets = (np.arange(hashes)[:, None] * num_shingles + bounds[:-1]).ravel()
    tree_ids, right = np.arange(len(tree_offsets)), np.tile(np.diff(bounds), hashes)
    left, nodes = np.zeros_like(right), []
    low, high = indices.searchsorted(tree_offsets), indices.searchsorted(
        tree_offsets + right
    )
    while len(tree_ids):
        wide_enough = np.flatnonzero(right - left >= width)
        tree_ids, left, right, low, high = (
            arr[wide_enough] for arr in (tree_ids, left, right, low, high)
        )
        min_ranks = np.minimum.reduceat(ranks, _interleave(low, high))[::2]
        pivot = (min_ranks * _HASH_MULTIPLIER_INVERSE & _LOW_HALF).view(np.int64)
        first = np.maximum(left, pivot - width + 1)
        last = np.minimum(pivot, right - width)
        nodes.append((tree_ids, pivot, first, last))
        rank_idx = rank_indices[tree_offsets[tree_ids] + pivot].astype(np.int64)
        left, right = _interleave(left, pivot + 1), _interleave(pivot, right)
        low, high = _interleave(low, rank_idx + 1), _interleave(rank_idx, high)
        tree_ids = _interleave(tree_ids, tree_ids)
    tree_ids, pivot, first, last = map(np.concatenate, zip(*nodes, strict=True))
    hash_idx, text_idx = np.divmod(tree_ids, num_texts)
    return Windows(
        mix64(mix64(shingles[bounds[text_idx] + pivot] ^ salts[hash_idx])),
        text_idx,
        first,
        last,
    )


def compute_window_keys(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """Return a row per shingle with its window key under each function, were it the min-hash."""
    return mix64(mix64(shingles[:, None] ^ _generate_salts(hashes)))


def similarity_candidate_mask(
    is_match: np.ndarray,
    is_repeat: np.ndarray,
    bounds: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Flag matched shingles in spans that could be similar to a source containing every match.

    A span lies within one row, has at least `width` shingles, and starts and ends with a match.
    An `is_repeat` shingle may duplicate another in the same span, so it never counts as a mismatch.
    """
    # Extending a span with more matches only raises its similarity, so score whole runs of matches.
    starts, ends = find_true_runs(is_match, bounds)
    cum_matches = bounds_of(ends - starts)
    cum_mismatches = (
        starts
        - cum_matches[:-1]
        - np.flatnonzero(is_repeat & ~is_match).searchsorted(starts)
    )
    # Add a per-row cost offset large enough that no span crosses a row boundary.
    costs = (
        threshold * cum_mismatches
        + bounds.searchsorted(starts, "right") * np.diff(bounds).max()
    )
    suffix_max = np.maximum.accumulate(
        ((1 - threshold) * cum_matches[1:] - costs)[::-1]
    )[::-1]
    min_scores = (1 - threshold) * cum_matches[:-1] - costs - _ROUNDING_TOLERANCE
    last_run = np.searchsorted(-suffix_max, -min_scores, "right") - 1
    wide_enough = np.flatnonzero(ends[last_run] - starts >= width)
    mask = is_match.copy()
    mask[is_match] = np.repeat(
        covered(wide_enough, last_run[wide_enough] + 1, len(starts)), ends - starts
    )
    return mask


def _find_candidate_minima(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the indices with the minimum rank in some range of `width` values, including ties."""
    if len(ranks) < width:
        return np.zeros(0, np.int64)
    minima = np.zeros(len(ranks) + width - 1, ranks.dtype)
    minima[width - 1 : len(ranks)] = _sliding_reduce(np.minimum, ranks, width)
    return np.flatnonzero(ranks == _sliding_reduce(np.maximum, minima, width))


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute a sliding minimum or maximum over `width` values by doubling the range length."""
    length = 1
    while step := min(length, width - length):
        values = reducer(values[:-step], values[step:])
        length = length + step
    return values


def _generate_salts(hashes: int) -> np.ndarray:
    return mix64(np.arange(1, hashes + 1, dtype=np.uint64))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    result = np.empty(2 * len(even), even.dtype)
    result[::2], result[1::2] = even, odd
    return result
