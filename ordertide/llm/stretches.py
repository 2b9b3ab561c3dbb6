"""Exact verification of candidate passages, vectorised over a block of excerpt pairs."""

from dataclasses import dataclass

import numpy as np

from ordertide.llm import arrays
from ordertide.llm.batches import split_into_blocks

# Number of shingles compared per chunk.
_STEP_SHINGLES = 1 << 18

Shingles = tuple[np.ndarray, np.ndarray]


def find_similar_spans(
    own: Shingles, source: Shingles, width: int, threshold: float
) -> list[np.ndarray]:
    """Return the row, start, end and similarity of spans in `own` that nearly match their `source`.

    A span has at least `width` shingles, and starts and ends with a shared shingle. A span below
    `threshold` is split at its widest gap, using the middle one if several are tied.
    """
    pairs = _Pairs.of(own, source)
    offsets = own[1] + len(source[0])
    is_shared = pairs.first[offsets[0] :] < offsets[0]
    starts, ends = (
        edge + offsets[0] for edge in arrays.find_true_runs(is_shared, own[1])
    )
    gaps = starts[1:] - ends[:-1]
    run_bounds = starts.searchsorted(offsets)
    row = np.flatnonzero(np.diff(run_bounds))
    low, high, results = (
        run_bounds[row],
        run_bounds[row + 1] - 1,
        [(row[:0], row[:0], row[:0], np.zeros(0))],
    )
    quick_scores = _QuickScores.of(
        pairs, starts, ends, arrays.get_row_indices(run_bounds)
    )
    while len(long_enough := np.flatnonzero(ends[high] - starts[low] >= width)):
        row, low, high = row[long_enough], low[long_enough], high[long_enough]
        start, end = starts[low], ends[high]
        score = quick_scores.similarity(low, high, end - start, threshold)
        unscored = np.flatnonzero(np.isnan(score))
        for chunk in split_into_blocks(
            (end - start + np.diff(source[1])[row])[unscored], _STEP_SHINGLES
        ):
            idx = unscored[chunk]
            score[idx] = pairs.similarity(row[idx], start[idx], end[idx], threshold)
        span_columns = (row, start - offsets[row], end - offsets[row], score)
        results.append([column[score >= threshold] for column in span_columns])
        row, low, high = (
            column[(score < threshold) & (low < high)] for column in (row, low, high)
        )
        split_at = _find_widest_gaps(gaps, low, high)
        row, low, high = (
            np.tile(row, 2),
            np.append(low, split_at + 1),
            np.append(split_at, high),
        )
    return [np.concatenate(parts) for parts in zip(*results, strict=True)]


@dataclass(frozen=True)
class _Pairs:
    """Shingle occurrence index over all source excerpts, followed by all query excerpts.

    `source_bounds` delimits the sources. For each position, `first` and `previous` give the first
    and the previous occurrence of the same shingle within its excerpt pair.
    """

    first: np.ndarray
    previous: np.ndarray
    source_bounds: np.ndarray

    @classmethod
    def of(cls, own: Shingles, source: Shingles) -> "_Pairs":
        keys = np.append(arrays.salt_by_row(*source), arrays.salt_by_row(*own))
        first = arrays.first_occurrence_indices(keys)
        previous = np.where(first == np.arange(len(keys)), -1, first).astype(np.int32)
        # The previous occurrence can differ from the first only if a shingle occurs 3+ times.
        frequent = np.flatnonzero((np.bincount(first) > 2).take(first))
        frequent = frequent[arrays.argsort_hashes(keys[frequent])]
        repeats = np.flatnonzero(np.diff(first[frequent]) == 0)
        previous[frequent[repeats + 1]] = frequent[repeats]
        return cls(first, previous, source[1])

    def similarity(
        self, row: np.ndarray, start: np.ndarray, end: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return each span's Jaccard similarity to the source range covering all shared shingles.

        The equal-length source range with the most shared shingles is used instead if it scores
        higher. A span that shares too little with the whole source to reach `threshold` scores 0.
        """
        positions, bounds = self._distinct(start, end)
        matches = self.first[positions]
        is_shared = matches < self.source_bounds[-1]
        n_distinct, n_shared = np.diff(bounds), arrays.sum_per_row(is_shared, bounds)
        is_candidate = n_shared / n_distinct >= threshold
        matches = matches[is_shared & np.repeat(is_candidate, n_distinct)]
        row, n_distinct, n_shared, size = (
            x[is_candidate] for x in (row, n_distinct, n_shared, end - start)
        )
        # Mark each span's shared shingles in a separate copy of its source, offset by `shift`.
        source_start = self.source_bounds[row]
        lengths = np.diff(self.source_bounds)[row]
        copy_bounds = arrays.bounds_of(lengths)
        shift, shared = copy_bounds[:-1] - source_start, np.zeros(copy_bounds[-1], bool)
        shared[matches + np.repeat(shift, n_shared)] = True
        shared = shared[
            self.first[arrays.ranges(source_start, lengths)] + np.repeat(shift, lengths)
        ]
        shared_idx = np.flatnonzero(shared)

        def trim_to_shared(
            low: np.ndarray, high: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return (
                shared_idx[shared_idx.searchsorted(low)],
                shared_idx[shared_idx.searchsorted(high) - 1] + 1,
            )

        def jaccard(
            subset: np.ndarray | slice, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            source_idx, offsets = self._distinct(
                low - shift[subset], high - shift[subset]
            )
            overlap = arrays.sum_per_row(
                shared[source_idx + np.repeat(shift[subset], np.diff(offsets))], offsets
            )
            return overlap / (n_distinct[subset] + np.diff(offsets) - overlap)

        low, high = trim_to_shared(copy_bounds[:-1], copy_bounds[1:])
        best = jaccard(slice(None), low, high)
        if len(longer := np.flatnonzero(high - low > size)):
            prefix_sums = arrays.bounds_of(shared)
            n_windows = (lengths - size + 1)[longer]
            starts = arrays.ranges(copy_bounds[longer], n_windows)
            counts = (
                prefix_sums[starts + np.repeat(size[longer], n_windows)]
                - prefix_sums[starts]
            )
            low = starts[arrays.argmin_per_row(-counts, arrays.bounds_of(n_windows))]
            best[longer] = np.maximum(
                best[longer], jaccard(longer, *trim_to_shared(low, low + size[longer]))
            )
        scores = np.zeros(len(is_candidate))
        scores[is_candidate] = best
        return scores

    def _distinct(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first position of each distinct shingle per range, and the per-range bounds."""
        positions = arrays.ranges(start, end - start)
        distinct = np.flatnonzero(
            self.previous[positions] < np.repeat(start.astype(np.int32), end - start)
        )
        return positions[distinct], distinct.searchsorted(arrays.bounds_of(end - start))


@dataclass(frozen=True)
class _QuickScores:
    """Statistics on runs of shared shingles, used to score most spans without scanning them.

    `held`, `missed` and `tangled` are prefix sums. They count, respectively, a run's shingles, the
    distinct shingles in the gap after it, and the runs that repeat a shingle or whose source does.
    """

    held: np.ndarray
    missed: np.ndarray
    tangled: np.ndarray
    first_match: np.ndarray
    last_match: np.ndarray

    @classmethod
    def of(
        cls, pairs: _Pairs, starts: np.ndarray, ends: np.ndarray, row: np.ndarray
    ) -> "_QuickScores":
        query_start = pairs.source_bounds[-1]
        edges = np.stack([starts, ends], 1).ravel()
        repeats = (
            query_start + np.flatnonzero(pairs.previous[query_start:] >= query_start)
        ).searchsorted(edges)
        source_repeats = np.flatnonzero(pairs.previous[:query_start] >= 0).searchsorted(
            pairs.source_bounds
        )
        has_repeats = (np.diff(repeats)[::2] > 0) | (np.diff(source_repeats)[row] > 0)
        prefix_sums = map(
            arrays.bounds_of,
            (ends - starts, np.diff(edges - repeats)[1::2], has_repeats),
        )
        matches = (
            _reduce_ranges(ufunc, pairs.first, starts, ends)
            for ufunc in (np.minimum, np.maximum)
        )
        return cls(*prefix_sums, *matches)

    def similarity(
        self, low: np.ndarray, high: np.ndarray, size: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return `_Pairs.similarity` for runs `low` to `high`, or NaN if a full scan is needed."""
        n_shared = self.held[high + 1] - self.held[low]
        first = _reduce_ranges(np.minimum, self.first_match, low, high + 1)
        source_size = (
            _reduce_ranges(np.maximum, self.last_match, low, high + 1) + 1 - first
        )
        query_size = n_shared + self.missed[high] - self.missed[low]
        can_score = (
            (self.tangled[high + 1] == self.tangled[low])
            & (query_size == size)
            & (source_size <= size)
        )
        score = np.divide(
            n_shared,
            size + source_size - n_shared,
            np.full(len(low), np.nan),
            where=can_score,
        )
        return np.where(n_shared / query_size >= threshold, score, 0)


def _reduce_ranges(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Reduce `values` over each range with `ufunc`. Ranges must be non-empty and disjoint."""
    order = np.argsort(starts)
    result = np.empty(len(starts), values.dtype)
    edges = np.stack([starts, ends], 1)[order].ravel()
    result[order] = ufunc.reduceat(values, edges[edges < len(values)])[::2]
    return result


def _find_widest_gaps(
    gaps: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    positions = arrays.ranges(low, high - low)
    bounds = arrays.bounds_of(high - low)
    max_gaps = np.maximum.reduceat(gaps[positions], bounds[:-1])
    widest = np.flatnonzero(gaps[positions] == np.repeat(max_gaps, high - low))
    tie_bounds = widest.searchsorted(bounds)
    return positions[widest[tie_bounds[:-1] + np.diff(tie_bounds) // 2]]
