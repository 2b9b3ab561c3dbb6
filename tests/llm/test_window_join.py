import random
import tracemalloc

import numpy as np
import pyarrow as pa

from ordertide.llm import arrays
from ordertide.llm.window_join import _ECHO, _MIN_HASH, _find_context_pairs

WIDTH, THRESHOLD, MIN_HASH = 10, 0.8, 1


def find_candidate_pairs(tiles: list[list[list[int]]]) -> set[tuple[int, int]]:
    """Self-join each tile's windows to find candidate pairs. Each window gets a sequential doc ID."""
    rows = []
    for doc_id, window in enumerate(window for tile in tiles for window in tile):
        source_hashes = np.array(window, np.uint32) << 2
        context = source_hashes.copy()
        context[[x in window[:n] for n, x in enumerate(window)]] |= _ECHO
        context[np.equal(window, MIN_HASH)] |= _MIN_HASH
        rows.append({"doc_id": doc_id, "context": context.tobytes(), "offers": None})
        rows.append(
            {"doc_id": doc_id, "context": None, "offers": source_hashes.tobytes()}
        )
    bounds = arrays.bounds_of([2 * len(tile) for tile in tiles])
    pair_batches = _find_context_pairs(
        pa.RecordBatch.from_pylist(rows), bounds, WIDTH, THRESHOLD
    )
    return {
        (a // 2, b // 2)
        for pair_batch in pair_batches
        for a, b in np.broadcast(*pair_batch)
    }


def is_candidate_pair(probe: list[int], source: list[int]) -> bool:
    matched_positions = [n for n, x in enumerate(probe) if x in source]
    unmatched_positions = [
        n for n, x in enumerate(probe) if x not in source and x not in probe[:n]
    ]
    return any(
        sum(a <= n <= b for n in matched_positions)
        >= 4 * sum(a <= n <= b for n in unmatched_positions)
        for a in matched_positions
        for b in matched_positions
        if b - a + 1 >= WIDTH and MIN_HASH in probe[a : b + 1]
    )


def test_tiled_candidate_pairs_match_brute_force():
    rng = random.Random(5)

    def make_variant(mutation_rate: float) -> list[int]:
        edges = [
            rng.randrange(50, 70) if rng.random() < mutation_rate else x
            for x in range(10, 22)
        ]
        return [
            *edges[rng.randrange(6) : 6],
            *range(1, 8),
            *edges[6 : rng.randrange(6, 13)],
        ]

    tile_specs = [
        (size, mutation_rate)
        for size in (1, 3, 70)
        for mutation_rate in (0.1, 0.6, 0.9)
    ]
    tiles = [
        [make_variant(mutation_rate) for _ in range(size)]
        for size, mutation_rate in tile_specs
    ]
    windows = [
        (tile_id, window) for tile_id, tile in enumerate(tiles) for window in tile
    ]
    expected = {
        (a, b)
        for a, (probe_tile, probe) in enumerate(windows)
        for b, (source_tile, source) in enumerate(windows[:a])
        if probe_tile == source_tile and is_candidate_pair(probe, source)
    }
    assert expected and find_candidate_pairs(tiles) == expected


def test_documents_sharing_a_common_line_are_not_cross_joined(monkeypatch):
    expansion_sizes = []
    original_ranges = arrays.ranges

    def ranges_spy(starts, counts):
        expansion_sizes.append(counts.sum())
        return original_ranges(starts, counts)

    monkeypatch.setattr(arrays, "ranges", ranges_spy)
    tile = [[*range(1, 8), *range(10 * n, 10 * n + 10)] for n in range(1, 1001)]
    assert find_candidate_pairs([[*tile, tile[500]]]) == {(1000, 500)}
    assert sum(expansion_sizes) < 100 * len(tile)


def test_repetitive_windows_are_paired_with_bounded_memory():
    num_sources = 400
    source_hashes = np.tile(np.array([MIN_HASH, 2], np.uint32) << 2, 90)
    context = source_hashes.copy()
    context[2:] |= _ECHO
    context[::2] |= _MIN_HASH
    rows = [
        {"doc_id": n, "context": None, "offers": source_hashes.tobytes()}
        for n in range(num_sources)
    ]
    rows.append({"doc_id": num_sources, "context": context.tobytes(), "offers": None})
    batch = pa.RecordBatch.from_pylist(rows)
    tracemalloc.start()
    try:
        pair_batches = list(
            _find_context_pairs(batch, np.array([0, len(rows)]), 46, THRESHOLD)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    pairs = sorted(
        pair for pair_batch in pair_batches for pair in zip(*pair_batch, strict=True)
    )
    assert pairs == [(num_sources, n) for n in range(num_sources)]
    assert peak_bytes < 10 << 20
