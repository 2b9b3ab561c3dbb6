import random
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pytest

from ordertide.llm import arrays, stretches

WIDTH = 8


def reference_stretches(
    target: list[int], source: list[int], threshold: float
) -> Iterator[tuple]:
    def jaccard(target_set: set[int], window: list[int]) -> float:
        shared_positions = [n for n, x in enumerate(window) if x in target_set]
        source_set = set(window[shared_positions[0] : shared_positions[-1] + 1])
        return len(target_set & source_set) / len(target_set | source_set)

    def split_into_spans(positions: list[int]) -> Iterator[tuple]:
        if not positions or (size := positions[-1] + 1 - positions[0]) < WIDTH:
            return
        target_set = set(target[positions[0] : positions[-1] + 1])
        windows = [
            source[start : start + size]
            for start in range(max(len(source) - size, 0) + 1)
        ]
        best_window = max(
            windows, key=lambda window: sum(x in target_set for x in window)
        )
        if (
            score := max(jaccard(target_set, source), jaccard(target_set, best_window))
        ) >= threshold:
            yield positions[0], positions[-1] + 1, score
        elif len(positions) < size:
            gaps = [b - a for a, b in pairwise(positions)]
            split_points = [n + 1 for n, gap in enumerate(gaps) if gap == max(gaps)]
            yield from split_into_spans(
                positions[: split_points[len(split_points) // 2]]
            )
            yield from split_into_spans(
                positions[split_points[len(split_points) // 2] :]
            )

    return split_into_spans([n for n, x in enumerate(target) if x in source])


def make_shingles(rows: list[list[int]]) -> stretches.Shingles:
    values = np.array([x for row in rows for x in row], np.uint64)
    return arrays.mix64(values), arrays.bounds_of([len(row) for row in rows])


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_batched_spans_match_set_based_reference(threshold, monkeypatch):
    monkeypatch.setattr(stretches, "_STEP_SHINGLES", 500)
    rng = random.Random(1)

    def make_variant(base: list[int]) -> list[int]:
        split_point = rng.randrange(len(base) + 1)
        mutation_rate = rng.choice([0, 0.05, 0.3])
        spliced = (
            base[:split_point]
            + base[rng.choice([split_point, rng.randrange(len(base) + 1)]) :]
        )
        return [
            rng.randrange(2000) if rng.random() < mutation_rate else x for x in spliced
        ]

    bases = [
        rng.choices(range(vocab_size), k=size)
        for vocab_size in (3, 25, 1000)
        for size in range(90)
    ]
    targets, sources = ([make_variant(base) for base in bases] for _ in range(2))
    expected = [
        (row, *span)
        for row, pair in enumerate(zip(targets, sources, strict=True))
        for span in reference_stretches(*pair, threshold)
    ]
    actual = stretches.find_similar_spans(
        make_shingles(targets), make_shingles(sources), WIDTH, threshold
    )
    assert expected and sorted(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_argsort_hashes_handles_differences_in_low_bits(size):
    rng = np.random.default_rng(0)
    high, low = rng.integers(0, 9, (2, size), np.uint64)
    for hashes in (arrays.mix64(high), arrays.mix64(high) + low):
        assert (
            arrays.argsort_hashes(hashes).tolist()
            == np.argsort(hashes, kind="stable").tolist()
        )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 3000])
def test_duplicate_hashes_map_to_first_occurrence(size):
    high, low = np.random.default_rng(0).integers(0, 30, (2, size), np.uint64)
    for hashes in (arrays.mix64(high), arrays.mix64(high) + low, low):
        values = hashes.tolist()
        assert arrays.first_occurrence_indices(hashes).tolist() == [
            values.index(x) for x in values
        ]


def test_spans_with_substitutions_are_scored_without_full_comparison(monkeypatch):
    monkeypatch.delattr(stretches._Pairs, "similarity")
    source = list(range(60))
    target = [-x % 1000 if x in (9, 10, 11, 12, 30, 41, 42, 43) else x for x in source]
    actual = stretches.find_similar_spans(
        make_shingles([target]), make_shingles([source]), WIDTH, 0.8
    )
    assert sorted(zip(*actual[1:], strict=True)) == list(
        reference_stretches(target, source, 0.8)
    )
