import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ordertide.llm import jaccard_join as joining
from ordertide.llm.jaccard_join import drop_near_duplicates, jaccard_join
from ordertide.llm.minhash import (
    Pruner,
    probability_at_least_threshold,
    compute_signatures,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, make_dataframe


def generate_near_duplicates(
    seed: int, num_docs: int, num_words: int, edit_limit: int
) -> list[str]:
    rng = random.Random(seed)
    base = generate_text(seed, num_words)
    return [
        replace_words(base, rng.sample(range(num_words), n % edit_limit), n)
        for n in range(num_docs)
    ]


def generate_similarity_chain(num_docs: int) -> list[str]:
    """Return shuffled sliding windows over one text, each similar only to nearby windows."""
    words = generate_text("drift", 100 + 6 * num_docs).split()
    rng = random.Random(1)
    return [
        " ".join(words[6 * n : 6 * n + 100])
        for n in rng.sample(range(num_docs), num_docs)
    ]


TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *generate_near_duplicates(1, 150, 120, 6),
    *generate_near_duplicates(2, 3, 60_000, 900),
    *generate_similarity_chain(40),
    *(generate_text(n, 30) for n in range(10, 60)),
    "One two three",
    "one, two: THREE",
    "a b c d e f g h",
    "a b c d e f g h i",
]


def compute_expected_links(threshold: float) -> dict[tuple[int, int], float]:
    words = map(words_of, TEXTS)
    shingles = [
        {tuple(x[i : i + 5]) for i in range(max(len(x) - 4, 1)) if x} for x in words
    ]
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
    }
    scores = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("threshold", "tile_documents"), [(0.8, 16), (0.5, 256)])
def test_pairs_and_classes_match_brute_force(
    spark, monkeypatch, threshold, tile_documents
):
    monkeypatch.setattr(joining, "TILE_DOCUMENTS", tile_documents)
    joined = jaccard_join(
        with_conflicting_columns(create_docs_df(spark, TEXTS)), threshold
    )
    links = compute_expected_links(threshold)
    assert links[len(TEXTS) - 2, len(TEXTS) - 1] == 0.8

    classes, degrees = list(range(len(TEXTS))), Counter(
        doc_id for pair in links for doc_id in pair
    )
    for pair in links:
        min_root, max_root = sorted(classes[doc_id] for doc_id in pair)
        classes = [min_root if root == max_root else root for root in classes]
    assert to_multiset(joined.classes()) == to_multiset(
        (n, root, degrees[n]) for n, root in enumerate(classes)
    )
    duplicate_ids = {b for (_, b), score in links.items() if score == 1}
    assert to_multiset(joined.pairs()) == to_multiset(
        (*x, links[x]) for x in links if duplicate_ids.isdisjoint(x)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_class(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (2, replace_words(text, [50])),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(make_dataframe(spark, rows, DOCS_SCHEMA))
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.filter("doc_id IN (2, 4, 5)")
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_posterior_uses_uniform_prior():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    upper_tail = density[grid > 0.8].sum() / density.sum()
    assert probability_at_least_threshold(0.8, 20, 32) == pytest.approx(upper_tail)


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 3000, 3000), (50, 0, 3)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    shingles = np.random.default_rng(0).integers(0, 2**64, (3000, 2, 90), np.uint64)
    shingles[:, 1, :shared] = shingles[:, 0, :shared]
    signatures = compute_signatures(shingles.ravel(), np.arange(6001) * 90)
    left = np.arange(0, 6000, 2)
    candidates, _ = Pruner.for_threshold(0.8, 1e-6).survivors(
        signatures, np.zeros(6000, int), left, left + 1
    )
    assert least <= len(candidates) <= most
    assert (signatures[left] == signatures[left + 1]).mean() == pytest.approx(
        shared / (180 - shared), 0.01
    )
