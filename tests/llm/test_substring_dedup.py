import random
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle

from ordertide.llm import crowds, substring_dedup
from ordertide.llm.arrays import mix64
from ordertide.llm.compact_windows import build_compact_windows
from ordertide.llm.excerpts import with_excerpts
from ordertide.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def embed_passage(seed: object, passage: str) -> str:
    """Embed `passage` at word offset 30 in filler text generated from `seed`."""
    return f"{generate_text((seed, 'before'), 30)} {passage} {generate_text((seed, 'after'), 40)}"


@pytest.mark.parametrize("alphabet", [1, 4, 10_000])
def test_compact_windows_group_every_span_by_minhash(alphabet):
    shingles = np.random.default_rng(0).integers(0, alphabet, 700, np.uint64)
    bounds = np.array([0, 0, 9, 19, 300, 700])
    width = 10
    windows = build_compact_windows(shingles, bounds, width, hashes=1)
    actual = [
        (doc_index, start, key)
        for key, doc_index, a, b in zip(*windows)
        for start in range(a, b + 1)
    ]
    hashed = mix64(shingles ^ mix64(np.ones(1, np.uint64)))
    assert sorted(actual) == [
        (doc_index, start, mix64(values[start : start + width].min(keepdims=True))[0])
        for doc_index, values in enumerate(np.split(hashed, bounds[1:-1]))
        for start in range(len(values) - width + 1)
    ]
    assert len(windows.key) < 3 * len(shingles) / width


def test_removes_later_duplicate_passages_and_preserves_other_text(spark):
    frequent, min_passage, too_short, original = (
        generate_text(seed, n) for seed, n in enumerate((80, 50, 49, 200))
    )
    long_text = generate_text("long", 150_000)
    periodic_text = "la di " * 3000
    self_repeat = generate_text("inner", 70)
    words = original.split()
    shifted = " ".join([*words[:40], "put", "in", *words[40:85], *words[86:130]])
    embedded_copies = [embed_passage(("hot", n), frequent) for n in range(300)]
    # Two copies happen to be followed by the same word, which extends their shared passage.
    next_words = [text.split()[110] for text in embedded_copies]
    ends = [110 + (word in next_words[:n]) for n, word in enumerate(next_words)]
    cases = [
        *((text, []) for text in EDGE_CASE_TEXTS * 2),
        (
            embed_passage(
                1, f"{frequent} é {min_passage} , x {too_short} y {original}"
            ),
            [],
        ),
        (long_text, []),
        (periodic_text, []),
        (f"{self_repeat} {self_repeat}", []),
        *((text, [(30, end)]) for text, end in zip(embedded_copies, ends, strict=True)),
        (embed_passage(2, min_passage.upper().replace(" ", ",\n")), [(30, 80)]),
        (embed_passage(3, too_short), []),
        (embed_passage(4, replace_words(original, [45, 90, 135, 180])), [(30, 230)]),
        (embed_passage(5, shifted), [(30, 161)]),
        (embed_passage(6, replace_words(original, range(5, 200, 12))), []),
        (embed_passage(7, f"{original} {frequent}"), [(30, 310)]),
        (f"é {long_text}", [(1, 150_001)]),
        (periodic_text, [(0, 6000)]),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, [text for text, _ in cases]))
    actual = collect_by_doc_id(remove_repeated_passages(docs))
    for doc_id, (text, expected) in enumerate(cases):
        row, removed_positions = actual[doc_id], {
            position for span in expected for position in range(*span)
        }
        assert [span[:2] for span in row.removed_spans] == expected, doc_id
        assert words_of(row.text) == [
            x for n, x in enumerate(words_of(text)) if n not in removed_positions
        ]
        assert (row.removed_words, bool(row.source_ids), row.key) == (
            len(removed_positions),
            bool(removed_positions),
            "mine",
        )
        assert removed_positions or row.text == text


def test_finds_exact_duplicates_despite_earlier_partial_copies(spark):
    texts = []
    for n in range(30):
        words = generate_text(n, 51).split()
        parts = (words[:47], words[4:], words, words)
        texts += [embed_passage((n, k), " ".join(part)) for k, part in enumerate(parts)]
    actual = find_repeated_passages(create_docs_df(spark, texts)).collect()
    assert {(row.doc_id, row.source_id) for row in actual} == {
        (n + 1, n) for n in range(2, 120, 4)
    }


def test_near_duplicates_match_brute_force_despite_earlier_partial_copies(spark):
    texts = []
    for n in range(30):
        passage = generate_text(n, 51)
        fragments = [" ".join(passage.split()[:47]), " ".join(passage.split()[4:])]
        parts = (
            *fragments * (50 if n < 3 else 1),
            passage,
            replace_words(passage, [25], n),
        )
        texts += [embed_passage((n, k), part) for k, part in enumerate(parts)]
    expected, earlier_docs = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        windows = [set(shingles[i : i + 46]) for i in range(len(shingles) - 45)]
        # A matching span must start and end with shared shingles.
        for source_id, (source_shingles, source_windows) in enumerate(earlier_docs):
            if not source_shingles.isdisjoint(shingles):
                candidates = [
                    x
                    for i, x in enumerate(windows)
                    if {*shingles[i : i + 46 : 45]} <= source_shingles
                ]
                if any(
                    len(a & b) >= 0.8 * len(a | b)
                    for a in candidates
                    for b in source_windows
                ):
                    expected.add((doc_id, source_id))
        earlier_docs.append((set(shingles), windows))
    actual = find_repeated_passages(create_docs_df(spark, texts)).collect()
    assert len(expected) == 30
    assert {(row.doc_id, row.source_id) for row in actual} == expected
    assert {(row.span[:2], row.similarity) for row in actual} == {((30, 81), 42 / 52)}


def test_identical_copies_of_later_candidate_source_are_compared_once(
    spark, monkeypatch
):
    compared_source_ids = []

    def spy_with_excerpts(rows, docs, **kwargs):
        compared_source_ids.extend(
            row.source_id for row in rows.filter("doc_id = 32").collect()
        )
        return with_excerpts(rows, docs, **kwargs)

    monkeypatch.setattr(substring_dedup, "with_excerpts", spy_with_excerpts)
    monkeypatch.setattr("ordertide.llm.window_join.TILE_WINDOWS", 8)
    passage = generate_text(0, 51)
    words = passage.split()
    parts = (
        " ".join(words[:47]),
        " ".join(words[4:]),
        passage,
        replace_words(passage, [25]),
    )
    prefix_copy, suffix_copy, full_copy, near_duplicate = (
        embed_passage((0, n), part) for n, part in enumerate(parts)
    )
    passages_df = find_repeated_passages(
        create_docs_df(
            spark, [prefix_copy, suffix_copy, *[full_copy] * 30, near_duplicate]
        )
    )
    near_duplicate_rows = passages_df.filter("doc_id = 32").collect()
    assert [(row.source_id, row.span[:2]) for row in near_duplicate_rows] == [
        (2, (30, 81))
    ]
    assert [source_id for source_id in compared_source_ids if source_id >= 2] == [2]


def test_duplicate_with_omitted_section_is_fully_removed(spark):
    texts = []
    for n in range(20):
        prefix, section, suffix = (generate_text((n, part), 100) for part in range(3))
        line = generate_text((n, "line"), 8)
        texts += [
            f"{prefix} {line} {section} {line} {suffix}",
            f"{prefix} {line} {suffix}",
        ]
    actual = collect_by_doc_id(remove_repeated_passages(create_docs_df(spark, texts)))
    assert sum(row.removed_words for row in actual.values()) == 20 * 208
    assert all(
        (actual[n].text, actual[n].source_ids) == ("", [n - 1]) for n in range(1, 40, 2)
    )


def test_inserted_or_deleted_clause_does_not_split_passage(spark):
    texts = []
    for n in range(30):
        words = generate_text((n, "passage"), 90).split()
        pair = [words, [*words[:45], generate_text((n, "clause"), 7), *words[45:]]]
        texts += [embed_passage((n, k), " ".join(pair[(n + k) % 2])) for k in range(2)]
    actual = find_repeated_passages(create_docs_df(spark, texts)).collect()
    assert {(row.doc_id, row.span[:2], row.similarity) for row in actual} == {
        (2 * n + 1, (30, 120 if n % 2 else 127), 82 / 97) for n in range(30)
    }


def test_variants_share_no_fifty_word_span_after_deduplication(spark):
    rng = random.Random(2)
    base = generate_text("base", 600)
    texts = [replace_words(base, rng.sample(range(600), 25), n) for n in range(80)]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, row in collect_by_doc_id(
        remove_repeated_passages(create_docs_df(spark, texts))
    ).items():
        words = words_of(texts[doc_id])
        for start in range(len(words) - 49):
            if not any(span[0] - 50 < start < span[1] for span in row.removed_spans):
                doc_ids_by_ngram[tuple(words[start : start + 50])].add(doc_id)
    assert max(map(len, doc_ids_by_ngram.values())) == 1


def test_near_duplicate_cluster_matches_pairwise_result_without_materializing_pairs(
    spark, monkeypatch
):
    row_counts = []

    def spy_with_excerpts(rows, docs, **kwargs):
        row_counts.append(rows.count())
        return with_excerpts(rows, docs, **kwargs)

    def collect_passages_and_row_count() -> tuple[list, int]:
        row_counts.clear()
        return sorted(find_repeated_passages(docs).collect()), sum(row_counts)

    # Synthetic data: variants of one text that contains the same line twice.
    rng = random.Random(7)
    line = generate_text("line", 7)
    base = f"{generate_text('top', 40)} {line} {generate_text('middle', 46)} {line} {generate_text('bottom', 30)}"
    docs = create_docs_df(
        spark, [replace_words(base, rng.sample(range(130), 3), n) for n in range(500)]
    )
    monkeypatch.setattr(substring_dedup, "with_excerpts", spy_with_excerpts)
    monkeypatch.setattr(substring_dedup, "_HOLDER_GROWTH", 40)
    cluster_passages, cluster_row_count = collect_passages_and_row_count()
    assert cluster_row_count < 10 * 500
    monkeypatch.setattr("ordertide.llm.window_join.TILE_WINDOWS", 64)
    monkeypatch.setattr("ordertide.llm.crowds.TILE_BYTES", 1 << 16)
    monkeypatch.setattr("ordertide.llm.crowds._STEP_PAIRS", 1 << 14)
    assert collect_passages_and_row_count()[0] == cluster_passages
    monkeypatch.setattr("ordertide.llm.crowds.MIN_CROWD", 501)
    pairwise_passages, pairwise_row_count = collect_passages_and_row_count()
    assert cluster_passages == pairwise_passages and pairwise_row_count > 10 * 500


def test_tile_task_unpickles_without_library_installed():
    load_script = "import pickle, sys; sys.modules['ordertide'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(crowds._find_tile_passages)
    subprocess.run([sys.executable, "-c", load_script], input=pickled_task, check=True)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 100)
    docs = make_dataframe(spark, [(1, text), (1, text), (None, text)], DOCS_SCHEMA)
    assert remove_repeated_passages(docs).select("doc_id", "text").collect() == [
        (1, text)
    ]
    assert find_repeated_passages(docs.limit(0)).collect() == []
