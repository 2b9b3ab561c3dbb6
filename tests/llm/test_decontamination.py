import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm import decontamination
from ordertide.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, make_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 30)
WINDOW = " ".join(QUESTION.split()[:13])

BENCHMARK = [
    *[(9, QUESTION)] * 2,
    (10, f"{WINDOW} {generate_text('sequel', 9)}"),
    (11, "Über  GRÜN"),
    (12, "la " * 20),
    (None, "nameless item"),
    (13, None),
    (14, "..."),
]

TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION.upper().replace(" ", ",\n"),
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:20]),
    f"{generate_text(1, 247)} {WINDOW}",
    f"{WINDOW} {generate_text(2, 248)}",
    "é, Über grÜn; über grün, Über grÜn nameless item",
    "la " * 5000,
    f"{generate_text(3, 400_000)} {QUESTION} end",
]


def compute_expected_contamination(text: str | None) -> tuple:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    item_ids_by_window = {}
    for item_id, item in BENCHMARK:
        item = words_of(item)
        for start in range(max(len(item) - 12, 1) if item else 0):
            item_ids_by_window.setdefault(tuple(item[start : start + 13]), set()).add(
                str(item_id or "")
            )
    for size in set(map(len, item_ids_by_window)):
        for start in range(len(words) - size + 1):
            if item_ids := item_ids_by_window.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids.update(item_ids)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_ids),
        20 * len(hit_positions) >= len(words) > 0,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locate_matches_linear_scan(text, phrase):
    text = [*text, 5, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text))
    size = np.array([len(phrase)])
    (first,), (count,) = index.search(np.array(phrase), size, size)
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_fm_index_counts_occurrences_for_large_phrase_batch():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 9, 3000)
    phrases = rng.integers(-1, 9, 30_000)
    phrases[phrases == 0] = 1
    ends = np.arange(4, len(phrases) + 1)
    lengths = rng.integers(1, 5, len(ends))
    ngram_counts = to_multiset(
        text[start : start + n].tolist()
        for n in range(1, 5)
        for start in range(3001 - n)
    )
    _, counts = FMIndex(np.append(text, 0)).search(phrases, ends, lengths)
    assert counts.tolist() == [
        ngram_counts[tuple(phrases[end - n : end])] for end, n in zip(ends, lengths)
    ]


@pytest.mark.parametrize("block_bytes", [200, decontamination.BENCHMARK_BLOCK_BYTES])
def test_contamination_matches_brute_force_for_any_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    rows = [*enumerate(TEXTS), (None, WINDOW), (None, WINDOW)]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows, DOCS_SCHEMA)
    ).coalesce(2)
    results = decontamination.find_contamination(
        docs_df, make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA)
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in results) == to_multiset(rows)
    for row in results:
        hit_positions = [
            position
            for span in row.spans
            for position in range(span.start_word, span.end_word)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == compute_expected_contamination(row.text)
        assert row.digest == row["odd.name"] == "mine"


@pytest.mark.parametrize("window_words", [1, 4, 6, 13])
def test_detects_every_full_window_and_ignores_shorter_matches(spark, window_words):
    items = [
        generate_text(("item", size), size).split() for size in (13, 14, 21, 22, 23, 40)
    ]
    excerpts = [
        (item[start : start + size], item_id)
        for item_id, item in enumerate(items)
        for size in (window_words - 1, window_words)
        for start in range(len(item) - size + 1)
    ]
    docs_df = create_docs_df(
        spark, [" ".join(["before", *words, "after"]) for words, _ in excerpts]
    )
    benchmark_df = make_dataframe(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    results = collect_by_doc_id(
        decontamination.find_contamination(docs_df, benchmark_df, window_words)
    )
    for doc_id, (words, item_id) in enumerate(excerpts):
        expected = (
            (window_words, [str(item_id)]) if len(words) == window_words else (0, [])
        )
        assert (results[doc_id].n_hit, results[doc_id].item_ids) == expected


def test_drops_contaminated_documents_and_removes_benchmark_passages(spark):
    texts = [f"né {QUESTION}, fin", f"{WINDOW} {generate_text(2, 248)}", None]
    docs_df = with_conflicting_columns(create_docs_df(spark, texts))
    benchmark_df = make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA)
    assert to_multiset(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == to_multiset(docs_df.filter("doc_id > 0"))
    cleaned_df = decontamination.remove_benchmark_passages(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    expected = ["né , fin", f" {generate_text(2, 248)}", None]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        enumerate(expected)
    )


def test_handles_empty_inputs(spark):
    find_contamination = decontamination.find_contamination
    assert (
        find_contamination(
            create_docs_df(spark, []), make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_dataframe(spark, [(1, QUESTION), (2, None)], DOCS_SCHEMA),
        make_dataframe(spark, [], ITEMS_SCHEMA),
    )
    summary_df = result_df.select("n_words", "n_hit", "contaminated")
    assert to_multiset(summary_df) == to_multiset([(30, 0, False), (0, 0, False)])
