import random

import pytest

from ordertide.llm import excerpts, spans
from tests.llm.corpus import create_docs_df
from tests.support import make_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SPAN_SCHEMA = "id bigint, start int, end int"


def collect_excerpts(spark, texts, byte_ranges) -> list[tuple]:
    ranges_df = make_dataframe(spark, byte_ranges, SPAN_SCHEMA)
    docs_df = create_docs_df(spark, texts)
    result_df = excerpts.with_excerpts(
        ranges_df, docs_df, excerpt=("id", "start", "end")
    )
    return sorted(map(tuple, result_df.collect()))


def test_extracts_each_byte_range_once_across_page_boundaries(spark, monkeypatch):
    monkeypatch.setattr(excerpts, "STRIDES", (4, 16, 1 << 31))
    texts = [
        "a",
        "abcd",
        "abcde",
        "é" * 8,
        "the \U0001f600 of a text that spans several pages",
    ]
    expected = [
        (doc_id, start, end, text_bytes[start:end])
        for doc_id, text_bytes in enumerate(text.encode() for text in texts)
        for start in range(len(text_bytes))
        for end in range(start, len(text_bytes) + 1)
    ]
    assert collect_excerpts(spark, texts, [row[:3] for row in expected]) == expected


def test_drops_invalid_ranges_and_preserves_duplicates(spark):
    invalid_ranges = [
        (0, 0, 1),
        (1, 0, 1),
        (9, 0, 1),
        (None, 0, 1),
        (2, None, 1),
        (2, 0, None),
    ]
    assert (
        collect_excerpts(spark, [None, "", "ab"], [*invalid_ranges, *[(2, 1, 2)] * 2])
        == [(2, 1, 2, b"b")] * 2
    )


def test_binary_search_finds_last_span_starting_before_word(spark):
    rng = random.Random(4)
    start_lists = [sorted(rng.sample(range(40), count)) for count in range(35)]
    span_lists = [
        None,
        *([(start, start + 1, 0, 0) for start in starts] for starts in start_lists),
    ]
    cases = [
        (span_list, word_index) for span_list in span_lists for word_index in range(42)
    ]
    df = spark.createDataFrame(cases, f"spans array<{spans.SPAN_TYPE}>, word int")
    for span_list, word_index, actual in df.select(
        "*", spans.find_last_span_before(df.spans, df.word)
    ).collect():
        assert actual == max(
            (span for span in span_list or [] if span.start_word < word_index),
            default=None,
        )
