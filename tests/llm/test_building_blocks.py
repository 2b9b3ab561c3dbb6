import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from ordertide.llm import bloom, spans
from ordertide.llm.batches import map_groups
from ordertide.llm.documents import deduplicate_by_id, sample_training_documents
from ordertide.llm.words import Words
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, words_of
from tests.support import to_multiset, make_dataframe

TEXTS_STRATEGY = st.lists(
    st.none() | st.text() | st.text("abAB_ é", max_size=60), max_size=8
)


def has_same_grouping(values: list, hashes: list) -> bool:
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(0, 2))
@example(
    [
        *EDGE_CASE_TEXTS,
        "x" * 69_999 + "y",
        "a" * 8 + "b" * 8 + "c" * 8 + " " + "a" * 8 + "c" * 8,
    ],
    0,
)
def test_words_and_shingles_match_regex_tokenizer(texts, offset):
    words = Words.of(pa.array(texts, pa.string())[offset:])
    expected = [words_of(text) for text in texts[offset:]]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.strings().to_pylist()] == sum(expected, [])
    assert has_same_grouping(sum(expected, []), words.hashes().tolist())
    shingles = [
        tuple(x[i : i + 3]) for x in expected if x for i in range(max(len(x) - 2, 1))
    ]
    assert has_same_grouping(shingles, words.shingles(3)[0].tolist())


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    sizes_df = map_groups(
        df, ["key"], lambda _, bounds: [{"size": np.diff(bounds)}], "size long"
    )
    assert to_multiset(sizes_df) == to_multiset((2 * root + 1,) for root in range(20))


@pytest.mark.parametrize("filter_bytes", [8, bloom.MAX_FILTER_BYTES])
def test_duplicate_key_filter_has_no_false_negatives(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(bloom, "SLICE_KEYS", 10_000)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    df = spark.range(30_000, numPartitions=3)
    key = xxhash64(col("id") % 29_000)
    duplicate_filter = bloom.build_duplicate_key_filter(
        df.select(key), lambda batch: batch[0].to_numpy(), 30_000
    )
    candidate_ids = {
        row.id for row in df.filter(duplicate_filter.might_hold(key)).collect()
    }
    assert candidate_ids >= {*range(1000), *range(29_000, 30_000)}
    assert duplicate_filter.words.value.nbytes <= filter_bytes
    assert filter_bytes == 8 or len(candidate_ids) < 2500


def test_spans_are_merged_and_removed_by_byte_offset(spark):
    rng, text = random.Random(1), "é " * 12
    cases = [
        [sorted(rng.sample(range(13), 2)) for _ in range(n % 4)] for n in range(40)
    ]
    rows = [
        (n, [(a, b, 3 * a, 3 * b - 1) for a, b in case]) for n, case in enumerate(cases)
    ]
    merged_col = spans.merge_spans(col("spans"))
    result_df = spark.createDataFrame(
        rows, f"n int, spans array<{spans.SPAN_TYPE}>"
    ).select(
        "n",
        merged_col,
        spans.count_span_words(merged_col),
        spans.remove_spans(lit(text), merged_col),
    )
    for n, merged_spans, word_count, remaining_text in result_df.collect():
        covered = {word for a, b in cases[n] for word in range(a, b)}
        assert [word for span in merged_spans for word in range(*span[:2])] == sorted(
            covered
        )
        assert not covered & {span.end_word for span in merged_spans}
        assert (word_count, remaining_text.split()) == (
            len(covered),
            ["é"] * (12 - len(covered)),
        )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    assert to_multiset(
        deduplicate_by_id(make_dataframe(spark, rows, DOCS_SCHEMA))
    ) == to_multiset([(1, "b"), (2, None)])


def test_training_sample_respects_limit_and_keeps_rare_labels(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id < 7 AS label"
    )
    sample_df = sample_training_documents(docs_df, docs_df.drop("text"), limit=100)
    assert to_multiset(sample_df.groupBy("label").count()) == to_multiset(
        [(True, 7), (False, 50)]
    )
    with pytest.raises(ValueError, match="5000 different labels"):
        sample_training_documents(
            docs_df, docs_df.selectExpr("doc_id", "text AS label"), limit=100
        )
