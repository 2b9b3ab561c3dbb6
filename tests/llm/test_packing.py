import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from ordertide.llm import packing, queries
from ordertide.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    pack_pieces,
)
from ordertide.llm.tokens import FragmentEncoder, default_tokenizer_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t.,'!é 　́中",
    "'s",
    "  ",
    "\n\n",
    "...",
    "<|endoftext|>",
]
TEXT_STRATEGY = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer_path()))


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_expected_chunks(tokenizer, rows: list[tuple]) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = ids[max(end - 1024, 0) : end]
            chunks.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), crc32(chunk))
            )
    return chunks


def validate_and_count_sequences(packed_rows: list, capacity: int = 1024) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length or 0 for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path().with_name(name)))
    encoder = FragmentEncoder(tokenizer)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
    def assert_token_ids_match(texts):
        ((_, ids, bounds),) = encoder.encode(pa.array(texts, pa.string()))
        actual = [row.tolist() for row in np.split(ids, bounds[1:-1])]
        assert actual == [encode_token_ids(tokenizer, text) for text in texts]

    assert_token_ids_match()


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 8, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        generate_text(1, 50_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (50, "twice"), (50, "twice")]
    packed_df = pack_documents(
        with_conflicting_columns(make_dataframe(spark, rows, DOCS_SCHEMA)).coalesce(2)
    )
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        compute_expected_chunks(tokenizer, rows)
    )
    assert all(crc32(row.ids) == row.ids_crc32 for row in packed_rows)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_rows)
    assert all(
        sequences[x.sequence_id][4 * x.offset :].startswith(x.ids) for x in packed_rows
    )


def test_underfull_sequences_are_merged_hierarchically(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 3)
    chunks = spark.range(12, numPartitions=12).selectExpr("id", "25 AS length")
    packed_rows = pack_pieces(with_conflicting_columns(chunks), capacity=300).collect()
    assert sorted((row.id, row.node) for row in packed_rows) == [
        (n, "mine") for n in range(12)
    ]
    assert validate_and_count_sequences(packed_rows, 300) == 1


def test_small_windows_pack_nearly_as_well_as_global_best_fit(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(packing, "WINDOW_PIECES", 1600)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "400"})
    rng = random.Random(3)
    lengths = [None, *(int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(19_999))]
    chunks = make_dataframe(
        spark, enumerate(lengths), "id bigint, length bigint"
    ).coalesce(3)
    packed_rows = pack_pieces(chunks).collect()
    assert to_multiset(row[:2] for row in packed_rows) == to_multiset(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(packed_rows) <= 1.005 * len(
        set(best_fit_decreasing(np.array(lengths[1:]), 1024)[0])
    )


def test_length_sorted_rows_pack_as_well_as_global_best_fit(spark):
    chunks = spark.range(32_768, numPartitions=1)
    packed_rows = pack_pieces(
        chunks.selectExpr("id", "if(id < 16384, 600, 400) AS length")
    ).collect()
    assert sorted(row.id for row in packed_rows) == list(range(32_768))
    assert validate_and_count_sequences(packed_rows) == 16_384


def test_underfull_sequences_of_varied_lengths_are_repacked_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_SLICE", 100)
    rng = random.Random(4)
    lengths = [0, 0, *sorted(rng.randrange(345, 680) for _ in range(12_000))]
    chunks = make_dataframe(
        spark, enumerate(lengths), "id bigint, length bigint"
    ).coalesce(3)
    packed_rows = pack_pieces(with_conflicting_columns(chunks)).collect()
    assert to_multiset(row[:2] for row in packed_rows) == to_multiset(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(packed_rows) <= 1.005 * len(
        set(best_fit_decreasing(np.array(lengths), 1024)[0])
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_documents(make_dataframe(spark, [], DOCS_SCHEMA)).collect() == []
    with pytest.raises(PySparkException, match="between 0 and 1024"):
        pack_pieces(make_dataframe(spark, [(1025,)], "length bigint"))


def test_packing_efficiency_on_sample_data(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.001")
    packed_rows = queries.sequence_packing(spark, data_dir).collect()
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        compute_expected_chunks(tokenizer, rows)
    )
    assert (
        validate_and_count_sequences(packed_rows)
        <= 1.02 * sum(row.length for row in packed_rows) / 1024
    )
