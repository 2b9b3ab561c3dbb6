"""Detect benchmark contamination in training text using one FM-index per document shard.

Each task indexes the words of a shard, runs a backward search for the benchmark windows, locates
the matches and merges them into spans. Adjacent windows share a seed of a few words, so a single
failed seed lookup prunes all of them. The documents are not shuffled.

A window is `window_words` consecutive words of a benchmark item; a shorter, non-empty item is a
single window. Null or empty text has no words and no matches. Matching depends only on the text, so
null ids and duplicate rows need no special handling. Item ids are cast to string, with null as "".
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from ordertide.llm import spans
from ordertide.llm.arrays import (
    bounds_of,
    to_list_array,
    ranges,
    get_row_indices,
    run_bounds,
    to_struct_array,
)
from ordertide.llm.batches import Columns, annotate_documents
from ordertide.llm.bloom import build_bloom_filter
from ordertide.llm.fm_index import FMIndex
from ordertide.llm.words import Words
from ordertide.operators.combine import lookup_join, union_all
from ordertide.session import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least 1 in this many of its words matches the benchmark.
CONTAMINATION_RATIO_DENOMINATOR = 20

# Bytes of text per index, and bytes of benchmark text broadcast per pass over the documents.
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20

# A shorter seed would cover more windows, but match by chance in more shards.
_SEED_WORDS = 5

_END, _BETWEEN_TEXTS, _FIRST_WORD = 0, 1, 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate `docs` with their matches against `benchmark` (`item_id`, `text`).

    Adds `spans` (ranges covered by matching windows), `n_hit` (words in those spans), `n_words`
    (total words), `item_ids` (sorted ids of the matching items) and the `contaminated` flag.
    Existing columns with these names are overwritten.
    """
    blocks = _iter_benchmark_blocks(benchmark, window_words)
    first_block = next(blocks)
    later_hits = [
        materialize(
            _key_hits_by_digest(_search_documents(docs.select("text"), block)).filter(
                "size(spans) > 0"
            )
        )
        for block in blocks
    ]
    annotated = (
        _search_and_merge(docs, first_block, union_all(later_hits))
        if later_hits
        else _search_documents(docs, first_block)
    )
    is_contaminated = expr(
        f"n_hit > 0 AND {CONTAMINATION_RATIO_DENOMINATOR} * n_hit >= n_words"
    )
    with_hit_counts = annotated.withColumn(
        "n_hit", spans.count_span_words(col("spans"))
    )
    return with_hit_counts.withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the uncontaminated rows of `docs`, unchanged."""
    return (
        find_contamination(_nest_rows(docs), benchmark)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove every span that matches the benchmark from `text`, keeping all rows of `docs`."""
    cleaned = col("row").withField(
        "text", spans.remove_spans(col("text"), col("spans"))
    )
    return find_contamination(_nest_rows(docs), benchmark).select(
        inline(array(cleaned))
    )


class _BenchmarkWindows(NamedTuple):
    """Sliding windows over benchmark items, grouped into runs that share a seed.

    Run i belongs to `items[i]` and has `sizes[i]` windows of `lengths[i]` words each. Its first
    window ends at offset `ends[i]` (exclusive) in `words`, and each next one is shifted by one word.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    items: np.ndarray


def _iter_benchmark_blocks(
    benchmark: DataFrame, window_words: int
) -> Iterator[_BenchmarkWindows]:
    """Yield the benchmark in blocks of bounded size. Always yields at least one block."""
    ids, texts, block_bytes = [], [], 0
    items = benchmark.filter("text IS NOT NULL")
    items = items.selectExpr("coalesce(string(item_id), '')", "binary(text)")
    for item_id, text in items.toLocalIterator():
        if block_bytes >= BENCHMARK_BLOCK_BYTES:
            yield _build_benchmark_windows(ids, texts, window_words)
            ids, texts, block_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        block_bytes += len(item_id) + len(text) + 1
    yield _build_benchmark_windows(ids, texts, window_words)


def _build_benchmark_windows(
    ids: list[str], texts: list[bytes], window_words: int
) -> _BenchmarkWindows:
    words = Words.of(pa.array(texts, pa.binary()))
    encoded = words.strings().dictionary_encode()
    lengths = np.minimum(words.counts, window_words)
    window_counts = words.counts - lengths + (lengths > 0)
    windows_per_run = max(window_words - _SEED_WORDS + 1, 1)
    run_counts = -(-window_counts // windows_per_run)
    items = get_row_indices(bounds_of(run_counts))
    run_offsets = ranges(0, run_counts) * windows_per_run
    return _BenchmarkWindows(
        item_ids=pa.array(ids, pa.string()),
        vocabulary=encoded.dictionary,
        words=encoded.indices.to_numpy(),
        ends=words.bounds[items] + lengths[items] + run_offsets,
        lengths=lengths[items],
        sizes=np.minimum(window_counts[items] - run_offsets, windows_per_run),
        items=items,
    )


def _search_documents(docs: DataFrame, windows: _BenchmarkWindows) -> DataFrame:
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(tuple(windows))
    return annotate_documents(
        docs,
        lambda texts: _search_shard(texts, _BenchmarkWindows(*broadcast_windows.value)),
        f"n_words long, spans array<{spans.SPAN_TYPE}>, item_ids array<string>",
        SHARD_BYTES,
    ).withColumn("item_ids", sort_array(array_distinct("item_ids")))


def _search_shard(texts: pa.Array, windows: _BenchmarkWindows) -> Columns:
    words = Words.of(texts)
    encoded = words.strings().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _BETWEEN_TEXTS
    )
    symbols[-1] = _END
    index = FMIndex(symbols)

    vocab_to_symbol = pc.add(
        pc.index_in(windows.vocabulary, encoded.dictionary), _FIRST_WORD
    )
    query_symbols = vocab_to_symbol.fill_null(-1).to_numpy()[windows.words]
    ends, lengths, items = _find_seed_matches(index, query_symbols, windows)
    first_rows, counts = index.search(query_symbols, ends, lengths)

    # Deduplicate identical windows (e.g. from templated items) so each is located only once.
    matched = np.flatnonzero(counts)
    matched = matched[np.lexsort((lengths[matched], first_rows[matched]))]
    group_bounds = run_bounds(first_rows[matched], lengths[matched])
    distinct = matched[group_bounds[:-1]]
    phrase_idx = get_row_indices(bounds_of(counts[distinct]))
    positions = index.locate(ranges(first_rows[distinct], counts[distinct]))
    text_idx = np.searchsorted(words.bounds[1:] + np.arange(len(texts)), positions)
    first_word = positions - text_idx

    hit_text_idx, hit_phrase_idx = _distinct_pairs(text_idx, phrase_idx)
    group_sizes = np.diff(group_bounds)[hit_phrase_idx]
    hit_windows = matched[ranges(group_bounds[hit_phrase_idx], group_sizes)]
    item_text_idx, item_idx = _distinct_pairs(
        np.repeat(hit_text_idx, group_sizes), items[hit_windows]
    )
    item_bounds = np.searchsorted(item_text_idx, np.arange(len(texts) + 1))
    return {
        "n_words": words.counts,
        "spans": _merge_spans_per_text(
            words, first_word, first_word + lengths[distinct][phrase_idx]
        ),
        "item_ids": to_list_array(windows.item_ids.take(item_idx), item_bounds),
    }


def _find_seed_matches(
    index: FMIndex, query_symbols: np.ndarray, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the end offset, length and item index of each window whose seed is in the shard."""
    _, seed_counts = index.search(
        query_symbols, windows.ends, windows.lengths - windows.sizes + 1
    )
    matched_runs = np.flatnonzero(seed_counts)
    sizes = windows.sizes[matched_runs]
    run_idx = np.repeat(matched_runs, sizes)
    return (
        ranges(windows.ends[matched_runs], sizes),
        windows.lengths[run_idx],
        windows.items[run_idx],
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _merge_spans_per_text(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent shard-level word ranges into a list of spans per text."""
    starts, ends = np.sort(starts), np.sort(ends)
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    runs = run_bounds(text_idx, np.cumsum(starts > np.roll(ends, 1)))
    text_idx = text_idx[runs[:-1]]
    start = starts[runs[:-1]] - words.bounds[text_idx]
    end = ends[runs[1:] - 1] - words.bounds[text_idx]
    span_bounds = np.searchsorted(text_idx, np.arange(len(words.bounds)))
    return to_list_array(
        to_struct_array(**words.spans(text_idx, start, end)), span_bounds
    )


def _nest_rows(docs: DataFrame) -> DataFrame:
    return docs.select("text", struct("*").alias("row"))


def _key_hits_by_digest(hits: DataFrame) -> DataFrame:
    return hits.select(sha2("text", 256).alias("digest"), "spans", "item_ids")


def _search_and_merge(
    docs: DataFrame, first: _BenchmarkWindows, later: DataFrame
) -> DataFrame:
    """Search the `first` block of a large benchmark and merge in the materialized `later` hits.

    Only documents that may have hits in the later blocks are shuffled for the join.
    """
    hit_aggs = (
        flatten(collect_set(name)).alias(f"later_{name}")
        for name in ("spans", "item_ids")
    )
    keyed = _nest_rows(docs).withColumn("digest", sha2("text", 256))
    key = xxhash64("digest")
    is_candidate = build_bloom_filter(later, key).might_hold(key)
    joined = lookup_join(
        keyed.filter(is_candidate),
        later.groupBy("digest").agg(*hit_aggs),
        "digest",
        "left",
    )
    annotated = _search_documents(
        union_all([keyed.filter(~is_candidate), joined]), first
    )
    all_spans, all_items = (
        concat(name, coalesce(f"later_{name}", array()))
        for name in ("spans", "item_ids")
    )
    row = col("row").withField("n_words", col("n_words"))
    row = row.withField("spans", spans.merge_spans(all_spans))
    row = row.withField("item_ids", sort_array(array_distinct(all_items)))
    return annotated.select(inline(array(row)))
