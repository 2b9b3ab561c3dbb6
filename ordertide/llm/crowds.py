"""Compare clusters of near-duplicates in tiles, without shuffling candidate pairs.

Among n variants of a passage, most pairs are candidates and most of those yield the same few spans.
Each tile therefore pairs a block of cluster members with a block of their sources in one task. The
task shingles each excerpt once, applies the usual collision, voting and verification rules, and
emits only the earliest source of each span.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordertide.llm import arrays
from ordertide.llm.batches import Columns, split_into_blocks, map_groups
from ordertide.llm.bloom import BloomFilter
from ordertide.llm.collisions import (
    WINDOW_FIELDS,
    group_cluster_sources,
    find_local_candidate_runs,
)
from ordertide.llm.compact_windows import Windows
from ordertide.llm.excerpts import with_excerpts
from ordertide.llm.passages import (
    PASSAGE_SCHEMA,
    PassageMatchConfig,
    build_passage_spans,
)
from ordertide.llm.stretches import Shingles, find_similar_spans
from ordertide.llm.window_join import (
    encode_query_contexts,
    encode_source_shingles,
    find_candidate_pairs,
)
from ordertide.llm.words import Words
from ordertide.operators.combine import lookup_join, union_all
from ordertide.session import materialize

# Documents form a cluster once this many are candidates for the same segment of one source.
MIN_CROWD, _PART_BYTES = 32, 1 << 12

# Target bytes of text for each side of a tile.
TILE_BYTES = 1 << 19

# Batch sizes: window pairs per collision step, and shingles per verification step.
_STEP_PAIRS, _STEP_SHINGLES = 1 << 20, 1 << 17


def assign_clusters(candidates: DataFrame) -> DataFrame:
    """Assign eligible documents a cluster id (`crowd`) from their `candidates` among a few sources.

    Clusters only determine where a document is compared, so they do not affect results.
    """
    segment_key = xxhash64("source_id", expr(f"source_start div {_PART_BYTES}"))
    members_df = candidates.select("doc_id", segment_key.alias("crowd")).distinct()
    sizes_df = members_df.groupBy("crowd").count().filter(col("count") >= MIN_CROWD)
    largest_cluster = F.max(struct("count", "crowd")).crowd
    return (
        lookup_join(members_df, sizes_df, "crowd")
        .groupBy("doc_id")
        .agg(largest_cluster.alias("crowd"))
    )


def build_cluster_spans(queries_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Materialize the span and `windows` of each cluster member (`asks` is true) and each source."""
    window = struct(*WINDOW_FIELDS)
    members = queries_df.filter("crowd IS NOT NULL").groupBy("crowd", "doc_id")
    members = members.agg(
        F.min("first").alias("first"),
        F.min("start_byte").alias("start_byte"),
        F.max("end_byte").alias("end_byte"),
        collect_list(window.withField("centre", col("places")[0])).alias("windows"),
    )
    sides = ((members, True), (group_cluster_sources(sources_df), False))
    return materialize(
        union_all(df.withColumn("asks", lit(is_query)) for df, is_query in sides)
    )


def find_cluster_passages(
    spans_df: DataFrame, docs: DataFrame, wanted: BloomFilter, rule: PassageMatchConfig
) -> DataFrame:
    """Find passages that cluster members share with sources, given `build_cluster_spans` output."""
    sides = {"own": col("asks"), "source": ~col("asks")}
    span_bytes = col("end_byte") - col("start_byte")
    block_counts = (
        ceil(F.sum(when(is_side, span_bytes)) / TILE_BYTES).alias(name)
        for name, is_side in sides.items()
    )
    excerpts_df = with_excerpts(
        spans_df, docs, text=("doc_id", "start_byte", "end_byte")
    )
    tiled_df = lookup_join(
        excerpts_df, spans_df.groupBy("crowd").agg(*block_counts).dropna(), "crowd"
    )
    for name, is_side in sides.items():
        block_id = pmod(xxhash64("doc_id", "crowd"), col(name))
        num_blocks = col(name)
        target_blocks = when(is_side, array(block_id)).otherwise(
            sequence(lit(0), num_blocks - 1)
        )
        tiled_df = tiled_df.withColumn(name, explode(target_blocks))

    def process_tiles(
        batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(tile_bounds):
            yield from _find_tile_passages(batch[start:end], wanted, rule)

    return map_groups(
        tiled_df, ["crowd", *sides], process_tiles, PASSAGE_SCHEMA, ["doc_id"]
    )


def _find_tile_passages(
    tile: pa.RecordBatch, wanted: BloomFilter, rule: PassageMatchConfig
) -> Iterator[Columns]:
    """Yield each matching member span with its earliest source. Rows must be sorted by `doc_id`."""
    words = Words.of(tile["text"])
    shingles, bounds = words.shingles(rule.shingle_words)
    byte_shift = words.text_starts - tile["start_byte"].to_numpy()

    def to_shingle_range(
        row_idx: np.ndarray, *byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start, end = (
            words.starts.searchsorted(byte_shift[row_idx] + offset)
            for offset in byte_offsets
        )
        return start - words.bounds[row_idx], end - start - rule.shingle_words + 1

    def slice_shingles(
        row_idx: np.ndarray, start: np.ndarray, size: np.ndarray
    ) -> Shingles:
        return shingles[arrays.ranges(bounds[row_idx] + start, size)], arrays.bounds_of(
            size
        )

    matches = []
    for runs in _find_tile_candidates(
        tile, shingles, bounds, wanted.holds(shingles), rule
    ):
        query_idx = runs["doc_id"]
        source_idx = runs["source_id"]
        first, size = to_shingle_range(query_idx, runs["start_byte"], runs["end_byte"])
        source_first, source_size = to_shingle_range(
            source_idx, runs["source_start"], runs["source_end"]
        )
        for block in split_into_blocks(size + source_size, _STEP_SHINGLES):
            query_shingles = slice_shingles(query_idx[block], first[block], size[block])
            source_shingles = slice_shingles(
                source_idx[block], source_first[block], source_size[block]
            )
            run, start, end, score = find_similar_spans(
                query_shingles, source_shingles, rule.width, rule.threshold
            )
            run += block.start
            matches.append(
                (
                    query_idx[run],
                    first[run] + start,
                    first[run] + end,
                    source_idx[run],
                    score,
                )
            )
        matches = matches and [
            _keep_earliest_source(*map(np.concatenate, zip(*matches, strict=True)))
        ]
    for query_idx, start, end, source_idx, score in matches:
        spans = build_passage_spans(
            tile, words, query_idx, start, end + rule.shingle_words - 1
        )
        yield spans | {
            "source_id": tile["doc_id"].take(source_idx),
            "similarity": score,
        }


def _find_tile_candidates(
    tile: pa.RecordBatch,
    shingles: np.ndarray,
    bounds: np.ndarray,
    in_filter: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[Columns]:
    """Yield the candidate runs of a tile, using its row indices as document ids."""
    flat_windows = tile["windows"].flatten()
    doc_ids = tile["doc_id"]
    is_query = np.asarray(tile["asks"])
    row_idx = np.repeat(
        np.arange(len(tile)), tile["windows"].value_lengths().to_numpy()
    )
    fields = {name: flat_windows.field(name).to_numpy() for name in WINDOW_FIELDS} | {
        "doc_id": row_idx
    }
    span_starts = tile["first"].to_numpy()[row_idx]
    keys = fields["key"]
    windows = Windows(
        keys, row_idx, fields["first"] - span_starts, fields["last"] - span_starts
    )
    pivots = (
        bounds[row_idx]
        + flat_windows.field("centre").fill_null(0).to_numpy()
        - span_starts
    )
    encode_args = shingles, bounds, in_filter, rule.width

    for query_idx, source_idx in _split_window_batches(
        keys,
        row_idx,
        np.flatnonzero(is_query[row_idx]),
        np.flatnonzero(~is_query[row_idx]),
    ):
        contexts = encode_query_contexts(
            Windows(*(arr[query_idx] for arr in windows)),
            *encode_args,
            shingles[pivots[query_idx]],
        )
        source_shingles = encode_source_shingles(
            Windows(*(arr[source_idx] for arr in windows)), *encode_args
        )
        window_idx = np.append(query_idx, source_idx)
        order = np.lexsort([row_idx[window_idx], keys[window_idx]])
        columns = {
            "doc_id": doc_ids.take(row_idx[window_idx]),
            "context": pa.concat_arrays(
                [contexts, pa.nulls(len(source_idx), contexts.type)]
            ),
            "offers": pa.concat_arrays(
                [pa.nulls(len(query_idx), source_shingles.type), source_shingles]
            ),
        }
        batch = pa.record_batch(columns).take(order)
        window_idx = window_idx[order]
        pairs = find_candidate_pairs(
            batch, arrays.run_bounds(keys[window_idx]), rule.width, rule.threshold
        )
        if pairs := [np.stack(chunk) for chunk in pairs if len(chunk[0])]:
            query_idx, source_idx = window_idx[np.hstack(pairs)]
            yield from find_local_candidate_runs(
                fields, query_idx, source_idx, rule.votes
            )


def _split_window_batches(
    keys: np.ndarray, row_idx: np.ndarray, query_idx: np.ndarray, source_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively halve query or source windows at row boundaries to limit same-key pairs."""
    if len(query_idx):
        source_idx = source_idx[
            (row_idx[source_idx] < row_idx[query_idx[-1]])
            & np.isin(keys[source_idx], keys[query_idx])
        ]
    if not len(query_idx) or not len(source_idx):
        return
    source_keys = np.sort(keys[source_idx])
    counts = source_keys.searchsorted(
        keys[query_idx], "right"
    ) - source_keys.searchsorted(keys[query_idx])
    counts[row_idx[query_idx] <= row_idx[source_idx[0]]] = 0
    if not counts.any():
        return
    query_idx = query_idx[counts > 0]
    query_bounds = arrays.run_bounds(row_idx[query_idx])
    source_bounds = arrays.run_bounds(row_idx[source_idx])
    if counts.sum() <= _STEP_PAIRS or len(query_bounds) == len(source_bounds) == 2:
        yield query_idx, source_idx
    elif len(query_bounds) > len(source_bounds):
        for half in np.split(query_idx, [query_bounds[len(query_bounds) // 2]]):
            yield from _split_window_batches(keys, row_idx, half, source_idx)
    else:
        for half in np.split(source_idx, [source_bounds[len(source_bounds) // 2]]):
            yield from _split_window_batches(keys, row_idx, query_idx, half)


def _keep_earliest_source(*passages: np.ndarray) -> list[np.ndarray]:
    """Deduplicate passages by row, start and end, keeping the earliest source."""
    order = np.lexsort(passages[::-1])
    first_idx = order[
        arrays.run_bounds(*(column[order] for column in passages[:3]))[:-1]
    ]
    return [column[first_idx] for column in passages]
