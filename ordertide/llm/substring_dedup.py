"""Exact and near-duplicate passage detection across documents, based on compact windows.

1. For each of a few hash functions, a Cartesian tree groups a text's spans into windows by
   min-hash. A Bloom filter drops windows with a unique min-hash before the shuffle.
2. Each window collides with the earliest document that has its min-hash, so a passage in a million
   documents produces a million collisions rather than all pairs.
3. An interval join finds ranges where enough hash functions collide with the same document.
4. Both excerpts are fetched and verified by their exact Jaccard similarity.

An even earlier document containing only part of a passage can divert collisions from its first
full copy, and a run can fail verification even though part of it is a duplicate. Spans that collide
under every hash function and are not fully removed are therefore looked up verbatim in all
documents, so no exact duplicate is missed. If earlier documents together contain enough of a
remaining span for a near duplicate, its windows are then matched against the other documents with
the same min-hashes, until the words are removed or no source is left. Clusters of near duplicates
are matched block by block.

The copy in the document with the smallest id is kept, and repeats within one document are ignored.
Null, empty and short texts have no passages. Rows with a null id are dropped, and rows that share
an id are deduplicated, keeping the greatest text.
"""

from collections.abc import Iterator
from contextlib import nullcontext
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.functions.fences import with_pushdown_barrier
from ordertide.llm import arrays, spans
from ordertide.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    map_text_blocks,
    split_text_blocks,
)
from ordertide.llm.bloom import (
    BloomFilter,
    UpperBoundSketch,
    build_upper_bound_sketch,
    build_bloom_filter,
    build_bloom_filter_from_arrays,
    build_duplicate_key_filter,
    might_contain_doc_id,
)
from ordertide.llm.collisions import (
    find_candidate_runs,
    find_colliding_spans,
    find_first_collisions,
    packed_record_schema,
    pack_records,
    unpack_records,
)
from ordertide.llm.compact_windows import (
    Windows,
    build_compact_windows,
    similarity_candidate_mask,
    compute_window_keys,
)
from ordertide.llm.crowds import (
    find_cluster_passages,
    build_cluster_spans,
    assign_clusters,
)
from ordertide.llm.documents import deduplicate_by_id
from ordertide.llm.excerpts import with_excerpts
from ordertide.llm.passages import (
    PASSAGE_SCHEMA,
    PassageMatchConfig,
    build_passage_spans,
)
from ordertide.llm.stretches import find_similar_spans
from ordertide.llm.window_join import (
    encode_query_contexts,
    repeated_shingle_mask,
    encode_source_shingles,
    find_candidate_collisions,
)
from ordertide.llm.words import Words
from ordertide.operators.combine import lookup_join, union_all
from ordertide.session import materialize, stored

_WINDOW_SCHEMA = (
    "key long, doc_id long, first int, last int, start_byte int, end_byte int"
)
_SHINGLES_SCHEMA = "doc_id long, places binary, shingles binary"
_TYPICAL_WORD_BYTES = 6

# Approximate cap on sources per window in the first round, and the growth factor for later rounds.
_HOLDER_GROWTH = 64

# Approximate number of shingles per hash bucket when finding each shingle's earliest document.
_SHINGLES_PER_SLICE = 1 << 17


def find_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per passage that also appears in an earlier document. Passages may overlap.

    The columns are `doc_id`, the earlier `source_id`, the passage's `span` and its `similarity`.
    """
    return _find_passages(deduplicate_by_id(docs.select("doc_id", "text")), config)


def remove_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove repeated passages from `text`. Most unchanged documents are not shuffled.

    Adds `removed_words`, the `removed_spans` of the original text and the sorted `source_ids` of
    the documents where they first appeared. Existing columns with these names are replaced.
    """
    docs = deduplicate_by_id(docs.drop("removed_words", "removed_spans", "source_ids"))
    removals = materialize(
        _find_passages(docs.select("doc_id", "text"), config)
        .groupBy("doc_id")
        .agg(
            spans.merge_spans(collect_list("span")).alias("removed_spans"),
            sort_array(collect_set("source_id")).alias("source_ids"),
        )
    )
    may_change = might_contain_doc_id(removals)
    removed = col("removed_spans")
    annotated = union_all(
        [
            docs.filter(~may_change),
            docs.filter(may_change).join(removals, "doc_id", "left"),
        ]
    )
    return annotated.withColumns(
        {name: coalesce(name, array()) for name in ("removed_spans", "source_ids")}
    ).withColumns(
        {
            "text": spans.remove_spans(col("text"), removed),
            "removed_words": spans.count_span_words(removed),
        }
    )


def _find_passages(docs: DataFrame, config: PassageMatchConfig) -> DataFrame:
    digest = unhex(sha2("text", 256))
    size = octet_length("text")
    digests = materialize(
        docs.select("doc_id", digest.alias("digest"), size.alias("size"))
    )
    text_bytes = digests.agg(zeroifnull(F.sum("size"))).first()[0]
    with stored(_find_repeated_windows(docs, text_bytes, config)) as windows:
        with stored(find_first_collisions(windows)) as collisions:
            candidates = materialize(find_candidate_runs(collisions, config.votes))
            colliding = materialize(
                find_colliding_spans(collisions, config.hashes, config.votes)
            )
        passages = materialize(_verify_candidates(candidates, docs, config))
        passages = passages.union(
            materialize(_find_exact_repeats(colliding, passages, docs, config))
        )
        seeds = _find_seed_shingles(colliding, passages, docs, config)
        if seeds.isEmpty():
            return passages
        seed_filter = build_bloom_filter_from_arrays(seeds, col("shingles"))
        pending = materialize(
            _build_query_windows(seeds, seed_filter, passages, docs, config)
        )
        sizes = materialize(_count_windows_per_key(pending, windows))
    return _match_remaining_sources(
        passages, pending, sizes, seed_filter, docs, digests, config
    )


def _find_repeated_windows(
    docs: DataFrame, text_bytes: int, config: PassageMatchConfig
) -> DataFrame:
    """Return the compact windows whose min-hash may occur more than once.

    Computing the windows twice is cheaper than storing them all. Each block of texts yields one
    packed record, whose slot is the block's first id.
    """

    def build_windows(words: Words) -> Windows:
        return build_compact_windows(
            *words.shingles(config.shingle_words), config.width, config.hashes
        )

    def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        return np.concatenate(
            [build_windows(Words.of(texts[x])).key for x in split_text_blocks(texts)]
        )

    def pack_repeated_windows(block: pa.RecordBatch) -> Columns:
        words = Words.of(block["text"])
        windows = build_windows(words)
        selected = np.flatnonzero(duplicate_filter.holds(windows.key))
        rows = _build_window_rows(
            block, words, Windows(*(x[selected] for x in windows)), config.min_words
        )
        return pack_records(
            "windows", np.full(len(selected), block["doc_id"][0].as_py()), rows
        )

    expected_keys = (
        text_bytes // _TYPICAL_WORD_BYTES * 2 * config.hashes // config.width
    )
    duplicate_filter = build_duplicate_key_filter(
        docs.select("text"), extract_keys, expected_keys
    )
    return map_text_blocks(docs, pack_repeated_windows, packed_record_schema("windows"))


def _build_window_rows(
    block: pa.RecordBatch, words: Words, windows: Windows, min_words: int
) -> Columns:
    span_columns = words.spans(windows.text, windows.first, windows.last + min_words)
    key_columns = {
        "key": windows.key.view(np.int64),
        "doc_id": block["doc_id"].take(windows.text),
    }
    return windows._asdict() | span_columns | key_columns


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    excerpts = with_excerpts(
        candidates,
        docs,
        text=("doc_id", "start_byte", "end_byte"),
        source=("source_id", "source_start", "source_end"),
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_text_blocks(batch["source"]):
                yield from (
                    _verify_block(batch[chunk][x], config)
                    for x in split_text_blocks(batch["text"][chunk])
                )

    return map_batches(excerpts, verify, PASSAGE_SCHEMA)


def _verify_block(block: pa.RecordBatch, config: PassageMatchConfig) -> Columns:
    words = Words.of(block["text"])
    sources = block["source"].dictionary_encode()
    shingles, bounds = Words.of(sources.dictionary).shingles(config.shingle_words)
    starts, sizes = (
        values[sources.indices.to_numpy()] for values in (bounds, np.diff(bounds))
    )
    source = shingles[arrays.ranges(starts, sizes)], arrays.bounds_of(sizes)
    query = words.shingles(config.shingle_words)
    row, start, end, similarity = find_similar_spans(
        query, source, config.width, config.threshold
    )
    passages = build_passage_spans(
        block, words, row, start, end + config.shingle_words - 1
    )
    return passages | {
        "source_id": block["source_id"].take(row),
        "similarity": similarity,
    }


def _find_exact_repeats(
    colliding: DataFrame,
    passages: DataFrame,
    docs: DataFrame,
    config: PassageMatchConfig,
) -> DataFrame:
    """Build passages from the exact duplicate spans that `passages` does not fully cover yet."""

    def extract_windows(block: pa.RecordBatch) -> Columns:
        words = Words.of(block["text"])
        uncovered = _extract_uncovered_shingles(
            block, words, config.min_words, config.min_words
        )
        return _build_window_rows(block, words, uncovered, config.min_words)

    texts = _select_uncovered_texts(
        colliding, "exact", passages, docs, config.min_words
    )
    matched = _with_earliest_source(
        map_text_blocks(texts, extract_windows, _WINDOW_SCHEMA), docs, config.min_words
    )
    window_spec = Window.partitionBy("doc_id", "source_id").orderBy("first")
    span = struct(
        F.min("first"),
        F.max("first") + config.min_words,
        F.min("start_byte"),
        F.max("end_byte"),
    )
    return (
        matched.filter("source_id < doc_id")
        .withColumn("run", col("first") - row_number().over(window_spec))
        .groupBy("doc_id", "source_id", "run")
        .agg(span.cast(spans.SPAN_TYPE).alias("span"))
        .select("doc_id", "source_id", "span", lit(1.0).alias("similarity"))
    )


def _find_seed_shingles(
    colliding: DataFrame,
    passages: DataFrame,
    docs: DataFrame,
    config: PassageMatchConfig,
) -> DataFrame:
    """Materialize each document's `shingles` that a near duplicate may share, with their positions.

    No single document shares more of a span than all earlier documents combined. This bound prunes
    most spans around a common phrase without comparing them to any document that contains it.
    """

    def extract_shingles(block: pa.RecordBatch) -> Columns:
        uncovered = _extract_uncovered_shingles(
            block, Words.of(block["text"]), config.shingle_words, config.min_words
        )
        rows = _build_shingle_rows(
            block, uncovered.text, uncovered.first, uncovered.key
        )
        return rows | {"draw": _hash_ids(rows["doc_id"].to_numpy())}

    def select_seeds(batch: pa.RecordBatch, _: np.ndarray) -> Iterator[Columns]:
        (row, key), (_, position) = _items(batch["shingles"]), _items(
            batch["places"], np.int32
        )
        if not len(row):
            return
        ids = batch["doc_id"].fill_null(0).to_numpy()
        first_seen_keys = np.sort(_items(batch["new"])[1])
        is_shared = arrays.find_in_sorted(first_seen_keys, key + ids[row]) < 0
        is_repeat = repeated_shingle_mask(key.view(np.uint64), arrays.run_bounds(row))
        runs = arrays.run_bounds(row, position - np.arange(len(position)))
        selected = similarity_candidate_mask(
            is_shared, is_repeat, runs, config.width, config.threshold
        )
        yield _build_shingle_rows(
            batch, row[selected], position[selected], key[selected]
        )

    texts = _select_uncovered_texts(colliding, "near", passages, docs, config.min_words)
    with stored(
        map_text_blocks(
            texts, extract_shingles, f"{_SHINGLES_SCHEMA}, size int, draw long"
        )
    ) as queries:
        num_buckets = (
            queries.agg(zeroifnull(F.sum("size"))).first()[0] // _SHINGLES_PER_SLICE + 1
        )
        first_seen = _find_first_seen_shingles(
            queries, docs, config.shingle_words, num_buckets
        )
        combined = union_all(
            [queries.withColumn("draw", col("draw") % num_buckets), first_seen]
        )
        return materialize(
            map_groups(
                combined, ["draw"], select_seeds, _SHINGLES_SCHEMA, multiplies=False
            )
        )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (arrays.mix64(ids.astype(np.int64).view(np.uint64)) >> 1).view(np.int64)


def _find_first_seen_shingles(
    own: DataFrame, docs: DataFrame, size: int, num_buckets: int
) -> DataFrame:
    """Return, in column `new`, the sum of each shingle hash in `own` and its earliest document id.

    Shingles are shuffled as packed arrays, first by shingle hash bucket (`slice`) and then by that
    document's bucket (`draw`). Each block of texts emits a shingle only once.
    """
    shingle_filter = build_bloom_filter_from_arrays(own, col("shingles"))

    def bucket_by_shingle(block: pa.RecordBatch) -> Columns:
        columns = _find_first_occurrences(block, shingle_filter, size)
        buckets = (columns["key"].view(np.uint64) >> 32) * num_buckets >> 32
        order = arrays.argsort_small_ints(buckets)
        bounds = arrays.run_bounds(buckets[order])
        packed = {
            name: arrays.pack_ragged(values[order], bounds)
            for name, values in columns.items()
        }
        return {"slice": buckets[order[bounds[:-1]]]} | packed

    def bucket_by_earliest_doc(
        batch: pa.RecordBatch, _: np.ndarray
    ) -> Iterator[Columns]:
        keys, ids = _min_id_per_key(_items(batch["key"])[1], _items(batch["doc_id"])[1])
        buckets = _hash_ids(ids) % num_buckets
        order = arrays.argsort_small_ints(buckets)
        bounds = arrays.run_bounds(buckets[order])
        yield {
            "draw": buckets[order[bounds[:-1]]],
            "new": arrays.pack_ragged((keys + ids)[order], bounds),
        }

    occurrences = map_text_blocks(
        docs, bucket_by_shingle, "slice int, key binary, doc_id binary"
    )
    return map_groups(
        occurrences,
        ["slice"],
        bucket_by_earliest_doc,
        "draw long, new binary",
        multiplies=False,
    )


def _build_shingle_rows(
    block: pa.RecordBatch, row: np.ndarray, places: np.ndarray, shingles: np.ndarray
) -> Columns:
    bounds = arrays.run_bounds(row)
    return {
        "doc_id": block["doc_id"].take(row[bounds[:-1]]),
        "places": arrays.pack_ragged(places.astype(np.int32), bounds),
        "shingles": arrays.pack_ragged(shingles, bounds),
        "size": np.diff(bounds),
    }


def _items(column: pa.Array, kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each packed item. Null rows yield no items."""
    values, bounds = arrays.unpack_ragged(column, kind)
    return arrays.get_row_indices(bounds), values


def _build_query_windows(
    seeds: DataFrame,
    seed_filter: BloomFilter,
    passages: DataFrame,
    docs: DataFrame,
    config: PassageMatchConfig,
) -> DataFrame:
    """Return the windows whose min-hash is an uncovered seed, with its positions and `context`."""

    def build_rows(block: pa.RecordBatch) -> Columns:
        words = Words.of(block["text"])
        shingles, bounds = words.shingles(config.shingle_words)
        row, position = _items(block["places"], np.int32)
        start, end = _flatten_intervals(block["removed"], bounds)
        is_covered = arrays.covered(
            start, end - config.shingle_words + 1, len(shingles)
        )
        uncovered = ~is_covered[bounds[row] + position]
        row, position, seed = (
            row[uncovered],
            position[uncovered],
            shingles[bounds[row] + position][uncovered],
        )
        keys = (
            compute_window_keys(seed, config.hashes) + row.view(np.uint64)[:, None]
        ).ravel()
        order = np.argsort(keys)
        keys, order = keys[order], order // config.hashes
        windows = build_compact_windows(shingles, bounds, config.width, config.hashes)
        is_query = (
            arrays.find_in_sorted(keys, windows.key + windows.text.view(np.uint64)) >= 0
        )
        widened = _widen_windows(windows, is_query, bounds, config.width)
        query_keys = widened.key + widened.text.view(np.uint64)
        low = keys.searchsorted(query_keys)
        counts = keys.searchsorted(query_keys, "right") - low
        positions = arrays.to_list_array(
            position[order[arrays.ranges(low, counts)]], arrays.bounds_of(counts)
        )
        is_seed = seed_filter.holds(shingles)
        context = encode_query_contexts(
            widened, shingles, bounds, is_seed, config.width, seed[order[low]]
        )
        rows = _build_window_rows(block, words, widened, config.min_words)
        return rows | {"places": positions, "context": context}

    texts = _join_text(seeds.drop("shingles"), docs).join(
        _aggregate_removed_spans(passages), "doc_id", "left"
    )
    return map_text_blocks(
        texts, build_rows, f"{_WINDOW_SCHEMA}, places array<int>, context binary"
    )


def _count_windows_per_key(pending: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the query windows (`context`) and source windows (`offers`) for each `pending` key."""
    key_filter = build_bloom_filter(pending, col("key"))

    def count_keys(batch: pa.RecordBatch) -> Columns:
        keys = unpack_records("windows", batch)["key"]
        unique_keys, counts = np.unique(
            keys[key_filter.holds(keys.view(np.uint64))], return_counts=True
        )
        return {"key": unique_keys, "offers": counts}

    source_counts = map_batches(
        windows, lambda batches: map(count_keys, batches), "key long, offers long"
    )
    query_counts = pending.groupBy("key").agg(count("*").alias("context"))
    return query_counts.join(
        source_counts.groupBy("key").agg(F.sum("offers").alias("offers")), "key"
    )


def _match_remaining_sources(
    passages: DataFrame,
    pending: DataFrame,
    sizes: DataFrame,
    seed_filter: BloomFilter,
    docs: DataFrame,
    digests: DataFrame,
    config: PassageMatchConfig,
) -> DataFrame:
    """Return `passages` plus those that the `pending` windows share with any earlier document.

    Sources are processed in rounds of increasing size, so a passage with many sources is compared
    with only a few. All windows of a source fall in the same round, which keeps its votes together.
    Each round determines which documents form clusters in the next.
    """
    max_sources = sizes.agg(F.max("offers")).first()[0]
    cutoffs = [0, 1]
    if not max_sources:
        return passages
    while cutoffs[-1] * _HOLDER_GROWTH < max_sources:
        cutoffs.append(cutoffs[-1] * _HOLDER_GROWTH)
    bucket = pmod(xxhash64("doc_id"), lit(cutoffs[-1]))
    has_uncovered_seed = exists(
        "places", lambda pos: _has_uncovered_words(pos, pos + config.shingle_words)
    )
    round_id = coalesce(*(when(bucket < cutoff, cutoff) for cutoff in cutoffs))
    duplicate_filter, false_positives = _build_duplicate_doc_filter(
        digests.withColumn("turn", round_id)
    )
    # All rounds but the last need only a few texts, so materialize those to avoid full scans.
    early_docs = materialize(
        docs.filter(
            _might_be_in_tables(pending, false_positives) | (bucket < cutoffs[-2])
        )
    )
    false_positive_docs = early_docs.join(
        false_positives.hint("shuffle_hash"), "doc_id", "semi"
    )
    query_sketch = build_upper_bound_sketch(pending, col("key"), col("doc_id"))
    pending = pending.withColumn("crowd", lit(None).cast("long"))
    has_clusters = False
    for low, high in pairwise(cutoffs):
        texts = early_docs if high < cutoffs[-1] else docs
        in_round = bucket.between(low, high - 1)
        round_inputs = (
            texts.filter(in_round),
            duplicate_filter,
            false_positive_docs.filter(in_round),
        )
        sources = _build_source_windows(
            *round_inputs, query_sketch, seed_filter, config
        )
        round_sizes = sizes.withColumn(
            "offers", col("offers") * (high - low) / cutoffs[-1]
        )
        queries = pending
        if high < cutoffs[-1]:
            # A small round lacks most keys, so drop their query windows before the shuffle.
            sources = materialize(sources)
            queries = pending.filter(
                build_bloom_filter(sources, col("key")).might_hold(col("key"))
            )
        tiles = find_candidate_collisions(
            queries, sources, round_sizes, config.width, config.threshold
        )
        with stored(tiles) if has_clusters else nullcontext(tiles) as matches:
            unclustered = matches.filter("collisions IS NOT NULL")
            candidates = materialize(
                find_candidate_runs(unclustered, config.votes, gather=True)
            )
            clusters = build_cluster_spans(pending, matches) if has_clusters else None
        if not has_clusters and candidates.isEmpty():
            continue
        new_passages = _find_earliest_sources(
            candidates, clusters, texts, seed_filter, config
        )
        passages = passages.union(new_passages)
        if high < cutoffs[-1]:
            removed = _aggregate_removed_spans(
                passages.join(new_passages, "doc_id", "semi")
            )
            assignments = assign_clusters(candidates).withColumnRenamed(
                "crowd", "joins"
            )
            remaining = pending.join(removed, "doc_id", "left").filter(
                isnull("removed") | has_uncovered_seed
            )
            remaining = remaining.join(assignments, "doc_id", "left")
            remaining = remaining.withColumn("crowd", coalesce("crowd", "joins"))
            pending = materialize(remaining.drop("removed", "joins"))
            num_pending, has_clusters = pending.agg(
                count("*"), count("crowd") > 0
            ).first()
            if not num_pending:
                break
            if high == cutoffs[-2]:
                query_sketch = build_upper_bound_sketch(
                    pending, col("key"), col("doc_id")
                )
    return passages


def _find_earliest_sources(
    candidates: DataFrame,
    clusters: DataFrame | None,
    docs: DataFrame,
    seed_filter: BloomFilter,
    config: PassageMatchConfig,
) -> DataFrame:
    """Materialize each verified span from `candidates` or `clusters` with its earliest source."""
    sources = candidates.select(col("source_id").alias("doc_id"))
    is_needed = _might_be_in_tables(
        candidates, sources, *([] if clusters is None else [clusters])
    )
    with stored(docs.filter(is_needed)) as texts:
        verified = _verify_candidates(candidates, texts, config)
        if clusters is not None:
            verified = verified.union(
                find_cluster_passages(clusters, texts, seed_filter, config)
            )
        earliest = F.min(struct("source_id", "similarity")).alias("best")
        best = verified.groupBy("doc_id", "span").agg(earliest)
        return materialize(
            best.select("doc_id", "best.source_id", "span", "best.similarity")
        )


def _might_be_in_tables(*tables: DataFrame) -> Column:
    return might_contain_doc_id(union_all(table.select("doc_id") for table in tables))


def _build_duplicate_doc_filter(digests: DataFrame) -> tuple[BloomFilter, DataFrame]:
    """Return a Bloom filter of ids that repeat a `digest` within a round, and its false positives."""
    dedup_keys = ["digest", "turn"]
    id_hash = xxhash64("doc_id")
    first_ids = digests.groupBy(dedup_keys).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n")
    )
    duplicates = lookup_join(digests, first_ids.filter("n > 1"), dedup_keys).filter(
        "first_id < doc_id"
    )
    with stored(duplicates.select("doc_id")) as duplicates:
        duplicate_filter = build_bloom_filter(duplicates, id_hash)
        filter_hits = digests.select("doc_id").filter(
            duplicate_filter.might_hold(id_hash)
        )
        return duplicate_filter, materialize(
            filter_hits.join(duplicates, "doc_id", "anti")
        )


def _build_source_windows(
    docs: DataFrame,
    duplicate_filter: BloomFilter,
    false_positive_docs: DataFrame,
    query_sketch: UpperBoundSketch,
    seed_filter: BloomFilter,
    config: PassageMatchConfig,
) -> DataFrame:
    """Return the windows whose key a later document may query, with seed shingles in `offers`.

    Only the first of several identical texts is used, as it is an earlier source for all their
    content. Documents matching `duplicate_filter` are skipped, except for `false_positive_docs`.
    """

    def build_rows(block: pa.RecordBatch) -> Columns:
        words = Words.of(block["text"])
        shingles, bounds = words.shingles(config.shingle_words)
        windows = build_compact_windows(shingles, bounds, config.width, config.hashes)
        is_queried = query_sketch.exceed(
            windows.key, block["doc_id"].to_numpy()[windows.text]
        )
        widened = _widen_windows(windows, is_queried, bounds, config.width)
        encoded = encode_source_shingles(
            widened, shingles, bounds, seed_filter.holds(shingles), config.width
        )
        return _build_window_rows(block, words, widened, config.min_words) | {
            "offers": encoded
        }

    def build_deduplicated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch = batch.filter(
                ~duplicate_filter.holds(batch["id_hash"].to_numpy().view(np.uint64))
            )
            yield from (
                build_rows(batch[block]) for block in split_text_blocks(batch["text"])
            )

    schema = f"{_WINDOW_SCHEMA}, offers binary"
    source_windows = map_batches(
        docs.withColumn("id_hash", xxhash64("doc_id")), build_deduplicated_rows, schema
    )
    return source_windows.union(
        map_text_blocks(false_positive_docs, build_rows, schema)
    )


def _widen_windows(
    windows: Windows, selected: np.ndarray, bounds: np.ndarray, width: int
) -> Windows:
    """Widen the `selected` windows and sort them by text position, so overlaps compress well.

    Each extends two widths from its min-hash. That is enough because any longer passage has a half
    with at least the same proportion of shared shingles.
    """
    order = np.argsort((bounds[windows.text] + windows.first)[selected])
    key, row, first, last = (x[selected][order] for x in windows)
    last = np.minimum(last + width, np.diff(bounds)[row] - width)
    return Windows(key, row, np.maximum(first - width, 0), last)


def _aggregate_removed_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        spans.merge_spans(collect_list("span")).alias("removed")
    )


def _has_uncovered_words(start: Column, end: Column) -> Column:
    """Check whether any word in [`start`, `end`) lies outside the `removed` spans."""
    return coalesce(
        spans.find_last_span_before(col("removed"), start + 1).end_word < end, lit(True)
    )


def _select_uncovered_texts(
    colliding: DataFrame,
    kind: str,
    passages: DataFrame,
    docs: DataFrame,
    min_words: int,
) -> DataFrame:
    """Select texts with a colliding span of the given `kind` that `passages` does not fully cover.

    Each row includes the intervals where such spans begin (`starts`) and the `removed` spans.
    """
    starts = F.filter(
        "starts", lambda x: _has_uncovered_words(x["first"], x["last"] + min_words)
    )
    uncovered = materialize(
        colliding.select("doc_id", col(kind).alias("starts"))
        .join(_aggregate_removed_spans(passages), "doc_id", "left")
        .withColumn("starts", with_pushdown_barrier(starts))
        .filter("size(starts) > 0")
    )
    return _join_text(uncovered, docs)


def _join_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document texts to `df`, a materialized table with one row per document.

    The shuffle separates the filter from text processing, so a task needs only one Python worker.
    """
    return docs.filter(might_contain_doc_id(df)).join(df.hint("shuffle_hash"), "doc_id")


def _extract_uncovered_shingles(
    block: pa.RecordBatch, words: Words, size: int, min_words: int
) -> Windows:
    """Hash each `size`-word shingle in the uncovered spans of a `_select_uncovered_texts` block."""
    keys, bounds = words.shingles(size)
    (first, last), (start, end) = (
        _flatten_intervals(block[name], bounds) for name in ("starts", "removed")
    )
    is_covered = arrays.covered(start, end - min_words + 1, len(keys))
    starts = np.flatnonzero(arrays.covered(first, last + 1, len(keys)) & ~is_covered)
    positions = np.flatnonzero(
        arrays.covered(starts, starts + min_words - size + 1, len(keys))
    )
    row = np.searchsorted(bounds, positions, "right") - 1
    return Windows(
        keys[positions], row, positions - bounds[row], positions - bounds[row]
    )


def _flatten_intervals(intervals: pa.ListArray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return each text's interval endpoints as block-wide offsets. Null lists are skipped."""
    offsets = np.repeat(bounds[:-1], intervals.value_lengths().fill_null(0).to_numpy())
    return [offsets + field.to_numpy() for field in intervals.flatten().flatten()[:2]]


def _with_earliest_source(shingles: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Add `source_id`, the earliest document containing the `size`-word shingle hashed as `key`."""
    shingles = materialize(shingles)
    key_filter = build_bloom_filter(shingles, col("key"))
    occurrences = map_text_blocks(
        docs,
        lambda x: _find_first_occurrences(x, key_filter, size),
        "key long, doc_id long",
    )
    return lookup_join(
        shingles,
        occurrences.groupBy("key").agg(F.min("doc_id").alias("source_id")),
        "key",
    )


def _find_first_occurrences(
    block: pa.RecordBatch, key_filter: BloomFilter, size: int
) -> Columns:
    """Return each shingle that matches `key_filter`, with its minimum `doc_id` in the block."""
    keys, bounds = Words.of(block["text"]).shingles(size)
    positions = np.flatnonzero(key_filter.holds(keys))
    ids = np.repeat(block["doc_id"].to_numpy(), np.diff(positions.searchsorted(bounds)))
    keys, ids = _min_id_per_key(keys[positions], ids)
    return {"key": keys.view(np.int64), "doc_id": ids.astype(np.int64)}


def _min_id_per_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = arrays.first_occurrence_indices(keys.view(np.uint64))
    distinct = np.flatnonzero(first == np.arange(len(keys)))
    return keys[distinct], arrays.min_per_group(first, ids)[distinct]
