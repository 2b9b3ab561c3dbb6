"""Bloom filters that pre-filter rows so that most of them avoid a shuffle.

A filter only selects which rows take the exact, shuffled path, so its size never affects results.
Its size is capped at `MAX_FILTER_BYTES`; past that, more keys raise the false positive rate.
Keys are well-mixed 64-bit hashes, and all bits for a key are stored in a single word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bit_or,
    col,
    expr,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from ordertide.llm.arrays import (
    first_occurrence_indices,
    pack_ragged,
    run_bounds,
    argsort_small_ints,
    unpack_ragged,
)
from ordertide.llm.batches import Columns, map_batches
from ordertide.session import materialize, scratch_scope

MAX_FILTER_BYTES = 64 << 20

# Keys per partition of the distributed filter of seen keys. Each task handles one partition.
SLICE_KEYS = 2 << 20

_KEYS_PER_WORD, _ROW_KEYS = 4, 1 << 9

# The six key bits at each offset select one bit to set. The remaining bits select the word.
_BIT_PLACES, _WORD_PLACE = (0, 6, 12, 18), 24
_TWO_BIT_MASKS = np.array(
    [1 << (pair & 63) | 1 << (pair >> 6) for pair in range(4096)], np.uint64
)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter with a false positive rate of about 0.5%."""

    words: Broadcast

    def might_hold(self, key: Column) -> Column:
        """Return a predicate that is false only if `key` is absent. `key` must not be null."""

        @arrow_udf("boolean")
        def might_hold(keys: pa.Array) -> pa.Array:
            return pa.array(self.holds(keys.to_numpy().view(np.uint64)))

        return might_hold(key)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Apply the `might_hold` membership test to unsigned keys within a task."""
        word_indices, masks = _get_word_indices_and_masks(keys, len(self.words.value))
        return self.words.value[word_indices] & masks == masks


@dataclass(frozen=True)
class UpperBoundSketch:
    """A Bloom filter of keys, with an upper bound on the values for each key."""

    keys: BloomFilter
    cells: Broadcast

    def exceed(self, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return a mask that is false only where an unsigned key has no value above the given one."""
        may_exceed = self.keys.holds(keys)
        cells = self.cells.value
        may_exceed[may_exceed] = (
            cells[(keys[may_exceed] >> 1) % len(cells)] > values[may_exceed]
        )
        return may_exceed


def build_upper_bound_sketch(
    rows: DataFrame, key: Column, value: Column
) -> UpperBoundSketch:
    """Build an `UpperBoundSketch` of every `key` in `rows`. Keys in the same cell share a bound."""
    size = min(rows.count() + 1, MAX_FILTER_BYTES // 8)
    cell = (shiftrightunsigned(key, 1) % size).cast("int").alias("cell")
    cell_maxima = rows.groupBy(cell).agg(F.max(value).alias("most")).toArrow()
    cells = np.full(size, np.iinfo(np.int64).min)
    cells[cell_maxima["cell"].to_numpy()] = cell_maxima["most"].to_numpy()
    return UpperBoundSketch(
        build_bloom_filter(rows, key), rows.sparkSession.sparkContext.broadcast(cells)
    )


def build_bloom_filter(rows: DataFrame, key: Column) -> BloomFilter:
    """Build a Bloom filter of every `key` in `rows`. Scans `rows` twice."""
    size = min(rows.count() // _KEYS_PER_WORD + 1, MAX_FILTER_BYTES // 8)
    masks = (
        expr(f"shiftleft(1L, int(shiftright(key, {offset}) & 63))")
        for offset in _BIT_PLACES
    )
    populated_words = (
        rows.select(key.alias("key"))
        .groupBy(
            (shiftrightunsigned("key", _WORD_PLACE) % size).cast("int").alias("word")
        )
        .agg(bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[populated_words["word"].to_numpy()] = populated_words["bits"].to_numpy()
    return BloomFilter(rows.sparkSession.sparkContext.broadcast(words.view(np.uint64)))


def build_bloom_filter_from_arrays(rows: DataFrame, keys: Column) -> BloomFilter:
    """Build a Bloom filter from an array or packed binary column. Keys are shuffled packed."""
    rows = rows.select(keys.alias("keys"))
    length = (
        octet_length("keys") / 8
        if rows.dtypes[0][1] == "binary"
        else array_size("keys")
    )
    num_keys = int(rows.agg(zeroifnull(F.sum(length))).first()[0])
    size = min(num_keys // _KEYS_PER_WORD + 1, MAX_FILTER_BYTES // 8)
    num_partitions = num_keys // SLICE_KEYS + 1

    def partition_by_word(batch: pa.RecordBatch) -> Columns:
        distinct_keys = _count_keys(_unpack_keys(batch))[0]
        partition_ids = (
            _get_word_indices_and_masks(distinct_keys, size)[0] * num_partitions // size
        )
        order = argsort_small_ints(partition_ids)
        bounds = run_bounds(partition_ids[order])
        return {
            "slice": partition_ids[order[bounds[:-1]]],
            "keys": pack_ragged(distinct_keys[order], bounds),
        }

    def build_partial_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_words = np.zeros(size, np.uint64)
        for batch in batches:
            np.bitwise_or.at(
                local_words, *_get_word_indices_and_masks(_unpack_keys(batch), size)
            )
        if len(nonzero := np.flatnonzero(local_words)):
            yield {
                "word": nonzero[:1],
                "bits": [local_words[nonzero[0] : nonzero[-1] + 1].tobytes()],
            }

    keys_df = map_batches(
        rows, lambda batches: map(partition_by_word, batches), "slice int, keys binary"
    )
    partials_df = map_batches(
        keys_df.repartitionById(num_partitions, "slice"),
        build_partial_filter,
        "word int, bits binary",
    )
    words = np.zeros(size, np.uint64)
    for offset, bits in partials_df.collect():
        words[offset : offset + len(bits) // 8] |= np.frombuffer(bits, np.uint64)
    return BloomFilter(rows.sparkSession.sparkContext.broadcast(words))


def build_duplicate_key_filter(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    expected_keys: int,
) -> BloomFilter:
    """Build a Bloom filter of the keys that `extract_keys` returns more than once across `rows`.

    The keys, roughly `expected_keys` in total, pass through a first-stage filter that is spread
    across tasks, so it has no size limit. A key whose bits are already set is added to the result.
    """
    num_partitions = expected_keys // SLICE_KEYS + 1
    size = expected_keys // num_partitions // _KEYS_PER_WORD + 1
    probes_df = map_batches(
        rows,
        lambda batches: (
            _partition_keys(extract_keys(batch).view(np.uint64), num_partitions)
            for batch in batches
        ),
        "slice int, keys binary",
    )
    duplicates_df = map_batches(
        probes_df.repartitionById(num_partitions, "slice"),
        lambda batches: _find_repeated_keys(batches, size),
        "keys binary",
    )
    with scratch_scope():
        return build_bloom_filter_from_arrays(materialize(duplicates_df), col("keys"))


def might_contain_doc_id(ids_df: DataFrame) -> Column:
    """Return a predicate matching every `doc_id` in the materialized `ids_df`, and few others."""
    key = xxhash64(col("doc_id").cast("long"))
    return build_bloom_filter(ids_df, key).might_hold(key)


def anti_join_by_doc_id(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the `docs` whose `doc_id` is not in `excluded_df`. Most rows avoid the shuffle."""
    excluded_df = materialize(excluded_df.select("doc_id"))
    might_match = might_contain_doc_id(excluded_df)
    false_positives_df = (
        docs.filter(might_match)
        .alias("doc")
        .join(excluded_df.alias("listed"), expr("doc.doc_id <=> listed.doc_id"), "anti")
    )
    return docs.filter(~might_match).union(false_positives_df)


def _unpack_keys(batch: pa.RecordBatch) -> np.ndarray:
    if pa.types.is_list(batch["keys"].type):
        return batch["keys"].flatten().to_numpy().view(np.uint64)
    return unpack_ragged(batch["keys"], np.uint64)[0]


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts."""
    counts = np.bincount(first_occurrence_indices(keys))
    first_indices = np.flatnonzero(counts > 0)
    return keys[first_indices], counts[first_indices]


def _get_word_indices_and_masks(
    keys: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    signed_keys = keys.view(np.int64)
    word_indices = keys >> _WORD_PLACE
    word_indices -= word_indices // size * size
    masks = reduce(
        np.bitwise_or,
        (
            _TWO_BIT_MASKS.take(signed_keys >> offset & 4095)
            for offset in _BIT_PLACES[::2]
        ),
    )
    return word_indices.view(np.int64), masks


def _partition_keys(keys: np.ndarray, num_partitions: int) -> Columns:
    """Pack keys into one row per partition.

    Keeps at most two copies of a key, which is enough to detect duplicates and limits hot-key skew.
    """
    distinct_keys, counts = _count_keys(keys)
    keys = np.repeat(distinct_keys, np.minimum(counts, 2))
    partition_ids = (keys >> 32) * num_partitions >> 32
    order = argsort_small_ints(partition_ids)
    bounds = run_bounds(partition_ids[order])
    return {
        "slice": partition_ids[order[bounds[:-1]]],
        "keys": pack_ragged(keys[order], bounds),
    }


def _find_repeated_keys(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[Columns]:
    seen = np.zeros(size, np.uint64)
    duplicates = [np.zeros(0, np.uint64)]
    for batch in batches:
        keys, counts = _count_keys(_unpack_keys(batch))
        word_indices, masks = _get_word_indices_and_masks(keys, size)
        duplicates.append(keys[(counts > 1) | (seen[word_indices] & masks == masks)])
        np.bitwise_or.at(seen, word_indices, masks)
    keys = _count_keys(np.concatenate(duplicates))[0]
    yield {
        "keys": pack_ragged(
            keys, np.append(np.arange(0, len(keys), _ROW_KEYS), len(keys))
        )
    }
