"""Find windows that share a min-hash with an earlier document, and the resulting candidate spans.

Each document has tens of windows, so records are shuffled in packed rows. A packed row holds many
records for one `slot`, which identifies either a block of texts or a hash partition.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from ordertide.llm import arrays
from ordertide.llm.batches import Columns, split_into_blocks, map_batches, map_groups
from ordertide.operators.combine import union_all

# Target number of records per partition.
SLICE_RECORDS = 1 << 18

_BYTE_RANGE_FIELDS = [("start_byte", "<i4"), ("end_byte", "<i4")]
_SPAN_RANGE_FIELDS = [
    ("doc_id", "<i8"),
    ("first", "<i4"),
    ("last", "<i4"),
    *_BYTE_RANGE_FIELDS,
]
_SOURCE_FIELDS = [("source_id", "<i8"), ("source_start", "<i4"), ("source_end", "<i4")]
_RECORD_DTYPES = {
    "windows": np.dtype([("key", "<i8"), *_SPAN_RANGE_FIELDS]),
    "holders": np.dtype(
        [("key", "<i8"), ("block", "<i8"), ("doc_id", "<i8"), *_BYTE_RANGE_FIELDS]
    ),
    "collisions": np.dtype([*_SPAN_RANGE_FIELDS, *_SOURCE_FIELDS]),
    "sources": np.dtype(
        [
            ("crowd", "<i8"),
            ("context_block", "<i4"),
            ("key", "<i8"),
            *_SPAN_RANGE_FIELDS,
        ]
    ),
}
_CANDIDATE_SCHEMA = (
    "doc_id long, source_id long, first int, start_byte int, end_byte int,"
    " source_start int, source_end int"
)
_INTERVALS_TYPE = "array<struct<first: int, last: int>>"

WINDOW_FIELDS = ("key", "first", "last", "start_byte", "end_byte")
_CLUSTER_SOURCE_SCHEMA = (
    "crowd long, doc_id long, first int, start_byte int, end_byte int,"
    " windows array<struct<key: long, first: int, last: int, start_byte: int, end_byte: int>>"
)


def packed_record_schema(kind: str) -> str:
    """Return the packed row schema for `windows`, `holders`, `collisions` or `sources`."""
    return f"slot long, records int, {kind} binary"


def pack_records(kind: str, slots: np.ndarray, fields: Columns | np.ndarray) -> Columns:
    """Pack the records given by `fields` into one row per distinct slot."""
    records = np.empty(len(slots), _RECORD_DTYPES[kind])
    order = arrays.argsort_small_ints(slots)
    for name in records.dtype.names:
        records[name] = fields[name]
    bounds = arrays.run_bounds(slots[order])
    packed = arrays.to_binary_array(
        records.take(order).view(np.uint8), bounds * records.itemsize
    )
    return {"slot": slots[order[bounds[:-1]]], "records": np.diff(bounds), kind: packed}


def unpack_records(kind: str, batch: pa.RecordBatch) -> np.ndarray:
    """Unpack all rows of a batch into one structured array."""
    return arrays.from_binary_array(batch[kind])[0].view(_RECORD_DTYPES[kind])


def build_collision_columns(
    windows: Columns, own: np.ndarray, holders: Columns, sources: np.ndarray
) -> Columns:
    """Build collision columns pairing `windows` at indices `own` with `holders` at `sources`."""
    return {name: windows[name][own] for name, _ in _SPAN_RANGE_FIELDS} | {
        "source_id": holders["doc_id"][sources],
        "source_start": holders["start_byte"][sources],
        "source_end": holders["end_byte"][sources],
    }


def find_first_collisions(windows: DataFrame) -> DataFrame:
    """Pair each materialized window with its key's first occurrence, if in an earlier document.

    Slots are blocks of texts. Each block sends only its first occurrence of a key to the key's
    partition, which returns the global first. This limits a hot key to one record per block.
    """
    num_partitions = (
        windows.agg(zeroifnull(F.sum("records"))).first()[0] // SLICE_RECORDS + 1
    )

    def partition_by_key(batch: pa.RecordBatch) -> Columns:
        records = unpack_records("windows", batch)
        block_ids = np.repeat(batch["slot"].to_numpy(), batch["records"].to_numpy())
        first_idx = np.flatnonzero(
            _find_first_occurrences(records, records["key"] + block_ids)
            == np.arange(len(records))
        )
        partition_ids = (
            records["key"][first_idx].view(np.uint64) >> 32
        ) * num_partitions >> 32
        return pack_records(
            "holders",
            partition_ids,
            _records_to_columns(records, first_idx) | {"block": block_ids[first_idx]},
        )

    def resolve_first_occurrences(batch: pa.RecordBatch) -> Columns:
        records = unpack_records("holders", batch)
        first_idx = _find_first_occurrences(records, records["key"])
        duplicate_idx = np.flatnonzero(first_idx != np.arange(len(records)))
        block_ids = records["block"][duplicate_idx]
        return pack_records(
            "holders",
            block_ids,
            _records_to_columns(records, first_idx[duplicate_idx])
            | {"block": block_ids},
        )

    def find_block_collisions(batch: pa.RecordBatch) -> Columns:
        local = unpack_records("windows", batch)
        remote = unpack_records("holders", batch)
        occurrences = {
            name: np.append(local[name], remote[name])
            for name in remote.dtype.names
            if name != "block"
        }
        first_idx = _find_first_occurrences(occurrences, occurrences["key"])[
            : len(local)
        ]
        query_idx = np.flatnonzero(occurrences["doc_id"][first_idx] < local["doc_id"])
        block_ids = np.repeat(
            batch["slot"].to_numpy(), batch["records"].fill_null(0).to_numpy()
        )
        return pack_records(
            "collisions",
            block_ids[query_idx],
            build_collision_columns(
                local, query_idx, occurrences, first_idx[query_idx]
            ),
        )

    block_firsts_df = map_batches(
        windows,
        lambda batches: map(partition_by_key, batches),
        packed_record_schema("holders"),
    )
    global_firsts_df = _map_by_slot(
        block_firsts_df, resolve_first_occurrences, packed_record_schema("holders")
    ).drop("records")
    return _map_by_slot(
        union_all([windows, global_firsts_df]),
        find_block_collisions,
        packed_record_schema("collisions"),
    )


def find_colliding_spans(
    collisions: DataFrame, hashes: int, min_votes: int
) -> DataFrame:
    """Find each document's span starts with enough collisions for an `exact` or `near` duplicate.

    All collisions of a document must be in the same packed row.
    """

    def compute_intervals(batch: pa.RecordBatch) -> Columns:
        records = unpack_records("collisions", batch)
        doc_ids, doc_idx = np.unique(records["doc_id"], return_inverse=True)

        def merge_intervals(depth: int) -> pa.Array:
            first, last = _find_overlap_intervals(records, doc_idx, depth)
            mergeable = np.flatnonzero(first[1:] <= last[:-1] + 1)
            first = np.delete(first, mergeable + 1)
            last = np.delete(last, mergeable)
            intervals = arrays.to_struct_array(
                first=first.astype(np.int32), last=last.astype(np.int32)
            )
            return arrays.to_list_array(
                intervals, (first >> 32).searchsorted(np.arange(len(doc_ids) + 1))
            )

        return {
            "doc_id": doc_ids,
            "exact": merge_intervals(hashes),
            "near": merge_intervals(min_votes),
        }

    schema = f"doc_id long, exact {_INTERVALS_TYPE}, near {_INTERVALS_TYPE}"
    return map_batches(
        collisions, lambda batches: map(compute_intervals, batches), schema
    )


def find_candidate_runs(
    collisions: DataFrame, min_votes: int, gather: bool = False
) -> DataFrame:
    """Find runs of collisions between a document and a source where `min_votes` windows overlap.

    All collisions of a document pair must be in one packed row, or in one slot if `gather` is set.
    """

    def compute_runs(batch: pa.RecordBatch) -> Columns:
        records = unpack_records("collisions", batch)
        order = np.lexsort(
            [records[name] for name in ("start_byte", "source_id", "doc_id")]
        )
        return _build_candidate_runs(_records_to_columns(records, order), min_votes)

    if gather:
        return _map_by_slot(collisions, compute_runs, _CANDIDATE_SCHEMA)
    return map_batches(
        collisions, lambda batches: map(compute_runs, batches), _CANDIDATE_SCHEMA
    )


def find_local_candidate_runs(
    windows: Columns, own: np.ndarray, sources: np.ndarray, min_votes: int
) -> Iterator[Columns]:
    """Task-local `find_candidate_runs` for pairs of `windows` with zero-based document ids."""
    doc_ids = windows["doc_id"]
    rank = np.argsort(np.lexsort([windows["start_byte"], doc_ids]))
    pair_ids = doc_ids[own] * (doc_ids.max() + 1) + doc_ids[sources]
    order = np.argsort(pair_ids * len(rank) + rank[own])
    bounds = arrays.run_bounds(pair_ids[order])
    for block in split_into_blocks(np.diff(bounds), SLICE_RECORDS):
        indices = order[bounds[block.start] : bounds[block.stop]]
        yield _build_candidate_runs(
            build_collision_columns(windows, own[indices], windows, sources[indices]),
            min_votes,
        )


def group_cluster_sources(sources_df: DataFrame) -> DataFrame:
    """Group packed `sources` records by `crowd` and `doc_id`, collecting each group's `windows`."""

    def collect_windows(batch: pa.RecordBatch) -> Columns:
        records, sort_keys = unpack_records("sources", batch), (
            "last",
            "first",
            "key",
            "doc_id",
            "crowd",
        )
        records = records.take(np.lexsort([records[name] for name in sort_keys]))
        # A window may appear in several tiles. Keep one tile's copies, as each copy counts as a vote.
        duplicate_bounds = arrays.run_bounds(*(records[name] for name in sort_keys))
        tile_ids = records["context_block"]
        records = _records_to_columns(
            records,
            np.flatnonzero(
                tile_ids
                == np.repeat(tile_ids[duplicate_bounds[:-1]], np.diff(duplicate_bounds))
            ),
        )
        bounds = arrays.run_bounds(records["crowd"], records["doc_id"])
        windows = arrays.to_list_array(
            arrays.to_struct_array(**{name: records[name] for name in WINDOW_FIELDS}),
            bounds,
        )
        return _aggregate_extents(records, bounds[:-1]) | {"windows": windows}

    return _map_by_slot(
        sources_df.filter("sources IS NOT NULL"),
        collect_windows,
        _CLUSTER_SOURCE_SCHEMA,
    )


def _build_candidate_runs(collisions: Columns, min_votes: int) -> Columns:
    """Build candidate runs from collisions sorted by document, source and start byte."""
    pair_offsets = (
        arrays.get_row_indices(
            arrays.run_bounds(collisions["doc_id"], collisions["source_id"])
        )
        << 32
    )
    running_max_end = np.maximum.accumulate(pair_offsets + collisions["end_byte"])
    is_run_start = np.append(
        True, (pair_offsets + collisions["start_byte"])[1:] > running_max_end[:-1]
    )
    run_ids = np.unique(
        _find_overlap_intervals(collisions, np.cumsum(is_run_start) - 1, min_votes)[0]
        >> 32
    )
    return {
        name: values[run_ids]
        for name, values in _aggregate_extents(
            collisions, np.flatnonzero(is_run_start)
        ).items()
    }


def _aggregate_extents(columns: Columns, group_starts: np.ndarray) -> Columns:
    """Aggregate each group, taking the maximum of end offsets and the minimum of other fields."""
    reducers = {"end_byte": np.maximum, "source_end": np.maximum}
    return {
        name: reducers.get(name, np.minimum).reduceat(columns[name], group_starts)
        for name in columns
    }


def _map_by_slot(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_groups(
        rows, ["slot"], lambda batch, _: [func(batch)], schema, multiplies=False
    )


def _records_to_columns(
    records: np.ndarray, indices: np.ndarray
) -> dict[str, np.ndarray]:
    records = records.take(indices)
    return {name: records[name] for name in records.dtype.names}


def _find_first_occurrences(holders: Columns, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence, ordered by `doc_id` and then `start_byte`."""
    group_ids = arrays.first_occurrence_indices(keys.view(np.uint64))
    doc_ids = holders["doc_id"]
    sentinel = 2**31 - 1
    starts = np.where(
        doc_ids == arrays.min_per_group(group_ids, doc_ids)[group_ids],
        holders["start_byte"],
        sentinel,
    )
    ranks = starts.astype(np.int64) << 32 | np.arange(len(keys))
    return arrays.min_per_group(group_ids, ranks)[group_ids] & 2**32 - 1


def _find_overlap_intervals(
    windows: Columns, group_ids: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return the sorted endpoints of intervals where at least `depth` of a group's windows overlap.

    With starts and ends sorted independently, an interval runs from start `i` to end
    `i - (depth - 1)`. Windows from the same hash function never overlap. The high 32 bits of each
    endpoint hold its group id.
    """
    starts, ends = (
        np.sort((group_ids << 32) + windows[name]) for name in ("first", "last")
    )
    starts = starts[depth - 1 :]
    nonempty = np.flatnonzero(starts <= ends[: len(starts)])
    return [starts[nonempty], ends[nonempty]]
