"""Tiled join of query windows to source windows on min-hash, with early candidate pruning.

Most documents that share a line share nothing else. Each window therefore carries its surrounding
shingles, and a tile emits a pair only if their overlap is large enough for a similar passage.
"""

from collections import deque
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    pmod,
    xxhash64,
    zeroifnull,
)

from ordertide.llm import arrays
from ordertide.llm.batches import Columns, split_into_blocks, map_groups
from ordertide.llm.collisions import (
    SLICE_RECORDS,
    build_collision_columns,
    packed_record_schema,
    pack_records,
)
from ordertide.llm.compact_windows import Windows, similarity_candidate_mask
from ordertide.operators.combine import union_all

# Approximate number of windows per tile from each side of the join.
TILE_WINDOWS = 4096

# Shingles compared per step, and the minimum number of sources for a shingle to be common in a tile.
_STEP_SHINGLES, _COMMON_HOLDERS = 1 << 18, 8

# A query window is compared with a band of this many sources at once, using one bit per source.
_BAND = 16

# An index entry packs a tile (12 bits), a shingle (30 bits) and a source (21 bits).
_INDEX_TILES, _ROW_BITS = 1 << 12, 21

_ECHO, _MIN_HASH = 1, 2
_QUERY_WINDOW_COLUMNS = ["doc_id", "first", "last", "start_byte", "end_byte"]

# The kinds of packed records a tile emits, and the two key columns hashed to assign their slot.
_MATCH_KEY_COLUMNS = {
    "collisions": ("doc_id", "source_id"),
    "sources": ("crowd", "doc_id"),
}

# Source slices are sized on the assumption that each source is listed for this many clusters.
_CLUSTERS_PER_KEY = 8

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def encode_source_shingles(
    windows: Windows,
    shingles: np.ndarray,
    bounds: np.ndarray,
    is_selected: np.ndarray,
    width: int,
) -> pa.Array:
    """Pack the selected shingles of each window as 30-bit hashes."""
    start = bounds[windows.text] + windows.first
    end = bounds[windows.text] + windows.last + width
    selected = np.flatnonzero(is_selected)
    offsets = selected.searchsorted(start)
    counts = selected.searchsorted(end) - offsets
    return _pack_shingles(
        _truncate_hashes(shingles[selected])[arrays.ranges(offsets, counts)], counts
    )


def encode_query_contexts(
    windows: Windows,
    shingles: np.ndarray,
    bounds: np.ndarray,
    is_selected: np.ndarray,
    width: int,
    min_hashes: np.ndarray,
) -> pa.Array:
    """Pack all shingles of each window with two flag bits, zeroing the unselected hashes."""
    sizes = windows.last + width - windows.first
    positions = arrays.ranges(bounds[windows.text] + windows.first, sizes)
    context = np.where(is_selected, _truncate_hashes(shingles), 0)[positions]
    order = arrays.argsort_hashes(shingles)
    previous = np.full(len(shingles), -1)
    repeats = np.flatnonzero(np.diff(shingles[order]) == 0)
    previous[order[repeats + 1]] = order[repeats]
    context[
        previous[positions] >= np.repeat(bounds[windows.text] + windows.first, sizes)
    ] |= _ECHO
    context[shingles[positions] == np.repeat(min_hashes, sizes)] |= _MIN_HASH
    return _pack_shingles(context, sizes)


def repeated_shingle_mask(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the shingles that already occurred earlier in the same row."""
    return arrays.first_occurrence_indices(
        arrays.salt_by_row(shingles, bounds)
    ) < np.arange(len(shingles))


def find_candidate_collisions(
    queries: DataFrame,
    sources: DataFrame,
    key_counts: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """Find the collisions of each window in `queries` with all earlier `sources` that may be similar.

    Results are packed records, and those for the same document pair share a slot. Windows in a
    cluster (`crowd`) emit no `collisions`. Instead, the candidate sources of any of its windows are
    listed for the whole cluster in the `sources` column.

    `key_counts` estimates the query (`context`) and source (`offers`) windows per key. Only skewed
    keys that exceed one tile are broadcast, so both sides are read and shuffled once.
    """
    sides = {"context": queries, "offers": sources}
    skewed_keys = key_counts.filter(greatest(*sides) > TILE_WINDOWS).select(
        "key",
        *(ceil(col(side) / TILE_WINDOWS).alias(f"{side}_blocks") for side in sides),
    )

    counts = (col("context") * ceil("offers"), ceil("offers") * _CLUSTERS_PER_KEY)
    max_records = key_counts.agg(
        *(zeroifnull(F.sum(count)) for count in counts)
    ).first()
    slice_counts = {
        kind: n // SLICE_RECORDS + 1
        for kind, n in zip(_MATCH_KEY_COLUMNS, max_records, strict=True)
    }

    def assign_tiles(side: str, other_side: str, *extra_columns: str) -> DataFrame:
        return (
            sides[side]
            .select("key", *_QUERY_WINDOW_COLUMNS, side, *extra_columns)
            .join(broadcast(skewed_keys), "key", "left")
            .fillna(1, ["context_blocks", "offers_blocks"])
            .withColumn(
                f"{side}_block",
                pmod(xxhash64(*_QUERY_WINDOW_COLUMNS), col(f"{side}_blocks")),
            )
            .withColumn(
                f"{other_side}_block",
                expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
            )
            .drop("context_blocks", "offers_blocks")
        )

    def pack_by_slot(kind: str, fields: Columns) -> Columns:
        first_key, second_key = (
            fields[name].view(np.uint64) for name in _MATCH_KEY_COLUMNS[kind]
        )
        rows = pack_records(
            kind,
            arrays.mix64(arrays.mix64(first_key) + second_key) % slice_counts[kind],
            fields,
        )
        return dict.fromkeys(_MATCH_KEY_COLUMNS, pa.nulls(len(rows["slot"]))) | rows

    def join_tiles(batch: pa.RecordBatch, tiles: np.ndarray) -> Iterator[Columns]:
        columns = {
            name: batch[name].fill_null(0).to_numpy()
            for name in (*tile_keys, "crowd", *_QUERY_WINDOW_COLUMNS)
        }
        is_query, in_cluster = (
            np.asarray(batch[name].is_valid()) for name in ("context", "crowd")
        )
        rows, bounds = _select_probe_and_prior_rows(
            is_query & ~in_cluster, ~is_query, tiles
        )
        for query_idx, source_idx in find_candidate_pairs(
            batch.take(rows), bounds, width, threshold
        ):
            yield pack_by_slot(
                "collisions",
                build_collision_columns(
                    columns, rows[query_idx], columns, rows[source_idx]
                ),
            )
        rows, bounds = _select_probe_and_prior_rows(in_cluster, ~is_query, tiles)
        for query_idx, source_idx in _generate_pairs_by_block(
            _find_pooled_pairs, batch.take(rows), bounds, width, threshold
        ):
            fields = {
                name: values[rows[source_idx]] for name, values in columns.items()
            }
            yield pack_by_slot(
                "sources", fields | {"crowd": columns["crowd"][rows[query_idx]]}
            )

    tiled = union_all(
        [assign_tiles("context", "offers", "crowd"), assign_tiles("offers", "context")]
    )
    tile_keys = ["key", "context_block", "offers_block"]
    schema = f"{packed_record_schema('collisions')}, sources binary"
    return map_groups(tiled, tile_keys, join_tiles, schema, ["doc_id"])


def find_candidate_pairs(
    rows: pa.RecordBatch, tiles: np.ndarray, width: int, threshold: float
) -> Pairs:
    """Yield the row pairs for `find_candidate_collisions`. Each tile must be sorted by `doc_id`."""
    return _generate_pairs_by_block(_find_context_pairs, rows, tiles, width, threshold)


def _select_probe_and_prior_rows(
    is_query: np.ndarray, is_source: np.ndarray, tiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select query rows and the sources preceding one in their tile, with the new tile bounds."""
    tile_ids = arrays.get_row_indices(tiles)
    query_offsets = arrays.bounds_of(is_query)
    rows = np.flatnonzero(
        is_query | is_source & (query_offsets[:-1] < query_offsets[tiles[tile_ids + 1]])
    )
    return rows, arrays.run_bounds(tile_ids[rows])


def _generate_pairs_by_block(
    find_pairs: Callable[..., Pairs],
    batch: pa.RecordBatch,
    tiles: np.ndarray,
    *match_args: float,
) -> Pairs:
    for block in _split_index_blocks(batch, tiles):
        bounds = tiles[block.start : block.stop + 1]
        for query_idx, source_idx in find_pairs(
            batch[bounds[0] : bounds[-1]], bounds - bounds[0], *match_args
        ):
            yield query_idx + bounds[0], source_idx + bounds[0]


def _split_index_blocks(batch: pa.RecordBatch, tiles: np.ndarray) -> Iterator[slice]:
    """Split the tiles into blocks of at most `_INDEX_TILES`.

    Excluding its last tile, each block has fewer than `_STEP_SHINGLES` shingles.
    """
    sizes = sum(
        np.diff(_unpack_shingles(batch[side])[1][tiles])
        for side in ("context", "offers")
    )
    return split_into_blocks(
        np.maximum(sizes, _STEP_SHINGLES // _INDEX_TILES), _STEP_SHINGLES
    )


def _find_pooled_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, width: int, threshold: float
) -> Pairs:
    """Pair a cluster's last row in each tile with earlier sources that sufficiently overlap its pool.

    The pool is the union of the cluster's context shingles in that tile, so no source is missed.
    """
    (context, bounds), (source_shingles, source_bounds) = map(
        _unpack_shingles, (batch["context"], batch["offers"])
    )
    tile_ids = arrays.get_row_indices(tiles)
    cluster_ids = batch["crowd"].fill_null(0).to_numpy()
    query_rows = np.flatnonzero(np.diff(bounds))
    query_rows = query_rows[np.lexsort([cluster_ids[query_rows], tile_ids[query_rows]])]
    pool_bounds = arrays.run_bounds(tile_ids[query_rows], cluster_ids[query_rows])
    pool_ids = np.zeros(len(tile_ids), np.int64)
    pool_ids[query_rows], last_rows = (
        arrays.get_row_indices(pool_bounds),
        query_rows[pool_bounds[1:] - 1],
    )
    # Matched repeats count toward a span's similarity without adding distinct shingles.
    min_overlap = (
        threshold * width - arrays.sum_per_row(context & _ECHO > 0, bounds)
    ).astype(np.int64)
    min_overlap = np.minimum.reduceat(min_overlap[query_rows], pool_bounds[:-1])
    index = np.sort(
        _encode_index_entries(0, context)
        | np.repeat(_encode_index_entries(tile_ids, 0) | pool_ids, np.diff(bounds))
    )
    index = index[arrays.run_bounds(index)[:-1]]
    key_bounds = arrays.run_bounds(index >> _ROW_BITS)
    shingle_rows = arrays.get_row_indices(source_bounds)
    matches = arrays.find_in_sorted(
        index[key_bounds[:-1]] & -1 << _ROW_BITS,
        _encode_index_entries(tile_ids[shingle_rows], source_shingles),
    )
    counts = np.where(matches < 0, 0, np.diff(key_bounds)[matches])
    for block in split_into_blocks(
        arrays.sum_per_row(counts, source_bounds), _STEP_SHINGLES
    ):
        span = slice(source_bounds[block.start], source_bounds[block.stop])
        matched_pools = (
            index[arrays.ranges(key_bounds[matches[span]], counts[span])]
            & (1 << _ROW_BITS) - 1
        )
        pairs = (
            np.repeat(shingle_rows[span], counts[span]) * len(last_rows) + matched_pools
        )
        pairs, overlap = np.unique(pairs, return_counts=True)
        source_rows, pool_idx = np.divmod(pairs, len(last_rows))
        is_candidate = (overlap >= min_overlap[pool_idx]) & (
            source_rows < last_rows[pool_idx]
        )
        yield last_rows[pool_idx[is_candidate]], source_rows[is_candidate]


def _find_context_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, width: int, threshold: float
) -> Pairs:
    """Pair each query row with earlier sources in its tile that sufficiently overlap its context.

    If a context's common shingles are too few for a similar passage, a source must also contain a
    rare one. In that case candidates are generated from the rare shingles only, and the common
    shingles are looked up just for those candidates.
    """
    (context, bounds), (source_shingles, source_bounds) = map(
        _unpack_shingles, (batch["context"], batch["offers"])
    )
    tile_ids = arrays.get_row_indices(tiles)
    shingle_rows = arrays.get_row_indices(bounds)
    sizes = np.diff(bounds)
    doc_bounds = arrays.run_bounds(tile_ids, batch["doc_id"].to_numpy())
    source_rows = np.flatnonzero(np.diff(source_bounds))
    source_sizes = np.diff(source_bounds)
    source_offsets = arrays.bounds_of(source_sizes > 0)
    tile_offsets = source_offsets[tiles[tile_ids]]
    prior_counts = (
        source_offsets[doc_bounds[arrays.get_row_indices(doc_bounds)]] - tile_offsets
    )
    source_keys = np.repeat(
        _encode_index_entries(tile_ids, 0) | source_offsets[:-1] - tile_offsets,
        source_sizes,
    )
    index = np.sort(_encode_index_entries(0, source_shingles) | source_keys)
    # Repetitive text produces many duplicate index entries and probes, so deduplicate them.
    index = index[arrays.run_bounds(index)[:-1]]
    query_keys = _encode_index_entries(tile_ids[shingle_rows], context)
    probes = np.flatnonzero((context >> 2 > 0) & (prior_counts > 0)[shingle_rows])
    starts, counts = np.zeros((2, len(context)), np.int64)
    limits = query_keys[probes] | prior_counts[shingle_rows[probes]]
    key_bounds = arrays.run_bounds(limits)
    low, high = (
        index.searchsorted(limits[key_bounds[:-1]] & mask)
        for mask in (-1 << _ROW_BITS, -1)
    )
    starts[probes], counts[probes] = (
        np.repeat(x, np.diff(key_bounds)) for x in (low, high - low)
    )
    is_repeat = context & _ECHO > 0
    is_min_hash = context & _MIN_HASH > 0

    is_common = counts >= np.maximum(prior_counts // 4, _COMMON_HOLDERS)[shingle_rows]
    matches_on_common = (
        similarity_candidate_mask(is_common, is_repeat, bounds, width, threshold)
        & is_min_hash
    )
    is_common &= (arrays.sum_per_row(matches_on_common, bounds) == 0)[shingle_rows]
    counts[is_common] = 0
    min_overlap = (threshold * (width - arrays.sum_per_row(is_repeat, bounds))).astype(
        np.int64
    )
    min_overlap = np.maximum(min_overlap - arrays.sum_per_row(is_common, bounds), 1)

    # From here on, each index entry covers a band, with a bitmask of the sources that have the shingle.
    band_bounds = arrays.run_bounds(index // _BAND)
    bitmasks = arrays.sum_per_row(
        np.uint16(1) << (index & _BAND - 1).astype(np.uint16), band_bounds
    )
    index, entry_ids = index[band_bounds[:-1]] & -_BAND, np.append(
        arrays.get_row_indices(band_bounds), 0
    )
    band_ids = (index & (1 << _ROW_BITS) - 1) // _BAND
    band_counts = -(-prior_counts // _BAND)
    counts = np.where(
        counts > 0, entry_ids[starts + counts - 1] - entry_ids[starts] + 1, 0
    )
    starts = entry_ids[starts]
    posting_counts = arrays.sum_per_row(counts, bounds)
    max_size = sizes.max()
    query_rows = np.flatnonzero(posting_counts >= min_overlap)
    weights = np.maximum(
        posting_counts + band_counts,
        np.minimum(posting_counts // min_overlap, band_counts) * max_size,
    )
    for block in split_into_blocks(weights[query_rows], _STEP_SHINGLES):
        rows = query_rows[block]
        pair_bounds = arrays.bounds_of(band_counts[rows])
        positions = arrays.ranges(bounds[rows], sizes[rows])
        matches = arrays.ranges(starts[positions], counts[positions])
        pair_idx, query_idx = band_ids[matches] + np.repeat(
            pair_bounds[:-1], posting_counts[rows]
        ), arrays.get_row_indices(pair_bounds)
        candidates = np.flatnonzero(
            np.bincount(pair_idx, minlength=len(query_idx))
            >= min_overlap[rows[query_idx]]
        )
        if not len(candidates):
            continue
        query_idx, band_starts = (
            query_idx[candidates],
            (candidates - pair_bounds[query_idx[candidates]]) * _BAND,
        )
        # Shingles of pruned pairs are all written to one scratch row at the end.
        match_bits = np.zeros((len(candidates) + 1, max_size), np.uint16)
        target_rows = np.full(pair_bounds[-1], len(candidates))
        target_rows[candidates] = np.arange(len(candidates))
        offsets = np.repeat(
            positions - bounds[shingle_rows[positions]], counts[positions]
        )
        match_bits.ravel()[(target_rows * max_size)[pair_idx] + offsets] = bitmasks[
            matches
        ]
        common_idx = positions[is_common[positions]]
        low, high = (
            common_idx.searchsorted(bounds[end])[query_idx] for end in (rows, rows + 1)
        )
        pair_idx, common_idx = (
            np.repeat(target_rows[candidates], high - low),
            common_idx[arrays.ranges(low, high - low)],
        )
        matches = arrays.find_in_sorted(
            index, query_keys[common_idx] | band_starts[pair_idx]
        )
        match_bits[pair_idx, common_idx - bounds[shingle_rows[common_idx]]] = np.where(
            matches < 0, 0, bitmasks[matches]
        )
        flags = context.take(
            bounds[rows, None] + np.arange(max_size), mode="clip"
        ).astype(np.uint8)
        bit_idx, pair_idx = _candidate_match_mask(
            match_bits[:-1], flags[query_idx], width, threshold
        ).nonzero()
        query_idx, source_idx = (
            rows[query_idx[pair_idx]],
            band_starts[pair_idx] + bit_idx,
        )
        is_prior = source_idx < prior_counts[query_idx]
        yield query_idx[is_prior], source_rows[
            (tile_offsets[query_idx] + source_idx)[is_prior]
        ]


def _candidate_match_mask(
    match_bits: np.ndarray, flags: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return, per bit and row of `match_bits`, whether a span around a min-hash may be similar.

    Applies the same rule as `similarity_candidate_mask`. A running score rises with each matched
    shingle and falls with each missing one, so it must be at least as high at the end of a span as
    at its start.
    """
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    gain = denominator - numerator
    sentinel = denominator * match_bits.shape[1] + 1
    dtype = np.promote_types(np.int16, np.min_scalar_type(-4 * sentinel))
    costs = np.where(flags & _ECHO, dtype.type(gain), dtype.type(denominator))
    anchor_penalties = np.where(
        flags & _MIN_HASH, dtype.type(0), dtype.type(2 * sentinel)
    )
    bit_idx = np.arange(_BAND, dtype=np.int16)[:, None]
    score = np.zeros((_BAND, len(match_bits)), dtype)
    is_candidate = np.zeros((_BAND, len(match_bits)), bool)
    # Minimum score before a matched shingle: up to each of the last `width` positions, and up to a
    # min-hash.
    prefix_mins = deque([score + sentinel] * width, width)
    anchored_min = score + sentinel
    columns = (
        matrix.T.copy()
        for matrix in (~match_bits.view(np.int16), costs, anchor_penalties)
    )
    for missing, cost, anchor_penalty in zip(*columns, strict=True):
        missing = (missing >> bit_idx & 1).astype(dtype, copy=False)
        missing_penalty = missing * sentinel
        prefix_mins.append(np.minimum(prefix_mins[-1], score + missing_penalty))
        np.minimum(anchored_min, prefix_mins[-1] + anchor_penalty, out=anchored_min)
        score += gain - missing * cost
        is_candidate |= score - missing_penalty >= np.maximum(
            prefix_mins[0], anchored_min
        )
    return is_candidate


def _encode_index_entries(
    tile_ids: np.ndarray | int, shingles: np.ndarray | int
) -> np.ndarray:
    return (np.int64(tile_ids) << 30 | shingles >> 2) << _ROW_BITS


def _truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    return (np.maximum(shingles >> 34, 1) << 2).astype(np.uint32)


def _pack_shingles(shingles: np.ndarray, counts: np.ndarray) -> pa.Array:
    return arrays.pack_ragged(shingles, arrays.bounds_of(counts))


def _unpack_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.unpack_ragged(column, np.uint32)
