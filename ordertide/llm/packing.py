"""Best-fit packing of document pieces into training sequences, using hierarchical residual packing.

Each partition packs its own pieces and finalizes the nearly full sequences, so very few tokens are
shuffled. Underfilled sequences are merged up a tree: each node repacks those of its `FAN_IN`
children, treating each sequence as one item, until a single node remains.

Input sorted by length can produce more underfilled sequences than the tree can handle. In that
case, all underfilled sequences are unpacked and a global best-fit plan is computed from the
histogram of their piece lengths.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    raise_error,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from ordertide.llm.tokens import tokenize_and_split, default_tokenizer_path
from ordertide.operators.combine import lookup_join, union_all
from ordertide.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# A sequence is finalized once it reaches this fill ratio.
MIN_FILL_RATIO = 0.98

# A task packs about WINDOW_PIECES pieces at a time. Each node promotes its least-filled sequences,
# up to WINDOW_PIECES // FAN_IN pieces, and defers its other underfilled ones to the final pass.
WINDOW_PIECES = 16_384
FAN_IN = 16

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "length long, node int, sequence_id long, offset long, is_full boolean, climbs boolean"
_PLAN_SCHEMA = "length long, first_rank long, end_rank long, first_bin long, per_bin long, filled long"

# A sequence ID encodes its first piece: partition ID in the high bits, row index in the low bits.
_PLACE_BITS = 33

# Equal-length pieces are ranked in slices of this many sequence IDs to avoid skewing one task.
_SLICE = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each row of `docs`, append `end_id`, and pack the pieces as in `pack_pieces`.

    Only documents longer than `capacity` are split, and all pieces except the first are full. Each
    piece has `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` and, if `keep_ids` is set, the token `ids` (little-endian uint32).

    Null or empty text yields one piece containing only `end_id`. Null document IDs and duplicate
    rows get no special handling, and other columns are ignored. The tokenizer file only needs to
    exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = StructType.fromDDL(
        f"{_PIECE_SCHEMA}, ids binary" if keep_ids else _PIECE_SCHEMA
    )

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = tokenize_and_split(
            batches, Tokenizer.from_str(tokenizer_bc.value), capacity, end_id
        )
        rows = (
            (batch.select(schema.names).to_struct_array(), batch["length"])
            for batch in pieces
        )
        return _pack_partition(rows, capacity)

    texts = docs.selectExpr("bigint(doc_id)", "make_valid_utf8(text) AS text")
    return _merge_levels(
        texts.mapInArrow(tokenize_and_pack, _level_schema(schema)), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Only `length` is read. Null is treated as 0, and a length that is negative or exceeds `capacity`
    fails the job. Every row, including duplicates, is assigned exactly once, and equal lengths are
    packed in input order. Existing `sequence_id` and `offset` columns are overwritten.
    """
    length = zeroifnull("length").cast("long")
    length_error = raise_error(f"a piece's length must lie between 0 and {capacity}")
    validated = when(length.between(0, capacity), length).otherwise(length_error)
    first_level = pieces.select(
        struct("*").alias("row"), validated.alias("length")
    ).mapInArrow(
        lambda batches: _pack_partition((batch.columns for batch in batches), capacity),
        _level_schema(pieces.schema),
    )
    return _merge_levels(first_level, capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group `pack_documents` output into one row per sequence, with `ids` and `pieces` metadata."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin ID (the index of the bin's first item) and its offset within the bin.
    """
    bin_ids = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_index = bisect_left(free_spaces, size)
        free_space = capacity
        bin_id = item
        if best_index < len(free_spaces):
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets


def _level_schema(piece: StructType) -> StructType:
    return StructType(
        [StructField("row", piece), *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )


def _merge_levels(first_level: DataFrame, capacity: int) -> DataFrame:
    finished, level = [], materialize(first_level)
    while not level.filter("climbs AND node > 0").isEmpty():
        finished.append(level.filter("NOT climbs"))
        parents = level.filter("climbs").withColumn(
            "node", expr(f"int(node div {FAN_IN})")
        )
        level = materialize(
            parents.groupBy("node").applyInArrow(
                lambda rows: _repack(rows, capacity), level.schema
            )
        )
    packed = union_all([*finished, level])
    if not packed.filter("NOT is_full AND NOT climbs").isEmpty():
        next_id = packed.agg(F.max("sequence_id")).first()[0] + 1
        repacked = _pack_by_length_counts(
            packed.filter("NOT is_full"), capacity, next_id
        )
        packed = union_all([packed.filter("is_full"), repacked])
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return packed.select(row.alias("row")).select("row.*")


def _pack_by_length_counts(
    pieces: DataFrame, capacity: int, first_id: int
) -> DataFrame:
    """Pack any number of `pieces` with a global best-fit plan, using their rank per length."""
    pieces = pieces.withColumn("slice", expr(f"sequence_id div {_SLICE}"))
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    slices = materialize(
        pieces.groupBy("length", "slice").count().withColumn("earlier", base_rank)
    )
    counts = dict(slices.groupBy("length").sum("count").collect())
    plan = pieces.sparkSession.createDataFrame(
        list(_best_fit_plan(counts, capacity)), _PLAN_SCHEMA
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "sequence_id", "offset"
    )
    return (
        lookup_join(pieces, slices, ["length", "slice"])
        .withColumn("rank", col("earlier") + row_number().over(slice_window) - 1)
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row",
            f"{first_id} + first_bin + (rank - first_rank) div per_bin AS sequence_id",
            "filled + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def _best_fit_plan(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Run best-fit decreasing on a histogram of item sizes, yielding `_PLAN_SCHEMA` rows."""
    # Runs of identical bins: (free space, first bin, bin count). Start with one empty bin per item.
    runs = [(capacity, 0, sum(counts.values()))]
    for size, count in sorted(counts.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_bin, num_bins = runs.pop(bisect_left(runs, (size,)))
            per_bin = min(free_space // size, count - rank) if size else count
            used_bins = min(num_bins, (count - rank) // per_bin)
            yield size, rank, rank + used_bins * per_bin, first_bin, per_bin, capacity - free_space
            rank += used_bins * per_bin
            insort(runs, (free_space - per_bin * size, first_bin, used_bins))
            if used_bins < num_bins:
                insort(runs, (free_space, first_bin + used_bins, num_bins - used_bins))


def _pack_partition(
    pieces: Iterable[tuple[pa.Array, pa.Array]], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows by length in windows, carrying underfilled sequences over to the next window."""
    node, window = TaskContext.get().partitionId(), []
    next_id = node << _PLACE_BITS
    for rows, lengths in pieces:
        initial_placement = {
            "node": np.full(len(rows), node, np.int32),
            "sequence_id": next_id + np.arange(len(rows)),
            "offset": np.zeros(len(rows), np.int64),
            "is_full": np.zeros(len(rows), bool),
            "climbs": np.ones(len(rows), bool),
        }
        window.append(
            pa.record_batch({"row": rows, "length": lengths, **initial_placement})
        )
        next_id += len(rows)
        if sum(map(len, window)) >= WINDOW_PIECES:
            packed = _repack(pa.Table.from_batches(window), capacity).to_batches()
            yield from (batch.filter(pc.invert(batch["climbs"])) for batch in packed)
            window = [
                pa.concat_batches([batch.filter(batch["climbs"]) for batch in packed])
            ]
    if window:
        yield from _repack(pa.Table.from_batches(window), capacity).to_batches()


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack `pieces` into fewer sequences, treating each existing sequence as a single item."""
    ids, item_index = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
    lengths = pieces["length"].to_numpy()
    bin_ids, offsets = best_fit_decreasing(
        np.bincount(item_index, lengths).astype(np.int64), capacity
    )
    piece_bins = bin_ids[item_index]
    token_counts = np.bincount(piece_bins, lengths)
    piece_counts = np.bincount(piece_bins)
    fill_order = np.argsort(token_counts, kind="stable")
    is_full = token_counts >= MIN_FILL_RATIO * capacity
    is_promoted = ~is_full
    is_promoted[
        fill_order[np.cumsum(piece_counts[fill_order]) > WINDOW_PIECES // FAN_IN]
    ] = False
    placement = {
        "sequence_id": ids[piece_bins],
        "offset": pieces["offset"].to_numpy() + offsets[item_index],
        "is_full": is_full[piece_bins],
        "climbs": is_promoted[piece_bins],
    }
    columns = [placement.get(name, pieces[name]) for name in pieces.schema.names]
    return pa.table(columns, schema=pieces.schema)
