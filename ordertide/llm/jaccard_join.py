"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of candidates.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives that match on a MinHash signature band share an LSH bucket. Large buckets are
   split into blocks, and each pair of blocks forms a tile of bounded size.
3. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as its
   posterior probability of reaching the threshold falls below the tolerance.
4. Text is joined in only for the remaining pairs, which are verified by exact similarity.

Candidate pairs are never exploded into rows, and buckets and neighbor lists are not capped. There
are no false positives; the false negative probability is on the order of the tolerance.

A text shorter than a shingle is treated as one shingle. A text that is null or has no words matches
nothing. Rows with a null id are dropped, and duplicate ids keep the row with the maximum text. The
threshold is inclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from ordertide.llm import arrays
from ordertide.llm.batches import (
    BLOCK_BYTES,
    Columns,
    annotate_documents,
    split_into_blocks,
    map_groups,
)
from ordertide.llm.bloom import might_contain_doc_id, anti_join_by_doc_id
from ordertide.llm.documents import deduplicate_by_id
from ordertide.llm.minhash import (
    SIGNATURE_VALUES,
    VALUE_BYTES,
    Pruner,
    compute_signatures,
)
from ordertide.llm.words import Words
from ordertide.operators.combine import lookup_join
from ordertide.operators.graphs import find_component_roots
from ordertide.session import materialize

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TOLERANCE = 1e-6

# Approximate limits on documents and text bytes per side of a tile; the tighter one applies.
TILE_DOCUMENTS = 256
TILE_BYTES = 2 << 20

_PAIR_BATCH_SIZE = 100_000
_SET_KEY_COLUMNS = ["set_hash", "set_check"]


@dataclass(frozen=True)
class JaccardJoinResult:
    """Document similarity graph, stored as edges between representatives plus a membership table.

    `members` maps each `doc_id` to its `representative` and the size of that group (`copies`).
    """

    members: DataFrame
    _links: DataFrame

    def pairs(self) -> DataFrame:
        """Return each edge between representatives once: `doc_id` < `other_id`, `similarity`."""
        edges = self._links.select("doc_id", inline("partners"))
        return edges.selectExpr(
            "least(doc_id, id) AS doc_id",
            "greatest(doc_id, id) AS other_id",
            "similarity",
        )

    def classes(self) -> DataFrame:
        """Return `doc_id`, `class_id` and `n_links` (count of similar documents) per document.

        A class is a connected component of the similarity graph, identified by its smallest id.
        """
        edges = materialize(self._links.drop("partners"))
        roots = find_component_roots(edges.select("doc_id", "root")).toDF(
            "representative", "root"
        )
        degrees = edges.groupBy(col("doc_id").alias("representative")).agg(
            F.sum("linked").alias("linked")
        )
        degrees_with_roots = degrees.join(roots, "representative", "left")
        return lookup_join(
            self.members, degrees_with_roots, "representative", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(root, representative) AS class_id",
            "copies - 1 + zeroifnull(linked) AS n_links",
        )


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = TOLERANCE,
) -> JaccardJoinResult:
    """Find pairs of `docs` with similarity of at least `threshold`. Extra columns are ignored."""
    return _run_jaccard_join(
        deduplicate_by_id(docs.select("doc_id", "text")),
        threshold,
        shingle_words,
        tolerance,
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    clusters = _run_jaccard_join(
        docs.select("doc_id", "text"), threshold, SHINGLE_WORDS, TOLERANCE
    ).classes()
    return anti_join_by_doc_id(docs, clusters.filter("doc_id <> class_id"))


def _run_jaccard_join(
    docs: DataFrame, threshold: float, shingle_words: int, tolerance: float
) -> JaccardJoinResult:
    pruner = Pruner.for_threshold(threshold, tolerance)
    schema = "bytes long, size int, set_hash long, set_check long, signature binary"
    sketches = materialize(
        annotate_documents(
            docs, lambda texts: _compute_sketches(texts, shingle_words), schema
        ).drop("text")
    )
    representatives = materialize(
        sketches.filter("size > 0")
        .groupBy(*_SET_KEY_COLUMNS, "size", "signature")
        .agg(
            *map(
                expr,
                ["min(doc_id) AS doc_id", "count(*) AS copies", "max(bytes) AS bytes"],
            )
        )
    )
    candidates = materialize(
        map_groups(
            _assign_tiles(representatives, pruner.band_values),
            ["tile"],
            lambda rows, tile_bounds: _prune_candidate_pairs(
                rows, tile_bounds, pruner, threshold
            ),
            "tile long, doc_id long, copies long, partners array<long>",
            order=["side"],
        )
    )
    edges = map_groups(
        candidates.join(docs.filter(might_contain_doc_id(candidates)), "doc_id"),
        ["tile"],
        lambda rows, tile_bounds: _verify_candidate_pairs(
            rows, tile_bounds, shingle_words, threshold
        ),
        "doc_id long, root long, linked long, partners array<struct<id: long, similarity: double>>",
        order=["doc_id"],
    )
    representative_lookup = representatives.select(
        *_SET_KEY_COLUMNS, col("doc_id").alias("leader"), "copies"
    )
    members = lookup_join(
        sketches.select("doc_id", *_SET_KEY_COLUMNS),
        representative_lookup,
        _SET_KEY_COLUMNS,
        "left",
    ).selectExpr(
        "doc_id",
        "coalesce(leader, doc_id) AS representative",
        "coalesce(copies, 1) AS copies",
    )
    return JaccardJoinResult(members, edges)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return arrays.distinct_per_row(*Words.of(texts).shingles(shingle_words))


def _compute_sketches(texts: pa.Array, shingle_words: int) -> Columns:
    shingles, bounds = _build_shingle_sets(texts, shingle_words)
    signature_offsets = np.arange(len(bounds)) * SIGNATURE_VALUES * VALUE_BYTES
    return {
        "bytes": pc.binary_length(texts),
        "size": np.diff(bounds),
        "set_hash": arrays.sum_per_row(shingles, bounds).view(np.int64),
        "set_check": arrays.sum_per_row(arrays.mix64(shingles), bounds).view(np.int64),
        "signature": arrays.to_binary_array(
            compute_signatures(shingles, bounds).ravel(), signature_offsets
        ),
    }


def _assign_tiles(representatives: DataFrame, band_values: int) -> DataFrame:
    """Return one row per document and tile, joining signatures only for multi-document buckets.

    `side` is 0 when a block is paired with itself, otherwise 1 for the lower and 2 for the higher.
    """
    band_bytes = band_values * VALUE_BYTES
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(SIGNATURE_VALUES // band_values)
    ]
    banded = representatives.select(
        "doc_id", "bytes", posexplode(array(bucket_keys)).alias("band", "bucket")
    )
    num_blocks_sql = (
        f"ceil(greatest(count(*) / {TILE_DOCUMENTS}, sum(bytes) / {TILE_BYTES}))"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(
            expr(f"least({num_blocks_sql}, count(*)) AS blocks"),
            count("*").alias("documents"),
        )
        .filter("documents > 1")
    )
    return (
        lookup_join(banded.drop("bytes"), shared_buckets, "bucket")
        .join(representatives, "doc_id")
        .withColumn("block", pmod(xxhash64("doc_id"), col("blocks")))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            "xxhash64(bucket, band, least(block, other), greatest(block, other)) AS tile",
            "CASE WHEN block = other THEN 0 WHEN block < other THEN 1 ELSE 2 END AS side",
            *("band", "doc_id", "size", "copies", "signature"),
        )
    )


def _prune_candidate_pairs(
    rows: pa.RecordBatch, tile_bounds: np.ndarray, pruner: Pruner, threshold: float
) -> Iterator[Columns]:
    """Yield the rows of pairs that pass pruning. Only one row lists each pair in `partners`."""
    side, band, size, ids = (
        rows[name].to_numpy() for name in ("side", "band", "size", "doc_id")
    )
    signatures = (
        arrays.from_binary_array(rows["signature"])[0]
        .view("<u2")
        .reshape(len(rows), -1)
    )
    tile_idx = arrays.get_row_indices(tile_bounds)
    tile_starts = tile_bounds[tile_idx]
    lower_side_counts = arrays.sum_per_row(side == 1, tile_bounds)[tile_idx]
    pair_counts = np.choose(
        side, [np.arange(len(rows)) - tile_starts, 0, lower_side_counts]
    )
    has_neighbors, is_neighbor = np.zeros((2, len(rows)), bool)

    def build_adjacency_lists(
        row_idx: np.ndarray, neighbor_idx: np.ndarray, bounds: np.ndarray
    ) -> Columns:
        columns = {
            name: rows[name].take(row_idx) for name in ("tile", "doc_id", "copies")
        }
        return columns | {"partners": arrays.to_list_array(ids[neighbor_idx], bounds)}

    for row_slice in split_into_blocks(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(
            np.arange(row_slice.start, row_slice.stop), pair_counts[row_slice]
        )
        right = arrays.ranges(tile_starts[row_slice], pair_counts[row_slice])
        left, right = pruner.survivors(signatures, band, left, right)
        sizes = size[left], size[right]
        passes_size_filter = np.minimum(*sizes) / np.maximum(*sizes) >= threshold
        left = left[passes_size_filter]
        right = right[passes_size_filter]
        has_neighbors[left] = is_neighbor[right] = True
        bounds = arrays.run_bounds(left)
        yield build_adjacency_lists(left[bounds[:-1]], right, bounds)
    right_only = np.flatnonzero(is_neighbor & ~has_neighbors)
    yield build_adjacency_lists(
        right_only, right_only[:0], np.zeros(len(right_only) + 1)
    )


def _verify_candidate_pairs(
    rows: pa.RecordBatch, tile_bounds: np.ndarray, shingle_words: int, threshold: float
) -> Iterator[Columns]:
    """Yield each matched row with the smallest id in its tile-local component and its match count."""
    tile_bytes = arrays.sum_per_row(
        pc.binary_length(rows["text"]).to_numpy(), tile_bounds
    )
    for tile_slice in split_into_blocks(tile_bytes, BLOCK_BYTES):
        block = rows[tile_bounds[tile_slice.start] : tile_bounds[tile_slice.stop]]
        ids = block["doc_id"].to_numpy()
        copies = block["copies"].to_numpy()
        left, right, similarity = _compute_similarities(block, shingle_words)
        left, right, similarity = (
            x[similarity >= threshold] for x in (left, right, similarity)
        )
        match_counts = np.zeros(len(block), np.int64)
        np.add.at(match_counts, np.append(left, right), copies[np.append(right, left)])
        neighbors = arrays.to_struct_array(id=ids[right], similarity=similarity)
        columns = {
            "doc_id": ids,
            "root": ids[_find_connected_components(left, right, len(block))],
            "linked": match_counts,
            "partners": arrays.to_list_array(
                neighbors, np.searchsorted(left, np.arange(len(block) + 1))
            ),
        }
        yield pa.record_batch(columns).filter(match_counts > 0)


def _compute_similarities(
    block: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the exact similarity of each pair in a block of whole tiles."""
    shingles, bounds = _build_shingle_sets(block["text"], shingle_words)
    shingle_ids = (
        pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    shingle_sets = np.split(shingle_ids, bounds[1:-1])
    sizes = np.diff(bounds)
    pair_bounds = arrays.bounds_of(block["partners"].value_lengths().to_numpy())
    ids = block["doc_id"].to_numpy()
    right = block["partners"].flatten().to_numpy().copy()
    for start, end in pairwise(arrays.run_bounds(block["tile"].to_numpy())):
        pair_slice = slice(pair_bounds[start], pair_bounds[end])
        right[pair_slice] = start + np.searchsorted(ids[start:end], right[pair_slice])
    in_left_set = np.zeros(len(shingle_ids), bool)
    intersection_sizes = np.zeros(len(right))
    for left_set, (start, end) in zip(shingle_sets, pairwise(pair_bounds), strict=True):
        in_left_set[left_set] = True
        intersection_sizes[start:end] = [
            np.count_nonzero(in_left_set[shingle_sets[i]])
            for i in right[start:end].tolist()
        ]
        in_left_set[left_set] = False
    left = arrays.get_row_indices(pair_bounds)
    return (
        left,
        right,
        intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes),
    )


def _find_connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node to its component's smallest node, so one edge can replace all of its edges."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        root = root[root]
    return root
