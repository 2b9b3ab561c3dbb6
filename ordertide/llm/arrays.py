"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets (`bounds`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def bounds_of(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def get_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(starts[i], starts[i] + counts[i])` for all i."""
    bounds = bounds_of(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any [start, end) interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs over which all `keys` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of True runs in `mask`, split at row boundaries."""
    continues_run = np.append(mask, False) & np.append(False, mask)
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def argmin_per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the flat index of each row's first minimum. Rows must be non-empty."""
    row_mins = np.repeat(np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds))
    indices = np.flatnonzero(values == row_mins)
    return indices[indices.searchsorted(bounds[:-1])]


def salt_by_row(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt uint64 hashes by row index, so equal hashes stay equal only within a row."""
    salts = np.arange(len(bounds) - 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    return hashes + np.repeat(salts, np.diff(bounds))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of uint64 values, optimized for uniformly distributed hashes."""
    # Pack indices into the low bits. A second sort fixes the few hashes that differ only there.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    reordered = hashes[order]
    is_sorted = np.all(reordered[:-1] <= reordered[1:])
    return order if is_sorted else order[np.argsort(reordered, kind="stable")]


def first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence. Expects well-distributed uint64 values."""
    table_bits = len(hashes).bit_length() + 1
    slots = (hashes >> 64 - table_bits).view(np.int64)
    index_dtype = np.min_scalar_type(len(hashes))
    table = np.full(1 << table_bits, len(hashes), index_dtype)
    np.minimum.at(table, slots, np.arange(len(hashes), dtype=index_dtype))
    first_indices = table.take(slots).astype(np.int64)
    # Resolve slot collisions by rehashing the colliding values and recursing.
    if len(collisions := np.flatnonzero(hashes.take(first_indices) != hashes)):
        first_indices[collisions] = collisions[
            first_occurrence_indices(mix64(hashes[collisions]))
        ]
    return first_indices


def min_per_group(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a copy of `values` with each group's minimum stored at its `first` index."""
    group_mins = values.copy()
    np.minimum.at(group_mins, first, values)
    return group_mins


def argsort_small_ints(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of integers, with a fast path when they all fit in uint16."""
    fits_uint16 = len(values) and 0 <= values.min() and values.max() < 1 << 16
    return np.argsort(
        values.astype(np.uint16) if fits_uint16 else values, kind="stable"
    )


def sum_per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = bounds[:-1] < bounds[1:]
    totals = np.zeros(
        len(non_empty), np.int64 if values.dtype == bool else values.dtype
    )
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the new row offsets."""
    values = values.copy()
    for row in np.split(values, bounds[1:-1]):
        row.sort()
    run_starts = run_bounds(values, get_row_indices(bounds))[:-1]
    return values[run_starts], np.searchsorted(run_starts, bounds)


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each value in the ascending `sorted_array`, or -1 if absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    return finalize_mix64(_apply_mix_rounds(values ^ (values >> 30)))


def iter_partial_mix64(values: np.ndarray, salts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield `mix64(values ^ salt)` per salt, skipping `finalize_mix64`; the top 31 bits are final."""
    xorshifted = values ^ (values >> 30)
    return (_apply_mix_rounds(xorshifted ^ salt) for salt in salts ^ (salts >> 30))


def finalize_mix64(values: np.ndarray) -> np.ndarray:
    """Apply the final xorshift of `mix64` in place."""
    values ^= values >> 31
    return values


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and row offsets. Inverse of `from_binary_array`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Pack a ragged array into a binary column to avoid per-element serialization in Spark."""
    return to_binary_array(values.view(np.uint8), bounds * values.itemsize)


def unpack_ragged(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a `pack_ragged` column into values of dtype `kind` and offsets. Null rows are empty."""
    data, bounds = from_binary_array(column)
    return data.view(kind), bounds // np.dtype(kind).itemsize


def _apply_mix_rounds(values: np.ndarray) -> np.ndarray:
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values
