"""Size-balanced sharding by minimax contiguous partitioning of ordered groups.

Groups are never split and are ordered by the SHA-256 of their key. A binary search finds the
minimum capacity at which greedily filled shards fit all groups, and boundaries are chosen for that
capacity.

The search only needs individual groups near the boundaries. It runs on key range totals and assumes
an unrefined range can be split anywhere, which gives a lower bound on the capacity. Ranges that
contain a boundary are then refined by another aggregation. Once every boundary falls between two
groups, the lower bound is achieved and hence optimal. All row-level work uses built-in functions.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    left,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.operators.ordered import Sorted, sum_before
from ordertide.session import materialize, scratch_scope

# A range with up to this many rows is refined into individual groups, and a larger one into 256
# subranges. Each aggregation therefore returns at most 1,280 totals per shard.
FAN_OUT = 256

_FAN_OUT_DIGITS = 2
_KEY_DIGITS = 64
_AFTER_ALL_KEYS = "g"


def assign_shards(
    rows: DataFrame, group_key: Column, size: Column, num_shards: int
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Rows with the same `group_key`, including duplicates, share a shard and get consecutive slots.
    A null key is treated as an empty string, and a `size` that is null or below 1 as 1. Shards are
    empty only if there are too few groups to fill them. Existing `shard` and `slot` columns are
    overwritten. The result does not depend on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = sha2(coalesce(group_key.cast("string"), lit("")), 256).alias("key")
    with scratch_scope():
        sizes = materialize(
            rows.select(key, greatest(size.cast("long"), lit(1)).alias("size"))
        )
        boundaries = _find_shard_boundaries(sizes, num_shards)
    sharded = rows.select(key, struct("*").alias("row")).withColumns(
        # The tie-breaker spreads a skewed group across several tasks during row numbering.
        {"shard": _lookup_shard(boundaries), "tie": xxhash64(col("row").cast("string"))}
    )
    numbered = Sorted.of(sharded, ["key", "tie"], ["shard"]).scan(slot=sum_before("1"))
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered.select(row.alias("row")).select("row.*")


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write `docs` in slot order to new `path/shard=N` partitions, colocating identical texts."""
    sharded = assign_shards(docs, col("text"), text_size(), num_shards)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _KeyRange(NamedTuple):
    """Aggregate totals for the groups whose keys start with `prefix`."""

    prefix: str
    size: int
    rows: int
    is_one_group: bool


class _CumulativeRanges:
    """Sorted key ranges with prefix sums. An offset is the cumulative size before a position."""

    def __init__(self, ranges: Sequence[_KeyRange]):
        self.ranges = sorted(ranges)
        self.starts = [0, *accumulate(key_range.size for key_range in self.ranges)]
        self.first_rows = [0, *accumulate(key_range.rows for key_range in self.ranges)]
        self.total = self.starts[-1]

    def index(self, offset: int) -> int:
        return bisect_right(self.starts, offset) - 1

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries <= and >= `offset` that do not split a known group."""
        offset = min(max(offset, 0), self.total)
        index = self.index(offset)
        if offset > self.starts[index] and self.ranges[index].is_one_group:
            return self.starts[index], self.starts[index + 1]
        return offset, offset

    def fits(self, capacity: int, num_shards: int) -> bool:
        """Return whether all ranges fit when shards are filled greedily up to `capacity`."""
        offset = 0
        for _ in range(num_shards):
            offset = self.cuts_around(offset + capacity)[0]
        return offset == self.total

    def cuts(self, num_shards: int) -> list[int]:
        """Return boundaries at the minimum feasible capacity, spreading slack across shards."""
        capacity = bisect_left(
            range(self.total), True, key=lambda size: self.fits(size, num_shards)
        )
        lower_bounds = [self.total]
        while len(lower_bounds) < num_shards:
            lower_bounds.append(self.cuts_around(lower_bounds[-1] - capacity)[1])
        boundaries = [0]
        for remaining_shards in reversed(range(1, num_shards)):
            start = boundaries[-1]
            target = start + max((self.total - start) // (remaining_shards + 1), 1)
            before, after = self.cuts_around(target)
            nearest = (
                before
                if before > start and target - before <= after - target
                else after
            )
            upper_bound = self.cuts_around(start + capacity)[0]
            boundaries.append(
                min(max(nearest, lower_bounds[remaining_shards]), upper_bound)
            )
        return boundaries[1:]

    def unopened_near(self, offset: int) -> list[_KeyRange]:
        """Return the unrefined ranges at or near `offset` that the boundary may still move into."""
        index = self.index(offset)
        first = bisect_left(self.first_rows, self.first_rows[index] - 2 * FAN_OUT)
        end = (
            bisect_right(self.first_rows, self.first_rows[index + 1] + 2 * FAN_OUT) - 1
        )
        return [
            key_range
            for key_range in self.ranges[first:end]
            if not key_range.is_one_group
        ]

    def key_at(self, offset: int) -> str:
        return (
            self.ranges[self.index(offset)].prefix
            if offset < self.total
            else _AFTER_ALL_KEYS
        )


def _find_shard_boundaries(sizes: DataFrame, num_shards: int) -> list[str]:
    """Return the lower-bound key of every shard except the first."""
    cumulative = _CumulativeRanges(_collect_range_totals(sizes, lit(_FAN_OUT_DIGITS)))
    while True:
        boundaries = cumulative.cuts(num_shards)
        inexact = (b for b in boundaries if b > cumulative.starts[cumulative.index(b)])
        to_refine = {
            key_range for b in inexact for key_range in cumulative.unopened_near(b)
        }
        if not to_refine:
            return [cumulative.key_at(b) for b in boundaries]
        cumulative = _CumulativeRanges(
            [
                *set(cumulative.ranges) - to_refine,
                *_collect_range_totals(sizes, _refined_prefix_length(to_refine)),
            ]
        )


def _refined_prefix_length(ranges: set[_KeyRange]) -> Column:
    """Return the prefix length of each `key` after refinement, or null outside `ranges`."""
    prefixes = defaultdict(list)
    for key_range in sorted(ranges):
        length = len(key_range.prefix)
        refined_length = (
            length + _FAN_OUT_DIGITS if key_range.rows > FAN_OUT else _KEY_DIGITS
        )
        prefixes[length, refined_length].append(key_range.prefix)
    return coalesce(
        *(
            when(substring("key", 1, length).isin(values), refined_length)
            for (length, refined_length), values in prefixes.items()
        )
    )


def _collect_range_totals(sizes: DataFrame, prefix_length: Column) -> list[_KeyRange]:
    totals = (
        sizes.filter(prefix_length.isNotNull())
        .groupBy(left("key", prefix_length))
        .agg(F.sum("size"), count("*"), F.min("key") == F.max("key"))
    )
    return [_KeyRange(*row) for row in totals.collect()]


def _lookup_shard(boundaries: Sequence[str], first: int = 0) -> Column:
    """Build a binary search expression that counts the `boundaries` at or before `key`."""
    if not boundaries:
        return lit(first)
    middle = len(boundaries) // 2
    lower = _lookup_shard(boundaries[:middle], first)
    upper = _lookup_shard(boundaries[middle + 1 :], first + middle + 1)
    return when(col("key") < boundaries[middle], lower).otherwise(upper)
