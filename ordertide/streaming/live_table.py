"""A stored table that a stream updates incrementally, without rewriting existing data."""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from statistics import median_low
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.types import StructType

from ordertide.functions.sums import sum_columns
from ordertide.operators.combine import lookup_join, union_all
from ordertide.session import materialize
from ordertide.sources.folders import Folder

# Compacts change rows into fewer rows with the same columns and the same net effect.
MergeStrategy = Callable[[DataFrame], DataFrame]

# Maximum number of compaction levels, which bounds the work done by any single batch.
_MERGE_LEVELS = 4

# Up to this many keys are collected and looked up with an IN filter instead of a join.
MAX_COLLECTED_KEYS = 1_000

# Stored data up to this size is coalesced to one partition so it aggregates without a shuffle.
SINGLE_TASK_MAX_BYTES = 256 * 1024


def sum_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that sums the value columns, grouped by `keys`."""
    return lambda rows: rows.groupBy(*keys).agg(
        *sum_columns(*_get_value_columns(rows, keys))
    )


def upsert_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the row with the highest batch_id for each key."""

    def keep_latest(rows: DataFrame) -> DataFrame:
        latest = max_by(struct(*_get_value_columns(rows, keys)), "batch_id")
        return rows.groupBy(*keys).agg(latest.alias("newest")).select(*keys, "newest.*")

    return keep_latest


def merge_spans_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the earliest first_time and latest last_time per key."""
    return lambda rows: rows.groupBy(*keys).agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


def netted(rows: DataFrame) -> DataFrame:
    """Sum inserts (weight 1) and retractions (weight -1), dropping rows that cancel out."""
    return sum_by_key(*_get_value_columns(rows, ["weight"]))(rows).filter("weight <> 0")


def difference(
    report_fn: Callable[..., DataFrame],
    keys: Sequence[str],
    existing_dfs: Sequence[DataFrame],
    new_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Return a report's `sum_by_key` deltas after appending `new_dfs` to `existing_dfs`."""
    if all(df.isEmpty() for df in existing_dfs):
        return report_fn(*new_dfs)
    before_df = report_fn(*existing_dfs)
    after_df = report_fn(*map(union_all, zip(existing_dfs, new_dfs)))
    negated_df = before_df.selectExpr(
        *keys, *(f"-{name} AS {name}" for name in _get_value_columns(before_df, keys))
    )
    return sum_by_key(*keys)(union_all([after_df, negated_df]))


def build_changeset(removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Build weighted changes for `netted` that retract `removed_df` and insert `added_df`."""
    weighted_dfs = ((removed_df, -1), (added_df, 1))
    return union_all(
        df.withColumn("weight", lit(weight)) for df, weight in weighted_dfs
    )


class LiveTable:
    """A merge-on-read table: each batch adds a Parquet folder of changes, merged with `fold`.

    Write cost depends on the size of the changes rather than the table, and a replayed batch sees
    the same state as its first attempt. Every `fan_in` folders are also compacted into one, such
    as "16-31" for those batches, which keeps the number of folders to read logarithmic.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge_strategy: MergeStrategy | None = None,
        fan_in: int = 16,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.fold = merge_strategy or (lambda rows: rows)
        self._start = folder / "start"
        self._spans = [fan_in**level for level in range(_MERGE_LEVELS + 1)]

    def start_from(self, rows: DataFrame) -> DataFrame:
        """Write the initial snapshot unless it already exists, and return the stored rows."""
        if not self._start.exists():
            self._start.write_once(rows.to(self.schema).sortWithinPartitions(1))
        return self._start.read(self.schema)

    def commit(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Write a batch's changes idempotently and return the stored changes."""
        batch_folder = self._part(batch_id, 1)
        end = batch_id + 1
        batch_folder.write_once(changes_df.to(self.schema))
        for span in self._spans[1:]:
            if end % span == 0:
                compacted_df = self.fold(self._rows(self._parts(end - span, end)))
                self._part(end - span, span).write_once(
                    compacted_df.sortWithinPartitions(1)
                )
        return _coalesce_if_small(batch_folder.read(self.schema))

    def skip(self, batch_id: int) -> DataFrame:
        """Commit a batch with no changes."""
        self.commit(batch_id, self._rows([]))
        return self._rows([])

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.fold(self._rows(self._all_before(math.inf)))

    def matching(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the changes before `batch_id` that match a row of `keys_df`, without merging them.

        The first column of `keys_df` must be numeric. Its ranges are pushed down to the scan, which
        skips most of a long history if the value increases over time, like an order id or an hour.
        The result is materialized, so the history is scanned once however often it is reused.
        """
        folders = self._all_before(batch_id)
        history_df = self._rows(folders)
        collected_keys = (
            keys_df.coalesce(1).take(MAX_COLLECTED_KEYS + 1) if folders else []
        )
        if not collected_keys:
            return history_df.limit(0)
        key = keys_df.columns[0]
        values = sorted({row[0] for row in collected_keys})
        if len(collected_keys) > MAX_COLLECTED_KEYS:
            matched_df = history_df.filter(
                _build_range_predicate(
                    key, _compute_column_ranges(keys_df, median_low(values))
                )
            )
        else:
            in_predicate = f"{key} IN ({', '.join(map(str, values))})"
            matched_df = history_df.filter(
                _build_range_predicate(key, _compute_value_ranges(values))
            ).filter(in_predicate)
        if len(collected_keys) > MAX_COLLECTED_KEYS or len(keys_df.columns) > 1:
            matched_df = lookup_join(
                matched_df, keys_df.distinct(), keys_df.columns, "semi"
            )
        return _coalesce_if_small(materialize(matched_df.select(*history_df.columns)))

    def _all_before(self, end: float) -> list[Folder]:
        return (
            [self._start, *self._parts(0, end)]
            if self._start.exists()
            else self._parts(0, end)
        )

    def _parts(self, start: int, end: float) -> list[Folder]:
        """Return the fewest folders that cover each stored batch in [start, end) exactly once.

        Folders are looked up by name because a stream that has run for months has too many to list.
        """
        folders = []
        for span in reversed(self._spans):
            while start + span <= end and (folder := self._part(start, span)).exists():
                folders.append(folder)
                start += span
        if start < end < math.inf:
            raise FileNotFoundError(f"{self.folder.path} has lost batch {start}")
        return folders

    def _part(self, start: int, span: int) -> Folder:
        return self.folder / f"{start}-{start + span - 1}"

    def _rows(self, folders: list[Folder]) -> DataFrame:
        df = self.folder.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )
        return df if folders else df.limit(0)


def _get_value_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in rows.columns if column not in keys]


def _coalesce_if_small(stored_df: DataFrame) -> DataFrame:
    files = stored_df.inputFiles()
    size_bytes = (
        Folder(stored_df.sparkSession, unquote(files[0])).parent.size() if files else 0
    )
    return stored_df.coalesce(1) if size_bytes <= SINGLE_TASK_MAX_BYTES else stored_df


def _compute_value_ranges(values: Sequence[int]) -> list[tuple[int, int]]:
    """Return at most 130 ranges that cover the sorted `values`.

    Buckets double in width with distance from the median, so a few outliers widen no range by much.
    """
    median = median_low(values)
    buckets = (
        list(bucket)
        for _, bucket in groupby(values, lambda value: (value - median).bit_length())
    )
    return [(bucket[0], bucket[-1]) for bucket in buckets]


def _compute_column_ranges(keys_df: DataFrame, center: int) -> list[tuple[int, int]]:
    """Return exponentially bucketed ranges around `center` that cover the first column.

    Takes a single pass over `keys_df` and works for any number of rows.
    """
    key = keys_df.columns[0]
    distance = f"(double({key}) - {center})"
    bucket = expr(f"sign({distance}) * ceil(log2(abs({distance}) + 1))")
    return [
        row[1:] for row in keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ]


def _build_range_predicate(key: str, ranges: Iterable[tuple[int, int]]) -> Column:
    return expr(
        " OR ".join(f"({key} >= {low} AND {key} <= {high})" for low, high in ranges)
    )
