"""Commit layout for append-only Parquet tables, compacted to limit the folders a read must scan.

A standalone commit is one folder in the table. Streaming micro-batches are nested by batch id
range, as in `0-63/8-15/9-9`. Once a range is complete, and if it is small enough, it is compacted
into a hidden subfolder that readers use instead. Nothing is moved or deleted, and each stream has a
single writer, so every row is read exactly once, even after a crash or replay, or by a reader that
is unaware of compaction.
"""

import re

from pyspark.sql import DataFrame

from ordertide.sources.folders import Folder

# Number of child ranges per range. A top-level range spans about a month of 10-second batches.
FAN_IN = 8
_COMPACTION_LEVELS = 6

# Ranges above this size are not compacted because their folders are already large enough.
MERGE_BYTES = 512 * 2**20


def append_batch(stream: Folder, batch_id: int, rows: DataFrame) -> None:
    """Write a micro-batch idempotently, then compact the completed ranges that precede it."""
    range_folders = [stream]
    for range_size in (FAN_IN**level for level in range(_COMPACTION_LEVELS, -1, -1)):
        start_id = batch_id - batch_id % range_size
        range_folders.append(
            range_folders[-1] / f"{start_id}-{start_id + range_size - 1}"
        )
    range_folders[-1].write_once(rows)
    if batch_id < FAN_IN:
        return
    # Only the first commit in a range closes the previous range. Some batches may have no commit.
    for parent, current in reversed(list(zip(range_folders, range_folders[1:-1]))):
        if len(_list_range_folders(current)) > 1:
            break
        for previous in _list_range_folders(parent)[-2:-1]:
            _compact_range(previous, rows)


def get_covering_folders(folder: Folder) -> list[Folder]:
    """Return folders that together contain each row of a commit, stream or range exactly once."""
    if _merged(folder).exists():
        return [_merged(folder)]
    return [
        part
        for child in _list_range_folders(folder)
        for part in get_covering_folders(child)
    ] or [folder]


def _compact_range(range_folder: Folder, template_df: DataFrame) -> None:
    parts = get_covering_folders(range_folder)
    if sum(part.size() for part in parts) > MERGE_BYTES:
        for last_child in _list_range_folders(range_folder)[-1:]:
            _compact_range(last_child, template_df)
    elif len(parts) > 1:
        df = range_folder.spark.read.schema(template_df.schema).parquet(
            *(part.path for part in parts)
        )
        _merged(range_folder).write_once(df.hint("rebalance"))


def _merged(folder: Folder) -> Folder:
    return folder / "_merged" / "rows"


def _list_range_folders(folder: Folder) -> list[Folder]:
    names = (name for name in folder.children() if re.fullmatch("[0-9]+-[0-9]+", name))
    return [
        folder / name
        for name in sorted(names, key=lambda name: int(name.split("-")[0]))
    ]
