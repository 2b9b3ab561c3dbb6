"""Test that compacting stream commits limits file counts without losing or duplicating rows."""

from pathlib import Path
from unittest.mock import patch

import pytest

from ordertide.sources import commits
from ordertide.sources.folders import Folder
from tests.support import crash_after_commit


@pytest.fixture
def append(spark, warehouse, monkeypatch):
    """Provide a function that appends single-row batches, each containing its batch ID."""
    monkeypatch.setattr(commits, "FAN_IN", 3)
    warehouse.create_table("numbers", "id bigint")

    def append_batches(*batch_ids: int, stream: str = "one") -> None:
        for batch_id in batch_ids:
            warehouse.append(
                "numbers", spark.range(batch_id, batch_id + 1, 1, 1), stream, batch_id
            )

    return append_batches


def read_ids_and_file_count(warehouse) -> tuple[list[int], int]:
    """Return the sorted IDs and input file count, asserting that `spark.table` has the same rows."""
    df = warehouse.table("numbers")
    table_name = warehouse.full_name("numbers")
    warehouse.spark.catalog.refreshTable(table_name)
    assert sorted(df.collect()) == sorted(warehouse.spark.table(table_name).collect())
    return sorted(row.id for row in df.collect()), len(df.inputFiles())


def test_file_count_grows_logarithmically_with_commits(warehouse, append):
    append(0, 1)
    snapshot_df = warehouse.table("numbers")
    append(*range(2, 31))
    assert read_ids_and_file_count(warehouse) == ([*range(31)], 3)
    assert snapshot_df.count() == 2


def test_compaction_handles_multiple_streams_standalone_commits_and_gaps(
    spark, warehouse, append
):
    append(4, 5, 7, 20, 1000, 1001, 2000)
    append(0, 1, 4, stream="other")
    warehouse.append("numbers", spark.range(-1, 0, 1, 1), "history")
    assert read_ids_and_file_count(warehouse) == (
        [-1, 0, 1, 4, 4, 5, 7, 20, 1000, 1001, 2000],
        6,
    )


def test_recovers_from_crashes_before_during_and_after_compaction(warehouse, append):
    append(*range(9))
    with crash_after_commit(), pytest.raises(OSError):
        append(9)
    assert read_ids_and_file_count(warehouse) == ([*range(10)], 6)

    write_once = Folder.write_once

    def fail_during_compaction(folder, df):
        write_once(folder, df, check=lambda written_df: 1 / (written_df.count() - 9))

    with patch.object(Folder, "write_once", fail_during_compaction), pytest.raises(
        ZeroDivisionError
    ):
        append(9)
    assert read_ids_and_file_count(warehouse) == ([*range(10)], 6)
    append(9, 9)
    assert read_ids_and_file_count(warehouse) == ([*range(10)], 2)


def test_compaction_skips_large_commits(spark, warehouse, append, monkeypatch):
    monkeypatch.setattr(commits, "MERGE_BYTES", 10_000)
    warehouse.append("numbers", spark.range(-9000, 1, 1, 1), "one", 0)
    append(*range(1, 10))
    folders = [
        Path(file).parent.name for file in warehouse.table("numbers").inputFiles()
    ]
    assert sorted(folders) == ["0-0", "1-1", "2-2", "9-9", "rows", "rows"]
    assert read_ids_and_file_count(warehouse)[0] == [*range(-9000, 10)]
