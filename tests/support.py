"""Helpers to build small exports and to compare results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import FEEDS, Feed
from ordertide.sources.folders import Folder
from ordertide.sources.topics import MESSAGE_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

RowsByFeed = dict[Feed, list[tuple]]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(columns)
        }
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | Feed
) -> DataFrame:
    schema = schema.schema if isinstance(schema, Feed) else schema
    return spark.createDataFrame(make_arrow_table(list(rows), schema), schema)


def make_lake(spark: SparkSession, rows_by_feed: RowsByFeed) -> dict[Feed, DataFrame]:
    return {
        feed: make_dataframe(spark, rows_by_feed.get(feed, []), feed) for feed in FEEDS
    }


def as_messages(payloads: Iterable[str | None], first_offset: int = 0) -> list[tuple]:
    sent_at = datetime(2025, 7, 1)
    return [
        (offset, sent_at, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_message(feed: Feed, offset: int, sent_at: datetime, *row) -> tuple:
    return offset, sent_at, json.dumps(dict(zip(feed.columns, row, strict=True)))


def crash_after_commit():
    """Return a patch that makes `Folder.write_once` raise immediately after committing."""
    write_once = Folder.write_once

    def write_and_fail(*args):
        write_once(*args)
        raise OSError("power cut")

    return patch.object(Folder, "write_once", write_and_fail)


def append_messages(root: Path, feed: Feed, messages: list[tuple]) -> None:
    """Append messages to a topic directory as a single Parquet file."""
    topic_dir = root / f"topic_{feed.name}.parquet"
    topic_dir.mkdir(parents=True, exist_ok=True)
    staging_path = topic_dir / "_incoming"
    pq.write_table(make_arrow_table(messages, MESSAGE_SCHEMA), staging_path)
    staging_path.rename(topic_dir / f"part-{len(list(topic_dir.iterdir()))}.parquet")


def write_export(
    root: Path, lake: RowsByFeed | None = None, topics: RowsByFeed | None = None
):
    root.mkdir(exist_ok=True)
    for feed in FEEDS:
        rows = (lake or {}).get(feed, [])
        messages = (topics or {}).get(feed, [])
        pq.write_table(
            make_arrow_table(rows, feed.schema), root / f"lake_{feed.name}.parquet"
        )
        pq.write_table(
            make_arrow_table(messages, MESSAGE_SCHEMA),
            root / f"topic_{feed.name}.parquet",
        )
    return str(root)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a statement against an export in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in (
            f"{prefix}_{feed.name}" for prefix in ("lake", "topic") for feed in FEEDS
        ):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, with doubles rounded to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"extra: {actual - expected}\nmissing: {expected - actual}"
