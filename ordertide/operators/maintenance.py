"""Lake table maintenance: backfill, deduplication and compaction."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    input_file_block_length,
    input_file_block_start,
    input_file_name,
)

from ordertide.feeds import Feed
from ordertide.functions.times import order_time
from ordertide.operators.combine import union_all
from ordertide.operators.copies import deduplicate_with_counts
from ordertide.operators.messages import decode_accepted_messages
from ordertide.operators.sales import timed_orders
from ordertide.session import materialize
from ordertide.sources.warehouse import Warehouse

# Below this size, the overhead of opening a file is a significant part of the read cost.
SMALL_FILE_BYTES = 32 * 2**20


def backfill(warehouse: Warehouse, feed: Feed, messages: DataFrame) -> DataFrame:
    """Insert the distinct rows of `messages` that are missing from the feed's table, in one commit.

    Returns the inserted rows with their `first_offset`. Rows are matched on all columns because
    ids are reused. The operation is idempotent.
    """
    source_df = materialize(
        decode_accepted_messages(messages, feed)
        .groupBy(*feed.columns)
        .agg(F.min("msg_offset").alias("first_offset"))
    )
    # The table is much larger than the topic, so reduce it with a semi join before the anti join.
    existing_df = (
        warehouse.table(feed.name).join(source_df, feed.columns, "semi").distinct()
    )
    missing_df = materialize(source_df.join(existing_df, feed.columns, "anti"))
    if not missing_df.isEmpty():
        warehouse.append(
            feed.name, missing_df.select(*feed.columns), f"backfill-{uuid.uuid4()}"
        )
    return missing_df


def write_deduplicated(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite `table` with the deduplicated `rows` and their occurrence counts."""
    return warehouse.replace(table, deduplicate_with_counts(rows, *rows.columns))


def compact_by_day(warehouse: Warehouse, table: str, orders: DataFrame) -> DataFrame:
    """Overwrite `table` with all `orders`, partitioned by order day, if the row counts match."""

    def check_row_count(written_df: DataFrame) -> None:
        expected = orders.count()
        actual = written_df.count()
        if actual != expected:
            raise RuntimeError(f"compaction wrote {actual} of {expected} orders")

    # Rebalancing writes one file per low-volume day and splits high-volume days into well-sized files.
    rebalanced_df = (
        timed_orders(orders).drop("order_time").hint("rebalance", "order_day")
    )
    return warehouse.replace(table, rebalanced_df, ["order_day"], check_row_count)


def describe_day_partitions(compacted_df: DataFrame) -> DataFrame:
    """Return row, order and file counts and the time range of each `compact_by_day` partition."""
    # Use two narrow aggregates, since two distinct counts in one would expand every row threefold.
    file_stats_df = (
        compacted_df.withColumns(
            {"order_time": order_time(), "file": input_file_name()}
        )
        .groupBy("order_day", "file")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(order_time) AS first_time"),
            expr("max(order_time) AS last_time"),
        )
    )
    return (
        union_all(
            [file_stats_df, compacted_df.select("order_day", "order_id").distinct()]
        )
        .groupBy("order_day")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count(order_id) AS distinct_orders"),
            expr("min(first_time) AS first_order_time"),
            expr("max(last_time) AS last_order_time"),
            expr("count(file) AS file_count"),
        )
    )


def describe_file_layout(lake: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return row, file and small-file statistics per table to show which need compaction."""
    split_cols = {"file": input_file_name(), "split": input_file_block_start()}
    return union_all(
        table_df.withColumns({**split_cols, "bytes": input_file_block_length()})
        .groupBy(*split_cols, "bytes")
        .count()
        .groupBy("file")
        .agg(expr("sum(count) AS rows"), expr("max(split + bytes) AS bytes"))
        .selectExpr(
            f"'{feed.name}' AS table_name",
            "coalesce(sum(rows), 0) AS row_count",
            "count(*) AS files",
            f"count_if(bytes < {SMALL_FILE_BYTES}) AS small_files",
            f"coalesce(sum(IF(bytes < {SMALL_FILE_BYTES}, rows, 0)), 0) AS rows_in_small_files",
            "coalesce(sum(bytes), 0) AS total_bytes",
        )
        for feed, table_df in lake.items()
    )
