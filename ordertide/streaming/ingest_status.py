"""Ingestion reconciliation and data freshness metrics, derived from the commit audit table."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from ordertide.feeds import FEEDS, Feed
from ordertide.functions.sums import sum_or_zero, sum_columns
from ordertide.functions.times import units_between
from ordertide.operators.combine import union_all
from ordertide.session import run_concurrently
from ordertide.shop import Shop
from ordertide.streaming.ingest import COMMITS_SCHEMA, COMMITS_TABLE, run_ingest


def ingest_and_reconcile(shop: Shop, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Ingest available messages and return this run's audit counts alongside table row counts."""
    lake = shop.load_lake(feeds)
    counts_before = run_concurrently(
        shop.spark, lambda feed: lake.table(feed.name).count(), feeds
    )
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    run_ingest(shop, feeds, interval=None)
    commits_df = lake.table(COMMITS_TABLE).filter(
        f"committed_at >= TIMESTAMP_NTZ '{started_at}'"
    )
    count_dfs = (
        lake.table(feed.name).selectExpr(
            f"'{feed.name}' AS table_name",
            f"{count_before} AS rows_before",
            "count(*) AS rows_after",
            f"count(DISTINCT {feed.id_column}) AS distinct_ids",
        )
        for feed, count_before in zip(feeds, counts_before)
    )
    metrics = (
        "rows_before",
        "messages",
        "rejected",
        "appended",
        "rows_after",
        "distinct_ids",
    )
    audit_df = commits_df.filter(col("table_name").isin([feed.name for feed in feeds]))
    return (
        union_all([audit_df, *count_dfs])
        .groupBy("table_name")
        .agg(*map(sum_or_zero, metrics))
    )


def get_commit_history(shop: Shop, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Return every ingestion commit with its lag behind the source topic.

    backlog counts the messages published to date that were unread as of the commit, and
    behind_seconds is how much later the latest of them was published than the latest one read.
    delay_seconds is the publish-to-commit latency of the commit's latest message.
    """
    shop.warehouse.create_table(COMMITS_TABLE, COMMITS_SCHEMA)
    audit_df = shop.warehouse.table(COMMITS_TABLE)
    max_exprs = [
        F.max(name).alias(name) for name in ("last_offset", "newest_published_at")
    ]
    commits_df = audit_df.groupBy("table_name", "batch_id", "committed_at").agg(
        *sum_columns("messages", "appended", "rejected"),
        F.min("first_offset").alias("first_offset"),
        *max_exprs,
    )
    offsets = (
        audit_df.groupBy("table_name", "topic_partition")
        .agg(*max_exprs)
        .dropna()
        .collect()
    )
    backlog_df = union_all(
        _count_backlog(
            shop, feed, [row for row in offsets if row.table_name == feed.name]
        )
        for feed in feeds
    )
    # A table has one commit per interval, so these windows grow with time, not message volume.
    by_table = Window.partitionBy("table_name")
    cumulative = by_table.orderBy("committed_at")
    read_after_commit = F.sum("messages").over(by_table) - F.sum("messages").over(
        cumulative
    )
    return (
        commits_df.join(backlog_df, "table_name")
        .withColumn("newest_read", F.max("newest_published_at").over(cumulative))
        .withColumn(
            "newest_sent",
            greatest("newest_unread", F.max("newest_read").over(by_table)),
        )
        .select(
            *commits_df.columns,
            (read_after_commit + col("unread")).alias("backlog"),
            units_between("SECOND", "newest_read", "newest_sent").alias(
                "behind_seconds"
            ),
            units_between("SECOND", "newest_published_at", "committed_at").alias(
                "delay_seconds"
            ),
        )
        .orderBy("table_name", "committed_at")
    )


def _count_backlog(shop: Shop, feed: Feed, offsets: Sequence[Row]) -> DataFrame:
    """Count messages past their partition's committed offset or newer than any ingested message.

    For a single-partition topic, both predicates are pushed down, so the scan skips older files.
    """
    messages_df = shop.topics.read(feed)
    if offsets:
        partition = shop.topics.PARTITION
        max_ts = max(row.newest_published_at for row in offsets)
        offset_filter = " AND ".join(
            f"({partition} <> {row.topic_partition} OR msg_offset > {row.last_offset})"
            for row in offsets
        )
        messages_df = messages_df.filter(
            f"{offset_filter} OR published_at > TIMESTAMP_NTZ '{max_ts}'"
        )
    return messages_df.selectExpr(
        f"'{feed.name}' AS table_name",
        "count(*) AS unread",
        "max(published_at) AS newest_unread",
    )
