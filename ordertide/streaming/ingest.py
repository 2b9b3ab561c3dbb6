"""Streaming ingestion that appends every accepted message to its lake table exactly once."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ordertide.feeds import FEEDS, MASTER_DATA, Feed
from ordertide.functions.times import to_utc_time
from ordertide.operators.messages import REJECTED_SCHEMA, decode, build_rejection_log
from ordertide.session import cached, run_concurrently, create_literal_df
from ordertide.shop import Shop
from ordertide.sources.lake import set_up_lake
from ordertide.streaming.jobs import COMMIT_INTERVAL, StreamJob, run_jobs

log = logging.getLogger(__name__)

REJECTED_TABLE = "rejected_messages"
COMMITS_TABLE = "ingest_commits"
_PROGRESS_SCHEMA = (
    "topic_partition int, messages bigint, appended bigint, rejected bigint, first_offset bigint, "
    "last_offset bigint, newest_published_at timestamp_ntz"
)
COMMITS_SCHEMA = f"table_name string, batch_id bigint, committed_at timestamp_ntz, {_PROGRESS_SCHEMA}"


class Ingest(StreamJob):
    """Streams one topic into its append-only lake table, creating the table if needed.

    Invalid messages never fail the job. Their count is logged and they are written, with a reason,
    to the dead-letter table `rejected_messages`. Each batch writes one audit row to
    `ingest_commits` per topic partition it read.

    `optional` lists fields added by producers. Each is added to the schema as a string column
    without rewriting existing rows, and the stream resumes from its checkpoint.
    """

    def __init__(self, shop: Shop, feed: Feed, optional: Sequence[str] = ()):
        self.feed = feed
        self.optional = optional
        self.name = f"ingest_{feed.name}"
        super().__init__(shop)

    def prepare(self) -> None:
        set_up_lake(self.warehouse, [self.feed])
        for column in self.optional:
            self.warehouse.add_column(self.feed.name, column, "string")
        self.warehouse.create_table(REJECTED_TABLE, REJECTED_SCHEMA)
        self.warehouse.create_table(COMMITS_TABLE, COMMITS_SCHEMA)

    def stream(self) -> DataFrame:
        """Decode messages. Only rejected ones keep their payload, for the dead-letter table."""
        decoded_df = decode(
            self.shop.topics.stream(self.feed), self.feed, self.optional
        )
        return decoded_df.withColumn(
            "payload", expr("IF(reason IS NULL, NULL, payload)")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._append_rows(batch_df, batch_id)
            audit_dfs = self._notes(batch_df, batch_id)
            run_concurrently(
                self.spark,
                lambda table: self.append(table, audit_dfs[table], batch_id),
                audit_dfs,
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.feed.name)

    def _append_rows(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("reason IS NULL").select(
            *self.feed.columns, *self.optional
        )
        if self.feed in MASTER_DATA:
            # Rebalance so small updates produce one file but full snapshots are written in parallel.
            valid_df = valid_df.hint("rebalance")
        self.append(self.feed.name, valid_df, batch_id)

    def _notes(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        """Build the batch's commit audit and dead-letter rows, if any, keyed by target table."""
        partition_stats = (
            batch_df.groupBy(expr(f"{self.shop.topics.PARTITION} AS topic_partition"))
            .agg(
                F.count("*"),
                expr("count_if(reason IS NULL)"),
                F.count("reason").alias("rejected"),
                F.min("msg_offset"),
                F.max("msg_offset"),
                F.max("published_at").cast("string"),
            )
            .collect()
        )
        audit_dfs = {}
        if partition_stats:
            commit_cols = {"table_name": lit(self.feed.name), "batch_id": lit(batch_id)}
            stats_df = create_literal_df(self.spark, partition_stats, _PROGRESS_SCHEMA)
            audit_dfs[COMMITS_TABLE] = stats_df.withColumns(
                {**commit_cols, "committed_at": to_utc_time()}
            )
        if count := sum(partition.rejected for partition in partition_stats):
            log.warning(
                "%s: skipped %d bad messages, see %s", self.name, count, REJECTED_TABLE
            )
            audit_dfs[REJECTED_TABLE] = build_rejection_log(batch_df, self.feed).hint(
                "rebalance"
            )
        return audit_dfs


def run_ingest(
    shop: Shop,
    feeds: Iterable[Feed] = FEEDS,
    interval: str | None = COMMIT_INTERVAL,
    optional: Mapping[Feed, Sequence[str]] | None = None,
) -> None:
    """Ingest `feeds`, stopping all if any fails. With no `interval`, stop once caught up."""
    run_jobs(
        (Ingest(shop, feed, (optional or {}).get(feed, ())) for feed in feeds), interval
    )
