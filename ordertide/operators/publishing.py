"""Publish table rows to their topics for ingestion or replay."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordertide.feeds import Feed
from ordertide.functions.json_encoding import build_json_payload
from ordertide.session import run_concurrently
from ordertide.sources.topics import Topics


def publish(tables: Mapping[Feed, DataFrame], topics: Topics) -> None:
    """Publish one JSON message per row of each feed's table. Blocks until all writes are durable."""

    def publish_feed(feed: Feed) -> None:
        topics.send(feed, tables[feed], build_json_payload(feed))

    run_concurrently(topics.spark, publish_feed, tables)
