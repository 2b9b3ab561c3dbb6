"""Ingest topics into lake tables, and publish tables back to topics.

The ingest queries stop once they have caught up; `ordertide ingest` runs the same job continuously.
See `operators.messages` for the validation rules and how edge-case values are stored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import (
    CUSTOMERS,
    MASTER_DATA,
    ORDER_EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from ordertide.operators.combine import union_all
from ordertide.operators.publishing import publish
from ordertide.operators.reports import revenue_by_customer
from ordertide.shop import Shop, Source, open_shop, scratch_topics
from ordertide.streaming.ingest import Ingest, run_ingest
from ordertide.streaming.ingest_status import ingest_and_reconcile


def ingest_all_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Append all four topics to the existing lake tables and reconcile message and row counts.

    One row per table_name with rows_before, the numbers of messages read, rejected and appended,
    and rows_after and distinct_ids as counted in the target table.
    """
    return ingest_and_reconcile(open_shop(spark, source))


def ingest_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Append order messages to the warehouse's orders table, skipping invalid ones.

    Returns that table. order_date is stored as the raw string, even if it cannot be parsed.
    """
    return Ingest(open_shop(spark, source), ORDERS).catch_up()


def ingest_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Append order line messages to the warehouse's order_items table, skipping invalid ones.

    Returns that table. Duplicate lines and zero or negative amounts are kept.
    """
    return Ingest(open_shop(spark, source), ORDER_ITEMS).catch_up()


def ingest_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Append customer messages to the warehouse's customers table, skipping invalid ones.

    Returns that table. A re-sent or changed customer is appended as a new row, never upserted.
    """
    return Ingest(open_shop(spark, source), CUSTOMERS).catch_up()


def ingest_products(spark: SparkSession, source: Source) -> DataFrame:
    """Append product messages to the warehouse's products table, skipping invalid ones.

    Returns that table. A re-sent or repriced product is appended as a new row, never upserted.
    """
    return Ingest(open_shop(spark, source), PRODUCTS).catch_up()


def topics_to_customer_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Run end to end: append new messages to the lake, then report revenue by customer.

    Returns `revenue_by_customer` over the committed tables, including both existing and new rows.
    """
    shop = open_shop(spark, source)
    feeds = (ORDERS, ORDER_ITEMS, CUSTOMERS)
    lake = shop.load_lake(feeds)
    run_ingest(shop, feeds, interval=None)
    return revenue_by_customer(*(lake.table(feed.name) for feed in feeds))


def publish_master_data(spark: SparkSession, source: Source) -> DataFrame:
    """Publish all customers and products as JSON messages to seed the topics.

    Returns the topic and payload of every message in both topics after publishing.
    """
    return _read_published_messages(open_shop(spark, source), MASTER_DATA)


def publish_order_events(spark: SparkSession, source: Source) -> DataFrame:
    """Publish all orders and order lines as JSON messages for ingestion or replay.

    Returns the topic and payload of every message in both topics after publishing.
    """
    return _read_published_messages(open_shop(spark, source), ORDER_EVENTS)


def publish_ingest_round_trip(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the customers table to a new topic and ingest it into another lake.

    Returns the new table, which matches the source exactly, including duplicates and string values.
    """
    topics = scratch_topics(spark)
    publish(open_shop(spark, source).lake([CUSTOMERS]), topics)
    return Ingest(Shop(spark, topics=topics), CUSTOMERS).catch_up()


def _read_published_messages(shop: Shop, feeds: Sequence[Feed]) -> DataFrame:
    publish(shop.lake(feeds), shop.outbox)
    return union_all(
        shop.outbox.read(feed).selectExpr(f"'{feed.name}' AS topic", "payload")
        for feed in feeds
    )
