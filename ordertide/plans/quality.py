"""Data quality checks on topics and lake tables, including the impact of issues on reports."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertide.feeds import FEEDS, ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from ordertide.operators import audits, messages, monitoring, salvage, temporal
from ordertide.operators.combine import union_all
from ordertide.plans.periods import FIRST_DAY, REPORT_DAY
from ordertide.shop import Shop, Source, open_shop


def bad_records(spark: SparkSession, source: Source) -> DataFrame:
    """Write every message that ingestion would reject to a dead-letter table.

    Overwrites and returns the table `bad_records`: topic, msg_offset, a reason (empty, malformed or
    missing_field) and a log_line containing the full raw payload.
    """
    shop = open_shop(spark, source)
    return shop.warehouse.replace(
        "bad_records", _union_topic_reports(shop, messages.rejected_messages)
    )


def salvage_rejected_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Repair rejected messages that only have serialization errors, so they can be replayed.

    Returns one row per repaired message: topic, msg_offset, fault and a payload that ingestion
    accepts. Values are never imputed. `ordertide backfill --salvaged` loads them into the lake.
    """
    return _union_topic_reports(open_shop(spark, source), salvage.salvaged_messages)


def coerced_field_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report every field that ingestion silently coerces, and the value it stores.

    Returns one row per topic, msg_offset and field_name whose JSON value does not fit the column
    type, with the original json_kind and the stored_int or stored_text.
    """
    return _union_topic_reports(open_shop(spark, source), messages.coerced_fields)


def message_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report the fields and JSON types that producers send, including those not in the schema.

    Returns one row per topic, top-level field_name and json_kind, with an in_schema flag, the
    message count, and the first_seen and last_seen times.
    """
    return _union_topic_reports(open_shop(spark, source), messages.fields_in_use)


def topic_delivery_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count accepted messages that are missing from the lake and need a backfill.

    Returns one row per topic and publish_day, with the number of accepted messages, the number
    missing from the lake table, and the first_missing_offset.
    """
    shop = open_shop(spark, source)
    return union_all(
        map(audits.delivery_gaps, shop.sent(*FEEDS), shop.tables(*FEEDS), FEEDS)
    )


def parse_order_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse order dates as UTC timestamps and flag those that time-based reports cannot parse.

    Returns one row per order row: order_time and date_form (date_only, local, zoned or unreadable).
    """
    return audits.audit_order_dates(open_shop(spark, source).table(ORDERS))


def repeated_id_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ids in the lake tables, which inflate report totals.

    Returns one row per table_name and id_value, with row_count and variants (distinct rows).
    variants is 1 for exact duplicates from a replay, and higher for updated rows or reused ids.
    """
    return audits.find_duplicate_ids(open_shop(spark, source).lake())


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines with no order or product, and orders with no customer or lines.

    Orphans occur because tables commit independently and invalid messages are dropped; the report
    joins hide them. Returns one row per problem and id_value: row_count and, for lines, line_value.
    """
    return audits.find_orphan_references(*open_shop(spark, source).tables(*FEEDS))


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the customer and category reports against total revenue.

    Returns one row per report_name. reported_revenue equals base_revenue, minus lost_revenue from
    unmatched lines, plus added_revenue from join fan-out.
    """
    return audits.revenue_reconciliation(*open_shop(spark, source).tables(*FEEDS))


def lake_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every lake column, counting the placeholder values that indicate data loss.

    Returns one row per table_name and column_name: row_count, exact distinct_values, placeholders
    (0, "null" or ""), and the min and max value (length for string columns).
    """
    return audits.profile_columns(open_shop(spark, source).lake())


def line_price_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines whose price differs from the list price as of their publish time.

    Returns one row per mismatched line message, with the list_price from the latest product
    message as of that time and the value_gap (quantity times the price difference).
    """
    return temporal.find_price_mismatches(
        *open_shop(spark, source).sent(ORDER_ITEMS, PRODUCTS)
    )


def order_lateness_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile order lateness to show how long per-minute aggregates keep changing.

    Returns one row per publish_day and delay bucket, from "future" to "day_or_more", with the
    message count, max_delay_micros and share_of_day.
    """
    return monitoring.profile_lateness(*open_shop(spark, source).sent(ORDERS))


def resend_delay_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the delay between messages and their duplicates, to size the deduplication window.

    A duplicate decodes to the same row as an earlier message. Returns one row per topic and delay
    bucket, with the duplicate count and max_delay_micros.
    """
    return union_all(
        map(monitoring.resend_profile, open_shop(spark, source).sent(*FEEDS), FEEDS)
    )


def order_line_arrival_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the time between lines and their orders to show what a one-hour join window misses.

    Returns one row per arrival (order_first, line_first or no_order) and bucketed time gap to the
    nearest order message with the same id, with line_count and max_gap_micros.
    """
    return monitoring.profile_arrival_gaps(
        *open_shop(spark, source).sent(ORDER_ITEMS, ORDERS)
    )


def feed_silences(spark: SparkSession, source: Source, minutes: int = 30) -> DataFrame:
    """Detect outages from long gaps between messages on the order or order line topic.

    Returns one row per topic and gap longer than `minutes` between consecutive messages (including
    rejected ones), with silent_from, silent_until and silent_seconds.
    """
    topics = open_shop(spark, source).topics
    return monitoring.find_message_gaps(
        {feed: topics.read(feed) for feed in ORDER_EVENTS}, minutes
    )


def order_volume_anomalies(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = REPORT_DAY,
) -> DataFrame:
    """Detect hours whose order volume is far above or below the hour-of-week baseline.

    Returns one row per order_hour in the period, including hours with no orders, with order_count,
    the median usual_count and a verdict (rush, drop or normal).
    """
    return monitoring.detect_volume_anomalies(
        open_shop(spark, source).table(ORDERS), first_day, last_day
    )


def _union_topic_reports(
    shop: Shop, report_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(report_fn(shop.topics.read(feed), feed) for feed in FEEDS)
