"""Feed monitoring: lateness, resends, outages, rejected messages and volume anomalies."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit

from ordertide.feeds import Feed
from ordertide.functions.fences import enable_exchange_reuse
from ordertide.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    time_bucket_start,
    time_bucket,
    units_between,
)
from ordertide.operators.combine import lookup_join, union_all
from ordertide.operators.copies import deduplicate_with_counts
from ordertide.operators.messages import validate
from ordertide.operators.sales import timed_orders
from ordertide.operators.temporal import compute_line_delays

# Exclusive upper bound of each delay band, in microseconds. Longer delays are "day_or_more".
LATENESS_BANDS = {
    "future": -MICROS_PER_MINUTE,
    "on_time": MICROS_PER_MINUTE,
    "under_hour": MICROS_PER_HOUR,
    "under_day": 24 * MICROS_PER_HOUR,
}
ARRIVAL_GAP_BANDS = {
    "under_minute": MICROS_PER_MINUTE,
    "under_hour": MICROS_PER_HOUR,
    "under_day": 24 * MICROS_PER_HOUR,
}

_HOURS_PER_WEEK = 7 * 24


def profile_lateness(orders: DataFrame) -> DataFrame:
    """Count order messages by publish day and by the delay from order time to publish time."""
    band = coalesce(_assign_delay_band("delay", LATENESS_BANDS), lit("unreadable"))
    day_total = F.sum("messages").over(Window.partitionBy("publish_day"))
    return (
        timed_orders(orders)
        .withColumn("delay", micros_between("order_time", "published_at"))
        .groupBy(expr("date(published_at) AS publish_day"), band.alias("band"))
        .agg(count("*").alias("messages"), F.max("delay").alias("max_delay_micros"))
        .withColumn("share_of_day", col("messages") / day_total)
    )


def resend_profile(sent: DataFrame, feed: Feed) -> DataFrame:
    """Count messages that duplicate an earlier row, by delay since its first occurrence."""
    publish_counts_df = enable_exchange_reuse(
        deduplicate_with_counts(sent, *feed.columns, "published_at")
    )
    duplicates_df = (
        publish_counts_df.groupBy(*feed.columns)
        .agg(expr("min(published_at) AS first_sent"), expr("sum(copies) AS all_copies"))
        .filter("all_copies > 1")
    )
    return (
        lookup_join(publish_counts_df, duplicates_df, feed.columns)
        .withColumn("delay", micros_between("first_sent", "published_at"))
        .withColumn("resends", expr("IF(delay = 0, copies - 1, copies)"))
        .filter("resends > 0")
        .groupBy(
            lit(feed.name).alias("topic"),
            _assign_delay_band("delay", ARRIVAL_GAP_BANDS).alias("band"),
        )
        .agg(expr("sum(resends) AS messages"), expr("max(delay) AS max_delay_micros"))
    )


def profile_arrival_gaps(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Count line messages by whether the line or its order arrived first, and by the time gap."""
    arrival_sql = """CASE
        WHEN delay >= 0 THEN 'order_first'
        WHEN delay < 0 THEN 'line_first'
        ELSE 'no_order' END"""
    return (
        compute_line_delays(lines, orders)
        .groupBy(
            expr(f"{arrival_sql} AS arrival"),
            _assign_delay_band("abs(delay)", ARRIVAL_GAP_BANDS).alias("band"),
        )
        .agg(expr("count(*) AS line_count"), expr("max(abs(delay)) AS max_gap_micros"))
    )


def find_message_gaps(topics: Mapping[Feed, DataFrame], minutes: int = 30) -> DataFrame:
    """Find gaps longer than `minutes` between consecutive messages in each topic.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are sorted. The sort size depends on the time range, not on message volume.
    """
    publish_times_df = union_all(
        messages.selectExpr(f"'{feed.name}' AS topic", "published_at")
        for feed, messages in topics.items()
    )
    buckets_df = publish_times_df.groupBy(
        "topic", time_bucket("published_at", minutes).alias("slot")
    ).agg(
        F.min("published_at").alias("silent_until"),
        F.max("published_at").alias("last_time"),
    )
    previous_time = lag("last_time").over(Window.partitionBy("topic").orderBy("slot"))
    return (
        buckets_df.select("topic", previous_time.alias("silent_from"), "silent_until")
        .filter(
            micros_between("silent_from", "silent_until") > minutes * MICROS_PER_MINUTE
        )
        .withColumn(
            "silent_seconds", units_between("SECOND", "silent_from", "silent_until")
        )
    )


def compute_hourly_health(topics: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count messages per topic and hour, setting `alert` if at least 3 and over 10% were rejected."""
    validated_df = union_all(
        validate(messages, feed).selectExpr(
            f"'{feed.name}' AS topic",
            "published_at",
            "reason",
            "octet_length(payload) AS size",
        )
        for feed, messages in topics.items()
    )
    return (
        validated_df.groupBy(
            "topic", time_bucket("published_at", 60).alias("publish_hour")
        )
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(reason IS NULL) AS accepted"),
            expr("count(reason) AS rejected"),
            expr("coalesce(sum(size), 0) AS payload_bytes"),
        )
        .withColumn("publish_hour", time_bucket_start("publish_hour", 60))
        .withColumn("alert", expr("rejected >= 3 AND rejected * 10 > messages"))
    )


def detect_volume_anomalies(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Classify hourly order counts in a date range against the median for that hour of the week."""
    start_sql = f"TIMESTAMP_NTZ '{first_day}'"
    num_hours = ((last_day - first_day).days + 1) * 24
    period_orders_df = (
        timed_orders(orders)
        .filter(col("order_day").between(first_day, last_day))
        .select(
            units_between("HOUR", start_sql, "order_time").alias("hour"), "order_time"
        )
    )
    hour_spine_df = orders.sparkSession.range(num_hours, numPartitions=1).toDF("hour")
    classification_sql = """CASE
        WHEN order_count >= 3 * usual_count + 5 THEN 'rush'
        WHEN usual_count >= 5 AND usual_count >= 5 * order_count THEN 'drop'
        ELSE 'normal' END"""
    return (
        union_all([period_orders_df, hour_spine_df])
        .groupBy("hour")
        .agg(count("order_time").alias("order_count"))
        .selectExpr(
            f"timestampadd(HOUR, hour, {start_sql}) AS order_hour",
            "order_count",
            f"median(order_count) OVER (PARTITION BY hour % {_HOURS_PER_WEEK}) AS usual_count",
        )
        .withColumn("verdict", expr(classification_sql))
    )


def _assign_delay_band(delay_sql: str, limits: Mapping[str, int]) -> Column:
    """Return the name of the first band whose limit exceeds the delay, or null for a null delay."""
    when_clauses = " ".join(
        f"WHEN {delay_sql} < {limit} THEN '{name}'" for name, limit in limits.items()
    )
    return expr(
        f"CASE {when_clauses} WHEN {delay_sql} IS NOT NULL THEN 'day_or_more' END"
    )
