"""Point-in-time queries over topic messages. Inputs come from `decode_accepted_messages`.

The as-of joins union both topics into one timeline per key and fill values forward or backward,
so each line is compared with at most two messages: the previous and the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ordertide.functions.times import micros_between
from ordertide.operators.combine import lookup_join, union_all
from ordertide.operators.ordered import (
    Sorted,
    max_before,
    min_after,
    sum_after,
    sum_before,
)

_MESSAGE_SORT_KEYS = ["published_at", "msg_offset"]


def build_change_history(
    messages: DataFrame, key: str, *tracked_cols: str
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_cols` with numbered versions for each `key`.

    A version is valid from the message that changed a tracked column until the next change.
    The `messages` output column counts that message and the unchanged re-sends that followed it.
    """
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    timeline = Sorted.of(
        messages.select(key, *_MESSAGE_SORT_KEYS, *tracked_cols),
        _MESSAGE_SORT_KEYS,
        [key],
    )
    changes = (
        timeline.scan(
            previous=max_before(
                f"struct(published_at, msg_offset, {tracked_struct} AS tracked)"
            ),
            messages_left=sum_after("1"),
        )
        .filter(f"NOT {tracked_struct} <=> previous.tracked")
        .drop("previous")
    )
    versions = timeline.keeping(changes).scan(
        earlier=sum_before("1"),
        successor=min_after("struct(published_at, msg_offset, messages_left)"),
    )
    return versions.selectExpr(
        key,
        "earlier + 1 AS version_number",
        *tracked_cols,
        "published_at AS valid_from",
        "successor.published_at AS valid_to",
        "messages_left - coalesce(successor.messages_left, -1) AS messages",
    )


def find_price_mismatches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines whose price differs from the product's list price as of their publish time."""
    list_prices = products.select("product_id", *_MESSAGE_SORT_KEYS, "price")
    return (
        _build_timeline(lines.drop("order_item_id"), list_prices, "product_id")
        .scan(
            listing=max_before(
                "IF(is_line, NULL, struct(published_at, msg_offset, price))"
            )
        )
        .filter("is_line AND price <> listing.price")
        .selectExpr(
            "msg_offset AS line_offset",
            "order_id",
            "product_id",
            "quantity",
            "price",
            "listing.price AS list_price",
            "quantity * (CAST(price AS bigint) - listing.price) AS value_gap",
        )
    )


def match_nearest_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each line to the order message with the same order_id and the nearest publish time.

    Ties are broken by lowest offset. candidate_orders is greater than 1 if the id was reused.
    """
    key_cols = ["order_id", *_MESSAGE_SORT_KEYS]
    header = "struct(msg_offset AS order_offset, customer_id, order_date) AS header"
    timeline = _build_timeline(
        lines.select(*key_cols), orders.selectExpr(*key_cols, header), "order_id"
    )
    # Invert the offset so that max breaks timestamp ties by lowest offset.
    neighbours = timeline.scan(
        earlier=max_before(
            "IF(is_line, NULL, struct(published_at, ~msg_offset, header))"
        ),
        later=min_after("IF(is_line, NULL, struct(published_at, header))"),
    )
    distance_structs = ", ".join(
        f"IF({side} IS NULL, NULL, struct(abs(published_at - {side}.published_at), {side}.header))"
        for side in ("earlier", "later")
    )
    matched_lines = neighbours.filter("is_line").selectExpr(
        "msg_offset AS line_offset",
        "order_id",
        f"least({distance_structs}).header AS nearest",
    )
    candidate_counts = (
        timeline.rows.filter("NOT is_line")
        .groupBy("order_id")
        .agg(
            expr("count(DISTINCT header.customer_id, header.order_date) AS candidates")
        )
    )
    return lookup_join(matched_lines, candidate_counts, "order_id", "left").selectExpr(
        "line_offset",
        "order_id",
        "nearest.*",
        "coalesce(candidates, 0) AS candidate_orders",
    )


def compute_line_delays(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each line's `delay` in microseconds from the nearest order message with its order_id.

    The delay is negative if the line came first, and null if there is no matching order. Ties go
    to the earlier order message.
    """
    inputs = (df.select("order_id", *_MESSAGE_SORT_KEYS) for df in (lines, orders))
    order_published_at = "IF(is_line, NULL, published_at)"
    return (
        _build_timeline(*inputs, "order_id")
        .scan(
            earlier=max_before(order_published_at), later=min_after(order_published_at)
        )
        .filter("is_line")
        .select(
            micros_between("earlier", "published_at").alias("since"),
            micros_between("published_at", "later").alias("until"),
        )
        .selectExpr("IF(since IS NULL OR until < since, -until, since) AS delay")
    )


def _build_timeline(lines: DataFrame, lookup_df: DataFrame, join_key: str) -> Sorted:
    """Union both inputs into one timeline per `join_key`.

    Lines sort last on timestamp ties, so backward lookups include messages with the same timestamp.
    """
    inputs = [
        lines.withColumn("is_line", lit(True)),
        lookup_df.withColumn("is_line", lit(False)),
    ]
    return Sorted.of(
        union_all(inputs), ["published_at", "is_line", "msg_offset"], [join_key]
    )
