"""Join orders and lines that share an order_id and were published at most an hour apart.

Without a watermark, a stream-stream join keeps every message in the state store, and it cannot
split a skewed order id. These jobs keep earlier messages in files instead. Each batch reads only
its own and adjacent hours, and the join for a skewed order id is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ordertide.feeds import ORDER_ITEMS, ORDERS
from ordertide.functions.money import LINE_TOTAL_SQL
from ordertide.functions.times import time_bucket, to_utc_time
from ordertide.operators.combine import tiled_join, union_all
from ordertide.session import cached
from ordertide.shop import Shop
from ordertide.streaming.jobs import StreamJob, filter_by_topic
from ordertide.streaming.live_table import build_changeset, netted, merge_spans_by_key

_JOIN_KEYS = ["hour", "order_id"]


class OrderLineMatch(StreamJob):
    """Appends each matching order and line to `matched_lines` once both have arrived."""

    name = "matched_lines"
    SCHEMA = (
        "order_offset bigint, line_offset bigint, order_id bigint, customer_id bigint, "
        "order_date string, product_id bigint, quantity int, line_value bigint"
    )

    def __init__(self, shop: Shop):
        super().__init__(shop)
        self.warehouse.create_table(self.name, self.SCHEMA)
        self.seen = self.live_table(
            "seen",
            "hour bigint, order_id bigint, topic string, msg_offset bigint, "
            "published_at timestamp_ntz, customer_id bigint, order_date string, "
            "product_id bigint, quantity int, price int",
        )

    def stream(self) -> DataFrame:
        return _with_hour(self.mixed_rows(ORDERS, ORDER_ITEMS)).drop("order_item_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.seen.commit(batch_id, batch_df)
        history_df = self.seen.matching(
            batch_id, _explode_adjacent_hours(new_df).select(*_JOIN_KEYS)
        )
        matched_df = self._pairs(new_df, union_all([history_df, new_df]))
        if batch_id > 0:
            matched_df = union_all([matched_df, self._pairs(history_df, new_df)])
        self.append(self.name, matched_df, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)

    @staticmethod
    def _pairs(order_source_df: DataFrame, line_source_df: DataFrame) -> DataFrame:
        """Join the order messages in `order_source_df` to the line messages in `line_source_df`."""
        orders_df = filter_by_topic(order_source_df, ORDERS).selectExpr(
            *_JOIN_KEYS,
            "msg_offset AS order_offset",
            "customer_id",
            "order_date",
            "published_at - INTERVAL 1 HOUR AS earliest",
            "published_at + INTERVAL 1 HOUR AS latest",
        )
        lines_df = filter_by_topic(line_source_df, ORDER_ITEMS).selectExpr(
            *_JOIN_KEYS,
            "msg_offset AS line_offset",
            "published_at",
            "product_id",
            "quantity",
            f"{LINE_TOTAL_SQL} AS line_value",
        )
        return (
            tiled_join(_explode_adjacent_hours(orders_df), lines_df, _JOIN_KEYS)
            .filter("published_at BETWEEN earliest AND latest")
            .drop("hour", "published_at", "earliest", "latest")
        )


class OrdersWithoutLines(StreamJob):
    """Tracks order messages with no matching line. A match retracts the order, however late."""

    name = "orders_without_lines"

    def __init__(self, shop: Shop):
        super().__init__(shop)
        # The first and last line timestamps in an hour are enough to tell if any line is in range.
        self.line_times = self.live_table(
            "line_times",
            "hour bigint, order_id bigint, first_time timestamp_ntz, last_time timestamp_ntz",
            merge_spans_by_key(*_JOIN_KEYS),
        )
        self.unmatched = self.live_table(
            "unmatched",
            "hour bigint, order_offset bigint, published_at timestamp_ntz, order_id bigint, "
            "customer_id bigint, weight bigint",
            netted,
        )

    def stream(self) -> DataFrame:
        messages_df = _with_hour(self.mixed_rows(ORDERS, ORDER_ITEMS))
        return messages_df.select(
            *_JOIN_KEYS, "topic", "msg_offset", "published_at", "customer_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Retract pending orders matched by new lines, and insert new orders that have no match."""
        with cached(batch_df):
            time_columns = dict.fromkeys(
                ["first_time", "last_time"], col("published_at")
            )
            lines_df = self.line_times.fold(
                filter_by_topic(batch_df, ORDER_ITEMS).withColumns(time_columns)
            )
            lines_df = self.line_times.commit(batch_id, lines_df)
            orders_df = filter_by_topic(batch_df, ORDERS).withColumnRenamed(
                "msg_offset", "order_offset"
            )

            pending_df = self.unmatched.matching(
                batch_id, _explode_adjacent_hours(lines_df).select(*_JOIN_KEYS)
            )
            matched_df = self._join_lines(netted(pending_df), lines_df, "semi")
            previous_lines_df = self.line_times.matching(
                batch_id, _explode_adjacent_hours(orders_df).select(*_JOIN_KEYS)
            )
            unmatched_df = self._join_lines(
                orders_df, union_all([previous_lines_df, lines_df]), "anti"
            )
            self.unmatched.commit(
                batch_id, build_changeset(matched_df.drop("weight"), unmatched_df)
            )

    def result(self) -> DataFrame:
        """Return all currently unmatched orders. The result is final once the input has ended."""
        return self.unmatched.read().drop("hour", "weight")

    def current(self) -> DataFrame:
        """Return current alerts. Orders precede their lines, so each has an hour's grace period."""
        return self.alerts(to_utc_time())

    def alerts(self, now: Column) -> DataFrame:
        """Return unmatched orders whose one-hour grace period has expired by `now` (UTC)."""
        return self.result().filter(expr("published_at + INTERVAL 1 HOUR") < now)

    @staticmethod
    def _join_lines(
        orders_df: DataFrame, line_times_df: DataFrame, how: str
    ) -> DataFrame:
        join_condition = expr(
            """header.hour = line.hour AND header.order_id = line.order_id AND header.published_at
            BETWEEN line.first_time - INTERVAL 1 HOUR AND line.last_time + INTERVAL 1 HOUR"""
        )
        return orders_df.alias("header").join(
            _explode_adjacent_hours(line_times_df).alias("line"), join_condition, how
        )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", time_bucket("published_at", 60))


def _explode_adjacent_hours(df: DataFrame) -> DataFrame:
    """Replicate each row to its own and both adjacent hours, which cover all possible matches."""
    return df.withColumn("hour", expr("explode(array(hour - 1, hour, hour + 1))"))
