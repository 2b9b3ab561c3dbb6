"""Streaming aggregations that process each message once, as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, lit

from ordertide.feeds import FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.functions.times import time_bucket_start, time_bucket
from ordertide.operators.combine import union_all
from ordertide.operators.monitoring import compute_hourly_health
from ordertide.operators.ordered import top_per_group
from ordertide.operators.reports import (
    NAME_AND_CATEGORY,
    orders_per_minute,
    product_sales,
)
from ordertide.operators.sales import aggregate_sales_by
from ordertide.shop import Shop
from ordertide.streaming.jobs import StreamJob
from ordertide.streaming.live_table import sum_by_key, upsert_by_key


class AggregateJob(StreamJob):
    """Runs a streaming aggregation by `keys` and upserts the groups that each batch changed."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...] = ()

    def __init__(self, shop: Shop):
        super().__init__(shop)
        schema = f"{self.schema}, batch_id bigint"
        self.totals = self.live_table("totals", schema, upsert_by_key(*self.keys))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.commit(batch_id, batch_df.withColumn("batch_id", lit(batch_id)))

    def result(self) -> DataFrame:
        return self.totals.read().drop("batch_id")


class TotalRevenue(AggregateJob):
    """Maintains a single row with the order line count, total units and total revenue."""

    name = "total_revenue"
    schema = "line_count bigint, units_sold bigint, revenue bigint"

    def stream(self) -> DataFrame:
        return aggregate_sales_by(self.rows(ORDER_ITEMS))

    def result(self) -> DataFrame:
        totals_df = super().result().fillna(0, "line_count")
        return totals_df.toDF("line_count", "total_units", "total_revenue")


class OrdersOverTime(AggregateJob):
    """Counts order messages per minute of event time. Late orders update their original minute."""

    name = "orders_over_time"
    schema = "order_minute timestamp_ntz, order_count bigint"
    keys = ("order_minute",)

    def stream(self) -> DataFrame:
        return orders_per_minute(self.rows(ORDERS))

    def result(self) -> DataFrame:
        return super().result().orderBy(asc_nulls_last("order_minute"))


class IngestHealth(AggregateJob):
    """Counts accepted and rejected messages per topic and hour, and flags rejection spikes."""

    name = "ingest_health"
    schema = (
        "topic string, publish_hour timestamp_ntz, messages bigint, accepted bigint, "
        "rejected bigint, payload_bytes bigint, alert boolean"
    )
    keys = ("topic", "publish_hour")

    def stream(self) -> DataFrame:
        return compute_hourly_health(
            {feed: self.shop.topics.stream(feed) for feed in FEEDS}
        )


class BestSellers(AggregateJob):
    """Tracks products on at least 1 / `one_in` of order lines, using a fixed number of counters.

    The state is a single frequent-items sketch. It never underestimates, so there are no false
    negatives. With 10 * `one_in` counters it overestimates by less than a third of the threshold.
    """

    name = "best_sellers"
    schema = "total_lines bigint, leaders array<struct<item: bigint, count: bigint>>"

    def __init__(self, shop: Shop, one_in: int = 1000):
        super().__init__(shop)
        self.one_in = one_in

    def stream(self) -> DataFrame:
        k, max_tracked = 2 * self.one_in, 10 * self.one_in
        return self.rows(ORDER_ITEMS).selectExpr(
            "count(*) AS total_lines",
            f"approx_top_k(product_id, {k}, {max_tracked}) AS leaders",
        )

    def result(self) -> DataFrame:
        inline_expr = "inline(leaders) AS (product_id, line_estimate)"
        estimates_df = super().result().selectExpr(inline_expr, "total_lines")
        return estimates_df.filter(f"line_estimate * {self.one_in} >= total_lines")


class TopProducts(StreamJob):
    """Ranks products by units sold, joining each batch of lines to the lake's products table."""

    name = "top_products"

    def __init__(self, shop: Shop):
        super().__init__(shop)
        self.totals = self.live_table(
            "totals",
            "product_name string, category string, units_sold bigint, revenue bigint",
            sum_by_key(*NAME_AND_CATEGORY),
        )

    def stream(self) -> DataFrame:
        return self.rows(ORDER_ITEMS).select("product_id", "quantity", "price")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = product_sales(
            batch_df, self.shop.table(PRODUCTS), *NAME_AND_CATEGORY
        )
        self.totals.commit(batch_id, sales_df)

    def result(self) -> DataFrame:
        return self.totals.read().orderBy(desc("units_sold"))


class TrendingProducts(StreamJob):
    """Ranks the five best sellers per 24-hour window, sliding every 6 hours from midnight."""

    name = "trending_products"
    SLIDE_MINUTES = 6 * 60
    SLIDES_PER_WINDOW = 4
    PLACES = 5

    def __init__(self, shop: Shop):
        super().__init__(shop)
        sales_schema = (
            "first_slot bigint, product_id bigint, units_sold bigint, line_count bigint"
        )
        self.sales = self.live_table(
            "sales", sales_schema, sum_by_key("first_slot", "product_id")
        )
        self.ranking = self.live_table(
            "ranking",
            f"{sales_schema}, sales_rank int, batch_id bigint",
            upsert_by_key("first_slot", "sales_rank"),
        )

    def stream(self) -> DataFrame:
        window_starts = f"sequence(slot - {self.SLIDES_PER_WINDOW - 1}, slot)"
        return (
            self.rows(ORDER_ITEMS)
            .withColumn("slot", time_bucket("published_at", self.SLIDE_MINUTES))
            .selectExpr(
                f"explode({window_starts}) AS first_slot",
                "product_id",
                "quantity AS units_sold",
                "1 AS line_count",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Fully re-rank the affected windows, since a product return can demote any top seller."""
        new_df = self.sales.commit(batch_id, self.sales.fold(batch_df))
        existing_df = self.sales.matching(batch_id, new_df.select("first_slot"))
        sales_df = self.sales.fold(union_all([existing_df, new_df]))
        order_by = [desc("units_sold"), asc("product_id")]
        ranked_df = top_per_group(
            sales_df, "first_slot", order_by, self.PLACES, "sales_rank"
        )
        self.ranking.commit(batch_id, ranked_df.withColumn("batch_id", lit(batch_id)))

    def result(self) -> DataFrame:
        start = time_bucket_start("first_slot", self.SLIDE_MINUTES).alias(
            "window_start"
        )
        ranking_df = self.ranking.read()
        return ranking_df.select(
            start, "sales_rank", "product_id", "units_sold", "line_count"
        )
