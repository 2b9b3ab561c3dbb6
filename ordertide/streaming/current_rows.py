"""Streaming jobs that maintain deduplicated order and customer tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, expr

from ordertide.feeds import CUSTOMERS, ORDERS
from ordertide.shop import Shop
from ordertide.streaming.jobs import StreamJob

_LABELS_STRUCT = "struct(customer_name, city)"


class DistinctOrders(StreamJob):
    """Appends each distinct order to the table `distinct_orders` when it is first seen."""

    name = "distinct_orders"
    output_mode = "update"

    def __init__(self, shop: Shop):
        super().__init__(shop)
        self.warehouse.create_table(self.name, ORDERS.schema)

    def stream(self) -> DataFrame:
        # dropDuplicates would shuffle a retry storm to one task; partial aggregation avoids that
        # skew. current_timestamp is fixed per batch, so an order is new if its min and max match.
        return (
            self.rows(ORDERS)
            .withColumn("seen_at", current_timestamp())
            .groupBy(*ORDERS.columns)
            .agg(expr("min(seen_at) = max(seen_at) AS is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(self.name, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)


class CurrentCustomers(StreamJob):
    """Maintains the latest record for each customer, bootstrapped from the lake.

    Within a topic partition, the latest message has the highest offset. Messages are unkeyed, so a
    customer's messages may span partitions; across partitions they are ordered by publish time.
    """

    name = "current_customers"

    def __init__(self, shop: Shop):
        super().__init__(shop)
        labels_type = "struct<customer_name: string, city: string>"
        msg_type = f"struct<msg_offset: bigint, published_at: timestamp_ntz, labels: {labels_type}>"
        schema = f"customer_id bigint, topic_partition int, initial {labels_type}, sent {msg_type}"
        self.customers = self.live_table("customers", schema, _get_latest_per_partition)

    def prepare(self) -> None:
        initial_df = self.shop.table(CUSTOMERS).selectExpr(
            "customer_id", "0 AS topic_partition", f"{_LABELS_STRUCT} AS initial"
        )
        self.customers.start_from(_get_latest_per_partition(initial_df))

    def stream(self) -> DataFrame:
        return self.rows(CUSTOMERS).selectExpr(
            "customer_id",
            f"{self.shop.topics.PARTITION} AS topic_partition",
            f"struct(msg_offset, published_at, {_LABELS_STRUCT} AS labels) AS sent",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.commit(batch_id, _get_latest_per_partition(batch_df))

    def result(self) -> DataFrame:
        """Return the current records, with change_kind relative to the initial snapshot."""
        change_kind = """CASE
            WHEN initial IS NULL THEN 'inserted'
            WHEN sent.labels <> initial THEN 'updated'
            ELSE 'unchanged' END"""
        latest_message = (
            "max_by(sent, struct(sent.published_at, sent.msg_offset)) AS sent"
        )
        return (
            self.customers.read()
            .groupBy("customer_id")
            .agg(expr("max(initial) AS initial"), expr(latest_message))
            .withColumn("current", coalesce("sent.labels", "initial"))
            .selectExpr(
                "customer_id",
                "current.*",
                "sent.msg_offset AS last_offset",
                f"{change_kind} AS change_kind",
            )
        )


def _get_latest_per_partition(rows: DataFrame) -> DataFrame:
    keys = ["customer_id", "topic_partition"]
    return rows.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in rows.drop(*keys).columns)
    )
