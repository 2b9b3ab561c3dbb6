"""Incremental aggregates over joined topics whose messages may be out of order or arbitrarily late.

A stream-stream join would keep every order line in state indefinitely and join a hot key's rows in
one task. These jobs store per-key sums instead. For the keys affected by a micro-batch, they
compute the batch report before and after, and store the delta.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ordertide.feeds import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.operators.attribution import (
    NAME_AND_CITY,
    aggregate_account_sales,
    name_totals,
)
from ordertide.operators.combine import union_all
from ordertide.operators.copies import with_unit_counts
from ordertide.operators.reports import (
    format_customer_revenue,
    format_customer_summary,
    product_totals,
)
from ordertide.operators.sales import (
    select_line_amounts,
    merge_order_sales,
    aggregate_order_sales,
    get_partial_order_sales,
    aggregate_daily_sales,
)
from ordertide.session import cached
from ordertide.shop import Shop
from ordertide.sources.lake import read_imported_history
from ordertide.streaming.jobs import StreamJob
from ordertide.streaming.live_table import difference, sum_by_key

_ORDER_CUSTOMER_KEYS = ["order_id", "customer_id"]
_AMOUNTS_SCHEMA = "units_sold bigint, revenue bigint"
_ORDER_COUNTS_SCHEMA = "all_orders bigint, orders_with_lines bigint"


class DailySales(StreamJob):
    """Aggregates daily orders, units and revenue from historical orders and lines plus all messages.

    An order is attributed to its earliest date, so a late row can move it and its lines to an
    earlier day. `history` defaults to the data imported into the lake, excluding ingested rows to
    avoid double counting. A line in both the history and the stream counts twice, like any duplicate.
    """

    name = "daily_sales"

    def __init__(self, shop: Shop, history: Sequence[DataFrame] | None = None):
        super().__init__(shop)
        self.history = history
        self.orders = self.live_table(
            "orders",
            f"order_id bigint, order_day date, {_AMOUNTS_SCHEMA}",
            merge_order_sales,
        )
        self.days = self.live_table(
            "days",
            f"order_day date, total_orders bigint, {_AMOUNTS_SCHEMA}",
            sum_by_key("order_day"),
        )

    def prepare(self) -> None:
        history = self.history or [
            read_imported_history(self.warehouse, feed) for feed in ORDER_EVENTS
        ]
        self.days.start_from(
            aggregate_daily_sales(
                self.orders.start_from(aggregate_order_sales(*history))
            )
        )

    def stream(self) -> DataFrame:
        return get_partial_order_sales(self.rows(ORDERS), self.rows(ORDER_ITEMS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.orders.commit(batch_id, merge_order_sales(batch_df))
        existing_df = self.orders.matching(batch_id, new_df.select("order_id"))
        self.days.commit(
            batch_id, difference(self._report, ["order_day"], [existing_df], [new_df])
        )

    def result(self) -> DataFrame:
        return self.days.read().filter("total_orders > 0")

    @staticmethod
    def _report(orders_df: DataFrame) -> DataFrame:
        return aggregate_daily_sales(merge_order_sales(orders_df))


class RevenueByCategory(StreamJob):
    """Aggregates revenue and units by category. Unmatched lines count once their product arrives."""

    name = "revenue_by_category"

    def __init__(self, shop: Shop):
        super().__init__(shop)
        # Rows with a category hold product record counts; the null-category row holds the sales.
        self.products = self.live_table(
            "products",
            f"product_id bigint, category string, copies bigint, {_AMOUNTS_SCHEMA}",
            sum_by_key("product_id", "category"),
        )
        self.totals = self.live_table(
            "totals",
            "category string, revenue bigint, units_sold bigint",
            sum_by_key("category"),
        )

    def stream(self) -> DataFrame:
        categories_df = self.rows(PRODUCTS).selectExpr(
            "product_id", "category", "1 AS copies"
        )
        return union_all(
            [categories_df, select_line_amounts(self.rows(ORDER_ITEMS), "product_id")]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.products.commit(batch_id, self.products.fold(batch_df))
        existing_df = self.products.matching(batch_id, new_df.select("product_id"))
        self.totals.commit(
            batch_id, difference(self._report, ["category"], [existing_df], [new_df])
        )

    def result(self) -> DataFrame:
        return self.totals.read().orderBy(desc("revenue"))

    @staticmethod
    def _report(products_df: DataFrame) -> DataFrame:
        sales_df = products_df.filter("category IS NULL").drop("category", "copies")
        categories_df = products_df.filter("category IS NOT NULL").drop(
            "units_sold", "revenue"
        )
        return product_totals(
            sum_by_key("product_id")(sales_df), categories_df, "category"
        )


class CustomerOrderSummary(StreamJob):
    """Aggregates orders, units and spending by customer name and city, from three topics.

    Sales are also stored per account, so a re-sent customer record does not require reprocessing
    all of that customer's orders.
    """

    name = "customer_order_summary"

    def __init__(self, shop: Shop):
        super().__init__(shop)
        # Rows with a customer hold order record counts; the null-customer row holds the line totals.
        self.orders = self.live_table(
            "orders",
            f"order_id bigint, customer_id bigint, copies bigint, {_AMOUNTS_SCHEMA}",
            sum_by_key(*_ORDER_CUSTOMER_KEYS),
        )
        self.customers = self.live_table(
            "customers",
            f"{CUSTOMERS.schema}, copies bigint",
            sum_by_key(*CUSTOMERS.columns),
        )
        # Files are sorted by their first column, so shared orders are also stored by order_id.
        metrics_ddl = f"{_ORDER_COUNTS_SCHEMA}, {_AMOUNTS_SCHEMA}"
        self.accounts = self.live_table(
            "accounts",
            f"customer_id bigint, order_id bigint, {metrics_ddl}",
            sum_by_key(*_ORDER_CUSTOMER_KEYS),
        )
        self.shared = self.live_table(
            "shared",
            f"order_id bigint, customer_id bigint, {metrics_ddl}",
            sum_by_key(*_ORDER_CUSTOMER_KEYS),
        )
        self.totals = self.live_table(
            "totals",
            f"customer_name string, city string, {_ORDER_COUNTS_SCHEMA}, {_AMOUNTS_SCHEMA}",
            sum_by_key(*NAME_AND_CITY),
        )

    def stream(self) -> DataFrame:
        orders_df = with_unit_counts(self.rows(ORDERS).select(*_ORDER_CUSTOMER_KEYS))
        customers_df = with_unit_counts(self.rows(CUSTOMERS).select(*CUSTOMERS.columns))
        return union_all(
            [orders_df, customers_df, select_line_amounts(self.rows(ORDER_ITEMS))]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Propagate the batch's changes from orders to accounts, then to name and city totals."""
        with cached(sum_by_key("order_id", *CUSTOMERS.columns)(batch_df)) as new_df:
            orders_df = self.orders.commit(
                batch_id, new_df.filter("order_id IS NOT NULL")
            )
            customers_df = self.customers.commit(
                batch_id, new_df.filter("order_id IS NULL")
            )
        self._update_totals(
            batch_id, self._update_accounts(batch_id, orders_df), customers_df
        )

    def result(self) -> DataFrame:
        return format_customer_summary(self.totals.read())

    def _update_accounts(self, batch_id: int, orders_df: DataFrame) -> DataFrame:
        if orders_df.isEmpty():
            self.shared.skip(batch_id)
            return self.accounts.skip(batch_id)
        existing_df = self.orders.matching(batch_id, orders_df.select("order_id"))
        delta_df = difference(
            self._account_sales, _ORDER_CUSTOMER_KEYS, [existing_df], [orders_df]
        )
        sales_df = self.accounts.commit(
            batch_id, delta_df.sortWithinPartitions("customer_id")
        )
        self.shared.commit(batch_id, sales_df.filter("order_id IS NOT NULL"))
        return sales_df

    def _update_totals(
        self, batch_id: int, sales_df: DataFrame, customers_df: DataFrame
    ) -> None:
        """Update totals. Sales are additive, but a shared order's rows must be processed together."""
        account_sales_df = self.accounts.matching(
            batch_id, customers_df.select("customer_id")
        )
        shared_ids_df = (
            union_all([sales_df, account_sales_df]).select("order_id").dropna()
        )
        existing_sales_df = union_all(
            [
                account_sales_df.filter("order_id IS NULL"),
                self.shared.matching(batch_id, shared_ids_df),
            ]
        )
        customer_ids_df = union_all([customers_df, sales_df, existing_sales_df]).select(
            "customer_id"
        )
        existing_dfs = [
            existing_sales_df,
            self.customers.matching(batch_id, customer_ids_df),
        ]
        delta_df = difference(
            name_totals, NAME_AND_CITY, existing_dfs, [sales_df, customers_df]
        )
        self.totals.commit(batch_id, delta_df)

    @staticmethod
    def _account_sales(orders_df: DataFrame) -> DataFrame:
        order_counts_df = orders_df.filter("customer_id IS NOT NULL").drop(
            "units_sold", "revenue"
        )
        amounts_df = orders_df.filter("customer_id IS NULL").drop(
            "customer_id", "copies"
        )
        return aggregate_account_sales(order_counts_df, amounts_df)


class RevenueByCustomer(CustomerOrderSummary):
    """Reports the customer totals, limited to orders with lines and customers with such orders."""

    name = "revenue_by_customer"

    def result(self) -> DataFrame:
        return format_customer_revenue(self.totals.read())
