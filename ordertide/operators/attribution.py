"""Attribute sales to the names and cities of the customers who placed the orders.

Sales are aggregated per order, then per account, before the join to customers. This avoids skew: a
guest account with a third of all orders is a single row by the time it is joined.

Ids are not unique, which causes two complications:

* A reused order id is *shared* by several accounts, but must count only once under a name or city
  that they have in common. Shared orders therefore keep their id until the final aggregation.
* An account such as 0, the placeholder for missing ids, can be *skewed*, with many distinct names.
  Joining each name to each of its shared orders would explode the row count. Such orders are
  instead pre-aggregated under their most skewed accounts, the *primary accounts* (`keepers`). Each
  of an order's accounts then contributes only the names that no higher-ranked primary account has.
  Most lakes have no skewed account, so customers are checked for skew before the plan is chosen.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, desc, expr, get, lit

from ordertide.functions.fences import enable_exchange_reuse
from ordertide.functions.sums import sum_columns, weighted_sum_columns
from ordertide.operators.combine import lookup_join, repartition_for_fanout, union_all
from ordertide.operators.ordered import top_per_group
from ordertide.operators.sales import (
    AMOUNT_COLUMNS,
    repartition_by_order_and_product,
    aggregate_sales_by,
)

NAME_AND_CITY = ["customer_name", "city"]
ORDER_COUNTS = ["all_orders", "orders_with_lines"]

# An account is skewed if it has more than CROWDED_LABELS distinct names or cities. An order has at
# most MAX_KEEPERS primary accounts. Neither value affects the results.
CROWDED_LABELS = 16
MAX_KEEPERS = 6


def aggregate_account_sales(orders: DataFrame, amounts: DataFrame) -> DataFrame:
    """Aggregate order counts and amounts by customer_id and order_id (null unless shared).

    Rows of `orders` are weighted by `copies`; `amounts` holds the amounts for each order_id.
    """
    order_totals = enable_exchange_reuse(
        union_all([orders, amounts])
        .groupBy("order_id")
        .agg(
            expr("min(customer_id) AS customer_id"),
            expr("min(customer_id) < max(customer_id) AS shared"),
            *sum_columns("copies", *AMOUNT_COLUMNS),
        )
    )
    unshared_orders = order_totals.filter("NOT shared").drop("order_id")
    shared_orders = lookup_join(
        orders,
        order_totals.filter("shared").select("order_id", *AMOUNT_COLUMNS),
        "order_id",
    )
    with_counts = union_all([unshared_orders, shared_orders]).selectExpr(
        "*", "1 AS all_orders", "IF(revenue IS NULL, 0, 1) AS orders_with_lines"
    )
    return _sum_by_keys(with_counts, "customer_id")


def name_totals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum the output of `aggregate_account_sales` by customer name and city.

    Rows of `customers` are also weighted by `copies`.
    """
    names = enable_exchange_reuse(
        customers.groupBy("customer_id", *NAME_AND_CITY).agg(*sum_columns("copies"))
    )
    if skewed_accounts := _Crowd.among(customers, NAME_AND_CITY):
        sales_with_names = _join_names_preaggregated(
            enable_exchange_reuse(sales), names, skewed_accounts
        )
    else:
        sales_with_names = lookup_join(sales, names, "customer_id")
    return (
        _sum_by_keys(union_all([sales_with_names, names]), *NAME_AND_CITY)
        .groupBy(*NAME_AND_CITY)
        .agg(*sum_columns(*ORDER_COUNTS, *AMOUNT_COLUMNS))
        .fillna(0, ORDER_COUNTS)
    )


def aggregate_city_product_sales(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum amounts by city and product_id. A line counts once per distinct city of its order."""
    sales = aggregate_sales_by(
        repartition_by_order_and_product(lines), "order_id", "product_id"
    ).drop("line_count")
    cities = customers.select("customer_id", "city").distinct()
    if skewed_accounts := _Crowd.among(customers, ["city"]):
        city_sales = _join_cities_preaggregated(
            enable_exchange_reuse(sales),
            orders,
            enable_exchange_reuse(cities),
            skewed_accounts,
        )
    else:
        city_sales = _join_order_cities(
            sales, lookup_join(orders, cities, "customer_id")
        )
    return city_sales.groupBy("city", "product_id").agg(*sum_columns(*AMOUNT_COLUMNS))


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by `keys` and order_id, counting each shared order only once per group."""
    count_exprs = (
        f"IF(order_id IS NULL, sum({name}), max({name})) AS {name}"
        for name in ORDER_COUNTS
    )
    return rows.groupBy(*keys, "order_id").agg(
        *map(expr, count_exprs), *weighted_sum_columns(*AMOUNT_COLUMNS)
    )


def _join_order_cities(sales: DataFrame, order_cities: DataFrame) -> DataFrame:
    return lookup_join(
        sales, order_cities.select("order_id", "city").distinct(), "order_id"
    )


@dataclass(frozen=True)
class _Crowd:
    """Skewed accounts, with their distinct `labels` and label counts (`sizes`).

    `keepers` is the maximum number of primary accounts per order.
    """

    sizes: DataFrame
    labels: DataFrame
    keepers: int

    @classmethod
    def among(cls, customers: DataFrame, columns: Sequence[str]) -> "_Crowd | None":
        def find_skewed_accounts(rows: DataFrame) -> DataFrame:
            return (
                rows.groupBy("customer_id").count().filter(f"count > {CROWDED_LABELS}")
            )

        labels = enable_exchange_reuse(
            customers.select("customer_id", *columns).distinct()
        )
        label_counts = find_skewed_accounts(labels)
        # Check raw row counts first: this reads only the ids and often rules out skew.
        max_primaries = (
            0
            if find_skewed_accounts(customers).isEmpty()
            else len(label_counts.take(MAX_KEEPERS))
        )
        if not max_primaries:
            return None
        return cls(
            label_counts,
            lookup_join(labels, label_counts, "customer_id", "semi"),
            max_primaries,
        )

    def hand_over(self, order_accounts: DataFrame) -> DataFrame:
        """Flag each order's primary accounts (`is_keeper`) and list higher-ranked ones (`before`)."""
        skewed = lookup_join(
            order_accounts.select("order_id", "customer_id"), self.sizes, "customer_id"
        )
        sort_order = [desc("count"), asc("customer_id")]
        ranked = top_per_group(
            skewed.distinct(), "order_id", sort_order, self.keepers, "rank"
        )
        primaries_expr = (
            "sort_array(collect_list(struct(rank, customer_id))).customer_id AS keepers"
        )
        position = "zeroifnull(array_position(keepers, customer_id))"
        primaries = ranked.groupBy("order_id").agg(expr(primaries_expr))
        return lookup_join(order_accounts, primaries, "order_id", "left").selectExpr(
            *order_accounts.columns,
            f"{position} > 0 AS is_keeper",
            f"IF({position} > 0, slice(keepers, 1, {position} - 1), keepers) AS before",
        )

    def mark_taken(self, rows: DataFrame) -> DataFrame:
        """Add a `taken` flag for rows whose label also belongs to a primary account in `before`."""
        primary_labels = self.labels.withColumnRenamed("customer_id", "keeper")
        rows = rows.withColumn("taken", lit(False))
        for index in range(self.keepers):
            rows = (
                rows.withColumn("keeper", get("before", index))
                .join(
                    primary_labels.withColumn("has_it", lit(True)),
                    primary_labels.columns,
                    "left",
                )
                .withColumn("taken", coalesce("has_it", "taken"))
                .drop("keeper", "has_it")
            )
        return rows


def _join_names_preaggregated(
    sales: DataFrame, names: DataFrame, crowd: _Crowd
) -> DataFrame:
    """Join `sales` to `names`, pre-aggregating the shared orders of each primary account."""
    shared_sales = (
        crowd.hand_over(sales.filter("order_id IS NOT NULL"))
        .groupBy(
            "customer_id", expr("IF(is_keeper, NULL, order_id) AS order_id"), "before"
        )
        .agg(*sum_columns(*ORDER_COUNTS, *AMOUNT_COLUMNS))
    )
    deduplicated_counts = {
        column: expr(f"IF(taken, 0, {column})") for column in ORDER_COUNTS
    }
    shared_with_names = crowd.mark_taken(
        lookup_join(shared_sales, names, "customer_id")
    ).withColumns(deduplicated_counts)
    return union_all(
        [
            lookup_join(sales.filter("order_id IS NULL"), names, "customer_id"),
            shared_with_names,
        ]
    )


def _join_cities_preaggregated(
    sales: DataFrame, orders: DataFrame, cities: DataFrame, crowd: _Crowd
) -> DataFrame:
    """Join `sales` to `cities`, pre-aggregating the sales of each primary account by product."""

    def join_unattributed_cities(accounts: DataFrame) -> DataFrame:
        return crowd.mark_taken(lookup_join(accounts, cities, "customer_id")).filter(
            "NOT taken"
        )

    order_accounts = enable_exchange_reuse(
        crowd.hand_over(orders.select("order_id", "customer_id").distinct())
    )
    primaries = order_accounts.filter("is_keeper")
    join_keys = ["customer_id", "before"]
    preaggregated = (
        lookup_join(sales, primaries, "order_id")
        .groupBy(*join_keys, "product_id")
        .agg(*sum_columns(*AMOUNT_COLUMNS))
    )
    primary_cities = join_unattributed_cities(primaries.select(join_keys).distinct())
    primary_sales = repartition_for_fanout(preaggregated, "product_id").join(
        primary_cities, join_keys
    )
    other_sales = _join_order_cities(
        sales, join_unattributed_cities(order_accounts.filter("NOT is_keeper"))
    )
    return union_all([primary_sales, other_sales])
