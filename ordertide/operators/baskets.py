"""Market basket analysis with exact product pair counts for baskets of any size."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    asc,
    coalesce,
    collect_list,
    desc,
    explode,
    expr,
)

from ordertide.functions.fences import enable_exchange_reuse
from ordertide.functions.sums import sum_columns
from ordertide.operators.combine import lookup_join, repartition_for_fanout, union_all
from ordertide.operators.ordered import top_per_group
from ordertide.session import materialize

# Baskets up to this size are collected into one array. Larger ones use a separate code path.
MAX_SMALL_BASKET_SIZE = 512

PAIR_COLUMNS = ["product_a", "product_b"]
_ITEM_COLUMNS = ["order_id", "product_id"]


def get_purchased_items(lines: DataFrame) -> DataFrame:
    """Select order_id and product_id from purchase lines, excluding returns and missing ids."""
    return lines.filter("quantity > 0 AND order_id <> 0 AND product_id <> 0").select(
        *_ITEM_COLUMNS
    )


def explode_product_pairs(df: DataFrame) -> DataFrame:
    """Explode the small, sorted `products` array into one row per pair product_a < product_b."""
    return (
        df.selectExpr("*", "posexplode(products) AS (position, product_a)")
        .withColumn(
            "product_b", expr("explode(slice(products, position + 2, size(products)))")
        )
        .drop("products", "position")
    )


class BasketsBySize(NamedTuple):
    """Baskets split by size, so that no task has to hold an entire large basket.

    `small` has one row per order, with its sorted `products`. `large` has one row per order and
    product, with the basket_size; it is None if there are no large baskets.
    """

    small: DataFrame
    large: DataFrame | None


class Baskets:
    """The distinct products of each order_id in `items`."""

    def __init__(self, items: DataFrame, small_size: int = MAX_SMALL_BASKET_SIZE):
        self.small_size = small_size
        self._items = materialize(items.select(*_ITEM_COLUMNS).distinct())
        by_product = self._items.groupBy("product_id")
        self._orders = materialize(by_product.agg(expr("count(*) AS orders")))

    def count(self) -> int:
        return self._items.select("order_id").distinct().count()

    def orders_per_product(self) -> DataFrame:
        """Return each product_id with the number of `orders` that contain it."""
        return self._orders

    def reduced_to(self, products: DataFrame, min_size: int) -> BasketsBySize:
        """Filter baskets to `products` and split by size, dropping small ones below `min_size`."""
        items = self._items.join(products, "product_id", "semi")
        basket_sizes = items.groupBy("order_id").agg(expr("count(*) AS basket_size"))
        large_ids = materialize(basket_sizes.filter(f"basket_size > {self.small_size}"))
        small = (
            items.join(large_ids, "order_id", "anti")
            .groupBy("order_id")
            .agg(expr("sort_array(collect_list(product_id)) AS products"))
            .filter(f"size(products) >= {min_size}")
        )
        large = (
            None
            if large_ids.isEmpty()
            else materialize(items.join(large_ids, "order_id"))
        )
        return BasketsBySize(small, large)

    def with_product_orders(self, pairs: DataFrame) -> DataFrame:
        """Add orders_a and orders_b, the number of baskets that contain each product of a pair."""
        order_counts = self.orders_per_product()
        columns = pairs.columns
        for side in "ab":
            product_col = f"product_{side}"
            pairs = lookup_join(
                pairs,
                order_counts.toDF(product_col, f"orders_{side}"),
                product_col,
                "left",
            )
        return pairs.select(*columns, "orders_a", "orders_b")

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return the pairs product_a < product_b with at least `min_orders` shared_orders.

        Infrequent products are pruned first. Prefix filtering avoids enumerating every pair in a
        huge basket: a frequent pair must share a basket that is not among the `min_orders - 1`
        largest of either product. Each product therefore defers that many large baskets. Candidates
        are generated from the rest, and deferred baskets are only probed for those candidates.
        """
        small, large = self.reduced_to(
            self._orders.filter(f"orders >= {min_orders}"), min_size=2
        )
        pair_counts = explode_product_pairs(small).selectExpr(
            *PAIR_COLUMNS, "1 AS shared_orders"
        )
        if large is not None:
            sort_order = [desc("basket_size"), asc("order_id")]
            deferred = top_per_group(
                large, "product_id", sort_order, min_orders - 1, "rank"
            )
            prefix_pairs = self._pairs_in_tiles(
                large.join(deferred, _ITEM_COLUMNS, "anti")
            )
            candidates = materialize(
                _sum_pair_counts(union_all([pair_counts, prefix_pairs]))
            )
            deferred_matches = self._in_held_baskets(
                candidates, large, deferred, min_orders
            )
            pair_counts = union_all([candidates, deferred_matches])
        return _sum_pair_counts(pair_counts).filter(f"shared_orders >= {min_orders}")

    def _pairs_in_tiles(self, items: DataFrame) -> DataFrame:
        """Generate each pair in a large basket once, in tiles of one or two small blocks."""
        block_expr = f"pmod(xxhash64(product_id), ceil(basket_size / {self.small_size})) AS block"
        blocks = enable_exchange_reuse(
            items.groupBy("order_id", expr(block_expr)).agg(
                expr("sort_array(collect_list(product_id)) AS products")
            )
        )
        earlier_blocks = expr("explode(sequence(0, block - 1))")
        tiles = blocks.filter("block > 0").withColumn("earlier", earlier_blocks)
        tiles = tiles.join(
            blocks.toDF("order_id", "earlier", "others"), ["order_id", "earlier"]
        )
        cross_block_pairs = (
            repartition_for_fanout(tiles, "order_id", "block", "earlier")
            .selectExpr("explode(products) AS one", "others")
            .selectExpr("one", "explode(others) AS other")
            .selectExpr(
                "least(one, other) AS product_a", "greatest(one, other) AS product_b"
            )
        )
        same_block_pairs = explode_product_pairs(
            repartition_for_fanout(blocks, "order_id", "block")
        )
        return union_all([same_block_pairs, cross_block_pairs]).selectExpr(
            *PAIR_COLUMNS, "1 AS shared_orders"
        )

    def _in_held_baskets(
        self,
        candidates: DataFrame,
        large: DataFrame,
        deferred: DataFrame,
        min_orders: int,
    ) -> DataFrame:
        """Return a row per matching deferred basket for each pair that can still be frequent."""
        deferred_by_product = deferred.groupBy("product_id").agg(
            collect_list("order_id")
        )
        for side in "ab":
            product_col = f"product_{side}"
            orders_col = f"held_{side}"
            candidates = lookup_join(
                candidates,
                deferred_by_product.toDF(product_col, orders_col),
                product_col,
                "left",
            )
            candidates = candidates.withColumn(
                orders_col, coalesce(orders_col, array())
            )
        probe_product = expr(
            "IF(array_contains(held_a, order_id), product_b, product_a)"
        )
        support_upper_bound = expr(
            "shared_orders + greatest(size(held_a), size(held_b))"
        )
        return (
            candidates.filter(support_upper_bound >= min_orders)
            .withColumn("order_id", explode(array_union("held_a", "held_b")))
            .withColumn("product_id", probe_product)
            .join(large, _ITEM_COLUMNS, "semi")
            .selectExpr(*PAIR_COLUMNS, "1 AS shared_orders")
        )


def _sum_pair_counts(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.groupBy(*PAIR_COLUMNS).agg(*sum_columns("shared_orders"))
