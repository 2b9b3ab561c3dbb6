"""Market basket analysis: frequent pairs, bundles and affinity groups. All counts are exact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordertide.functions.fences import enable_exchange_reuse
from ordertide.operators.baskets import PAIR_COLUMNS, Baskets, explode_product_pairs
from ordertide.operators.combine import lookup_join, union_all
from ordertide.operators.graphs import connected_components
from ordertide.session import materialize


def find_frequent_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return product pairs that share at least `min_orders` baskets, with confidence and lift."""
    return baskets.with_product_orders(baskets.frequent_pairs(min_orders)).selectExpr(
        "*",
        "shared_orders / orders_a AS confidence_a_to_b",
        "shared_orders / orders_b AS confidence_b_to_a",
        f"double(shared_orders) * {baskets.count()} / (double(orders_a) * orders_b) AS lift",
    )


def find_affinity_groups(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Group products connected by frequent pairs with at least 10% confidence in both directions."""
    pairs_df = baskets.with_product_orders(baskets.frequent_pairs(min_orders))
    strong_pairs_df = pairs_df.filter(
        "shared_orders * 10 >= greatest(orders_a, orders_b)"
    )
    edges_df = materialize(strong_pairs_df.select(*PAIR_COLUMNS))
    return (
        connected_components(
            baskets.orders_per_product().select("product_id"), edges_df
        )
        .toDF("product_id", "group_id", "group_size")
        .join(_compute_product_degrees(edges_df), "product_id", "left")
        .fillna(0, "link_count")
    )


def find_frequent_bundles(
    baskets: Baskets, min_orders: int = 20, max_size: int = 4
) -> DataFrame:
    """Return itemsets of three to `max_size` products that occur in at least `min_orders` baskets.

    As in Apriori, a basket only generates a candidate itemset if it contains two frequent itemsets
    that are one item smaller and differ only in their last product. Itemsets start with their
    `anchor`, which keeps the number of last products per prefix below sqrt(2 * frequent pairs).
    """
    pairs_df = materialize(
        _orient_pairs_by_degree(
            enable_exchange_reuse(baskets.frequent_pairs(min_orders))
        )
    )
    basket_itemsets_df = _match_pairs_to_baskets(baskets, pairs_df).selectExpr(
        "order_id", "array(anchor) AS prefix", "last"
    )
    bundle_dfs = []
    for _ in range(3, max_size + 1):
        prefix_groups_df = materialize(
            basket_itemsets_df.groupBy("order_id", "prefix")
            .agg(expr("sort_array(collect_list(last)) AS products"))
            .filter("size(products) > 1")
        )
        candidates_df = explode_product_pairs(prefix_groups_df).selectExpr(
            "order_id", "array_append(prefix, product_a) AS prefix", "product_b AS last"
        )
        frequent_df = materialize(
            candidates_df.groupBy("prefix", "last")
            .count()
            .filter(f"count >= {min_orders}")
        )
        bundle_dfs.append(frequent_df)
        basket_itemsets_df = candidates_df.join(frequent_df, ["prefix", "last"], "semi")
    return union_all(bundle_dfs).selectExpr(
        "array_join(CAST(sort_array(array_append(prefix, last)) AS array<string>), ',') AS bundle",
        "size(prefix) + 1 AS bundle_size",
        "count AS shared_orders",
    )


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Label each pair's lower-degree product as `anchor` and the other as `last`.

    A best seller has the highest degree, so no itemset is ever extended from it.
    """
    degrees_df = _compute_product_degrees(pairs)
    for side in "ab":
        product_col = f"product_{side}"
        pairs = lookup_join(
            pairs, degrees_df.toDF(product_col, f"partners_{side}"), product_col, "left"
        )
    return pairs.selectExpr(
        *PAIR_COLUMNS,
        "IF(partners_a <= partners_b, product_a, product_b) AS anchor",
        "IF(partners_a <= partners_b, product_b, product_a) AS last",
    )


def _match_pairs_to_baskets(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return the `pairs` that can be part of a bundle, once per basket that contains them.

    Every product in a bundle belongs to at least two frequent pairs, so all others are pruned first.
    Large baskets are joined against `pairs` to avoid enumerating all their product pairs.
    """
    small_baskets_df, large_baskets_df = baskets.reduced_to(
        _compute_product_degrees(pairs).filter("link_count > 1"), min_size=3
    )
    small_matches_df = explode_product_pairs(small_baskets_df).join(pairs, PAIR_COLUMNS)
    if large_baskets_df is None:
        return small_matches_df
    large_matches_df = (
        large_baskets_df.withColumnRenamed("product_id", "anchor")
        .join(pairs, "anchor")
        .join(
            large_baskets_df.withColumnRenamed("product_id", "last"),
            ["order_id", "last"],
            "semi",
        )
    )
    return union_all([small_matches_df, large_matches_df])


def _compute_product_degrees(pairs: DataFrame) -> DataFrame:
    endpoints_df = pairs.selectExpr(
        "explode(array(product_a, product_b)) AS product_id"
    )
    return endpoints_df.groupBy("product_id").agg(expr("count(*) AS link_count"))
