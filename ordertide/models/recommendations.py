"""Product recommendations per customer, based on association rules and popularity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, lit, zeroifnull

from ordertide.operators.baskets import Baskets, get_purchased_items
from ordertide.operators.combine import (
    lookup_join,
    repartition_for_fanout,
    tiled_join,
    union_all,
)
from ordertide.operators.ordered import Sorted, sum_before, top_per_group
from ordertide.operators.sales import get_dated_orders, get_earliest_orders
from ordertide.session import materialize

# Minimum support (baskets containing both products) and confidence for an association rule.
MIN_SHARED_ORDERS = 3
MIN_CONFIDENCE = 0.03

# Added to the source product's basket count to down-weight rules based on few baskets.
CONFIDENCE_DAMPING = 10

# Popularity ranks are generated in buckets of this size to distribute them across tasks.
_RANK_BUCKET_SIZE = 4096


def get_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's purchased products with its customer and time, excluding missing ids."""
    customer_orders = get_earliest_orders(get_dated_orders(orders)).filter(
        "customer_id <> 0"
    )
    return lookup_join(get_purchased_items(lines), customer_orders, "order_id")


def recommend_products(
    orders: DataFrame, lines: DataFrame, cut_off: date, picks: int = 10
) -> DataFrame:
    """Return the top `picks` products that each customer had not purchased before `cut_off`.

    A product's score is the summed confidence of all rules that lead to it from the customer's
    purchases, plus the share of customers who bought it. Only rule consequents and the most popular
    unpurchased products can qualify, so the ranking is exact without scoring the whole catalogue.
    """
    in_history = col("order_time").cast("date") < cut_off
    history = materialize(
        get_purchases(orders, lines).filter(in_history).drop("order_time")
    )
    purchased = materialize(history.select("customer_id", "product_id").distinct())
    customers = purchased.groupBy("customer_id").agg(count("*").alias("products"))
    popularity = _rank_by_popularity(purchased, customers.count())

    rules = materialize(
        lookup_join(
            _mine_association_rules(history.drop("customer_id")),
            popularity,
            "product_id",
        )
    )
    # The join is skewed on both sides: a best seller has many buyers and many rules.
    rule_candidates = tiled_join(
        purchased.toDF("customer_id", "source"), rules, ["source"]
    )
    popular_candidates = lookup_join(
        _get_fallback_ranks(customers, picks), popularity, "rank"
    )
    score = zeroifnull(F.sum("confidence")) + F.max("share")
    scored = (
        union_all(
            [
                purchased.withColumn("owned", lit(True)),
                rule_candidates,
                popular_candidates,
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(score.alias("score"), F.max("owned").alias("owned"))
        .filter(col("owned").isNull())
    )
    sort_order = [desc("score"), asc("product_id")]
    ranked = top_per_group(scored, "customer_id", sort_order, picks, "pick_rank")
    return ranked.select("customer_id", "pick_rank", "product_id")


def _rank_by_popularity(purchased: DataFrame, num_customers: int) -> DataFrame:
    """Return each product's zero-based rank by buyer count and its share of all customers."""
    buyer_counts = purchased.groupBy("product_id").agg(
        (-count("*")).alias("most_first")
    )
    ranked = Sorted.of(buyer_counts, ["most_first", "product_id"]).scan(
        rank=sum_before("1")
    )
    share = -col("most_first") / max(num_customers, 1)
    return materialize(ranked.select("product_id", "rank", share.alias("share")))


def _mine_association_rules(items: DataFrame) -> DataFrame:
    """Return `source` -> `product_id` rules. Confidence is a decimal so that sums are exact."""
    baskets = Baskets(items)
    pairs = baskets.with_product_orders(baskets.frequent_pairs(MIN_SHARED_ORDERS))
    both_directions_expr = """stack(2, product_a, product_b, orders_a, product_b, product_a, orders_b)
        AS (source, product_id, source_orders)"""
    confidence = col("shared_orders") / (col("source_orders") + CONFIDENCE_DAMPING)
    return (
        pairs.selectExpr("shared_orders", both_directions_expr)
        .filter(confidence >= MIN_CONFIDENCE)
        .select(
            "source", "product_id", confidence.cast("decimal(8, 7)").alias("confidence")
        )
    )


def _get_fallback_ranks(customers: DataFrame, picks: int) -> DataFrame:
    """Generate enough popularity ranks per customer to leave `picks` after excluding purchases."""
    max_rank = f"products + {picks - 1}"
    buckets = customers.withColumn(
        "first", expr(f"explode(sequence(0, {max_rank}, {_RANK_BUCKET_SIZE}))")
    )
    rank_expr = f"explode(sequence(first, least({max_rank}, first + {_RANK_BUCKET_SIZE - 1}))) AS rank"
    return repartition_for_fanout(buckets, "customer_id", "first").selectExpr(
        "customer_id", rank_expr
    )
