"""Operators return exact results while distributing a hot key across many tasks."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from ordertide.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.models import categories, recommendations
from ordertide.operators import attribution, marts, reports
from ordertide.operators.combine import lookup_join, tiled_join
from ordertide.operators.graphs import connected_components
from ordertide.operators.ordered import (
    Sorted,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from ordertide.plans import all_queries, sql
from ordertide.shop import Shop
from tests.support import assert_matches_sql, to_multiset, make_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    partition_stats = (
        joined.groupBy(spark_partition_id())
        .agg(F.count("count"), F.max("id"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 90_000
    assert max(row[1] for row in partition_stats) < 15_000


@pytest.mark.parametrize("hot_rows", [(300, 200), (900, 1), (1, 900)])
def test_tiled_join_distributes_hot_key_across_tasks(spark, hot_rows):
    left, right = (
        [(0, n) for n in range(count)] + [(1, 0), (1, 0)] for count in hot_rows
    )
    left += [(2, n) for n in range(50)]
    input_dfs = make_dataframe(spark, left, "key bigint, a bigint"), make_dataframe(
        spark, right, "key bigint, b bigint"
    )
    joined = tiled_join(*input_dfs, ["key"], tile_rows=20)
    pairs = joined.withColumn("task", spark_partition_id()).collect()
    expected = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    ]
    assert to_multiset(pair[:3] for pair in pairs) == to_multiset(expected)
    assert max(to_multiset(pair[3:] for pair in pairs).values()) < len(pairs) / 3


@pytest.fixture
def pairs_per_task(monkeypatch):
    """Record the output row count of each task in the models' many-to-many joins."""
    counts = []

    def tiled_join_spy(*args):
        joined = tiled_join(*args)
        counts.extend(to_multiset(joined.select(spark_partition_id())).values())
        return joined

    for model in (categories, recommendations):
        monkeypatch.setattr(model, "tiled_join", tiled_join_spy)
    return counts


def test_recommendations_distribute_best_seller_join_across_tasks(
    spark, pairs_per_task
):
    """Product 3 has more buyers than product 2, but only product 2 is bought with product 1."""
    purchases = [(n, 1) for n in range(1, 10_001)] + [(n, 2) for n in range(1, 401)]
    purchases += [(n, 3) for n in range(10_001, 10_501)]
    orders = make_dataframe(
        spark, [(n, n, "2025-01-06") for n in range(1, 10_501)], ORDERS
    )
    lines = make_dataframe(
        spark, [(0, order, product, 1, 5) for order, product in purchases], ORDER_ITEMS
    )
    recommended = recommendations.recommend_products(
        orders, lines, date(2025, 2, 1), picks=1
    )
    assert to_multiset(recommended.groupBy("product_id").count()) == to_multiset(
        [(1, 500), (2, 9600), (3, 400)]
    )
    assert max(pairs_per_task) < sum(pairs_per_task) / 2


def test_category_prediction_distributes_common_token_join_across_tasks(
    spark, pairs_per_task
):
    labeled_rows = [
        (-n, f"steel kind{n % 5}", f"aisle {n % 5}", 1) for n in range(1, 101)
    ]
    unlabeled_rows = [
        (n, f"steel kind{n % 5} model{n}", "null", 1) for n in range(10_000)
    ]
    products = make_dataframe(spark, labeled_rows + unlabeled_rows, PRODUCTS)
    predicted = categories.predict_categories(products, lit(False))
    expected = [(n, f"aisle {n % 5}") for n in range(10_000)]
    assert to_multiset(
        predicted.select("product_id", "predicted_category")
    ) == to_multiset(expected)
    assert max(pairs_per_task) < sum(pairs_per_task) / 2


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_carry_across_slices(spark, group):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([5, 5, rng.randrange(40)]),
            time,
            rng.choice([None, None, time % 17]),
        )
        for time in range(600)
    ]
    sliced = Sorted.of(
        make_dataframe(spark, rows, "key bigint, time bigint, value bigint"),
        ["time"],
        group,
    )
    assert (
        max(row["count"] for row in sliced.rows.groupBy("slice").count().collect())
        < 120
    )

    def compute_expected(key, time):
        group_rows = [
            (t, v) for k, t, v in rows if v is not None and (k == key or not group)
        ]
        before = [v for t, v in group_rows if t < time]
        after = [v for t, v in group_rows if t > time]
        return (
            time,
            sum(before),
            sum(after),
            max(before, default=None),
            min(after, default=None),
        )

    result = sliced.scan(
        a=sum_before("value"),
        b=sum_after("value"),
        c=max_before("value"),
        d=min_after("value"),
    )
    assert to_multiset(result.select("time", *"abcd")) == to_multiset(
        compute_expected(key, time) for key, time, _ in rows
    )


@pytest.mark.parametrize("name", ["product_price_history", "resolve_reused_order_ids"])
def test_results_are_independent_of_group_splitting(spark, awkward_dir, settings, name):
    settings({"spark.sql.shuffle.partitions": "1"})
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), awkward_dir, sql.statement(name)
    )


def test_connected_components_handles_chain_star_and_isolated_nodes(spark):
    chain = random.Random(3).sample(range(-100, 200), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1500, n) for n in range(1000, 1500)),
        (7000, 7000),
    ]
    nodes = [*chain, *range(1000, 1501), 7000, 7001]
    components = connected_components(
        make_dataframe(spark, [(node,) for node in nodes], "id bigint"),
        make_dataframe(spark, edges * 2, "one bigint, other bigint"),
    )
    expected = [(node, -100, 300) for node in chain] + [
        (n, 1000, 501) for n in range(1000, 1501)
    ]
    assert to_multiset(components) == to_multiset(
        [*expected, (7000, 7000, 1), (7001, 7001, 1)]
    )


@pytest.mark.parametrize(
    "name", ["revenue_by_customer", "customer_order_summary", "top_products_per_city"]
)
def test_results_are_independent_of_hot_key_thresholds(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(attribution, "MAX_KEEPERS", 2)
    monkeypatch.setattr(attribution, "CROWDED_LABELS", 1)
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), awkward_dir, sql.statement(name)
    )


@pytest.mark.parametrize(
    ("crowded", "resends", "owner_names"),
    [(1, 1, 1), (1, 17, 1), (1, 1, 17), (2, 1, 1), (3, 2, 17)],
)
def test_hot_customer_ids_do_not_cross_join_names_with_shared_orders(
    spark, crowded, resends, owner_names
):
    """Customer IDs <= 0 are hot keys linked to every name and order. Each order also has its own customer."""
    size = 100_000 // owner_names
    ids = spark.range(1, size + 1)
    hot_customers = ids.selectExpr(
        "id", f"explode(sequence(0L, {1 - crowded})) customer_id", "id AS name"
    )
    owners = ids.selectExpr(
        "id", "id", f"explode(sequence(id, id + {owner_names - 1}))"
    )
    owners = owners.crossJoin(spark.range(resends).select())
    customer_orders = hot_customers.union(owners).withColumn(
        "name", expr(f"string(name % {size})")
    )
    customers = customer_orders.selectExpr(
        "customer_id", "name AS customer_name", "name AS city"
    )
    orders = customer_orders.selectExpr("id AS order_id", "customer_id").distinct()
    lines = spark.range(1, size + 1).selectExpr(
        "id AS order_id", "5L AS product_id", "1 AS quantity", "2 AS price"
    )
    totals = reports.revenue_by_customer(orders, lines, customers).drop(
        "customer_name", "city"
    )
    revenue = 2 * (crowded * size + resends * owner_names)
    assert totals.groupBy(totals.columns).count().collect() == [(size, revenue, size)]
    top_products = marts.top_products_per_city(orders, lines, customers).drop("city")
    assert top_products.groupBy(top_products.columns).count().collect() == [
        (1, 5, size, 2 * size, size)
    ]


def test_customer_report_scans_order_lines_once(spark, awkward_dir, capsys):
    tables = Shop(spark, awkward_dir).tables(ORDERS, ORDER_ITEMS, CUSTOMERS)
    report = reports.revenue_by_customer(*tables)
    report.collect()
    report.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    scans = [line for line in final_plan.splitlines() if "FileScan" in line]
    assert sum("quantity" in scan for scan in scans) == 1
    assert not any("order_date" in scan or "order_item_id" in scan for scan in scans)
