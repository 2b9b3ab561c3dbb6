"""Test that product co-occurrence counts are exact for both basket representations."""

import itertools
import random
from collections import Counter

import pytest

from ordertide.feeds import ORDER_ITEMS
from ordertide.operators.baskets import Baskets, get_purchased_items
from ordertide.operators.cross_selling import find_frequent_bundles
from tests.support import to_multiset, make_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def contents() -> list[list[int]]:
    rng = random.Random(5)
    sizes = [rng.choice([1, 2, 3, 4, 6, 9, 14]) for _ in range(70)] + [30, 30]
    return [sorted(rng.sample(range(1, 31), size)) for size in sizes]


def make_bought_items(spark, contents: list[list[int]]):
    rows = [
        (1, order_id, product_id, 1, 1)
        for order_id, ids in enumerate(contents, 1)
        for product_id in ids
    ]
    ignored_rows = [
        (1, 0, 1, 1, 1),
        (1, 0, 2, 1, 1),
        (1, 1, 0, 1, 1),
        (1, 1, 99, -1, 1),
    ]
    return get_purchased_items(
        make_dataframe(spark, rows + rows[:30] + ignored_rows, ORDER_ITEMS)
    )


def count_frequent_itemsets(
    contents: list[list[int]], size: int, min_support: int
) -> dict[tuple, int]:
    counts = Counter(
        ids for basket in contents for ids in itertools.combinations(basket, size)
    )
    return {ids: count for ids, count in counts.items() if count >= min_support}


def test_baskets_and_products_are_counted_once_across_representations(spark, contents):
    baskets = Baskets(make_bought_items(spark, contents), small_size=4)
    assert baskets.count() == len(contents)
    expected = [
        (*ids, count) for ids, count in count_frequent_itemsets(contents, 1, 1).items()
    ]
    assert to_multiset(baskets.orders_per_product()) == to_multiset(expected)


@pytest.mark.parametrize("least", [1, 3, 6])
def test_frequent_pairs_match_brute_force(spark, contents, least):
    baskets = Baskets(make_bought_items(spark, contents), small_size=4)
    expected = [
        (*ids, count)
        for ids, count in count_frequent_itemsets(contents, 2, least).items()
    ]
    assert to_multiset(baskets.frequent_pairs(least)) == to_multiset(expected)


def test_frequent_bundles_match_brute_force(spark, contents):
    expected = [
        (",".join(map(str, ids)), size, count)
        for size in (3, 4)
        for ids, count in count_frequent_itemsets(contents, size, 5).items()
    ]
    assert {size for _, size, _ in expected} == {3, 4}
    baskets = Baskets(make_bought_items(spark, contents), small_size=6)
    assert to_multiset(find_frequent_bundles(baskets, 5)) == to_multiset(expected)


def test_full_catalog_baskets_are_counted_without_pair_explosion(spark):
    catalog = list(range(1, 60_001))
    baskets = Baskets(make_bought_items(spark, [catalog, catalog, [5, 70, 800], [9]]))
    assert to_multiset(baskets.frequent_pairs(3)) == to_multiset(
        [(5, 70, 3), (5, 800, 3), (70, 800, 3)]
    )
    assert find_frequent_bundles(baskets, 3).collect() == [("5,70,800", 3, 3)]
