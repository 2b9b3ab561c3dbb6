from ordertide.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.operators import reports
from ordertide.operators.curation import curate
from tests.support import to_multiset, make_lake

LAKE = {
    CUSTOMERS: [
        (1, "Ada", "Oslo"),
        (1, "Ada", "Lima"),
        (2, "Bo", "Kyiv"),
        *[(0, "", "")] * 25_000,
    ],
    PRODUCTS: [(5, "Saw", "Tools", 9)] * 2,
    ORDERS: [
        *[(1, 1, "2025-07-01")] * 2,
        (1, 2, "yesterday"),
        (2, 1, "2025-07-01"),
        (2, 2, "2025-07-02"),
        (3, 99, "2025-07-01"),
    ],
    ORDER_ITEMS: [
        (1, 1, 5, 2, 9),
        (1, 1, 5, 1, 9),
        (2, 1, 6, 1, 9),
        (3, 2, 5, 1, 9),
        (0, 1, 5, 1, 9),
    ],
}


def test_curation_preserves_rows_reconciles_revenue_and_is_idempotent(spark, warehouse):
    curate(warehouse, make_lake(spark, LAKE))
    clean_dfs = {feed: warehouse.table(f"clean_{feed.name}") for feed in FEEDS}
    for feed in FEEDS:
        quarantined_df = warehouse.table(f"quarantined_{feed.name}").drop("outcome")
        assert to_multiset(clean_dfs[feed].union(quarantined_df)) == to_multiset(
            LAKE[feed]
        )
    revenue_df = reports.revenue_by_customer(
        clean_dfs[ORDERS], clean_dfs[ORDER_ITEMS], clean_dfs[CUSTOMERS]
    )
    assert revenue_df.collect() == [("Ada", "Oslo", 1, 27)]
    assert reports.total_revenue(clean_dfs[ORDER_ITEMS]).collect() == [(27,)]

    assert {row.outcome for row in curate(warehouse, clean_dfs).collect()} == {"clean"}
    assert warehouse.table("quarantined_orders").isEmpty()
