from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from ordertide.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.operators import reports
from ordertide.operators.saved_reports import (
    DASHBOARD_REPORTS,
    REGISTRY_TABLE,
    ReportBook,
    SavedReport,
    open_dashboard,
)
from tests.support import make_dataframe, make_lake

# Two customers share a name, Eli has no orders, order 4 has no lines, order 5 has an unknown customer,
# order 3 belongs to two customer IDs with the same name, and product 99 is unknown.
SHOP_ROWS = {
    CUSTOMERS: [
        (1, "Ada", "Oslo"),
        (2, "Bo", "Lima"),
        (3, "Bo", "Lima"),
        (4, "Eli", "Kyiv"),
    ],
    PRODUCTS: [
        (10, "Rake", "Garden", 1),
        (11, "Hose", "Garden", 1),
        (12, "Saw", "Tools", 1),
    ],
    ORDERS: [
        (1, 1, "2025-03-18T10:00:00.000001"),
        (2, 1, "2025-03-18T10:00:59.999999"),
        (3, 2, "2025-03-18T10:01:00"),
        (3, 3, "2025-03-18T11:01+01:00"),
        (4, 3, "2025-03-18"),
        (5, 99, "null"),
    ],
    ORDER_ITEMS: [
        (1, 1, 10, 2, 500),
        (2, 1, 12, 5, 10),
        (3, 2, 11, 1, 200),
        (4, 3, 12, -1, 10),
        (5, 3, 99, 1, 70),
        (6, 5, 10, 1, 500),
    ],
}

EXPECTED = {
    "Total Revenue": [(1810,)],
    "Revenue by Customer": [("Ada", "Oslo", 2, 1250), ("Bo", "Lima", 1, 120)],
    "Top Products": [
        ("Saw", "Tools", 4, 40),
        ("Rake", "Garden", 3, 1500),
        ("Hose", "Garden", 1, 200),
    ],
    "Orders Over Time": [
        (datetime(2025, 3, 18), 1),
        (datetime(2025, 3, 18, 10), 2),
        (datetime(2025, 3, 18, 10, 1), 2),
        (None, 1),
    ],
    "Revenue by Product Category": [("Garden", 1700, 4), ("Tools", 40, 4)],
    "Customer Order Summary": [
        ("Ada", "Oslo", 2, 8, 1250),
        ("Bo", "Lima", 2, 0, 120),
        ("Eli", "Kyiv", 0, None, None),
    ],
}


@pytest.mark.parametrize("report", DASHBOARD_REPORTS, ids=lambda report: report.table)
def test_report_returns_expected_rows_in_order(spark, report):
    assert report.run(make_lake(spark, SHOP_ROWS)).collect() == EXPECTED[report.label]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "report", DASHBOARD_REPORTS[1:], ids=lambda report: report.table
)
def test_multi_file_report_preserves_sort_order(spark, warehouse, report):
    # The longest names have the lowest sales, and Spark reads the largest files first.
    names = {n: str(7**9) * (600 - n) for n in range(1, 600)}
    rows = {
        CUSTOMERS: [(n, name, "Oslo") for n, name in names.items()]
        + [(0, "Eli", "Kyiv")],
        PRODUCTS: [(n, name, name, 1) for n, name in names.items()],
        ORDERS: [(n, n, f"{2000 + n}-01-01T00:{n * n % 60:02}") for n in names]
        + [(0, -1, "")],
        ORDER_ITEMS: [(n, n, n, n, 3) for n in names],
    }
    lake = make_lake(spark, rows)
    stored = open_dashboard(warehouse).refresh(lake, report.label)
    assert len(stored.inputFiles()) > 3
    assert stored.collect() == report.run(lake).collect()


def test_duplicates_multiply_sums_but_not_order_counts_without_join_explosion(spark):
    num_copies = 20_000
    lake = make_lake(
        spark, {feed: rows[:1] * num_copies for feed, rows in SHOP_ROWS.items()}
    )
    by_customer = reports.revenue_by_customer(
        lake[ORDERS], lake[ORDER_ITEMS], lake[CUSTOMERS]
    )
    assert by_customer.collect() == [("Ada", "Oslo", 1, 1000 * num_copies**3)]
    assert reports.top_products(lake[ORDER_ITEMS], lake[PRODUCTS]).collect() == [
        ("Rake", "Garden", 2 * num_copies**2, 1000 * num_copies**2)
    ]


def test_revenue_is_exact_in_int64_and_raises_on_overflow(spark):
    max_int32 = 2**31 - 1
    line = (1, 1, 1, max_int32, max_int32)
    assert reports.total_revenue(
        make_dataframe(spark, [line] * 2, ORDER_ITEMS)
    ).first() == (2 * max_int32**2,)
    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        reports.total_revenue(make_dataframe(spark, [line] * 3, ORDER_ITEMS)).collect()


def test_register_and_refresh_are_idempotent(spark, warehouse):
    lake = make_lake(spark, SHOP_ROWS)
    registry = (
        ReportBook(warehouse).register(DASHBOARD_REPORTS).register(DASHBOARD_REPORTS)
    )
    assert registry.refresh(lake, "Top Products").count() == 3
    summary = {
        label: row_count for label, row_count, _ in registry.refresh_all(lake).collect()
    }
    assert summary == {label: len(rows) for label, rows in EXPECTED.items()}
    assert (
        warehouse.table("report_total_revenue").collect() == EXPECTED["Total Revenue"]
    )


def test_registry_lists_each_label_once_across_runs(warehouse):
    custom_report = SavedReport("Ada's Catalogue", lambda df: df, [PRODUCTS], "price")
    for _ in range(2):
        open_dashboard(warehouse).register([custom_report])
    assert sorted(warehouse.table(REGISTRY_TABLE).collect()) == sorted(
        (report.label, report.table, report.measure)
        for report in [*DASHBOARD_REPORTS, custom_report]
    )


def test_rejects_unknown_and_conflicting_labels(spark, warehouse):
    registry = ReportBook(warehouse).register(DASHBOARD_REPORTS)
    with pytest.raises(KeyError, match="Top Products"):
        registry.refresh(make_lake(spark, {}), "Flop Products")
    with pytest.raises(ValueError, match="report_top_products"):
        registry.register(
            [SavedReport("top-products", lambda df: df, [PRODUCTS], "price")]
        )
