"""Saved dashboard reports, registered by label and materialized to one table each."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last, lit

from ordertide.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from ordertide.operators import reports
from ordertide.operators.combine import union_all
from ordertide.session import cached, run_concurrently, create_literal_df
from ordertide.sources.warehouse import Warehouse

REGISTRY_TABLE = "saved_reports"
REGISTRY_SCHEMA = "report_label string, result_table string, measure string"


@dataclass(frozen=True)
class SavedReport:
    """A report definition. `query` takes the tables of `feeds`; `measure` is summed for its total.

    Rows sort by `timeline` ascending if set, otherwise by `measure` descending, with nulls last.
    """

    label: str
    query: Callable[..., DataFrame]
    feeds: Sequence[Feed]
    measure: str
    timeline: str | None = None

    @property
    def table(self) -> str:
        """The name of the result table."""
        return "report_" + re.sub("[^a-z0-9]+", "_", self.label.lower())

    def run(self, lake: Mapping[Feed, DataFrame]) -> DataFrame:
        return self.query(*(lake[feed] for feed in self.feeds))

    def in_order(self, df: DataFrame) -> DataFrame:
        """Apply the report's sort order, which is not preserved when reading a multi-file table."""
        if self.timeline:
            return df.orderBy(asc_nulls_last(self.timeline))
        return df.orderBy(desc_nulls_last(self.measure))


_CUSTOMER_REPORT_FEEDS = (ORDERS, ORDER_ITEMS, CUSTOMERS)
_PRODUCT_REPORT_FEEDS = (ORDER_ITEMS, PRODUCTS)

DASHBOARD_REPORTS = (
    SavedReport("Total Revenue", reports.total_revenue, [ORDER_ITEMS], "total_revenue"),
    SavedReport(
        "Revenue by Customer",
        reports.revenue_by_customer,
        _CUSTOMER_REPORT_FEEDS,
        "total_revenue",
    ),
    SavedReport(
        "Top Products", reports.top_products, _PRODUCT_REPORT_FEEDS, "units_sold"
    ),
    SavedReport(
        "Orders Over Time",
        reports.orders_over_time,
        [ORDERS],
        "order_count",
        "order_minute",
    ),
    SavedReport(
        "Revenue by Product Category",
        reports.revenue_by_category,
        _PRODUCT_REPORT_FEEDS,
        "revenue",
    ),
    SavedReport(
        "Customer Order Summary",
        reports.customer_order_summary,
        _CUSTOMER_REPORT_FEEDS,
        "total_spent",
    ),
)


class ReportBook:
    """A registry of saved reports whose results are written to `report_...` tables in `warehouse`.

    The `saved_reports` table lists them by label so that a dashboard can discover them.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.reports: dict[str, SavedReport] = {}
        warehouse.create_table(REGISTRY_TABLE, REGISTRY_SCHEMA)

    def register(self, saved_reports: Iterable[SavedReport]) -> "ReportBook":
        """Register reports idempotently, adding each label to the registry table only once."""
        registry = self.warehouse.table(REGISTRY_TABLE)
        labels_by_table = dict(
            registry.select("result_table", "report_label").collect()
        )
        new_entries = []
        for report in saved_reports:
            if report.table not in labels_by_table:
                labels_by_table[report.table] = report.label
                new_entries.append((report.label, report.table, report.measure))
            elif labels_by_table[report.table] != report.label:
                raise ValueError(
                    f"{report.label!r} would share the table {report.table}"
                )
            self.reports.setdefault(report.label, report)
        if new_entries:
            entries_df = create_literal_df(
                self.warehouse.spark, new_entries, REGISTRY_SCHEMA
            )
            self.warehouse.append(
                REGISTRY_TABLE, entries_df, commit=f"up-to-{len(labels_by_table)}"
            )
        return self

    def refresh(self, lake: Mapping[Feed, DataFrame], label: str) -> DataFrame:
        """Run one report, overwrite its result table and return the stored rows in report order."""
        if label not in self.reports:
            raise KeyError(f"no report {label!r}; there are: {', '.join(self.reports)}")
        report = self.reports[label]
        return report.in_order(self.warehouse.replace(report.table, report.run(lake)))

    def refresh_all(self, lake: Mapping[Feed, DataFrame]) -> DataFrame:
        """Refresh all reports and return the row count and measure total of each."""

        def refresh_and_summarize(report: SavedReport) -> DataFrame:
            return self.refresh(lake, report.label).agg(
                lit(report.label).alias("report_label"),
                count("*").alias("result_rows"),
                F.sum(report.measure).alias("measure_total"),
            )

        by_customer, by_product = reports.get_shared_aggregates(
            *(lake[feed] for feed in _CUSTOMER_REPORT_FEEDS)
        )
        with cached(by_customer), cached(by_product):
            return union_all(
                run_concurrently(
                    self.warehouse.spark, refresh_and_summarize, self.reports.values()
                )
            )


def open_dashboard(warehouse: Warehouse) -> ReportBook:
    """Return the registry of the six dashboard reports, registering any that are missing."""
    return ReportBook(warehouse).register(DASHBOARD_REPORTS)


def refresh_dashboard(
    warehouse: Warehouse, lake: Mapping[Feed, DataFrame], label: str | None = None
) -> DataFrame:
    """Refresh and return the report named `label`, or refresh all reports and return a summary."""
    registry = open_dashboard(warehouse)
    return registry.refresh(lake, label) if label else registry.refresh_all(lake)
