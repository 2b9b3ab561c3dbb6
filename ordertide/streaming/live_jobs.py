"""Registry of the streaming jobs that can run alongside ingestion, keyed by name."""

from ordertide.streaming import (
    aggregates,
    current_rows,
    joined_totals,
    order_matching,
    sessions,
)

LIVE_JOBS = {
    job.name: job
    for job in (
        aggregates.TotalRevenue,
        aggregates.OrdersOverTime,
        aggregates.IngestHealth,
        aggregates.BestSellers,
        aggregates.TopProducts,
        aggregates.TrendingProducts,
        current_rows.DistinctOrders,
        current_rows.CurrentCustomers,
        joined_totals.DailySales,
        joined_totals.RevenueByCategory,
        joined_totals.RevenueByCustomer,
        joined_totals.CustomerOrderSummary,
        order_matching.OrderLineMatch,
        order_matching.OrdersWithoutLines,
        sessions.CustomerSessions,
    )
}
