"""Streaming results do not depend on batching, arrival order, restarts or crashes."""

import random
from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from ordertide.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS
from ordertide.plans import all_queries, sql
from ordertide.session import materialize
from ordertide.shop import Shop
from ordertide.sources.lake import import_history
from ordertide.sources.topics import FolderTopics
from ordertide.streaming import aggregates, joined_totals, order_matching, sessions
from tests.support import (
    assert_matches_sql,
    to_multiset,
    crash_after_commit,
    append_messages,
    make_lake,
    make_message,
)

LIVE_PREFIXES = ("stream", "upsert", "incremental")
LIVE_QUERIES = [name for name in sql.names() if name.startswith(LIVE_PREFIXES)]

NOON = datetime(2025, 7, 1, 12)


@pytest.mark.parametrize("name", LIVE_QUERIES)
def test_streaming_matches_batch_after_out_of_order_messages_and_crash(
    spark, warehouse, awkward, awkward_dir, tmp_path, name
):
    query = all_queries()[name]
    shop = Shop(spark, awkward_dir, FolderTopics(spark, str(tmp_path)), warehouse)
    rng = random.Random(name)
    shuffled = {
        feed: rng.sample(messages, len(messages))
        for feed, messages in awkward[1].items()
    }
    for batch in range(3):
        for feed in FEEDS:
            append_messages(tmp_path, feed, shuffled[feed][batch::3])
        if batch == 1:
            with crash_after_commit(), pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                query(spark, shop)
        else:
            result = query(spark, shop)
    assert_matches_sql(result, awkward_dir, sql.statement(name))


def test_late_order_merges_two_sessions(shop, tmp_path):
    job = sessions.CustomerSessions(shop)
    times = [NOON + timedelta(minutes=minutes) for minutes in (0, 30, 60)]
    first, middle, last = (
        make_message(ORDERS, 0, NOON, 5, 1, time.isoformat()) for time in times
    )

    append_messages(tmp_path, ORDERS, [first, last])
    assert job.catch_up().count() == 2
    append_messages(tmp_path, ORDERS, [middle])
    assert job.catch_up().collect() == [(1, times[0], times[2], 1)]


def test_merged_sessions_deduplicate_shared_orders(shop, tmp_path):
    def make_order_messages(minutes: int, *order_ids: int) -> list[tuple]:
        order_time = (NOON + timedelta(minutes=minutes)).isoformat()
        return [
            make_message(ORDERS, 0, NOON, order_id, 1, order_time)
            for order_id in order_ids
        ]

    job = sessions.CustomerSessions(shop)
    append_messages(
        tmp_path,
        ORDERS,
        make_order_messages(0, 1, 2, 3)
        + make_order_messages(60, 3, 4)
        + make_order_messages(125, 1, 5),
    )
    assert sorted(row.total_orders for row in job.catch_up().collect()) == [2, 2, 3]
    append_messages(
        tmp_path, ORDERS, make_order_messages(30, 2, 4, 5) + make_order_messages(90, 6)
    )
    assert sorted(job.catch_up().collect()) == [
        (1, NOON, NOON + timedelta(minutes=90), 6),
        (1, NOON + timedelta(minutes=125), NOON + timedelta(minutes=125), 2),
    ]


def test_multi_batch_sessions_match_reference_implementation(
    spark, warehouse, tmp_path
):
    rng = random.Random(6)
    order_events = [
        (rng.randrange(400), NOON + timedelta(minutes=5 * rng.randrange(70)), order_id)
        for order_id in rng.choices(range(8), k=6000)
    ]
    for batch in range(4):
        rows = (
            (order, customer, time.isoformat())
            for customer, time, order in order_events[batch::4]
        )
        append_messages(
            tmp_path, ORDERS, [make_message(ORDERS, 0, NOON, *row) for row in rows]
        )

    windows = []
    for customer, time, order_id in sorted(order_events):
        if (
            not windows
            or windows[-1][0] != customer
            or time - windows[-1][1][-1] > timedelta(minutes=30)
        ):
            windows.append((customer, [], set()))
        windows[-1][1].append(time)
        windows[-1][2].add(order_id)
    expected = [
        (customer, times[0], times[-1], len(ids)) for customer, times, ids in windows
    ]

    topics = FolderTopics(spark, str(tmp_path), {"maxFilesPerTrigger": "1"})
    job = sessions.CustomerSessions(Shop(spark, topics=topics, warehouse=warehouse))
    assert to_multiset(job.catch_up()) == to_multiset(expected)


def test_updating_long_session_writes_few_rows(spark, shop, tmp_path):
    times = [NOON + timedelta(minutes=30 * n) for n in range(90 * 48 + 1)]
    order_messages = [
        make_message(ORDERS, 0, NOON, n, 1, time.isoformat())
        for n, time in enumerate(times)
    ]
    job = sessions.CustomerSessions(shop)
    for messages in (
        order_messages[:-1],
        order_messages[-1:],
        order_messages[2000:2001],
    ):
        append_messages(tmp_path, ORDERS, messages)
        result = job.catch_up()
    assert result.collect() == [(1, NOON, times[-1], len(times))]
    rows_written = [
        spark.read.parquet(f"{job.folder.path}/*/{n}-{n}").count() for n in (1, 2)
    ]
    assert rows_written == [3, 1]


def test_small_customer_batch_runs_few_jobs_and_prunes_history_scan(
    spark, shop, tmp_path, capsys
):
    def get_job_count() -> int:
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    job = joined_totals.CustomerOrderSummary(shop)
    ids = range(1, 3000)
    append_messages(
        tmp_path,
        ORDERS,
        [make_message(ORDERS, n, NOON, n // 2, n % 1000, "") for n in ids],
    )
    append_messages(
        tmp_path,
        CUSTOMERS,
        [make_message(CUSTOMERS, n, NOON, n, str(n), "Oslo") for n in ids],
    )
    job.catch_up()
    append_messages(
        tmp_path,
        CUSTOMERS,
        [make_message(CUSTOMERS, n, NOON, n, "Ada", "Lima") for n in ids[:30]],
    )
    initial_job_count = get_job_count()
    with patch(
        "ordertide.streaming.live_table.materialize", wraps=materialize
    ) as materialize_spy:
        job.catch_up()
    assert get_job_count() - initial_job_count <= 25
    materialize_spy.call_args_list[0].args[0].explain("formatted")
    assert "GreaterThanOrEqual(customer_id," in capsys.readouterr().out
    assert job.accounts.schema.names[0] == "customer_id"


def test_late_record_moves_order_and_lines_to_earlier_day(spark, shop, tmp_path):
    history = {ORDERS: [(5, 1, "2025-07-02")], ORDER_ITEMS: [(1, 5, 9, 2, 10)]}
    import_history(shop.warehouse, make_lake(spark, history))
    job = joined_totals.DailySales(shop)
    assert job.catch_up().collect() == [(NOON.date() + timedelta(1), 1, 2, 20)]

    append_messages(
        tmp_path, ORDERS, [make_message(ORDERS, 0, NOON, 5, 1, "2025-07-01")]
    )
    assert job.catch_up().collect() == [(NOON.date(), 1, 2, 20)]


def test_unmatched_order_alert_fires_after_one_hour_and_clears_on_late_line(
    shop, tmp_path
):
    job = order_matching.OrdersWithoutLines(shop)
    append_messages(tmp_path, ORDERS, [make_message(ORDERS, 3, NOON, 5, 1, "")])
    job.catch_up()
    assert job.alerts(expr("TIMESTAMP_NTZ '2025-07-01 13:00:00'")).collect() == []
    assert job.alerts(expr("TIMESTAMP_NTZ '2025-07-01 13:00:01'")).collect() == [
        (3, NOON, 5, 1)
    ]

    deadline = NOON + timedelta(hours=1)
    append_messages(
        tmp_path, ORDER_ITEMS, [make_message(ORDER_ITEMS, 0, deadline, 1, 5, 9, 1, 10)]
    )
    assert job.catch_up().collect() == []


def test_total_revenue_has_one_row_before_any_message(shop):
    job = aggregates.TotalRevenue(shop)
    assert job.catch_up().collect() == [(0, None, None)]


def test_best_seller_sketch_meets_error_bounds_in_fixed_memory(
    spark, warehouse, tmp_path
):
    rng, inverse_support = random.Random(4), 20
    product_ids = [int(rng.paretovariate(0.5)) for _ in range(9000)] + [
        *range(-9000, 0)
    ]
    rng.shuffle(product_ids)
    product_ids += [0] * 1000
    lines = [
        make_message(ORDER_ITEMS, n, NOON, n, 1, product, 0, 1)
        for n, product in enumerate(product_ids)
    ]
    for start in range(0, len(lines), 5000):
        append_messages(
            tmp_path,
            ORDER_ITEMS,
            [*lines[start : start + 5000], (-1, NOON, "made-up junk")],
        )
    topics = FolderTopics(spark, str(tmp_path), {"maxFilesPerTrigger": "1"})
    job = aggregates.BestSellers(
        Shop(spark, topics=topics, warehouse=warehouse), inverse_support
    )
    with crash_after_commit(), pytest.raises(StreamingQueryException):
        job.catch_up()

    query = job.start(interval=None)
    query.awaitTermination()
    state = (
        spark.read.format("statestore").load((job.folder / "checkpoint").path).collect()
    )
    counts = Counter(product_ids)
    ((_, sketch),) = (row.value for row in state)
    assert len(sketch) < len(counts)

    best_sellers = job.result().collect()
    heavy_hitters = {
        product
        for product, count in counts.items()
        if count * inverse_support >= len(product_ids)
    }
    assert 0 in heavy_hitters and heavy_hitters <= {
        row.product_id for row in best_sellers
    }
    for product, estimate, total in best_sellers:
        assert total == len(product_ids)
        assert (
            0
            <= estimate - counts[product]
            <= total / (2 * inverse_support)
            <= counts[product]
        )
