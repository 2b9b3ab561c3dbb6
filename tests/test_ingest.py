"""Ingestion appends each accepted message exactly once. The invalid payloads here are synthetic."""

import time
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ordertide.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from ordertide.sources.lake import import_history
from ordertide.streaming.ingest import REJECTED_TABLE, Ingest, run_ingest
from ordertide.streaming.ingest_status import ingest_and_reconcile, get_commit_history
from tests.support import (
    to_multiset,
    crash_after_commit,
    append_messages,
    make_lake,
    make_message,
)

SENT_AT = datetime(2025, 7, 1)


def orders(ids) -> list[tuple]:
    return [
        make_message(ORDERS, n, SENT_AT + timedelta(seconds=n), n, 1, "2025-07-01")
        for n in ids
    ]


def collect_order_ids(df) -> list[int]:
    return sorted(row.order_id for row in df.collect())


def test_restart_resumes_from_checkpoint(shop, tmp_path, caplog):
    append_messages(
        tmp_path,
        ORDERS,
        [*orders(range(10)), (10, SENT_AT, "oops"), (11, SENT_AT, "{}")],
    )
    assert collect_order_ids(Ingest(shop, ORDERS).catch_up()) == [*range(10)]
    assert collect_order_ids(Ingest(shop, ORDERS).catch_up()) == [*range(10)]
    append_messages(tmp_path, ORDERS, orders([12]))
    assert collect_order_ids(Ingest(shop, ORDERS).catch_up()) == [*range(10), 12]

    assert "skipped 2 bad messages" in caplog.text
    assert sorted(shop.warehouse.table(REJECTED_TABLE).collect()) == [
        ("orders", 10, "malformed", "Bad Orders JSON: oops"),
        ("orders", 11, "missing_field", "Bad Orders JSON: {}"),
    ]


def test_crash_between_commit_and_checkpoint_creates_no_duplicates(shop, tmp_path):
    append_messages(tmp_path, ORDERS, [*orders([1, 2]), (3, SENT_AT, None)])
    with crash_after_commit(), pytest.raises(StreamingQueryException):
        Ingest(shop, ORDERS).catch_up()
    assert collect_order_ids(shop.warehouse.table("orders")) == [1, 2]

    assert collect_order_ids(Ingest(shop, ORDERS).catch_up()) == [1, 2]
    assert shop.warehouse.table(REJECTED_TABLE).count() == 1


def test_preserves_history_and_appends_duplicate_records(spark, shop, tmp_path):
    customer = (1, "Ada", "Oslo")
    for _ in range(2):
        import_history(shop.warehouse, make_lake(spark, {CUSTOMERS: [customer]}))
    append_messages(
        tmp_path,
        CUSTOMERS,
        [make_message(CUSTOMERS, n, SENT_AT, *customer) for n in (1, 2)],
    )
    run_ingest(shop, interval=None)
    assert to_multiset(shop.warehouse.table("customers")) == {customer: 3}


def test_low_volume_master_data_writes_one_file_per_commit(shop, tmp_path):
    for n in range(3):
        append_messages(
            tmp_path, CUSTOMERS, [make_message(CUSTOMERS, n, SENT_AT, n, "Ada", "Oslo")]
        )
    customers = Ingest(shop, CUSTOMERS).catch_up()
    assert (customers.count(), len(customers.inputFiles())) == (3, 1)


def test_running_stream_commits_at_trigger_interval(shop, tmp_path):
    job = Ingest(shop, ORDERS)
    query = job.start("200 milliseconds")
    try:
        for order_id in (1, 2):
            append_messages(tmp_path, ORDERS, orders([order_id]))
            deadline = time.monotonic() + 60
            while job.result().count() < order_id and time.monotonic() < deadline:
                time.sleep(0.1)
        query.processAllAvailable()
        assert collect_order_ids(job.result()) == [1, 2]
    finally:
        query.stop()


def test_default_trigger_interval_is_ten_seconds(shop):
    with patch("pyspark.sql.streaming.DataStreamWriter.trigger") as trigger:
        Ingest(shop, ORDERS).start()
    trigger.assert_called_once_with(processingTime="10 seconds")


def test_stream_failure_stops_all_streams(spark, shop, tmp_path):
    (tmp_path / f"topic_{PRODUCTS.name}.parquet").write_text(
        "made-up bytes that are not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        run_ingest(shop, FEEDS, interval="200 milliseconds")
    assert spark.streams.active == []


def test_commit_history_reports_decreasing_backlog(shop, tmp_path):
    for messages in (orders([1, 2]), [*orders([5]), (6, SENT_AT, "oops")]):
        append_messages(tmp_path, ORDERS, messages)
        Ingest(shop, ORDERS).catch_up()
    append_messages(tmp_path, ORDERS, orders([9]))

    history = get_commit_history(shop, [ORDERS])
    columns = [
        "batch_id",
        "appended",
        "rejected",
        "last_offset",
        "backlog",
        "behind_seconds",
    ]
    assert history.select(columns).collect() == [(0, 2, 0, 2, 3, 7), (1, 1, 1, 6, 1, 4)]
    for row in history.collect():
        delay = row.committed_at - row.newest_published_at
        assert row.delay_seconds == int(delay.total_seconds())


def test_reconciliation_counts_messages_per_run(shop, tmp_path):
    append_messages(tmp_path, ORDERS, orders([1, 2]))
    assert ingest_and_reconcile(shop, [ORDERS]).collect() == [
        ("orders", 0, 2, 0, 2, 2, 2)
    ]
    append_messages(
        tmp_path,
        ORDERS,
        [make_message(ORDERS, 3, SENT_AT, 2, 1, ""), (4, SENT_AT, "oops")],
    )
    assert ingest_and_reconcile(shop, [ORDERS]).collect() == [
        ("orders", 2, 2, 1, 1, 3, 2)
    ]


def test_lost_checkpoint_duplicates_rows_instead_of_skipping_new_ones(shop, tmp_path):
    append_messages(tmp_path, ORDERS, orders([1]))
    Ingest(shop, ORDERS).catch_up()
    append_messages(tmp_path, ORDERS, orders([2]))
    job_without_checkpoint = Ingest(shop, ORDERS)
    job_without_checkpoint.folder /= "elsewhere"
    assert collect_order_ids(job_without_checkpoint.catch_up()) == [1, 1, 2]


def test_schema_evolution_preserves_existing_files_and_checkpoint(shop, tmp_path):
    def make_order_message(order_id: int, extra_json: str) -> tuple:
        offset, published_at, payload = orders([order_id])[0]
        return offset, published_at, f"{payload[:-1]}{extra_json}}}"

    append_messages(tmp_path, ORDERS, [make_order_message(0, ', "via": "early"')])
    old_files = Ingest(shop, ORDERS).catch_up().inputFiles()
    expected = {
        ', "via": "web"': "web",
        ', "via": "old", "via": 2.0': "2.0",
        ', "via": [1]': "",
        ', "via": null': None,
        ', "VIA": "web"': None,
        "": None,
    }
    append_messages(
        tmp_path,
        ORDERS,
        [
            make_order_message(order_id, extra_json)
            for order_id, extra_json in enumerate(expected, 1)
        ],
    )
    for _ in range(2):
        table = Ingest(shop, ORDERS, optional=["via"]).catch_up()
        assert to_multiset(table.select("order_id", "via")) == to_multiset(
            enumerate([None, *expected.values()])
        )
    assert set(old_files) < set(table.inputFiles())
