from datetime import datetime, timedelta, timezone
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from ordertide.cli import main
from ordertide.feeds import ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.plans import all_queries, sql
from ordertide.streaming.ingest import REJECTED_TABLE
from tests.support import (
    as_messages,
    assert_matches_sql,
    append_messages,
    make_message,
    write_export,
)


@pytest.fixture(autouse=True)
def own_time_zone_afterwards(settings):
    """Restore the shared session's time zone after each test, since CLI commands set it to UTC."""
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})


@pytest.fixture
def run(tmp_path, capsys):
    """Provide a CLI runner that uses a per-test warehouse and topics and returns stdout."""

    def run_command(*args: str) -> str:
        path_args = [
            "--warehouse",
            str(tmp_path / "lake"),
            "--topics",
            str(tmp_path / "topics"),
        ]
        main([*path_args, "--namespace", tmp_path.name, *args])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_publish_to_reports(run, awkward, awkward_dir, tmp_path):
    order_items = awkward[0][ORDER_ITEMS]
    revenue = str(sum(quantity * price for *_, quantity, price in order_items))
    run("set-up")
    run("--export", awkward_dir, "publish")
    run("ingest", "--once")
    run("live", "total_revenue", "--once")

    assert tmp_path.name in run("namespaces").split()
    assert "ingest_commits" in run("tables")
    assert "order_items" in run("commits")
    assert "0 rows inserted" in run("backfill", "--feeds", "products")
    assert revenue in run("show", "total_revenue")
    assert revenue in run("report", "Total Revenue")
    assert revenue in run("query", "revenue_reconciliation")
    assert str(len(order_items)) in run(
        "sql", f"SELECT count(*) FROM {tmp_path.name}.order_items"
    )


def test_send_publishes_file_lines_verbatim(run, tmp_path):
    # Synthetic messages; the second is deliberately malformed.
    file = tmp_path / "customers.jsonl"
    file.write_text(
        '{"customer_id": "7", "customer_name": "Ada", "city": "Oslo"}\n{"customer\n'
    )
    run("send", "customers", str(file))
    run("ingest", "--once", "--feeds", "customers")
    assert "Oslo" in run("sql", f"TABLE {tmp_path.name}.customers")
    assert 'Bad Customers JSON: {"customer' in run(
        "sql", f"TABLE {tmp_path.name}.{REJECTED_TABLE}"
    )


def test_adhoc_sql_parses_order_dates(run, tmp_path):
    dates = ["2025-03-09T02:30:15.5", "2025-03-09T08:00:59+05:30"]
    payloads = (
        f'{{"order_id": 1, "customer_id": 1, "order_date": "{text}"}}' for text in dates
    )
    append_messages(tmp_path / "topics", ORDERS, as_messages(payloads))
    run("ingest", "--once", "--feeds", "orders")
    minute_expr = "date_trunc('minute', from_iso8601_timestamp(order_date))"
    per_minute_sql = f"SELECT {minute_expr} AS at, count(*) FROM {tmp_path.name}.orders GROUP BY {minute_expr}"
    assert "|2025-03-09 02:30:00|2 " in run("sql", f"{per_minute_sql} ORDER BY at")
    with pytest.raises(PySparkException, match="unreadable order date: 10:00"):
        run("sql", "SELECT from_iso8601_timestamp('10:00')")


def test_adhoc_sql_writes_require_allow_writes_flag(run, tmp_path):
    statement = f"CREATE VIEW {tmp_path.name}.mine AS SELECT 1 AS id"
    with pytest.raises(SystemExit, match="--allow-writes"):
        run("sql", statement)
    assert "mine" not in run("tables")
    run("sql", "--allow-writes", statement)
    assert "mine" in run("tables")


def test_order_without_lines_does_not_alert_within_first_hour(run, tmp_path):
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    sent_times = {111111: now, 222222: now - timedelta(hours=2)}
    orders = [
        make_message(ORDERS, order_id, sent_at, order_id, 1, "")
        for order_id, sent_at in sent_times.items()
    ]
    append_messages(tmp_path / "topics", ORDERS, orders)
    run("live", "orders_without_lines", "--once")
    output = run("show", "orders_without_lines")
    assert "222222" in output and "111111" not in output


def test_daily_sales_with_ingest_counts_history_and_messages_once(run, tmp_path):
    history = {ORDERS: [(1, 1, "2025-07-01")], ORDER_ITEMS: [(1, 1, 3, 1, 37)]}
    run("--export", write_export(tmp_path / "export", history), "set-up")
    sent_at = datetime(2025, 7, 1)
    topics_dir = tmp_path / "topics"
    append_messages(
        topics_dir, ORDERS, [make_message(ORDERS, 0, sent_at, 7, 1, "2025-07-01")]
    )
    append_messages(
        topics_dir,
        ORDER_ITEMS,
        [make_message(ORDER_ITEMS, 0, sent_at, 2, 7, 3, 2, 450)],
    )
    run("ingest", "--once")
    run("live", "daily_sales", "--once")
    assert "|937 " in run("report", "Total Revenue")
    assert "|937 " in run("show", "daily_sales")


def test_evolved_schema_survives_catalog_rebuild(spark, run, tmp_path):
    payload = '{"order_id": 1, "customer_id": 1, "order_date": "", "channel": "kiosk"}'
    for extra_args in ([], ["--optional-field", "orders=channel"]):
        append_messages(tmp_path / "topics", ORDERS, as_messages([payload]))
        run("ingest", "--once", "--feeds", "orders", *extra_args)
    spark.sql(f"DROP NAMESPACE {tmp_path.name} CASCADE")
    assert "|2       |1 " in run("sql", "SELECT count(*), count(channel) FROM orders")


def test_rest_catalog_is_configured_on_session(spark, run, tmp_path, settings):
    catalog_key = "spark.sql.catalog.iceberg"
    expected = {
        catalog_key: "org.apache.iceberg.spark.SparkCatalog",
        f"{catalog_key}.type": "rest",
        f"{catalog_key}.uri": "http://catalog.example:8181",
        f"{catalog_key}.warehouse": str(tmp_path / "lake"),
    }
    settings(dict.fromkeys(expected, "not yet set"))
    with patch.object(type(spark), "sql") as mock_sql:
        run("--iceberg-rest", "http://catalog.example:8181", "namespaces")
    assert {key: spark.conf.get(key) for key in expected} == expected
    assert [call.args for call in mock_sql.call_args_list] == [
        ("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [f"iceberg.{tmp_path.name}"]),
        ("SHOW NAMESPACES IN iceberg",),
    ]


def test_salvaged_message_backfill_is_idempotent(run, tmp_path):
    # A synthetic message with a trailing comma.
    payload = (
        '{"product_id": 1, "product_name": "Saw", "category": "Tools", "price": 9,}'
    )
    append_messages(tmp_path / "topics", PRODUCTS, as_messages([payload]))
    for expected_count in (1, 0):
        assert f"{expected_count} rows inserted" in run(
            "backfill", "--salvaged", "--feeds", "products"
        )


def test_query_writes_full_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["--export", awkward_dir, "--output", output_path, "query", "order_totals"])
    assert_matches_sql(
        spark.read.parquet(output_path), awkward_dir, sql.statement("order_totals")
    )


def test_query_applies_and_validates_parameters(awkward_dir, capsys):
    query_args = ["--export", awkward_dir, "--rows", "99", "query"]
    main(
        [
            *query_args,
            "order_volume_anomalies",
            "first_day=2025-07-06",
            "last_day=2025-07-06",
        ]
    )
    assert capsys.readouterr().out.count("|2025-07-06 ") == 24
    with pytest.raises(PySparkException, match="unreadable order date"):
        main([*query_args, "orders_over_time", "strict=true"])
    with pytest.raises(SystemExit, match="no setting 'speed'"):
        main([*query_args, "total_revenue", "speed=2"])


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(all_queries())
    assert all(len(line.split()) > 4 for line in output_lines)


def test_describe_prints_query_output_columns(capsys):
    main(["describe", "sales_cube"])
    assert "rollup_level" in capsys.readouterr().out


def test_missing_source_error_names_required_options():
    with pytest.raises(SystemExit, match="--topics or --kafka"):
        main(["ingest"])
