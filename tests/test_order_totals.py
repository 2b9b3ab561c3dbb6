"""Grouping lines by order and product scales by adding tasks, keeping per-task memory bounded."""

import re

import pytest

from ordertide.feeds import ORDER_ITEMS, ORDERS
from ordertide.operators import marts, sales
from tests.support import to_multiset, make_dataframe


@pytest.mark.parametrize("size", [2000, 6000])
def test_lines_aggregated_per_task_are_bounded(spark, monkeypatch, capsys, size):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100, raising=False)
    lines = make_dataframe(
        spark, [(n, n // 4, n % 2, 2, 5) for n in range(size)], ORDER_ITEMS
    )
    totals = marts.order_totals(
        make_dataframe(spark, [(-1, 7, "2025-01-06")] * 2, ORDERS), lines
    )
    totals.explain()
    plan = capsys.readouterr().out
    num_partitions, upstream_plan = re.search(
        r"order_id#\w+, product_id#\w+, (\d+)\)(.*)", plan, re.S
    ).groups()
    assert size / int(num_partitions) <= 100
    assert "Aggregate" not in upstream_plan
    orders_with_lines = [(n, 0, None, 4, 2, 8, 40) for n in range(size // 4)]
    assert to_multiset(totals) == to_multiset(
        [(-1, 2, 7, 0, 0, None, None), *orders_with_lines]
    )
