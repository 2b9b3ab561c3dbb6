"""Building the order line fact table avoids shuffling fully denormalized rows."""

import re
from datetime import datetime

from ordertide.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordertide.operators import marts
from tests.support import to_multiset, make_dataframe


def test_order_attributes_are_not_shuffled_with_lines(spark, as_on_a_cluster, capsys):
    facts = marts.build_line_facts(
        make_dataframe(spark, [(1, 7, "2025-01-06")] * 2, ORDERS),
        make_dataframe(
            spark, [(1, 1, 3, 2, 5), (1, 1, 3, 2, 5), (2, 9, 4, 1, 6)], ORDER_ITEMS
        ),
        make_dataframe(spark, [(7, "name", "city")] * 2, CUSTOMERS),
        make_dataframe(spark, [(3, "kettle", "kitchen", 5)] * 2, PRODUCTS),
    )
    facts.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    line_shuffles = [columns for columns in shuffles if "quantity" in columns]
    assert line_shuffles and not re.search(
        "customer_|city|order_time", "".join(line_shuffles)
    )
    matched_row = (
        1,
        1,
        3,
        2,
        5,
        10,
        7,
        datetime(2025, 1, 6),
        "name",
        "city",
        "kettle",
        "kitchen",
    )
    assert to_multiset(facts) == to_multiset(
        [matched_row, matched_row, (2, 9, 4, 1, 6, 6, *[None] * 6)]
    )
