"""Generate a small synthetic shop dataset with many key collisions and edge cases.

Ids come from narrow ranges with one hot key, timestamps fall on and around time boundaries, and
many messages are deliberately malformed or contain unexpected types.
"""

import json
import random
from datetime import datetime, timedelta

from ordertide.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from tests.support import RowsByFeed

EDGE_CASE_IDS = [0, -5, 2**40, 2**63 - 1, -(2**63)]
NAMES = ["Ada", "ada ", " ADA", "Bo", "Zoë", "Zoë", "É", "é", "😀", "￮", "null", ""]
NAMES += ['say "hi"\\\t\n\x7f', "x" * 3000]
CITIES = ["Oslo", "oslo", " Oslo", "Lima", "Kyiv", "Pécs", "null", ""]
CATEGORIES = ["Tools", "tools", "Garden", "Décor", "null", ""]
UNPARSEABLE_DATES = ["null", "", "10:00", "2025", "2025-02-30", "2025-07-01 10:00:00"]
UNPARSEABLE_DATES += [
    "2025-07-01T24:00",
    "2025-07-01T10:00+18:01",
    "2025-07-01\n",
    "2025-07-01Z",
]
EXTREME_DATES = ["1969-12-31T23:59:59.9999999", "1500-02-28", "2036-01-01T00:00+14:00"]
EXTREME_DATES += [
    "2025-03-09T02:30:15",
    "2025-01-05T23:59:59",
    "2025-01-06T00:00-00:00",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "false",
    '" 3 "',
    '"2.9"',
    '"n/a"',
    "2.0",
    "-1.5",
    "2e0",
    "[1]",
    "{}",
]


def generate_edge_case_shop(seed: int) -> tuple[RowsByFeed, RowsByFeed]:
    """Generate the data lake rows and topic messages for each feed."""
    rng = random.Random(seed)
    row_counts = {ORDERS: 260, ORDER_ITEMS: 700, CUSTOMERS: 70, PRODUCTS: 50}
    lake = {
        feed: _generate_rows_with_duplicates(rng, feed, row_counts[feed])
        for feed in FEEDS
    }
    lake[ORDER_ITEMS] += [
        (1, order_id, product_id, 1, 10)
        for order_id in range(40, 65)
        for product_id in (2, 3, 7, 10, 11)
        if rng.random() < 0.95
    ]
    topics = {}
    for feed in FEEDS:
        rows = (
            _generate_rows_with_duplicates(rng, feed, row_counts[feed])
            + lake[feed][:20]
        )
        topics[feed] = [
            (3 * index + 1, _random_timestamp(rng), _random_payload(rng, feed, row))
            for index, row in enumerate(rows)
        ]
    return lake, topics


def _generate_rows_with_duplicates(
    rng: random.Random, feed: Feed, num_rows: int
) -> list[tuple]:
    rows = [_random_row(rng, feed) for _ in range(num_rows)]
    rows += rng.choices(rows, k=num_rows // 8)
    rng.shuffle(rows)
    return rows


def _random_row(rng: random.Random, feed: Feed) -> tuple:
    def random_id(upper_bound: int) -> int:
        choices = [7, rng.choice(EDGE_CASE_IDS), rng.randrange(upper_bound)]
        return rng.choices(choices, weights=[4, 1, 15])[0]

    price = rng.choice([0, -3, 10, 10, 25, 999, 2**31 - 1])
    if feed == ORDERS:
        return random_id(150), random_id(45), _random_order_date(rng)
    if feed == ORDER_ITEMS:
        quantity = rng.choice([1, 1, 1, 2, 3, 0, -1, 400])
        return random_id(400), random_id(170), random_id(30), quantity, price
    if feed == CUSTOMERS:
        return random_id(50), rng.choice(NAMES), rng.choice(CITIES)
    return random_id(35), rng.choice(NAMES), rng.choice(CATEGORIES), price


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp in a two-day range, within a millisecond of a half-hour boundary."""
    jitter = timedelta(milliseconds=rng.choice([0, 0, 0, 1, -1]))
    return datetime(2025, 7, 6) + timedelta(minutes=30 * rng.randrange(70)) + jitter


def _random_order_date(rng: random.Random) -> str:
    recent = _random_timestamp(rng)
    earlier = recent - timedelta(days=rng.randrange(190))
    date_weights = {
        recent.isoformat(): 8,
        earlier.isoformat(): 6,
        earlier.date().isoformat(): 1,
        recent.isoformat(timespec="minutes") + rng.choice(["Z", "+05:30", "-18:00"]): 2,
        rng.choice(UNPARSEABLE_DATES): 2,
        rng.choice(EXTREME_DATES): 1,
    }
    return rng.choices(list(date_weights), weights=list(date_weights.values()))[0]


def _random_payload(rng: random.Random, feed: Feed, row: tuple) -> str | None:
    ascii_only = rng.random() < 0.5
    values = [json.dumps(value, ensure_ascii=ascii_only) for value in row]
    if rng.random() < 0.15:
        values[rng.randrange(len(values))] = rng.choice(EDGE_CASE_JSON_VALUES)
    fields = [f'"{name}": {value}' for name, value in zip(feed.columns, values)]
    payload = "{" + ", ".join(fields) + "}"
    if rng.random() < 0.75:
        return payload
    return rng.choice(
        [
            " \n{" + ",\t".join(reversed(fields)) + " }\r\n",
            payload + " ack",
            payload[:-1] + ', "channel": "web"}',
            payload[:-1]
            + ', "meta": {"price": 5, "tags": ["a}", null]}, "r\\u00e9try": 0.5}',
            f'{{"{feed.id_column}": "earlier", ' + payload[1:],
            "{" + ", ".join(fields[1:]) + "}",
            payload.replace(feed.id_column, feed.id_column.upper()),
            payload[:-1] + ",}",
            payload[: len(payload) // 2],
            f"[{payload}]",
            "upstream timeout",
            " \t",
            None,
        ]
    )
