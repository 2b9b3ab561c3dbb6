"""Tests for decoding messages into rows. All payloads, including malformed ones, are synthetic."""

import json
import math
import random
import re

import pytest

from ordertide.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from ordertide.functions.json_payloads import is_plain_payload
from ordertide.operators import messages as decoding
from ordertide.operators.messages import (
    decode_accepted_messages,
    coerced_fields,
    fields_in_use,
    rejected_messages,
)
from ordertide.sources.topics import MESSAGE_SCHEMA
from tests.support import as_messages, make_dataframe

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

# Each case is (JSON value, expected 64-bit integer, expected 32-bit integer, expected string).
CONVERSIONS = [
    ("12", 12, 12, "12"),
    ("-0", 0, 0, "0"),
    ("3000000000", 3000000000, -1294967296, "3000000000"),
    ("9223372036854775807", LONG_MAX, -1, "9223372036854775807"),
    ("9223372036854775808", -LONG_MAX - 1, 0, "9223372036854775808"),
    ("-18446744073709551621", -5, -5, "-18446744073709551621"),
    ("1" + "0" * 69 + "7", 7, 7, "1" + "0" * 69 + "7"),
    ("1.9", 1, 1, "1.9"),
    ("-1.90", -1, -1, "-1.9"),
    ("2.0", 2, 2, "2.0"),
    ("2e0", 2, 2, "2.0"),
    ("-0.0", 0, 0, "-0.0"),
    ("0.00012", 0, 0, "1.2E-4"),
    ("9999999.5", 9999999, 9999999, "9999999.5"),
    ("1e12", 10**12, INT_MAX, "1.0E12"),
    ("-2e23", -LONG_MAX - 1, -INT_MAX - 1, "-2.0E23"),
    ("6.804319139031914e18", 6804319139031914496, INT_MAX, "6.804319139031914E18"),
    ("10000000000000000000.0", LONG_MAX, INT_MAX, "1.0E19"),
    ("9007199254740993.0", 9007199254740992, INT_MAX, "9.007199254740992E15"),
    ("0.99999999999999999999", 1, 1, "1.0"),
    ("1e400", LONG_MAX, INT_MAX, "Infinity"),
    ("true", 1, 1, "true"),
    ("false", 0, 0, "false"),
    ("null", 0, 0, "null"),
    ('"12"', 12, 12, "12"),
    ('"\\u0001 +012\\n"', 12, 12, "\x01 +012\n"),
    ('"3000000000"', 3000000000, 0, "3000000000"),
    ('"9223372036854775808"', 0, 0, "9223372036854775808"),
    ('"-1.9"', -1, -1, "-1.9"),
    ('"1e3"', 1000, 1000, "1e3"),
    ('"3e9"', 3000000000, INT_MAX, "3e9"),
    ('"1 2"', 0, 0, "1 2"),
    ('"12d"', 0, 0, "12d"),
    ('"\\u00a012"', 0, 0, " 12"),
    ('"true"', 0, 0, "true"),
    ('"NaN"', 0, 0, "NaN"),
    ('"Infinity"', 0, 0, "Infinity"),
    ('""', 0, 0, ""),
    ('"\\ud83c\\udf81"', 0, 0, "🎁"),
    ("[1]", 0, 0, ""),
    ('{"a": 1, "a": 2}', 0, 0, ""),
]

VALID_PAYLOAD = '{"order_id": 1, "customer_id": 2, "order_date": "x"}'

ACCEPTED_PAYLOADS = [
    VALID_PAYLOAD + " trailing text",
    VALID_PAYLOAD + VALID_PAYLOAD.replace("1", "9"),
    " \r\n\t" + VALID_PAYLOAD,
    VALID_PAYLOAD.replace(" ", ""),
    VALID_PAYLOAD.replace("{", '{"order_id": 9, '),
    VALID_PAYLOAD.replace("1", "9").replace("}", ', "order_id": 1}'),
    VALID_PAYLOAD.replace("1", "9").replace("}", ', "order\\u005fid": 1}'),
    VALID_PAYLOAD.replace("}", ', "note": "' + "long " * 50_000 + '"}'),
    VALID_PAYLOAD.replace("}", ', "n": 1' * 20_000 + "}"),
    VALID_PAYLOAD.replace("}", ', "was": "order_id", "old_order_id": 9, ":": ", "}'),
    VALID_PAYLOAD.replace("}", ', "meta": {"order_id": 9, "tags": ["a}"]}}'),
]

REJECTED_PAYLOADS = {
    "empty": [None, "", " \t\r\n"],
    "missing_field": [
        "{}",
        '{"order_id": 1}',
        VALID_PAYLOAD.upper(),
        '{"data": ' + VALID_PAYLOAD + "}",
    ],
    "malformed": [
        "not json",
        "null",
        "5",
        '"text"',
        "\f",
        f"[{VALID_PAYLOAD}]",
        "﻿" + VALID_PAYLOAD,
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("}", ",}"),
        VALID_PAYLOAD.replace("1", "NaN"),
        VALID_PAYLOAD.replace("1", "01"),
        VALID_PAYLOAD.replace("1", "+1"),
        VALID_PAYLOAD.replace("1", "1."),
        VALID_PAYLOAD.replace("x", "\t"),
        VALID_PAYLOAD.replace("}", ', "note": "\\x"}'),
    ],
}


def decode_payloads(spark, feed: Feed, payloads) -> dict[int, tuple]:
    messages_df = make_dataframe(
        spark, as_messages(payloads), MESSAGE_SCHEMA
    ).repartition(2)
    return {
        row[0]: row[2:] for row in decode_accepted_messages(messages_df, feed).collect()
    }


def test_coerces_all_json_types(spark):
    payloads = [
        f'{{"product_id": {value}, "product_name": {value}, "category": "c", "price": {value}}}'
        for value, *_ in CONVERSIONS
    ]
    rows = decode_payloads(spark, PRODUCTS, payloads)
    for offset, (value, expected_long, expected_int, expected_str) in enumerate(
        CONVERSIONS
    ):
        assert rows[offset] == (expected_long, expected_str, "c", expected_int), value


def test_ignores_formatting_extra_fields_and_trailing_text(spark):
    assert list(decode_payloads(spark, ORDERS, ACCEPTED_PAYLOADS).values()) == [
        (1, 2, "x")
    ] * len(ACCEPTED_PAYLOADS)


def test_invalid_messages_are_rejected_and_reported_with_full_payload(spark):
    cases = [
        (reason, payload)
        for reason, payloads in REJECTED_PAYLOADS.items()
        for payload in payloads
    ]
    payloads = [payload for _, payload in cases]
    messages_df = make_dataframe(
        spark, as_messages(payloads + ACCEPTED_PAYLOADS), MESSAGE_SCHEMA
    )
    assert sorted(rejected_messages(messages_df, ORDERS).collect()) == [
        (
            "orders",
            offset,
            reason,
            f"Bad Orders JSON: {'null' if payload is None else payload}",
        )
        for offset, (reason, payload) in enumerate(cases)
    ]
    assert decode_payloads(spark, ORDERS, payloads) == {}


def test_accepts_valid_oversized_messages(spark):
    long_text = "x" * 21_000_000
    nested_array = "[" * 1001 + "]" * 1001
    extra_fields = [
        f'"deep": {nested_array}',
        f'"{"n" * 50_001}": 1',
        f'"note": "{long_text}"',
    ]
    payloads = [VALID_PAYLOAD.replace("}", f", {field}}}") for field in extra_fields]
    payloads.append(VALID_PAYLOAD.replace("1", "1" + "0" * 999 + "1"))
    payloads += [payload.replace(": 2,", ': "2",') for payload in payloads]
    rows = decode_payloads(
        spark, ORDERS, [*payloads, VALID_PAYLOAD.replace("x", "\\n" + long_text)]
    )
    assert rows.pop(len(payloads)) == (1, 2, "\n" + long_text)
    assert rows == dict.fromkeys(range(len(payloads)), (1, 2, "x"))
    assert (
        decode_payloads(
            spark, ORDERS, [payloads[0].replace("]]", "]}", 1), payloads[3][:-1]]
        )
        == {}
    )


def test_fields_in_use_includes_oversized_messages(spark):
    extra_fields = {
        ("deep", "array"): "[" * 1001 + "]" * 1001,
        ("n" * 50_001, "boolean"): "false",
        ("note", "string"): f'"{"x" * 21_000_000}"',
        ("wide", "number"): f'null, "w\\u0069de": -{"9" * 1001}',
    }
    payloads = [
        VALID_PAYLOAD.replace("}", f', "{name}": {value}}}')
        for (name, _), value in extra_fields.items()
    ]
    messages_df = make_dataframe(
        spark, as_messages([*payloads, payloads[0][:-1]]), MESSAGE_SCHEMA
    )
    usage_rows = fields_in_use(messages_df, ORDERS).collect()
    schema_fields = [
        ("order_id", "number"),
        ("customer_id", "number"),
        ("order_date", "string"),
    ]
    expected = dict.fromkeys(schema_fields, len(payloads)) | dict.fromkeys(
        extra_fields, 1
    )
    assert {
        (row.field_name, row.json_kind): row.messages for row in usage_rows
    } == expected


def test_oversized_message_fallback_matches_parser(spark, monkeypatch):
    rng = random.Random(8)
    nested_suffix = (
        ', "x": [1, {"price": [], "a": {}}, "]"], "pr\\u0069ce": {"b": [true]}}'
    )
    payloads = [
        mutate_payload(
            rng, random_payload(rng, PRODUCTS)[:-1] + rng.choice(["}", nested_suffix])
        )
        for _ in range(4000)
    ]
    messages_df = make_dataframe(spark, as_messages(payloads), MESSAGE_SCHEMA)

    def collect_results() -> list:
        report_dfs = (
            report_fn(messages_df, PRODUCTS)
            for report_fn in (rejected_messages, fields_in_use)
        )
        return [
            decode_payloads(spark, PRODUCTS, payloads),
            *(sorted(df.collect()) for df in report_dfs),
        ]

    expected = collect_results()
    monkeypatch.setattr(decoding, "SHORTEST_OVERSIZED", 0)
    monkeypatch.setattr(decoding, "LEADING_OBJECT", "CAST(NULL AS variant)")
    assert collect_results() == expected


def test_coerced_fields_reports_only_values_requiring_coercion(spark):
    payload = json.dumps(
        dict(zip(PRODUCTS.columns, [3000000000, 2.0, "c", 3000000000]))
    )
    messages_df = make_dataframe(
        spark, as_messages([payload, '{"product_id": "1"}']), MESSAGE_SCHEMA
    )
    assert sorted(coerced_fields(messages_df, PRODUCTS).collect()) == [
        ("products", 0, "price", "integer", -1294967296, None),
        ("products", 0, "product_name", "float", None, "2.0"),
    ]


@pytest.mark.parametrize(
    "feed", [ORDER_ITEMS, CUSTOMERS, PRODUCTS], ids=lambda feed: feed.name
)
def test_fuzzed_messages_match_python_reference_decoder(spark, feed):
    rng = random.Random(feed.name)
    payloads = [mutate_payload(rng, random_payload(rng, feed)) for _ in range(6000)]
    expected = {
        offset: row
        for offset, payload in enumerate(payloads)
        if (row := reference_decode(feed, payload))
    }
    assert decode_payloads(spark, feed, payloads) == expected

    messages_df = make_dataframe(spark, as_messages(payloads), MESSAGE_SCHEMA)
    rejected_offsets = {
        row.msg_offset for row in rejected_messages(messages_df, feed).collect()
    }
    assert rejected_offsets == set(range(len(payloads))) - set(expected)
    assert (
        500 < messages_df.filter(is_plain_payload(feed)).count() < len(expected) - 500
    )


def random_payload(rng: random.Random, feed: Feed) -> str:
    def generate_value(data_type: str) -> str:
        int_str = str(
            rng.randrange(-(10 ** rng.randrange(22)), 10 ** rng.randrange(1, 22))
        )
        float_str = repr(rng.uniform(-10, 10) * 10.0 ** rng.randrange(-8, 25))
        if rng.random() < 0.2:
            return rng.choice(
                [
                    int_str,
                    float_str,
                    f'" {int_str}"',
                    f'"{float_str}"',
                    "null",
                    "true",
                    "[]",
                ]
            )
        if data_type == "string":
            return '"' + "".join(rng.choices("ab é,:{}'😀", k=rng.randrange(6))) + '"'
        return str(rng.randrange(-50, 10**9))

    return (
        "{"
        + ", ".join(
            f'"{name}": {generate_value(field_type)}'
            for name, field_type in feed.fields
        )
        + "}"
    )


def mutate_payload(rng: random.Random, payload: str) -> str:
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        position = rng.randrange(len(payload))
        inserted = rng.choice(["", *'"\\,:{}[] \n0-.e7u'])
        payload = payload[:position] + inserted + payload[position + rng.randrange(2) :]
    return payload


def reference_decode(feed: Feed, payload: str) -> tuple | None:
    try:
        document, _ = json.JSONDecoder().raw_decode(payload.lstrip(" \t\r\n"))
        values = [(document[name], field_type) for name, field_type in feed.fields]
    except (ValueError, KeyError, TypeError):
        return None
    bits = {"int": 32, "bigint": 64}
    return tuple(
        as_integer(v, bits[field_type]) if field_type in bits else as_text(v)
        for v, field_type in values
    )


def as_integer(value, bits: int) -> int:
    bound = 2 ** (bits - 1)
    if isinstance(value, str):
        text = value.strip("".join(map(chr, range(33))))
        if re.fullmatch("[+-]?[0-9]+", text):
            return int(text) if -bound <= int(text) < bound else 0
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        value = float(text) if is_number else None
    if isinstance(value, float):
        return int(max(-bound, min(bound - 1, value)))
    return (value + bound) % (2 * bound) - bound if isinstance(value, int) else 0


def as_text(value) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, list | dict):
        return ""
    if (
        isinstance(value, float)
        and math.isfinite(value)
        and value
        and not 1e-3 <= abs(value) < 1e7
    ):
        shortest_repr = next(
            text
            for precision in range(1, 17)
            if float(text := f"{value:.{precision}E}") == value
        )
        mantissa, exponent = shortest_repr.split("E")
        return f"{mantissa}E{int(exponent)}"
    return json.dumps(value)
